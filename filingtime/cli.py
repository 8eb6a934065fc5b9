"""Run a job with ``python -m filingtime <job> ...`` or through spark-submit.

Each job's arguments and help text are derived from its function's signature and docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from filingtime.errors import JobError
from filingtime.plans import (
    audit,
    collect,
    correct,
    evaluate,
    extract,
    index,
    learn,
    publish,
    stage,
    track,
    update,
)
from filingtime.queries.catalog import get_all_queries, find_query
from filingtime.session import build_session
from filingtime.sources import bundles
from filingtime.sources.tables import write_complete
from filingtime.streaming import headers, live, members


def run_query(
    spark: SparkSession, name: str, folder: str, *, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a dataset folder and optionally write the result to ``output``."""
    result_df = find_query(name)(spark, folder)
    return result_df if output is None else write_complete(result_df, output)


def list_queries() -> str:
    """Format the name and description of each predefined query for the help text."""
    return "\n".join(
        f"  {name}: {inspect.getdoc(query)}"
        for name, query in get_all_queries().items()
    )


JOBS = {
    "scan-zip": extract.scan_zip_snapshot,
    "validate": extract.validate_archive,
    "extract": extract.extract_archive,
    "seed": correct.seed_first_release,
    "bootstrap": correct.bootstrap_from_prior,
    "process": correct.process_release,
    "evaluate": evaluate.evaluate_pair_baseline,
    "sample-blocks": collect.sample_blocks,
    "collect-live": collect.collect_live_evidence,
    "retry-blocks": collect.retry_pending_blocks,
    "queue-followups": collect.queue_followup_headers,
    "collect-headers": collect.collect_header_evidence,
    "merge-header-shards": collect.merge_header_shards,
    "consolidate-headers": collect.consolidate_header_evidence,
    "consolidate-live": collect.consolidate_live_evidence,
    "freeze-sample": audit.freeze_audit_sample,
    "audit": audit.audit_release,
    "changed-inputs": track.changed_input_files,
    "stage": stage.stage_release,
    "verify-staged": stage.verify_staged_release,
    "publish": publish.publish_release,
    "merge-late-headers": publish.merge_late_headers,
    "index": index.build_filing_index,
    "learn-zones": learn.learn_clock_zone,
    "learn-tags": learn.learn_header_availability,
    "update": update.update_release_cycle,
    "replay": update.replay_release_chain,
    "export-bundle": bundles.export_folder,
    "restore-bundle": bundles.restore_bundle,
    "stream-members": members.ingest_members,
    "stream-headers": headers.route_headers,
    "stream-retries": headers.track_retries,
    "stream-health": headers.watch_fetch_health,
    "stream-live": live.consolidate_live,
    "stream-pairs": live.track_live_pairs,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line and print its result or output location."""
    parser = argparse.ArgumentParser(prog="filingtime", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, job)
    subparsers.choices["query"].epilog = f"queries:\n{list_queries()}"
    args = vars(parser.parse_args(argv))
    name = args.pop("job")

    logging.basicConfig()
    logging.getLogger("filingtime").setLevel(logging.INFO)
    try:
        result = JOBS[name](build_session(f"filingtime {name}"), **args)
    except (JobError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"filingtime {name}: {error}\n")
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    else:
        print(*result if isinstance(result, dict) else [result.folder], sep="\n")


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the job's positional parameters after ``spark`` as arguments and its keyword-only ones as options."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name)
            continue
        param_types = (parameter.annotation, *get_args(parameter.annotation))
        if bool in param_types:
            option_kwargs = {"action": "store_true"}
        elif get_origin(parameter.annotation) is Sequence:
            option_kwargs = {"nargs": "+"}
        else:
            option_kwargs = {
                "type": (
                    int
                    if int in param_types
                    else date.fromisoformat if date in param_types else str
                )
            }
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(option, required=True, **option_kwargs)
        else:
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
