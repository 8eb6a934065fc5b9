"""Jobs that extract evidence from stored responses. An external tool polls the queues and fetches them."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from filingtime.errors import InputError
from filingtime.functions.attempts import MAX_ATTEMPTS
from filingtime.functions.names import LIVE_BASE_URL
from filingtime.operators import blocks, consolidation, followups, headers
from filingtime.operators.evidence import Evidence
from filingtime.operators.live_search import LiveSearch
from filingtime.operators.sampling import DEFAULT_SEED, sample_distinct
from filingtime.session import hash_joins, run_concurrently
from filingtime.sources import files, inputs, schemas
from filingtime.sources.lineage import inputs_identity
from filingtime.sources.runs import BatchLog, Run
from filingtime.sources.scratch import materialize, materialize_counted
from filingtime.sources.tables import write_complete

OBSERVATIONS = "observations.parquet"
SELECTION = "selection.parquet"
RESULTS = "results.parquet"
BLOCKS_PER_BATCH = 50_000_000


def sample_blocks(
    spark: SparkSession,
    filings: str,
    raw: str,
    output: str,
    *,
    size: int = 200,
    seed: int = DEFAULT_SEED,
    since: date = blocks.DEFAULT_SINCE,
) -> DataFrame:
    """Draw a reproducible sample of unresolved blocks for a trial run, and persist it with its size and seed."""
    release = inputs.read_release(spark, filings)
    snapshot = inputs.read_snapshot(spark, raw)
    selection = _select_blocks(release, snapshot, since, size, seed)
    fingerprint = inputs_identity(spark, {"filings": [filings], "raw": [raw]})
    run = Run.open(
        spark,
        output,
        {"inputs": fingerprint, "since": since, "sample_size": size, "seed": seed},
    )
    return run.table(SELECTION, lambda: selection)


def collect_live_evidence(
    spark: SparkSession,
    filings: str,
    raw: str,
    responses: str,
    output: str,
    *,
    since: date = blocks.DEFAULT_SINCE,
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
    base_url: str = LIVE_BASE_URL,
    blocks_per_batch: int = BLOCKS_PER_BATCH,
    allow_empty: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Search stored live responses for the filings of recently unresolved blocks and return the observations.

    The selected blocks (all, or ``sample_size`` of them) are persisted to ``selection.parquet`` and searched
    in batches. Completed batches are appended to the logs under ``log/`` and skipped on resume. The final
    outputs are ``observations.parquet`` and each block's latest result in ``results.parquet``. An empty
    selection usually means a wrong cutoff date, so it is an error unless ``allow_empty`` is set.
    """
    if not resume:
        files.require_absent(spark, output)
    release, snapshot, live_responses, fingerprint = run_concurrently(
        spark,
        partial(inputs.read_release, spark, filings),
        partial(inputs.read_snapshot, spark, raw),
        partial(inputs.read_live_responses, spark, responses),
        partial(
            inputs_identity,
            spark,
            {"filings": [filings], "raw": [raw], "responses": [responses]},
        ),
    )
    selected_blocks, block_count = materialize_counted(
        _select_blocks(release, snapshot, since, sample_size, seed), "blocks"
    )
    if not block_count and not allow_empty:
        raise InputError(f"No block of {raw} has an unresolved filing since {since}")
    settings = {
        "inputs": fingerprint,
        "since": since,
        "sample_size": sample_size,
        "seed": seed,
        "base_url": base_url,
    }
    run = Run.open(
        spark, output, settings | {"blocks_per_batch": blocks_per_batch}, resume
    )
    selection = run.table(SELECTION, lambda: selected_blocks)
    batch_count = math.ceil(block_count / blocks_per_batch)

    observation_log, result_log = _open_live_logs(run)
    for batch_id in range(batch_count):
        if observation_log.has(batch_id) and result_log.has(batch_id):
            continue
        # Hash-partition batches by CIK so that each company's documents are traversed only once.
        batch_blocks = selection.filter(
            pmod(xxhash64("cik"), lit(batch_count)) == batch_id
        )
        _log_search(
            LiveSearch(batch_blocks, snapshot, live_responses, base_url),
            observation_log,
            result_log,
            batch_id,
        )
    return _merge_logs(run, observation_log, result_log)


def retry_pending_blocks(
    spark: SparkSession,
    filings: str,
    raw: str,
    attempts: str,
    responses: str,
    output: str,
    *,
    since: date = blocks.DEFAULT_SINCE,
    base_url: str = LIVE_BASE_URL,
    resume: bool = False,
) -> DataFrame:
    """Continue a live collection from its attempt log and return the new attempts.

    Searches only unresolved blocks that were never attempted, or whose last attempt failed with retries
    remaining. The first round uses each document's first stored response, and the second round its
    second, if any. ``log/results`` stores the previous ``attempts`` as batch 0, then one batch per round;
    completed rounds are skipped on resume. The other outputs match those of ``collect_live_evidence``.
    """
    release = inputs.read_release(spark, filings)
    snapshot = inputs.read_snapshot(spark, raw)
    prior_attempts = inputs.read_block_attempts(spark, attempts)
    live_responses = inputs.read_live_responses(spark, responses)
    paths_by_role = {
        "filings": [filings],
        "raw": [raw],
        "attempts": [attempts],
        "responses": [responses],
    }
    settings = {
        "inputs": inputs_identity(spark, paths_by_role),
        "since": since,
        "base_url": base_url,
    }
    run = Run.open(spark, output, settings, resume)
    unresolved = blocks.find_unresolved_blocks(release, snapshot, since)
    selection = run.table(
        SELECTION, partial(blocks.pending_blocks, unresolved, prior_attempts)
    )

    observation_log, result_log = _open_live_logs(run)
    result_log.add(0, prior_attempts)
    retry_rounds = range(1, MAX_ATTEMPTS + 1)
    for retry in retry_rounds:
        if not (observation_log.has(retry) and result_log.has(retry)):
            history = result_log.read(range(retry))
            pending = materialize(
                blocks.pending_blocks(selection.select("source_file", "cik"), history),
                "blocks",
            )
            _log_search(
                LiveSearch(pending, snapshot, live_responses, base_url, retry),
                observation_log,
                result_log,
                retry,
                history,
            )
    _merge_logs(run, observation_log, result_log)
    new_attempts = result_log.read_numbered(retry_rounds).join(
        selection, col("block_name") == col("source_file")
    )
    count_columns = ("matched_rows", "missing_rows", "requests")
    return new_attempts.selectExpr(
        "block_name",
        "int(attempts + batch) AS attempt",
        *count_columns,
        "error AS failure",
    )


def queue_followup_headers(
    spark: SparkSession,
    raw: str,
    prior: str,
    attempts: str,
    output: str,
    *,
    live: Sequence[str] = (),
    headers: Sequence[str] = (),
) -> DataFrame:
    """Write a header queue of the filings left unresolved by contradictions or a missing live match.

    ``attempts`` is the attempt log of the live collection. The queue is the input to ``collect_header_evidence``.
    """
    logs = inputs.read_live_log(spark, live), inputs.read_header_log(spark, headers)
    evidence = Evidence(
        inputs.read_snapshot(spark, raw), inputs.read_prior(spark, prior), *logs
    )
    files.require_absent(spark, output)
    return write_complete(
        followups.build_followup_queue(
            evidence, inputs.read_block_attempts(spark, attempts)
        ),
        output,
    )


def collect_header_evidence(
    spark: SparkSession,
    queue: str,
    responses: str,
    output: str,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    resume: bool = False,
) -> DataFrame:
    """Process a queue of filing headers against stored responses and return all attempts.

    The queue is persisted to ``targets.parquet``. Attempts are appended to ``log/``, which serves as
    the checkpoint for resuming, and merged into ``observations.parquet`` at the end.
    """
    if max_attempts < 1:
        raise InputError(f"The attempt limit must be at least 1, not {max_attempts}")
    header_queue = inputs.read_header_queue(spark, queue)
    header_responses = inputs.read_header_responses(spark, responses)
    settings = {
        "queue": inputs_identity(spark, {"queue": [queue]}),
        "max_attempts": max_attempts,
    }
    run = Run.open(spark, output, settings, resume)
    targets = run.table("targets.parquet", partial(headers.targets, header_queue))
    log = BatchLog(spark, run.path("log"), schemas.to_ddl(headers.ATTEMPT_LOG_SCHEMA))
    if not run.has(OBSERVATIONS):
        log.append(
            headers.build_next_attempts(
                targets, header_responses, log.read(), lit("network"), max_attempts
            )
        )
    return run.table(OBSERVATIONS, log.read)


def merge_header_shards(
    spark: SparkSession, output: str, *, logs: Sequence[str]
) -> DataFrame:
    """Merge header logs of any schema version and column order into one typed table, keeping duplicates."""
    return write_complete(inputs.read_header_log(spark, logs), output)


def consolidate_header_evidence(
    spark: SparkSession,
    output: str,
    *,
    logs: Sequence[str] = (),
    responses: Sequence[str] = (),
) -> DataFrame:
    """Write header logs and unparsed responses as one deduplicated table for the next update."""
    parsed_responses = [
        headers.parse_responses(inputs.read_header_responses(spark, path))
        for path in responses
    ]
    return write_complete(
        consolidation.consolidate_headers(
            inputs.read_header_log(spark, logs), *parsed_responses
        ),
        output,
    )


def consolidate_live_evidence(
    spark: SparkSession, output: str, *, logs: Sequence[str]
) -> DataFrame:
    """Write live observation logs as one deduplicated table for the next update."""
    return write_complete(
        consolidation.consolidate_live(inputs.read_live_log(spark, logs)), output
    )


def _open_live_logs(run: Run) -> tuple[BatchLog, BatchLog]:
    return (
        BatchLog(
            run.spark,
            run.path("log/observations"),
            schemas.to_ddl(schemas.LIVE_OBSERVATIONS),
        ),
        BatchLog(
            run.spark, run.path("log/results"), schemas.to_ddl(schemas.BLOCK_ATTEMPTS)
        ),
    )


def _log_search(
    search: LiveSearch,
    observation_log: BatchLog,
    result_log: BatchLog,
    batch_id: int,
    history: DataFrame | None = None,
) -> None:
    """Append a search to both logs, timestamping each block's attempt after its ``history`` even under clock skew."""
    with hash_joins(result_log.spark):
        results, retrieved_at = (
            search.report().withColumnRenamed("failure", "error"),
            current_timestamp(),
        )
    if history is not None:
        lower_bounds = history.groupBy("block_name").agg(
            expr("max(retrieved_at) + INTERVAL 1 MICROSECOND AS earliest")
        )
        results = results.join(lower_bounds, "block_name", "left")
        retrieved_at = greatest(retrieved_at, "earliest")
    run_concurrently(
        results.sparkSession,
        partial(observation_log.add, batch_id, search.observations()),
        partial(
            result_log.add,
            batch_id,
            results.withColumn("retrieved_at", retrieved_at).select(
                *schemas.BLOCK_ATTEMPTS
            ),
        ),
    )


def _merge_logs(run: Run, observation_log: BatchLog, result_log: BatchLog) -> DataFrame:
    observations, _ = run_concurrently(
        run.spark,
        partial(run.table, OBSERVATIONS, observation_log.read),
        partial(
            run.table,
            RESULTS,
            lambda: blocks.get_latest_block_attempts(result_log.read()),
        ),
    )
    return observations


def _select_blocks(
    release: DataFrame, raw: DataFrame, since: date, size: int | None, seed: int
) -> DataFrame:
    if size is not None and size < 1:
        raise InputError(f"A sample needs at least 1 block, not {size}")
    unresolved = blocks.find_unresolved_blocks(release, raw, since)
    return (
        unresolved
        if size is None
        else sample_distinct(unresolved, "source_file", size, seed)
    )
