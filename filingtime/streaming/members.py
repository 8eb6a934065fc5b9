"""Streaming ingestion of archive documents, which may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from filingtime.operators import documents, extraction
from filingtime.relational import union_by_name
from filingtime.session import run_concurrently
from filingtime.sources import schemas
from filingtime.sources.runs import BatchLog
from filingtime.sources.scratch import Workspace
from filingtime.streaming.base import FILES_PER_BATCH, drain, read_landing_stream

_FILINGS = {
    "cik": "bigint",
    **dict(schemas.FILING_FIELDS.values()),
    "source_file": "string",
    "other_fields": "map<string, string>",
}
_QUARANTINE = "member_name string, kind string, status string, body string"
_LINKS = "primary_name string, cik string, position int, member_name string"
_CONTENT = ("filing_arrays", "filing_rows")


def ingest_members(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the filings from new archive members to a stored table, and return that table.

    A referenced member's filings are written as soon as both it and its primary document have arrived.
    Documents are stored in ``documents/`` because streaming state would have to hold the whole archive.
    Links that arrive before their member are stored in ``waiting/``. A stream's schema is fixed, so
    unknown JSON keys go to the ``other_fields`` map. Invalid members go to ``quarantine/``.
    """
    parsed_df = documents.parse_members(
        read_landing_stream(spark, landing, schemas.ARCHIVE_MEMBERS, files_per_batch)
    ).select(
        "member_name", "kind", "status", "faulty_body", "cik", "history_refs", *_CONTENT
    )
    documents_log = BatchLog(spark, f"{output}/documents", parsed_df.schema)
    pending_links_log = BatchLog(spark, f"{output}/waiting", _LINKS)
    filings_log = BatchLog(spark, f"{output}/filings", schemas.to_ddl(_FILINGS))
    quarantine_log = BatchLog(spark, f"{output}/quarantine", _QUARANTINE)

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        new_docs_df = documents_log.add(batch, batch_df)
        # Usually only the current batch is missing, but this can rebuild the whole log from the documents.
        for batch_id in sorted(
            set(documents_log.batches()) - set(pending_links_log.batches())
        ):
            links_df = documents.extract_history_links(documents_log.read([batch_id]))
            pending_links_log.add(
                batch_id,
                links_df.join(
                    _read_through_batch(documents_log, batch_id),
                    "member_name",
                    "left_anti",
                ),
            )
        with Workspace(spark) as workspace:
            get_ready_sources = partial(
                _get_completed_contributions,
                workspace,
                documents_log,
                pending_links_log,
                batch,
            )
            run_concurrently(
                spark,
                lambda: filings_log.add(
                    batch, extraction.filings(get_ready_sources(), keep_others=True)
                ),
                partial(
                    quarantine_log.add,
                    batch,
                    documents.filter_invalid_documents(new_docs_df),
                ),
            )

    drain(parsed_df, write_batch, output)
    return filings_log.read()


def _get_completed_contributions(
    work: Workspace, stored: BatchLog, waiting: BatchLog, batch: int
) -> DataFrame:
    """Return the filing sources whose primary document and member are first both available in ``batch``.

    Matching reads only member names and pending links from earlier batches. Filing arrays are then
    read only for the batches and document kinds that have a match.
    """
    all_docs_df = _read_through_batch(stored, batch)
    new_docs_df = stored.read_numbered([batch])
    pending_links_df = waiting.read(
        batch_id for batch_id in waiting.batches() if batch_id < batch
    )
    matched_dfs = (
        links_df.join(members_df.select("member_name", "kind", "batch"), "member_name")
        for links_df, members_df in (
            (documents.extract_history_links(new_docs_df), all_docs_df),
            (pending_links_df, new_docs_df),
        )
    )
    resolved_links_df = work.store(union_by_name(matched_dfs))
    batch_ids, kinds = resolved_links_df.agg(
        collect_set("batch"), collect_set("kind")
    ).first()
    candidates_df = all_docs_df.filter(
        col("batch").isin(batch_ids) & col("kind").isin(kinds)
    )
    return union_by_name(
        [
            documents.get_primary_filing_sources(new_docs_df, *_CONTENT),
            documents.get_linked_filing_sources(
                resolved_links_df, candidates_df, *_CONTENT
            ),
        ]
    )


def _read_through_batch(log: BatchLog, batch: int) -> DataFrame:
    return log.read_numbered(
        [batch_id for batch_id in log.batches() if batch_id <= batch]
    )
