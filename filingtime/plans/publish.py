"""Jobs that update the current release: publishing a candidate and merging late-arriving headers."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from filingtime.errors import CandidateRejectedError, InputError
from filingtime.operators import correction, gates
from filingtime.sources.inputs import read_filings, read_header_log, with_status_columns
from filingtime.sources.release_store import ReleaseStore, StoredRelease
from filingtime.sources.scratch import materialize


def publish_release(spark: SparkSession, candidate: str, store: str) -> StoredRelease:
    """Validate a candidate and publish it as the current release of a store.

    If validation fails, raises ``CandidateRejectedError`` with reason ``columns``, ``not_instant`` or
    ``empty`` and leaves the store unchanged. Otherwise the current release becomes the previous one,
    and the old previous release is archived.
    """
    filings = read_filings(spark, candidate)
    release_store = ReleaseStore(spark, store)
    column_types = dict(filings.dtypes)
    if release_store.current and not gates.keeps_columns(
        column_types, release_store.current.identity.columns
    ):
        raise CandidateRejectedError(
            "columns", f"{candidate} drops or changes a column of the current release"
        )
    if not gates.holds_instants(column_types):
        raise CandidateRejectedError(
            "not_instant", f"acceptance_datetime of {candidate} is not an instant"
        )
    if filings.isEmpty():
        raise CandidateRejectedError("empty", f"{candidate} has no rows")
    return release_store.install(filings)


def merge_late_headers(
    spark: SparkSession, store: str, *, headers: Sequence[str]
) -> StoredRelease:
    """Upsert late-arriving headers into a new version of the current release, without a full rerun.

    Filings with conflicting headers are left unchanged and listed in the new version's
    ``header_conflicts`` table. The merge is idempotent: repeating it with the same headers adds no version.
    """
    release_store = ReleaseStore(spark, store)
    if release_store.current is None:
        raise InputError(f"{store} has no release to merge into")
    release = with_status_columns(release_store.current.read())
    claims = materialize(
        correction.aggregate_late_headers(release, read_header_log(spark, headers)),
        "header-claims",
    )
    conflicts = claims.filter("least_instant < greatest_instant")
    merged = correction.apply_late_headers(release, claims)
    return release_store.install(
        merged, {"header_conflicts": conflicts}, unless_same=True
    )
