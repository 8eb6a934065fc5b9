"""Build a partitioned filing index from a release for analytical queries."""

from pyspark.sql import DataFrame, SparkSession

from filingtime.operators.enrichment import filing_index
from filingtime.sources import schemas
from filingtime.sources.inputs import read_release
from filingtime.sources.tables import read_table, write_partitioned


def build_filing_index(
    spark: SparkSession, release: str, tickers: str, output: str
) -> DataFrame:
    """Write one row per filing in a release, with its filers and their tickers, partitioned by filing year.

    ``tickers`` is the path to the tickers table of an extracted archive. Fails if ``output`` already exists.
    """
    symbols = schemas.require_columns(
        read_table(spark, tickers),
        {"cik": "bigint", "ticker": "string"},
        f"tickers ({tickers})",
    )
    index = filing_index(read_release(spark, release), symbols)
    # Rebalancing writes a small partition as one file, and still splits a large one across many tasks.
    return write_partitioned(
        index.hint("rebalance", "filing_year"), output, "filing_year"
    )
