"""File names and URLs of source documents."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, replace, when

LIVE_BASE_URL = "https://data.filings.example/docs/"
HEADER_BASE_URL = "https://www.filings.example/data/"


def member_kind(name: Column) -> Column:
    """Classify a file as ``primary`` (a company's main document), ``history`` (its older filings) or ``other``."""
    return (
        when(~_is_document_name(name), "other")
        .when(name.contains("-submissions-"), "history")
        .otherwise("primary")
    )


def is_plain_name(name: Column) -> Column:
    """Return whether a listed file name is safe to append to the service's base URL."""
    return _is_document_name(name) & ~name.contains("/")


def primary_name(cik: Column) -> Column:
    """Build the file name of a company's primary document."""
    return format_string("CIK%010d.json", cik)


def header_url(
    cik: Column, accession: Column, base_url: str = HEADER_BASE_URL
) -> Column:
    """Build the URL of a filing's header. Returns null if ``cik`` is null."""
    directory_url = concat(
        lit(base_url), cik.cast("string"), lit("/"), replace(accession, lit("-"))
    )
    return concat(directory_url, lit("/"), accession, lit(".hdr.sgml"))


def is_well_formed_accession(accession: Column) -> Column:
    """Return whether an accession number matches the official format."""
    return accession.rlike(r"\A\d{10}-\d\d-\d{6}\z")


def _is_document_name(name: Column) -> Column:
    return name.startswith("CIK") & name.endswith(".json")
