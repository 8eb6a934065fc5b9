"""Group companies connected by shared filings. Evidence propagates within each group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from filingtime.operators.components import connected_components
from filingtime.relational import lookup_join
from filingtime.sources.scratch import materialize


def find_cofiler_groups(raw: DataFrame) -> DataFrame:
    """Return each company with its group's minimum CIK, company count and filing count.

    Co-filers are linked to the filing's minimum CIK rather than pairwise, so the edge count is linear
    in the number of rows. Each filing is counted once for its group, under that same CIK.
    """
    listings = raw.filter("cik IS NOT NULL").select("cik", "accession_number")
    min_ciks = (
        listings.dropna().groupBy("accession_number").agg(F.min("cik").alias("owner"))
    )
    edges = (
        lookup_join(listings.distinct(), min_ciks, "accession_number")
        .groupBy("cik", "owner")
        .agg(count_if(expr("cik = owner")).alias("filings"))
    )
    edges = materialize(edges, "links")
    roots = connected_components(
        edges.filter("cik > owner").selectExpr("cik AS node", "owner AS lower")
    )
    members = (
        edges.groupBy("cik")
        .agg(F.sum("filings").alias("filings"))
        .join(roots.withColumnRenamed("node", "cik"), "cik", "left")
        .selectExpr("cik", "coalesce(lower, cik) AS group_cik", "filings")
    )
    members = materialize(members, "members")
    group_sizes = members.groupBy("group_cik").agg(
        count("*").alias("group_size"), F.sum("filings").alias("group_accessions")
    )
    return lookup_join(members, group_sizes, "group_cik", "inner").select(
        "cik", "group_cik", "group_size", "group_accessions"
    )
