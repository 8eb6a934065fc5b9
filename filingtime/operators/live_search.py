"""Finding a block's filings in stored responses of the live service.

Filings move between documents as a company files more. A search therefore reads the block's own
document and then, while something is missing, follows the company's *route*: its primary document
and the documents listed there, in order. The first unusable response ends the search.

Walking that route once per block would cost blocks times documents for a busy company. The route
is the same for all its blocks, so it is walked once per company, noting where it ends and at which
step each filing first shows. A block's search then follows from those two facts.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from filingtime.functions.json_text import (
    array_or_empty,
    parse_document,
    parse_objects,
    parse_shape,
    with_value,
)
from filingtime.functions.names import LIVE_BASE_URL, is_plain_name, primary_name
from filingtime.operators.blocks import select_target_rows
from filingtime.relational import (
    count_copies,
    expand_copies,
    join_to_explode,
    lookup_join,
    union_by_name,
)
from filingtime.session import run_concurrently
from filingtime.sources.schemas import LIVE_OBSERVATIONS
from filingtime.sources.scratch import materialize

_ARRAYS = "accessionNumber array<string>, acceptanceDateTime array<string>"
_FIELDS = f"filings struct<recent struct<{_ARRAYS}>, files array<string>>, {_ARRAYS}"


def select_response_per_url(responses: DataFrame, turn: int | None = None) -> DataFrame:
    """The ``response_id`` that answers for each URL: its newest, or the last of its first ``turn``."""
    stored = responses.select("source_url", "retrieved_at", "response_id")
    if turn is not None:
        position = row_number().over(
            Window.partitionBy("source_url").orderBy("retrieved_at", "response_id")
        )
        stored = stored.withColumn("turn", position).filter(col("turn") <= turn)
    newest = F.max(struct("retrieved_at", "response_id"))["response_id"]
    return stored.groupBy("source_url").agg(newest.alias("response_id"))


def parse_selected_responses(responses: DataFrame, chosen: DataFrame) -> DataFrame:
    """The responses whose ids are ``chosen``, cut down to what a search needs. No others are parsed.

    ``accessions`` and ``clocks`` are its two filing arrays, ``listed`` its plain history names, and
    ``failure`` says why it cannot be used, if so.
    """
    body = col("body")
    parsed = responses.join(chosen, "response_id", "left_semi").withColumn(
        "document", parse_document(body, _FIELDS)
    )
    arrays = coalesce(
        "document.filings.recent",
        struct("document.accessionNumber", "document.acceptanceDateTime"),
    )
    shapes = parse_shape(body, "filings struct<files array<string>>")["filings"][
        "files"
    ]
    names = transform(
        parse_objects(col("document.filings.files"), shapes), lambda ref: ref["name"]
    )
    accessions = array_or_empty(col("arrays.accessionNumber"))
    clocks = array_or_empty(col("arrays.acceptanceDateTime"))
    failure = (
        when(isnotnull("error"), "request_failed")
        .when(isnull("document"), "bad_json")
        .when(size(accessions) != size(clocks), "unequal_arrays")
    )
    content = struct(
        "retrieved_at",
        failure.alias("failure"),
        accessions.alias("accessions"),
        clocks.alias("clocks"),
        F.filter(names, is_plain_name).alias("listed"),
    )
    return (
        parsed.withColumn("arrays", arrays)
        .select("source_url", content.alias("content"))
        .groupBy("source_url")
        .agg(any_value("content").alias("content"))
        .select("source_url", "content.*")
    )


@dataclass(frozen=True)
class LiveSearch:
    """The search for the snapshot rows of ``blocks``, which is read often and should be stored.

    With a ``turn``, each document is seen as in its response of that number, and else as in its newest.
    """

    blocks: DataFrame
    raw: DataFrame
    responses: DataFrame
    base_url: str = LIVE_BASE_URL
    turn: int | None = None

    def observations(self) -> DataFrame:
        """One row per wanted row that was found, with the clock text that the service shows."""
        return expand_copies(self._findings.filter("step IS NOT NULL")).select(
            *LIVE_OBSERVATIONS
        )

    def report(self) -> DataFrame:
        """Per block: rows found and missing, documents consulted, and what cut the search short."""
        found = self._findings.groupBy("source_file").agg(
            expr("sum(if(step IS NULL, 0, copies)) AS matched_rows"),
            expr("sum(if(step IS NULL, copies, 0)) AS missing_rows"),
            F.max("step").alias("deepest_step"),
        )
        last_step = "CASE WHEN own_failure IS NOT NULL THEN 0 WHEN missing_rows = 0 THEN deepest_step ELSE end_step END"
        return (
            self._searches.join(found, "source_file", "left")
            .fillna(0, ["matched_rows", "missing_rows", "deepest_step"])
            .withColumn("last_step", expr(last_step))
            .selectExpr(
                "source_file AS block_name",
                "matched_rows",
                "missing_rows",
                "1L + last_step - size(filter(coalesce(own_steps, array()), step -> step <= last_step)) AS requests",
                "coalesce(own_failure, if(missing_rows > 0, end_failure, NULL)) AS failure",
            )
        )

    @cached_property
    def _first_documents(self) -> DataFrame:
        """The blocks' own documents and their companies' primaries."""
        names = explode(array("source_file", primary_name(col("cik"))))
        return self._read(
            self.blocks.select(names.alias("name")).select(
                self._url("name").alias("source_url")
            )
        )

    @cached_property
    def _documents(self) -> DataFrame:
        """All that a search may consult: ``_first_documents`` and those that they list."""
        first = self._first_documents
        listed = first.select(
            explode(transform("listed", self._url)).alias("source_url")
        ).distinct()
        return union_by_name(
            [first, self._read(listed.join(first, "source_url", "left_anti"))]
        )

    @cached_property
    def _routes(self) -> DataFrame:
        """Per company and document on its route: the ``steps`` (from 1) that consult it.

        Arrays of unequal length end the route at the primary, and only skip any other document.
        """
        companies = self.blocks.filter("cik IS NOT NULL").select("cik").distinct()
        primaries = companies.withColumn(
            "source_url", self._url(primary_name(col("cik")))
        )
        urls = array_prepend(
            transform(array_or_empty(col("listed")), self._url), col("source_url")
        )
        routes = (
            primaries.join(
                self._documents.select("source_url", "listed"), "source_url", "left"
            )
            .select("cik", posexplode(urls).alias("position", "source_url"))
            .groupBy("cik", "source_url")
            .agg(
                expr("collect_list(position + 1) AS steps"),
                expr("min(position + 1) AS step"),
            )
            .transform(self._with_failure)
            .withColumn(
                "ends",
                expr(
                    "failure IS NOT NULL AND (failure <> 'unequal_arrays' OR step = 1)"
                ),
            )
        )
        return materialize(routes, "routes")

    @cached_property
    def _searches(self) -> DataFrame:
        """Per block: whether its own document fails, where its route ends, and the steps it skips."""
        ends = self._routes.groupBy("cik").agg(
            expr(
                "coalesce(min(if(ends, step, NULL)), max(array_max(steps))) AS end_step"
            ),
            expr("min_by(failure, if(ends, step, NULL)) AS end_failure"),
        )
        own = self._with_failure(
            self.blocks.select(
                "source_file", "cik", self._url("source_file").alias("source_url")
            )
        )
        searches = lookup_join(
            own.withColumnRenamed("failure", "own_failure"), ends, "cik"
        ).join(
            self._routes.selectExpr("cik", "source_url", "steps AS own_steps"),
            ["cik", "source_url"],
            "left",
        )
        return materialize(searches, "searches")

    @cached_property
    def _findings(self) -> DataFrame:
        """Each distinct wanted row with its entry and the ``step`` that found it: 0 in its own document."""
        running, wanted = run_concurrently(
            self.raw.sparkSession,
            lambda: self._searches.filter("own_failure IS NULL"),
            lambda: count_copies(select_target_rows(self.raw, self.blocks)),
        )
        own_documents = running.selectExpr(
            "source_file", "source_url", "0 AS step"
        ).join(self._documents, "source_url")
        own_entries = _explode_listings(
            own_documents, "source_file", _deduplicate_listings()
        )
        rows = lookup_join(wanted, own_entries, ("source_file", "accession_number"))
        rows = materialize(rows.select(*wanted.columns, "entry.*"), "findings")
        missing = rows.filter("step IS NULL").select(*wanted.columns)
        missing = materialize(
            lookup_join(
                missing, running.select("source_file", "end_step"), "source_file"
            ),
            "missing",
        )
        return union_by_name(
            [rows.filter("step IS NOT NULL"), self._follow_routes(missing)]
        )

    def _follow_routes(self, missing: DataFrame) -> DataFrame:
        """The findings for rows that their own document lacks, each sought up to its ``end_step``."""
        filing = ("cik", "accession_number")
        sought = missing.filter("end_step IS NOT NULL").select(*filing)
        steps = self._routes.filter("failure IS NULL").select(
            "cik", "source_url", "step"
        )
        steps = lookup_join(steps, sought.select("cik").distinct(), "cik", "left_semi")
        consulted = join_to_explode(
            steps, self._documents, "source_url", size("accessions")
        )
        entries = lookup_join(
            _explode_listings(consulted, "cik", _listings()),
            sought.distinct(),
            filing,
            "left_semi",
        )
        first = entries.groupBy(*filing).agg(F.min("entry").alias("entry"))
        rows = lookup_join(missing, first, filing).withColumn(
            "entry", expr("if(entry.step <= end_step, entry, NULL)")
        )
        return materialize(
            rows.select(*missing.columns, "entry.*").drop("end_step"), "findings"
        )

    def _read(self, urls: DataFrame) -> DataFrame:
        answers = select_response_per_url(self.responses, self.turn).join(
            urls, "source_url", "left_semi"
        )
        # Once written, the ids have a known size, and a few are joined without shuffling any body.
        chosen = materialize(answers.select("response_id"), "responses")
        return materialize(
            parse_selected_responses(self.responses, chosen), "documents"
        )

    def _with_failure(self, requests: DataFrame) -> DataFrame:
        outcomes = self._documents.selectExpr(
            "source_url", "failure", "true AS answered"
        )
        failure = expr("if(answered, failure, 'no_response')")
        return (
            lookup_join(requests, outcomes, "source_url")
            .withColumn("failure", failure)
            .drop("answered")
        )

    def _url(self, name: Column | str) -> Column:
        return concat(lit(self.base_url), name)


def _explode_listings(consulted: DataFrame, owner: str, listings: Column) -> DataFrame:
    """One row for each of the documents' ``listings``, with an ``entry`` that sorts in the order they are read."""
    entry = "struct(step, position, source_url, retrieved_at, acceptance_datetime_text) AS entry"
    return consulted.select("*", inline(listings)).selectExpr(
        owner, "accession_number", entry
    )


def _listings() -> Column:
    """A usable document's accessions, each with its position and clock text."""
    length = size("accessions")
    listings = arrays_zip(
        col("accessions").alias("accession_number"),
        sequence(lit(0), length - 1).alias("position"),
        col("clocks").alias("acceptance_datetime_text"),
    )
    return when(length > 0, listings)


def _deduplicate_listings() -> Column:
    """The last of a document's ``_listings`` of each accession. Only a document with repeats is sorted."""

    def last_of_runs(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda this, at: ~this.accession_number.eqNullSafe(
                get(ordered, at + 1).accession_number
            ),
        )

    has_repeats = size(array_distinct("accessions")) < size("accessions")
    return when(
        has_repeats, with_value(sort_array(_listings()), last_of_runs)
    ).otherwise(_listings())
