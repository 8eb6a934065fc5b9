"""Main text extraction from web pages by site template removal (Gibson, Punera and Tomkins, 2005).

Tasks hash every element subtree of a page (``html_blocks.py``). Spark counts the hashes per host and
treats subtrees found on many of a host's pages as its template. Boilerplate that varies between
pages, such as ads and reader comments, never recurs and is identified by its markup instead.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract,
    when,
    xxhash64,
)
from xxhash import xxh3_64_digest

from filingtime.llm.batches import decode_utf8, split_batches
from filingtime.llm.columns import text_bytes, text_or_empty
from filingtime.llm.html_blocks import Page
from filingtime.relational import lookup_join
from filingtime.sources.scratch import Workspace, materialize

MIN_PAGES = 4
MIN_SHARE = 0.3
MIN_SHARE_IN_ARTICLE = 0.9

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_BATCH_BYTES = 1 << 21


def extract_main_text(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
    min_share_in_article: float = MIN_SHARE_IN_ARTICLE,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template`` (subtrees removed) for each row of ``pages``.

    A subtree is part of the template if it appears on at least ``min_pages`` and ``min_share`` of its
    host's pages. Articles sometimes quote the same sentences, so within article markup the thresholds
    are ``2 * min_pages`` and ``min_share_in_article``. Pages are deduplicated by main text before
    counting, so an article served under many URLs is not mistaken for a template.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. Null or empty ``html`` gives empty text, and long pages are not truncated. Pages
    without a host have no template. Null and duplicate ids are preserved, other columns are ignored,
    and empty input gives empty output.
    """
    host = regexp_extract(lower(text_or_empty("url")), _HOST, 1)
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_bytes("html").alias("html"),
        when(host != "", xxhash64(host)).alias("host"),
        xxhash64("page_id", host, text_bytes("html")).alias("key"),
    )
    with Workspace(pages.sparkSession) as workspace:
        pages_with_host = keyed_pages.filter("host IS NOT NULL").select(
            "key", "host", "html"
        )
        page_hashes = workspace.store(
            pages_with_host.mapInArrow(
                _hash_pages, "key long, host long, content binary, subtrees array<long>"
            )
        )
        distinct_pages = page_hashes.groupBy("host", "content").agg(
            F.min("subtrees").alias("subtrees")
        )
        frequent_subtrees = (
            distinct_pages.select("host", explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .agg(count("*").alias("pages"))
            .filter(col("pages") >= min_pages)
        )
        article_threshold = greatest(
            lit(2 * min_pages), min_share_in_article * col("count")
        )
        threshold = when(col("subtree") % 2 == 1, article_threshold).otherwise(
            min_share * col("count")
        )
        templates = lookup_join(
            frequent_subtrees, distinct_pages.groupBy("host").count(), "host"
        ).filter(col("pages") >= threshold)
        templates = workspace.store(templates.select("host", "subtree"))

        page_subtrees = page_hashes.select(
            "key", "host", explode("subtrees").alias("subtree")
        )
        page_templates = lookup_join(
            page_subtrees, templates, ["host", "subtree"], "left_semi"
        ).groupBy("key")
        page_templates = materialize(
            page_templates.agg(collect_set("subtree").alias("template")), "templates"
        )
    annotated_pages = lookup_join(keyed_pages, page_templates, "key").select(
        "page_id", "url", "html", "template"
    )
    return annotated_pages.mapInArrow(
        _strip_templates, "page_id long, url string, text string, n_template long"
    )


def _hash_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", _BATCH_BYTES):
        pages = map(Page, decode_utf8(batch["html"]))
        content_hashes, subtree_hashes = zip(
            *(
                (xxh3_64_digest(page.main_text().encode()), page.subtrees())
                for page in pages
            )
        )
        hash_columns = {
            "content": pa.array(content_hashes, pa.binary()),
            "subtrees": pa.array(subtree_hashes, pa.list_(pa.int64())),
        }
        yield pa.record_batch(
            {"key": batch["key"], "host": batch["host"]} | hash_columns
        )


def _strip_templates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", _BATCH_BYTES):
        templates = [set(template or ()) for template in batch["template"].to_pylist()]
        texts = [
            Page(html).main_text(template)
            for html, template in zip(decode_utf8(batch["html"]), templates)
        ]
        result_columns = {
            "text": texts,
            "n_template": [len(template) for template in templates],
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"]} | result_columns
        )
