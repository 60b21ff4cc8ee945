"""Extract the main text of web pages using a wrapper inferred for each host from all of its pages.

Generalising two wrappers yields another wrapper, so inference is an aggregation. Tasks first pre-aggregate pages
with the same pattern expression. Successive shuffles then reduce each host's expressions into fewer groups, so a
skewed host with a third of all pages is spread over many tasks, each holding at most two wrappers at a time. Each
group is reduced in a fixed order, so the result does not depend on the input partitioning.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, lower, nullif, pmod, regexp_extract

from linkgauge.llm.articles import extract_article_text, compute_node_weights
from linkgauge.llm.markup import tokenize_html
from linkgauge.llm.tasks import Columns, as_columns, map_batches, map_partitions
from linkgauge.llm.wrappers import (
    Pattern,
    from_json,
    generalize,
    build_page_pattern,
    to_json,
    prune_wrapper,
)
from linkgauge.operators.joins import lookup_join

GROUPS_PER_HOST = (1_024, 1)
WRAPPERS_PER_BATCH = 256

WRAPPER_SCHEMA = "host string, shape long, wrapper string"
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]+)"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` of ``url``, serialized in the JSON format of :mod:`linkgauge.llm.wrappers`."""
    wrappers = map_batches(
        _add_host(pages).select("host", "html").dropna(),
        _merge_equal_shapes,
        WRAPPER_SCHEMA,
    )
    for n_groups in GROUPS_PER_HOST:
        grouped_df = wrappers.select(
            "host", pmod("shape", lit(n_groups)).alias("group"), "shape", "wrapper"
        )
        sorted_df = grouped_df.repartition("host", "group").sortWithinPartitions(
            "host", "group", "shape"
        )
        wrappers = map_partitions(sorted_df, _merge_wrapper_groups, WRAPPER_SCHEMA)
    return wrappers.drop("shape")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace is collapsed, and text blocks are joined with single spaces. A null
    page or one without an article yields an empty string. A page with no url, or whose host has no wrapper, uses its
    own pattern as the wrapper. If ``wrappers`` is omitted, they are inferred from ``pages``. Page length and nesting
    depth are unlimited. Duplicate rows are preserved, empty input yields empty output, and other columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    joined_df = lookup_join(_add_host(pages), wrappers, ["host"], ["page_id", "url"])
    text_df = map_batches(
        joined_df, _extract_batch, "page_id long, url string, text string"
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def _add_host(pages: DataFrame) -> DataFrame:
    host = nullif(regexp_extract(lower("url"), HOST_PATTERN, 1), lit(""))
    return pages.select(col("page_id").cast("long"), "url", "html", host.alias("host"))


def _merge_equal_shapes(batch: pa.RecordBatch) -> Columns:
    merged: dict[tuple[str, int], Pattern] = {}
    for host, html in zip(
        batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
    ):
        pattern, _ = build_page_pattern(tokenize_html(html))
        key = host, xxhash.xxh3_64_intdigest(pattern.expression().encode()) >> 1
        merged[key] = (
            _merge_wrapper_counts(merged[key], pattern) if key in merged else pattern
        )
    return (
        [host for host, _ in merged],
        [shape for _, shape in merged],
        list(map(to_json, merged.values())),
    )


def _merge_wrapper_counts(total: Pattern, more: Pattern) -> Pattern:
    """Merge the counts of two wrappers with the same expression. This needs no alignment and is order-independent."""
    for target_node, source_node in zip(total.walk(), more.walk(), strict=True):
        target_node.count_in(source_node)
    return total


def _merge_wrapper_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def merge_group(rows: Iterator[tuple[str, int, int, str]]) -> str:
        by_shape = itertools.groupby(rows, lambda row: row[2])
        shape_wrappers = (
            prune_wrapper(
                reduce(_merge_wrapper_counts, (from_json(row[3]) for row in shape_rows))
            )
            for _, shape_rows in by_shape
        )
        return to_json(
            reduce(
                lambda acc, wrapper: prune_wrapper(generalize(acc, wrapper)),
                shape_wrappers,
            )
        )

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    merged_rows = (
        (*key, merge_group(group_rows))
        for key, group_rows in itertools.groupby(rows, lambda row: row[:2])
    )
    return map(as_columns, itertools.batched(merged_rows, WRAPPERS_PER_BATCH))


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    """Extract article text in host order, so each wrapper is deserialized and weighted only once per batch."""
    batch = batch.sort_by("host")
    texts = []
    for wrapper_json, group_rows in itertools.groupby(
        batch.select(["wrapper", "html"]).to_pylist(), lambda row: row["wrapper"]
    ):
        wrapper = wrapper_json and from_json(wrapper_json)
        weights = wrapper and compute_node_weights(wrapper)
        for row in group_rows:
            page, blocks = build_page_pattern(tokenize_html(row["html"] or ""))
            texts.append(
                extract_article_text(
                    page, blocks, wrapper or page, weights or compute_node_weights(page)
                )
            )
    return batch["page_id"], batch["url"], texts
