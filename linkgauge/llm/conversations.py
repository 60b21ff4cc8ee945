"""Build a trie of conversation prefixes and measure how much text deduplicating shared prefixes would save.

Each prefix is identified by a 128-bit digest of running sums over its turns. A count-min sketch prefilters the digests.
An estimate of one guarantees that the prefix is unique to one conversation, so these *tail* nodes are emitted without
a shuffle. Only the remaining prefixes are shuffled and grouped exactly.

A node is *owned* by its member with the smallest id, and the nodes a conversation does not own form a prefix of its
path. A sum over a subtree is therefore a sum over the members of its root. As a result, a trie of any depth needs the
same few aggregations, all of which are combined map-side, no matter how many conversations share a node.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    greatest,
    length,
    lit,
    md5,
    sha2,
    shiftright,
    sort_array,
    unhex,
    when,
    xxhash64,
)

from linkgauge.execution import SizedTable, measure
from linkgauge.llm.count_min import count_keys, may_be_duplicate
from linkgauge.llm.tasks import Columns, as_columns, map_partitions, store
from linkgauge.operators.joins import lookup_join
from linkgauge.operators.ordering import running_sums

# If any conversation has more turns than this, the per-conversation windows are range-partitioned across tasks.
WINDOW_TURNS = 100_000
# Each lane sums 32-bit hashes, so the sums cannot overflow.
DIGEST_LANES = 4
PAGE_ID_BITS = 14
DIGESTS_PER_BATCH = 10_000

TURN_ORDER = ("turn", "role", "text")
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

RunningSumsFn = Callable[[DataFrame, Sequence[str], Mapping[str, Column]], DataFrame]


class PrefixTrie(NamedTuple):
    """Trie nodes, split into aggregated nodes (``grouped``) and nodes known to be unique (``tails``).

    Both have the digest column ``node`` and ``NODE_COLUMNS``. A node represents the first ``depth`` turns of its
    smallest member ``conv_id``, and its parent the first ``depth - 1`` turns of ``parent_conv_id``. ``n_convs`` and
    ``n_children`` count its members and children. ``n_leaves`` and ``saved_tokens`` count the leaves and duplicated
    code points in its subtree, including the node itself. ``ends`` lists the ``conv_id``s ending at each grouped node.
    """

    grouped: DataFrame
    tails: DataFrame
    ends: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self.grouped.unionByName(self.tails)


def number_turns(turns_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``role``, ``text`` and a 1-based ``depth``, ordered by ``turn`` (nulls first), role and text.

    Null roles and texts become empty strings. Rows with a null ``conv_id`` are dropped.
    """
    cleaned_df = _clean_turns(turns_df)
    numbered_df = _choose_running_sums(cleaned_df)(
        cleaned_df, TURN_ORDER, {"depth": lit(1)}
    )
    return numbered_df.select("conv_id", "depth", "role", "text")


def build_prefix_trie(
    turns_df: DataFrame, conversations_df: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id``, ``turn``, ``role`` and ``text`` rows, with an empty root at depth 0.

    Turns are compared by role and full text, regardless of length, treating null as empty. They are ordered by ``turn``
    (nulls first), with ties broken by role and the SHA-256 of the text. Duplicate rows count as separate turns, and
    rows with a null ``conv_id`` are dropped. Every ``conv_id`` in ``conversations_df`` is a member of the root, even if
    it has no turns. If there are no conversations, the trie is empty. Other columns are ignored.
    """
    prefixes_df = _compute_prefix_digests(turns_df)
    sketch = count_keys(prefixes_df, col("node"))
    flagged_df = prefixes_df.withColumn(
        "is_shared", may_be_duplicate(sketch, col("node"))
    )
    # The first node of a tail is excluded because it still needs a join to look up its parent's owner.
    is_deep_tail = (
        ~col("is_shared")
        & (col("depth") > 1)
        & ~may_be_duplicate(sketch, col("parent"))
    )
    upper_trie_df = store(
        flagged_df.filter(~is_deep_tail).unionByName(
            _build_root_rows(prefixes_df, conversations_df)
        )
    )

    shared_df = upper_trie_df.filter("is_shared")
    owners = measure(
        shared_df.groupBy("node").agg(
            F.min("conv_id").alias("owner"), bool_and("is_last").alias("is_leaf")
        )
    )
    parent_owners = owners._replace(
        frame=owners.frame.select(col("node").alias("parent"), "owner")
    )

    def add_parent_conv_id(nodes_df: DataFrame) -> DataFrame:
        parent_owner = when(col("depth") > 0, coalesce("owner", "conv_id"))
        return lookup_join(nodes_df, parent_owners, ["parent"], ["node"]).withColumn(
            "parent_conv_id", parent_owner
        )

    deep_tails_df = flagged_df.filter(is_deep_tail).withColumn(
        "parent_conv_id", col("conv_id")
    )
    tails_df = _to_tail_nodes(
        add_parent_conv_id(upper_trie_df.filter(~col("is_shared")))
    ).unionByName(_to_tail_nodes(deep_tails_df))
    grouped_df = add_parent_conv_id(_aggregate_node_members(shared_df, owners)).select(
        "node", *NODE_COLUMNS
    )
    return PrefixTrie(
        grouped_df, tails_df, shared_df.filter("is_last").select("node", "conv_id")
    )


def add_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return all nodes with ``ends_sha256``, the hash of the sorted, comma-separated ids that end at each node.

    Pages of ids are sorted and concatenated in parallel. Only the hashing, which is sequential, streams through a
    single task per node.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    pages_df = trie.ends.groupBy(
        "node", shiftright("conv_id", PAGE_ID_BITS).alias("page")
    ).agg(joined_ids.alias("ids"))
    sorted_pages_df = (
        pages_df.repartition("node")
        .sortWithinPartitions("node", "page")
        .select("node", "ids")
    )
    digests_df = map_partitions(
        sorted_pages_df, _hash_pages, "node binary, ends_sha256 string"
    )
    grouped_df = trie.grouped.join(digests_df, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
    leaf_conv_id = when(
        col("n_children") == 0, col("conv_id").cast("string")
    ).otherwise("")
    return grouped_df.unionByName(
        trie.tails.withColumn("ends_sha256", sha2(leaf_conv_id, 256))
    )


def _clean_turns(turns_df: DataFrame) -> DataFrame:
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    return turns_df.select(col("conv_id").cast("long"), "turn", *filled_cols).filter(
        col("conv_id").isNotNull()
    )


def _choose_running_sums(turns_df: DataFrame) -> RunningSumsFn:
    """Use window functions unless a conversation is too long for one task. Both strategies return the same sums."""
    if turns_df.groupBy("conv_id").count().filter(col("count") > WINDOW_TURNS).count():
        return partial(running_sums, group_by=["conv_id"])

    def add_window_sums(
        df: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column]
    ) -> DataFrame:
        window = Window.partitionBy("conv_id").orderBy(*order_by)
        frame_ends = {"": Window.currentRow, "_total": Window.unboundedFollowing}
        frames = {
            suffix: window.rowsBetween(Window.unboundedPreceding, end)
            for suffix, end in frame_ends.items()
        }
        return df.withColumns(
            {
                name + suffix: F.sum(amounts[name]).over(frame)
                for name in amounts
                for suffix, frame in frames.items()
            }
        )

    return add_window_sums


def _compute_prefix_digests(turns_df: DataFrame) -> DataFrame:
    """Return one row per turn with the digests of its prefix and parent prefix. Raw text is never shuffled."""
    text_hash = unhex(sha2("text", 256))
    n_chars = length("text").cast("long")
    hashed_df = store(
        _clean_turns(turns_df).withColumns({"text": text_hash, "n_chars": n_chars})
    )
    add_running_sums = _choose_running_sums(hashed_df)
    lane_hashes = {
        f"lane_{n}": shiftright(xxhash64(lit(n), "depth", "role", "text"), 32)
        for n in range(DIGEST_LANES)
    }
    numbered_df = add_running_sums(hashed_df, TURN_ORDER, {"depth": lit(1)})
    summed_df = add_running_sums(
        numbered_df, ["depth"], lane_hashes | {"chars_so_far": col("n_chars")}
    )
    return store(
        summed_df.select(
            "conv_id",
            "depth",
            _digest([col(lane) for lane in lane_hashes]).alias("node"),
            _digest(
                [col(lane) - turn_hash for lane, turn_hash in lane_hashes.items()]
            ).alias("parent"),
            "n_chars",
            (col("chars_so_far") - col("n_chars")).alias("chars_before"),
            (col("depth") == col("depth_total")).alias("is_last"),
        )
    )


def _digest(lanes: Sequence[Column]) -> Column:
    return unhex(md5(concat_ws(",", *lanes)))


def _build_root_rows(
    prefixes_df: DataFrame, conversations_df: DataFrame | None
) -> DataFrame:
    """Return a depth-0 row for each conversation. The root is always marked as shared, so it skips the sketch."""
    members_df = prefixes_df.filter(col("depth") == 1).select(
        "conv_id", lit(False).alias("is_last")
    )
    if conversations_df is not None:
        conv_ids_df = conversations_df.select(
            col("conv_id").cast("long"), lit(True)
        ).dropna()
        members_df = (
            members_df.union(conv_ids_df)
            .groupBy("conv_id")
            .agg(bool_and("is_last").alias("is_last"))
        )
    root_cols = {
        "node": _digest([lit(0)] * DIGEST_LANES),
        "parent": lit(None).cast("binary"),
        "is_shared": lit(True),
    }
    return members_df.withColumns(
        root_cols
        | dict.fromkeys(("depth", "n_chars", "chars_before"), lit(0).cast("long"))
    )


def _aggregate_node_members(shared_df: DataFrame, owners: SizedTable) -> DataFrame:
    """Aggregate each node's statistics from its members.

    A member contributes the child and leaf it owns, plus the text it does not own in the node's subtree.
    """
    is_non_owner = col("owner") != col("conv_id")
    path_stats_df = (
        lookup_join(shared_df, owners, ["node"], ["conv_id"])
        .groupBy("conv_id")
        .agg(
            count_if(is_non_owner).alias("first_owned"),
            F.sum(when(is_non_owner, col("n_chars")).otherwise(0)).alias(
                "chars_borrowed"
            ),
            bool_and(~col("is_last") | (col("is_leaf") & ~is_non_owner)).alias(
                "owns_leaf"
            ),
        )
    )
    return (
        lookup_join(shared_df, path_stats_df, ["conv_id"], ["depth"])
        .groupBy("node", "parent", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            count_if(~col("is_last") & (col("depth") + 1 >= col("first_owned"))).alias(
                "n_children"
            ),
            count_if("owns_leaf").alias("n_leaves"),
            F.sum(greatest(col("chars_borrowed") - col("chars_before"), lit(0))).alias(
                "saved_tokens"
            ),
        )
    )


def _to_tail_nodes(prefixes_df: DataFrame) -> DataFrame:
    counts = {
        "n_convs": lit(1),
        "n_children": ~col("is_last"),
        "n_leaves": lit(1),
        "saved_tokens": lit(0),
    }
    return prefixes_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    ).select("node", *NODE_COLUMNS)


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def hash_ids(pages: Iterator[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256()
        for index, (_, ids) in enumerate(pages):
            hasher.update((f",{ids}" if index else ids).encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    node_digests = (
        (node, hash_ids(pages))
        for node, pages in itertools.groupby(rows, lambda row: row[0])
    )
    return map(as_columns, itertools.batched(node_digests, DIGESTS_PER_BATCH))
