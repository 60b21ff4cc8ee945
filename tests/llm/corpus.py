"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkgauge.execution import create_local_dataframe

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "count rank node root shard spans score ids place block weight doc key word row tile a.b".split()
SYLLABLES = {"aa": "ba ko li mu ne".split(), "bb": "sch ür tz ach pf".split()}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )


def prose(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = tuple("ba ko li mu ne ra si tu".split()),
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(language: str, seed: int, n_words: int = 200) -> str:
    return " ".join(prose(seed, n_words, SYLLABLES[language]))


def reference_connected_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in ids}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots
