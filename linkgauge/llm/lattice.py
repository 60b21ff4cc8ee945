"""Segment words into pieces with DataFrames: explode substrings, join the piece table, and run Viterbi per word."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    flatten,
    greatest,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from linkgauge.execution import get_shuffle_partitions, create_local_dataframe
from linkgauge.llm.expressions import empty_array
from linkgauge.llm.pieces import PIECE_SCHEMA, PieceModel
from linkgauge.llm.tasks import store

# Sentinel edge that ends at position 0 of every word.
INITIAL_EDGE = {"end": 0, "start": -1, "state": -1, "score": 0}

# A fold copies its accumulator at every step, so longer words are processed in chunks of this many characters.
CHUNK_CHARS = 64
# Maximum number of a word's chunks whose edges are collected into one row.
STRETCHES_PER_PASS = 1_024
# Sized so a task can sort its edges in memory, at about three 100-byte edges per character.
CHARS_PER_TASK = 500_000


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return the piece ``ids`` for each non-empty ``word`` in a materialized table, keyed by its unique ``word_id``.

    The fold keeps the best incoming edge for each position so far, in reverse order. Edges are sorted by end position
    and then longest first, so the longest wins ties. Words are repartitioned before being exploded into substrings.
    """
    n_chars = length("word")
    total_chars, max_chars = words.agg(
        zeroifnull(F.sum(n_chars)), zeroifnull(F.max(n_chars))
    ).first()
    n_partitions = max(
        math.ceil(total_chars / CHARS_PER_TASK),
        get_shuffle_partitions(words.sparkSession),
    )
    edges = _build_lattice_edges(
        words.filter(n_chars <= CHUNK_CHARS).repartition(n_partitions, "word_id"), model
    )
    lattices = edges.groupBy("word_id").agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    relax = _relax_by_merge_order if model.is_bpe else _relax_by_score
    path = aggregate(
        "edges",
        _initial_best_edges(edges),
        relax,
        lambda best: _backtrack(best, best[0]),
    )
    segmented = lattices.select(
        "word_id", _path_to_token_ids(path.id, model).alias("ids")
    )
    if max_chars <= CHUNK_CHARS:
        return segmented
    backpointers = _forward_pass_chunks(
        _split_into_chunks(words.filter(n_chars > CHUNK_CHARS), model, n_partitions),
        model,
    )
    return segmented.union(_backtrack_chunks(backpointers, model))


def _split_into_chunks(
    words: DataFrame, model: PieceModel, n_partitions: int
) -> DataFrame:
    """Split words into chunks, each with its index (``stretch``) and its offset in the word (``shift``).

    A chunk is prefixed with the previous chunk's last ``overlap`` characters, where its first edges may start.
    """
    max_overlap = model.longest - 1
    chunk_size = max(CHUNK_CHARS, max_overlap)
    split_words = words.withColumn(
        "parts", regexp_extract_all("word", lit(f"(?s).{{1,{chunk_size}}}"), 0)
    )
    overlapping_parts = zip_with(
        array_prepend("parts", ""),
        "parts",
        lambda previous, current: concat(right(previous, lit(max_overlap)), current),
    )
    chunks = split_words.select(
        "word_id", posexplode_outer(overlapping_parts).alias("stretch", "word")
    ).dropna()
    overlap = when(col("stretch") > 0, max_overlap).otherwise(0)
    with_offsets = chunks.withColumns(
        {"overlap": overlap, "shift": col("stretch") * chunk_size - overlap}
    )
    return store(with_offsets).repartition(n_partitions, "word_id", "stretch")


def _forward_pass_chunks(chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Return each position's best incoming edge as ``chosen``: one array per word and ``pass_no``, last chunk first.

    A chunk depends only on the best edges that end within one piece length of its start. These are carried across
    chunks and passes, so the result is the same as a single fold over the whole word.
    """
    edge = col("edge")
    shift = col("shift")
    relax = _relax_by_merge_order if model.is_bpe else _relax_by_score
    edges = _build_lattice_edges(chunks, model).filter(edge.end > col("overlap"))
    shifted_edge = edge.withField("end", edge.end + shift).withField(
        "start", edge.start + shift
    )
    lattices = edges.groupBy("word_id", "stretch").agg(
        sort_array(collect_list(shifted_edge)).alias("edges")
    )
    sorted_lattices = sort_array(collect_list(struct("stretch", "edges"))).edges

    def process_chunk(acc: Column, lattice: Column) -> Column:
        def finish(best: Column) -> Column:
            backpointers = _prepend(
                _make_path_step(best.end, best.start, best.id), acc.chosen
            )
            return struct(
                F.slice(best, 1, model.longest).alias("carried"),
                backpointers.alias("chosen"),
            )

        return aggregate(lattice, acc.carried, relax, finish)

    empty_backpointers = empty_array(
        "struct<end:array<int>,start:array<int>,id:array<bigint>>"
    )
    fold = aggregate(
        "lattices", struct("carried", empty_backpointers.alias("chosen")), process_chunk
    )
    carried = chunks.filter(col("stretch") == 0).select(
        "word_id", _initial_best_edges(edges).alias("carried")
    )
    passes = []
    for first_chunk in range(
        0, chunks.agg(F.max("stretch")).first()[0] + 1, STRETCHES_PER_PASS
    ):
        pass_lattices = lattices.filter(
            col("stretch").between(first_chunk, first_chunk + STRETCHES_PER_PASS - 1)
        )
        pass_input = (
            pass_lattices.groupBy("word_id")
            .agg(sorted_lattices.alias("lattices"))
            .join(carried.hint("shuffle_hash"), "word_id")
        )
        passes.append(
            store(
                pass_input.select(
                    "word_id", lit(len(passes)).alias("pass_no"), fold.alias("fold")
                )
            )
        )
        carried = passes[-1].select("word_id", "fold.carried")
    return reduce(DataFrame.union, passes).select("word_id", "pass_no", "fold.chosen")


def _backtrack_chunks(backpointers: DataFrame, model: PieceModel) -> DataFrame:
    """Backtrack from the end of each word, chunk by chunk. The backpointers take about 17 bytes per character."""

    def make_state(position: Column, *codes: Column) -> Column:
        return struct(
            position.alias("place"),
            concat(empty_array("bigint"), *codes).alias("codes"),
        )

    def backtrack_chunk(acc: Column, chunk: Column) -> Column:
        best = transform(
            chunk.end, lambda end, i: _make_path_step(end, chunk.start[i], chunk.id[i])
        )
        sentinel_edge = _make_path_step(acc.place, acc.place, lit(None).cast("long"))
        return _backtrack(
            best,
            sentinel_edge,
            lambda path: make_state(path[0].start, path.id, acc.codes),
        )

    def backtrack_pass(acc: Column, chunks: Column) -> Column:
        initial_state = make_state(acc.place)
        return aggregate(
            chunks,
            initial_state,
            backtrack_chunk,
            lambda state: make_state(state.place, state.codes, acc.codes),
        )

    reversed_passes = sort_array(
        collect_list(struct("pass_no", "chosen")), asc=False
    ).chosen
    words = backpointers.groupBy("word_id").agg(reversed_passes.alias("passes"))
    final_state = aggregate(
        "passes", make_state(col("passes")[0][0].end[0]), backtrack_pass
    )
    return words.select(
        "word_id", _path_to_token_ids(final_state.codes, model).alias("ids")
    )


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Build an edge per substring in the vocabulary. An unknown character gets its UTF-8 bytes as a negative ID."""
    start, end = col("start"), col("end")
    substrings = (
        words.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn(
            "start", explode(sequence(greatest(end - model.longest, lit(0)), end - 1))
        )
        .withColumn("piece", substr("word", start + 1, end - start))
    )
    # The piece table is safe to broadcast: its size depends on the vocabulary, not the corpus.
    piece_table = broadcast(
        create_local_dataframe(words.sparkSession, model.pieces, PIECE_SCHEMA)
    )
    matched = substrings.join(piece_table, "piece", "left").filter(
        col("id").isNotNull() | (end - start == 1)
    )

    def coalesce_with_unknown(name: str) -> Column:
        return coalesce(
            name,
            lit(getattr(model.unknown, name)).cast(piece_table.schema[name].dataType),
        ).alias(name)

    code = coalesce("id", -1 - conv(F.hex("piece"), 16, 10).cast("long")).alias("id")
    required_fields = ("state", "back", "low", "high") if model.is_bpe else ("score",)
    return matched.withColumn(
        "edge", struct(end, start, code, *map(coalesce_with_unknown, required_fields))
    )


def _initial_best_edges(edges: DataFrame) -> Column:
    """Return the initial Viterbi accumulator, which holds only the sentinel edge."""
    edge_schema = edges.schema["edge"].dataType
    return F.array(
        struct(
            *(
                lit(INITIAL_EDGE.get(field.name)).cast(field.dataType).alias(field.name)
                for field in edge_schema
            )
        )
    )


def _relax_by_score(best: Column, edge: Column) -> Column:
    """Keep the highest-scoring edge into each position, with its cumulative score. Any edge may follow any other."""
    path_score = best[best[0].end - edge.start].score + edge.score
    has_existing_edge = best[0].end == edge.end
    earlier_edges = when(has_existing_edge, F.slice(best, 2, size(best))).otherwise(
        best
    )
    updated = _prepend(edge.withField("score", path_score), earlier_edges)
    return when(has_existing_edge & (path_score <= best[0].score), best).otherwise(
        updated
    )


def _relax_by_merge_order(best: Column, edge: Column) -> Column:
    """Keep the first edge into each position that the BPE merge order allows, since all valid paths score the same."""
    previous_state = best[edge.back].state
    has_existing_edge = best[0].end == edge.end
    return when(
        has_existing_edge | (previous_state < edge.low) | (previous_state > edge.high),
        best,
    ).otherwise(_prepend(edge, best))


def _backtrack(
    best: Column, last_edge: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Return the best path ending in ``last_edge``, in text order."""

    def step(path: Column, edge: Column) -> Column:
        return when(edge.end == path[0].start, _prepend(edge, path)).otherwise(path)

    return aggregate(best, F.array(last_edge), step, finish)


def _make_path_step(end: Column, start: Column, code: Column) -> Column:
    return struct(end.alias("end"), start.alias("start"), code.alias("id"))


def _prepend(element: Column, array: Column) -> Column:
    return concat(F.array(element), array)


def _path_to_token_ids(codes: Column, model: PieceModel) -> Column:
    return flatten(transform(codes, lambda code: _code_to_token_ids(code, model)))


def _code_to_token_ids(code: Column, model: PieceModel) -> Column:
    """Return the piece ID, or the byte-fallback IDs of an unknown character. A sentinel edge yields no IDs."""

    def shift_bytes(shift: Column) -> Column:
        return call_function("shiftright", -1 - code, shift)

    shifts = F.filter(
        lit([24, 16, 8, 0]), lambda shift: (shift == 0) | (shift_bytes(shift) > 0)
    )
    byte_ids = transform(
        shifts,
        lambda shift: (model.first_byte_id + shift_bytes(shift) % 256).cast("int"),
    )
    return (
        when(code >= 0, F.array(code.cast("int")))
        .when(code < 0, byte_ids)
        .otherwise(empty_array("int"))
    )
