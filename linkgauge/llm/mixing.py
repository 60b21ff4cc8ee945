"""Interleave sources according to target weights with Pfair scheduling, using only DataFrame operations.

Each source is a shuffled stream of blocks. For a source with share w of the mix, block k (0-based) is released at slot
floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is assigned to the released block with the earliest
deadline, so after any t slots a source's block count differs from w * t by less than one.

Weights are integers, so the schedule repeats with a period equal to their sum. The part of one period that the mix
needs is computed as a table, and each document looks up its slot by its rank within its source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    count,
    explode,
    getbit,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linkgauge.execution import (
    materialize,
    measure,
    scratch_scope,
    create_local_dataframe,
)
from linkgauge.functions.names import col
from linkgauge.operators.joins import lookup_join
from linkgauge.operators.ordering import ranked, running_maxima, running_sums

# Each task schedules 2 ** TASK_BITS blocks at a time.
TASK_BITS = 14

SCHEDULE_COLUMNS = (
    "target_share",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int] | None = None,
    *,
    n_docs: int | None = None,
    block_size: int = 1,
    exponent: float = 0.7,
    resolution: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``position`` in a mix of ``n_docs`` documents, which defaults to the input row count.

    ``weights`` maps each ``source`` to an integer weight, as in ``{"web": 5, "books": 2}``. By default, a source's
    weight is its row count raised to ``exponent``, which downweights dominant sources. These shares keep full numeric
    precision unless ``resolution`` is set, which rounds them up to multiples of ``1 / resolution``. A block is
    ``block_size`` documents from one source.

    A source that is exhausted before the mix ends starts a new ``epoch``, and its rows appear once per epoch. Rows
    not included in the mix are also returned, with ``in_mix`` false and a null position.

    A null source is treated like any other source. Texts are not read, duplicate rows are separate documents, empty
    input gives empty output, and input columns whose names match ``SCHEDULE_COLUMNS`` are replaced.
    """
    if block_size < 1 or any(
        weight < 0 or weight != int(weight) for weight in (weights or {}).values()
    ):
        raise ValueError(
            "the block size must be positive, and weights whole numbers that are not negative"
        )
    source_counts = materialize(
        docs.groupBy(F.col("source").cast("string").alias("source")).agg(
            count("*").alias("n_rows")
        )
    )
    raw_weight = F.pow("n_rows", exponent)
    totals = source_counts.agg(
        count("*"), zeroifnull(F.sum("n_rows")), F.sum(raw_weight), F.max(raw_weight)
    )
    n_sources, n_rows, total_raw_weight, max_raw_weight = totals.first()
    if weights is None and resolution is None:
        # Use the largest scale at which the sum of the weights is guaranteed to fit in 64 bits.
        scale = 2.0 ** (62 - n_sources.bit_length())
        weighted = source_counts.withColumn(
            "weight", ceil(raw_weight / lit(max_raw_weight) * scale)
        )
    elif weights is None:
        weighted = source_counts.withColumn(
            "weight", ceil(F.round(resolution * raw_weight / lit(total_raw_weight), 6))
        )
    else:
        target_weights = create_local_dataframe(
            docs.sparkSession, weights.items(), "source string, weight long"
        )
        weighted = lookup_join(
            source_counts, target_weights, ["source"], ["source"]
        ).filter(F.col("weight") > 0)
    period = weighted.agg(F.sum("weight")).first()[0] or 1

    passthrough_columns = [
        name for name in docs.columns if name.lower() not in SCHEDULE_COLUMNS
    ]
    rows = docs.select(
        F.col("source").cast("string"),
        "doc_id",
        struct(*map(col, passthrough_columns)).alias("doc"),
    )
    shuffled = ranked(
        rows, [xxhash64(lit(seed), "doc_id"), "doc_id"], "rank", ["source"], n_rows
    )
    ranked_docs = lookup_join(shuffled, weighted, ["source"], ["rank"])
    mix_size = n_rows if n_docs is None else n_docs
    n_slots = math.ceil(mix_size / block_size)
    blocks = _expand_stream_blocks(ranked_docs, period, block_size, n_slots)
    with scratch_scope(docs.sparkSession) as in_outer_scope:
        schedule = in_outer_scope(
            measure, _schedule_by_deadline(weighted, period, min(n_slots, period))
        )
    scheduled = lookup_join(blocks, schedule, ["source", "turn"], ["place"])

    slot = _int_divide(F.col("block"), F.col("weight")) * period + F.col(
        "slot_in_period"
    )
    position = slot * block_size + F.col("place") % block_size
    in_mix = coalesce(position < mix_size, lit(False))
    mixed = scheduled.withColumns(
        {
            "target_share": zeroifnull(F.col("weight") / period),
            "slot": when(in_mix, slot),
            "position": when(in_mix, position),
            "in_mix": in_mix,
        }
    )
    return mixed.filter(F.col("in_mix") | (F.col("epoch") == 0)).select(
        "doc.*", *SCHEDULE_COLUMNS
    )


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _to_wide_decimal(number: Column) -> Column:
    """Cast to decimal so that the product of two longs cannot overflow."""
    return number.cast("decimal(19,0)")


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return _int_divide(_to_wide_decimal(block) * period, weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return _int_divide(_to_wide_decimal(block + 1) * period + weight - 1, weight)


def _count_released_blocks(weight: Column, period: int, n_slots: int) -> Column:
    return _int_divide(_to_wide_decimal(weight) * n_slots + period - 1, lit(period))


def _expand_stream_blocks(
    ranked_docs: DataFrame, period: int, block_size: int, n_slots: int
) -> DataFrame:
    """Explode documents into a row per offset (``place``) they may take in their repeating stream within ``n_slots``."""
    weight = F.col("weight")
    first_offset = F.col("rank") - 1
    last_offset = greatest(
        _count_released_blocks(weight, period, n_slots) * block_size - 1, first_offset
    )
    block = when(weight.isNotNull(), _int_divide(F.col("place"), lit(block_size)))
    offsets = posexplode(sequence(first_offset, last_offset, "rank_total")).alias(
        "epoch", "place"
    )
    return ranked_docs.select("*", offsets).withColumns(
        {
            "block": block,
            "turn": block % weight,
            "release": _release_slot(block, weight, period),
            "deadline": _deadline_slot(block, weight, period),
        }
    )


def _schedule_by_deadline(weighted: DataFrame, period: int, n_slots: int) -> DataFrame:
    """Assign a period's first ``n_slots`` slots to blocks (``turn``), earliest deadline first, then by source name.

    Only blocks released within those slots are candidates, so there are at most ``n_slots`` plus one per source.
    """
    weight = F.col("weight")
    turn = F.col("turn")
    n_turns = F.col("n_turns")
    active_sources = weighted.withColumn(
        "n_turns", _count_released_blocks(weight, period, n_slots)
    ).filter(n_turns > 0)
    n_claims = active_sources.agg(F.sum(n_turns)).first()[0] or 0
    stride = 2**TASK_BITS
    chunks = active_sources.withColumn(
        "first", explode(sequence(lit(0), n_turns - 1, lit(stride)))
    )
    turns = chunks.repartition("source", "first").withColumn(
        "turn", explode(sequence("first", least(F.col("first") + stride, n_turns) - 1))
    )
    slot_bounds = {
        "release": _release_slot(turn, weight, period),
        "deadline": _deadline_slot(turn, weight, period),
    }
    candidates = turns.withColumns(slot_bounds).select("source", "turn", *slot_bounds)
    claims = ranked(candidates, ["deadline", "source"], "rank").withColumn(
        "rank", F.col("rank") - 1
    )
    claims = materialize(claims.select("source", "turn", "release", "rank"))
    slots = _fill_slots(claims, n_claims, n_slots)
    return claims.join(slots, "rank").select(
        "source", "turn", F.col("time").alias("slot_in_period")
    )


def _fill_slots(claims: DataFrame, n_claims: int, n_slots: int) -> DataFrame:
    """Assign the slot at each ``time`` to the released claim of lowest ``rank``, resolved bit by bit from high to low.

    Among claims that share their higher rank bits, the higher-priority half takes a slot whenever any of its claims is
    pending. The other half therefore gets exactly the slots where the running surplus of slots over higher-priority
    claims reaches a new maximum, and the halves can then be solved independently. Unassigned slots get a rank greater
    than that of any claim.
    """
    slots = claims.sparkSession.range(n_slots).select("id", lit(True), lit(0))
    events = (
        claims.select("release", lit(False), "rank")
        .union(slots)
        .toDF("time", "is_slot", "rank")
    )
    sort_columns = events.columns
    n_events = n_claims + n_slots
    is_slot, rank, surplus, step = map(F.col, ("is_slot", "rank", "surplus", "step"))

    def split_on_bit(events: DataFrame, bit: int) -> DataFrame:
        surplus_delta = when(is_slot, 1).otherwise(getbit(rank, lit(bit)) - 1)
        return events.withColumns(
            {"group": shiftright(rank, bit + 1), "step": surplus_delta}
        )

    def assign_rank_bit(events: DataFrame, bit: int) -> DataFrame:
        return events.withColumn(
            "rank",
            when(is_slot & (surplus > F.col("peak")), rank + 2**bit).otherwise(rank),
        )

    for bit in reversed(range(TASK_BITS, n_claims.bit_length())):
        with_surplus = materialize(
            running_sums(
                split_on_bit(events, bit),
                sort_columns,
                {"surplus": step},
                ["group"],
                n_events,
            )
        )
        with_peak = running_maxima(
            with_surplus, sort_columns, {"peak": surplus - step}, ["group"], n_events
        )
        events = materialize(assign_rank_bit(with_peak, bit).select(sort_columns))

    events = events.withColumn("part", shiftright(rank, TASK_BITS)).repartition("part")
    running_window = (
        Window.partitionBy("part", "group")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for bit in reversed(range(min(TASK_BITS, n_claims.bit_length()))):
        with_surplus = split_on_bit(events, bit).withColumn(
            "surplus", F.sum(step).over(running_window)
        )
        events = assign_rank_bit(
            with_surplus.withColumn("peak", F.max(surplus - step).over(running_window)),
            bit,
        ).select("part", *sort_columns)
    return events.filter(is_slot).select("time", "rank")
