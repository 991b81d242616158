"""What happened to a key in the seconds before an instant.

A range join would pair each row with every earlier one of its key, and a window over the key would
hand a hot key to one task. These operators take *ticks*, rows already reduced to one per key and
instant, and cut time into slots as long as the look-back. Each tick is also copied into the next
slot, so every slot can be answered alone. A group then never holds more than two slots of distinct
instants, however much traffic the key has.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.times import MICROS_PER_SECOND, micros_between
from threatlens.sources.workspace import materialize

# A longer look-back for the last value uses slots of this length.
MAX_SLOT_SECONDS = 300

# For each kind of total: its aggregate, and how two partial results of it combine.
_AGGREGATES = {
    "sum": (F.sum, lambda first, second: F.coalesce(first + second, first, second)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def rolling_aggregates(
    ticks: DataFrame,
    keys: Sequence[str],
    time: str,
    seconds: int,
    totals: Mapping[str, tuple[str, str]],
    closed: Literal["end", "start"] = "end",
) -> DataFrame:
    """Add totals over the key's ticks in the last ``seconds``; null where there are no values.

    ``totals`` maps each new column to ``("sum" | "min" | "max", column)``. The span is
    ``(t - seconds, t]`` if closed at the end and ``[t - seconds, t)`` if closed at the start.

    A span is the head of the tick's own slot plus the tail of the slot before. Both are running
    aggregates, so the work is linear, where a sliding frame would revisit every row it holds.
    """
    has_value = reduce(or_, (F.isnotnull(column) for _, column in totals.values()))
    slot = Window.partitionBy(*keys, "_slot")
    head_end, tail_end = (0, -1) if closed == "end" else (-1, 0)
    head = slot.orderBy("_phase").rangeBetween(Window.unboundedPreceding, head_end)
    tail = slot.orderBy(F.desc("_phase")).rangeBetween(
        Window.unboundedPreceding, tail_end
    )

    halves, results = {}, []
    for name, (kind, column) in totals.items():
        aggregate, combine = _AGGREGATES[kind]
        halves[f"_head_{name}"] = aggregate(
            F.expr(f"if(_is_copy, NULL, `{column}`)")
        ).over(head)
        halves[f"_tail_{name}"] = aggregate(
            F.expr(f"if(_is_copy, `{column}`, NULL)")
        ).over(tail)
        results.append(
            combine(F.col(f"_head_{name}"), F.col(f"_tail_{name}")).alias(name)
        )
    slotted = _replicate_across_buckets(ticks, time, seconds, has_value)
    return (
        slotted.withColumns(halves)
        .filter("NOT _is_copy")
        .select(*ticks.columns, *results)
    )


def last_value_within(
    ticks: DataFrame,
    keys: Sequence[str],
    time: str,
    seconds: int,
    value: str,
    include_now: bool,
) -> DataFrame:
    """An as-of lookup: add the key's last non-null ``value`` that is less than ``seconds`` old.

    The new columns are ``last_value`` and ``last_at``, both null if there is none. The tick's own
    value counts only with ``include_now``.
    """
    earlier = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, 0 if include_now else -1)
    )
    has_value = F.isnotnull(value)
    found = {"last_value": F.col(value), "last_at": F.when(has_value, F.col(time))}
    is_fresh = micros_between("last_at", time) < seconds * MICROS_PER_SECOND
    if seconds > MAX_SLOT_SECONDS:
        slotted = _forward_fill_buckets(ticks, keys, time, seconds, value)
    else:
        slotted = _replicate_across_buckets(ticks, time, seconds, has_value)
    return (
        slotted.withColumns(
            {
                name: F.last(column, ignorenulls=True).over(earlier)
                for name, column in found.items()
            }
        )
        .filter("NOT _is_copy")
        .select(
            *ticks.columns,
            *(F.when(is_fresh, F.col(name)).alias(name) for name in found),
        )
    )


def _forward_fill_buckets(
    ticks: DataFrame, keys: Sequence[str], time: str, seconds: int, value: str
) -> DataFrame:
    """Use short slots, and copy only the last value of each into the later ones that can look back to it."""
    slot = F.floor(F.unix_micros(time) / (MAX_SLOT_SECONDS * MICROS_PER_SECOND))
    own = materialize(ticks.withColumns({"_slot": slot, "_is_copy": F.lit(False)}))
    later_slots = F.sequence(
        F.col("_slot") + 1, F.col("_slot") + math.ceil(seconds / MAX_SLOT_SECONDS)
    )
    copies = (
        own.filter(F.isnotnull(value))
        .groupBy(*keys, "_slot")
        .agg(
            F.max(time).alias(time),
            F.max_by(value, time).alias(value),
            F.lit(True).alias("_is_copy"),
        )
        .withColumn("_slot", F.explode(later_slots))
    )
    return own.unionByName(copies, allowMissingColumns=True)


def _replicate_across_buckets(
    ticks: DataFrame, time: str, seconds: int, is_worth_copying: Column
) -> DataFrame:
    width = seconds * MICROS_PER_SECOND
    copies = F.when(is_worth_copying, F.expr("array(false, true)")).otherwise(
        F.expr("array(false)")
    )
    return ticks.select(
        "*",
        F.explode(copies).alias("_is_copy"),
        F.pmod(F.unix_micros(time), width).alias("_phase"),
    ).withColumn(
        "_slot", F.expr(f"unix_micros(`{time}`) - _phase + if(_is_copy, {width}, 0)")
    )
