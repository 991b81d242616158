"""Test the skew-safe operators against brute-force reference implementations."""

import math
import random
from unittest.mock import patch

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import get_query_plan, rows
from tests.made_up import at, create_df
from threatlens.operators import lookback, lookup, quantiles, salting
from threatlens.operators.bloom import SHARD_WORDS, build_filter, probe_filter
from threatlens.operators.components import connected_components
from threatlens.operators.keyed import latest_per_key
from threatlens.operators.lookback import last_value_within, rolling_aggregates
from threatlens.operators.ranking import global_row_number
from threatlens.operators.runs import consecutive_ranges

fast_hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
tick_tables = st.dictionaries(
    st.tuples(st.sampled_from("ab"), st.integers(-25, 35)),
    st.none() | st.integers(-9, 9),
    min_size=15,
    max_size=60,
)


def create_tick_df(spark, ticks):
    records = (
        {"key": key, "time": at(second), "value": value}
        for (key, second), value in ticks.items()
    )
    return create_df(
        spark, records, {"key": "string", "time": "timestamp", "value": "bigint"}
    )


def get_lagged_values(ticks, key, second, lags):
    """Return the key's non-null (value, timestamp) pairs at the given lags in seconds, most recent first."""
    candidates = ((ticks.get((key, second - lag)), at(second - lag)) for lag in lags)
    return [(value, time) for value, time in candidates if value is not None]


@pytest.mark.parametrize(
    ("closed", "ages"), [("end", range(10)), ("start", range(1, 11))]
)
@fast_hypothesis_settings
@given(tick_tables)
@example({("a", 0): 1, ("a", 10): 2, ("a", 19): None, ("a", 20): 4, ("a", 31): None})
def test_rolling_aggregates(spark, closed, ages, ticks):
    aggregations = {agg_name: (agg_name, "value") for agg_name in ("sum", "min", "max")}
    result = rolling_aggregates(
        create_tick_df(spark, ticks), ["key"], "time", 10, aggregations, closed
    )

    expected = []
    for key, second in sorted(ticks):
        values = [value for value, _ in get_lagged_values(ticks, key, second, ages)]
        expected.append(
            (
                key,
                at(second),
                *(agg_func(values) if values else None for agg_func in (sum, min, max)),
            )
        )
    assert rows(result, "key", "time", *aggregations) == expected


@pytest.mark.parametrize("max_slot_seconds", [3, 10])
@pytest.mark.parametrize(
    ("include_now", "ages"), [(True, range(10)), (False, range(1, 10))]
)
@fast_hypothesis_settings
@given(tick_tables)
@example({("a", 0): 1, ("a", 9): None, ("a", 10): None, ("b", 5): None})
def test_last_value_within(spark, max_slot_seconds, include_now, ages, ticks):
    with patch.object(lookback, "MAX_SLOT_SECONDS", max_slot_seconds):
        result = last_value_within(
            create_tick_df(spark, ticks), ["key"], "time", 10, "value", include_now
        )
    expected = [
        (
            key,
            at(second),
            *next(iter(get_lagged_values(ticks, key, second, ages)), (None, None)),
        )
        for key, second in sorted(ticks)
    ]
    assert rows(result, "key", "time", "last_value", "last_at") == expected


@pytest.mark.parametrize("max_broadcast", [0, 100_000])
@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", None]),
            st.integers(-3, 3) | st.integers(-(2**62), 2**62),
        ),
        min_size=9,
    )
)
def test_exact_quantiles(spark, max_broadcast, pairs):
    records = ({"key": key, "value": value} for key, value in [*pairs, ("a", None)])
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    df = create_df(spark, records, {"key": "string", "value": "bigint"})
    with patch.object(lookup, "MAX_BROADCAST_BYTES", max_broadcast):
        result = quantiles.exact_quantiles(df, ["key"], "value", percentiles)

    expected = []
    for key in ("a", None):
        if values := sorted(value for row_key, value in pairs if row_key == key):
            ranks = (
                math.ceil(percentile * len(values) / 100)
                for percentile in percentiles.values()
            )
            expected.append((key, *(values[rank - 1] for rank in ranks)))
    assert rows(result) == expected


def test_global_row_number_spans_partitions(spark, many_tasks):
    df = spark.range(5_000).select(F.hash("id").alias("value"))
    result = rows(
        global_row_number(df, [F.desc("value")], "place"), "place", "value", "n_rows"
    )
    assert result == [
        (row_number, value, 5_000)
        for row_number, (value,) in enumerate(reversed(rows(df)), 1)
    ]


def test_consecutive_ranges_are_merged_across_chunks(spark):
    expected = [
        (0, 2),
        (4, 4),
        (65_530, 200_000),
        (262_143, 262_143),
        (262_145, 262_150),
        (2**32 - 2, 2**32 - 1),
    ]
    records = (
        {"n": number} for first, last in expected for number in range(first, last + 1)
    )
    assert (
        rows(consecutive_ranges(create_df(spark, records, {"n": "bigint"}), "n"))
        == expected
    )


@pytest.mark.parametrize("order", [["version"], ["version", "value"]])
def test_latest_per_key_preserves_nulls_in_latest_row(spark, order):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, None), (None, 1, 7)],
        "key string, version int, value int",
    )
    assert rows(latest_per_key(df, ["key"], order)) == [("a", 2, None), (None, 1, 7)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, many_tasks, monkeypatch, how
):
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", 3)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN nullif(id % 7, 2) ELSE id END"
    facts_df = spark.range(3_000).selectExpr("id", f"{key_expr} AS key")
    counts_df = facts_df.filter("key != 5").groupBy("key").count()
    joined_df = salting.SaltedRows(facts_df, ["key"], spread_by="id").join(
        counts_df, how
    )

    assert rows(joined_df) == rows(facts_df.join(counts_df, "key", how))
    assert (
        len(
            {
                partition_id
                for key, partition_id in rows(
                    joined_df.select("key", F.spark_partition_id())
                )
                if key == 0
            }
        )
        > 4
    )


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_handles_chain_star_and_cycles(spark, edges_per_task):
    chain = [f"chain-{i}" for i in random.Random(1).sample(range(300), 300)]
    spokes = [f"spoke-{i}" for i in range(150)]
    pairs = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
    ]
    edges_df = create_df(
        spark, ({"a": a, "b": b} for a, b in pairs), {"a": "string", "b": "string"}
    )

    nodes_by_component = {}
    for node, component in rows(
        connected_components(edges_df, edges_per_task), "node", "component"
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, ["hub", *spokes], ["x", "y"], ["alone"]])
    )


def test_sharded_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    n_keys = 10 * SHARD_WORDS
    candidates_df = spark.range(2 * n_keys).selectExpr(
        "string(id) AS key", f"id < {n_keys} AS is_member"
    )
    shards_df = build_filter(candidates_df.filter("is_member"), "key", n_keys)
    probed_df = probe_filter(candidates_df, F.col("key"), shards_df, "answer")

    positive_rates = dict(
        probed_df.groupBy("is_member").agg(F.avg(F.col("answer").cast("int"))).collect()
    )
    assert shards_df.count() == 3
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.01


@pytest.mark.parametrize(
    ("how", "size"), [("inner", None), ("left", "n"), ("semi", "n"), ("anti", None)]
)
def test_lookup_is_broadcast_only_below_size_threshold(spark, many_tasks, how, size):
    facts_df = spark.range(60).selectExpr("id", "int(if(id < 30, 0, id % 9)) AS key")
    with patch.object(lookup, "MAX_BROADCAST_BYTES", 1_000):
        for width, expect_broadcast in ((1, True), (1_000, False)):
            lookup_df = spark.range(5).selectExpr(
                "id AS key", "if(id = 0, 33, 3) AS n", f"repeat('x', {width}) AS value"
            )
            joined_df = lookup.Lookup(lookup_df, size).join(
                facts_df, ["key"], how, spread_by="id"
            )
            assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))
            assert ("_salt" not in get_query_plan(joined_df)) == expect_broadcast
