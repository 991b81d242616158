import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import get_query_plan, rows, to_pandas
from tests.llm.helpers import create_df, read_rows
from threatlens.llm import queries
from threatlens.llm.mixing import MixPlan, weights_by_name, round_robin_weights
from threatlens.llm.splitting_tree import hypergeometric, split_quotas

SOURCE_TEXT_SCHEMA = "doc_id bigint, text string, source string"


def test_samples_follow_hypergeometric_distribution(spark):
    def compute_quantiles(*params):
        sample = hypergeometric(
            *(F.lit(n).cast("bigint") for n in params), (F.col("id") + 0.5) / 400
        )
        return to_pandas(spark.range(400).select(sample.alias("drawn")))["drawn"]

    freqs = Counter(compute_quantiles(20, 7, 15))
    assert all(
        abs(
            freqs[k] - 400 * math.comb(7, k) * math.comb(13, 15 - k) / math.comb(20, 15)
        )
        <= 1
        for k in range(8)
    )
    samples = compute_quantiles(40_000, 10_000, 20_000)
    assert (samples.mean(), samples.var()) == (
        pytest.approx(5000, abs=0.1),
        pytest.approx(1875, rel=0.02),
    )
    assert set(compute_quantiles(5, 5, 3)) == {3}


def test_split_quotas_covers_each_quota_once_and_balances_shards(spark):
    quotas = {0: 9000, 1: 2500, 2: 1, 3: 0, 4: 777}
    ranges = rows(
        split_quotas(
            create_df(spark, list(quotas.items()), "source_no int, quota bigint"),
            131,
            seed=1,
        )
    )
    shard_sizes = Counter()
    sample_indices = {source: [] for source in quotas}
    for shard, source, start, n in ranges:
        shard_sizes[shard] += n
        sample_indices[source] += range(start, start + n)
    assert sample_indices == {
        source: list(range(quota)) for source, quota in quotas.items()
    }
    assert sorted(shard_sizes) == list(range(131)) and set(shard_sizes.values()) == {
        93,
        94,
    }
    # Per-shard counts for the largest source should have the variance of a random shuffle, about 18.
    assert (
        12
        < sum((n - 9000 / 131) ** 2 for _, source, _, n in ranges if source == 0) / 131
        < 26
    )


def test_redistributes_excess_from_capped_sources_and_shards_match_report(spark):
    rng = random.Random(1)
    sources = ["Z"] * 700 + ["a"] * 20 + ["é"] * 180 + [None] * 100
    records = [
        (doc_id, "word " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = create_df(spark, records, SOURCE_TEXT_SCHEMA).withColumns(
        dict.fromkeys(["key", "size", "shard", "row"], F.lit("clash"))
    )
    mix = MixPlan(
        docs, round_robin_weights([1, 2, 3]), docs_per_block=8, blocks_per_shard=16
    )

    report = to_pandas(mix.report()).fillna({"source": "null"})
    totals = report.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    size = totals["size"]
    remainder = totals["size"].sum() - 3 * (totals["size"]["a"] + totals["size"]["é"])
    expected = {
        "Z": remainder / 2,
        "a": 3 * size["a"],
        "é": 3 * size["é"],
        "null": remainder / 2,
    }
    assert totals["target"].to_dict() == pytest.approx(expected)
    assert (totals["source_size"] == size).all() and (
        (totals["taken"] - totals["target"]).abs() <= 20
    ).all()

    mixed = to_pandas(mix.apply(docs.repartition(3)))
    assignments = [
        (doc_id, shard)
        for doc_id, shards in zip(report["doc_id"], report["shards"])
        for shard in shards
    ]
    assert sorted(zip(mixed["doc_id"], mixed["shard"])) == sorted(assignments)
    assert not mixed.duplicated(["doc_id", "epoch"]).any() and mixed["epoch"].max() == 2
    assert (
        set(mixed["key"]) == {"clash"} and mixed["shard"].nunique() == mix.n_shards > 4
    )
    assert (mixed["source"] != mixed["source"].shift()).mean() > 0.4


def test_edge_case_rows(spark):
    records = [
        (None, None, "a"),
        (1, "", "blank"),
        *[(2, "x\ty\xa0z", "a")] * 2,
        (3, "w " * 10**6, "unwanted"),
    ]
    report = MixPlan(
        create_df(spark, records, SOURCE_TEXT_SCHEMA),
        weights_by_name({"a": 1, "blank": 5}),
    ).report()
    assert rows(report, "doc_id", "size", "source_size", "target", "taken") == [
        (1, 0, 0, 0.0, 0),
        (2, 2, 4, 12.0, 6),
        (2, 2, 4, 12.0, 6),
        (3, 10**6, 10**6, 0.0, 0),
        (None, 0, 4, 12.0, 0),
    ]


def test_empty_input(spark):
    docs = create_df(spark, [], SOURCE_TEXT_SCHEMA)
    mix = MixPlan(docs, round_robin_weights([1]))
    assert rows(mix.report()) == rows(mix.apply(docs)) == []


def test_query_meets_targets_regardless_of_partitioning(spark, data_dir):
    result = queries.source_mix(spark, data_dir)
    docs = read_rows(data_dir, "documents", "doc_id", "text", "source")
    report = to_pandas(result)
    assert dict(zip(report["doc_id"], report["size"])) == {
        i: len(text.encode().split()) for i, text, _ in docs
    }
    assert len(report) == len(docs)
    totals = report.groupby("source").agg({"target": "max", "taken": "sum"})
    assert totals["target"].sum() == pytest.approx(report["size"].sum())
    assert totals["taken"].tolist() == pytest.approx(
        totals["target"].tolist(), rel=0.005
    )
    assert (
        report["taken"] <= 3 * report["size"]
    ).all() and "Python" not in get_query_plan(result)
    repartitioned_report = MixPlan(
        create_df(spark, docs[::-1], SOURCE_TEXT_SCHEMA).repartition(5),
        round_robin_weights(queries.SOURCE_WEIGHTS),
    ).report()
    assert rows(repartitioned_report, "doc_id", "taken") == sorted(
        zip(report["doc_id"], report["taken"])
    )
