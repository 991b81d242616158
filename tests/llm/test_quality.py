import random

import pytest
from pyspark.sql import functions as F

from tests.compare import rows, to_pandas
from tests.llm.helpers import create_df, generate_text
from threatlens.llm import queries, tables
from threatlens.llm.quality import QualityModel, site_posteriors, url_host, url_section

PAGES = "doc_id bigint, text string, url string"
LABELS = "doc_id bigint, quality int"


def build_url_quality_model(docs, labels):
    return QualityModel(docs, labels, url_host("url"), url_section("url"))


def compute_posterior_means(spark, sites):
    records = [
        (host, path, float(n < good))
        for (host, path), (good, total) in sites.items()
        for n in range(total)
    ]
    posteriors = rows(
        site_posteriors(
            create_df(spark, records, "host string, path string, chance double")
        )
    )
    return {(host, path): good / total for host, path, _, good, total in posteriors}


def test_sparse_paths_shrink_to_host_mean_and_sparse_hosts_to_corpus_mean(spark):
    sites = {
        (f"good{n}", path): (good, 100)
        for n in range(5)
        for path, good in zip("abc", (80, 90, 100))
    }
    sites |= {
        (f"bad{n}", path): (good, 100)
        for n in range(5)
        for path, good in zip("abc", (0, 10, 20))
    }
    means = compute_posterior_means(
        spark,
        sites
        | {
            ("good0", "sparse"): (0, 1),
            ("bad0", "sparse"): (1, 1),
            ("new", "a"): (1, 1),
        },
    )
    assert means["good0", "sparse"] > 0.8 and means["bad0", "sparse"] < 0.2
    assert 0.5 < means["new", "a"] < 0.6
    assert 0.8 < means["good0", "a"] < 0.85 and 0.95 < means["good0", "c"] < 1


def test_pools_sites_that_differ_only_by_sampling_noise(spark):
    means = compute_posterior_means(
        spark,
        {
            (f"host{n}", path): (7 + (n + len(path)) % 3, 10)
            for n in range(9)
            for path in ("a", "bb")
        },
    )
    assert list(means.values()) == pytest.approx([0.8] * 18, abs=0.001)


def test_site_prior_changes_prediction_only_for_ambiguous_text(spark):
    rng = random.Random(1)
    ambiguous_text = "Read more | about this | today"
    generators = {
        "good": lambda: generate_text(rng, 80),
        "junk": lambda: "BUY!!! " * rng.randint(20, 90),
    }
    records = [
        (generators[host](), f"https://www.{host}.example/{path}/page")
        for host in generators
        for path in "ab" * 40
    ]
    records += [(ambiguous_text, None)] * 20
    labels = create_df(
        spark, list(enumerate([1] * 80 + [0] * 80 + [0, 1] * 10)), LABELS
    )
    test_texts = ambiguous_text, records[0][0], records[80][0]
    records += [
        (text, f"http://{host.upper()}.example/a/new")
        for host in generators
        for text in test_texts
    ]

    docs = create_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(records)], PAGES
    )
    predictions = rows(
        build_url_quality_model(docs, labels).scores(), "doc_id", "kept"
    )[-6:]
    assert [is_kept for _, is_kept in predictions] == [
        True,
        True,
        False,
        False,
        True,
        False,
    ]


def test_edge_case_rows(spark):
    rng = random.Random(2)
    records = [(n, generate_text(rng, 30 + 40 * n), None) for n in range(30)]
    records += [(30 + n, "$$$ " * (9 + n), "no url") for n in range(9)]
    edge_cases = [
        (50, None, None),
        (51, " ", None),
        (52, "$$$ " * 10**6, None),
        (None, records[9][1], None),
        records[9],
    ]
    docs = create_df(spark, records + edge_cases, PAGES).withColumns(
        dict.fromkeys(["kept", "host", "row"], F.lit("clash"))
    )
    labels = [(n, int(n < 30)) for n in range(39)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (99, 0),
    ]
    filtered_df = build_url_quality_model(
        docs, create_df(spark, labels, LABELS)
    ).keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "clash") for doc_id in [*sorted([*range(30), 9]), None]
    ]


@pytest.mark.parametrize(
    "values, expected",
    [([], []), ([(1, "$$$", None), (2, "", None)], [(1, True), (2, False)])],
)
def test_drops_only_blank_texts_when_a_label_class_is_missing(spark, values, expected):
    scores = build_url_quality_model(
        create_df(spark, values, PAGES), create_df(spark, [(1, 0)], LABELS)
    ).scores()
    assert rows(scores, "doc_id", "kept") == expected


def test_held_out_accuracy(spark, data_dir):
    docs = tables.read_documents(spark, data_dir)
    labels = tables.read_labels(spark, data_dir)
    model = QualityModel(
        docs,
        labels.where("doc_id % 2 = 0"),
        F.col("source"),
        F.col("lang"),
        max_labelled_rows=150,
    )
    predictions = to_pandas(
        model.scores().join(labels.where("doc_id % 2 = 1"), "doc_id")
    )
    assert (predictions["kept"] == (predictions["quality"] == 1)).mean() >= 0.95


def test_query_scores_every_document(spark, data_dir):
    scores = to_pandas(queries.quality_scores(spark, data_dir))
    assert len(scores) == tables.read_documents(spark, data_dir).count()
    assert (
        scores["quality_score"].between(0, 1).all()
        and 0.8 < scores["kept"].mean() < 0.95
    )
