import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows
from tests.llm.helpers import (
    TEXT_SCHEMA,
    create_df,
    create_text_df,
    generate_text,
    run_duckdb_query,
    connected_components,
)
from threatlens.llm import near_duplicates, queries, statements
from threatlens.llm.near_duplicates import (
    GUARANTEED_DISTANCE,
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
    screening_distance,
)
from threatlens.llm.shingles import (
    N_CHUNKS,
    N_SYMBOLS,
    SYMBOLS_PER_CHUNK,
    SetMatcher,
    shingle_sets,
    sketch_texts,
)


def shingles(text, n_words):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, min(1, len(words))))
    }


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


@settings(deadline=None)
@given(
    texts=st.lists(st.text("aAbÉé \t\x1c\xa0", max_size=25), min_size=2, max_size=4),
    n_words=st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_sizes_and_overlap(texts, n_words):
    hashed = shingle_sets(pa.array(texts), n_words).to_pylist()
    expected = [shingles(text, n_words) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert len(set(hashed[0]) & set(hashed[1])) == len(expected[0] & expected[1])


def test_signature_distances_at_threshold_match_expected_distribution():
    word_ranges = range(45), range(5, 50)
    texts = [
        " ".join(f"{pair}-{word}" for word in word_range)
        for pair in range(4000)
        for word_range in word_ranges
    ]
    chunks = (
        sketch_texts(pa.array(texts), 1)[2]
        .values.to_numpy()
        .view(np.uint8)
        .reshape(4000, 2, N_CHUNKS, 8)
    )
    mismatches = (chunks[:, 0] != chunks[:, 1]).sum(axis=2)
    distances = mismatches.sum(axis=1)
    assert (distances.mean(), distances.var()) == pytest.approx(
        (0.2 * N_SYMBOLS, 0.16 * N_SYMBOLS), rel=0.08
    )
    assert (
        distances.max() <= screening_distance(80) and mismatches.min(axis=1).max() <= 1
    )


def test_finds_all_pairs_within_guaranteed_distance(spark):
    rng, records = random.Random(1), []
    for pair in range(60):
        # Spread mismatches as evenly as possible (the worst case). Odd-numbered pairs exceed the distance by one.
        mismatches = rng.sample([1, 2 + pair % 2] + [2] * (N_CHUNKS - 2), N_CHUNKS)
        signature = [rng.getrandbits(8 * SYMBOLS_PER_CHUNK) for _ in range(N_CHUNKS)]
        masks = (
            sum(255 << 8 * index for index in rng.sample(range(SYMBOLS_PER_CHUNK), n))
            for n in mismatches
        )
        records += [
            (2 * pair, signature),
            (2 * pair + 1, [chunk ^ mask for chunk, mask in zip(signature, masks)]),
        ]
    edges = hamming_links(
        create_df(spark, records, "node bigint, signature array<bigint>"),
        GUARANTEED_DISTANCE,
    )
    assert rows(edges) == [(2 * pair + 1, 2 * pair) for pair in range(0, 60, 2)]


@pytest.mark.parametrize(
    "n_own_words, has_original, n_groups",
    [(2, False, 1), (8, True, 1), (8, False, 900), (11, True, 901)],
    ids=[
        "all alike",
        "alike only to the original",
        "a template",
        "a template and its empty form",
    ],
)
def test_large_cluster_scales_linearly(
    spark, monkeypatch, n_own_words, has_original, n_groups
):
    template = " ".join(map(str, range(40)))
    texts = [
        " ".join([template, *(f"{n}-{word}" for word in range(n_own_words))])
        for n in range(900)
    ]
    n_transferred_sets = spark.sparkContext.accumulator(0)

    def counting_matcher(shingles, bounds, percent):
        n_transferred_sets.add(len(bounds) - 1)
        return SetMatcher(shingles, bounds, percent)

    # Force a single cluster of 56 blocks. Comparing all block pairs would transfer each shingle set 56 times.
    monkeypatch.setattr(
        near_duplicates,
        "hamming_links",
        lambda df, *_: df.selectExpr("node AS a", "0L AS b"),
    )
    monkeypatch.setattr(near_duplicates, "SetMatcher", counting_matcher)
    groups = near_duplicate_groups(
        create_text_df(spark, texts + [template] * has_original), 1, docs_per_block=16
    )
    assert groups.filter("kept").count() == n_groups
    assert n_transferred_sets.value < 4 * 900


def test_groups_spanning_many_blocks_match_brute_force(spark, many_tasks):
    rng = random.Random(2)
    original = generate_text(rng, 80)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 80)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([3, 4, 5])))
    texts = (
        [original.upper()] * 100
        + [apply_random_edits(rng, original, rng.randint(1, 8)) for _ in range(150)]
        + chain
    )
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 25))}" for _ in range(80)]
    texts += [generate_text(rng, 50) for _ in range(30)]
    rng.shuffle(texts)

    sets = [shingles(text, 2) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    components = connected_components(range(len(texts)), edges)
    expected = [
        (doc_id, len(sets[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in components.items()
    ]
    assert (
        rows(near_duplicate_groups(create_text_df(spark, texts), 2, docs_per_block=24))
        == expected
    )


def test_edge_case_rows(spark):
    long_text = " ".join(map(str, range(400_000)))
    records = [
        (0, None),
        (1, None),
        (2, " \n"),
        (3, "One"),
        (4, " one\t"),
        (None, "one"),
        (5, "twice"),
        (5, "twice"),
    ]
    records += [
        (6, "a b c d e f g h"),
        (7, "a b c d e f g h i"),
        (7, "z"),
        (8, long_text),
        (9, long_text + " more"),
    ]
    docs = create_df(spark, records, TEXT_SCHEMA).withColumns(
        dict.fromkeys(["node", "kept", "row"], F.lit("clash"))
    )
    assert rows(
        near_duplicate_groups(docs), "doc_id", "n_shingles", "component_id"
    ) == [
        *((doc_id, 0, doc_id) for doc_id in range(3)),
        *[
            (3, 1, 3),
            (4, 1, 3),
            (5, 1, 5),
            (6, 4, 6),
            (7, 5, 6),
            (8, 399_996, 8),
            (9, 399_997, 8),
            (None, 1, None),
        ],
    ]
    reordered_df = docs.select("row", "text", "doc_id", "kept")
    deduplicated_df = drop_near_duplicates(
        reordered_df.filter("doc_id IS NULL OR doc_id < 8")
    )
    assert deduplicated_df.columns == reordered_df.columns
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "clash") for doc_id in (0, 1, 2, 3, 5, 6, None)
    ]


def test_handles_empty_input_and_rejects_low_threshold(spark):
    assert rows(near_duplicate_groups(create_text_df(spark, []))) == []
    with pytest.raises(ValueError, match="similarities"):
        near_duplicate_groups(create_text_df(spark, []), percent=50)


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(
        data_dir, "documents", statements.NEAR_DUPLICATE_GROUPS_SQL
    )
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)
