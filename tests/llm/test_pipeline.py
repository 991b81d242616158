import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import rows, to_pandas
from tests.llm.helpers import DOCUMENT_SCHEMA, create_df, generate_text
from threatlens.llm.tables import DOCUMENT_FIELDS
from threatlens.sources.workspace import materialize


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    good_texts = [generate_text(rng, 60 + 10 * n) for n in range(40)]
    # The email address is fictitious.
    pii_text = (
        f"{generate_text(rng, 150)} Ask jo@example.org. {generate_text(rng, 150)}"
    )
    edge_cases = [good_texts[20], good_texts[30] + " And more.", pii_text, None, ""]
    texts = good_texts + ["BUY!!! " * (20 + n) for n in range(10)] + edge_cases
    records = [
        (n, text, "en", ["a", "b", None][n % 3], len(text or ""))
        for n, text in enumerate(texts)
    ]
    return [*records, records[5], (None, generate_text(rng, 200), None, None, None)]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory, corpus):
    base_dir = tmp_path_factory.mktemp("corpus")
    create_df(spark, corpus, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        str(base_dir / "documents.parquet")
    )
    labels = create_df(
        spark, [(n, int(n < 40)) for n in range(50)], "doc_id bigint, quality int"
    )
    labels.coalesce(1).write.parquet(str(base_dir / "labels.parquet"))
    return str(base_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus, corpus_dir):
    docs = create_df(spark, corpus, DOCUMENT_SCHEMA).coalesce(2)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENT_FIELDS)
        conflicting_columns_df = docs.withColumns(
            dict.fromkeys(["kept", "original", "shard", "digest"], F.lit("clash"))
        )
        docs = results[name] = materialize(
            stage(spark, conflicting_columns_df, corpus_dir)
        )
    ids = {
        name: [doc_id for (doc_id,) in rows(result, "doc_id")]
        for name, result in results.items()
    }

    assert ids["quality_classifier"] == [*sorted([*range(40), 5]), 50, 51, 52, None]
    assert ids["near_dedup"] == ids["pii"] == [*range(40), 52, None]
    redacted = corpus[52][1].replace("jo@example.org", "[EMAIL]")
    changed_rows = set(rows(results["pii"], "text", "n_chars")) - set(
        rows(results["near_dedup"], "text", "n_chars")
    )
    assert changed_rows == {(redacted, len(redacted))}
    assert set(rows(results["mix_sources"])) < set(rows(results["pii"]))
    assert (
        len(ids["mix_sources"]) > len(set(ids["mix_sources"]))
        and ids["byte_bpe"] == ids["mix_sources"]
    )

    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    assert (
        rows(tokens_df) == rows(results["byte_bpe"])
        and to_pandas(tokens_df)["round_trips"].all()
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_empty_input_produces_empty_output(spark, corpus_dir, name, stage):
    assert rows(stage(spark, create_df(spark, [], DOCUMENT_SCHEMA), corpus_dir)) == []
