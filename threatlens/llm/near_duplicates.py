"""Find groups of near-duplicates using a multi-index Hamming join on MinHash signatures.

1. Documents with the same shingle set are merged, so exact duplicates add no further cost.
2. Each 126-symbol signature is split into 18 chunks. By the pigeonhole principle, two that differ in
   at most 35 symbols have a chunk that differs in at most one (Norouzi, Punjani and Fleet, CVPR 2012).
   Each chunk is indexed once per masked position, so all such pairs are guaranteed to share a key.
3. Signatures that share a key and are within the distance threshold are linked into candidate clusters.
4. Links within each cluster are verified on the full shingle sets. Their connected components are the groups.

At a Jaccard similarity of 0.8, signatures differ in 25 symbols on average. The few pairs beyond 35 nearly
always share a key too, so step 3 accepts them. The false negative rate at exactly 0.8 is about three in ten million.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.batches import map_texts
from threatlens.llm.linking import link_within_groups
from threatlens.llm.shingles import (
    N_CHUNKS,
    N_SYMBOLS,
    SYMBOL_BITS,
    SYMBOLS_PER_CHUNK,
    SetMatcher,
    SignatureMatcher,
    shingle_sets,
    sketch_texts,
)
from threatlens.operators.components import connected_components
from threatlens.operators.lookup import Lookup
from threatlens.sources.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
GUARANTEED_DISTANCE = 2 * N_CHUNKS - 1

DOCS_PER_BLOCK = 2048

# Blocks hold fewer documents when documents exceed this shingle count, which limits each block to 8 MiB.
_SHINGLES_PER_DOC = 512

# Maximum probability that the signature distance filter rejects a pair at the similarity threshold.
_SCREENING_FALSE_NEGATIVE_RATE = 1e-7


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    docs_per_block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest ID in the component) and ``kept`` per document.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``percent`` (80 or more).
    Texts are shingled in full, regardless of length. Null or blank texts are never linked. Rows with the
    same ID are deduplicated, keeping the text that sorts first. Rows with a null ID are never linked and
    have null ``component_id`` and ``kept``. Other columns are ignored; empty input yields empty output.
    """
    return _build_duplicate_groups(
        _deduplicate_by_id(docs.select("doc_id", "text")),
        shingle_size,
        percent,
        docs_per_block,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one row, with all its columns, per ``near_duplicate_groups`` group. All rows with a null ID are kept."""
    deduped = _deduplicate_by_id(
        docs.select("doc_id", "text", F.struct("*").alias("whole"))
    )
    groups = _build_duplicate_groups(
        deduped.drop("whole"), shingle_size, percent, DOCS_PER_BLOCK
    )
    return (
        Lookup(groups.filter("NOT kept").select("doc_id"))
        .join(deduped, ["doc_id"], "anti")
        .select("whole.*")
    )


def hamming_links(
    signatures: DataFrame, max_distance: int, block_size: int = DOCS_PER_BLOCK
) -> DataFrame:
    """Return edges connecting each ``node`` to those whose ``signature`` is within Hamming distance ``max_distance``.

    No pair is missed up to ``GUARANTEED_DISTANCE``. Beyond that, a pair needs a chunk with at most one mismatch.
    """
    position = F.col("chunk_no") * SYMBOLS_PER_CHUNK + F.col("error")
    masked = F.expr(f"chunk & ~shiftleft({2**SYMBOL_BITS - 1}L, error * {SYMBOL_BITS})")
    entries = (
        signatures.select("node", F.posexplode("signature").alias("chunk_no", "chunk"))
        .withColumn("error", F.explode(F.lit(list(range(SYMBOLS_PER_CHUNK)))))
        .select(
            (
                F.shiftleft(position.cast("bigint"), SYMBOLS_PER_CHUNK * SYMBOL_BITS)
                + masked
            ).alias("group"),
            "node",
        )
    )
    # Near-duplicates share dozens of keys, so keep only one key per distinct member set.
    shared_keys = Lookup(
        entries.groupBy("group")
        .agg(
            F.count("*").alias("n_members"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
        )
        .filter("n_members > 1")
        .groupBy("n_members", "members")
        .agg(F.min("group").alias("group"))
        .drop("members"),
        size="n_members",
    )
    members = materialize(
        shared_keys.join(entries, ["group"], "semi", spread_by="node")
    ).withColumn("weight", F.lit(1))
    payloads = signatures.withColumnRenamed("signature", "payload")
    return link_within_groups(
        members,
        payloads,
        partial(SignatureMatcher, max_distance=max_distance),
        block_size,
    )


def screening_distance(percent: int) -> int:
    """Return the Hamming distance cutoff that meets the screening false negative rate at this similarity."""
    p_diff = (1 - percent / 100) * (1 - 2**-SYMBOL_BITS)
    tail_prob = 0.0
    for distance in range(N_SYMBOLS, 0, -1):
        tail_prob += (
            math.comb(N_SYMBOLS, distance)
            * p_diff**distance
            * (1 - p_diff) ** (N_SYMBOLS - distance)
        )
        if tail_prob > _SCREENING_FALSE_NEGATIVE_RATE:
            return distance
    return 0


def _build_duplicate_groups(
    docs: DataFrame, shingle_size: int, percent: int, docs_per_block: int
) -> DataFrame:
    if not SIMILARITY_PERCENT <= percent <= 100:
        raise ValueError(
            f"The signatures are made for similarities from {SIMILARITY_PERCENT} to 100 percent"
        )
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    output_schema = "n_shingles bigint, digest binary, signature array<bigint>"
    sketches = materialize(
        map_texts(docs, partial(sketch_texts, n_words=shingle_size), output_schema)
    )

    is_eligible = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    digests = (
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    merged = Lookup(digests.filter("n > 1"), size="n").join(
        sketches, ["digest"], "left", spread_by="doc_id"
    )
    merged = merged.withColumn(
        "node",
        F.when(is_eligible, F.coalesce("first", "doc_id")).otherwise(F.col("doc_id")),
    )
    signatures = materialize(
        merged.filter(is_eligible).filter("node = doc_id").select("node", "signature")
    )

    clusters = connected_components(
        hamming_links(signatures, screening_distance(percent), docs_per_block)
    )
    components = connected_components(
        _verify_candidate_links(docs, clusters, shingle_size, percent, docs_per_block)
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("n")
    )
    canonical_ids = Lookup(groups, size="n").join(
        components, ["component"], spread_by="node"
    )
    return (
        Lookup(canonical_ids.select("node", "smallest"))
        .join(merged, ["node"], "left", spread_by="doc_id")
        .select(
            "doc_id", "n_shingles", F.coalesce("smallest", "node").alias("component_id")
        )
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def _verify_candidate_links(
    docs: DataFrame,
    clusters: DataFrame,
    shingle_size: int,
    percent: int,
    docs_per_block: int,
) -> DataFrame:
    """Verify candidates on recomputed shingle sets, which is cheaper than storing the sets for all documents."""
    texts = (
        Lookup(clusters.toDF("doc_id", "group"))
        .join(docs, ["doc_id"])
        .withColumnRenamed("doc_id", "node")
    )
    sets = materialize(
        map_texts(
            texts,
            lambda batch: [shingle_sets(batch, shingle_size)],
            "payload array<bigint>",
        )
    )
    members = sets.select(
        "group", "node", F.size("payload").cast("bigint").alias("size")
    )
    return link_within_groups(
        members.withColumn("weight", F.greatest("size", F.lit(_SHINGLES_PER_DOC))),
        sets,
        partial(SetMatcher, percent=percent),
        docs_per_block * _SHINGLES_PER_DOC,
        partial(_prune_by_unique_shingles, sets=sets, percent=percent),
    )


def _prune_by_unique_shingles(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Prune candidates using shingles unique to one cluster member, which add to unions but never to intersections.

    A member's shared shingles determine how many unique ones it can have and still match. Members over that limit
    are dropped. Those over half their limit cannot match each other and are flagged ``is_apart``. This avoids
    comparing pages that share a template but have distinct content.
    """
    unique_counts = (
        Lookup(members.select("group").distinct())
        .join(sets, ["group"], spread_by="node")
        .select("group", "node", F.explode("payload").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.count("*").alias("n_members"), F.min("node").alias("node"))
        .filter("n_members = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_unique"))
    )
    n_unique = F.zeroifnull("n_unique")
    budget = (100 - percent) * (F.col("size") - n_unique)
    cost = percent * n_unique
    return (
        members.join(unique_counts, "node", "left")
        .filter(cost <= budget)
        .withColumn("is_apart", 2 * cost > budget)
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``. Full rows are shuffled only for duplicate IDs."""
    id_counts = (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"))
    )
    duplicate_ids = Lookup(id_counts.filter("n_rows > 1").select("doc_id"))
    if not duplicate_ids.n_rows:
        return docs
    rows = duplicate_ids.join(docs, ["doc_id"], "semi").select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    deduped = rows.groupBy("doc_id").agg(
        F.min_by("row", F.struct("text", F.col("row").cast("string"))).alias("row")
    )
    return duplicate_ids.join(docs, ["doc_id"], "anti").unionByName(
        deduped.select("row.*")
    )
