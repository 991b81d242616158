"""Mix sources according to target weights, producing shards that each approximate a random sample of the mix.

1. Compute a target word count for each source, capped at ``max_epochs`` passes over the source.
2. Hash its documents into blocks and convert the target to an exact block quota: full epochs, plus a
   partial epoch over the leading blocks. Only the last of these blocks is sampled at document level.
3. Distribute the quotas across shards with a splitting tree, as disjoint ranges of draws.
4. Map draws to blocks with a permutation per source and epoch, then shuffle the rows within each shard.

All randomness comes from hashing a document, block or tree node, so reruns and task retries are deterministic.
Planning uses one narrow row per document, and a skewed source is spread over many blocks. Only the
source summary, with one row per source, is ever processed in a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.defaults import SEED
from threatlens.llm.splitting_tree import split_quotas
from threatlens.operators.lookup import Lookup
from threatlens.operators.ranking import running_totals
from threatlens.session import PARTITIONS_PER_CORE
from threatlens.sources.workspace import materialize

MAX_EPOCHS = 3
DOCS_PER_BLOCK = 64
BLOCKS_PER_SHARD = 32

_WORD = r"[^\x20\x09-\x0D]+"
_BLOCKS_PER_CHUNK = 50_000
_SHARDS_PER_TASK = 16

# Multiplying by a prime is a permutation modulo any smaller number.
_STRIDE = 2_654_435_761

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    return lambda name, _: F.coalesce(
        *(F.when(name == key, value) for key, value in weights.items()), F.lit(default)
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin in source order."""
    return lambda _, index: F.get(F.lit(list(weights)), index % len(weights))


class MixPlan:
    """Sampling plan for mixing a DataFrame with ``doc_id``, ``text`` and ``source`` columns.

    The mix targets ``fraction`` times the input word count. Sources with weight 0 are excluded, and null
    is treated as a separate source. Documents are never truncated, so a source misses its target by at
    most half a document. Null or empty text counts as zero words but is sampled normally. Rows with
    the same ID (including null) and text are counted individually but selected or dropped together.
    Empty input yields an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: Weights,
        fraction: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        docs_per_block: int = DOCS_PER_BLOCK,
        blocks_per_shard: int = BLOCKS_PER_SHARD,
        seed: int = SEED,
    ) -> None:
        self._seed = seed
        word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast(
            "bigint"
        )
        self._sized = materialize(
            docs.select("doc_id", word_count.alias("size"), *self._identity())
        )

        sources = _compute_source_targets(self._sized, weight_fn, fraction, max_epochs)
        self._sources = Lookup(
            sources.withColumn("n_blocks", F.ceil(F.col("n_docs") / docs_per_block)),
            size="n_docs",
        )
        self._quotas = Lookup(
            _quotas(self._sources.table, _assign_blocks(self._sized, self._sources)),
            size="n_docs",
        )

        n_draws = self._quotas.table.agg(F.sum("quota")).first()[0] or 0
        self.n_shards = max(1, math.ceil(n_draws / blocks_per_shard))
        draw_ranges = split_quotas(self._quotas.table, self.n_shards, seed)
        self._draws = Lookup(
            _sample_blocks(
                self._quotas.join(draw_ranges, ["source_no"], spread_by="shard"), seed
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Sample the DataFrame the plan was built for, emitting each row once per selection, shuffled within shards.

        Adds ``shard`` and ``epoch``, overwriting any existing columns with those names.
        """
        packed = docs.drop("shard", "epoch").select(
            F.struct("*").alias("row"), *self._identity()
        )
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            self.n_shards,
            max(PARTITIONS_PER_CORE * n_cores, self.n_shards // _SHARDS_PER_TASK),
        )
        partitioned = self._place(packed).repartitionById(
            n_partitions, (F.col("shard") % n_partitions).cast("int")
        )
        return partitioned.sortWithinPartitions(
            "shard", F.xxhash64("key", "epoch")
        ).select("row.*", "shard", "epoch")

    def report(self) -> DataFrame:
        """Return per-row ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` words, ``shards``."""
        doc_counts = self._sized.groupBy("doc_id", "size", "source_key", "key").agg(
            F.count("*").alias("n_rows")
        )
        assigned = self._place(doc_counts, keep_unplaced=True)
        per_doc = assigned.groupBy(*doc_counts.columns, "source_size", "target").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        return per_doc.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("shards")).alias("taken"),
            "source_key.source",
            "shards",
        )

    def _identity(self) -> list[Column]:
        """Return a null-safe join key for the source and a seeded hash key for the document."""
        return [
            F.struct("source").alias("source_key"),
            F.xxhash64(F.lit(self._seed), "doc_id", "text").alias("key"),
        ]

    def _place(self, df: DataFrame, keep_unplaced: bool = False) -> DataFrame:
        """Join rows to the ``shard`` and ``epoch`` of each draw selecting them, optionally keeping unselected rows."""
        with_draws = self._draws.join(
            _assign_blocks(df, self._quotas), ["source_no", "block"], "left"
        )
        is_selected = F.expr(
            "epoch < epochs OR block < last_block OR array_contains(last_keys, key)"
        )
        assigned = with_draws.withColumn("shard", F.when(is_selected, F.col("shard")))
        return assigned if keep_unplaced else assigned.filter("shard IS NOT NULL")


def _compute_source_targets(
    doc_sizes: DataFrame, weight_fn: Weights, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and a ``remainder`` in words.

    Sources reach their caps in order of cap-to-weight ratio. As each is capped, the remaining words per
    unit of weight rise until the correct set is capped and then fall, so the maximum rate is used.
    """
    by_name = Window.orderBy(F.col("source_key.source").asc_nulls_last())
    by_cap = Window.orderBy(F.try_divide("cap", "weight").asc_nulls_last(), "source_no")
    preceding_window = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()

    def subtract_preceding(total: Column, column: str) -> Column:
        return total - F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    remaining_words = subtract_preceding(
        fraction * F.sum("source_size").over(global_window), "cap"
    )
    remaining_weight = subtract_preceding(F.sum("weight").over(global_window), "weight")
    return (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn(
            "weight",
            weight_fn(F.col("source_key.source"), F.col("source_no")).cast("double"),
        )
        .withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn(
            "rate",
            F.when(
                F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)
            ).otherwise(0),
        )
        .withColumn(
            "target",
            F.least("cap", F.col("weight") * F.max("rate").over(global_window)),
        )
        .withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn("remainder", F.expr("target - epochs * source_size"))
        .drop("weight", "cap", "rate")
    )


def _assign_blocks(df: DataFrame, sources: Lookup) -> DataFrame:
    return sources.join(df, ["source_key"], spread_by="key").withColumn(
        "block", F.pmod("key", "n_blocks")
    )


def _quotas(sources: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the partial epoch's ``last_block``, the ``last_keys`` selected from it, and the total block ``quota``."""
    blocks = (
        docs.filter("remainder > 0")
        .groupBy("source_no", "block", "remainder")
        .agg(F.sum("size").alias("words"))
    )
    cumulative = running_totals(
        blocks,
        ["source_no"],
        "block",
        F.expr(f"block DIV {_BLOCKS_PER_CHUNK}"),
        ["words"],
    )
    last_blocks = Lookup(
        cumulative.withColumn("gap", F.expr("remainder - (words_so_far - words)"))
        .filter("gap > 0 AND gap <= words")
        .select("source_no", "block", "gap")
    )
    cutoffs = (
        last_blocks.join(docs, ["source_no", "block"])
        .groupBy("source_no", "block", "gap", "key")
        .agg(F.sum("size").alias("words"))
        .groupBy("source_no", F.col("block").alias("last_block"), "gap")
        .agg(F.sort_array(F.collect_list(F.struct("key", "words"))).alias("docs"))
        .select(
            "source_no",
            "last_block",
            _select_docs_to_fill_gap(F.col("docs"), F.col("gap")).alias("last_keys"),
        )
    )
    return (
        sources.join(cutoffs, "source_no", "left")
        .withColumn("last_block", F.coalesce("last_block", F.lit(-1)))
        .withColumn("quota", F.expr("epochs * n_blocks + last_block + 1"))
    )


def _select_docs_to_fill_gap(docs: Column, gap: Column) -> Column:
    """Return the keys of a subset of a block's documents whose total word count approximates ``gap``.

    Each trial greedily scans a rotation of the block's random order, selecting documents that fit the remaining
    budget, either fully or at least by half. The trial with the smallest error across all rotations is used.
    """

    def make_state(remaining: Column, keys: Column) -> Column:
        return F.struct(remaining.alias("left"), keys.alias("keys"))

    def run_trials(min_fit_fraction: float) -> Column:
        def add_if_fits(acc: Column, doc: Column) -> Column:
            updated = make_state(
                acc["left"] - doc["words"], F.array_append(acc["keys"], doc["key"])
            )
            return F.when(
                min_fit_fraction * doc["words"] <= acc["left"], updated
            ).otherwise(acc)

        def run_trial(start: Column) -> Column:
            rotated = F.slice(F.concat(docs, docs), start, F.size(docs))
            initial = make_state(gap, F.array().cast("array<bigint>"))
            return F.aggregate(
                rotated,
                initial,
                add_if_fits,
                lambda acc: make_state(F.abs(acc["left"]), acc["keys"]),
            )

        return F.transform(F.sequence(F.lit(1), F.size(docs)), run_trial)

    return F.array_min(F.concat(run_trials(1), run_trials(0.5)))["keys"]


def _sample_blocks(draw_ranges: DataFrame, seed: int) -> DataFrame:
    """Map each draw to ``source_no``, ``block``, ``epoch`` and ``shard``, without replacement within an epoch."""
    epoch_length = F.expr("IF(epoch < epochs, n_blocks, last_block + 1)")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_no", "epoch"), epoch_length)
    block_id = (F.expr("draw % n_blocks") * _STRIDE + offset) % epoch_length
    return (
        draw_ranges.withColumn(
            "draw", F.explode(F.expr("sequence(first, first + n - 1)"))
        )
        .withColumn("epoch", F.expr("draw DIV n_blocks"))
        .select("source_no", block_id.alias("block"), "epoch", "shard")
    )
