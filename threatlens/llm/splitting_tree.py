"""Allocate each source's quota across shards as a uniform random shuffle would, without performing it.

If the blocks of all sources were shuffled and split into equal shards, the per-source counts in the
first half would follow a multivariate hypergeometric distribution. One sample from it splits the root
of a binary tree over the shards, and each node recursively splits its own quotas. Both the quotas
and the shard sizes are therefore exact. Each node is one row, with one entry per source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.sampling import uniform_draw
from threatlens.llm.arrays import let

# Truncate the support to this many standard deviations, plus as many values, on each side of the mean.
# The remaining tail probability is negligible at double precision.
_TAIL_CUTOFF = 12

# Number of tree levels between repartitions, which distribute the nodes across the cluster.
_LEVELS_PER_STAGE = 7


def split_quotas(quotas_df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split ``source_no`` and ``quota`` rows into rows of ``shard``, ``source_no``, ``first`` and ``n``.

    Each shard is assigned the source's samples ``first`` to ``first + n - 1``. These ranges are disjoint
    and cover the quota, and shard totals differ by at most one.
    """
    part = F.struct(
        "source_no",
        F.lit(0).cast("bigint").alias("first"),
        F.col("quota").cast("bigint").alias("n"),
    )
    nodes_df = quotas_df.filter("quota > 0").agg(
        F.lit(0).cast("bigint").alias("low"),
        F.lit(n_shards).cast("bigint").alias("high"),
        F.sum("quota").alias("total"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes_df = _split_nodes(nodes_df, n_shards, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                nodes_df.sparkSession.sparkContext.defaultParallelism, "low"
            )
    return nodes_df.select(F.col("low").alias("shard"), F.inline("parts"))


def hypergeometric(
    population: Column, successes: Column, draws: Column, uniform: Column
) -> Column:
    """Sample the number of successes in draws without replacement, using the inverse CDF at ``uniform``."""
    success_rate = successes / population
    mean = draws * success_rate
    half_width = _TAIL_CUTOFF * (
        1 + F.sqrt(mean * (1 - success_rate) * (1 - draws / population))
    )
    low = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - half_width)
    )
    high = F.least(successes, draws, F.ceil(mean + half_width))

    def log_ratio(k: Column) -> Column:
        """Return log(P(k + 1) / P(k))."""
        return F.log(
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )

    def accumulate_mass(threshold: Column) -> Column:
        """Sum probabilities relative to P(low), and count the values whose cumulative sum is at most ``threshold``."""

        def step(acc: Column, k: Column) -> Column:
            mass = acc["mass"] + F.exp(acc["log_p"])
            return _walk_state(
                acc["log_p"] + log_ratio(k),
                mass,
                acc["below"] + (mass <= threshold).cast("int"),
            )

        return F.aggregate(
            F.sequence(low, high), _walk_state(F.lit(0.0), F.lit(0.0), F.lit(0)), step
        )

    return F.least(
        high,
        low
        + let(uniform * accumulate_mass(F.lit(0.0))["mass"], accumulate_mass)["below"],
    )


def _walk_state(log_p: Column, mass: Column, below: Column) -> Column:
    return F.struct(log_p.alias("log_p"), mass.alias("mass"), below.alias("below"))


def _split_nodes(nodes_df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Replace each node that spans multiple shards with its two children."""
    low, middle, high, total = map(F.col, ("low", "middle", "high", "total"))

    def count_blocks_before(shard: Column) -> Column:
        return shard * F.expr(f"total DIV {n_shards}") + F.least(
            shard, total % n_shards
        )

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_source(acc: Column, part: Column) -> Column:
        """Sample one source's count against all later sources, conditional on the earlier sources' counts."""
        uniform = uniform_draw(F.struct(low, high, part["source_no"]), "split", seed)
        return let(
            hypergeometric(acc["population"], part["n"], acc["draws"], uniform),
            lambda n: make_state(
                acc["population"] - part["n"],
                acc["draws"] - n,
                F.array_append(acc["drawn"], n),
            ),
        )

    def make_child(start: Column, end: Column, parts: Column) -> Column:
        return F.struct(
            start.alias("low"),
            end.alias("high"),
            F.filter(parts, lambda p: p["n"] > 0).alias("parts"),
        )

    initial_state = make_state(
        count_blocks_before(high) - count_blocks_before(low),
        count_blocks_before(middle) - count_blocks_before(low),
        F.array().cast("array<bigint>"),
    )
    left = F.zip_with("parts", "drawn", lambda part, n: part.withField("n", n))
    right = F.zip_with(
        "parts",
        "drawn",
        lambda part, n: part.withField("first", part["first"] + n).withField(
            "n", part["n"] - n
        ),
    )
    return (
        nodes_df.withColumn("middle", F.expr("(low + high) DIV 2"))
        .withColumn(
            "drawn", F.aggregate("parts", initial_state, sample_source)["drawn"]
        )
        .select(
            "total",
            F.inline(
                F.array(make_child(low, middle, left), make_child(middle, high, right))
            ),
        )
        .filter("low < high")
    )
