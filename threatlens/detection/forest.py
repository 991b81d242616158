"""Apply a saved random forest to a batch or streaming DataFrame.

The split thresholds of a three-feature forest divide the feature space into a grid, and all rows in
a cell reach the same leaves. Scores are therefore precomputed per cell, and each row needs only three
binary searches and one hash lookup in the JVM, regardless of the number of trees. (Translating the
trees into ``CASE`` expressions generates methods too large for the JIT compiler and is far slower.)
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threatlens.defaults import FEATURES

# Size limits: larger models are rejected, larger grids are split, and larger lookup tables are shuffled, not broadcast.
MAX_FOREST_NODES = 1_000_000
MAX_GRID_CELLS = 1_000_000
MAX_BROADCAST_CELLS = 4_000_000

# Each feature's contribution to the score, in the same order as FEATURES.
CONTRIBUTION_COLUMNS = ("size_effect", "latency_effect", "error_effect")


class ModelNotFoundError(LookupError):
    """Raised when the requested model does not exist at the given location."""


@dataclass(frozen=True)
class Leaf:
    """A tree leaf's feature bounds (``lower < feature <= upper``), threat probability and feature contributions."""

    lower: np.ndarray
    upper: np.ndarray
    threat_share: float
    credits: np.ndarray


class Grid:
    """A lookup grid over the feature space, with bin edges taken from the bounds of the given leaves."""

    def __init__(self, leaves: Sequence[Leaf]) -> None:
        self.leaves = leaves
        bounds = np.array(
            [bound for leaf in leaves for bound in (leaf.lower, leaf.upper)]
        )
        # Always include zero, as Bucketizer needs an edge even for a feature that no tree splits on.
        self.edges = [
            np.union1d(column[np.isfinite(column)], [0.0]) for column in bounds.T
        ]
        self.shape = tuple(len(edges) + 1 for edges in self.edges)
        self.n_cells = math.prod(self.shape)

    def split(self, max_cells: int) -> list["Grid"]:
        """Recursively split the leaves until each grid has at most ``max_cells`` cells or a single leaf."""
        midpoint = len(self.leaves) // 2
        if self.n_cells <= max_cells or not midpoint:
            return [self]
        return Grid(self.leaves[:midpoint]).split(max_cells) + Grid(
            self.leaves[midpoint:]
        ).split(max_cells)

    def sums(self, n_values: int) -> np.ndarray:
        """Sum the first ``n_values`` leaf values per cell: threat probability, then feature contributions."""
        sums = np.zeros((*self.shape, n_values))
        bounds = [np.concatenate([[-np.inf], edges, [np.inf]]) for edges in self.edges]
        for leaf in self.leaves:
            ranges = zip(bounds, leaf.lower, leaf.upper)
            slices = tuple(
                slice(axis.searchsorted(lower), axis.searchsorted(upper))
                for axis, lower, upper in ranges
            )
            sums[slices] += (leaf.threat_share, *leaf.credits)[:n_values]
        return sums.reshape(self.n_cells, n_values)

    def look_up(
        self, rows: DataFrame, output_cols: Sequence[str], join_hint: str
    ) -> DataFrame:
        """Left join the per-cell sums as ``output_cols``, plus helper columns. Sums are null if any feature is null."""
        cell_col, *bin_cols = (
            f"{output_cols[0]}_{suffix}" for suffix in ("cell", *FEATURES)
        )
        # A single row of arrays keeps the query plan small. A row per cell would slow down every optimizer pass.
        arrow_table = pa.table(
            {
                name: [sums]
                for name, sums in zip(output_cols, self.sums(len(output_cols)).T)
            }
        )
        cols_sql = ", ".join(output_cols)
        lookup_df = rows.sparkSession.createDataFrame(arrow_table).selectExpr(
            f"inline(arrays_zip(sequence(0, size({output_cols[0]}) - 1), {cols_sql})) AS ({cell_col}, {cols_sql})"
        )
        cell_id_sql = " + ".join(
            f"{name} * {math.prod(self.shape[axis + 1 :])}"
            for axis, name in enumerate(bin_cols)
        )
        # For shuffle joins, salt null join keys to avoid skew. Negative keys never match a cell.
        null_key_sql = (
            "-1"
            if join_hint == "broadcast"
            else f"-1 - pmod(hash(`{'`, `'.join(rows.columns)}`), 1000000)"
        )
        join_condition = F.expr(
            f"coalesce(int({cell_id_sql}), {null_key_sql}) = {cell_col}"
        )
        return bin_values(rows, FEATURES, self.edges, bin_cols).join(
            lookup_df.hint(join_hint), join_condition, "left"
        )


class Forest:
    """A binary classifier whose score is the mean ``threat_share`` of the leaves that a row reaches."""

    def __init__(
        self, name: str, nodes: Iterable[Row], max_grid_cells: int = MAX_GRID_CELLS
    ) -> None:
        nodes_by_id = {node.node_id: node for node in nodes}
        roots = sorted(
            (node for node in nodes_by_id.values() if node.node_depth == 0),
            key=lambda node: node.tree_id,
        )
        if not roots:
            raise ModelNotFoundError(f"No saved model is named {name!r}")
        self.name = name
        self.n_trees = len(roots)
        self.base_score = sum(root.threat_share for root in roots) / self.n_trees
        full_grid = Grid(
            [leaf for root in roots for leaf in _iter_leaves(root, nodes_by_id)]
        )
        self.thresholds = dict(zip(FEATURES, full_grid.edges))
        self._grids = full_grid.split(max_grid_cells)

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame, name: str) -> "Forest":
        """Load the named model from a DataFrame with one row per tree node."""
        return cls(name, _collect_nodes(nodes_df.filter(F.col("model_name") == name)))

    @classmethod
    def all_from_nodes(cls, nodes_df: DataFrame) -> list["Forest"]:
        """Load all models from a DataFrame of tree nodes, sorted by name."""
        rows = _collect_nodes(nodes_df)
        if not rows:
            raise ModelNotFoundError("The table of tree nodes is empty")
        model_names = sorted({row.model_name for row in rows})
        return [
            cls(name, (row for row in rows if row.model_name == name))
            for name in model_names
        ]

    def score(self, rows: DataFrame, output_col: str = "ml_score") -> DataFrame:
        """Add a threat probability column, which is null if any feature is null."""
        return self._with_means(rows, [output_col])

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add ``ml_score``, along with the ``base_score`` and per-feature contributions that sum to it.

        Each change in threat probability along a decision path is attributed to the parent node's split feature.
        """
        return self._with_means(rows, ["ml_score", *CONTRIBUTION_COLUMNS]).withColumn(
            "base_score", F.lit(self.base_score)
        )

    def _with_means(self, rows: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        can_broadcast = sum(grid.n_cells for grid in self._grids) <= MAX_BROADCAST_CELLS
        passthrough_cols = [
            f"`{column}`" for column in rows.columns if column not in output_cols
        ]
        sum_cols = [
            [f"_grid{i}_sum{j}" for j in range(len(output_cols))]
            for i in range(len(self._grids))
        ]
        for grid, grid_sum_cols in zip(self._grids, sum_cols):
            rows = grid.look_up(
                rows, grid_sum_cols, "broadcast" if can_broadcast else "shuffle_hash"
            )
        means = (
            f"({' + '.join(cols)}) / {self.n_trees} AS `{name}`"
            for name, cols in zip(output_cols, zip(*sum_cols))
        )
        return rows.selectExpr(*passthrough_cols, *means)


def bin_values(
    rows: DataFrame,
    columns: Sequence[str],
    edges: Sequence[Sequence[float]],
    bin_cols: Sequence[str],
) -> DataFrame:
    """Add a bin index for each column: the number of edges strictly below the value. Edges must be ascending."""
    splits = [
        [
            -math.inf,
            *np.nextafter(np.asarray(col_edges, float), math.inf).tolist(),
            math.inf,
        ]
        for col_edges in edges
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(columns),
        outputCols=list(bin_cols),
        handleInvalid="keep",
    )
    return bucketizer.transform(rows)


def _collect_nodes(nodes_df: DataFrame) -> list[Row]:
    rows = nodes_df.take(MAX_FOREST_NODES + 1)
    if len(rows) > MAX_FOREST_NODES:
        raise ValueError(f"A saved model may have at most {MAX_FOREST_NODES} nodes")
    return rows


def _iter_leaves(root: Row, nodes: dict[int, Row]) -> Iterator[Leaf]:
    """Yield a tree's leaves depth-first, narrowing feature bounds and accumulating contributions along each path."""
    unbounded = np.full(len(FEATURES), np.inf)
    stack = [(root, -unbounded, unbounded, np.zeros(len(FEATURES)))]
    while stack:
        node, lower, upper, contributions = stack.pop()
        if node.feature == "leaf":
            yield Leaf(lower, upper, node.threat_share, contributions)
            continue
        if node.feature not in FEATURES:
            raise ValueError(
                f"The forest tests a feature other than {', '.join(FEATURES)}"
            )
        feature_mask = np.arange(len(FEATURES)) == FEATURES.index(node.feature)
        left = (
            nodes[node.left_id],
            lower,
            np.where(feature_mask, np.minimum(upper, node.threshold), upper),
        )
        right = (
            nodes[node.right_id],
            np.where(feature_mask, np.maximum(lower, node.threshold), lower),
            upper,
        )
        for child, *bounds in (left, right):
            stack.append(
                (
                    child,
                    *bounds,
                    contributions
                    + feature_mask * (child.threat_share - node.threat_share),
                )
            )
