"""A distributed k-nearest-neighbour join between two tables of any size.

A k-d tree partitions the candidates into cells of bounded size. Each query first searches its
own cell to establish a search radius, then searches only the cells within that radius.
Cells are searched nearest first, in rounds ("waves"), and the radius is tightened after each one.
The result is exact, and its cost grows with the data's intrinsic dimension.
"""

import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.draws import random_uniform
from tablewright.ml.neighbours.space import (
    Boxes,
    CellIndex,
    DistanceMetric,
    box_of,
    build_kd_tree,
)
from tablewright.ml.trees.nodes import Nodes
from tablewright.plans.joins import lookup_join, union_all
from tablewright.plans.tasks import (
    map_arrays,
    map_batches,
    map_groups,
    to_matrix,
    meet,
    values_of,
)
from tablewright.plans.workspace import checkpoint, remove_checkpoint

# A cell holds up to about CELL_ROWS rows, unless that would require more than MOST_CELLS cells. That limit
# bounds the size of the tree sent to every task. Partitioning depends only on the data, never on the cluster.
CELL_ROWS = 60_000
FEWEST_CELL_ROWS = 250
FEWEST_CELLS = 24
MOST_CELLS = 500_000
CELLS_PER_SAMPLE = 1000
CELLS_PER_WAVE = 32

# Sentinel cell id: the query has more cells to search than fit in the current wave.
_LATER_WAVE = -1
_QUERIES_AT_ONCE = 4000
_VISITS_AT_ONCE = 40_000
# Each result row is either a neighbour with its squared distance, or another cell to search with the squared radius.
_FINDINGS = "row_id long, squared double, neighbour long, label int, cell int, features array<double>"


def _limit_duplicates(candidates: DataFrame, count: int) -> DataFrame:
    """Keep only the ``count`` smallest ids among candidates with identical features.

    The tree cannot split duplicates, and the dropped rows could never be selected as neighbours.
    Only fingerprints are ranked, so the features are neither sorted nor shuffled. Spark applies the limit within
    each partition first, so a large group of duplicates is never shuffled to a single task.
    """
    fingerprint = {
        "_high": F.xxhash64("features"),
        "_low": F.xxhash64(F.lit(1), "features"),
    }
    hashed = candidates.withColumns(fingerprint)
    window = Window.partitionBy(*fingerprint).orderBy("row_id")
    ranked = hashed.select(
        *fingerprint,
        F.col("row_id").alias("_last"),
        F.row_number().over(window).alias("_copy"),
    )
    with_cutoff = lookup_join(
        hashed, ranked.filter(F.col("_copy") == count).drop("_copy"), list(fingerprint)
    )
    filtered = with_cutoff.filter(
        F.coalesce(F.col("row_id") <= F.col("_last"), F.lit(True))
    )
    return filtered.select("row_id", "features", F.col("label").cast("int"))


def _with_cell(rows: DataFrame, tree: Nodes) -> DataFrame:
    cell = (
        F.lit(0) if tree.size == 1 else map_arrays(rows, partial(box_of, tree), "int")
    )
    return rows.withColumn("cell", cell)


def _partition_into_cells(
    candidates: DataFrame, rows: int, count: int, metric: DistanceMetric
) -> Nodes:
    """Build the partitioning tree by splitting each cell on a sample of its rows, repeating while any is too large."""
    tree = Nodes.leaves(1, float)
    largest_cell_rows = rows
    samples_per_cell = max(64, 4 * count)
    max_rows = max(CELL_ROWS, largest_cell_rows // MOST_CELLS)
    target_rows = min(
        max(largest_cell_rows // FEWEST_CELLS, FEWEST_CELL_ROWS), max_rows
    )

    def split_cell(sample: pa.Table) -> Iterator[list]:
        subtree = build_kd_tree(
            to_matrix(sample.sort_by("row_id")["features"]),
            samples_per_cell,
            count,
            metric,
        )
        if subtree.size > 1:
            yield [sample["cell"][:1], [pickle.dumps(subtree)]]

    while True:
        fraction = samples_per_cell / max(
            target_rows, largest_cell_rows / CELLS_PER_SAMPLE
        )
        sample = _with_cell(
            candidates.filter(random_uniform(tree.size, "cells", "row_id") < fraction),
            tree,
        )
        subtrees = dict(
            sorted(
                map_groups(
                    sample, "cell", tree.size, split_cell, "cell int, piece binary"
                ).collect()
            )
        )
        parts = [tree, *map(pickle.loads, subtrees.values())]
        tree = Nodes.joined(parts)
        tree.move(
            np.cumsum([part.size for part in parts])[:-1],
            np.array(list(subtrees), np.intp),
        )
        if subtrees and largest_cell_rows > 2 * max_rows:
            largest_cell_rows = (
                _with_cell(candidates, tree)
                .groupBy("cell")
                .count()
                .select(F.max("count"))
                .first()[0]
            )
        if not subtrees or largest_cell_rows <= 2 * max_rows:
            return tree


class _QueryRouter(NamedTuple):
    """Routes queries to the cells they must search in a given ``wave``, numbered from 0."""

    boxes: Boxes
    metric: DistanceMetric
    slack: float
    cells_per_wave: int
    wave: int = 0

    def visits(
        self, query_ids: np.ndarray, queries: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[list]:
        """Yield this wave's cells within each query's radius, nearest first. A smaller radius drops only trailing cells."""
        rows, cells, sq_dists = self.boxes.others_within(
            queries, sq_radii / self.slack**2, self.metric
        )
        order = np.lexsort([cells, sq_dists, rows])
        rank_in_wave = (
            np.arange(len(order))
            - np.searchsorted(rows[order], rows[order])
            - self.wave * self.cells_per_wave
        )
        routes = np.stack(
            [
                rows[order],
                np.where(rank_in_wave < self.cells_per_wave, cells[order], _LATER_WAVE),
            ]
        )
        routes = routes[:, (rank_in_wave >= 0) & (rank_in_wave <= self.cells_per_wave)]
        for rows, cells in np.array_split(
            routes, 1 + routes.shape[1] // _VISITS_AT_ONCE, axis=1
        ):
            nulls = pa.nulls(len(rows))
            yield [query_ids[rows], sq_radii[rows], nulls, nulls, cells, queries[rows]]

    def plan(self, pending: pa.RecordBatch) -> Iterator[list]:
        for batch in pa.table(pending).to_batches(_QUERIES_AT_ONCE):
            query_ids = values_of(batch["row_id"])
            sq_radii = values_of(batch["squared"])
            yield from self.visits(query_ids, to_matrix(batch["features"]), sq_radii)


def _search_cell(
    count: int,
    metric: DistanceMetric,
    onward: _QueryRouter | None,
    visitors: pa.Table,
    residents: pa.Table,
) -> Iterator[list]:
    """Yield the neighbours of the queries (``visitors``) among one cell's candidates (``residents``).

    If an ``onward`` router is given, also yield the cells each query must search next.
    """
    if not len(residents):
        return
    ids = values_of(residents["row_id"])
    labels = residents["label"]
    cell_index = CellIndex(to_matrix(residents["features"]), ids, count, metric)
    for batch in visitors.combine_chunks().to_batches(_QUERIES_AT_ONCE):
        queries = to_matrix(batch["features"])
        query_ids = values_of(batch["row_id"])
        sq_radii = values_of(batch["squared"]).copy()
        rows, point_idx, sq_dists = cell_index.nearest(queries, sq_radii)
        nulls = pa.nulls(len(rows))
        yield [
            query_ids[rows],
            sq_dists,
            ids[point_idx],
            labels.take(point_idx),
            nulls,
            nulls,
        ]
        if onward:
            yield from onward.visits(query_ids, queries, sq_radii)


def _merge_top_k(matches: DataFrame, count: int) -> DataFrame:
    """Return each query's ``count`` nearest matches, with the updated squared search radius as ``squared``."""
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("squared", "neighbour", "label"))
    )
    sq_radius = F.coalesce(F.get(sorted_matches, count - 1)["squared"], F.lit(np.inf))
    return matches.groupBy("row_id").agg(
        F.slice(sorted_matches, 1, count).alias("best"), sq_radius.alias("squared")
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    skip_self: bool = False,
    metric: DistanceMetric = DistanceMetric(),
    slack: float = 1.0,
) -> DataFrame:
    """Return each query's ``row_id`` and ``count`` nearest candidates as ``neighbours``; empty if there are no candidates.

    Both tables must hold complete examples. Neighbours are structs of ``distance``, ``row_id`` and ``label``,
    sorted by distance with ties broken by the smaller id. ``skip_self`` excludes the query's own id.
    A ``slack`` above 1 searches fewer cells, but a neighbour may be up to that many times as far as the true one.
    """
    if count < 1 or slack < 1:
        raise ValueError(f"count and slack must be at least 1, not {count} and {slack}")
    k = count + skip_self
    candidates = checkpoint(_limit_duplicates(candidates, k))
    num_candidates = candidates.count()
    tree = _partition_into_cells(candidates, num_candidates, k, metric)
    cell_candidates = _with_cell(candidates, tree)

    def search_cells(
        visitors: DataFrame, onward: _QueryRouter | None = None
    ) -> DataFrame:
        search_fn = partial(_search_cell, k, metric, onward)
        visitors = visitors.select(initial_queries.columns)
        return meet(
            visitors,
            cell_candidates,
            "cell",
            F.col("row_id"),
            search_fn,
            _FINDINGS,
            resident_rows=num_candidates,
        )

    initial_queries = checkpoint(
        _with_cell(
            queries.select("row_id", "features", F.lit(np.inf).alias("squared")), tree
        )
    )
    router = _QueryRouter(Boxes.of(tree), metric, slack, CELLS_PER_WAVE)
    is_pending = F.col("cell") == _LATER_WAVE
    routes = checkpoint(search_cells(initial_queries, router))
    matches = routes.filter("cell IS NULL").unionByName(
        search_cells(routes.filter(~is_pending))
    )
    while routes.filter(is_pending).count():
        router = router._replace(wave=router.wave + 1)
        top_k = checkpoint(_merge_top_k(matches, k), free_shuffles=True)
        pending = (
            routes.filter(is_pending)
            .select("row_id", "features")
            .join(top_k.drop("best"), "row_id")
        )
        previous_routes = routes
        routes = checkpoint(map_batches(pending, router.plan, _FINDINGS))
        remove_checkpoint(previous_routes)
        matches = union_all(
            [
                top_k.select("row_id", F.inline("best")),
                search_cells(routes.filter(~is_pending)),
            ]
        )

    if skip_self:
        matches = matches.filter("neighbour != row_id")
    neighbour = F.struct(
        F.sqrt("squared").alias("distance"), F.col("neighbour").alias("row_id"), "label"
    )
    nearest = F.slice(F.sort_array(F.collect_list(neighbour)), 1, count)
    return matches.groupBy("row_id").agg(nearest.alias("neighbours"))
