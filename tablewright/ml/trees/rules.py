"""Export a model's trees as a node table or as indented decision rules."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.ml.base import argmax_class
from tablewright.ml.trees.boosting import BoostedModel
from tablewright.ml.trees.bundles import Bundle
from tablewright.ml.trees.forest_model import ForestModel, TreeBatch
from tablewright.ml.trees.gini import TreeSet
from tablewright.ml.trees.gradients import Stage
from tablewright.ml.trees.nodes import Nodes
from tablewright.plans.joins import union_all
from tablewright.plans.tasks import map_batches, to_matrix, sum_batches, values_of
from tablewright.sources.tables import literal_table

_NODE_SCHEMA = "tree int, node_path string, feature string, threshold double, class_rows array<long>"
_BOOSTED_NODE_SCHEMA = (
    "boost_round int, tree int, node_path string, feature string, threshold double, "
    "rows_0 long, rows_1 long, leaf_value double"
)


def _build_node_paths(nodes: Nodes, root_paths: Sequence[str]) -> np.ndarray:
    paths = np.empty(nodes.size, object)
    level = np.arange(len(root_paths))
    paths[level] = root_paths
    while len(level := level[nodes.left[level] != level]):
        left = nodes.left[level]
        paths[left], paths[left + 1] = paths[level] + "L", paths[level] + "R"
        level = np.concatenate([left, left + 1])
    return paths


def _batch_nodes(
    batch: TreeBatch, names: np.ndarray, thresholds: np.ndarray
) -> DataFrame:
    batch_tree_ids, top, bundle_ids = batch.top
    top_paths = _build_node_paths(top.nodes, ["T"] * len(batch_tree_ids))
    top_tree_ids = batch_tree_ids[top.roots()]

    def to_columns(
        trees: TreeSet, tree_ids: np.ndarray, paths: np.ndarray
    ) -> list[np.ndarray]:
        feature, cut, left = trees.nodes
        is_internal = left != np.arange(len(left))
        splits = [
            np.where(is_internal, values, None)
            for values in (names[feature], thresholds[feature, cut])
        ]
        return [tree_ids, paths, *splits, trees.counts]

    def bundles_to_columns(bundles: pa.RecordBatch) -> Iterator[list]:
        for roots, trees in Bundle.read(bundles):
            yield to_columns(
                trees,
                top_tree_ids[roots][trees.roots()],
                _build_node_paths(trees.nodes, top_paths[roots]),
            )

    top_rows = zip(
        *[
            column[bundle_ids < 0].tolist()
            for column in to_columns(top, top_tree_ids, top_paths)
        ]
    )
    top_df = literal_table(batch.bundles.sparkSession, top_rows, _NODE_SCHEMA)
    return top_df.unionByName(
        map_batches(batch.bundles, bundles_to_columns, _NODE_SCHEMA)
    )


def node_table(model: ForestModel, feature_names: Sequence[str]) -> DataFrame:
    """Return one row per node, with its row count per class and the majority class as ``prediction``.

    ``node_path`` is 'T' for a root, followed by 'L' or 'R' for each branch taken. Rows whose ``feature`` is at
    most ``threshold`` go left; both columns are null for leaves.
    """
    names = np.array(feature_names, object)[model.binning.sources]
    thresholds = model.binning.values()
    nodes_df = union_all(
        _batch_nodes(batch, names, thresholds) for batch in model.batches
    )
    return nodes_df.withColumn(
        "prediction", argmax_class(model.classes, F.col("class_rows"))
    )


def boosted_node_table(
    model: BoostedModel, examples: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Like ``node_table``, but with a 1-based ``boost_round`` and a ``leaf_value`` for each leaf.

    ``rows_0`` and ``rows_1`` count the ``examples`` of each label that pass through a node.
    """
    names = np.array(feature_names, object)[model.binning.sources]
    thresholds = model.binning.values()

    def count_leaf_labels(batch: pa.RecordBatch) -> np.ndarray:
        bins = model.binning.apply(to_matrix(batch["features"]))
        labels = values_of(batch["label"])
        stage_cells = (
            (2 * stage.leaves(bins) + np.tile(labels, stage.trees), stage)
            for stage in model.stages
        )
        return np.concatenate(
            [
                np.bincount(cells, minlength=2 * stage.nodes.size)
                for cells, stage in stage_cells
            ]
        )

    def build_node_rows(
        boost_round: int, stage: Stage, label_counts: np.ndarray
    ) -> Iterator[tuple]:
        (feature, cut, left), paths = stage.nodes, _build_node_paths(
            stage.nodes, ["T"] * stage.trees
        )
        tree_ids = np.arange(len(left))
        for node in stage.nodes.inner():
            tree_ids[left[node] : left[node] + 2] = tree_ids[node]
        for node in reversed(range(len(left))):
            split, value = (None, None), stage.values[node]
            if left[node] != node:
                label_counts[node] = (
                    label_counts[left[node]] + label_counts[left[node] + 1]
                )
                split = (names[feature[node]], thresholds[feature[node], cut[node]])
                value = None
            yield boost_round, tree_ids[node], paths[node], *split, *label_counts[
                node
            ], value

    ends = np.cumsum([stage.nodes.size for stage in model.stages])
    counts = (
        sum_batches(
            examples.select("features", "label"), count_leaf_labels, (2 * ends[-1],)
        )
        .astype(int)
        .reshape(-1, 2)
    )
    rounds = enumerate(zip(model.stages, np.split(counts, ends[:-1])), 1)
    node_rows = [
        row
        for boost_round, round_data in rounds
        for row in build_node_rows(boost_round, *round_data)
    ]
    return literal_table(examples.sparkSession, node_rows, _BOOSTED_NODE_SCHEMA)


def write_rules(nodes_df: DataFrame, output_dir: str) -> None:
    """Write a ``node_table`` as indented rules. Read the part files in filename order to get the full text."""
    indent = F.concat(
        F.repeat(F.lit("|   "), F.length("node_path") - 1), F.lit("|--- ")
    )

    def format_line(path_suffix: str, template: str, *columns: str):
        text = F.concat(indent, F.format_string(template, *columns))
        return F.struct(
            F.concat("node_path", F.lit(path_suffix)).alias("place"), text.alias("text")
        )

    branches = F.array(
        format_line("L", "%s <= %s", "feature", "threshold"),
        format_line("R", "%s >  %s", "feature", "threshold"),
    )
    lines = F.when(
        F.isnull("feature"), F.array(format_line(".", "class: %s", "prediction"))
    ).otherwise(branches)
    nodes_df.select("tree", F.inline(lines)).orderBy("tree", "place").select(
        "text"
    ).write.text(output_dir)
