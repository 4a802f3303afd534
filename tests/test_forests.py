"""Test random forests against a brute-force split search and across partitioning and batching strategies."""

import math
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tablewright.ml.catalogue import create_learner
from tablewright.ml.trees import bundles, forest, forest_model
from tablewright.ml.trees.forest import RandomForest
from tablewright.ml.trees.gini import (
    Frontier,
    TreeSet,
    GrowthParams,
    Level,
    grow_subtrees,
)
from tablewright.ml.trees.nodes import Nodes
from tablewright.ml.trees.rules import node_table, write_rules
from tablewright.plans import tasks
from tests.cases import create_examples_df, to_indexed_pandas
from tests.helpers import collect_sorted_rows

FEATURE_NAMES = ["a", "b", "c", "constant"]


@pytest.fixture(scope="module")
def rows() -> tuple[np.ndarray, np.ndarray]:
    """Generate three noisy classes. A third of the rows have identical features, and a few have a missing value."""
    rng = np.random.default_rng(3)
    features = np.column_stack([rng.integers(0, 30, (450, 3)), np.ones(450)])
    labels = np.array([1, 4, 9])[
        np.digitize(features[:, 0] + features[:, 1] + rng.normal(0, 6, 450), [24, 36])
    ]
    features[::3], features[1::40, 1] = features[0], np.nan
    return features, labels


@pytest.fixture(scope="module")
def examples(spark, rows):
    return create_examples_df(spark, *rows)


def _compute_gini_impurity(labels: np.ndarray, left_mask: np.ndarray) -> float:
    return sum(
        len(side) - np.square(np.bincount(side)).sum() / len(side)
        for side in (labels[left_mask], labels[~left_mask])
    )


def _set_trees_per_batch(monkeypatch, examples, trees: int) -> None:
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    monkeypatch.setattr(
        forest, "BATCH_ROWS_PER_CORE", trees * examples.count() // num_cores
    )


def _traverse_tree(nodes, features):
    """Yield the path, node and indices of the rows routed to each node of a single tree."""
    indices_by_path = {"T": np.arange(len(features))}
    for path, node in nodes.iterrows():
        yield path, node, (indices := indices_by_path.pop(path))
        if node.feature:
            left_mask = (
                features[indices, FEATURE_NAMES.index(node.feature)] <= node.threshold
            )
            indices_by_path |= {
                f"{path}L": indices[left_mask],
                f"{path}R": indices[~left_mask],
            }
    assert not indices_by_path


def test_splits_minimise_gini_impurity_within_constraints(examples, rows):
    features, labels = rows
    tree = RandomForest(
        trees=1, max_depth=7, max_features=1.0, min_split=9, min_leaf=3
    ).fit(examples)
    for path, node, indices in _traverse_tree(
        to_indexed_pandas(node_table(tree, FEATURE_NAMES), "node_path"), features
    ):
        assert list(node.class_rows) == [
            (labels[indices] == label).sum() for label in (1, 4, 9)
        ]
        split_masks = [
            column <= value
            for column in features[indices].T
            for value in np.unique(column)
        ]
        impurities = [
            _compute_gini_impurity(labels[indices], mask)
            for mask in split_masks
            if 3 <= mask.sum() <= len(indices) - 3
        ]
        if (
            impurities
            and len(path) <= 7
            and len(indices) >= 9
            and len(set(labels[indices])) > 1
        ):
            left_mask = (
                features[indices, FEATURE_NAMES.index(node.feature)] <= node.threshold
            )
            assert _compute_gini_impurity(labels[indices], left_mask) == pytest.approx(
                min(impurities)
            )
        else:
            assert node.feature is None


@pytest.mark.parametrize(
    "settings", [{}, {"bootstrap": True, "random_cuts": True, "min_leaf": 2}]
)
def test_predictions_are_independent_of_partitioning_and_batching(
    examples, monkeypatch, settings
):
    learner = RandomForest(trees=6, max_features=0.5, **settings)
    expected = to_indexed_pandas(
        learner.fit(examples).transform(examples).drop("features"), "row_id"
    )
    monkeypatch.setattr(forest, "BUNDLE_ROWS", 140)
    _set_trees_per_batch(monkeypatch, examples, trees=4)
    monkeypatch.setattr(forest_model, "BROADCAST_FOREST_BYTES", 0)
    monkeypatch.setattr(tasks, "GROUP_ROWS", 60)
    model = learner.fit(examples.repartition(3))
    assert [len(batch.top.trees) for batch in model.batches] == [
        3,
        3,
    ] and model.batches[0].top.grove.depth.max() > 3
    assert to_indexed_pandas(
        model.transform(examples).drop("features"), "row_id"
    ).equals(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, math.inf])
def test_pruned_forest_matches_forest_trained_with_same_limits(
    examples, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(forest_model, "BROADCAST_FOREST_BYTES", broadcast_bytes)
    _set_trees_per_batch(monkeypatch, examples, trees=8)
    full_learner = RandomForest(trees=9, max_depth=None, min_split=2, bootstrap=True)
    small_learners = [
        replace(full_learner, trees=4, max_depth=1),
        replace(full_learner, trees=7, max_depth=5, min_split=20),
    ]
    pruned = to_indexed_pandas(
        full_learner.fit(examples).with_predictions(
            examples, [learner.pruning for learner in small_learners]
        ),
        "row_id",
    )
    for predictions, learner in zip(np.stack(pruned.predictions).T, small_learners):
        assert (
            predictions
            == to_indexed_pandas(
                learner.fit(examples).transform(examples), "row_id"
            ).prediction
        ).all()


def test_random_split_thresholds_are_uniform_over_feature_range(spark):
    values = np.linspace(0, 10, 200) ** 2
    examples = create_examples_df(spark, values[:, None], 1 * (values > 9))
    stumps = RandomForest(trees=400, max_depth=1, random_cuts=True).fit(examples)
    thresholds = node_table(stumps, ["x"]).where("node_path = 'T'").toPandas().threshold
    assert np.quantile(thresholds, [0.25, 0.5, 0.75]) == pytest.approx(
        [25, 50, 75], abs=7
    )


def test_rules_are_written_in_depth_first_order(spark, tmp_path):
    tree = create_learner("DTC").fit(
        create_examples_df(spark, [[1], [2], [3], [3]], [0, 1, 0, 0])
    )
    write_rules(node_table(tree, ["x"]), f"{tmp_path}/rules")
    assert "".join(
        map(Path.read_text, sorted(tmp_path.glob("rules/part-*")))
    ).splitlines() == [
        "|--- x <= 2.5",
        "|   |--- x <= 1.5",
        "|   |   |--- class: 0",
        "|   |--- x >  1.5",
        "|   |   |--- class: 1",
        "|--- x >  2.5",
        "|   |--- class: 0",
    ]


@pytest.mark.parametrize("trees", [1, 20])
def test_single_row_fit_handles_empty_bootstrap_samples(spark, trees):
    single_row_df = create_examples_df(spark, [[1.0, 2.0]], [1])
    for seed in range(3):
        assert (
            RandomForest(trees=trees, bootstrap=True, seed=seed)
            .fit(single_row_df)
            .transform(single_row_df)
            .first()
            .prediction
            == 1
        )


@pytest.mark.parametrize(
    "settings",
    [{"trees": 0}, {"min_split": 1}, {"max_features": "half"}, {"max_features": 2}],
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        RandomForest(**settings)


def _measure_tree_peak_memory(rows: int, classes: int, candidates: int) -> int:
    """Return the peak memory usage, in bytes, of one task growing a tree on random data."""
    rng = np.random.default_rng(5)
    zero = np.zeros(1, int)
    bins = rng.integers(0, 255, (rows, 64), np.uint8)
    labels = rng.integers(0, classes, rows)
    params = GrowthParams(
        np.full(64, 255),
        classes,
        candidates,
        max_depth=4,
        min_split=2,
        min_leaf=1,
        bin_values=None,
    )
    roots = np.arange(100)
    node_ids = np.arange(rows) % 100
    counts = np.bincount(node_ids * classes + labels, minlength=100 * classes).reshape(
        100, -1
    )
    tree_set = TreeSet(Nodes.leaves(100), counts, zero.repeat(100))
    frontier = Frontier(roots, roots.astype("u8"), 0 * roots)
    tracemalloc.start()
    try:
        assert (
            grow_subtrees(
                params, tree_set, frontier, bins, labels, np.arange(rows), node_ids
            ).depth.max()
            == 4
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tree_growth_memory_is_bounded_with_many_classes():
    assert _measure_tree_peak_memory(20_000, classes=30, candidates=16) < 40 << 20


def test_batch_count_is_bounded_for_large_inputs(examples, monkeypatch):
    monkeypatch.setattr(forest, "BATCH_ROWS_PER_CORE", 1)
    assert len(RandomForest(trees=4, max_depth=2).fit(examples).batches) == 2


def test_large_node_histogram_is_not_recomputed_after_unbalanced_split(monkeypatch):
    rows, zero = np.arange(5000), np.zeros(1, int)
    bins = (rows[:, None] == np.arange(20)).astype(np.uint8)
    labels = 1 * (rows < 20)
    params = GrowthParams(
        np.full(20, 2), 2, 20, max_depth=24, min_split=2, min_leaf=1, bin_values=None
    )
    initial_state = TreeSet(Nodes.leaves(1), np.bincount(labels)[None], zero), Frontier(
        zero, zero.astype("u8"), zero
    )
    input_sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args, **kwargs: input_sizes.append(len(args[0]))
        or bincount(*args, **kwargs),
    )
    tree_set = grow_subtrees(params, *initial_state, bins, labels, rows, 0 * rows)
    assert tree_set.counts[1::2].tolist() == [
        [4980, positives] for positives in range(19, -1, -1)
    ]
    assert sum(input_sizes) < 2 * bins.size


@pytest.mark.parametrize("classes", [2, 5])
def test_random_splits_on_small_nodes_skip_histograms_and_build_same_tree(
    monkeypatch, classes
):
    rng = np.random.default_rng(8)
    zero = np.zeros(1, int)
    rows = np.arange(4000)
    bin_counts = np.array([256, 40, 3, 2, 1, 1, 1])
    bins = rng.integers(0, bin_counts, (4000, 7)).astype(np.uint8)
    labels = rng.integers(0, classes, 4000)
    params = GrowthParams(
        bin_counts,
        classes,
        2,
        9,
        8,
        3,
        bin_values=np.tile(np.arange(256.0) ** 2, (7, 1)),
    )
    initial_state = TreeSet(Nodes.leaves(1), np.bincount(labels)[None], zero), Frontier(
        zero, zero.astype("u8"), zero
    )
    (expected, frontier), node_ids, encoded = (
        initial_state,
        0 * rows,
        params.coded(bins, labels),
    )
    while len(frontier.leaf):
        level = Level(params, frontier)
        histograms = [
            level.tally_node(encoded, rows[node_ids == leaf], index)
            for index, leaf in enumerate(frontier.leaf)
        ]
        expected, frontier = level.apply(
            expected, level.best_splits(*map(np.concatenate, zip(*histograms)))
        )
        node_ids = expected.nodes.step(bins, rows, node_ids)
    np.testing.assert_equal(
        grow_subtrees(params, *initial_state, bins, labels, rows, 0 * rows), expected
    )
    monkeypatch.setattr("tablewright.ml.trees.gini.LARGE_NODE_ROWS", len(rows))
    monkeypatch.setattr(
        Level, "best_splits", lambda *_: pytest.fail("cells were counted")
    )
    actual = grow_subtrees(params, *initial_state, bins, labels, rows, 0 * rows)
    assert actual.depth.max() == 9
    np.testing.assert_equal(actual, expected)


def test_bootstrap_samples_only_rows_in_frontier_leaves(monkeypatch):
    ids = np.arange(1000)
    input_sizes = []
    bootstrap_counts = bundles.scrambled_copies
    block = bundles.RowBlock(0, ids, 0 * ids, (ids[:, None] >= 30).astype(np.uint8))
    stump = Nodes.leaves(1).split(np.array([0]), 0, 0)
    monkeypatch.setattr(
        bundles,
        "scrambled_copies",
        lambda tree, keys: input_sizes.append(len(keys))
        or bootstrap_counts(tree, keys),
    )
    ((leaf, rows),) = block.route(stump, np.array([7]), np.array([1]), bootstrap_seed=3)
    assert (leaf, input_sizes) == (1, [30])
    np.testing.assert_array_equal(
        rows,
        ids[:30].repeat(bootstrap_counts(7, bundles.random_uint64_array(3, ids))[:30]),
    )


def test_vote_aggregation_skips_classes_absent_from_leaf(monkeypatch):
    leaves = np.arange(40)
    input_sizes = []
    bincount = np.bincount
    ballot = forest_model.Ballot(
        [forest_model.Pruning(30)], tree=leaves, shares=[np.eye(40)]
    )
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: input_sizes.append(len(args[0])) or bincount(*args),
    )
    votes = ballot.votes(2, leaves % 2, leaves)
    np.testing.assert_array_equal(
        votes, [(leaves % 2 == row) & (leaves < 30) for row in (0, 1)]
    )
    assert sum(input_sizes) == 30


@pytest.mark.parametrize("min_leaf", [1, 4])
def test_binary_classification_skips_sparse_histograms_and_builds_same_tree(
    monkeypatch, min_leaf
):
    rng = np.random.default_rng(9)
    zero = np.zeros(1, int)
    rows = np.arange(3000)
    bin_counts = np.array([256, 40, 3, 2, 1, 1, 1])
    bins = rng.integers(0, bin_counts, (3000, 7)).astype(np.uint8)
    labels = rng.integers(0, 2, 3000)
    params = GrowthParams(
        bin_counts, 2, 2, max_depth=12, min_split=2, min_leaf=min_leaf, bin_values=None
    )
    initial_state = TreeSet(Nodes.leaves(1), np.bincount(labels)[None], zero), Frontier(
        zero, zero.astype("u8"), zero
    )
    (expected, frontier), node_ids, encoded = (
        initial_state,
        0 * rows,
        params.coded(bins, labels),
    )
    while len(frontier.leaf):
        level = Level(params, frontier)
        histograms = [
            level.tally_node(encoded, rows[node_ids == leaf], index)
            for index, leaf in enumerate(frontier.leaf)
        ]
        expected, frontier = level.apply(
            expected, level.best_splits(*map(np.concatenate, zip(*histograms)))
        )
        node_ids = expected.nodes.step(bins, rows, node_ids)
    monkeypatch.setattr(
        Level, "best_splits", lambda *_: pytest.fail("cells were listed")
    )
    np.testing.assert_equal(
        grow_subtrees(params, *initial_state, bins, labels, rows, 0 * rows), expected
    )


def test_equivalent_prunings_are_deduplicated_before_voting():
    nodes = Nodes.leaves(2).split(np.array([0, 1]), 0, 0).split(np.array([2]), 0, 0)
    counts = np.array([[6, 4], [5, 5], [2, 3], [4, 1], [5, 0], [0, 5], [2, 0], [0, 3]])
    tree_set = TreeSet(nodes, counts, np.array([0, 0, 1, 1, 1, 1, 2, 2]))
    limits = [
        (2, 9, 2),
        (0, 1, 2),
        (1, 9, 2),
        (7, 50, 2),
        (2, 1, 2),
        (-3, 9, 2),
        (2, 9, 6),
        (3, math.inf, 2),
    ]
    prunings = [forest_model.Pruning(*args) for args in limits]
    rows = np.array([0, 1, 2, 0, 1, 2])
    leaves = np.array([6, 7, 3, 4, 4, 5])
    ballot, columns = forest_model.Ballot.of(tree_set, prunings).distinct()
    deduplicated_votes = forest_model._Votes.of(
        np.arange(3), ballot.votes(3, rows, leaves), columns
    )
    votes_per_pruning = [
        forest_model.Ballot.of(tree_set, [pruning]).votes(3, rows, leaves)
        for pruning in prunings
    ]
    assert len(ballot.prunings) == 5
    np.testing.assert_array_equal(
        deduplicated_votes.matrix(16), np.hstack(votes_per_pruning)
    )


def test_batches_share_large_node_passes_and_build_same_trees(examples, monkeypatch):
    passes = []
    best_splits = forest._ForestBuilder._best_splits
    monkeypatch.setattr(
        forest._ForestBuilder,
        "_best_splits",
        lambda *args: passes.append(args) or best_splits(*args),
    )
    monkeypatch.setattr(forest, "BUNDLE_ROWS", 140)
    monkeypatch.setattr(forest, "BATCH_ROWS_PER_CORE", 1)
    learner = RandomForest(trees=3, max_depth=3, max_features=0.75, bootstrap=True)
    shared_model = learner.fit(examples)
    assert (len(shared_model.batches), len(passes)) == (2, 3)
    monkeypatch.setattr(forest, "PASS_CELLS", 1)
    separate_model = learner.fit(examples)
    assert len(passes) == 3 + 6
    np.testing.assert_equal(
        [batch.top for batch in shared_model.batches],
        [batch.top for batch in separate_model.batches],
    )
    assert collect_sorted_rows(shared_model.transform(examples)) == collect_sorted_rows(
        separate_model.transform(examples)
    )


def test_scoring_does_not_checkpoint_rows_per_tree(examples, monkeypatch):
    model = RandomForest(trees=3, max_depth=4).fit(examples)
    checkpointed_cols = []
    checkpoint = forest_model.checkpoint
    expected = collect_sorted_rows(model.transform(examples))
    monkeypatch.setattr(forest_model, "BROADCAST_FOREST_BYTES", 0)
    monkeypatch.setattr(
        forest_model,
        "checkpoint",
        lambda df, **kwargs: checkpointed_cols.extend(df.columns)
        or checkpoint(df, **kwargs),
    )
    assert collect_sorted_rows(model.transform(examples)) == expected
    assert "votes" in checkpointed_cols and "parcel" not in checkpointed_cols
