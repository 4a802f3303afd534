"""Test nearest-neighbour search against brute force, and oversampling on small classes."""

import tracemalloc

import numpy as np
import pytest

from tablewright.ml.neighbours import search
from tablewright.ml.neighbours.oversampling import BorderlineSmote, Smote
from tablewright.ml.neighbours.search import nearest_neighbours
from tablewright.ml.neighbours.space import CellIndex, DistanceMetric
from tablewright.ml.neighbours.voting import KNeighboursClassifier
from tablewright.plans import tasks
from tests.cases import create_examples_df, to_indexed_pandas
from tests.helpers import assert_rows_equal, get_physical_plan

METRICS = {
    "grid": DistanceMetric(),
    "copies": DistanceMetric(),
    "dates": DistanceMetric(),
    "outliers": DistanceMetric(),
    "codes": DistanceMetric((2, 3), 1.7),
}


def _generate_points(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    points = rng.normal(size=(count, 4))
    if kind in ("grid", "codes"):
        points = np.rint(points * 1.5)
    elif kind == "copies":
        points[::3] = 0.0
        points[::6] = -0.0
    elif kind == "dates":
        points[:, 0] = 1.7e18 + rng.integers(0, 40, count) * 8.64e13
    else:
        points[::97] *= 1e7
    return points


def _compute_pairwise_distances(
    queries: np.ndarray, points: np.ndarray, metric: DistanceMetric
) -> np.ndarray:
    terms = np.square(queries[:, None] - points)
    terms[:, :, metric.codes] = metric.code_penalty * (terms[:, :, metric.codes] > 0)
    return terms.sum(2)


@pytest.mark.parametrize("kind", METRICS)
def test_search_across_many_cells_is_exact(spark, monkeypatch, kind):
    monkeypatch.setattr(search, "CELL_ROWS", 64)
    monkeypatch.setattr(search, "CELLS_PER_SAMPLE", 3)
    monkeypatch.setattr(search, "CELLS_PER_WAVE", 6)
    monkeypatch.setattr(tasks, "GROUP_ROWS", 150)
    points = _generate_points(kind, 1200)
    examples_df = create_examples_df(spark, points, np.arange(1200) % 2)
    result = to_indexed_pandas(
        nearest_neighbours(
            examples_df, examples_df, 5, skip_self=True, metric=METRICS[kind]
        ),
        "row_id",
    )
    sq_distances = _compute_pairwise_distances(points, points, METRICS[kind])
    np.fill_diagonal(sq_distances, np.inf)
    ids, distances = (
        [[neighbour[name] for neighbour in row] for row in result.neighbours]
        for name in ("row_id", "distance")
    )
    assert ids == np.argsort(sq_distances, axis=1, kind="stable")[:, :5].tolist()
    np.testing.assert_allclose(distances, np.sqrt(np.sort(sq_distances, axis=1)[:, :5]))


@pytest.mark.parametrize("kind", METRICS)
def test_search_within_a_large_cell_is_exact(kind):
    points = _generate_points(kind, 3000)
    queries = _generate_points(kind, 300)
    _, neighbour_ids, _ = CellIndex(points, np.arange(3000), 4, METRICS[kind]).nearest(
        queries, np.full(300, np.inf)
    )
    assert (
        neighbour_ids.reshape(-1, 4)
        == np.argsort(
            _compute_pairwise_distances(queries, points, METRICS[kind]), kind="stable"
        )[:, :4]
    ).all()


def test_approximate_search_does_not_depend_on_the_number_of_cores(spark, monkeypatch):
    examples_df = create_examples_df(
        spark, _generate_points("outliers", 8000), np.zeros(8000, int)
    )
    results = []
    for cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        results.append(
            sorted(nearest_neighbours(examples_df, examples_df, 3, slack=2.0).collect())
        )
    assert results[0] == results[1]


def test_duplicates_are_limited_before_the_shuffle(spark):
    plan = get_physical_plan(
        search._limit_duplicates(create_examples_df(spark, [[1.0]] * 9, [0] * 9), 2)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_knn_handles_small_and_empty_training_sets(spark):
    train_df = create_examples_df(spark, [[0], [1], [5], [9]], [1, 1, 0, 0])
    query_df = create_examples_df(spark, [[0.5]], [0])
    assert_rows_equal(
        KNeighboursClassifier()
        .fit(train_df)
        .transform(query_df)
        .select("probability", "prediction"),
        [(0.5, 0)],
    )
    assert_rows_equal(
        KNeighboursClassifier(3)
        .fit(train_df)
        .transform(query_df)
        .select("probability", "prediction"),
        [(2 / 3, 1)],
    )
    assert KNeighboursClassifier().fit(train_df.limit(0)).transform(query_df).isEmpty()


def test_smote_oversamples_only_classes_with_enough_rows(spark):
    labels = [0] * 30 + [1] * 6 + [2] * 5 + [3] * 12
    examples_df = create_examples_df(
        spark, [[100 * label + i % 7] for i, label in enumerate(labels)], labels
    )
    assert_rows_equal(
        Smote().balance(examples_df).groupBy("label").count(),
        [(0, 30), (1, 30), (2, 5), (3, 30)],
    )
    synthetic = to_indexed_pandas(
        Smote(class_size=15).synthesise(examples_df.repartition(3)), "sample_no"
    )
    assert (
        synthetic.index.tolist() == list(range(1, 13))
        and synthetic.label.tolist() == [1] * 9 + [3] * 3
    )
    assert (np.stack(synthetic.features)[:, 0] // 100 == synthetic.label).all()
    assert synthetic.astype(str).equals(
        to_indexed_pandas(
            Smote(class_size=15).synthesise(examples_df), "sample_no"
        ).astype(str)
    )


def test_well_separated_classes_have_no_borderline_rows(spark):
    labels = [0] * 30 + [1] * 12
    examples_df = create_examples_df(
        spark, [[1000 * label + i] for i, label in enumerate(labels)], labels
    )
    assert BorderlineSmote().synthesise(examples_df).isEmpty()


def test_duplicate_detection_does_not_sort_or_shuffle_features(spark):
    examples_df = create_examples_df(spark, [[1.0]] * 9 + [[2.0]], [0] * 10)
    limited_df = search._limit_duplicates(examples_df, 2)
    assert_rows_equal(limited_df.select("row_id"), [(0,), (1,), (9,)])
    window_input = next(
        line
        for line in get_physical_plan(limited_df)
        .split("WindowGroupLimit")[-1]
        .splitlines()[1:]
        if "Sort" not in line
    )
    assert "label" not in window_input


def test_partition_count_accounts_for_candidate_rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "GROUP_ROWS", 100)
    partition_counts = []
    original_cogroup = tasks.meet

    def record_partition_count(*args, **kwargs):
        cogrouped_df = original_cogroup(*args, **kwargs)
        partition_counts.append(cogrouped_df.rdd.getNumPartitions())
        return cogrouped_df

    monkeypatch.setattr(search, "meet", record_partition_count)
    nearest_neighbours(
        create_examples_df(spark, [[0.0] * 4], [0]),
        create_examples_df(spark, _generate_points("outliers", 600), [0] * 600),
        1,
    )
    assert min(partition_counts) >= 6


def _measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_building_cell_index_does_not_copy_points():
    points = np.random.default_rng(1).normal(size=(20_000, 36))
    assert (
        _measure_peak_memory(
            lambda: CellIndex(points, np.arange(len(points)), 6, DistanceMetric())
        )
        < points.nbytes
    )


def test_cell_index_skips_ranking_when_few_points_are_within_radius():
    points = np.random.default_rng(1).normal(size=(256, 4))
    cell_index = CellIndex(points, np.arange(256), 6, DistanceMetric())
    query_indices = np.arange(4000)
    results = []
    peak_bytes = _measure_peak_memory(
        lambda: results.extend(
            cell_index.nearest(points[query_indices % 256], np.zeros(4000))
        )
    )
    np.testing.assert_array_equal(
        results, [query_indices, query_indices % 256, 0 * query_indices]
    )
    assert peak_bytes < 2 * 8 * len(query_indices) * len(points)
