"""Evaluation metrics computed from the logged scores of previous model runs."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml import metrics
from tablewright.plans.workspace import state_folder
from tablewright.sources.tables import read_table, stream_table
from tablewright.streaming.upserts import live_metrics

RUN_KEYS = ("run_id",)
RUN_SPLIT_KEYS = ("run_id", "split_name")

_USED_SQL = """
WITH used AS (
    SELECT *, (score > 0.5)::INT AS prediction FROM model_scores WHERE label IN (0, 1) AND NOT isnan(score)
)
"""
_CLASSES_SQL = f"""{_USED_SQL}, classes AS (
    SELECT run_id, split_name, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (prediction = class) AS called,
           count(*) FILTER (label = class AND prediction = class) AS hits,
           hits / greatest(called, 1) AS p, hits / greatest(support, 1) AS r,
           2 * hits / greatest(called + support, 1) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM used) GROUP BY run_id, split_name, class
)
"""


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def per_class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall for both classes as metric/value rows, per run and split."""
    return metrics.per_class_metrics(_scores(spark, data_dir), RUN_SPLIT_KEYS)


PER_CLASS_PRECISION_RECALL_SQL = f"""{_CLASSES_SQL}
SELECT run_id, split_name, unnest(['precision_' || class, 'recall_' || class]) AS metric, unnest([p, r]) AS value
FROM classes
"""


def train_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test accuracy for each run. A large gap indicates overfitting."""
    return metrics.accuracy_gap(_scores(spark, data_dir), RUN_KEYS, "split_name")


TRAIN_TEST_ACCURACY_SQL = f"""{_USED_SQL}
SELECT run_id, count(*) FILTER (split_name = 'train') AS train_rows, count(*) FILTER (split_name = 'test') AS test_rows,
       avg((label = prediction)::INT) FILTER (split_name = 'train') AS train_accuracy,
       avg((label = prediction)::INT) FILTER (split_name = 'test') AS test_accuracy,
       train_accuracy - test_accuracy AS accuracy_gap
FROM used WHERE split_name IN ('train', 'test') GROUP BY run_id
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each (label, prediction) pair, per run and split."""
    return metrics.confusion_cells(_scores(spark, data_dir), RUN_SPLIT_KEYS)


CONFUSION_MATRIX_SQL = f"""{_CLASSES_SQL}
SELECT run_id, split_name, class AS label, unnest([class, 1 - class]) AS prediction,
       unnest([hits, support - hits]) AS row_count
FROM classes
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages, per run and split."""
    return metrics.class_report(_scores(spark, data_dir), RUN_SPLIT_KEYS)


CLASSIFICATION_REPORT_SQL = f"""{_CLASSES_SQL}
SELECT run_id, split_name, class::VARCHAR AS line, p AS precision_value, r AS recall_value, f AS f1, support
FROM classes
UNION ALL
SELECT run_id, split_name, unnest(['accuracy', 'macro avg', 'weighted avg']),
       unnest([NULL, avg(p), sum(p * support) / sum(support)]), unnest([NULL, avg(r), sum(r * support) / sum(support)]),
       unnest([sum(hits) / sum(support), avg(f), sum(f * support) / sum(support)]), sum(support)::BIGINT
FROM classes GROUP BY run_id, split_name
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and split."""
    return metrics.exact_auc(_scores(spark, data_dir), RUN_SPLIT_KEYS)


ROC_AUC_SQL = f"""{_USED_SQL}, ranked AS (
    SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
    FROM used WINDOW scores AS (PARTITION BY run_id, split_name ORDER BY score)
)
SELECT run_id, split_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY run_id, split_name
"""


def roc_auc_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.002, without ranking its scores."""
    return metrics.approx_auc(_scores(spark, data_dir), RUN_KEYS, max_error=0.002)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class 1 precision and recall on each run's test split at 19 thresholds, flagging the best by F1."""
    return metrics.sweep_thresholds(
        _scores(spark, data_dir).filter("split_name = 'test'"), RUN_KEYS
    )


THRESHOLD_SWEEP_SQL = f"""{_USED_SQL}, swept AS (
    SELECT run_id, step, step / 20 AS threshold,
           count(*) FILTER (score > step / 20 AND label = 1) AS true_positives,
           count(*) FILTER (score > step / 20 AND label = 0) AS false_positives,
           count(*) FILTER (score <= step / 20 AND label = 1) AS false_negatives,
           true_positives / greatest(true_positives + false_positives, 1) AS precision_1,
           true_positives / greatest(true_positives + false_negatives, 1) AS recall_1,
           2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1
    FROM (SELECT *, unnest(range(1, 20))::INT AS step FROM used WHERE split_name = 'test') GROUP BY run_id, step
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, step) = 1 AS is_best FROM swept
"""


def live_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update accuracy, precision and recall per run and split from the score stream."""
    state_dir = state_folder(spark, "live-metrics", data_dir)
    return live_metrics(
        stream_table(spark, data_dir, "model_scores"), RUN_SPLIT_KEYS, state_dir
    )


LIVE_METRICS_STREAM_SQL = f"""{_CLASSES_SQL}
SELECT run_id, split_name, sum(support)::BIGINT AS used_rows, sum(hits) / sum(support) AS accuracy,
       arg_min(p, class) AS precision_0, arg_max(p, class) AS precision_1,
       arg_min(r, class) AS recall_0, arg_max(r, class) AS recall_1
FROM classes GROUP BY run_id, split_name
"""
