"""Streaming upserts for sources with late, duplicate and out-of-order rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.ml import metrics
from tablewright.operators.changes import ChangeLogSpec
from tablewright.sources.objects import newest_versions
from tablewright.sources.store import KeyedTable, StoredTable, latest_by
from tablewright.streaming.runner import ensure_created, await_queries, start


def mirror_objects(versions: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest version of each object into ``<folder>/mirror``, and return the table's contents."""
    mirror = KeyedTable(versions.sparkSession, f"{folder}/mirror", newest_versions)
    await_queries(
        start(
            versions,
            f"{folder}/progress",
            lambda df, label: mirror.upsert(newest_versions(df), label),
        )
    )
    return ensure_created(mirror, versions).read()


def apply_change_stream(
    snapshot: DataFrame, changes: DataFrame, spec: ChangeLogSpec, folder: str
) -> DataFrame:
    """Apply a CDC stream to a table initialised from ``snapshot``, and return its current rows.

    The table tracks when each value was set and each row was deleted, so late changes are applied in
    the correct order. Invalid changes are written to ``<folder>/quarantine``.
    """
    spark = changes.sparkSession
    table = KeyedTable(spark, f"{folder}/table", spec.combine)
    quarantine = StoredTable(spark, f"{folder}/quarantine")
    table.replace(spec.digest_rows(snapshot, changes.schema), "initial")

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        quarantine.append(spec.unusable(batch_df), label)
        table.upsert(spec.combine(spec.digest_changes(batch_df)), label)

    await_queries(start(changes, f"{folder}/progress", merge_batch))
    return spec.resolve(table.read())


def live_metrics(
    scores: DataFrame,
    group_cols: Sequence[str],
    folder: str,
    threshold: float = metrics.THRESHOLD,
) -> DataFrame:
    """Upsert running accuracy, precision and recall per group into ``<folder>/metrics``, and return its contents.

    The streaming state consists of four counters per group.
    """
    label, score = F.col("label"), F.col("score")
    confusion = metrics.ConfusionMatrix(label, score, threshold)
    class_metrics = [
        metric.alias(name)
        for name, metric in metrics.precision_and_recall(label, score, threshold)
    ]
    grouped = metrics.filter_valid_scores(scores).groupBy(*group_cols)
    metrics_df = grouped.agg(
        confusion.rows().alias("used_rows"),
        confusion.accuracy().alias("accuracy"),
        *class_metrics,
    )
    table = KeyedTable(
        scores.sparkSession, f"{folder}/metrics", latest_by(group_cols, ["used_rows"])
    )
    await_queries(start(metrics_df, f"{folder}/progress", table.upsert, "update"))
    return ensure_created(table, metrics_df).read()
