"""Retrain a model in response to object-created notifications for new training files."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.ml.examples import FeatureLayout, is_labelled
from tablewright.ml.saving import SavedModel
from tablewright.ml.trees.boosting import Booster
from tablewright.operators.events import filter_object_created_events
from tablewright.plans.joins import lookup_join
from tablewright.plans.workspace import checkpoint
from tablewright.sources.csv_lines import (
    good_lines,
    filter_csv_objects,
    parse_csv_objects,
)
from tablewright.sources.objects import newest_versions, filter_by_prefix
from tablewright.sources.store import StoredTable
from tablewright.streaming.runner import ensure_created, await_queries, start


class TrainingFiles(NamedTuple):
    """Location and schema of the training CSV files. ``objects`` returns the current state of the object store."""

    objects: Callable[[], DataFrame]
    bucket: str
    prefix: str
    schema: StructType
    layout: FeatureLayout


class Retrainer:
    """Keeps ``<folder>/model`` trained on the latest version of every file referenced by a notification.

    A micro-batch triggers retraining only if it references a file whose latest version is not yet loaded.
    Each step is committed with the batch's label, so a batch replayed after an interruption resumes
    where it left off. ``missing`` records the notified keys that were not found in the object store.
    """

    def __init__(
        self, spark: SparkSession, source: TrainingFiles, booster: Booster, folder: str
    ):
        self.spark = spark
        self.source = source
        self.booster = booster
        self.folder = folder
        self.announced = StoredTable(spark, f"{folder}/announced")
        self.missing = StoredTable(spark, f"{folder}/missing")
        self.files = StoredTable(spark, f"{folder}/files")
        self.lines = StoredTable(spark, f"{folder}/lines")
        self.models = StoredTable(spark, f"{folder}/model")

    def follow(self, deliveries: DataFrame) -> SavedModel | None:
        """Process all available notifications and return the latest model, or None if none has been trained."""
        keys = filter_object_created_events(
            deliveries, self.source.bucket, self.source.prefix
        ).select("object_key")
        await_queries(start(keys, f"{self.folder}/progress", self._handle))
        return (
            SavedModel.load(self.spark, self.models.path)
            if self.models.exists()
            else None
        )

    def files_in_use(self) -> DataFrame:
        return newest_versions(self.files.read())

    def _handle(self, batch_keys: DataFrame, label: str) -> None:
        batch_keys = checkpoint(batch_keys.distinct())
        if batch_keys.isEmpty():
            return
        objects = filter_by_prefix(
            self.source.objects(), self.source.bucket, self.source.prefix
        )
        all_keys = self.announced.append(batch_keys, label).read().distinct()
        self.missing.replace(
            all_keys.join(
                objects.select("object_key").distinct(), "object_key", "left_anti"
            ),
            label,
        )

        latest_df = newest_versions(filter_csv_objects(objects).drop("content")).join(
            all_keys, "object_key", "left_semi"
        )
        pending_df = latest_df.join(
            ensure_created(self.files, latest_df).read(), "version_id", "left_anti"
        )
        has_new_file = (
            self.files.has(label)
            or not pending_df.join(batch_keys, "object_key", "left_semi").isEmpty()
        )
        if not has_new_file or self.models.has(label):
            return
        new_versions = self.files.append(pending_df, label).read_labelled(label)
        new_objects = lookup_join(
            objects, new_versions.select("version_id"), ["version_id"], "left_semi"
        )
        self.lines.append(
            good_lines(parse_csv_objects(new_objects, self.source.schema)), label
        )
        self._retrain(label)

    def _retrain(self, label: str) -> None:
        layout = self.source.layout
        lines = lookup_join(
            self.lines.read(),
            self.files_in_use().select("version_id"),
            ["version_id"],
            "left_semi",
        )
        # A case may appear in several files and each occurrence counts, so key examples by version and line number.
        keyed_lines = lines.withColumn(
            layout.key, F.xxhash64("version_id", "line_number")
        )
        examples = checkpoint(layout.examples(keyed_lines).filter(is_labelled()))
        if not examples.isEmpty():
            SavedModel(self.booster.fit(examples), layout).save(
                self.spark, self.models.path, label
            )
