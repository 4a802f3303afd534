"""Loaders for the case table and case files used by the training jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.jobs.layout import ALL_FEATURES, BUCKET, TRAINING_PREFIX
from tablewright.ml.examples import (
    FeatureLayout,
    is_complete,
    is_labelled,
    select_usable,
)
from tablewright.sources.csv_lines import filter_csv_objects
from tablewright.sources.objects import filter_by_prefix
from tablewright.sources.tables import read_table

CASES_TABLE = "service_cases"


def load_case_examples(
    spark: SparkSession,
    data_dir: str,
    layout: FeatureLayout = ALL_FEATURES,
    usable: Column | None = None,
) -> DataFrame:
    """Load cases matching ``usable`` as examples. Defaults to closed (labelled) cases with no missing features."""
    condition = is_labelled() & is_complete() if usable is None else usable
    return select_usable(
        layout.examples(read_table(spark, data_dir, CASES_TABLE)), condition
    )


def read_case_files(
    spark: SparkSession, data_dir: str, prefix: str = TRAINING_PREFIX
) -> DataFrame:
    """Read all versions of the CSV objects under ``prefix``."""
    return filter_csv_objects(
        filter_by_prefix(read_table(spark, data_dir, "bucket_objects"), BUCKET, prefix)
    )
