"""Incrementally load or score CSV files from an inbox folder, processing each file version exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import named
from tablewright.ml.saving import SavedModel
from tablewright.plans.workspace import checkpoint
from tablewright.sources.csv_lines import (
    LINEAGE_COLUMNS,
    bad_lines,
    good_lines,
    parse_csv_objects,
)
from tablewright.sources.inbox import watch_folder
from tablewright.sources.store import StoredTable
from tablewright.sources.tables import literal_table
from tablewright.streaming.runner import await_queries, start


def load_new_files(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    folder: str,
    origins: DataFrame | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame]:
    """Append valid lines from new '.csv' files to ``<folder>/table`` and invalid ones to ``<folder>/quarantine``.

    Returns both tables. All '.csv' files are loaded, including hidden and overwritten ones. See ``watch_folder``
    for how ``object_key`` and ``version_id`` are assigned. ``transform`` is applied to valid lines before writing.
    """
    table = StoredTable(spark, f"{folder}/table")
    quarantine = StoredTable(spark, f"{folder}/quarantine")
    lines = parse_csv_objects(
        watch_folder(spark, inbox, ".csv", f"{folder}/arrivals", origins), schema
    )

    def load_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = checkpoint(batch_df)
        quarantine.append(bad_lines(parsed_df), label)
        table.append(transform(good_lines(parsed_df)), label)

    await_queries(start(lines, f"{folder}/progress", load_batch))
    if not table.exists():
        load_batch(literal_table(spark, [], lines.schema), "nothing yet")
    return table.read(), quarantine.read()


def score_new_files(
    spark: SparkSession,
    model_folder: str,
    inbox: str,
    schema: StructType,
    folder: str,
    origins: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like ``load_new_files``, but store each valid line's lineage, key, target and score from a saved model."""
    model, layout = SavedModel.load(spark, model_folder)

    def score_lines(lines: DataFrame) -> DataFrame:
        # Keys may repeat and every line is scored, so identify examples by file version and line number.
        examples = layout.examples(
            lines, *LINEAGE_COLUMNS, named(layout.key).alias("_key")
        )
        scored = model.transform(
            examples.withColumn("row_id", F.xxhash64("version_id", "line_number"))
        )
        return layout.results(
            scored.withColumn("row_id", F.col("_key")),
            *LINEAGE_COLUMNS,
            "probability",
            "prediction",
        )

    return load_new_files(spark, inbox, schema, folder, origins, score_lines)
