"""Shuffle, split and oversample the cases table for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.cases import CASES_TABLE, load_case_examples
from tablewright.jobs.layout import (
    ALL_FEATURES,
    CASE_CATEGORY_COLUMNS,
    CASE_KEY,
    NUMERIC_FEATURES,
)
from tablewright.ml.examples import FeatureLayout
from tablewright.ml.neighbours.oversampling import (
    BorderlineSmote,
    Smote,
    SupportVectorSmote,
    append_synthetic,
)
from tablewright.ml.neighbours.search import nearest_neighbours
from tablewright.ml.splits import SEED, with_folds, with_holdout
from tablewright.ml.training import Sets
from tablewright.plans.joins import union_all
from tablewright.plans.ordering import with_random_position
from tablewright.plans.workspace import map_concurrently, new_folder
from tablewright.sources.store import store
from tablewright.sources.tables import read_table

NEIGHBOUR_SLACK = 2.0


def shuffle_and_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cases with a zero-based row index, in a random order that depends only on the seed."""
    shuffled = with_random_position(
        read_table(spark, data_dir, CASES_TABLE), CASE_KEY, SEED, "row_index"
    )
    return store(shuffled, new_folder(spark, "shuffled-cases")).select(
        CASE_KEY, "row_index"
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a train/test split of the labelled cases, holding out exactly 10% of each class."""
    split = with_holdout(
        read_table(spark, data_dir, CASES_TABLE).filter("target IS NOT NULL"),
        CASE_KEY,
        "target",
    )
    split.write.partitionBy("fold").parquet(new_folder(spark, "holdout"))
    return split.select(CASE_KEY, "target", "fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled cases to three equal-sized folds, stratified by class."""
    labelled = (
        read_table(spark, data_dir, CASES_TABLE)
        .select(CASE_KEY, "target")
        .filter("target IS NOT NULL")
    )
    return with_folds(labelled, CASE_KEY, "target", folds=3)


def _examples_to_cases(layout: FeatureLayout, examples: DataFrame) -> DataFrame:
    """Convert examples back to case rows. Synthetic rows get a null case key."""
    return layout.table(
        examples.withColumn("row_id", F.when(~F.col("synthetic"), F.col("row_id"))),
        "synthetic",
    )


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a SMOTE-balanced training set and an unmodified test set, and return their row counts per class."""
    sets = Sets.split(load_case_examples(spark, data_dir), Smote())
    output_dir = new_folder(spark, "training-sets")
    counts = []
    for fold, examples in {
        "train": sets.train,
        "test": sets.test.withColumn("synthetic", F.lit(False)),
    }.items():
        written = store(
            _examples_to_cases(ALL_FEATURES, examples), f"{output_dir}/{fold}"
        )
        counts.append(
            written.groupBy(F.lit(fold).alias("fold"), "target").agg(
                F.count_if(~F.col("synthetic")).alias("real_rows"),
                F.count_if("synthetic").alias("synthetic_rows"),
                F.lit(len(written.drop(CASE_KEY, "target", "synthetic").columns)).alias(
                    "feature_count"
                ),
            )
        )
    return union_all(counts)


def _generate_synthetic_cases(
    spark: SparkSession, data_dir: str, oversampler: Smote
) -> DataFrame:
    examples = load_case_examples(spark, data_dir, NUMERIC_FEATURES)
    synthetic = oversampler.synthesise(examples)
    store(
        _examples_to_cases(NUMERIC_FEATURES, append_synthetic(examples, synthetic)),
        new_folder(spark, "balanced-cases"),
    )
    return synthetic.withColumnsRenamed(
        {"label": "target", "base_id": "base_case", "neighbour_id": "neighbour_case"}
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the minority class with SMOTE, write the balanced cases and return the synthetic rows."""
    return _generate_synthetic_cases(spark, data_dir, Smote())


def oversample_mixed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``oversample_minority``, but set categorical features by majority vote to avoid invalid codes."""
    return _generate_synthetic_cases(
        spark,
        data_dir,
        Smote(codes=tuple(map(NUMERIC_FEATURES.features.index, CASE_CATEGORY_COLUMNS))),
    )


def oversample_borderline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``oversample_minority``, but sample only from cases near the class boundary (Borderline-SMOTE)."""
    return _generate_synthetic_cases(spark, data_dir, BorderlineSmote())


def oversample_support_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``oversample_minority``, but sample only from the support vectors of an SVM (SVM-SMOTE)."""
    return _generate_synthetic_cases(spark, data_dir, SupportVectorSmote())


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest same-class neighbours per case, pruning cells barely within search range."""
    examples = load_case_examples(spark, data_dir, NUMERIC_FEATURES)

    def find_class_neighbours(label: int) -> DataFrame:
        class_examples = examples.filter(F.col("label") == label)
        return nearest_neighbours(
            class_examples, class_examples, 5, skip_self=True, slack=NEIGHBOUR_SLACK
        )

    ranked = union_all(map_concurrently(spark, find_class_neighbours, (0, 1))).select(
        "row_id", F.posexplode("neighbours")
    )
    return ranked.select(
        F.col("row_id").alias(CASE_KEY),
        (F.col("pos") + 1).alias("neighbour_rank"),
        F.col("col.row_id").alias("neighbour_case"),
        "col.distance",
    )
