"""Exact, reproducible train/test and k-fold splits. Row assignment depends only on the seed and the unique key."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.functions.draws import random_long
from tablewright.plans.joins import lookup_join, measure_size_bytes
from tablewright.plans.ordering import with_row_number
from tablewright.plans.workspace import checkpoint

SEED = 42
TEST_FRACTION = 0.1


def with_holdout(
    df: DataFrame,
    key: str = "row_id",
    by: str | None = "label",
    share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``fold`` column of 'train' or 'test', stratified on the ``by`` column.

    The test set is exactly the fraction ``share`` of each class, rounded half up, taking the rows with the
    smallest random values. A coarse histogram of those values locates the bucket containing each class's
    cutoff, and only that bucket is ranked. The full table is never shuffled.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {share}")
    # A single task ranks a class's buckets, and the rows of one bucket. Both grow as the square root of the row count.
    random_value = random_long(seed, "holdout", named(key))
    bucket_bits = 1 + df.count().bit_length() // 2
    bucketed = df.withColumns(
        {
            "_class": named(by) if by else F.lit(0),
            "_slice": F.shiftright(random_value, 64 - bucket_bits),
            "_turn": F.struct(random_value.alias("draw"), named(key).alias("key")),
        }
    )
    class_window = Window.partitionBy("_class")
    test_size = F.floor(
        F.sum("count").over(class_window) * Decimal(str(share)) + Decimal("0.5")
    )
    preceding_count = F.sum("count").over(class_window.orderBy("_slice")) - F.col(
        "count"
    )
    histogram = (
        bucketed.groupBy("_class", "_slice")
        .count()
        .withColumn("_still_wanted", test_size - preceding_count)
    )
    cutoff_buckets = checkpoint(histogram.filter("_still_wanted BETWEEN 1 AND count"))
    size_bytes = measure_size_bytes(cutoff_buckets)

    candidates = lookup_join(
        bucketed.select("_class", "_slice", "_turn"),
        cutoff_buckets,
        ["_class", "_slice"],
        "inner",
        size_bytes,
    )
    ranked = candidates.withColumn(
        "_rank", F.row_number().over(class_window.orderBy("_turn"))
    )
    cutoffs = checkpoint(
        ranked.filter("_rank = _still_wanted").select(
            "_class", F.col("_turn").alias("_last")
        )
    )
    fold = F.when(F.col("_turn") <= F.col("_last"), "test").otherwise("train")
    return lookup_join(bucketed, cutoffs, ["_class"], "left", size_bytes).select(
        *map(named, df.columns), fold.alias("fold")
    )


def with_folds(
    df: DataFrame,
    key: str = "row_id",
    by: str = "label",
    folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``fold`` column for stratified k-fold cross-validation.

    Rows are randomly ordered within each class and assigned round-robin, so fold sizes differ by at most one row.
    """
    if folds < 2:
        raise ValueError(f"there must be at least two folds, not {folds}")
    randomised = df.withColumn("_draw", random_long(seed, "folds", named(key)))
    numbered = with_row_number(randomised, [by, "_draw", key], "_turn")
    fold = ((F.col("_turn") - 1) % folds).cast("int")
    return numbered.select(*map(named, df.drop("fold").columns), fold.alias("fold"))
