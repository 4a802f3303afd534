"""Class balancing by synthetic oversampling.

Implements SMOTE and SMOTE-NC (Chawla et al., 2002), borderline SMOTE (Han et al., 2005) and
SVM-SMOTE (Nguyen et al., 2011).
"""

import logging
import statistics
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    array_from_sql,
    most_frequent,
    count_occurrences,
)
from tablewright.functions.draws import random_int_below, random_long, random_uniform
from tablewright.ml.base import Census
from tablewright.ml.linear import KernelSvm
from tablewright.ml.neighbours.search import nearest_neighbours
from tablewright.ml.neighbours.space import DistanceMetric
from tablewright.ml.splits import SEED
from tablewright.plans.joins import lookup_join, union_all
from tablewright.plans.ordering import with_random_position
from tablewright.plans.workspace import checkpoint, map_concurrently, partitions_for
from tablewright.sources.tables import literal_table

log = logging.getLogger(__name__)

_SYNTHETIC_SCHEMA = "sample_no long, label int, base_id long, neighbour_id long, gap double, features array<double>"


@dataclass(frozen=True)
class Smote:
    """Oversamples each class to ``class_size`` rows, which defaults to the size of the largest class.

    Each synthetic row is interpolated between a base row and one of its ``neighbours`` nearest neighbours in the
    same class. Classes with at most ``neighbours`` rows are skipped. Features whose indexes are in ``codes`` are
    categorical and take the most frequent value among the neighbours.
    """

    neighbours: int = 5
    class_size: int | None = None
    codes: tuple[int, ...] = ()
    seed: int = SEED

    def synthesise(self, examples: DataFrame) -> DataFrame:
        """Generate synthetic rows, numbered from 1, with their base and neighbour ids and interpolation factor ``gap``."""
        stats = Census.of(examples)
        target_size = (
            max(stats.sizes.values(), default=0)
            if self.class_size is None
            else self.class_size
        )
        deficits = {
            label: target_size - size
            for label, size in stats.sizes.items()
            if self.neighbours < size < target_size
        }
        offsets = dict(zip(deficits, accumulate(deficits.values(), initial=1)))
        log.info(
            "class sizes after balancing: %s",
            stats.sizes | dict.fromkeys(deficits, target_size),
        )

        def oversample_class(label: int) -> DataFrame:
            return self._fill(
                examples,
                stats,
                label,
                range(offsets[label], offsets[label] + deficits[label]),
            )

        spark = examples.sparkSession
        return checkpoint(
            union_all(
                [
                    literal_table(spark, [], _SYNTHETIC_SCHEMA),
                    *map_concurrently(spark, oversample_class, deficits),
                ]
            )
        )

    def balance(self, examples: DataFrame) -> DataFrame:
        return append_synthetic(examples, self.synthesise(examples))

    def _bases(self, class_df: DataFrame, examples: DataFrame, label: int) -> DataFrame:
        """Return the class's eligible base rows, with the limit of each row's interpolation factor as ``stride``."""
        return class_df.withColumn("stride", F.lit(1.0))

    def _metric(self, class_df: DataFrame, num_features: int) -> DistanceMetric:
        """Build a metric that penalises a categorical mismatch by the median standard deviation of numeric features."""
        if not self.codes:
            return DistanceMetric()
        stddevs = [
            f"stddev_pop(features[{index}])"
            for index in range(num_features)
            if index not in self.codes
        ]
        return DistanceMetric(
            self.codes,
            (
                statistics.median(class_df.selectExpr(*stddevs).first()) ** 2
                if stddevs
                else 1.0
            ),
        )

    def _neighbourhoods(
        self, bases: DataFrame, class_df: DataFrame, num_features: int, class_bytes: int
    ) -> DataFrame:
        """Return ``bases`` with their neighbours' ids (``near``) and the neighbours' mode of each categorical feature."""
        metric = self._metric(class_df, num_features)
        knn_df = nearest_neighbours(
            bases, class_df, self.neighbours, skip_self=True, metric=metric
        )
        neighbours = knn_df.select("row_id", F.col("neighbours.row_id").alias("near"))
        if self.codes:
            exploded = _with_neighbour_features(
                neighbours.withColumn("neighbour_id", F.explode("near")),
                class_df,
                class_bytes,
            )
            modes = [
                most_frequent(F.collect_list(F.col("end")[index])).alias(
                    f"code_{index}"
                )
                for index in self.codes
            ]
            neighbours = exploded.groupBy("row_id", "near").agg(*modes)
        return checkpoint(
            neighbours.join(bases.select("row_id", "features", "stride"), "row_id")
        )

    def _fill(
        self, examples: DataFrame, stats: Census, label: int, sample_numbers: range
    ) -> DataFrame:
        spark = examples.sparkSession
        class_df = examples.filter(F.col("label") == label)
        row_bytes = 8 * (2 * stats.width + self.neighbours + 8)
        class_bytes = row_bytes * stats.sizes[label]
        bases = self._neighbourhoods(
            self._bases(class_df, examples, label), class_df, stats.width, class_bytes
        )
        if not (base_count := bases.count()):
            return literal_table(spark, [], _SYNTHETIC_SCHEMA)

        num_partitions = partitions_for(
            spark, len(sample_numbers), fewest_rows=5000, most_rows=1_000_000
        )
        samples = spark.range(
            sample_numbers.start, sample_numbers.stop, numPartitions=num_partitions
        )
        samples = samples.toDF("sample_no").withColumn(
            "place", random_int_below(base_count, self.seed, "base", "sample_no")
        )
        indexed_bases = with_random_position(bases, "row_id", self.seed, "place")
        neighbour_id = F.col("near")[
            random_int_below(self.neighbours, self.seed, "neighbour", "sample_no")
        ]
        gap = F.col("stride") * random_uniform(self.seed, "gap", "sample_no")
        sampled_pairs = lookup_join(
            samples, indexed_bases, ["place"], "inner", row_bytes * base_count
        ).withColumns({"neighbour_id": neighbour_id, "gap": gap, "label": F.lit(label)})
        return _with_neighbour_features(sampled_pairs, class_df, class_bytes).select(
            "sample_no",
            "label",
            F.col("row_id").alias("base_id"),
            "neighbour_id",
            "gap",
            self._between(stats.width),
        )

    def _between(self, num_features: int) -> Column:
        feature_exprs = [
            (
                f"code_{index}"
                if index in self.codes
                else f"features[{index}] + gap * (end[{index}] - features[{index}])"
            )
            for index in range(num_features)
        ]
        return array_from_sql(feature_exprs).alias("features")


@dataclass(frozen=True)
class BorderlineSmote(Smote):
    """Uses a base row only if at least half, but not all, of its ``surrounding`` neighbours are in other classes."""

    surrounding: int = 10

    def _bases(self, class_df: DataFrame, examples: DataFrame, label: int) -> DataFrame:
        with_counts = _with_other_class_count(class_df, examples, self.surrounding)
        is_borderline = F.col("foreign").between(
            self.surrounding / 2, self.surrounding - 1
        )
        return checkpoint(
            with_counts.filter(is_borderline).withColumn("stride", F.lit(1.0))
        )


@dataclass(frozen=True)
class SupportVectorSmote(Smote):
    """Uses support vectors as base rows, excluding those whose ``surrounding`` neighbours are all in other classes.

    If most of those neighbours share the base row's class, it extrapolates away from the sampled neighbour to
    expand the class's region. The ``gap`` is then negative, down to ``-outward_step``.
    """

    surrounding: int = 10
    outward_step: float = 0.5

    def _bases(self, class_df: DataFrame, examples: DataFrame, label: int) -> DataFrame:
        svm_model = KernelSvm(seed=self.seed).fit(
            examples.withColumn("label", (F.col("label") == label).cast("int"))
        )
        support_vectors = checkpoint(
            svm_model.transform(class_df)
            .filter("margin <= 1")
            .select(*class_df.columns)
        )
        with_counts = _with_other_class_count(
            support_vectors, examples, self.surrounding
        )
        stride = F.when(F.col("foreign") >= self.surrounding / 2, 1.0).otherwise(
            -self.outward_step
        )
        return checkpoint(
            with_counts.filter(F.col("foreign") < self.surrounding).withColumn(
                "stride", stride
            )
        )


def _with_neighbour_features(
    df: DataFrame, class_df: DataFrame, class_bytes: int
) -> DataFrame:
    """Add the features of row ``neighbour_id`` as ``end``. Duplicates share a few neighbours, which skews the join key."""
    neighbour_features = class_df.select(
        F.col("row_id").alias("neighbour_id"), F.col("features").alias("end")
    )
    return lookup_join(df, neighbour_features, ["neighbour_id"], "inner", class_bytes)


def _with_other_class_count(
    class_df: DataFrame, examples: DataFrame, k: int
) -> DataFrame:
    """Add ``foreign``, the number of a row's ``k`` nearest neighbours (excluding itself) with a different label."""
    with_neighbours = class_df.join(
        nearest_neighbours(class_df, examples, k, skip_self=True), "row_id"
    )
    other_class_count = F.array_size("neighbours") - count_occurrences(
        F.col("neighbours.label"), F.col("label")
    )
    return with_neighbours.withColumn("foreign", other_class_count).drop("neighbours")


def append_synthetic(examples: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union the examples with the new rows and add a ``synthetic`` flag. New row ids are hashes of ``sample_no``."""
    new_rows = synthetic.select(
        random_long(0, "synthetic", "sample_no").alias("row_id"), "features", "label"
    )
    original_rows = examples.select("row_id", "features", "label")
    return original_rows.withColumn("synthetic", F.lit(False)).unionByName(
        new_rows.withColumn("synthetic", F.lit(True))
    )
