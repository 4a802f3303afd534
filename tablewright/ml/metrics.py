"""Classification metrics, mostly aggregates over ``label`` and ``score`` grouped by the ``by`` columns.

Binary metrics include only rows whose label is 0 or 1 and whose score is neither null nor NaN. The prediction
is 1 if the score is strictly above the threshold. Ratios with a zero denominator evaluate to 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import double_array, safe_divide
from tablewright.plans.joins import union_all
from tablewright.plans.ordering import with_running_sum
from tablewright.plans.workspace import checkpoint

THRESHOLD = 0.5
CLASSES = (0, 1)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(
        F.col("label").isin(*CLASSES) & F.col("score").isNotNull() & ~F.isnan("score")
    )


class ConfusionMatrix:
    """Aggregate expressions derived from a binary confusion matrix. Spark computes each of the four counts once."""

    def __init__(self, label: Column, score: Column, threshold: float = THRESHOLD):
        predicted = (score > threshold).cast("int")
        self.cell = {
            (a, b): F.count_if((label == a) & (predicted == b))
            for a in CLASSES
            for b in CLASSES
        }

    def labelled(self, label: int) -> Column:
        return self.cell[label, 0] + self.cell[label, 1]

    def predicted(self, label: int) -> Column:
        return self.cell[0, label] + self.cell[1, label]

    def rows(self) -> Column:
        return self.labelled(0) + self.labelled(1)

    def accuracy(self) -> Column:
        return safe_divide(self.cell[0, 0] + self.cell[1, 1], self.rows())

    def precision(self, label: int) -> Column:
        return safe_divide(self.cell[label, label], self.predicted(label))

    def recall(self, label: int) -> Column:
        return safe_divide(self.cell[label, label], self.labelled(label))

    def f1(self, label: int) -> Column:
        return safe_divide(
            2 * self.cell[label, label], self.labelled(label) + self.predicted(label)
        )


def precision_and_recall(
    label: Column, score: Column, threshold: float = THRESHOLD
) -> list[tuple[str, Column]]:
    """Return precision and recall for both classes as (name, aggregate) pairs."""
    matrix = ConfusionMatrix(label, score, threshold)
    precisions = [
        (f"precision_{class_label}", matrix.precision(class_label))
        for class_label in CLASSES
    ]
    return precisions + [
        (f"recall_{class_label}", matrix.recall(class_label)) for class_label in CLASSES
    ]


def log_loss(label: Column, score: Column) -> list[tuple[str, Column]]:
    """Return the mean negative log of the predicted probability of the true class."""
    true_class_prob = F.when(label == 1, score).otherwise(1 - score)
    return [("log_loss", F.avg(-F.log(F.greatest(true_class_prob, F.lit(1e-15)))))]


def error_rate(
    label: Column, score: Column, threshold: float = THRESHOLD
) -> list[tuple[str, Column]]:
    return [("error", 1 - ConfusionMatrix(label, score, threshold).accuracy())]


def root_mean_squared_error(label: Column, score: Column) -> list[tuple[str, Column]]:
    return [("rmse", F.sqrt(F.avg((score - label) ** 2)))]


def _aggregate_and_unpivot(
    scores: DataFrame,
    by: Sequence[str],
    names: Sequence[str],
    row_exprs: Sequence[tuple],
) -> DataFrame:
    """Aggregate once per group and unpivot the result into one row per entry of ``row_exprs``."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in zip(names, exprs)])
        for exprs in row_exprs
    ]
    return (
        filter_valid_scores(scores)
        .groupBy(*by)
        .agg(F.array(*structs).alias("_lines"))
        .select(*by, F.inline("_lines"))
    )


def per_class_metrics(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``precision_and_recall`` as four rows of ``metric`` and ``value`` per group."""
    metrics = precision_and_recall(F.col("label"), F.col("score"), threshold)
    return _aggregate_and_unpivot(scores, by, ["metric", "value"], metrics)


def confusion_cells(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Return all four cells of each group's confusion matrix, including zero counts."""
    cells = ConfusionMatrix(F.col("label"), F.col("score"), threshold).cell
    row_exprs = [
        (label, prediction, count) for (label, prediction), count in cells.items()
    ]
    return _aggregate_and_unpivot(
        scores, by, ["label", "prediction", "row_count"], row_exprs
    )


def class_report(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, macro and weighted averages, and accuracy (in ``f1``)."""
    matrix = ConfusionMatrix(F.col("label"), F.col("score"), threshold)
    metrics = (matrix.precision, matrix.recall, matrix.f1)
    total = matrix.rows()
    null = F.lit(None).cast("double")
    row_exprs = [
        (str(label), *[metric(label) for metric in metrics], matrix.labelled(label))
        for label in CLASSES
    ]
    weighted = [
        safe_divide(
            sum(metric(label) * matrix.labelled(label) for label in CLASSES), total
        )
        for metric in metrics
    ]
    row_exprs += [
        ("accuracy", null, null, matrix.accuracy(), total),
        ("macro avg", *[(metric(0) + metric(1)) / 2 for metric in metrics], total),
        ("weighted avg", *weighted, total),
    ]
    return _aggregate_and_unpivot(
        scores,
        by,
        ["line", "precision_value", "recall_value", "f1", "support"],
        row_exprs,
    )


def multiclass_report(
    predictions: DataFrame, by: Sequence[str] = (), max_classes: int = 10_000
) -> DataFrame:
    """Return a multiclass ``class_report`` from ``label`` and ``prediction``, including the confusion matrix.

    Every group has a row for each class that occurs in any group. ``predicted_as`` holds that class's counts
    by predicted class, in ascending class order. Rows with a null label or prediction are ignored.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    count = F.col("count")
    cells = checkpoint(
        predictions.dropna(subset=["label", "prediction"])
        .groupBy(*by, "label", "prediction")
        .count()
    )
    distinct_classes = (
        cells.select(F.explode(F.array(label, prediction)))
        .distinct()
        .limit(max_classes + 1)
    )
    if (
        len(classes := sorted(value for value, in distinct_classes.collect()))
        > max_classes
    ):
        raise ValueError(f"there are more than {max_classes} classes")
    class_array = F.lit(classes).cast(
        f"array<{cells.schema['label'].dataType.simpleString()}>"
    )

    count_dfs = [
        cells.select(
            *by, label.alias("class"), F.struct(prediction, count).alias("cell")
        ),
        cells.select(*by, prediction.alias("class"), count.alias("predicted")),
        cells.select(*by, class_array.alias("classes"))
        .distinct()
        .select(*by, F.explode("classes").alias("class")),
    ]
    confusion_row = F.map_from_entries(F.collect_list("cell"))
    predicted = F.coalesce(F.sum("predicted"), F.lit(0))
    tp = F.coalesce(confusion_row[F.col("class")], F.lit(0))
    support = F.coalesce(F.sum("cell.count"), F.lit(0))
    metrics = {
        "precision_value": safe_divide(tp, predicted),
        "recall_value": safe_divide(tp, support),
        "f1": safe_divide(2 * tp, support + predicted),
    }
    predicted_as = F.transform(
        class_array, lambda class_label: F.coalesce(F.col("row")[class_label], F.lit(0))
    )
    metric_cols = [value.alias(name) for name, value in metrics.items()]
    per_class = union_all(count_dfs).groupBy(*by, "class")
    per_class = per_class.agg(
        support.alias("support"), confusion_row.alias("row"), *metric_cols
    )
    class_name = F.col("class").cast("string").alias("line")
    per_class = checkpoint(
        per_class.select(
            *by, class_name, "support", predicted_as.alias("predicted_as"), *metrics
        )
    )

    def build_summary_row(title: str, values: Sequence[Column]) -> Column:
        value_cols = (
            value.cast("double").alias(name) for name, value in zip(metrics, values)
        )
        return F.struct(
            F.lit(title).alias("line"), F.sum("support").alias("support"), *value_cols
        )

    weighted = [
        safe_divide(F.sum(F.col(name) * F.col("support")), F.sum("support"))
        for name in metrics
    ]
    # Accuracy equals the support-weighted average of per-class recall.
    summary_rows = [
        build_summary_row("macro avg", list(map(F.avg, metrics))),
        build_summary_row("weighted avg", weighted),
    ]
    summary_rows.append(
        build_summary_row("accuracy", [F.lit(None), F.lit(None), weighted[1]])
    )
    summary = (
        per_class.groupBy(*by)
        .agg(F.array(*summary_rows).alias("lines"))
        .select(*by, F.inline("lines"))
    )
    return union_all([per_class, summary.filter("support > 0")])


def accuracy_gap(
    scores: DataFrame, by: Sequence[str], split_col: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compare accuracy on the 'train' and 'test' rows of ``split_col``. Accuracy is null for an empty split."""
    is_correct = (F.col("score") > threshold).cast("int") == F.col("label")
    split_filters = {name: F.col(split_col) == name for name in ("train", "test")}
    row_counts = [
        F.count_if(in_split).alias(f"{name}_rows")
        for name, in_split in split_filters.items()
    ]
    accuracies = [
        F.try_divide(F.count_if(in_split & is_correct), F.count_if(in_split)).alias(
            f"{name}_accuracy"
        )
        for name, in_split in split_filters.items()
    ]
    summary = (
        filter_valid_scores(scores)
        .filter(F.col(split_col).isin(*split_filters))
        .groupBy(*by)
        .agg(*row_counts, *accuracies)
    )
    return summary.withColumn(
        "accuracy_gap", F.col("train_accuracy") - F.col("test_accuracy")
    )


def _concordant_pairs() -> Column:
    """Count concordant pairs from per-score counts and a running sum of negatives. Ties count as half."""
    return F.sum(
        F.col("_positives") * (F.col("_negatives_through") - F.col("_negatives") / 2)
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("_positives"),
        F.count_if(F.col("label") == 0).alias("_negatives"),
    ]


def exact_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, or null if a class is absent. Ranking a large group is distributed across tasks."""
    per_score = filter_valid_scores(scores).groupBy(*by, "score").agg(*_class_counts())
    ranked = with_running_sum(
        per_score, F.col("_negatives"), ["score"], "_negatives_through", by
    )
    positives = F.sum("_positives")
    negatives = F.sum("_negatives")
    auc = F.try_divide(_concordant_pairs(), positives.cast("double") * negatives)
    return ranked.groupBy(*by).agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc")
    )


def approx_auc(
    scores: DataFrame, by: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Approximate the ROC AUC to within ``max_error``, in a single pass that shuffles only quantile sketches.

    Each class is approximated by evenly spaced quantiles of its scores. This shifts its distribution, and hence
    the AUC, by at most half a quantile step plus the sketch error, regardless of score range or ties.
    """
    num_quantiles = int(2 / max_error)
    accuracy = int(10 / max_error)
    probabilities = double_array(
        (i + 0.5) / num_quantiles for i in range(num_quantiles)
    )
    class_scores = [
        F.when(F.col("label") == class_label, F.col("score")) for class_label in CLASSES
    ]
    sketches = [
        F.percentile_approx(score, probabilities, accuracy) for score in class_scores
    ]
    groups = (
        filter_valid_scores(scores)
        .groupBy(*by)
        .agg(*_class_counts(), F.array(*sketches).alias("sketches"))
    )
    keys = [*by, "positives", "negatives"]
    quantile_scores = (
        groups.withColumnsRenamed(
            {"_positives": "positives", "_negatives": "negatives"}
        )
        .select(*keys, F.posexplode("sketches").alias("label", "quantiles"))
        .select(*keys, "label", F.explode("quantiles").alias("score"))
    )
    per_score = quantile_scores.groupBy(*keys, "score").agg(*_class_counts())
    running_negatives = F.sum("_negatives").over(
        Window.partitionBy(*keys).orderBy("score")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        _concordant_pairs() / num_quantiles**2,
    )
    return (
        per_score.withColumn("_negatives_through", running_negatives)
        .groupBy(*keys)
        .agg(auc.alias("auc"))
    )


def sweep_thresholds(
    scores: DataFrame, by: Sequence[str], steps: int = 20
) -> DataFrame:
    """Compute class 1 counts and metrics at each threshold ``step / steps``. ``is_best`` flags the first maximum F1."""
    is_positive = F.col("label") == 1
    row_exprs = []
    for step in range(1, steps):
        above_threshold = F.col("score") > step / steps
        tp = F.count_if(above_threshold & is_positive)
        row_exprs.append(
            (
                step,
                step / steps,
                tp,
                F.count_if(above_threshold) - tp,
                F.count_if(is_positive) - tp,
            )
        )
    names = [
        "step",
        "threshold",
        "true_positives",
        "false_positives",
        "false_negatives",
    ]
    tp, fp, fn = map(F.col, names[2:])
    per_threshold = _aggregate_and_unpivot(scores, by, names, row_exprs).withColumns(
        {
            "precision_1": safe_divide(tp, tp + fp),
            "recall_1": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )
    return per_threshold.withColumn(
        "is_best",
        F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("f1"), "step")) == 1,
    )


def fold_accuracies(predictions: DataFrame) -> dict:
    """Collect the accuracy of ``prediction`` against ``label`` for each ``fold``. Assumes a small number of folds."""
    is_correct = (F.col("prediction") == F.col("label")).cast("double")
    return dict(sorted(predictions.groupBy("fold").agg(F.avg(is_correct)).collect()))


def with_fold_accuracy(predictions: DataFrame, accuracies: dict) -> DataFrame:
    """Add a ``fold_accuracy`` column by looking up each row's fold in the result of ``fold_accuracies``."""
    fold_cases = [
        F.when(F.col("fold") == fold, accuracy) for fold, accuracy in accuracies.items()
    ]
    return predictions.withColumn(
        "fold_accuracy", F.coalesce(*fold_cases, F.lit(None).cast("double"))
    )
