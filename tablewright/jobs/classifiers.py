"""Classifiers and ensembles that predict case escalation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import count_occurrences
from tablewright.jobs.cases import load_case_examples
from tablewright.jobs.layout import (
    ALL_FEATURES,
    CASE_KEY,
    CASE_NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
)
from tablewright.ml.base import Census, Learner
from tablewright.ml.catalogue import as_learner, create_learner
from tablewright.ml.ensembles import MEMBERS, Bagging, SoftVoting, Stacking
from tablewright.ml.examples import (
    FeatureLayout,
    is_complete,
    is_labelled,
    is_non_negative,
)
from tablewright.ml.linear import LinearSvm
from tablewright.ml.training import Sets, fit_and_evaluate
from tablewright.ml.trees.boosting import Booster
from tablewright.ml.trees.rules import boosted_node_table, node_table, write_rules
from tablewright.plans.workspace import checkpoint, new_folder
from tablewright.sources.tables import literal_table

_COMPLETE_CASES_SQL = f"""
SELECT master_case_number, target, [{", ".join(CASE_NUMERIC_COLUMNS)}]::DOUBLE[] AS x FROM service_cases
WHERE len([v FOR v IN x IF isfinite(v)]) = 36
"""


def _score_cases(
    spark: SparkSession,
    data_dir: str,
    model: str | Learner,
    output_cols: Sequence[str | Column] = ("probability",),
    layout: FeatureLayout = ALL_FEATURES,
) -> DataFrame:
    learner = as_learner(model).for_features(layout.features)
    training_result = fit_and_evaluate(
        learner, Sets.split(load_case_examples(spark, data_dir, layout))
    )
    return layout.results(training_result.scored, "fold", *output_cols, "prediction")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test sets with the default model, a random forest of 50 deep trees."""
    return _score_cases(spark, data_dir, "RFC")


def extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test sets with 100 trees that use random split thresholds."""
    return _score_cases(spark, data_dir, "ETC")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test sets with boosted trees, using a low learning rate and row and feature subsampling."""
    return _score_cases(spark, data_dir, "GBC")


def categorical_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test sets with boosted trees, using target encoding for categorical features."""
    return _score_cases(spark, data_dir, "CAT")


def class_weighted_booster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 boosted trees with balanced class weights, shrinkage and a capped step size, and return their nodes."""
    examples_df = load_case_examples(spark, data_dir, NUMERIC_FEATURES)
    class_counts = Census.of(examples_df).sizes
    params = {
        "l1_penalty": 1.0,
        "max_step": 1.0,
        "tree_feature_share": 0.5,
        "base_score": 0.5,
    }
    booster = Booster(
        100,
        6,
        learning_rate=0.4,
        positive_weight=class_counts.get(0, 1) / class_counts.get(1, 1),
        **params,
    )
    nodes_df = boosted_node_table(
        booster.fit(examples_df), examples_df, CASE_NUMERIC_COLUMNS
    )
    return nodes_df.drop("tree").filter(F.lit(len(class_counts) == 2))


def neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test sets with a multilayer perceptron that has one hidden layer of 100 units."""
    return _score_cases(spark, data_dir, "MLP", layout=NUMERIC_FEATURES)


def kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test sets with an RBF-kernel SVM, returning the margin for each case."""
    return _score_cases(spark, data_dir, "SVC", ["margin"], NUMERIC_FEATURES)


def _score_with_ensemble(
    spark: SparkSession, data_dir: str, ensemble_cls: type[SoftVoting | Stacking]
) -> DataFrame:
    probs = F.col(MEMBERS)
    output_cols = [
        probs[0].alias("boost_probability"),
        probs[1].alias("forest_probability"),
        "probability",
    ]
    return _score_cases(
        spark,
        data_dir,
        ensemble_cls([create_learner("XGB"), create_learner("RFC")]),
        output_cols,
    )


def soft_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test sets by averaging the probabilities from boosted trees and a random forest."""
    return _score_with_ensemble(spark, data_dir, SoftVoting)


def stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test sets with a logistic regression stacked on boosted trees and a random forest."""
    return _score_with_ensemble(spark, data_dir, Stacking)


def bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test sets with 100 boosters fit on bootstrap samples, and report the prediction spread."""
    ensemble = Bagging(create_learner("XGB"), members=100, seed=0)
    return _score_cases(
        spark,
        data_dir,
        ensemble,
        [F.array_size(MEMBERS).alias("members"), "probability", "spread"],
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unpruned decision tree, export it as text rules, and return its nodes with per-class counts."""
    tree = create_learner("DTC").fit(load_case_examples(spark, data_dir))
    nodes_df = checkpoint(
        node_table(tree, ALL_FEATURES.features).filter(F.array_max("class_rows") > 0)
    )
    write_rules(nodes_df, new_folder(spark, "rules"))
    class_counts = F.map_from_arrays(F.lit(tree.classes), "class_rows")
    count_cols = [
        F.coalesce(class_counts[label], F.lit(0)).alias(f"rows_{label}")
        for label in (0, 1)
    ]
    return nodes_df.select(
        "node_path", "feature", "threshold", *count_cols, "prediction"
    )


def adaptive_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost and return its 50 decision stumps with their weighted errors and vote weights."""
    stumps = create_learner("ABC").fit(load_case_examples(spark, data_dir)).stumps
    return literal_table(
        spark,
        [
            (round_num, ALL_FEATURES.features[stump.feature], *stump[1:])
            for round_num, stump in enumerate(stumps, 1)
        ],
        "boost_round int, feature string, threshold double, left_class int, right_class int, "
        "weighted_error double, vote_weight double",
    )


def nearest_neighbour_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each open case using exact k-nearest neighbours (k=5) over the closed cases."""
    examples_df = load_case_examples(spark, data_dir, NUMERIC_FEATURES, is_complete())
    scored_df = (
        create_learner("KNC")
        .fit(examples_df.filter(is_labelled()))
        .transform(examples_df.filter("label IS NULL"))
    )
    return scored_df.select(
        F.col("row_id").alias(CASE_KEY),
        count_occurrences(F.col("neighbours.label"), F.lit(1)).alias("votes_1"),
        "prediction",
        F.array_max("neighbours.distance").alias("farthest_distance"),
    )


NEAREST_NEIGHBOUR_VOTE_SQL = f"""
WITH cases AS ({_COMPLETE_CASES_SQL}), voted AS (
    SELECT master_case_number, (
        SELECT min({{'distance': list_distance(x, open.x), 'id': known.master_case_number, 'vote': known.target}}, 5)
        FROM cases known WHERE known.target IN (0, 1)
    ) AS nearest
    FROM cases open WHERE target IS NULL
)
SELECT master_case_number, list_sum([n.vote FOR n IN nearest])::INT AS votes_1,
       (2 * votes_1 > len(nearest))::INT AS prediction, nearest[-1].distance AS farthest_distance
FROM voted WHERE len(nearest) > 0
"""


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both open and closed cases with multinomial naive Bayes, returning per-class log scores."""
    examples_df = load_case_examples(
        spark, data_dir, NUMERIC_FEATURES, is_non_negative()
    )
    scored_df = (
        create_learner("MNB")
        .fit(examples_df.filter(is_labelled()))
        .transform(examples_df)
    )
    score_cols = [
        F.col("log_scores")[label].alias(f"log_score_{label}") for label in (0, 1)
    ]
    return scored_df.select(F.col("row_id").alias(CASE_KEY), *score_cols, "prediction")


NAIVE_BAYES_SQL = f"""
WITH cells AS (
    SELECT master_case_number, target, unnest(range(36)) AS position, unnest(x) AS v
    FROM ({_COMPLETE_CASES_SQL}) WHERE list_min(x) >= 0
), weights AS (
    SELECT target AS class, position, ln((sum(v) + 1) / (sum(sum(v)) OVER (PARTITION BY target) + 36)) AS weight,
           ln(count(*) / sum(count(*)) OVER (PARTITION BY position)) AS prior
    FROM cells WHERE target IN (0, 1) GROUP BY target, position
)
SELECT master_case_number,
       sum(v * weight + prior / 36) FILTER (class = 0) AS log_score_0,
       sum(v * weight + prior / 36) FILTER (class = 1) AS log_score_1,
       coalesce(log_score_1 > log_score_0, log_score_0 IS NULL)::INT AS prediction
FROM cells JOIN weights USING (position) GROUP BY master_case_number
"""


def _fit_coefficients(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    model = learner.fit(load_case_examples(spark, data_dir, NUMERIC_FEATURES))
    terms = (
        [*zip(CASE_NUMERIC_COLUMNS, model.weights), ("intercept", model.intercept)]
        if model.weights
        else []
    )
    return literal_table(spark, terms, "term string, coefficient double")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L2-regularised logistic regression on unscaled features and return its coefficients."""
    return _fit_coefficients(spark, data_dir, create_learner("LR"))


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on standardised features and return its coefficients."""
    return _fit_coefficients(spark, data_dir, LinearSvm())
