"""Feature engineering jobs for the case table: date conversion, scaling, encoding and dimensionality reduction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import dates
from tablewright.jobs.cases import CASES_TABLE, load_case_examples
from tablewright.jobs.layout import (
    ALL_FEATURES,
    CASE_AMOUNT_COLUMNS,
    CASE_CATEGORY_COLUMNS,
    CASE_DATE,
    CASE_KEY,
    CASE_NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
)
from tablewright.ml.base import Learner
from tablewright.ml.examples import (
    FeatureLayout,
    is_complete,
    is_labelled,
    is_non_negative,
)
from tablewright.ml.features.encoding import (
    FeatureUnion,
    OneHotEncoder,
    polynomial_terms,
)
from tablewright.ml.features.projection import FastICA, KernelPCA, PrincipalComponents
from tablewright.ml.features.scaling import RobustScaler, StandardScaler
from tablewright.ml.features.selection import chi_squared_scores
from tablewright.operators.selection import float_columns
from tablewright.plans.workspace import new_folder
from tablewright.sources.store import store
from tablewright.sources.tables import literal_table, read_table

NUM_SELECTED_FEATURES = 35


def dates_to_epoch_nanos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each case's open date to Unix epoch nanoseconds, with a status that explains any null result."""
    date_str = F.col(CASE_DATE)
    return read_table(spark, data_dir, CASES_TABLE).select(
        CASE_KEY,
        dates.epoch_nanos_status(date_str).alias("status"),
        dates.epoch_nanos(date_str).alias("epoch_nanos"),
    )


DATES_TO_EPOCH_NANOS_SQL = r"""
WITH parsed AS (
    SELECT *, if(regexp_full_match(sr_open_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND sr_open_date >= '0001',
                 try_strptime(sr_open_date, '%Y-%m-%d %H:%M:%S'), NULL) AS opened,
           try_cast(epoch_us(opened)::HUGEINT * 1000 AS BIGINT) AS nanos
    FROM service_cases
)
SELECT master_case_number,
       CASE WHEN coalesce(sr_open_date, '') = '' THEN 'missing' WHEN opened IS NULL THEN 'invalid'
            WHEN nanos IS NULL THEN 'out_of_range' ELSE 'ok' END AS status,
       nanos AS epoch_nanos
FROM parsed
"""


def _scale_amounts(
    spark: SparkSession, data_dir: str, scaler: RobustScaler | StandardScaler
) -> DataFrame:
    cases_df = read_table(spark, data_dir, CASES_TABLE)
    model = scaler.fit(cases_df)
    store(model.to_table(spark), new_folder(spark, "scales"))
    return model.transform(cases_df).select(CASE_KEY, *model.scales)


_FINITE_AMOUNTS_SQL = f"""(
    SELECT * REPLACE ({", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in CASE_AMOUNT_COLUMNS)})
    FROM service_cases
)"""
_ROBUST_SQL = """({name} - quantile_cont({fitted}, 0.5) OVER ())
    / coalesce(nullif(quantile_cont({fitted}, 0.75) OVER () - quantile_cont({fitted}, 0.25) OVER (), 0), 1)"""
_STANDARD_SQL = "({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1)"


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center the floating-point columns on the median and scale by the interquartile range, both robust to outliers."""
    return _scale_amounts(spark, data_dir, RobustScaler())


ROBUST_SCALE_SQL = f"""
SELECT master_case_number,
       {", ".join(f"{_ROBUST_SQL.format(name=name, fitted=name)} AS {name}" for name in CASE_AMOUNT_COLUMNS)}
FROM {_FINITE_AMOUNTS_SQL}
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the floating-point columns to zero mean and unit variance."""
    return _scale_amounts(spark, data_dir, StandardScaler())


STANDARD_SCALE_SQL = f"""
SELECT master_case_number, {", ".join(f"{_STANDARD_SQL.format(name=name)} AS {name}" for name in CASE_AMOUNT_COLUMNS)}
FROM {_FINITE_AMOUNTS_SQL}
"""


def robust_scale_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the cases using single-pass approximate quartiles, write the result, and return the quartiles."""
    cases_df = read_table(spark, data_dir, CASES_TABLE)
    quartiles = RobustScaler(exact=False).quartiles(cases_df)
    model = RobustScaler.from_quartiles(quartiles)
    store(model.transform(cases_df), new_folder(spark, "scaled-cases"))
    return literal_table(
        spark,
        [
            (name, count, *(values or [None] * 3), model.scales[name][1])
            for name, (count, values) in quartiles.items()
        ],
        "column_name string, value_count long, q1 double, median double, q3 double, divisor double",
    )


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the floating-point columns into their original values followed by squares and pairwise products."""
    cases_df = read_table(spark, data_dir, CASES_TABLE)
    return cases_df.select(
        CASE_KEY, polynomial_terms(float_columns(cases_df)).alias("terms")
    )


POLYNOMIAL_FEATURES_SQL = f"""
SELECT master_case_number,
       if(list_count(x) = 6, x || flatten([[x[i] * x[j] FOR j IN range(i, 7)] FOR i IN range(1, 7)]), NULL) AS terms
FROM (SELECT master_case_number, [{", ".join(CASE_AMOUNT_COLUMNS)}] AS x FROM {_FINITE_AMOUNTS_SQL})
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each case's categories as the active indices of a sparse vector of size ``width``."""
    cases_df = read_table(spark, data_dir, CASES_TABLE)
    model = OneHotEncoder(CASE_CATEGORY_COLUMNS).fit(cases_df)
    store(model.to_table(spark), new_folder(spark, "slots"))
    return model.transform(cases_df).select(
        CASE_KEY, F.lit(model.width).alias("width"), "hot_slots"
    )


ONE_HOT_ENCODE_SQL = f"""
WITH slots AS (
    SELECT master_case_number, dense_rank() OVER (ORDER BY position, code NULLS LAST)::INT - 1 AS slot
    FROM (SELECT master_case_number, unnest(range(7)) AS position, unnest([{", ".join(CASE_CATEGORY_COLUMNS)}]) AS code
          FROM service_cases)
)
SELECT master_case_number, (SELECT max(slot) + 1 FROM slots) AS width, list(slot ORDER BY slot) AS hot_slots
FROM slots GROUP BY master_case_number
"""


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate scaled amounts and one-hot encoded categories for every case, fitting on labelled cases only."""
    cases_df = read_table(spark, data_dir, CASES_TABLE)
    estimator = FeatureUnion(
        [RobustScaler(), OneHotEncoder(CASE_CATEGORY_COLUMNS, encode_null=False)]
    )
    model = estimator.fit(cases_df.filter("target IS NOT NULL"))
    store(model.to_table(spark), new_folder(spark, "feature-union"))
    return model.transform(cases_df).select(CASE_KEY, "features")


_INDICATORS_SQL = """list_transform(
    list_sort(list_distinct(list(DISTINCT if(target IS NULL, NULL, {name})) OVER ())),
    lambda code: coalesce(code = {name}, false)::DOUBLE)"""
FEATURE_UNION_SQL = f"""
SELECT master_case_number, flatten([
    [{", ".join(_ROBUST_SQL.format(name=name, fitted=f"if(target IS NULL, NULL, {name})") for name in CASE_AMOUNT_COLUMNS)}],
    {", ".join(_INDICATORS_SQL.format(name=name) for name in CASE_CATEGORY_COLUMNS)}
]) AS features
FROM {_FINITE_AMOUNTS_SQL}
"""


def chi2_best_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by chi-squared score against the target and write the cases with only the top 35 features."""
    examples_df = load_case_examples(
        spark, data_dir, usable=is_labelled() & is_non_negative()
    )
    scores = chi_squared_scores(examples_df, ALL_FEATURES.features)
    dropped_features = [
        score.feature for score in scores if score.place > NUM_SELECTED_FEATURES
    ]
    store(
        ALL_FEATURES.table(examples_df).drop(*dropped_features),
        new_folder(spark, "selected-features"),
    )
    ranking_df = literal_table(spark, scores, "feature string, score double, place int")
    return ranking_df.withColumn("selected", F.col("place") <= NUM_SELECTED_FEATURES)


CHI2_BEST_FEATURES_SQL = f"""
WITH used AS (
    SELECT target, [epoch_nanos, {", ".join(CASE_NUMERIC_COLUMNS)}]::DOUBLE[] AS x
    FROM service_cases JOIN ({DATES_TO_EPOCH_NANOS_SQL}) USING (master_case_number)
    WHERE target IN (0, 1) AND len([v FOR v IN x IF isfinite(v) AND v >= 0]) = 37
), sums AS (
    SELECT position, sum(v) AS observed, sum(sum(v)) OVER f * count(*) / sum(count(*)) OVER f AS expected
    FROM (SELECT target, unnest(range(37)) AS position, unnest(x) AS v FROM used)
    GROUP BY position, target WINDOW f AS (PARTITION BY position)
), scores AS (
    SELECT position, sum((observed - expected) ** 2 / nullif(expected, 0)) AS score FROM sums GROUP BY position
)
SELECT feature, score, row_number() OVER (ORDER BY score DESC NULLS LAST, position)::INT AS place,
       place <= {NUM_SELECTED_FEATURES} AS selected
FROM (SELECT unnest(range(37)) AS position, unnest({list(ALL_FEATURES.features)}) AS feature)
LEFT JOIN scores USING (position)
"""


def _fit_components(
    spark: SparkSession, data_dir: str, layout: FeatureLayout, estimator: Learner
) -> DataFrame:
    examples_df = load_case_examples(spark, data_dir, layout, is_complete())
    model = estimator.fit(examples_df)
    store(
        layout.results(model.transform(examples_df), "features"),
        new_folder(spark, "projections"),
    )
    return model.to_table(spark)


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA, write each case's projection, and return the fewest components that explain 98% of the variance."""
    return _fit_components(spark, data_dir, NUMERIC_FEATURES, PrincipalComponents(0.98))


def independent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit FastICA on the six amount columns, write each case's projection, and return the independent components."""
    return _fit_components(
        spark, data_dir, FeatureLayout(CASE_KEY, CASE_AMOUNT_COLUMNS), FastICA()
    )


def kernel_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete case onto the top ten kernel PCA components, using a Gaussian (RBF) kernel."""
    examples_df = load_case_examples(spark, data_dir, NUMERIC_FEATURES, is_complete())
    projected_df = KernelPCA(count=10).fit(examples_df).transform(examples_df)
    return NUMERIC_FEATURES.results(projected_df, F.col("features").alias("projection"))
