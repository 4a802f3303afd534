"""Exploratory data analysis jobs: previews, lookups, counts, histograms and text cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.jobs.layout import CASE_KEY, CASE_NUMERIC_COLUMNS
from tablewright.operators import selection, summaries
from tablewright.plans.workspace import spread
from tablewright.sources.catalog import run_query
from tablewright.sources.tables import read_table

PLACE_METRIC_COLUMNS = ("population", "population_growth", "birth_rate", "death_rate")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five places with the smallest IDs."""
    return selection.first_rows(read_table(spark, data_dir, "facts"), "fact_id")


PREVIEW_ROWS_SQL = "SELECT * FROM facts ORDER BY fact_id LIMIT 5"


def query_text_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the places named Anvorra with a parameterized SQL query."""
    query = """
        SELECT *
        FROM facts
        WHERE name = :name
    """
    return run_query(
        spark,
        query,
        {"facts": read_table(spark, data_dir, "facts")},
        {"name": "Anvorra"},
    )


QUERY_TEXT_TO_TABLE_SQL = "SELECT * FROM facts WHERE name = 'Anvorra'"


def rows_at_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all places tied for the largest population."""
    return selection.filter_max_rows(read_table(spark, data_dir, "facts"), "population")


ROWS_AT_MAXIMUM_SQL = (
    "SELECT * FROM facts WHERE population = (SELECT max(population) FROM facts)"
)


def name_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the place names that do and do not contain 'An', ranked by descending count."""
    return summaries.count_pattern_matches(
        read_table(spark, data_dir, "facts"), "name", "An"
    )


NAME_PATTERN_COUNTS_SQL = """
SELECT cat, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, cat)::INT AS place
FROM (SELECT coalesce(regexp_matches(name, 'An'), false) AS cat FROM facts) GROUP BY cat
"""


def group_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null population values per zone code. Codes are strings, so '10' and '010' are distinct."""
    return summaries.count_by_group(
        read_table(spark, data_dir, "facts"), "zone_code", "population"
    )


GROUP_VALUE_COUNTS_SQL = """
SELECT zone_code, count(population) AS value_count, row_number() OVER (ORDER BY zone_code)::INT AS place
FROM facts WHERE zone_code IS NOT NULL GROUP BY zone_code
"""

_HISTOGRAMS_SQL = """
WITH cells AS (
    SELECT * FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({rows})) ON COLUMNS(*) INTO NAME column_name VALUE x)
    WHERE isfinite(x)
), ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY ALL
), counts AS (
    SELECT column_name, least(9, floor(10 * (x - lo) / (hi - lo)))::INT AS bin, count(*) AS n
    FROM cells JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS bin_start, lo + (bin + 1) * (hi - lo) / 10 AS bin_end,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
"""


def facts_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bin histograms of four metrics, excluding totals and unpopulated places that would skew them."""
    places_df = selection.drop_extremes(
        read_table(spark, data_dir, "facts"), "population"
    )
    return summaries.histograms(places_df, PLACE_METRIC_COLUMNS)


FACTS_HISTOGRAM_REPORT_SQL = _HISTOGRAMS_SQL.format(
    rows=f"""SELECT {", ".join(PLACE_METRIC_COLUMNS)} FROM facts
             QUALIFY population > min(population) OVER () AND population < max(population) OVER ()"""
)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bin histograms of every numeric column in the case table except its key."""
    return summaries.histograms(
        read_table(spark, data_dir, "service_cases").drop(CASE_KEY)
    )


FEATURE_HISTOGRAMS_SQL = _HISTOGRAMS_SQL.format(
    rows=f"SELECT {', '.join(CASE_NUMERIC_COLUMNS)}, target FROM service_cases"
)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse runs of whitespace into single spaces in every document."""
    documents_df = spread(read_table(spark, data_dir, "documents"))
    return documents_df.select(
        "doc_id", text.collapse_whitespace(F.col("text")).alias("collapsed")
    )


COLLAPSE_WHITESPACE_SQL = r"""
SELECT doc_id, trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'), ' ') AS collapsed FROM documents
"""


def reverse_and_rotate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client name reversed and, separately, rotated right by one character."""
    name = F.col("client_name")
    return read_table(spark, data_dir, "branch_client").select(
        "client_id",
        F.reverse(name).alias("reversed_name"),
        text.rotate_right(name).alias("rotated_name"),
    )


REVERSE_AND_ROTATE_TEXT_SQL = r"""
SELECT client_id, array_to_string(list_reverse(string_split(client_name, '')), '') AS reversed_name,
       regexp_replace(client_name, '(?s)^(.*)(.)$', '\2\1') AS rotated_name
FROM branch_client
"""
