"""Catalog and table lifecycle jobs: listing, describing, exporting and schema evolution."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.layout import COMPANY_CONSTRAINTS, COMPANY_TABLES
from tablewright.operators.inserts import insert_rows
from tablewright.operators.summaries import profile
from tablewright.operators.updates import update_rows
from tablewright.plans.joins import union_all
from tablewright.plans.workspace import map_concurrently, new_folder
from tablewright.sources import catalog
from tablewright.sources.store import StoredTable
from tablewright.sources.tables import read_table, table_path

DATABASES = {
    "factbook": ("facts",),
    "company": COMPANY_TABLES,
    "students": ("student_inserts",),
}
EXPORTED_TABLES = ("facts", *COMPANY_TABLES)


def _register_tables(
    spark: SparkSession, data_dir: str, database: str, tables: Iterable[str]
) -> None:
    catalog.create_database(spark, database, new_folder(spark, database))
    map_concurrently(
        spark,
        lambda table: catalog.register_table(
            spark, database, table, table_path(data_dir, table), COMPANY_CONSTRAINTS
        ),
        tables,
    )


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables in three databases, then list them from the catalog with row and column counts."""
    for database, tables in DATABASES.items():
        _register_tables(spark, data_dir, database, tables)
    return catalog.table_sizes(spark, DATABASES)


CATALOG_LISTING_SQL = " UNION ALL ".join(
    f"""SELECT '{database}' AS database_name, '{table}' AS table_name,
               (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count, count(*) AS row_count FROM {table}"""
    for database, tables in DATABASES.items()
    for table in tables
)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the company tables with their ordinal, data type and primary key position."""
    _register_tables(spark, data_dir, "company", COMPANY_TABLES)
    return union_all(
        catalog.describe_table(spark, "company", table) for table in COMPANY_TABLES
    )


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, name AS column_name, cid::INT AS ordinal,
               replace(lower(type), 'varchar', 'string') AS data_type,
               coalesce(list_position({list(key)}, name), 0)::INT AS key_position
        FROM pragma_table_info('{table}')"""
    for table, key in COMPANY_CONSTRAINTS.primary_keys.items()
)


def dump_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every table in a database, then read back and profile each export."""
    _register_tables(spark, data_dir, "records", EXPORTED_TABLES)
    exports = catalog.export_database(spark, "records", new_folder(spark, "exports"))
    return union_all(
        profile(df).select(F.lit(table).alias("table_name"), "*")
        for table, df in exports.items()
    )


DUMP_ALL_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count,
               (SELECT count(*) FROM {table}) AS row_count,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
               list_sum([*COLUMNS(*)])::BIGINT AS null_cells
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table})"""
    for table in EXPORTED_TABLES
)


def student_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the student table, insert rows, abbreviate a major, then add and drop a column."""
    base_dir = new_folder(spark, "students")
    student_table = StoredTable(spark, f"{base_dir}/student")
    student_table.create("student_id long, name string, major string, insert_seq long")
    inserts_df = read_table(spark, data_dir, "student_inserts").drop("gpa")
    rejected_table = StoredTable(spark, f"{base_dir}/rejected")
    insert_rows(
        student_table,
        inserts_df,
        "student_id",
        ["insert_seq"],
        rejected_table,
        batch="enrolment",
        auto_key=True,
    )
    update_rows(student_table, F.col("major") == "Biology", {"major": "Bio"})
    return student_table.add_column("gpa", "decimal(3,2)").drop_column("gpa").read()


STUDENT_TABLE_LIFECYCLE_SQL = """
WITH counted AS (
    SELECT *, count(*) FILTER (student_id IS NULL) OVER turns AS asked, row_number() OVER turns AS turn
    FROM student_inserts WINDOW turns AS (ORDER BY insert_seq)
), keyed AS (
    SELECT *, coalesce(student_id,
                       asked + max(coalesce(student_id - asked, if(turn = 1, 0, NULL))) OVER (ORDER BY turn)) AS id
    FROM counted
)
SELECT id AS student_id, name, if(major = 'Biology', 'Bio', major) AS major, insert_seq
FROM keyed QUALIFY insert_seq = min(insert_seq) OVER (PARTITION BY id)
"""


def add_column_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the student rows that predate the first GPA, add the GPA column, append the rest and read the table."""
    inserts_df = read_table(spark, data_dir, "student_inserts").select(
        "insert_seq", "name", "major", "gpa"
    )
    first_gpa_seq = (
        inserts_df.filter("gpa IS NOT NULL").select(F.min("insert_seq")).first()[0]
    )
    predates_gpa = (
        F.lit(True) if first_gpa_seq is None else F.col("insert_seq") < first_gpa_seq
    )
    student_table = StoredTable(spark, new_folder(spark, "students")).replace(
        inserts_df.filter(predates_gpa).drop("gpa")
    )
    student_table.add_column("gpa", "decimal(3,2)").append(
        inserts_df.filter(~predates_gpa)
    )
    return student_table.read().withColumn("stored_before_change", predates_gpa)


ADD_COLUMN_AND_APPEND_SQL = """
SELECT insert_seq, name, major, gpa, count(gpa) OVER (ORDER BY insert_seq) = 0 AS stored_before_change
FROM student_inserts
"""
