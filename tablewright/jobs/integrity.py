"""Data integrity jobs for the company database: constraint audits, validated loads and ON DELETE actions."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.layout import (
    COMPANY_CONSTRAINTS,
    COMPANY_TABLES,
    SALES_CONSTRAINTS,
    SALES_TABLES,
)
from tablewright.operators import audits
from tablewright.operators.deletes import CLEARED, DELETED, DeletePlan
from tablewright.operators.loading import Backfill, load_database
from tablewright.plans.workspace import new_folder
from tablewright.sources.store import StoredTable
from tablewright.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys in the company tables that are duplicated or contain a null."""
    return audits.find_key_violations(
        read_tables(spark, data_dir, COMPANY_TABLES), COMPANY_CONSTRAINTS
    )


PRIMARY_KEY_AUDIT_SQL = """
SELECT table_name, emp_id, branch_id, client_id, supplier_name, problem, row_count, distinct_rows FROM ({})
""".format(
    " UNION ALL BY NAME ".join(
        f"""SELECT '{table}' AS table_name, {", ".join(key)},
                   if({" OR ".join(f"{name} IS NULL" for name in key)}, 'null_key', 'repeated_key') AS problem,
                   count(*) AS row_count, count(DISTINCT {table}) AS distinct_rows
            FROM {table} GROUP BY {", ".join(key)} HAVING problem = 'null_key' OR row_count > 1"""
        for table, key in COMPANY_CONSTRAINTS.primary_keys.items()
    )
)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the company tables and flag primary key columns that contain any."""
    return audits.count_nulls(
        read_tables(spark, data_dir, COMPANY_TABLES), COMPANY_CONSTRAINTS
    )


NULL_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count, null_rows,
               list_contains({list(key)}, column_name) AS required, required AND null_rows > 0 AS violated
        FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
              ON COLUMNS(*) INTO NAME column_name VALUE null_rows)"""
    for table, key in COMPANY_CONSTRAINTS.primary_keys.items()
)


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the company tables that have no parent row, and count the orphaned rows for each."""
    return audits.find_orphans(
        read_tables(spark, data_dir, COMPANY_TABLES), COMPANY_CONSTRAINTS
    )


FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{fk.table}' AS child_table, '{fk.column}' AS child_column, {fk.column} AS missing_id,
               '{fk.parent}' AS parent_table, count(*) AS orphan_rows
        FROM {fk.table} WHERE {fk.column} IS NOT NULL
         AND {fk.column} NOT IN (SELECT {COMPANY_CONSTRAINTS.primary_keys[fk.parent][0]} FROM {fk.parent})
        GROUP BY {fk.column}"""
    for fk in COMPANY_CONSTRAINTS.foreign_keys
)


def declared_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that violate their declared type: strings over the length limit and invalid dates."""
    return audits.count_type_violations(
        read_tables(spark, data_dir, COMPANY_CONSTRAINTS.declared_types),
        COMPANY_CONSTRAINTS,
    )


DECLARED_TYPE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{declared_type}' AS declared_type,
               count({name}) AS checked_values,
               count({name}) FILTER (if('{declared_type}' = 'date',
                   length({name}) <> 10 OR try_cast({name} AS DATE)::VARCHAR IS DISTINCT FROM {name},
                   length({name}) > try_cast(regexp_extract('{declared_type}', '[0-9]+') AS INT))) AS violations,
               max(length({name}))::INT AS max_length
        FROM {table}"""
    for table, columns in COMPANY_CONSTRAINTS.declared_types.items()
    for name, declared_type in columns.items()
)


def load_company_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five company tables with all key constraints enforced and return load statistics per table."""
    return load_database(
        read_tables(spark, data_dir, COMPANY_TABLES),
        COMPANY_CONSTRAINTS,
        database="company_checked",
        folder=new_folder(spark, "company"),
        backfills=[
            Backfill("employee", "branch_id", parent="branch", parent_column="mgr_id")
        ],
    )


LOAD_COMPANY_DATABASE_SQL = """
WITH staff AS (SELECT emp_id FROM employee), offices AS (SELECT branch_id FROM branch),
links AS (SELECT DISTINCT * FROM works_with), supplies AS (SELECT DISTINCT * FROM branch_supplier),
counts (table_name, given, different, loaded, cleared, filled) AS (
    SELECT 'employee', count(*), count(*), count(*),
           count(super_id) FILTER (super_id NOT IN (FROM staff))
               + count(branch_id) FILTER (branch_id NOT IN (FROM offices)),
           count(*) FILTER ((branch_id IN (FROM offices)) IS NOT TRUE AND emp_id IN (SELECT mgr_id FROM branch))
    FROM employee
    UNION ALL
    SELECT 'branch', count(*), count(*), count(*), count(mgr_id) FILTER (mgr_id NOT IN (FROM staff)), 0 FROM branch
    UNION ALL
    SELECT 'branch_client', count(*), count(*), count(*), count(branch_id) FILTER (branch_id NOT IN (FROM offices)), 0
    FROM branch_client
    UNION ALL
    SELECT 'works_with', (SELECT count(*) FROM works_with), (SELECT count(*) FROM links), count(*), 0, 0
    FROM (SELECT emp_id, client_id FROM links GROUP BY emp_id, client_id HAVING count(*) = 1)
    WHERE emp_id IN (FROM staff) AND client_id IN (SELECT client_id FROM branch_client)
    UNION ALL
    SELECT 'branch_supplier', (SELECT count(*) FROM branch_supplier), (SELECT count(*) FROM supplies), count(*), 0, 0
    FROM (SELECT branch_id, supplier_name FROM supplies GROUP BY branch_id, supplier_name HAVING count(*) = 1)
    WHERE branch_id IN (FROM offices) AND supplier_name IS NOT NULL
)
SELECT table_name, given AS input_rows, given - different AS dropped_copies, different - loaded AS rejected_rows,
       loaded AS loaded_rows, cleared AS cleared_references, filled AS backfilled_rows
FROM counts
"""


def _plan_logged_deletes(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> DeletePlan:
    """Build a plan that applies all deletes in the company change log to ``table_names``."""
    deletes_df = read_table(spark, data_dir, "company_changes").filter(
        F.col("op") == "delete"
    )
    keys_to_delete = {
        table: deletes_df.filter(F.col("table_name") == table).select(
            *COMPANY_CONSTRAINTS.primary_keys[table]
        )
        for table in ("employee", "branch", "branch_client")
    }
    return DeletePlan(
        read_tables(spark, data_dir, table_names), COMPANY_CONSTRAINTS, keys_to_delete
    )


def _copies(spark: SparkSession, table_names: Iterable[str]) -> dict[str, StoredTable]:
    output_dir = new_folder(spark, "after-deletes")
    return {table: StoredTable(spark, f"{output_dir}/{table}") for table in table_names}


_DELETED_KEYS_SQL = """
WITH deletes AS (SELECT * FROM company_changes WHERE op = 'delete'),
gone_staff AS (SELECT emp_id FROM employee INTERSECT SELECT emp_id FROM deletes WHERE table_name = 'employee'),
gone_offices AS (SELECT branch_id FROM branch INTERSECT SELECT branch_id FROM deletes WHERE table_name = 'branch'),
gone_clients AS (
    SELECT client_id FROM branch_client INTERSECT SELECT client_id FROM deletes WHERE table_name = 'branch_client'
)
"""


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees left after the logged deletes, nulling references to deleted supervisors and branches."""
    plan = _plan_logged_deletes(spark, data_dir, ["employee", "branch"])
    remaining_df = plan.marked("employee").filter(~F.col(DELETED))
    StoredTable(spark, new_folder(spark, "employee")).replace(
        remaining_df.drop(DELETED, CLEARED)
    )
    return remaining_df.select(
        "emp_id", "super_id", "branch_id", F.col(CLEARED).alias("cleared")
    )


DELETE_SET_NULL_SQL = f"""{_DELETED_KEYS_SQL}
SELECT emp_id, if(no_boss, NULL, super_id) AS super_id, if(no_office, NULL, branch_id) AS branch_id,
       no_boss::INT + no_office::INT AS cleared
FROM (SELECT *, (super_id IN (FROM gone_staff)) IS TRUE AS no_boss,
             (branch_id IN (FROM gone_offices)) IS TRUE AS no_office FROM employee)
WHERE emp_id NOT IN (FROM gone_staff)
"""


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade the logged employee and client deletes to ``works_with`` and return its remaining rows."""
    output_tables = _copies(spark, ["works_with"])
    report_df = _plan_logged_deletes(
        spark, data_dir, ["employee", "branch_client", "works_with"]
    ).store(output_tables)
    log.info("removed %d sales links", report_df.first().rows_deleted)
    return output_tables["works_with"].read()


DELETE_CASCADE_SQL = f"""{_DELETED_KEYS_SQL}
SELECT * FROM works_with WHERE (emp_id IN (FROM gone_staff) OR client_id IN (FROM gone_clients)) IS NOT TRUE
"""


def apply_company_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged deletes and their ON DELETE actions to all five tables and return row counts per table."""
    return _plan_logged_deletes(spark, data_dir, COMPANY_TABLES).store(
        _copies(spark, COMPANY_TABLES)
    )


APPLY_COMPANY_DELETES_SQL = f"""{_DELETED_KEYS_SQL}, marks (table_name, deleted, updated) AS (
    SELECT 'employee', emp_id IN (FROM gone_staff), super_id IN (FROM gone_staff) OR branch_id IN (FROM gone_offices)
    FROM employee
    UNION ALL SELECT 'branch', branch_id IN (FROM gone_offices), mgr_id IN (FROM gone_staff) FROM branch
    UNION ALL
    SELECT 'branch_client', client_id IN (FROM gone_clients), branch_id IN (FROM gone_offices) FROM branch_client
    UNION ALL
    SELECT 'works_with', emp_id IN (FROM gone_staff) OR client_id IN (FROM gone_clients), false FROM works_with
    UNION ALL SELECT 'branch_supplier', branch_id IN (FROM gone_offices), false FROM branch_supplier
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
       rows_before - rows_deleted AS rows_after, count(*) FILTER (updated AND deleted IS NOT TRUE) AS rows_updated
FROM marks GROUP BY table_name
"""


def multi_level_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the ASIA region and cascade down to line items, which are reached through both orders and suppliers."""
    plan = DeletePlan(
        read_tables(spark, data_dir, SALES_TABLES),
        SALES_CONSTRAINTS,
        {"region": F.col("r_name") == "ASIA"},
    )
    return plan.store(_copies(spark, SALES_TABLES)).drop("rows_updated")


MULTI_LEVEL_CASCADE_SQL = """
WITH regions AS (SELECT r_regionkey FROM region WHERE r_name = 'ASIA'),
nations AS (SELECT n_nationkey FROM nation WHERE n_regionkey IN (FROM regions)),
buyers AS (SELECT c_custkey FROM customer WHERE c_nationkey IN (FROM nations)),
sellers AS (SELECT s_suppkey FROM supplier WHERE s_nationkey IN (FROM nations)),
sales AS (SELECT o_orderkey FROM orders WHERE o_custkey IN (FROM buyers)),
marks (table_name, deleted) AS (
    SELECT 'region', r_name = 'ASIA' FROM region
    UNION ALL SELECT 'nation', n_regionkey IN (FROM regions) FROM nation
    UNION ALL SELECT 'customer', c_nationkey IN (FROM nations) FROM customer
    UNION ALL SELECT 'supplier', s_nationkey IN (FROM nations) FROM supplier
    UNION ALL SELECT 'orders', o_custkey IN (FROM buyers) FROM orders
    UNION ALL SELECT 'lineitem', l_orderkey IN (FROM sales) OR l_suppkey IN (FROM sellers) FROM lineitem
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM marks GROUP BY table_name
"""
