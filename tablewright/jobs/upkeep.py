"""Inserts, updates and merges on stored copies of the company tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.layout import EMPLOYEE_CHANGES
from tablewright.operators.changes import merge_changes
from tablewright.operators.hierarchy import assign_load_levels
from tablewright.operators.inserts import insert_rows
from tablewright.operators.updates import fill_by_key, update_rows
from tablewright.plans.workspace import new_folder, state_folder
from tablewright.sources.store import StoredTable
from tablewright.sources.tables import read_table, stream_table
from tablewright.streaming.upserts import apply_change_stream

_EMPLOYEE_CHANGES_FILTER = "table_name = 'employee'"


def _create_working_copy(
    spark: SparkSession, data_dir: str, table_name: str
) -> StoredTable:
    return StoredTable(spark, new_folder(spark, table_name)).replace(
        read_table(spark, data_dir, table_name)
    )


def _create_quarantine_table(spark: SparkSession) -> StoredTable:
    return StoredTable(spark, new_folder(spark, "quarantine"))


def append_new_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged employee inserts and return the status of each: inserted, null key or duplicate key."""
    inserts = (
        read_table(spark, data_dir, "company_changes")
        .filter(_EMPLOYEE_CHANGES_FILTER)
        .filter("op = 'insert'")
    )
    deduplicated = inserts.select(
        *EMPLOYEE_CHANGES.order, *EMPLOYEE_CHANGES.columns
    ).dropDuplicates(["change_id"])
    employees = _create_working_copy(spark, data_dir, "employee")
    results = insert_rows(
        employees,
        deduplicated,
        "emp_id",
        EMPLOYEE_CHANGES.order,
        _create_quarantine_table(spark),
        batch="new-hires",
    )
    return results.select("change_id", "emp_id", "status")


APPEND_NEW_EMPLOYEES_SQL = """
SELECT change_id, emp_id,
       CASE WHEN emp_id IS NULL THEN 'null_key'
            WHEN emp_id IN (SELECT emp_id FROM employee)
              OR row_number() OVER (PARTITION BY emp_id ORDER BY changed_at, change_id) > 1 THEN 'duplicate_key'
            ELSE 'inserted' END AS status
FROM (SELECT DISTINCT * FROM company_changes WHERE table_name = 'employee' AND op = 'insert')
"""


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change the supply type 'Toner' to 'Printing' and return the updated supplier table."""
    suppliers = _create_working_copy(spark, data_dir, "branch_supplier")
    update_rows(suppliers, F.col("supply_type") == "Toner", {"supply_type": "Printing"})
    return suppliers.read()


UPDATE_WHERE_SQL = """
SELECT * REPLACE (if(supply_type = 'Toner', 'Printing', supply_type) AS supply_type) FROM branch_supplier
"""


def backfill_manager_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the null ``branch_id`` of managers inserted before their branch, using the branch they manage."""
    manager_branches = read_table(spark, data_dir, "branch").select(
        "mgr_id", "branch_id"
    )
    backfilled = fill_by_key(
        read_table(spark, data_dir, "employee"), "emp_id", "branch_id", manager_branches
    )
    StoredTable(spark, new_folder(spark, "employee")).replace(
        backfilled.drop("backfilled")
    )
    return backfilled.select("emp_id", "branch_id", "backfilled")


BACKFILL_MANAGER_BRANCHES_SQL = """
SELECT emp_id, coalesce(e.branch_id, managed) AS branch_id, e.branch_id IS NULL AND managed IS NOT NULL AS backfilled
FROM employee e LEFT JOIN (SELECT mgr_id, min(branch_id) AS managed FROM branch GROUP BY mgr_id) ON emp_id = mgr_id
"""


def merge_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged inserts, updates and deletes in a single merge and return the employee table."""
    employees = _create_working_copy(spark, data_dir, "employee")
    changes = read_table(spark, data_dir, "company_changes").filter(
        _EMPLOYEE_CHANGES_FILTER
    )
    merge_changes(employees, changes, EMPLOYEE_CHANGES, _create_quarantine_table(spark))
    return employees.read()


def employee_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into the employee table, handling arbitrarily late changes."""
    changes = stream_table(spark, data_dir, "company_changes").filter(
        _EMPLOYEE_CHANGES_FILTER
    )
    employees = read_table(spark, data_dir, "employee")
    return apply_change_stream(
        employees, changes, EMPLOYEE_CHANGES, state_folder(spark, "employee", data_dir)
    )


MERGE_EMPLOYEE_CHANGES_SQL = f"""
WITH history AS (
    SELECT *, 'insert' AS op, 0 AS turn FROM employee
    UNION ALL BY NAME
    SELECT *, dense_rank() OVER (ORDER BY changed_at, change_id) AS turn FROM company_changes
    WHERE table_name = 'employee' AND emp_id IS NOT NULL AND op IN ('insert', 'update', 'delete')
), recent AS (
    SELECT * FROM history QUALIFY turn >= max(turn) FILTER (op <> 'update') OVER (PARTITION BY emp_id)
)
SELECT emp_id, {", ".join(f"arg_max({name}, turn) AS {name}" for name in EMPLOYEE_CHANGES.columns[1:])}
FROM recent GROUP BY emp_id HAVING arg_min(op, turn) = 'insert'
"""
EMPLOYEE_CHANGES_STREAM_SQL = MERGE_EMPLOYEE_CHANGES_SQL


def supervisor_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign load levels so that supervisors are inserted first. Employees in or below a cycle are blocked."""
    return assign_load_levels(
        read_table(spark, data_dir, "employee"), "emp_id", "super_id"
    )


SUPERVISOR_LOAD_ORDER_SQL = """
WITH RECURSIVE waves (emp_id, wave, top_id) AS (
    SELECT emp_id, 0, emp_id FROM employee WHERE (super_id IN (SELECT emp_id FROM employee)) IS NOT TRUE
    UNION ALL
    SELECT e.emp_id, wave + 1, top_id FROM employee e JOIN waves w ON e.super_id = w.emp_id
)
SELECT emp_id, wave, top_id, wave IS NULL AS blocked FROM employee LEFT JOIN waves USING (emp_id)
"""
