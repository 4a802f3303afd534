"""Table metadata that the jobs need but Parquet does not store: key constraints, declared types and locations."""

from pyspark.sql.types import StructType

from tablewright.functions.dates import TIMESTAMP_FORMAT
from tablewright.ml.examples import FeatureLayout
from tablewright.operators.changes import ChangeLogSpec
from tablewright.operators.constraints import Constraints, ForeignKey, OnDelete

COMPANY_CONSTRAINTS = Constraints(
    primary_keys={
        "employee": ("emp_id",),
        "branch": ("branch_id",),
        "branch_client": ("client_id",),
        "works_with": ("emp_id", "client_id"),
        "branch_supplier": ("branch_id", "supplier_name"),
    },
    foreign_keys=(
        ForeignKey("employee", "super_id", "employee", OnDelete.SET_NULL),
        ForeignKey("branch", "mgr_id", "employee", OnDelete.SET_NULL),
        ForeignKey("branch_client", "branch_id", "branch", OnDelete.SET_NULL),
        ForeignKey("works_with", "emp_id", "employee", OnDelete.CASCADE),
        ForeignKey("works_with", "client_id", "branch_client", OnDelete.CASCADE),
        ForeignKey("branch_supplier", "branch_id", "branch", OnDelete.CASCADE),
    ),
    declared_types={
        "employee": {
            "first_name": "varchar(40)",
            "last_name": "varchar(40)",
            "birth_day": "date",
            "sex": "varchar(1)",
        },
        "branch": {"branch_name": "varchar(40)", "mgr_start_date": "date"},
        "branch_client": {"client_name": "varchar(40)"},
        "branch_supplier": {
            "supplier_name": "varchar(40)",
            "supply_type": "varchar(40)",
        },
    },
    schemas={
        "employee": "emp_id long, first_name string, last_name string, birth_day string, sex string, salary long, "
        "super_id long, branch_id long",
        "branch": "branch_id long, branch_name string, mgr_id long, mgr_start_date string",
        "branch_client": "client_id long, client_name string, branch_id long",
        "works_with": "emp_id long, client_id long, total_sales long",
        "branch_supplier": "branch_id long, supplier_name string, supply_type string",
    },
).with_foreign_key(ForeignKey("employee", "branch_id", "branch", OnDelete.SET_NULL))
COMPANY_TABLES = tuple(COMPANY_CONSTRAINTS.primary_keys)

EMPLOYEE_CHANGES = ChangeLogSpec(
    key="emp_id",
    columns=(
        "emp_id",
        "first_name",
        "last_name",
        "birth_day",
        "sex",
        "salary",
        "super_id",
        "branch_id",
    ),
    order=("changed_at", "change_id"),
)

SALES_CONSTRAINTS = Constraints(
    primary_keys={
        "region": ("r_regionkey",),
        "nation": ("n_nationkey",),
        "customer": ("c_custkey",),
        "supplier": ("s_suppkey",),
        "orders": ("o_orderkey",),
    },
    foreign_keys=(
        ForeignKey("nation", "n_regionkey", "region", OnDelete.CASCADE),
        ForeignKey("customer", "c_nationkey", "nation", OnDelete.CASCADE),
        ForeignKey("supplier", "s_nationkey", "nation", OnDelete.CASCADE),
        ForeignKey("orders", "o_custkey", "customer", OnDelete.CASCADE),
        ForeignKey("lineitem", "l_orderkey", "orders", OnDelete.CASCADE),
        ForeignKey("lineitem", "l_suppkey", "supplier", OnDelete.CASCADE),
    ),
)
SALES_TABLES = (*SALES_CONSTRAINTS.primary_keys, "lineitem")

CASE_KEY = "master_case_number"
CASE_DATE = "sr_open_date"
CASE_AMOUNT_COLUMNS = (
    "arrears_amount",
    "weekly_income",
    "weekly_payment",
    "paid_share",
    "days_open",
    "adjustment_amount",
)
CASE_COUNT_COLUMNS = (
    "n_change_contact",
    "n_review_case",
    "n_annual_review",
    "n_change_address",
    "n_general_enquiry",
    "n_out_of_arrears",
    "n_change_employment",
    "n_missed_payment",
    "n_complaint",
    "n_enforcement_notice",
    "n_payment_plan",
    "n_inbound_call",
    "n_outbound_call",
    "n_letter_sent",
    "n_letter_returned",
    "n_portal_login",
    "n_document_upload",
    "n_refund",
    "n_appeal",
    "n_handover",
    "n_income_check",
    "n_site_visit",
    "n_legacy_transfer",
)
CASE_CATEGORY_COLUMNS = (
    "cat_channel",
    "cat_region",
    "cat_case_type",
    "cat_pay_method",
    "cat_priority",
    "cat_team",
    "cat_language",
)
CASE_NUMERIC_COLUMNS = CASE_AMOUNT_COLUMNS + CASE_COUNT_COLUMNS + CASE_CATEGORY_COLUMNS
ALL_FEATURES = FeatureLayout(
    CASE_KEY, (CASE_DATE, *CASE_NUMERIC_COLUMNS), dates={CASE_DATE: TIMESTAMP_FORMAT}
)
NUMERIC_FEATURES = FeatureLayout(CASE_KEY, CASE_NUMERIC_COLUMNS)
EMBEDDING_DIM = 64

DELIVERY_SCHEMA = (
    "delivery_id long, received_at timestamp_ntz, account_id long, payload string"
)

BUCKET = "casework-lake"
TRAINING_PREFIX = "ml/training"
CHANNEL_PREFIXES = {
    "train": "ml/channels/train/",
    "validation": "ml/channels/validation/",
}
FILES_PREFIX = "AWS_files"
SETTINGS_KEY = "AWS_files/config/settings.txt"


def case_schema() -> StructType:
    """Return the schema shared by the case table and the case files."""
    double_fields = [f"{name} double" for name in CASE_AMOUNT_COLUMNS]
    int_fields = [
        f"{name} int"
        for name in (*CASE_COUNT_COLUMNS, *CASE_CATEGORY_COLUMNS, "target")
    ]
    return StructType.fromDDL(
        ", ".join(
            [f"{CASE_KEY} long", f"{CASE_DATE} string", *double_fields, *int_fields]
        )
    )
