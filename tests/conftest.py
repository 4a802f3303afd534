import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablewright.ml import catalogue
from tablewright.plans import joins
from tablewright.session import build_session
from tablewright.sources.tables import literal_table

# Non-nullable columns per table. No nulls are injected into tables that are not listed here.
NON_NULL_COLUMNS = {
    "facts": ["fact_id"],
    "employee": ["emp_id"],
    "branch": ["branch_id"],
    "branch_client": ["client_id"],
    "works_with": [],
    "branch_supplier": [],
    "company_changes": ["change_id", "changed_at", "received_at", "table_name", "op"],
    "student_inserts": ["insert_seq"],
    "service_cases": ["master_case_number"],
    "model_scores": ["run_id", "row_id", "split_name"],
    "object_events": ["delivery_id", "received_at", "account_id"],
    "bucket_objects": [
        "version_id",
        "bucket_name",
        "object_key",
        "last_modified",
        "content",
    ],
    "documents": ["doc_id"],
    "embeddings": ["vec_id"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey"],
}
TABLES_WITH_DUPLICATES = {
    "works_with",
    "branch_supplier",
    "company_changes",
    "model_scores",
    "lineitem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test in one with a UTC offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: literal_table(spark, rows, schema)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    """Run a test twice: with the default join settings, and with lookup table broadcasting disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "HOT_KEY_SHARE", 0.3)


@pytest.fixture(params=["shortened", pytest.param("in full", marks=pytest.mark.slow)])
def in_full(request, monkeypatch) -> bool:
    """Run a test twice: with fewer boosting rounds and a reduced forest search space, and at full size (slow)."""
    if request.param == "shortened":
        for name, rounds in {"XGB": 6, "GBC": 12, "CAT": 12, "ABC": 12}.items():
            monkeypatch.setitem(
                catalogue.MODELS, name, partial(catalogue.MODELS[name], rounds=rounds)
            )
        monkeypatch.setitem(catalogue.FOREST_SEARCH_SPACE, "trees", [1, 5, 15])
        monkeypatch.setitem(catalogue.FOREST_SEARCH_SPACE, "min_leaf", [2])
    return request.param == "in full"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(medium_dir, tmp_path_factory) -> str:
    """Write the medium tables with injected nulls and duplicates, shuffled and split into three part files each."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for source in sorted(Path(medium_dir).glob("*.parquet")):
        table = pq.read_table(source)
        # Rows with the same change_id are exact duplicates and must stay identical after null injection.
        row_keys = (
            table["change_id"]
            if "change_id" in table.column_names
            else np.arange(len(table))
        )
        _, key_indices = np.unique(row_keys, return_inverse=True)
        for index, name in enumerate(table.column_names):
            if name not in NON_NULL_COLUMNS.get(source.stem, table.column_names):
                keep_mask = pa.array(
                    rng.random(len(table))[key_indices] > 0.2 / table.num_columns
                )
                table = table.set_column(
                    index,
                    name,
                    pc.if_else(
                        keep_mask, table[name], pa.scalar(None, table[name].type)
                    ),
                )
        row_indices = np.arange(len(table))
        row_indices = (
            np.concatenate([row_indices, row_indices[::9]])
            if source.stem in TABLES_WITH_DUPLICATES
            else row_indices
        )
        (output_dir / source.name).mkdir()
        for part_number, part_indices in enumerate(
            np.array_split(rng.permutation(row_indices), 3)
        ):
            pq.write_table(
                table.take(part_indices),
                output_dir / source.name / f"part-{part_number}.parquet",
            )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Write an empty copy of every table, preserving its schema."""
    output_dir = tmp_path_factory.mktemp("empty")
    for source in Path(small_dir).glob("*.parquet"):
        pq.write_table(pq.read_table(source).slice(0, 0), output_dir / source.name)
    return str(output_dir)
