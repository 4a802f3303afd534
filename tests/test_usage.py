"""Tests for the usage examples in the README."""

import re
from pathlib import Path

import pytest

from tablewright.__main__ import main
from tablewright.plans.workspace import STATE_SETTING

README_EXAMPLES = re.findall(
    r"```python\n(.*?)```",
    (Path(__file__).parents[1] / "README.md").read_text(),
    re.DOTALL,
)


@pytest.mark.parametrize("number", range(len(README_EXAMPLES)))
def test_readme_example_runs(spark, small_dir, tmp_path, number):
    exec(
        README_EXAMPLES[number],
        {"spark": spark, "data": small_dir, "work": str(tmp_path)},
    )


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    main(["preview_rows", small_dir, "--output", f"{tmp_path}/result"])
    spark.conf.set("spark.sql.session.timeZone", original_timezone)
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


def test_restarted_stream_resumes_without_emitting_duplicates(
    spark, small_dir, tmp_path
):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    for run in ("first", "second"):
        path_args = [
            "--state-folder",
            f"{tmp_path}/state",
            "--output",
            f"{tmp_path}/{run}",
        ]
        main(["training_trigger_stream", small_dir, *path_args])
    spark.conf.set("spark.sql.session.timeZone", original_timezone)
    spark.conf.unset(STATE_SETTING)
    assert len(list(tmp_path.glob("state/*/table/*"))) == 1
    assert (
        spark.read.parquet(f"{tmp_path}/first").count()
        == spark.read.parquet(f"{tmp_path}/second").count()
        > 0
    )
