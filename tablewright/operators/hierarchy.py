"""Compute the load order for a self-referencing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.audits import find_missing_parents
from tablewright.plans.joins import (
    flag_members,
    lookup_join,
    measure_size_bytes,
    union_all,
)
from tablewright.plans.workspace import checkpoint


def assign_load_levels(df: DataFrame, key: str, parent_column: str) -> DataFrame:
    """Return each row's depth in the hierarchy (``wave``) and the key of its root (``top_id``).

    A row whose parent is null or missing is a root at depth 0. Rows in or below a cycle are marked ``blocked``.

    Uses pointer jumping: each iteration points every unresolved row at its ancestor's ancestor, so a chain of
    length n takes log2(n) iterations. Once an iteration resolves no rows, only blocked rows remain.
    """
    missing_parents_df = checkpoint(
        find_missing_parents(df, parent_column, df.select(key)).select("missing_id")
    )
    is_root = F.col(parent_column).isNull() | F.col("_unknown")
    pointers_df = checkpoint(
        flag_members(
            df.select(key, parent_column),
            [parent_column],
            missing_parents_df,
            "_unknown",
        ).select(
            F.col(key).alias("node"),
            F.when(is_root, F.col(key))
            .otherwise(F.col(parent_column))
            .alias("ancestor"),
            (~is_root).cast("long").alias("steps"),
            is_root.alias("settled"),
        )
    )
    size_bytes = measure_size_bytes(pointers_df)
    resolved_dfs = []
    while all(pointers_df.select(F.bool_or("settled"), ~F.bool_and("settled")).first()):
        lookup_df = union_all([*resolved_dfs, pointers_df]).toDF(
            "ancestor", "next_ancestor", "next_steps", "next_settled"
        )
        resolved_dfs.append(pointers_df.filter("settled"))
        joined_df = lookup_join(
            pointers_df.filter("NOT settled"),
            lookup_df,
            ["ancestor"],
            "inner",
            size_bytes,
        )
        updated_df = joined_df.select(
            "node",
            "next_ancestor",
            F.col("steps") + F.col("next_steps"),
            "next_settled",
        )
        pointers_df = checkpoint(updated_df.toDF(*pointers_df.columns))
    return union_all([*resolved_dfs, pointers_df]).select(
        F.col("node").alias(key),
        F.when(F.col("settled"), F.col("steps").cast("int")).alias("wave"),
        F.when(F.col("settled"), F.col("ancestor")).alias("top_id"),
        (~F.col("settled")).alias("blocked"),
    )
