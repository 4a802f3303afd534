"""Parse sparse examples in LIBSVM format, one per line: ``label index:value index:value ...``.

Spark's built-in LIBSVM reader expects 1-based indexes and fails the job on the first malformed line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    all_finite,
    double_array,
    with_pushdown_barrier,
)
from tablewright.sources import files
from tablewright.sources.objects import strip_carriage_return

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def parse_sparse_lines(
    lines: DataFrame, num_features: int, any_label: bool = False
) -> DataFrame:
    """Parse each ``line`` into ``label`` and dense ``features`` columns, dropping blank lines.

    Both are null unless the label is 0 or 1, the values are finite and the indexes are strictly increasing
    within ``[0, num_features)``. Omitted features default to 0. With ``any_label``, the label may be any number.
    """
    line = F.col("line")
    label_pattern, label_type = (
        (_NUMBER_PATTERN, "double") if any_label else ("[01]", "int")
    )
    is_well_formed = line.rlike(
        rf"\A *+{label_pattern}(?: ++\d++:{_NUMBER_PATTERN}){{0,{num_features}}}+ *+\z"
    )
    pairs = F.struct(
        F.regexp_extract_all(line, F.lit(r" (\d++):"), 1)
        .cast("array<double>")
        .alias("indexes"),
        F.regexp_extract_all(line, F.lit(":([^ ]++)"), 1)
        .cast("array<double>")
        .alias("values"),
    )
    parsed_df = lines.filter(F.trim(line) != "").select(
        "*", with_pushdown_barrier(F.when(is_well_formed, pairs)).alias("_pairs")
    )

    indexes = F.col("_pairs.indexes")
    values = F.col("_pairs.values")
    is_increasing = indexes == F.sort_array(F.array_distinct(indexes))
    is_valid = (F.array_size(indexes) == 0) | (
        is_increasing & (F.array_max(indexes) < num_features) & all_finite(values)
    )
    features = F.transform(
        double_array(range(num_features)),
        lambda index: F.coalesce(
            F.get(values, F.array_position(indexes, index).cast("int") - 1), F.lit(0.0)
        ),
    )
    label = F.substring_index(F.ltrim(line), " ", 1).cast(label_type)
    return parsed_df.withColumns(
        {"label": F.when(is_valid, label), "features": F.when(is_valid, features)}
    ).drop("_pairs")


def read_sparse_folder(
    spark: SparkSession, folder: str, num_features: int, any_label: bool = False
) -> DataFrame:
    """Recursively parse the text files under ``folder`` into ``file_name``, ``line``, ``label`` and ``features``."""
    text_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(
        files.escape_glob(folder)
    )
    lines = text_df.select(
        "_metadata.file_name", strip_carriage_return(F.col("value")).alias("line")
    )
    return parse_sparse_lines(lines, num_features, any_label)
