"""Jobs that ingest data from the object store into directories and tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.cases import CASES_TABLE, read_case_files
from tablewright.jobs.layout import (
    BUCKET,
    CASE_DATE,
    CASE_KEY,
    CASE_NUMERIC_COLUMNS,
    CHANNEL_PREFIXES,
    FILES_PREFIX,
    SETTINGS_KEY,
    TRAINING_PREFIX,
    case_schema,
)
from tablewright.plans.joins import union_all
from tablewright.plans.workspace import (
    checkpoint,
    map_concurrently,
    new_folder,
    state_folder,
)
from tablewright.sources import csv_lines, objects
from tablewright.sources.sparse import parse_sparse_lines
from tablewright.sources.store import StoredTable, store
from tablewright.sources.tables import (
    has_line_breaks,
    read_csv,
    read_table,
    stream_table,
    write_csv,
)
from tablewright.sources.untyped import TypedTable
from tablewright.streaming.new_files import load_new_files
from tablewright.streaming.upserts import mirror_objects

_ALL_VERSIONS_SQL = f"SELECT * FROM bucket_objects WHERE bucket_name = '{BUCKET}'"
_NEWEST_ONLY_SQL = """
QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY last_modified DESC, version_id DESC) = 1
"""
_NEWEST_VERSIONS_SQL = _ALL_VERSIONS_SQL + _NEWEST_ONLY_SQL


def _read_object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_objects")


def list_prefix_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each object under the files prefix with the size and modification time of its latest version."""
    return objects.list_objects(
        _read_object_versions(spark, data_dir), BUCKET, FILES_PREFIX
    )


LIST_PREFIX_OBJECTS_SQL = f"""
SELECT object_key, version_id, last_modified, octet_length(content) AS size_bytes,
       count(*) OVER (PARTITION BY object_key) AS versions
FROM ({_ALL_VERSIONS_SQL}) WHERE starts_with(object_key, '{FILES_PREFIX}') {_NEWEST_ONLY_SQL}
"""


def copy_prefix_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the objects under the files prefix to a directory and return each written file's size and checksum."""
    return objects.copy_prefix(
        _read_object_versions(spark, data_dir),
        BUCKET,
        FILES_PREFIX,
        new_folder(spark, "copies"),
    )


COPY_PREFIX_TO_FOLDER_SQL = rf"""
SELECT object_key,
       CASE WHEN ends_with(object_key, '/') THEN 'folder'
            WHEN regexp_matches(object_key, '(^|/)\.?\.?(/|$)') THEN 'unsafe' ELSE 'copied' END AS status,
       if(status = 'copied', octet_length(content), NULL) AS size_bytes,
       if(status = 'copied', sha256(content), NULL) AS sha256
FROM ({_NEWEST_VERSIONS_SQL}) WHERE starts_with(object_key, '{FILES_PREFIX}')
"""


def import_single_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the settings object under a different file name."""
    destination = f"{new_folder(spark, 'import')}/imported-settings.txt"
    return objects.import_object(
        _read_object_versions(spark, data_dir), BUCKET, SETTINGS_KEY, destination
    )


IMPORT_SINGLE_OBJECT_SQL = f"""
SELECT object_key, version_id, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM ({_NEWEST_VERSIONS_SQL}) WHERE object_key = '{SETTINGS_KEY}'
"""


def sync_objects_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the entire object store from a stream of versions and return metadata for the mirrored objects."""
    mirror_df = mirror_objects(
        stream_table(spark, data_dir, "bucket_objects"),
        state_folder(spark, "mirror", data_dir),
    )
    checksum = F.sha2("content", 256).alias("sha256")
    return mirror_df.select(
        *objects.OBJECT_ID_COLUMNS,
        "version_id",
        "last_modified",
        objects.size_bytes(),
        checksum,
    )


SYNC_OBJECTS_STREAM_SQL = f"""
SELECT bucket_name, object_key, version_id, last_modified, octet_length(content) AS size_bytes,
       sha256(content) AS sha256
FROM bucket_objects {_NEWEST_ONLY_SQL}
"""


def _case_value_columns() -> list[Column]:
    features = F.when(F.col(CASE_KEY).isNotNull(), F.array(*CASE_NUMERIC_COLUMNS))
    return [F.col(CASE_DATE), features.alias("features"), F.col("target")]


_LINES_SQL = r"""
SELECT * EXCLUDE (content, text), generate_subscripts(text, 1) AS line_number,
       regexp_replace(unnest(text), '\r$', '') AS line
FROM (SELECT *, string_split(decode(content), chr(10)) AS text FROM ({versions}) WHERE {chosen})
"""
_CASE_LINES_SQL = r"""
WITH split AS (
    SELECT *, [nullif(trim(field[2:], '"'), '') FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)')] AS f
    FROM ({lines}) WHERE line_number > 1 AND line <> ''
), case_lines AS (
    SELECT *, coalesce(len(f) = 39 AND regexp_full_match(f[1], '[+-]?\d+')
               AND list_bool_and([x IS NULL OR try_cast(x AS DOUBLE) IS NOT NULL FOR x IN f[3:8]])
               AND list_bool_and([x IS NULL OR try_cast(x AS INT)::VARCHAR IS NOT DISTINCT FROM x FOR x IN f[9:]]),
               false) AS good,
           if(good, try_cast(f[1] AS BIGINT), NULL) AS master_case_number, if(good, f[2], NULL) AS sr_open_date,
           if(good, try_cast(f[3:38] AS DOUBLE[]), NULL) AS features, if(good, try_cast(f[39] AS INT), NULL) AS target
    FROM split
)
"""
_IS_CASE_FILE_SQL = (
    f"starts_with(object_key, '{TRAINING_PREFIX}') AND ends_with(object_key, '.csv')"
)
_NEWEST_CASE_LINES_SQL = _CASE_LINES_SQL.format(
    lines=_LINES_SQL.format(versions=_NEWEST_VERSIONS_SQL, chosen=_IS_CASE_FILE_SQL)
)


def ingest_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest case files into a typed table, quarantine invalid lines, and return each line with its status."""
    output_dir = new_folder(spark, "case-lines")
    table = StoredTable(spark, f"{output_dir}/table")
    quarantine = StoredTable(spark, f"{output_dir}/quarantine")
    latest_df = objects.newest_versions(read_case_files(spark, data_dir))
    lines_df = csv_lines.ingest_csv_objects(latest_df, case_schema(), table, quarantine)
    status = F.when(F.col("reason").isNull(), "good").otherwise("bad").alias("status")
    return lines_df.select("*", "record.*").select(
        "object_key", "line_number", status, CASE_KEY, *_case_value_columns()
    )


INGEST_CASE_FILES_SQL = f"""{_NEWEST_CASE_LINES_SQL}
SELECT object_key, line_number, if(good, 'good', 'bad') AS status, master_case_number, sr_open_date, features, target
FROM case_lines
"""


def upsert_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest case files into a copy of the case table, replacing existing cases and inserting new ones."""
    output_dir = new_folder(spark, "cases")
    cases_table = StoredTable(spark, f"{output_dir}/table").replace(
        read_table(spark, data_dir, "service_cases")
    )
    latest_df = objects.newest_versions(read_case_files(spark, data_dir))
    merged_df = csv_lines.upsert_csv_objects(
        latest_df, cases_table, StoredTable(spark, f"{output_dir}/quarantine")
    )
    return merged_df.select(CASE_KEY, "action", "source_key", *_case_value_columns())


UPSERT_CASE_FILES_SQL = f"""{_NEWEST_CASE_LINES_SQL}, winners AS (
    SELECT * FROM case_lines WHERE good QUALIFY row_number() OVER (
        PARTITION BY master_case_number ORDER BY last_modified DESC, version_id DESC, line_number DESC) = 1
)
SELECT master_case_number,
       if(master_case_number IN (SELECT master_case_number FROM service_cases), 'replaced', 'added') AS action,
       object_key AS source_key, sr_open_date, features, target
FROM winners
UNION ALL
SELECT master_case_number, 'kept', NULL, sr_open_date, [{", ".join(CASE_NUMERIC_COLUMNS)}], target
FROM service_cases ANTI JOIN winners USING (master_case_number)
"""


def new_case_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download all case file versions to a watched directory, ingest them, and return line counts per version."""
    state_dir = state_folder(spark, "case-arrivals", data_dir)
    downloads_df = objects.download_versions(
        read_case_files(spark, data_dir), f"{state_dir}/inbox", ".csv"
    )
    valid_df, invalid_df = load_new_files(
        spark, f"{state_dir}/inbox", case_schema(), state_dir, origins=downloads_df
    )
    keys = ["version_id", "object_key"]
    line_dfs = [
        valid_df.selectExpr(*keys, "true AS good", "target"),
        invalid_df.selectExpr(*keys, "false AS good"),
    ]
    count_conditions = {
        "good_lines": F.col("good"),
        "bad_lines": ~F.col("good"),
        "positives": F.col("target") == 1,
    }
    by_version = union_all([downloads_df.select(keys), *line_dfs]).groupBy(keys)
    return by_version.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )


NEW_CASE_FILES_STREAM_SQL = f"""
{_CASE_LINES_SQL.format(lines=_LINES_SQL.format(versions=_ALL_VERSIONS_SQL, chosen=_IS_CASE_FILE_SQL))}
SELECT version_id, object_key, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
       count(*) FILTER (target = 1) AS positives
FROM ({_ALL_VERSIONS_SQL} AND {_IS_CASE_FILE_SQL}) LEFT JOIN case_lines USING (version_id, object_key)
GROUP BY ALL
"""


def load_sparse_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train and validation channels into separate tables and return each line with its status."""
    key = F.col("object_key")
    versions_df = objects.filter_by_prefix(
        _read_object_versions(spark, data_dir), BUCKET, *CHANNEL_PREFIXES.values()
    )
    shards_df = objects.newest_versions(versions_df)
    channel = F.coalesce(
        *[
            F.when(key.startswith(prefix), name)
            for name, prefix in CHANNEL_PREFIXES.items()
        ]
    )
    is_valid = F.col("label").isNotNull()
    lines_df = checkpoint(
        parse_sparse_lines(
            objects.explode_object_lines(shards_df), len(CASE_NUMERIC_COLUMNS)
        ).select(
            key,
            "line_number",
            channel.alias("channel"),
            F.when(is_valid, "good").otherwise("bad").alias("status"),
            "label",
            "features",
            F.when(~is_valid, F.col("line")).alias("line"),
        )
    )
    outputs = {
        name: lines_df.filter(is_valid & (F.col("channel") == name)).drop(
            "status", "line"
        )
        for name in CHANNEL_PREFIXES
    }
    outputs["quarantine"] = lines_df.filter(~is_valid).select(
        key, "line_number", "channel", "line"
    )
    output_dir = new_folder(spark, "channels")
    map_concurrently(
        spark, lambda name: store(outputs[name], f"{output_dir}/{name}"), outputs
    )
    return lines_df.drop("line")


_IS_SHARD_SQL = " OR ".join(
    f"starts_with(object_key, '{prefix}')" for prefix in CHANNEL_PREFIXES.values()
)
LOAD_SPARSE_CHANNELS_SQL = rf"""
WITH split AS (
    SELECT *, regexp_extract_all(line, '[^ ]+') AS tokens
    FROM ({_LINES_SQL.format(versions=_NEWEST_VERSIONS_SQL, chosen=_IS_SHARD_SQL)}) WHERE trim(line, ' ') <> ''
), pairs AS (
    SELECT *, [try_cast(regexp_extract(t, '^(\d+):', 1) AS INT) FOR t IN tokens[2:]] AS slots,
           [try_cast(regexp_extract(t, '^\d+:([-+.\deE]+)$', 1) AS DOUBLE) FOR t IN tokens[2:]] AS numbers
    FROM split
), judged AS (
    SELECT *, tokens[1] IN ('0', '1') AND slots IS NOT DISTINCT FROM [i FOR i IN range(36) IF list_contains(slots, i)]
              AND len([x FOR x IN numbers IF isfinite(x)]) = len(slots) AS good
    FROM pairs
)
SELECT object_key, line_number, split_part(object_key, '/', 3) AS channel, if(good, 'good', 'bad') AS status,
       if(good, try_cast(tokens[1] AS INT), NULL) AS label,
       if(good, [coalesce(numbers[list_position(slots, i)], 0) FOR i IN range(36)], NULL) AS features
FROM judged
"""


def import_untyped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV exports of two tables without a schema, write them with inferred types, and report on each column."""
    output_dir = new_folder(spark, "typed-tables")

    def import_table(table_name: str) -> DataFrame:
        source_df = read_table(spark, data_dir, table_name)
        export_path = f"{output_dir}/exports/{table_name}"
        write_csv(
            source_df, export_path, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
        )
        typed_table = TypedTable.of(
            read_csv(
                spark, export_path, line_breaks_in_values=has_line_breaks(source_df)
            )
        )
        store(typed_table.rows, f"{output_dir}/{table_name}")
        return typed_table.report().select(F.lit(table_name).alias("table_name"), "*")

    return union_all(
        map_concurrently(spark, import_table, [CASES_TABLE, "company_changes"])
    )
