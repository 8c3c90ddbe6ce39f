"""Reports and loads over the staged NDJSON lake (``lake_objects``: one row per line of an object).

Order lines are parsed by field name: ``id`` and ``user_id`` as bigint, ``amount`` as a JSON
number rounded half away from zero to cents (null when quoted or beyond ``decimal(10,2)``),
``status`` as text and the two timestamps as local ISO text, unshifted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import config
from tidewater.functions import json_lines as J
from tidewater.sources import staged as S

DEFAULT_LABEL = "2025-02-03 00:00:00"
ORDERS = "shop_orders"
USERS = "shop_users"


def lake_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config.read_table(spark, tables_dir, "lake_objects")


def order_fields_sql(j: str) -> str:
    """DuckDB expressions parsing an order line held in column ``j`` (a JSON object)."""
    return f"""
      TRY_CAST({j} ->> '$.id' AS BIGINT) AS id,
      CASE WHEN json_type({j}, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND abs(round(TRY_CAST({j} ->> '$.amount' AS DECIMAL(38, 10)), 2)) <= 99999999.99
           THEN CAST(round(TRY_CAST({j} ->> '$.amount' AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) END AS amount,
      {j} ->> '$.status' AS status,
      TRY_CAST({j} ->> '$.user_id' AS BIGINT) AS user_id,
      TRY_CAST({j} ->> '$.created_at' AS TIMESTAMP) AS created_at,
      TRY_CAST({j} ->> '$.updated_at' AS TIMESTAMP) AS updated_at"""


def valid_lines_sql(table: str, label: str | None = None, objects: str = "lake_objects", root: str = S.LAKE) -> str:
    """DuckDB rows of a table's shards (of one folder when ``label`` is given) with ``o``, their line if it is a JSON object."""
    folder = "[^/]+" if label is None else label
    return f"""
      SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM (
        SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM {objects}
        WHERE regexp_matches(object_path, '^{root}/{table}/{folder}/{table}__[^/]*\\.json$') AND line IS NOT NULL)"""


STAGED_SNAPSHOT_LOAD_SQL = f"""
SELECT {order_fields_sql('o')} FROM ({valid_lines_sql(ORDERS, DEFAULT_LABEL)})
"""


def staged_snapshot_load(spark: SparkSession, tables_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """Load one staged order folder with the declared schema, every matching shard included.

    Fails when the folder has no shard or when any selected line is not a JSON object, naming
    the first such object and line.
    """
    selected = S.shards(lake_objects(spark, tables_dir), ORDERS, label)
    lines = S.with_parsed(selected.filter(F.col("line").isNotNull()))
    probe = selected.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(
            F.when(
                F.col("line").isNotNull() & ~J.is_object(J.parse(F.col("line"))),
                F.struct("object_path", "line_no"),
            )
        ).alias("first_bad"),
    ).collect()[0]
    if probe["rows"] == 0:
        raise FileNotFoundError(f"no staged shard of {ORDERS} in folder {label!r}")
    if probe["first_bad"] is not None:
        bad = probe["first_bad"]
        raise ValueError(f"malformed line {bad['line_no']} in {bad['object_path']}")
    return lines.select(*J.order_columns(F.col("value")))


SNAPSHOT_HISTORY_SCAN_SQL = f"""
SELECT TRY_CAST(split_part(object_path, '/', 3) AS TIMESTAMP) AS interval_start, object_path, line_no,
       {order_fields_sql('o')}
FROM ({valid_lines_sql(ORDERS)}) WHERE o IS NOT NULL
"""


def order_history(objects: DataFrame) -> DataFrame:
    """Every order line that is a JSON object, from every folder and shard, tagged with its interval."""
    return parsed_history(S.with_parsed(S.shards(objects, ORDERS).filter(F.col("line").isNotNull())))


def parsed_history(lines: DataFrame) -> DataFrame:
    """Typed order rows of parsed lines; lines that are not JSON objects are left out."""
    return lines.filter("is_object").select(
        S.interval_start(F.col("object_path")).alias("interval_start"),
        "object_path",
        "line_no",
        *J.order_columns(F.col("value")),
    )


def snapshot_history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staged order snapshots at once, each row tagged with the interval it belongs to."""
    return order_history(lake_objects(spark, tables_dir))


SNAPSHOT_HISTORY_COUNTS_SQL = """
WITH o AS (
  SELECT object_path, regexp_extract(object_path, '^(.*)/[^/]*$', 1) AS folder,
         count(line) AS lines, max(written_at) AS written_at
  FROM lake_objects WHERE object_path LIKE '%.json' AND regexp_matches(object_path, '^lake/[^/]+/[^/]+/[^/]+$')
  GROUP BY ALL)
SELECT split_part(folder, '/', 2) AS table_name, TRY_CAST(split_part(folder, '/', 3) AS TIMESTAMP) AS interval_start,
       count(*) AS shards, sum(lines) AS lines, count(*) FILTER (WHERE lines = 0) AS empty_shards,
       max(written_at) AS last_written_at
FROM o GROUP BY folder
"""


def _json_objects(objects: DataFrame) -> DataFrame:
    """One row per ``.json`` object under ``lake/<table>/<label>/``: its line count and write time."""
    path = F.col("object_path")
    shards = objects.filter(S.is_json_object_path(path) & F.regexp_like(path, F.lit(S.PATH_PATTERN)))
    return shards.groupBy("object_path").agg(
        F.count("line").alias("lines"), F.max("written_at").alias("written_at")
    ).withColumn("folder", S.folder(F.col("object_path")))


def snapshot_history_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards, lines, empty shards and last write time of every table and interval folder."""
    per_object = _json_objects(lake_objects(spark, tables_dir))
    return per_object.groupBy("folder").agg(
        F.count(F.lit(1)).alias("shards"),
        F.sum("lines").alias("lines"),
        F.count(F.when(F.col("lines") == 0, 1)).alias("empty_shards"),
        F.max("written_at").alias("last_written_at"),
    ).select(
        S.table_name(F.concat("folder", F.lit("/x"))).alias("table_name"),
        S.interval_start(F.concat("folder", F.lit("/x"))).alias("interval_start"),
        "shards",
        "lines",
        "empty_shards",
        "last_written_at",
    )


STALE_SHARD_REPORT_SQL = """
WITH o AS (
  SELECT object_path, regexp_extract(object_path, '^(.*)/[^/]*$', 1) AS folder,
         count(line) AS lines, max(written_at) AS written_at
  FROM lake_objects WHERE object_path LIKE '%.json' GROUP BY ALL),
f AS (SELECT *, max(written_at) OVER (PARTITION BY folder) AS latest_written_at FROM o)
SELECT object_path, TRY_CAST(split_part(folder, '/', 3) AS TIMESTAMP) AS interval_start, written_at,
       latest_written_at, lines
FROM f WHERE written_at < latest_written_at
"""


def stale_shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards written before the newest shard of their folder: leftovers of an earlier run."""
    objects = lake_objects(spark, tables_dir)
    per_object = (
        objects.filter(S.is_json_object_path(F.col("object_path")))
        .groupBy("object_path")
        .agg(F.count("line").alias("lines"), F.max("written_at").alias("written_at"))
        .withColumn("folder", S.folder(F.col("object_path")))
    )
    latest = per_object.groupBy("folder").agg(F.max("written_at").alias("latest_written_at"))
    return (
        per_object.join(latest, "folder")
        .filter(F.col("written_at") < F.col("latest_written_at"))
        .select(
            "object_path",
            S.interval_start(F.col("object_path")).alias("interval_start"),
            "written_at",
            "latest_written_at",
            "lines",
        )
    )


MALFORMED_LINE_QUARANTINE_SQL = """
SELECT object_path, line_no, line FROM lake_objects
WHERE object_path LIKE '%.json' AND line IS NOT NULL
  AND (NOT json_valid(line) OR json_type(CASE WHEN json_valid(line) THEN line END) <> 'OBJECT')
"""


def malformed_lines(objects: DataFrame) -> DataFrame:
    """Non-null lines of ``.json`` objects that are not a single JSON object, byte for byte."""
    lines = objects.filter(S.is_json_object_path(F.col("object_path")) & F.col("line").isNotNull())
    return lines.filter(~J.is_object(J.parse(F.col("line")))).select("object_path", "line_no", "line")


def malformed_line_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every staged line that is not a JSON object to a quarantine table; returns that table."""
    out = output_dir or config.fresh_dir(spark, "quarantine")
    malformed_lines(lake_objects(spark, tables_dir)).write.parquet(f"{out}/malformed_lines")
    return spark.read.parquet(f"{out}/malformed_lines")


COERCE_AMOUNT_SQL = f"""
SELECT object_path, line_no, amount,
  CASE WHEN json_type(o, '$.amount') IS NULL OR json_type(o, '$.amount') = 'NULL' THEN 'missing'
       WHEN json_type(o, '$.amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'not_number'
       WHEN amount IS NULL THEN 'overflow'
       WHEN amount <= 0 THEN 'not_positive' ELSE 'ok' END AS verdict
FROM (SELECT *, {order_fields_sql('o')} FROM ({valid_lines_sql(ORDERS)}) WHERE o IS NOT NULL)
"""


def coerce_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order amounts in cents with a verdict: missing, not_number, overflow, not_positive or ok."""
    lines = S.shards(lake_objects(spark, tables_dir), ORDERS).filter(F.col("line").isNotNull())
    parsed = S.with_parsed(lines).filter("is_object")
    v = F.col("value")
    return parsed.select("object_path", "line_no", J.amount(v).alias("amount"), J.amount_verdict(v).alias("verdict"))


INFERRED_SNAPSHOT_SCHEMA_SQL = f"""
WITH l AS (SELECT o FROM ({valid_lines_sql(ORDERS, DEFAULT_LABEL)}) WHERE o IS NOT NULL),
n AS (SELECT count(*) AS total FROM l),
kv AS (SELECT unnest(json_keys(o)) AS field, o FROM l),
t AS (SELECT field, json_type(o, '$."' || field || '"') AS kind,
             json_extract_string(o, '$."' || field || '"') AS text FROM kv),
g AS (SELECT field, count(*) FILTER (WHERE kind <> 'NULL') AS vals,
        count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS BIGINT) IS NOT NULL) AS ints,
        count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS nums,
        count(*) FILTER (WHERE kind = 'BOOLEAN') AS bools,
        count(*) FILTER (WHERE kind = 'VARCHAR'
                         AND regexp_matches(text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?$')) AS stamps
      FROM t GROUP BY field)
SELECT field,
  CASE WHEN vals = 0 THEN 'string' WHEN ints = vals THEN 'bigint' WHEN nums = vals THEN 'double'
       WHEN bools = vals THEN 'boolean' WHEN stamps = vals THEN 'timestamp' ELSE 'string' END AS inferred_type,
  vals < (SELECT total FROM n) AS nullable
FROM g
"""

ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def infer_field_types(lines: DataFrame) -> DataFrame:
    """``(field, inferred_type, nullable)`` over JSON-object lines, following the JSON value kinds."""
    objects = S.with_parsed(lines.filter(F.col("line").isNotNull())).filter("is_object")
    total = objects.count()
    # Numbers are judged by their text too: parsed, 12.0 is the same as 12.
    texts = F.from_json("line", "map<string,string>").alias("texts")
    entries = objects.select(texts, F.explode(F.try_variant_get("value", "$", "map<string,variant>")).alias("field", "v"))
    kind = F.schema_of_variant(F.col("v"))
    text = F.when(kind == "STRING", F.try_variant_get("v", "$", "string"))
    whole = ~F.coalesce(F.col("texts")[F.col("field")].rlike("[.eE]"), F.lit(False))
    # Integers that do not fit 64 bits are parsed as decimals.
    is_int = (kind == "BIGINT") & whole
    is_num = (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    stats = entries.groupBy("field").agg(
        F.count(F.when(kind != "VOID", 1)).alias("vals"),
        F.count(F.when(is_int, 1)).alias("ints"),
        F.count(F.when(is_num, 1)).alias("nums"),
        F.count(F.when(kind == "BOOLEAN", 1)).alias("bools"),
        F.count(F.when(F.regexp_like(text, F.lit(ISO_TIMESTAMP)), 1)).alias("stamps"),
    )
    vals = F.col("vals")
    inferred = (
        F.when(vals == 0, "string")
        .when(F.col("ints") == vals, "bigint")
        .when(F.col("nums") == vals, "double")
        .when(F.col("bools") == vals, "boolean")
        .when(F.col("stamps") == vals, "timestamp")
        .otherwise("string")
    )
    # A field is nullable when fewer lines hold a value for it than there are lines.
    return stats.select("field", inferred.alias("inferred_type"), (vals < F.lit(total)).alias("nullable"))


def inferred_snapshot_schema(
    spark: SparkSession, tables_dir: str, table: str = ORDERS, label: str = DEFAULT_LABEL
) -> DataFrame:
    """Column types a schema-less load of one staged folder would derive from its JSON lines."""
    return infer_field_types(S.shards(lake_objects(spark, tables_dir), table, label))
