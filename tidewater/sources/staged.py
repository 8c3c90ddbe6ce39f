"""Staged lake objects as a table of lines.

A lake object is ``lake/<table>/<label>/<file>``; the label is the local start of a daily
interval written ``YYYY-MM-DD HH:MM:SS``. Data shards are ``<table>__<n>.json``; other objects,
such as manifests, are not data. Each row of the table is one line of one object.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json_lines as J
from tidewater.functions.timezones import label_to_timestamp

LAKE = "lake"
PATH_PATTERN = r"^lake/([^/]+)/([^/]+)/([^/]+)$"


def table_name(path: Column) -> Column:
    return F.regexp_extract(path, PATH_PATTERN, 1)


def label(path: Column) -> Column:
    return F.regexp_extract(path, PATH_PATTERN, 2)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, PATH_PATTERN, 3)


def folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def interval_start(path: Column) -> Column:
    """The folder label read as a local timestamp."""
    return label_to_timestamp(label(path))


def is_json_object_path(path: Column) -> Column:
    return path.endswith(".json")


def is_shard_of(path: Column, table: str, root: str = LAKE) -> Column:
    """True for ``<root>/<table>/<any label>/<table>__<n>.json``."""
    return F.regexp_like(path, F.lit(rf"^{root}/{re.escape(table)}/[^/]+/{re.escape(table)}__[^/]*\.json$"))


def shards(objects: DataFrame, table: str, interval_label: str | None = None, root: str = LAKE) -> DataFrame:
    """Rows of the table's data shards, of one folder when ``interval_label`` is given.

    The folder prefix is a plain ``startswith`` so that it reaches the Parquet scan.
    """
    prefix = f"{root}/{table}/" if interval_label is None else f"{root}/{table}/{interval_label}/"
    return objects.filter(F.col("object_path").startswith(prefix) & is_shard_of(F.col("object_path"), table, root))


def with_parsed(lines: DataFrame) -> DataFrame:
    """Add ``value`` (the parsed line) and ``is_object`` to rows that have a ``line``."""
    value = J.parse(F.col("line"))
    return lines.withColumn("value", value).withColumn("is_object", J.is_object(F.col("value")))


def parsed_orders(lines: DataFrame, keep: tuple[str, ...] = ("object_path", "line_no")) -> DataFrame:
    """Order lines that are JSON objects, with typed columns, plus the ``keep`` columns."""
    parsed = with_parsed(lines.filter(F.col("line").isNotNull())).filter("is_object")
    return parsed.select(*keep, *J.order_columns(F.col("value")))


def parsed_users(lines: DataFrame, keep: tuple[str, ...] = ("object_path", "line_no")) -> DataFrame:
    parsed = with_parsed(lines.filter(F.col("line").isNotNull())).filter("is_object")
    return parsed.select(*keep, *J.user_columns(F.col("value")))
