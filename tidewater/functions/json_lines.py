"""Typed reading of NDJSON lines with Spark's variant functions.

``try_parse_json`` gives null for text that is not JSON; ``schema_of_variant`` tells objects from
bare values and arrays and numbers from quoted text. Fields are read by name, so key order and
extra keys do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
# An object without inner brackets ends at the text's only closing brace, so nothing can follow it.
FLAT_OBJECT = r"^\s*\{[^{}\[\]]*\}\s*$"
NUMBER_TYPES = ("BIGINT", "DOUBLE", "DECIMAL", "INT", "FLOAT", "SMALLINT", "TINYINT")


def parse(line: Column) -> Column:
    """Variant value of a line; null when the text is not exactly one JSON value.

    The parser stops after the first complete value, so text after it would go unnoticed. The line is
    therefore read inside an object and inside an array, each with a member after it: text that closes
    one of them early breaks the other. Flat objects, the usual lines, are parsed just once.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit(',"e":0}')))
    in_array = F.try_parse_json(F.concat(F.lit("["), line, F.lit(",0]")))
    alone = (F.try_variant_get(in_object, "$.e", "int") == 0) & (F.try_variant_get(in_array, "$[1]", "int") == 0)
    return F.when(F.rlike(line, F.lit(FLAT_OBJECT)) | alone, F.try_parse_json(line))


def is_object(value: Column) -> Column:
    """True when a parsed line is a JSON object, false for other JSON and for unparsable text."""
    return F.coalesce(F.startswith(F.schema_of_variant(value), F.lit("OBJECT")), F.lit(False))


def field(value: Column, name: str) -> Column:
    """The raw variant of a field; SQL null when the field is absent."""
    return F.variant_get(value, f"$.{name}", "variant")


def field_type(value: Column, name: str) -> Column:
    """Variant type name of a field (``BIGINT``, ``DECIMAL(p,s)``, ``STRING``, ``VOID`` ...)."""
    return F.schema_of_variant(field(value, name))


def is_present(value: Column, name: str) -> Column:
    return field(value, name).isNotNull()


def is_json_null(value: Column, name: str) -> Column:
    return F.coalesce(F.is_variant_null(field(value, name)), F.lit(False))


def typed(value: Column, name: str, spark_type: str) -> Column:
    """A field cast to a Spark type; null when absent, JSON null or not castable."""
    return F.try_variant_get(value, f"$.{name}", spark_type)


def is_number(value: Column, name: str) -> Column:
    kind = field_type(value, name)
    return F.coalesce(
        F.regexp_like(kind, F.lit("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")), F.lit(False)
    )


def amount(value: Column, name: str = "amount") -> Column:
    """A JSON number rounded half away from zero to cents; null when absent, quoted or overflowing."""
    return F.when(is_number(value, name), typed(value, name, AMOUNT_TYPE))


def amount_verdict(value: Column, name: str = "amount") -> Column:
    """First verdict that applies: missing, not_number, overflow, not_positive, else ok."""
    cents = typed(value, name, AMOUNT_TYPE)
    return (
        F.when(~is_present(value, name) | is_json_null(value, name), F.lit("missing"))
        .when(~is_number(value, name), F.lit("not_number"))
        .when(cents.isNull(), F.lit("overflow"))
        .when(cents <= 0, F.lit("not_positive"))
        .otherwise(F.lit("ok"))
    )


def local_timestamp(value: Column, name: str) -> Column:
    """ISO text of a field read as a wall-clock ``timestamp_ntz``, never shifted by a zone."""
    return typed(value, name, "timestamp_ntz")


ORDER_FIELDS = ("id", "amount", "status", "user_id", "created_at", "updated_at")
USER_FIELDS = ("id", "name", "email", "created_at", "updated_at")


def order_columns(value: Column) -> list[Column]:
    """Columns of an order line, in the snapshot's column order."""
    return [
        typed(value, "id", "bigint").alias("id"),
        amount(value).alias("amount"),
        typed(value, "status", "string").alias("status"),
        typed(value, "user_id", "bigint").alias("user_id"),
        local_timestamp(value, "created_at").alias("created_at"),
        local_timestamp(value, "updated_at").alias("updated_at"),
    ]


def user_columns(value: Column) -> list[Column]:
    """Columns of a user line."""
    return [
        typed(value, "id", "bigint").alias("id"),
        typed(value, "name", "string").alias("name"),
        typed(value, "email", "string").alias("email"),
        local_timestamp(value, "created_at").alias("created_at"),
        local_timestamp(value, "updated_at").alias("updated_at"),
    ]
