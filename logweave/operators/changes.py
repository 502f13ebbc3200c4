"""Change records: JSON objects, change envelopes and their row states.

Values of a change log are JSON text: plain rows, change envelopes
``{"before", "after", "op", "ts_ms"}``, null tombstones, or junk.  The
operators parse each value once into a variant map and derive everything else
from it with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.json_values import (
    as_type, envelope_op, field, field_ci, is_envelope, json_status, object_fields,
)

ROW = "row"          # map<string, variant> of the record's row state
ROW_MAP = "map<string,variant>"


def with_fields(log: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_fields`` (the value's top-level object, or null) and ``_op`` (envelope operation)."""
    fields = object_fields(F.col(value))
    return log.withColumn("_fields", fields).withColumn("_op", envelope_op(F.col("_fields")))


def unwrap(log: DataFrame, value: str = "value") -> DataFrame:
    """Replace envelopes by their ``after`` row; drop deletes, tombstones and non-objects.

    Adds ``row`` (the row state as a variant map); ``value`` becomes the row's JSON text
    (the original text for plain rows, the ``after`` object's text as written for envelopes).
    """
    staged = with_fields(log, value)
    after = field(F.col("_fields"), "after")
    after_map = F.try_variant_get(after, "$", ROW_MAP)
    env = F.col("_op").isNotNull()
    row = F.when(env, after_map).otherwise(F.col("_fields"))
    text = F.when(env, F.get_json_object(F.col(value), "$.after")).otherwise(F.col(value))
    kept = staged.where(F.col("_fields").isNotNull() & (~env | ((F.col("_op") != "d") & after_map.isNotNull())))
    return kept.withColumn(ROW, row).withColumn(value, text).drop("_fields", "_op")


def decode_columns(df: DataFrame, columns: list[tuple[str, str]], row: str = ROW) -> list[Column]:
    """Declared columns from a row map: names match ignoring case, text numbers convert.

    A type of ``epoch_millis`` reads epoch milliseconds as a timestamp.
    """
    out = []
    for name, data_type in columns:
        v = field_ci(F.col(row), name)
        if data_type == "epoch_millis":
            ms = as_type(v, "long")
            # Beyond +-2^53 ms the microsecond value would overflow; such stamps decode to null.
            out.append(F.when(F.abs(ms) < F.lit(2 ** 53), F.timestamp_millis(ms)).alias(name))
        else:
            out.append(as_type(v, data_type).alias(name))
    return out


def classify(log: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` (tombstone / object / not_object / not_json) and ``is_delete``."""
    staged = log.withColumn("status", json_status(F.col(value)))
    fields = object_fields(F.col(value))
    return staged.withColumn("is_delete", F.coalesce(
        (F.col("status") == "object") & is_envelope(fields) & (envelope_op(fields) == "d"), F.lit(False)))


def row_changes(log: DataFrame, id_field: Column) -> DataFrame:
    """Per record, the row it upserts or deletes: ``row_id`` (text), ``change`` and ``doc``.

    ``id_field`` gives the lower-case id field name for the record's topic.  An
    envelope with op ``d`` deletes the id found in ``before``; other envelopes
    upsert ``after``; plain objects upsert themselves; a null value with a key
    deletes the id equal to the key.  Everything else gets ``change`` null.
    """
    staged = with_fields(log)
    fields = F.col("_fields")
    env = F.col("_op").isNotNull()
    before = F.try_variant_get(field(fields, "before"), "$", ROW_MAP)
    after_v = field(fields, "after")
    after = F.try_variant_get(after_v, "$", ROW_MAP)
    upsert_row = F.when(env, after).otherwise(fields)
    is_delete_env = env & (F.col("_op") == "d")

    def id_of(m: Column) -> Column:
        return as_type(field_ci(m, id_field), "string")

    row_id = (F.when(F.col("value").isNull(), F.col("key"))
              .when(is_delete_env, id_of(before))
              .otherwise(id_of(upsert_row)))
    change = (F.when(F.col("value").isNull() & F.col("key").isNotNull(), F.lit("delete"))
              .when(fields.isNull(), F.lit(None))
              .when(is_delete_env, F.lit("delete"))
              .when(upsert_row.isNotNull(), F.lit("upsert")))
    doc = F.when(change == "upsert", F.when(env, F.get_json_object(F.col("value"), "$.after")).otherwise(F.col("value")))
    return (staged.withColumn("row_id", F.when(change.isNotNull(), row_id))
            .withColumn("change", F.when(row_id.isNotNull(), change))
            .withColumn("doc", doc)
            .drop("_fields", "_op"))
