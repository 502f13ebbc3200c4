"""Typed streams over telemetry topics, with columns found in the data.

One aggregation over the whole change log finds every topic's columns and their types.  Each
topic then becomes a streaming view that decodes its records into those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.changes import decode_columns, unwrap
from logweave.plans.changes import CHANGE_LOG, change_log
from logweave.sources.logs import read_log_stream

VIEW_PREFIX = "typed_"     # name of a topic's view: prefix + topic
TYPES = ["string", "bigint", "double", "string"]    # by kind: no values, whole numbers, numbers, anything
WHOLE = r"\A-?(0|[1-9][0-9]*)\z"
NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def topic_columns(rows: DataFrame) -> DataFrame:
    """Columns of each topic: ``topic, column_name, data_type, records, filled``.

    ``rows`` holds JSON objects in ``value``.  Names are lower-cased, and names that differ only in case are
    one column.  A number written as text counts as a number.
    """
    fields = rows.select("topic", F.map_entries(F.from_json("value", "map<string,string>")).alias("fields"))
    named = fields.select("topic", F.transform("fields", lambda f: F.struct(F.lower(f["key"]).alias("name"), f["value"].alias("text"))).alias("fields"))
    # One entry without a name for each record counts the records in the same pass.
    filled = F.transform("fields", lambda f: F.when(f["text"].isNotNull(), f["name"]))
    record = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("text")))
    each = named.select("topic", filled.alias("filled"), F.posexplode(F.concat("fields", record)).alias("at", "f"))
    text = F.col("f.text")
    kind = (F.when(text.isNull(), 0).when(text.rlike(WHOLE) & text.try_cast("bigint").isNotNull(), 1)
            .when(text.rlike(NUMBER), 2).otherwise(3))
    first = F.array_position("filled", F.col("f.name")) == F.col("at") + 1   # a name given twice counts once
    found = each.groupBy("topic", F.col("f.name").alias("column_name")).agg(
        F.max(kind).alias("kind"), F.count(F.when(first, 1)).alias("filled"), F.count(F.lit(1)).alias("n"))
    records = F.max(F.when(F.col("column_name").isNull(), F.col("n"))).over(Window.partitionBy("topic"))
    data_type = F.element_at(F.array(*map(F.lit, TYPES)), F.col("kind") + 1)
    return found.withColumn("records", records).where("column_name is not null").select(
        "topic", "column_name", data_type.alias("data_type"), "records", "filled")


def register_streams(spark: SparkSession, log_path: str, columns: DataFrame) -> tuple[list[str], DataFrame]:
    """One streaming view for each topic of the log at ``log_path``; returns their names, and ``columns`` as a fixed table.

    Only the list of columns passes through the driver.
    """
    found = columns.collect()
    views = []
    for topic in sorted({r.topic for r in found}):
        log = read_log_stream(spark, log_path).where(F.col("topic") == topic)
        rows = unwrap(log)
        declared = [(r.column_name, r.data_type) for r in found if r.topic == topic]
        typed = rows.select(*[c.alias(name) for c, (name, _) in zip(decode_columns(rows, declared), declared)])
        views.append(VIEW_PREFIX + topic)
        typed.createOrReplaceTempView(f"`{views[-1]}`")
    return views, spark.createDataFrame(found, columns.schema)


def telemetry_stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns, types and fill of every telemetry topic, each registered as a typed stream."""
    columns = topic_columns(unwrap(change_log(spark, data_dir)))
    return register_streams(spark, f"{data_dir}/{CHANGE_LOG}.parquet", columns)[1]


# Jobs of this module that take (spark, data_dir).
JOBS = ("telemetry_stream_catalog",)
