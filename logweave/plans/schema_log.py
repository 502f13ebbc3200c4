"""Logs whose records name their schema, read back although the schemas changed over time.

A record's schema is its topic and the set of its field names.  A lasting store gives each
schema a positive id and a version within its topic.  Records are written behind a header with that id
and read by the schema that it names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.json_values import object_fields
from logweave.functions.numbers import header_schema_id, strip_schema_header, utf8_bytes, utf8_text
from logweave.operators.changes import unwrap
from logweave.operators.sizing import checked_join
from logweave.plans.changes import change_log
from logweave.session import job_dir, list_dirs

SCHEMA = "schema_id int, topic string, fields array<string>, version int"
SCHEMA_KEY = ["topic", "fields"]


def field_names(row: Column) -> Column:
    """The names in a map of fields, in a fixed order."""
    return F.array_sort(F.map_keys(row))


class SchemaStore:
    """Schemas with their ids, in a folder that only grows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def schemas(self) -> DataFrame:
        """All known schemas: ``schema_id, topic, fields, version``."""
        batches = list_dirs(self.spark, self.folder)
        if not batches:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*[f"{self.folder}/{name}" for name in batches])

    def register(self, records: DataFrame) -> DataFrame:
        """Give ids to the schemas of ``records`` that have none yet; returns all known schemas.

        ``records`` has ``topic, fields, partition, offset``.  New schemas of a topic take the next versions
        in the order in which they first appear.  Ids already given never change.  One writer registers at a time.
        """
        known = self.schemas()
        highest = known.agg(F.coalesce(F.max("schema_id"), F.lit(0))).first()[0]
        versions = known.groupBy("topic").agg(F.max("version").alias("_versions"))
        seen = records.groupBy(*SCHEMA_KEY).agg(F.min(F.struct("offset", "partition")).alias("_first"))
        new = seen.join(known, SCHEMA_KEY, "left_anti").join(versions, "topic", "left")
        # One row for each new schema, so one task can number them.
        number = F.row_number().over(Window.orderBy("topic", "_first", "fields")) + highest
        version = F.row_number().over(Window.partitionBy("topic").orderBy("_first", "fields")) + F.coalesce("_versions", F.lit(0))
        rows = new.select(number.cast("int").alias("schema_id"), *SCHEMA_KEY, version.cast("int").alias("version"))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/after={highest}")
        return self.schemas()


def encode(rows: DataFrame, store: SchemaStore) -> DataFrame:
    """Unwrapped rows as records behind the id of their schema: ``topic, partition, offset, record``."""
    rows = rows.select("topic", "partition", "offset", "value", field_names(F.col("row")).alias("fields"))
    schemas = store.register(rows)
    header = F.unhex(F.concat(F.lit("00"), F.lpad(F.hex("schema_id"), 8, "0")))
    found = checked_join(rows, schemas, SCHEMA_KEY, "inner")
    return found.select("topic", "partition", "offset", F.concat(header, utf8_bytes(F.col("value"))).alias("record"))


def decode(records: DataFrame, store: SchemaStore) -> DataFrame:
    """Records with the ``schema_id``, ``version`` and ``fields`` of the schema they name, and their ``value``.

    The value is null if it lacks a field of that schema or has others, or if no schema has the id.
    """
    read = records.withColumns({"schema_id": header_schema_id(F.col("record")).cast("int"),
                                "value": utf8_text(strip_schema_header(F.col("record")))})
    read = checked_join(read, store.schemas().drop("topic"), "schema_id", "left")
    fits = field_names(object_fields(F.col("value"))) == F.col("fields")
    return read.withColumn("value", F.when(fits, F.col("value")))


def schema_versioned_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry records published behind their schema's id, and read back from the written log."""
    folder = job_dir(spark, "schema_versioned_log")
    store = SchemaStore(spark, f"{folder}/schemas")
    encode(unwrap(change_log(spark, data_dir)), store).write.parquet(f"{folder}/log")
    read = decode(spark.read.parquet(f"{folder}/log"), store)
    return read.select("topic", "partition", "offset", "version", "schema_id", "record", "value")


# Jobs of this module that take (spark, data_dir).
JOBS = ("schema_versioned_log",)
