"""First loads of whole tables in ranges of ids, which resume where they stopped.

The rows of each id are counted and the sorted ids are cut into at most 63 ranges of about equal size, plus
one for rows without an id.  An id with more than a 32nd of the rows has a range of its own, so a range with
several ids never holds more than a sixteenth.  The ranges are stored before the
first row is copied.  Each group of ranges is then copied by one job, and a
restarted load copies the groups that were not finished.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import job_dir, path_exists, write_text
from logweave.sources.ingest import encode_table
from logweave.sources.tables import TABLE_NAMES, TELEMETRY_TABLES, read_table

SLOTS = 32               # equal shares of the rows at which ids are cut
GROUPED_RANGES = 16      # ranges copied by one job
TOPIC_PREFIX = "pg_topic_"


def plan_ranges(rows: DataFrame, id_column: str, work: str) -> list[dict]:
    """Ranges of ids in order: ``range_no, first_id, last_id, rows``; rows without an id come last, with null ids.

    The ids' counts are sorted in ranges and written to ``work``, so no task sees all of them.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(F.col(id_column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    placed = counts.where("id is not null").repartitionByRange("id").withColumn("part", F.spark_partition_id())
    placed.write.parquet(work)
    placed = spark.read.parquet(work)
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("n").alias("size"))
    starts = parts.select("part", F.coalesce(F.sum("size").over(before("part")), F.lit(0)).alias("start"))   # one row a task
    inner = Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    total = placed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    at = placed.join(F.broadcast(starts), "part").withColumn("at", F.col("start") + F.coalesce(F.sum("n").over(inner), F.lit(0)))
    slot, alone = F.floor(F.col("at") * SLOTS / F.lit(max(total, 1))), F.col("n") * SLOTS > total
    ranges = at.groupBy(slot.alias("slot"), alone.alias("alone")).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.sum("n").alias("rows"))
    found = [r.asDict() for r in ranges.orderBy("slot", "alone").drop("slot", "alone").collect()]     # at most 63
    without = rows.where(F.col(id_column).isNull()).count()
    found += [{"first_id": None, "last_id": None, "rows": without}] if without else []
    return [{"range_no": number, **r} for number, r in enumerate(found, 1)]


def _number(id_column: str, ranges: list[dict]) -> Column:
    """The number of the range that holds a row's id."""
    number = F.lit(None).cast("int")
    for r in ranges:
        held = F.col(id_column).isNull() if r["first_id"] is None else F.col(id_column).between(r["first_id"], r["last_id"])
        number = F.when(held, F.lit(r["range_no"])).otherwise(number)
    return number


class RangeLoad:
    """The first load of one table into its topic in the folder ``log``."""

    def __init__(self, spark: SparkSession, data_dir: str, table: str, log: str):
        self.spark, self.table, self.id_column = spark, table, TELEMETRY_TABLES[table][0]
        self.rows, self.topic, self.log = read_table(spark, data_dir, table), TOPIC_PREFIX + table, log

    def ranges(self) -> list[dict]:
        """The stored ranges, planned on the first call."""
        path = f"{self.log}/_plans/{self.topic}.json"
        if not path_exists(self.spark, path):
            found = plan_ranges(self.rows, self.id_column, job_dir(self.spark, "id_counts"))
            write_text(self.spark, path, json.dumps(found))
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def _groups(self) -> dict[str, list[dict]]:
        ranges = self.ranges()
        return {f"{self.log}/{self.topic}/group={i}": ranges[i : i + GROUPED_RANGES] for i in range(0, len(ranges), GROUPED_RANGES)}

    def run(self, most_groups: int | None = None) -> int:
        """Copy the groups of ranges that are not finished, at most ``most_groups``; returns how many were copied."""
        open_groups = {g: r for g, r in self._groups().items() if not path_exists(self.spark, f"{g}/_SUCCESS")}
        for folder, ranges in list(open_groups.items())[:most_groups]:
            ids = [r for r in ranges if r["first_id"] is not None]
            wanted = F.lit(False)
            if ids:      # one span of ids, so that the filter reaches the scan
                wanted = F.col(self.id_column).between(ids[0]["first_id"], ids[-1]["last_id"])
            if len(ids) < len(ranges):
                wanted |= F.col(self.id_column).isNull()
            numbered = self.rows.where(wanted).withColumns({"range_no": _number(self.id_column, ranges), "_id": F.col(self.id_column).cast("string")})
            records = encode_table(numbered, self.table, TOPIC_PREFIX, keep=("range_no", "_id"))
            records.withColumnRenamed("_id", "key").write.mode("overwrite").parquet(folder)
        return len(open_groups) if most_groups is None else min(len(open_groups), most_groups)

    def read_log(self) -> DataFrame:
        """The copied records of finished groups: ``topic, created_at, value, range_no, key``."""
        done = [g for g in self._groups() if path_exists(self.spark, f"{g}/_SUCCESS")]
        schema = "topic string, created_at timestamp, value string, range_no int, key string"
        return self.spark.read.schema(schema).parquet(*done) if done else self.spark.createDataFrame([], schema)


def telemetry_range_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five tables copied into their topics by range of ids; lists the ranges with the rows copied."""
    log, out = job_dir(spark, "telemetry_range_load"), None
    for table in TABLE_NAMES:
        load = RangeLoad(spark, data_dir, table, log)
        load.run()
        copied = load.read_log().groupBy("topic", "range_no").agg(F.count(F.lit(1)).alias("rows"))
        named = [(r["range_no"], *(None if r[i] is None else str(r[i]) for i in ("first_id", "last_id"))) for r in load.ranges()]
        ranges = spark.createDataFrame(named, "range_no int, first_id string, last_id string")
        listed = copied.join(F.broadcast(ranges), "range_no").select("topic", "range_no", "first_id", "last_id", "rows")
        out = listed if out is None else out.unionByName(listed)
    return out
