"""Device records joined to measurements in order of arrival, late ones included.

Two logs arrive together; ``arrival`` numbers the records of both.  A partition's stream time is
the latest event time that has arrived there.  A device record and a measurement match if they
share partition and measurement id and lie at most an hour apart.  A join with a grace
period loses such a match when stream time has passed the end of either record's window, plus the grace, before
the later one arrives.  Here lost matches are kept too, marked as lost, so that the grace can be judged.

Micro-batches may cut the two logs anywhere: records wait until the other log has come as far.  Everything
carried from one batch to the next lies in the job's folder, one sub-folder for each batch:

* ``inbox``: the batch's records and those that waited,
* ``marks``: how far each log has come, and the batch's frontier,
* ``clocks``: stream time of each partition,
* ``records``: records that took part, by hour of event time; a batch reads the hours that its own records touch,
* ``open``: device records that may still find a measurement.

A batch only reads folders of earlier batches and overwrites its own, so replays change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.joins import interval, interval_condition
from logweave.operators.ordered import running_max_before
from logweave.session import job_dir, make_dirs, path_exists
from logweave.sinks.keyed import BATCH
from logweave.sinks.streams import append_batch, create_stream, read_stream, stream_name
from logweave.sources.logs import parquet_stream
from logweave.sources.tables import MEASURE_VALUES
from logweave.streaming.runs import run_available

WINDOW = dt.timedelta(hours=1)       # records match when this close in event time
GRACE = dt.timedelta(minutes=15)     # how long a window stays open behind stream time
LAST_ARRIVAL = 2 ** 63 - 1           # arrival of the end marks that close the logs
RECORD = ("side string, arrival long, partition int, timestamp timestamp, measure_id long, device_id string, "
          "device_name string, " + ", ".join(f"{c} double" for c in MEASURE_VALUES))
DEVICE, MEASURE = "device", "measure"
MATCH_COLUMNS = ["d_arrival", "device_id", "device_name", "d_measure_id", "m_arrival", "m_timestamp", "m_measure_id",
                 *[f"m_{c}" for c in MEASURE_VALUES]]


def _hour(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / 3_600_000_000).cast("long")


def _device_side(records: DataFrame) -> DataFrame:
    return records.where(F.col("side") == DEVICE).select(
        F.col("arrival").alias("d_arrival"), "device_id", "device_name", F.col("measure_id").alias("d_measure_id"),
        F.col("partition").alias("d_partition"), F.col("timestamp").alias("d_timestamp"),
        F.col("stream_time").alias("d_stream_time"), F.col(BATCH).alias("d_batch"))


def _measure_side(records: DataFrame) -> DataFrame:
    return records.where(F.col("side") == MEASURE).select(
        F.col("arrival").alias("m_arrival"), F.col("timestamp").alias("m_timestamp"),
        F.col("measure_id").alias("m_measure_id"), F.col("partition").alias("m_partition"),
        *[F.col(c).alias(f"m_{c}") for c in MEASURE_VALUES],
        F.col("stream_time").alias("m_stream_time"), F.col(BATCH).alias("m_batch"))


def match(records: DataFrame, batch_id: int, within: dt.timedelta = WINDOW, grace: dt.timedelta = GRACE) -> DataFrame:
    """All matches that have a record of ``batch_id``, with their ``outcome``: joined or lost."""
    devices, measures = _device_side(records), _measure_side(records)
    near = interval_condition(F.col("d_measure_id"), F.col("m_measure_id"), F.col("d_timestamp"), F.col("m_timestamp"), within)
    fresh = (F.col("d_batch") == batch_id) | (F.col("m_batch") == batch_id)
    pairs = devices.where("d_measure_id is not null").join(
        measures.where("m_measure_id is not null"), near & (F.col("d_partition") == F.col("m_partition")) & fresh)
    reached = F.when(F.col("d_arrival") > F.col("m_arrival"), F.col("d_stream_time")).otherwise(F.col("m_stream_time"))
    closed = reached > F.least("d_timestamp", "m_timestamp") + interval(within + grace)
    outcome = F.when(F.coalesce(closed, F.lit(False)), "lost").otherwise("joined")
    return pairs.select(outcome.alias("outcome"), *MATCH_COLUMNS)


class ArrivalJoin:
    """The join's state under ``folder``, and its named result streams."""

    def __init__(self, spark: SparkSession, name: str, folder: str, within: dt.timedelta = WINDOW, grace: dt.timedelta = GRACE):
        self.spark, self.name, self.folder, self.within, self.grace = spark, name, folder, within, grace

    def run(self, device_path: str, measure_path: str, max_files_per_trigger: int | None = None, closing: bool = False) -> None:
        """Process all records that are new in the two logs.

        Each log's files must come in order of arrival.  With ``closing``, both logs end here:
        waiting records are processed and open device records come out unmatched.  A closed join
        refuses further runs.
        """
        spark, ends = self.spark, f"{self.folder}/ends"
        if path_exists(spark, f"{ends}/last"):
            raise RuntimeError("this join is closed; start a new one with a new folder")
        make_dirs(spark, ends)
        marks = spark.createDataFrame([(DEVICE, LAST_ARRIVAL), (MEASURE, LAST_ARRIVAL)], "side string, arrival long")
        device = parquet_stream(spark, device_path, max_files_per_trigger).withColumn("side", F.lit(DEVICE))
        measure = parquet_stream(spark, measure_path, max_files_per_trigger).withColumn("side", F.lit(MEASURE))
        end = spark.readStream.schema(marks.schema).parquet(f"{ends}/*")
        stream = end.unionByName(device, allowMissingColumns=True).unionByName(measure, allowMissingColumns=True)
        empty = spark.createDataFrame([], RECORD)
        outputs = match(empty.withColumns({"stream_time": F.col("timestamp"), BATCH: F.lit(0)}), 0)
        for name in (self.name, f"{self.name}_lost"):
            create_stream(spark, name, outputs.schema)
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in empty.schema]
        query = stream.select(*columns).writeStream.foreachBatch(self._process)
        run_available(query, f"{self.folder}/checkpoint")
        if closing:
            marks.coalesce(1).write.parquet(f"{ends}/last")
            run_available(query, f"{self.folder}/checkpoint")

    def results(self) -> DataFrame:
        """Joined and unmatched rows, then the lost matches."""
        return read_stream(self.spark, self.name).unionByName(read_stream(self.spark, f"{self.name}_lost"))

    def _state(self, part: str, batch_id: int) -> str:
        return f"{self.folder}/{part}/{BATCH}={batch_id}"

    def _keep(self, rows: DataFrame, part: str, batch_id: int, *partition_by: str) -> DataFrame:
        path = self._state(part, batch_id)
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _before(self, part: str, batch_id: int, like: DataFrame) -> DataFrame:
        """What the batch before ``batch_id`` left in ``part``."""
        if batch_id == 0:
            return like.limit(0)
        return self.spark.read.schema(like.schema).parquet(self._state(part, batch_id - 1))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self._before("marks", batch_id, self.spark.createDataFrame([], f"{DEVICE} long, {MEASURE} long, frontier long")).first()
        passed = earlier.frontier if earlier else -1
        waiting = self._before("inbox", batch_id, batch).where(F.col("arrival") > passed)
        inbox = self._keep(waiting.unionByName(batch), "inbox", batch_id)
        seen = inbox.groupBy().pivot("side", [DEVICE, MEASURE]).agg(F.max("arrival")).first()
        come = [max(x for x in ((now or -1), earlier[i] if earlier else -1)) for i, now in enumerate(seen or (None, None))]
        self._keep(self.spark.createDataFrame([(*come, min(come))], f"{DEVICE} long, {MEASURE} long, frontier long").coalesce(1), "marks", batch_id)
        ended = min(come) == LAST_ARRIVAL

        due = inbox.where((F.col("arrival") <= min(come)) & (F.col("arrival") < LAST_ARRIVAL))
        clocks = self._before("clocks", batch_id, due.select("partition", "timestamp")).withColumnRenamed("timestamp", "_clock")
        timed = running_max_before(due, ["partition"], F.col("arrival"), F.col("timestamp"), "_earlier")
        timed = timed.join(F.broadcast(clocks), "partition", "left")  # one row for each log partition
        timed = timed.withColumn("stream_time", F.greatest("_earlier", "_clock")).select(*due.columns, "stream_time")
        timed = self._keep(timed.withColumn("hour", _hour(F.col("timestamp"))), "records", batch_id, "hour")
        latest = timed.select("partition", "timestamp").unionByName(clocks.withColumnRenamed("_clock", "timestamp"))
        clocks = self._keep(latest.groupBy("partition").agg(F.max("timestamp").alias("timestamp")), "clocks", batch_id)

        reach = -(-self.within // dt.timedelta(hours=1))
        touched = timed.select(F.explode(F.sequence(F.col("hour") - reach, F.col("hour") + reach)).alias("hour")).distinct()
        hours = [r.hour for r in touched.collect()]
        known = self.spark.read.schema(timed.withColumn(BATCH, F.lit(0)).schema).parquet(f"{self.folder}/records")
        known = known.where(F.col("hour").isin(hours) & (F.col(BATCH) <= batch_id))
        matches = self._keep(match(known, batch_id, self.within, self.grace), "matches", batch_id)

        devices = _device_side(timed.withColumn(BATCH, F.lit(batch_id))).drop("d_stream_time", "d_batch")
        unjoined = self._before("open", batch_id, devices).unionByName(devices).join(
            matches.where("outcome = 'joined'").select("d_arrival").distinct(), "d_arrival", "left_anti")
        now = clocks.select(F.col("partition").alias("d_partition"), F.col("timestamp").alias("_clock"))
        over = F.col("d_measure_id").isNull() | (F.col("_clock") > F.col("d_timestamp") + interval(self.within + self.grace)) | F.lit(ended)
        decided = unjoined.join(F.broadcast(now), "d_partition", "left").withColumn("_over", over)
        self._keep(decided.where("not _over").select(*devices.columns), "open", batch_id)
        padded = [F.lit(None).cast(f.dataType).alias(f.name) for f in matches.schema if f.name.startswith("m_")]
        unmatched = decided.where("_over").select(F.lit("unmatched").alias("outcome"), *MATCH_COLUMNS[:4], *padded)
        append_batch(self.name, matches.where("outcome = 'joined'").unionByName(unmatched), batch_id)
        append_batch(f"{self.name}_lost", matches.where("outcome = 'lost'"), batch_id)


def device_measure_join_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of the arriving device records and measurements, lost ones marked, and devices without a joined one."""
    folder = job_dir(spark, "device_measure_arrivals")
    join = ArrivalJoin(spark, stream_name("device_measure_arrivals", folder), folder)
    join.run(f"{data_dir}/device_arrivals.parquet", f"{data_dir}/measure_arrivals.parquet", closing=True)
    return join.results()


_VALUES = ", ".join(f"m.{c} AS m_{c}" for c in MEASURE_VALUES)
_NO_VALUES = ", ".join("NULL" for _ in MEASURE_VALUES)

LATE_ARRIVAL_JOIN_SQL = f"""
WITH arrivals AS (
  SELECT arrival, partition, timestamp FROM device_arrivals UNION ALL SELECT arrival, partition, timestamp FROM measure_arrivals),
clock AS (
  SELECT arrival, max(timestamp) OVER (PARTITION BY partition ORDER BY arrival
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time FROM arrivals),
matches AS (
  SELECT CASE WHEN c.stream_time > least(d.timestamp, m.timestamp) + INTERVAL 75 MINUTE THEN 'lost' ELSE 'joined' END AS outcome,
         d.arrival AS d_arrival, d.device_id, d.device_name, d.measure_id AS d_measure_id,
         m.arrival AS m_arrival, m.timestamp AS m_timestamp, m.measure_id AS m_measure_id, {_VALUES}
  FROM device_arrivals d JOIN measure_arrivals m
    ON d.partition = m.partition AND d.measure_id = m.measure_id
   AND m.timestamp BETWEEN d.timestamp - INTERVAL 1 HOUR AND d.timestamp + INTERVAL 1 HOUR
  JOIN clock c ON c.arrival = greatest(d.arrival, m.arrival))
SELECT * FROM matches
UNION ALL
SELECT 'unmatched', arrival, device_id, device_name, measure_id, NULL, NULL, NULL, {_NO_VALUES} FROM device_arrivals
WHERE arrival NOT IN (SELECT d_arrival FROM matches WHERE outcome = 'joined')"""
