"""Device reports joined to measurements continuously, with a grace period.

A stream-stream left outer join: equal measure ids and event times at most an
hour apart.  Both inputs carry a 15-minute watermark on their event time, so
Spark drops rows that arrive later than that and evicts join state once a
window can no longer match; an unmatched device report is emitted,
null-padded, when its window and the grace period have passed.  Reports that
can never match (null id or time) bypass the join and are emitted at once.

A bounded replay ends before event time has moved past its last windows.
``close_windows`` appends an end-of-input heartbeat to both inputs in a later
run: one row per side with a reserved key and a far-future time, which
advances the watermarks; it matches only the other heartbeat row, and is left out of
the result.  Closing is final: every later row would count as late,
so the closed join refuses to run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timecols import ntz_to_instant
from logweave.operators.joins import interval_condition, prefixed
from logweave.session import job_dir, make_dirs, path_exists
from logweave.sinks.streams import append_batch, create_stream, read_stream, stream_name
from logweave.sources.logs import parquet_stream
from logweave.streaming.runs import run_available, use_rocksdb_state

WINDOW = dt.timedelta(hours=1)   # reports and measurements match when this close in time
GRACE = "15 minutes"             # lateness allowed before windows close
HEARTBEAT_KEY = -(2 ** 63)              # reserved measure id of end-of-input heartbeat rows
HEARTBEAT_TIME = dt.datetime(9999, 1, 1)
OUTPUT_COLUMNS = ["device_id", "device_name", "d_measure_id"]


def _heartbeat(spark: SparkSession, schema, key: str, folder: str, when: dt.datetime) -> None:
    row = {f.name: None for f in schema.fields}
    row[key] = HEARTBEAT_KEY
    row["created_at"] = when
    spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").parquet(folder)


def _source(spark: SparkSession, path: str, heartbeat: str, schema) -> DataFrame:
    """The input stream plus the heartbeat folders written under ``heartbeat``."""
    data = parquet_stream(spark, path, schema=schema)
    beats = spark.readStream.schema(schema).parquet(f"{heartbeat}/*")
    return data.unionByName(beats)


def prepare_heartbeats(spark: SparkSession, beats: str, device_schema=None, measure_schema=None) -> None:
    """Create the (still empty) heartbeat folders the join streams read."""
    make_dirs(spark, f"{beats}/device")
    make_dirs(spark, f"{beats}/measure")


def join_records(device: DataFrame, measure: DataFrame, name: str, checkpoint: str,
                 grace: str = GRACE, within: dt.timedelta = WINDOW) -> None:
    """One run of the join of two typed streams, appending result rows to the named stream ``name``.

    Both carry their event time as ``_time`` and are joined on ``measure_id``.
    """
    left = device.select("device_id", "device_name", F.col("measure_id").alias("d_measure_id"),
                         F.col("_time").alias("_d_time"))
    can_match = F.col("d_measure_id").isNotNull() & F.col("_d_time").isNotNull()
    right = prefixed(measure.drop("_time"), "m_").columns
    right = measure.select(*[F.col(c[2:]).alias(c) for c in right], F.col("_time").alias("_m_time"))
    right = right.where(F.col("m_measure_id").isNotNull() & F.col("_m_time").isNotNull())

    lw = left.where(can_match).withWatermark("_d_time", grace)
    rw = right.withWatermark("_m_time", grace)
    cond = interval_condition(F.col("d_measure_id"), F.col("m_measure_id"), F.col("_d_time"), F.col("_m_time"),
                              within)
    measure_cols = [c for c in right.columns if c != "_m_time"]
    joined = lw.join(rw, cond, "leftOuter").select(*OUTPUT_COLUMNS, *measure_cols)
    never = left.where(~can_match).select(
        *OUTPUT_COLUMNS, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in measure_cols])
    result = joined.unionByName(never)
    create_stream(device.sparkSession, name, result.schema)

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(name, batch.where(~F.col("d_measure_id").eqNullSafe(F.lit(HEARTBEAT_KEY))), batch_id)

    use_rocksdb_state(device.sparkSession)
    run_available(result.writeStream.outputMode("append").queryName(name).foreachBatch(append), checkpoint)


def check_open(spark: SparkSession, beats: str) -> None:
    """Raise an error when the join's windows were closed."""
    if path_exists(spark, f"{beats}/device/end"):
        raise RuntimeError("the windows of this join are closed; start a new join with new folders")


def join_stream(spark: SparkSession, device_path: str, measure_path: str, name: str, checkpoint: str,
                heartbeat_dir: str, schemas: tuple | None = None, closing: bool = False) -> None:
    """One run of the streaming join over the tables' files, appending rows to the stream ``name``.

    Raises an error when the join's windows were closed; only ``close_windows`` runs it with ``closing``.
    """
    if not closing:
        check_open(spark, heartbeat_dir)
    device_schema, measure_schema = schemas or (spark.read.parquet(device_path).schema,
                                                spark.read.parquet(measure_path).schema)
    device = _source(spark, device_path, f"{heartbeat_dir}/device", device_schema)
    measure = _source(spark, measure_path, f"{heartbeat_dir}/measure", measure_schema)
    time = ntz_to_instant(F.col("created_at"))
    join_records(device.withColumn("_time", time), measure.withColumn("_time", time), name, checkpoint)


def device_measure_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device-measure interval join as a restartable stream; windows closed at end of input."""
    out_dir = job_dir(spark, "device_measure_join_stream")
    device_path, measure_path = f"{data_dir}/device.parquet", f"{data_dir}/measure.parquet"
    beats = f"{out_dir}/heartbeat"
    device_schema = spark.read.parquet(device_path).schema
    measure_schema = spark.read.parquet(measure_path).schema
    prepare_heartbeats(spark, beats, device_schema, measure_schema)
    name = stream_name("device_measure_join", out_dir)
    args = (spark, device_path, measure_path, name, f"{out_dir}/checkpoint", beats)
    schemas = (device_schema, measure_schema)
    join_stream(*args, schemas=schemas)
    close_windows(spark, beats, device_schema, measure_schema, lambda: join_stream(*args, schemas=schemas, closing=True))
    return read_stream(spark, name)


def close_windows(spark: SparkSession, beats: str, device_schema, measure_schema, run) -> None:
    """Advance both watermarks past every window and let the join emit what it still holds.

    The heartbeat moves both watermarks in one micro-batch; the run then ends
    with Spark's no-data batch, which evicts every window the new watermark has
    passed and emits the unmatched reports, null-padded.  (A restarted query
    resumes with the watermark its last batch used, so the heartbeat and the
    eviction must fall in the same run.)  After a failure, close again.
    """
    _heartbeat(spark, device_schema, "measure_id", f"{beats}/device/end", HEARTBEAT_TIME)
    _heartbeat(spark, measure_schema, "measure_id", f"{beats}/measure/end", HEARTBEAT_TIME)
    run()
