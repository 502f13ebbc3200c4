"""From database rows to an enriched stream: publish two tables as topics and join the topics.

Each row becomes a record with a JSON value whose record time is the row's insert time.  The
join reads only the topics: it decodes their values into typed columns and keeps its
state, its progress and its result, a named Avro stream, across restarts.  Rows are
published in slices of insert time, so a later slice is never late in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timecols import millis_to_instant
from logweave.operators.records import route_by_regex
from logweave.session import job_dir, make_dirs
from logweave.sinks.streams import read_stream, stream_name
from logweave.sources.ingest import encode_table
from logweave.sources.logs import parquet_stream
from logweave.sources.tables import MEASURE_VALUES, read_table
from logweave.streaming.device_join import HEARTBEAT_KEY, HEARTBEAT_TIME, check_open, join_records

TABLE_TOPIC = "pg_topic_"                                            # topic of a table's rows: prefix + table name
ROUTE_PATTERN, ROUTE_REPLACEMENT = "(.*)", "postgres_debezium_$1"    # how the topics are renamed when published
RECORD = "value string, timestamp timestamp"
# Declared columns of the two topics' values.
VALUES = {
    "device": "device_id string, device_name string, measure_id long",
    "measure": "measure_id long, " + ", ".join(f"{c} double" for c in MEASURE_VALUES) + ", created_at long",
}


def topic_dir(log: str, table: str) -> str:
    return f"{log}/{ROUTE_REPLACEMENT.replace('$1', TABLE_TOPIC + table)}"


def publish(rows: DataFrame, table: str, log: str) -> None:
    """Append the stamped rows of ``table`` to its topic in the folder ``log``."""
    records = encode_table(rows.where(F.col("created_at").isNotNull()), table, TABLE_TOPIC)
    records = route_by_regex(records, ROUTE_PATTERN, ROUTE_REPLACEMENT)
    records.select("topic", "value", F.col("created_at").alias("timestamp")).write.mode("append").parquet(topic_dir(log, table))


def typed_stream(spark: SparkSession, log: str, table: str, beats: str) -> DataFrame:
    """The topic's values as typed columns, with the record time as ``_time``."""
    schema = spark.createDataFrame([], RECORD).schema
    records = parquet_stream(spark, topic_dir(log, table), schema=schema).unionByName(
        spark.readStream.schema(schema).parquet(f"{beats}/{table}/*"))
    typed = records.select(F.from_json("value", VALUES[table]).alias("v"), F.col("timestamp").alias("_time")).select("v.*", "_time")
    if "created_at" in typed.columns:
        typed = typed.withColumn("created_at", millis_to_instant(F.col("created_at")))
    return typed


def join_topics(spark: SparkSession, log: str, name: str, state: str, closing: bool = False) -> None:
    """One run: join what is new in both topics, appending to the stream ``name``.

    ``closing`` ends both topics, so that the last unmatched device records come out; a closed join refuses to run.
    """
    beats = f"{state}/heartbeat"
    check_open(spark, beats)
    for table in VALUES:
        make_dirs(spark, f"{beats}/{table}")

    def run() -> None:
        join_records(*[typed_stream(spark, log, table, beats) for table in VALUES], name, f"{state}/checkpoint")

    run()
    if closing:
        end = spark.createDataFrame([(f'{{"measure_id": {HEARTBEAT_KEY}}}', HEARTBEAT_TIME)], RECORD).coalesce(1)
        for table in VALUES:
            end.write.parquet(f"{beats}/{table}/end")
        run()


def device_measure_topic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device reports with their measurements, joined from the published topics; read from the result stream."""
    folder = job_dir(spark, "device_measure_topic_join")
    name = stream_name("device_measure_topic_join", folder)
    for table in VALUES:
        publish(read_table(spark, data_dir, table), table, f"{folder}/log")
    join_topics(spark, f"{folder}/log", name, f"{folder}/state", closing=True)
    return read_stream(spark, name)


_MEASURE = ", ".join(f"m.{c} AS m_{c}" for c in ["measure_id", *MEASURE_VALUES])

TOPIC_JOIN_SQL = f"""
SELECT d.device_id, d.device_name, d.measure_id AS d_measure_id, {_MEASURE},
       timezone('UTC', date_trunc('millisecond', m.created_at)) AS m_created_at
FROM device d LEFT JOIN measure m
  ON d.measure_id = m.measure_id AND m.created_at BETWEEN d.created_at - INTERVAL 1 HOUR AND d.created_at + INTERVAL 1 HOUR
WHERE d.created_at IS NOT NULL"""
