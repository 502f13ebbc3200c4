"""Change-log jobs: quarantine, unwrapping, re-keying, keyed sinks, CDC merge and monitoring.

The change log carries JSON rows of the five telemetry tables on topics
``pg_topic_<table>``.  Every job parses values once (variant) and keeps the
work in Spark expressions; per-key winners use ``max_by`` aggregates, which
combine on each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.json_values import (
    as_type, field, field_given, has_field, is_json_null, is_json_number, json_status, object_fields,
)
from logweave.functions.timecols import instant_hour
from logweave.operators.changes import ROW, ROW_MAP, classify, decode_columns, row_changes, unwrap, with_fields
from logweave.operators.records import route_by_regex
from logweave.session import job_dir, path_exists
from logweave.sinks import bucketed, keyed
from logweave.sinks.logs import write_log
from logweave.sources.logs import LOG_COLUMNS, read_log
from logweave.sources.tables import MEASURE_VALUES, TELEMETRY_TABLES

CHANGE_LOG = "change_log"
TOPIC_PREFIX = "pg_topic_"                       # topic of a table's changes: prefix + table name
ROUTE_PATTERN, ROUTE_REPLACEMENT = "(.*)", "postgres_debezium_$1"   # topic router settings
KEY_FIELD = "created_at"                         # row field the sync keys its documents by
DOCUMENT_ORDER = ["offset", "timestamp", "partition"]  # highest offset wins, then later time, then partition

LOG_POSITION = ["topic", "partition", "offset"]    # names a record; repeated deliveries share it

MEASURE_COLUMNS = [("measure_id", "long")] + [(c, "double") for c in MEASURE_VALUES] + [
    ("created_at", "epoch_millis")]
DEVICE_COLUMNS = [("device_id", "string"), ("device_name", "string"), ("measure_id", "long"),
                  ("created_at", "epoch_millis")]


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, f"{data_dir}/{CHANGE_LOG}.parquet")


def topic_of(table: str) -> str:
    return TOPIC_PREFIX + table


def id_field_by_topic() -> Column:
    """Lower-case id field name for each ``pg_topic_<table>`` topic (null for other topics)."""
    pairs = []
    for table, (id_col, _) in TELEMETRY_TABLES.items():
        pairs += [F.lit(topic_of(table)), F.lit(id_col)]
    return F.try_element_at(F.create_map(*pairs), F.col("topic"))


def quarantine(log: DataFrame) -> DataFrame:
    """Per record: accepted (JSON object), tombstone (null) or rejected with a reason."""
    c = classify(log)
    status = F.when(F.col("status") == "object", "accepted").when(F.col("status") == "tombstone", "tombstone") \
        .otherwise("rejected")
    reason = F.when(F.col("status").isin("not_json", "not_object"), F.col("status"))
    return c.select(*log.columns, status.alias("status"), reason.alias("reason"))


def usable_documents(log: DataFrame, allow_tombstones: bool = False) -> DataFrame:
    """Records a keyed sink accepts: non-null key and a JSON-object value (or a tombstone)."""
    status = json_status(F.col("value"))
    ok = F.col("key").isNotNull() & ((status == "object") | (F.lit(allow_tombstones) & (status == "tombstone")))
    return log.where(ok)


def read_outcome(spark: SparkSession, folder: str, outcome: str, written: DataFrame) -> DataFrame:
    """The rows written under ``outcome=<outcome>`` (empty when no row had that outcome)."""
    path = f"{folder}/outcome={outcome}"
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], written.drop("outcome").schema)


def index_documents(spark: SparkSession, log: DataFrame, job: str, allow_tombstones: bool) -> DataFrame:
    """Index usable records into a keyed table per topic; rejected records form a quarantine log.

    Values are parsed once: every record is written once, split by outcome
    (``outcome=accepted`` / ``outcome=rejected``), and the keyed table is built
    from the accepted part without parsing again.
    """
    out_dir = job_dir(spark, job)
    status = json_status(F.col("value"))
    usable = F.col("key").isNotNull() & ((status == "object") | (F.lit(allow_tombstones) & (status == "tombstone")))
    split = log.withColumn("outcome", F.when(usable, "accepted").otherwise("rejected"))
    split.write.partitionBy("outcome").parquet(f"{out_dir}/records")
    accepted = read_outcome(spark, f"{out_dir}/records", "accepted", split)
    docs = accepted.select("topic", "key", "value", "partition", "offset", "timestamp")
    bucketed.merge_batch(docs, f"{out_dir}/documents", 0, ["topic", "key"], DOCUMENT_ORDER)
    current = bucketed.read_documents(spark, f"{out_dir}/documents")
    return current.select("topic", "key", "value", "partition", "offset")


def declared_records(log: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Every record with its declared columns and an ``outcome``, from one parse of its value.

    ``converted`` and ``partial`` records hold a row; a partial one has a declared field that does not
    convert, which counts as null.  ``rejected`` values are no JSON objects.  ``skipped`` are tombstones and deletions.
    Write the result once and read its parts from there: a filter on it would parse values again.
    """
    staged = with_fields(log)
    after = F.try_variant_get(field(F.col("_fields"), "after"), "$", ROW_MAP)
    row = F.when(F.col("_op").isNull(), F.col("_fields")).when(F.col("_op") != "d", after)
    staged = staged.withColumn(ROW, row)
    given = F.array(*[field_given(F.col(ROW), name) for name, _ in columns])
    staged = staged.select(*log.columns, *decode_columns(staged, columns), F.col("_fields").isNotNull().alias("_object"),
                           F.col(ROW).isNotNull().alias("_held"), given.alias("_given"))
    partial = F.lit(False)
    for i, (name, _) in enumerate(columns):
        partial |= F.get("_given", i) & F.col(name).isNull()
    outcome = (F.when(F.col("value").isNull(), "skipped").when(~F.col("_object"), "rejected")
               .when(~F.col("_held"), "skipped").when(partial, "partial").otherwise("converted"))
    return staged.withColumn("outcome", outcome).drop("_object", "_held", "_given")


def key_by_field(log: DataFrame, name: str = KEY_FIELD) -> DataFrame:
    """Unwrapped rows keyed by the exactly named field: its integer value as text (null for JSON null)."""
    rows = unwrap(log)
    rows = rows.where(has_field(F.col("row"), name))
    v = field(F.col("row"), name)
    key = F.when(is_json_null(v), F.lit(None)).otherwise(as_type(v, "long").cast("string"))
    return rows.withColumn("key", key)


# ---- jobs -------------------------------------------------------------------------------------

def change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every change record; rejected records also go to a quarantine log."""
    q = quarantine(change_log(spark, data_dir))
    write_log(q.where(F.col("status") == "rejected"), job_dir(spark, "change_quarantine"))
    return q.select("topic", "partition", "offset", "status", "reason")


def unwrap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes replaced by their new row state; deletes, tombstones and junk dropped."""
    rows = unwrap(change_log(spark, data_dir))
    return rows.select("topic", "key", "partition", "offset", "timestamp", "value")


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics renamed by a whole-name regular expression match."""
    return route_by_regex(change_log(spark, data_dir), ROUTE_PATTERN, ROUTE_REPLACEMENT).select(*LOG_COLUMNS)


def key_from_value_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows re-keyed by their ``created_at`` field."""
    rows = key_by_field(change_log(spark, data_dir))
    return rows.select("topic", "partition", "offset", "key", "value")


def created_at_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many change records collapse per topic when keyed by insert time."""
    rows = key_by_field(change_log(spark, data_dir)).where(F.col("key").isNotNull())
    rows = rows.select(*LOG_POSITION, "key").dropDuplicates(LOG_POSITION)
    per_key = rows.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.groupBy("topic").agg(
        F.sum("_n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.max("_n").alias("largest_group"))
    return agg.select("topic", "records", "distinct_keys",
                      (F.col("records") - F.col("distinct_keys")).alias("collapsed"), "largest_group")


def topic_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records per topic, split into tombstones, unparseable values and deletes."""
    c = classify(change_log(spark, data_dir))
    agg = c.groupBy("topic", instant_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("status") == "tombstone", 1)).alias("tombstones"),
        F.count(F.when(F.col("status").isin("not_json", "not_object"), 1)).alias("unparseable"),
        F.count(F.when(F.col("is_delete"), 1)).alias("deletes"))
    return agg


def sync_lag_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from database insert (``created_at``) to the log record's time, per topic."""
    rows = unwrap(change_log(spark, data_dir))
    v = field(F.col("row"), "created_at")
    rows = rows.where(is_json_number(v))
    lag_us = F.unix_micros("timestamp").cast("double") - as_type(v, "double") * 1000.0
    lagged = rows.select(*LOG_POSITION, F.floor(lag_us / 1000.0).cast("long").alias("lag_ms")).dropDuplicates(LOG_POSITION)
    return lagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"), F.avg("lag_ms").alias("avg_lag_ms"))


def approx_distinct_keys_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per topic (relative std. error 0.5%)."""
    log = change_log(spark, data_dir)
    return log.groupBy("topic").agg(F.approx_count_distinct("key", 0.005).cast("long").alias("distinct_keys"))


def upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per (topic, key), the usable record with the highest offset winning."""
    return index_documents(spark, change_log(spark, data_dir), "upsert_sink", allow_tombstones=False)


def delete_on_null_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed documents where a null value deletes the key's document."""
    return index_documents(spark, change_log(spark, data_dir), "delete_on_null_sink", allow_tombstones=True)


def change_log_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log as a search index: one document per routed topic and insert time, the newest winning.

    Rows without a whole number as insert time can't be keyed; they are kept under ``outcome=rejected``.
    """
    out_dir = job_dir(spark, "change_log_index")
    rows = route_by_regex(unwrap(change_log(spark, data_dir)), ROUTE_PATTERN, ROUTE_REPLACEMENT)
    stamp = field(F.col("row"), KEY_FIELD)
    whole = is_json_number(stamp) & (as_type(stamp, "double") % 1 == 0)
    split = rows.select("topic", F.when(whole, as_type(stamp, "long").cast("string")).alias("key"), "value",
                        "partition", "offset", "timestamp")
    split = split.withColumn("outcome", F.when(F.col("key").isNull(), "rejected").otherwise("accepted"))
    split.write.partitionBy("outcome").parquet(f"{out_dir}/records")
    accepted = read_outcome(spark, f"{out_dir}/records", "accepted", split)
    keyed.write_changes(accepted, f"{out_dir}/documents", batch_id=0, partition_by=["topic"])
    documents = keyed.read_documents(spark, f"{out_dir}/documents", ["topic", "key"], DOCUMENT_ORDER)
    return documents.select("topic", "key", "value", "partition", "offset")


def keyless_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change record once, identified by topic + partition + offset."""
    log = change_log(spark, data_dir)
    docs = log.where(json_status(F.col("value")) == "object")
    doc_id = F.concat_ws("+", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    out = docs.select(doc_id.alias("doc_id"), "topic", "partition", "offset", "value")
    path = job_dir(spark, "keyless_sink")
    keyed.write_changes(out, path, batch_id=0, partition_by=["topic"])
    return spark.read.parquet(path).dropDuplicates(["doc_id"]).select("doc_id", "topic", "partition", "offset",
                                                                       "value")


def schemaless_field_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement documents stored as JSON text, queried for their top-level ``ppeak``."""
    log = change_log(spark, data_dir).where(F.col("topic") == topic_of("measure"))
    docs = index_documents(spark, log, "schemaless_field_query", allow_tombstones=False)
    v = field(object_fields(F.col("value")), "ppeak")
    return docs.select("key", F.when(is_json_number(v), as_type(v, "double")).alias("ppeak"))


def declared_measure_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement changes decoded into declared typed columns.

    A record whose value is no JSON object is left out; one with a field that does not convert stays, with
    null in its place.  Both are kept for inspection, under ``outcome=rejected`` and ``outcome=partial``.
    """
    log = change_log(spark, data_dir).where(F.col("topic") == topic_of("measure"))
    records = f"{job_dir(spark, 'declared_measure_stream')}/records"
    decoded = declared_records(log, MEASURE_COLUMNS)
    decoded.write.partitionBy("outcome").parquet(records)
    rows = read_outcome(spark, records, "converted", decoded).unionByName(read_outcome(spark, records, "partial", decoded))
    return rows.select("partition", "offset", *[name for name, _ in MEASURE_COLUMNS])


def declared_device_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device changes decoded into declared columns, including the measure id for the join."""
    log = change_log(spark, data_dir).where(F.col("topic") == topic_of("device"))
    rows = unwrap(log)
    return rows.select("partition", "offset", "timestamp", *decode_columns(rows, DEVICE_COLUMNS))


def infer_columns(rows: DataFrame, text: str = "_text") -> list[tuple[str, str]]:
    """Column names and types inferred from row maps: lower-cased names, in the order fields appear.

    A field's place is its average rank among the fields of a record, by first
    position in the record's original text.  Whole numbers become long, other
    numbers double, anything else string.  Only the schema (one row per field
    name) reaches the driver.
    """
    lowered = F.lower(F.col(text))

    def position(k: Column) -> Column:
        return F.instr(lowered, F.concat(F.lit('"'), F.lower(k), F.lit('"')))

    staged = rows.select(F.transform(F.map_keys("row"), position).alias("_pos"),
                         F.explode(F.map_entries("row")).alias("_e"), lowered.alias("_t"))
    named = staged.select(
        F.lower(F.col("_e.key")).alias("name"),
        F.schema_of_variant(F.col("_e.value")).alias("t"),
        F.size(F.filter("_pos", lambda q: q < F.instr(F.col("_t"), F.concat(
            F.lit('"'), F.lower(F.col("_e.key")), F.lit('"'))))).alias("rank"))
    kinds = named.groupBy("name").agg(
        F.max(F.when(F.col("t").rlike(r"\A(FLOAT|DOUBLE|DECIMAL.*)\z"), 1).otherwise(0)).alias("frac"),
        F.max(F.when(F.col("t").rlike(r"\A(VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)\z"), 0)
              .otherwise(1)).alias("other"),
        F.avg("rank").alias("rank"))
    out = []
    for r in kinds.orderBy("rank", "name").collect():
        if r["other"]:
            out.append((r["name"], "string"))
        elif r["frac"]:
            out.append((r["name"], "double"))
        else:
            out.append((r["name"], "long"))
    return out


def inferred_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes decoded with columns inferred from the data."""
    log = change_log(spark, data_dir).where(F.col("topic") == topic_of("device_status"))
    rows = unwrap(log.withColumn("_text", F.col("value")))
    columns = infer_columns(rows)
    return rows.select("partition", "offset", *decode_columns(rows, columns))


def telemetry_cdc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every telemetry row after applying inserts, updates and deletes by id."""
    out_dir = job_dir(spark, "telemetry_cdc_merge")
    changes = row_changes(change_log(spark, data_dir), id_field_by_topic())
    # One parse: skipped records and row changes are written once, split by outcome.
    split = changes.withColumn("outcome", F.when(F.col("change").isNull(), "skipped").otherwise("merged"))
    split = split.select(*LOG_COLUMNS, "row_id", "change", "doc", "outcome")
    split.write.partitionBy("outcome").parquet(f"{out_dir}/records")
    merged = read_outcome(spark, f"{out_dir}/records", "merged", split).select(
        "topic", "row_id", F.col("doc").alias("value"), "partition", "offset", "timestamp")
    keyed.write_changes(merged, f"{out_dir}/state", batch_id=0, partition_by=["topic"])
    state = keyed.read_documents(spark, f"{out_dir}/state", ["topic", "row_id"], DOCUMENT_ORDER)
    return state.select("topic", "row_id", "value")


# ---- equivalent SQL (DuckDB over tables registered as views under their names) -----------------

_STATUS_SQL = """CASE WHEN value IS NULL THEN 'tombstone'
                  WHEN NOT json_valid(value) THEN 'not_json'
                  WHEN json_type(value::JSON) = 'OBJECT' THEN 'object'
                  ELSE 'not_object' END"""

CHANGE_QUARANTINE_SQL = f"""
WITH s AS (SELECT topic, "partition", "offset", {_STATUS_SQL} AS st FROM change_log)
SELECT topic, "partition", "offset",
       CASE st WHEN 'object' THEN 'accepted' WHEN 'tombstone' THEN 'tombstone' ELSE 'rejected' END AS status,
       CASE WHEN st IN ('not_json', 'not_object') THEN st END AS reason
FROM s"""

TOPIC_HOURLY_VOLUME_SQL = f"""
WITH s AS (SELECT topic, date_trunc('hour', "timestamp") AS hour, value, {_STATUS_SQL} AS st FROM change_log),
     d AS (SELECT *, CASE WHEN st = 'object'
                          THEN coalesce(json_type(value, '$.op') = 'VARCHAR' AND json_exists(value, '$.after')
                                        AND value->>'$.op' = 'd', false)
                          ELSE false END AS is_delete
           FROM s)
SELECT topic, hour, count(*) AS records,
       count(*) FILTER (WHERE st = 'tombstone') AS tombstones,
       count(*) FILTER (WHERE st IN ('not_json', 'not_object')) AS unparseable,
       count(*) FILTER (WHERE is_delete) AS deletes
FROM d GROUP BY topic, hour"""

KEYLESS_SINK_SQL = f"""
SELECT DISTINCT topic || '+' || "partition" || '+' || "offset" AS doc_id, topic, "partition", "offset", value
FROM change_log WHERE {_STATUS_SQL} = 'object'"""

UPSERT_SINK_SQL = f"""
SELECT topic, key, value, "partition", "offset" FROM change_log
WHERE key IS NOT NULL AND {_STATUS_SQL} = 'object'
QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) = 1"""

DELETE_ON_NULL_SINK_SQL = f"""
SELECT topic, key, value, "partition", "offset" FROM change_log
WHERE key IS NOT NULL AND {_STATUS_SQL} IN ('object', 'tombstone')
QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) = 1
    AND value IS NOT NULL"""

ROUTE_TOPICS_SQL = """
SELECT key, value, regexp_replace(topic, '^(.*)$', 'postgres_debezium_\\1') AS topic, "partition", "offset",
       "timestamp"
FROM change_log"""

# Change rows unwrapped, one per log position: envelopes replaced by "after", deletes dropped.
_UNWRAPPED_SQL = f"""
d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
      FROM change_log),
s AS (SELECT *, {_STATUS_SQL} AS st FROM d),
o AS (SELECT *, CASE WHEN st = 'object' THEN value::JSON END AS j FROM s WHERE st = 'object'),
e AS (SELECT *, coalesce(json_type(j, '$.op') = 'VARCHAR' AND json_exists(j, '$.after'), false) AS env FROM o),
u AS (SELECT topic, "partition", "offset", "timestamp", CASE WHEN env THEN j->'$.after' ELSE j END AS r
      FROM e WHERE NOT env OR j->>'$.op' <> 'd'),
rows AS (SELECT * FROM u WHERE json_type(r) = 'OBJECT')"""

SYNC_LAG_BY_TOPIC_SQL = f"""
WITH {_UNWRAPPED_SQL},
lags AS (SELECT topic, CAST(floor((epoch_us("timestamp") - CAST(r->>'$.created_at' AS DOUBLE) * 1000) / 1000)
                            AS BIGINT) AS lag_ms
         FROM rows WHERE json_type(r, '$.created_at') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT topic, count(*) AS records, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms, avg(lag_ms) AS avg_lag_ms
FROM lags GROUP BY topic"""

CREATED_AT_KEY_COLLISIONS_SQL = f"""
WITH {_UNWRAPPED_SQL},
keyed AS (SELECT topic, CAST(TRY_CAST(r->>'$.created_at' AS DOUBLE) AS BIGINT) AS k FROM rows
          WHERE json_exists(r, '$.created_at')),
per_key AS (SELECT topic, k, count(*) AS n FROM keyed WHERE k IS NOT NULL GROUP BY ALL)
SELECT topic, sum(n) AS records, count(*) AS distinct_keys, sum(n) - count(*) AS collapsed, max(n) AS largest_group
FROM per_key GROUP BY topic"""


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "change_quarantine",
    "unwrap_changes",
    "route_topics",
    "key_from_value_field",
    "created_at_key_collisions",
    "topic_hourly_volume",
    "sync_lag_by_topic",
    "approx_distinct_keys_per_topic",
    "upsert_sink",
    "delete_on_null_sink",
    "change_log_index",
    "keyless_sink",
    "schemaless_field_query",
    "declared_measure_stream",
    "declared_device_stream",
    "inferred_status_stream",
    "telemetry_cdc_merge",
)
