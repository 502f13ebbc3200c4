"""Ventilator telemetry jobs over the five relational tables.

The tables form a star by convention: each device report names a measure,
a status, ventilation settings and an alarm profile.  Only ``measure_id`` is a
real primary key; the other ids may repeat, in which case the row with the
latest ``created_at`` describes the id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timecols import millis_to_ntz, ntz_epoch_micros, ntz_hour
from logweave.operators.joins import interval_left_join, look_up, prefixed
from logweave.operators.latest import latest_by_key
from logweave.operators.ordered import previous_values, running_max_before
from logweave.operators.records import extract_key_field, route_by_regex, value_to_key
from logweave.operators.sizing import checked_join
from logweave.plans.logs import PLANNING_SAMPLE
from logweave.session import job_dir
from logweave.sinks import keyed
from logweave.sinks.logs import write_log
from logweave.sources.ingest import TimestampPoller, bulk_copy, poll_increasing_id, row_json
from logweave.sources.tables import MEASURE_VALUES, TABLE_NAMES, TELEMETRY_TABLES, read_table
from logweave.streaming.avro_copy import copy_to_avro, read_avro

JOIN_WINDOW = dt.timedelta(hours=1)   # device and measure rows match when this close in time
FAULT = -999.0                        # sensor-fault sentinel in measurements
TOPIC_PREFIX = "pg_topic_"            # topic of a table's records: prefix + table name
SYNC_PREFIX = "postgres_debezium_"    # routed topic prefix of the document sync
TEXT_LIMIT = 100                      # declared varchar length of device text columns
DEVICE_DEFAULTS = {"device_id": "abcd", "device_name": "Unknown Name"}

# Alarm checks: (limit column, measured column, breach when the value is "below" or "above" the limit).
ALARM_CHECKS = [
    ("vtimin", "vti", "below"), ("vtimax", "vti", "above"),
    ("vtemin", "vte", "below"), ("vtemax", "vte", "above"),
    ("mvimin", "mvi", "below"), ("mvimax", "mvi", "above"),
    ("mvemin", "mve", "below"), ("mvemax", "mve", "above"),
    ("rr_min", "rr", "below"), ("rr_max", "rr", "above"),
    ("fio2min", "fio2", "below"), ("fio2max", "fio2", "above"),
    ("etco2min", "etco2", "below"), ("etco2max", "etco2", "above"),
    ("ppeak", "ppeak", "above"), ("pplatmax", "pplat", "above"), ("fico2max", "finco2", "above"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def latest_per_id(df: DataFrame, id_column: str) -> DataFrame:
    """One row per non-null id: the row with the latest ``created_at`` (ties by the other values)."""
    rest = [c for c in df.columns if c != id_column]
    return latest_by_key(df.where(F.col(id_column).isNotNull()), [id_column], ["created_at", *rest], rest)


def device_measure_pairs(device: DataFrame, measure: DataFrame, within: dt.timedelta = JOIN_WINDOW) -> DataFrame:
    """Device reports left-joined to the measurement they name within ``within``; 18 columns."""
    left = device.select("device_id", "device_name", F.col("measure_id").alias("d_measure_id"),
                         F.col("created_at").alias("_d_created_at"))
    right = prefixed(measure, "m_")
    joined = interval_left_join(left, right, "d_measure_id", "m_measure_id", "_d_created_at", "m_created_at", within)
    return joined.select("device_id", "device_name", "d_measure_id", *right.columns)


# ---- jobs: joins and device views -------------------------------------------------------------

def device_measure_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device report with the measurement it names when stamped at most an hour apart."""
    return device_measure_pairs(table(spark, data_dir, "device"), table(spark, data_dir, "measure"))


def device_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device id, how many reports found their measurement within the join window."""
    pairs = device_measure_pairs(table(spark, data_dir, "device"), table(spark, data_dir, "measure"))
    agg = pairs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("m_measure_id").alias("matched"))
    return agg.select("device_id", "reports", "matched", (F.col("reports") - F.col("matched")).alias("unmatched"))


def device_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's latest report with its status, ventilation settings and alarm limits."""
    device = table(spark, data_dir, "device").where(F.col("device_id").isNotNull() & F.col("created_at").isNotNull())
    latest = latest_by_key(
        device, ["device_id"],
        ["created_at", "measure_id", "status_id", "ventilation_settings_id", "alarm_settings_id", "device_name"],
        ["device_name", "created_at", "measure_id", "status_id", "ventilation_settings_id", "alarm_settings_id"])
    status = latest_per_id(table(spark, data_dir, "device_status"), "status_id").select(
        "status_id", "ventilatormode", "ventilatorstate")
    settings = latest_per_id(table(spark, data_dir, "ventilationsettings"), "ventilation_settings_id").select(
        "ventilation_settings_id", "vt", "peep", "fio2")
    alarms = latest_per_id(table(spark, data_dir, "alarmssettings"), "alarm_settings_id").select(
        "alarm_settings_id", F.col("ppeak").alias("ppeak_limit"))
    out = latest
    for named, id_column in ((status, "status_id"), (settings, "ventilation_settings_id"), (alarms, "alarm_settings_id")):
        out = look_up(out, named, id_column, "device_id")
    return out.select("device_id", "device_name", "created_at", "measure_id", "ventilatormode", "ventilatorstate",
                      "vt", "peep", "fio2", "ppeak_limit")


def measure_alarm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device measurements outside the alarm limits of the report's alarm profile."""
    device = table(spark, data_dir, "device").where(
        F.col("measure_id").isNotNull() & F.col("alarm_settings_id").isNotNull()).select(
        "device_id", "measure_id", "alarm_settings_id", "created_at")
    measure = table(spark, data_dir, "measure").select("measure_id", *MEASURE_VALUES)
    limits = latest_per_id(table(spark, data_dir, "alarmssettings"), "alarm_settings_id")
    limits = limits.select("alarm_settings_id", *[F.col(c).alias("lim_" + c) for c, _, _ in ALARM_CHECKS])
    rows = checked_join(device.join(measure, "measure_id", "inner"), limits, "alarm_settings_id", "inner")
    checks = []
    for limit, value, side in ALARM_CHECKS:
        v, lim = F.col(value), F.col("lim_" + limit)
        breach = (v < lim) if side == "below" else (v > lim)
        breach = v.isNotNull() & lim.isNotNull() & (v != F.lit(FAULT)) & breach
        checks.append(F.struct(F.lit(limit).alias("alarm"), v.alias("value"), lim.alias("limit_value"),
                               breach.alias("breach")))
    flagged = rows.select("device_id", "measure_id", "created_at",
                          F.explode(F.filter(F.array(*checks), lambda c: c["breach"])).alias("c"))
    return flagged.select("device_id", "measure_id", "created_at", F.col("c.alarm").alias("alarm"),
                          F.col("c.value").alias("value"), F.col("c.limit_value").alias("limit_value"))


def device_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of ventilation-settings and alarm-profile switches per device."""
    device = table(spark, data_dir, "device").where(F.col("device_id").isNotNull() & F.col("created_at").isNotNull())
    cols = ["ventilation_settings_id", "alarm_settings_id"]
    seq = previous_values(device.select("device_id", "created_at", *cols), ["device_id"],
                          ["created_at", *cols], ntz_epoch_micros(F.col("created_at")), cols,
                          sample_fraction=PLANNING_SAMPLE)
    changed = F.col("_has_prev") & (
        ~F.col("prev_ventilation_settings_id").eqNullSafe(F.col("ventilation_settings_id"))
        | ~F.col("prev_alarm_settings_id").eqNullSafe(F.col("alarm_settings_id")))
    return seq.where(changed).select(
        "device_id", "created_at",
        F.col("prev_ventilation_settings_id").alias("old_ventilation_settings_id"),
        F.col("ventilation_settings_id").alias("new_ventilation_settings_id"),
        F.col("prev_alarm_settings_id").alias("old_alarm_settings_id"),
        F.col("alarm_settings_id").alias("new_alarm_settings_id"))


# ---- jobs: measurement figures ----------------------------------------------------------------

def _valid(column: str) -> Column:
    return F.when(F.col(column) != F.lit(FAULT), F.col(column))


def measure_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts and averages of key measurements, ignoring nulls and sensor faults."""
    m = table(spark, data_dir, "measure").where(F.col("created_at").isNotNull())
    return m.groupBy(ntz_hour(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(_valid(c)).alias(f"avg_{c}") for c in ("ppeak", "rr", "fio2", "etco2")])


def measure_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of every measurement, in one pass."""
    m = table(spark, data_dir, "measure")
    aggs = []
    for c in MEASURE_VALUES:
        aggs += [F.count(_valid(c)).alias(f"n_{c}"),
                 F.percentile_approx(_valid(c), [0.5, 0.95, 0.99], accuracy).alias(f"q_{c}")]
    one = m.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"), F.col(f"q_{c}").alias("q"))
                     for c in MEASURE_VALUES])
    out = one.select(F.explode(rows).alias("r"))
    return out.select(F.col("r.column_name").alias("column_name"), F.col("r.n").alias("n"),
                      F.col("r.q")[0].alias("q50"), F.col("r.q")[1].alias("q95"), F.col("r.q")[2].alias("q99"))


# ---- jobs: validation and loading --------------------------------------------------------------

def duplicate_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used by more than one row, and rows without an id, per table."""
    parts = []
    for name in ("measure", "device_status", "ventilationsettings", "alarmssettings"):
        id_col, _ = TELEMETRY_TABLES[name]
        ids = table(spark, data_dir, name).select(F.col(id_col).cast("long").alias("id"))
        counted = ids.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.where(F.col("id").isNull() | (F.col("rows") > 1)).select(
            F.lit(name).alias("table_name"), "id",
            F.when(F.col("id").isNull(), "null").otherwise("duplicate").alias("reason"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overlong_reason(limit: int = TEXT_LIMIT) -> Column:
    return (F.when(F.char_length("device_id") > limit, F.lit("device_id_too_long"))
            .when(F.char_length("device_name") > limit, F.lit("device_name_too_long")))


def load_device_table(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    """Insert device rows into a typed table with column defaults; returns the table.

    The six given columns are named explicitly, so ``created_at`` takes its
    default: one load instant for the whole insert.  Rows with text over the
    declared length must be removed beforehand (the insert would fail).
    """
    name = "device_" + uuid.uuid4().hex[:16]
    spark.sql(f"""
        CREATE TABLE {name} (
            device_id VARCHAR({TEXT_LIMIT}) DEFAULT '{DEVICE_DEFAULTS["device_id"]}',
            device_name VARCHAR({TEXT_LIMIT}) DEFAULT '{DEVICE_DEFAULTS["device_name"]}',
            status_id BIGINT, measure_id BIGINT, ventilation_settings_id BIGINT, alarm_settings_id BIGINT,
            created_at TIMESTAMP DEFAULT current_timestamp())
        USING parquet LOCATION '{location}'""")
    view = name + "_input"
    rows.createOrReplaceTempView(view)
    spark.sql(f"""
        INSERT INTO {name} (device_id, device_name, status_id, measure_id, ventilation_settings_id,
                            alarm_settings_id)
        SELECT device_id, device_name, status_id, measure_id, ventilation_settings_id, alarm_settings_id
        FROM {view}""")
    spark.catalog.dropTempView(view)
    schema = spark.table(name).schema
    spark.sql(f"DROP TABLE {name}")     # the rows stay at their location
    return spark.read.schema(schema).parquet(location)


def load_device_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device rows loaded into the typed table; overlong text refused and reported."""
    out_dir = job_dir(spark, "load_device_defaults")
    device = table(spark, data_dir, "device")
    checked = device.withColumn("reason", overlong_reason())
    write_log(checked.where(F.col("reason").isNotNull()), f"{out_dir}/refused")
    loaded = load_device_table(spark, checked.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/table")
    return loaded.select("device_id", "device_name", "status_id", "measure_id", "ventilation_settings_id",
                         "alarm_settings_id", "created_at")


def device_varchar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device rows with text over 100 characters; the other rows are loaded into the typed table."""
    out_dir = job_dir(spark, "device_varchar_check")
    checked = table(spark, data_dir, "device").withColumn("reason", overlong_reason())
    load_device_table(spark, checked.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/table")
    return checked.where(F.col("reason").isNotNull()).select("device_id", "device_name", "created_at", "reason")


# ---- jobs: encodings ---------------------------------------------------------------------------

def json_log_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurement table as a log of JSON values keyed by id."""
    m = table(spark, data_dir, "measure")
    _, columns = TELEMETRY_TABLES["measure"]
    return m.select(F.lit(TOPIC_PREFIX + "measure").alias("topic"), F.col("measure_id").cast("string").alias("key"),
                    row_json(m, columns).alias("value"))


def json_log_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements encoded to JSON values and decoded back with the table's own schema."""
    encoded = json_log_encode(spark, data_dir)
    schema = "measure_id long, " + ", ".join(f"{c} double" for c in MEASURE_VALUES) + ", created_at long"
    decoded = encoded.select(F.from_json("value", schema).alias("r")).select("r.*")
    return decoded.withColumn("created_at", millis_to_ntz(F.col("created_at")))


def avro_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device rows streamed into an Avro copy and read back unchanged."""
    out_dir = job_dir(spark, "avro_transcode")
    copy_to_avro(spark, f"{data_dir}/device.parquet", f"{out_dir}/avro", f"{out_dir}/checkpoint")
    return read_avro(spark, f"{out_dir}/avro", TELEMETRY_TABLES["device"][1])


# ---- jobs: ingestion ---------------------------------------------------------------------------

def telemetry_ingest_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """One insert-time poll of the five tables, from a stored mark of 2025-03-10 to 2025-03-20."""
    out_dir = job_dir(spark, "telemetry_ingest_poll")
    poller = TimestampPoller(spark, data_dir, TABLE_NAMES, TOPIC_PREFIX, f"{out_dir}/log", f"{out_dir}/state")
    poller.marks = {t: dt.datetime(2025, 3, 10) for t in TABLE_NAMES}
    poller.poll(1, dt.datetime(2025, 3, 20))
    return poller.read_log().select("topic", "created_at", "value")


def ingest_poll_sequence(spark: SparkSession, data_dir: str, polls: int = 31) -> DataFrame:
    """Daily polls through March 2025, each resuming from the marks the previous poll stored."""
    out_dir = job_dir(spark, "ingest_poll_sequence")
    start = dt.datetime(2025, 3, 1)
    poller = TimestampPoller(spark, data_dir, TABLE_NAMES, TOPIC_PREFIX, f"{out_dir}/log", f"{out_dir}/state")
    poller.catch_up(1, [start + dt.timedelta(days=k) for k in range(1, polls + 1)])
    return poller.read_log().select(F.col("poll").cast("int").alias("poll"), "topic", "created_at")


def ingest_incrementing_poll(spark: SparkSession, data_dir: str, mark: int = 5000) -> DataFrame:
    """Measurements with an id above the stored mark; the new mark is stored after the write."""
    out_dir = job_dir(spark, "ingest_incrementing_poll")
    obs = Observation("incrementing_poll")
    rows = poll_increasing_id(table(spark, data_dir, "measure"), "measure_id", mark)
    rows.observe(obs, F.max("measure_id").alias("new_mark")).write.mode("errorifexists").parquet(f"{out_dir}/log")
    new_mark = obs.get.get("new_mark")
    new_mark = mark if new_mark is None else int(new_mark)
    spark.createDataFrame([(mark, new_mark)], "mark long, new_mark long").write.mode("overwrite").parquet(
        f"{out_dir}/mark")
    written = spark.read.parquet(f"{out_dir}/log")
    return written.select(*rows.columns, F.lit(new_mark).cast("long").alias("new_mark"))


def ingest_bulk_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole of each table copied into its log topic."""
    return bulk_copy(spark, data_dir, TABLE_NAMES, TOPIC_PREFIX)


def telemetry_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed document table per telemetry table, keyed by insert time (epoch ms)."""
    out_dir = job_dir(spark, "telemetry_table_sync")
    poller = TimestampPoller(spark, data_dir, TABLE_NAMES, TOPIC_PREFIX, f"{out_dir}/log", f"{out_dir}/state")
    poller.marks = dict.fromkeys(TABLE_NAMES, dt.datetime(1, 1, 1))
    poller.poll(1, dt.datetime(9999, 12, 31, 23, 59, 59, 999999))
    records = poller.read_log().drop("poll")
    routed = route_by_regex(records, "(.*)", SYNC_PREFIX + "$1")
    keyed_rows = extract_key_field(value_to_key(routed, [F.unix_millis("created_at").alias("created_at")]),
                                   "created_at")
    docs = keyed_rows.select("topic", F.col("key").cast("string").alias("key"), "created_at", "value")
    keyed.write_changes(docs, f"{out_dir}/documents", batch_id=0, partition_by=["topic"])
    current = keyed.read_documents(spark, f"{out_dir}/documents", ["topic", "key"], ["value"])
    return current.select("topic", "key", "created_at", "value")


def late_measure_drops(spark: SparkSession, data_dir: str, grace: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Measurements that reach the device join after their window and its grace period have closed.

    Time in a log partition has come as far as the latest stamp among the device and measurement
    records that arrived there before.  A measurement's window closes one hour after its own stamp,
    plus ``grace``; ``behind_ms`` tells by how much it missed that.
    """
    columns = ["arrival", "partition", "timestamp"]
    measures = spark.read.parquet(f"{data_dir}/measure_arrivals.parquet").select(*columns, "measure_id", F.lit(True).alias("is_measure"))
    devices = spark.read.parquet(f"{data_dir}/device_arrivals.parquet").select(
        *columns, F.lit(None).cast("long").alias("measure_id"), F.lit(False).alias("is_measure"))
    arrivals = running_max_before(measures.unionByName(devices), ["partition"], F.col("arrival"), F.col("timestamp"),
                                  "stream_time", sample_fraction=PLANNING_SAMPLE)
    open_us = (JOIN_WINDOW + grace) // dt.timedelta(microseconds=1)
    late = arrivals.withColumn("behind_us", F.unix_micros("stream_time") - F.unix_micros("timestamp") - F.lit(open_us))
    return late.where("is_measure and behind_us > 0").select(
        "arrival", "partition", "measure_id", "timestamp", F.expr("behind_us div 1000").alias("behind_ms"))


def join_gap_histogram(spark: SparkSession, data_dir: str, bucket_minutes: int = 15) -> DataFrame:
    """How far apart device reports and the measurement they name are stamped.

    Every device report whose measure id exists is paired with that measurement
    (ids are unique in ``measure``, so the equi-join has no fan-out).  The signed
    gap ``measure.created_at - device.created_at`` is counted in
    ``bucket_minutes``-wide bins; ``within_window`` marks bins that lie entirely
    inside the one-hour join window.  The counts show how many matches a
    different window would gain or lose.
    """
    device = table(spark, data_dir, "device").where(
        F.col("measure_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "measure_id", F.col("created_at").alias("d_at"))
    measure = table(spark, data_dir, "measure").where(F.col("created_at").isNotNull()).select(
        "measure_id", F.col("created_at").alias("m_at"))
    gap_us = ntz_epoch_micros(F.col("m_at")) - ntz_epoch_micros(F.col("d_at"))
    width_us = bucket_minutes * 60 * 1_000_000
    bins = device.join(measure, "measure_id", "inner").select(F.floor(gap_us / width_us).cast("long").alias("bin"))
    counts = bins.groupBy("bin").agg(F.count(F.lit(1)).alias("pairs"))
    window_us = int(JOIN_WINDOW.total_seconds() * 1_000_000)
    return counts.select(
        (F.col("bin") * bucket_minutes).alias("gap_from_minutes"),
        ((F.col("bin") + 1) * bucket_minutes).alias("gap_to_minutes"),
        "pairs",
        ((F.col("bin") * width_us >= -window_us) & ((F.col("bin") + 1) * width_us <= window_us)).alias(
            "within_window"),
    )


def measure_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sensor health: per measurement column, rows, fault sentinels (-999.0) and nulls.

    One aggregation per hour computes every column's counts at once; the wide
    row is then unfolded into one row per column without another shuffle.
    """
    m = table(spark, data_dir, "measure").where(F.col("created_at").isNotNull())
    aggs = []
    for c in MEASURE_VALUES:
        aggs += [F.count(F.when(F.col(c) == F.lit(FAULT), 1)).alias(f"f_{c}"),
                 F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}")]
    hourly = m.groupBy(ntz_hour(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), *aggs)
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"f_{c}").alias("faults"),
                                    F.col(f"n_{c}").alias("nulls")) for c in MEASURE_VALUES])
    out = hourly.select("hour", "rows", F.explode(per_column).alias("c"))
    return out.select("hour", "c.column_name", "rows", "c.faults", "c.nulls")


def device_report_gaps(spark: SparkSession, data_dir: str, silence: dt.timedelta = JOIN_WINDOW) -> DataFrame:
    """Per device, how regularly it reports: report count, first and last time, longest silence.

    Consecutive reports are taken in ``created_at`` order (rows without id or
    time are ignored).  ``silences`` counts gaps longer than ``silence`` (by
    default the one-hour join window, beyond which reports lose their
    measurements).  A device with one report has null ``max_gap_seconds``.
    """
    device = table(spark, data_dir, "device").where(F.col("device_id").isNotNull() & F.col("created_at").isNotNull())
    seq = previous_values(device.select("device_id", "created_at"), ["device_id"], ["created_at"],
                          ntz_epoch_micros(F.col("created_at")), ["created_at"], sample_fraction=PLANNING_SAMPLE)
    gap = F.when(F.col("_has_prev"), (ntz_epoch_micros(F.col("created_at"))
                                      - ntz_epoch_micros(F.col("prev_created_at"))) / 1_000_000)
    return seq.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("created_at").alias("first_report"),
        F.max("created_at").alias("last_report"),
        F.max(gap).alias("max_gap_seconds"),
        F.count(F.when(gap > silence.total_seconds(), 1)).alias("silences"))


# ---- equivalent SQL (DuckDB over tables registered as views under their names) -----------------

_MEASURE_COLUMNS = ["measure_id", *MEASURE_VALUES, "created_at"]

DEVICE_MEASURE_JOIN_SQL = f"""
SELECT d.device_id, d.device_name, d.measure_id AS d_measure_id,
       {", ".join(f"m.{c} AS m_{c}" for c in _MEASURE_COLUMNS)}
FROM device d LEFT JOIN measure m
  ON d.measure_id = m.measure_id
 AND m.created_at BETWEEN d.created_at - INTERVAL 1 HOUR AND d.created_at + INTERVAL 1 HOUR"""

DEVICE_JOIN_COVERAGE_SQL = f"""
WITH pairs AS ({DEVICE_MEASURE_JOIN_SQL})
SELECT device_id, count(*) AS reports, count(m_measure_id) AS matched,
       count(*) - count(m_measure_id) AS unmatched
FROM pairs GROUP BY device_id"""

MEASURE_HOURLY_AVERAGES_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, count(*) AS rows,
       {", ".join(f"avg(CASE WHEN {c} <> {FAULT} THEN {c} END) AS avg_{c}" for c in ("ppeak", "rr", "fio2", "etco2"))}
FROM measure WHERE created_at IS NOT NULL GROUP BY 1"""

DUPLICATE_ID_CHECK_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, CAST({TELEMETRY_TABLES[name][0]} AS BIGINT) AS id,
       CASE WHEN {TELEMETRY_TABLES[name][0]} IS NULL THEN 'null' ELSE 'duplicate' END AS reason, count(*) AS rows
FROM {name} GROUP BY {TELEMETRY_TABLES[name][0]}
HAVING {TELEMETRY_TABLES[name][0]} IS NULL OR count(*) > 1"""
    for name in ("measure", "device_status", "ventilationsettings", "alarmssettings"))

DEVICE_VARCHAR_CHECK_SQL = f"""
SELECT device_id, device_name, created_at,
       CASE WHEN length(device_id) > {TEXT_LIMIT} THEN 'device_id_too_long' ELSE 'device_name_too_long' END AS reason
FROM device WHERE length(device_id) > {TEXT_LIMIT} OR length(device_name) > {TEXT_LIMIT}"""

DEVICE_SETTING_CHANGES_SQL = """
WITH seq AS (
  SELECT device_id, created_at, ventilation_settings_id AS vs, alarm_settings_id AS al,
         lag(ventilation_settings_id) OVER w AS pvs, lag(alarm_settings_id) OVER w AS pal,
         row_number() OVER w AS pos
  FROM device WHERE device_id IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY created_at, ventilation_settings_id NULLS FIRST,
                                                alarm_settings_id NULLS FIRST))
SELECT device_id, created_at, pvs AS old_ventilation_settings_id, vs AS new_ventilation_settings_id,
       pal AS old_alarm_settings_id, al AS new_alarm_settings_id
FROM seq WHERE pos > 1 AND (pvs IS DISTINCT FROM vs OR pal IS DISTINCT FROM al)"""

MEASURE_ALARM_CHECK_SQL = "WITH rows AS (" + f"""
  SELECT d.device_id, d.measure_id, d.created_at, m.*, {", ".join(f"a.{c} AS lim_{c}" for c, _, _ in ALARM_CHECKS)}
  FROM device d JOIN measure m ON d.measure_id = m.measure_id
  JOIN (SELECT * FROM alarmssettings WHERE alarm_settings_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY alarm_settings_id ORDER BY created_at DESC NULLS LAST) = 1) a
    ON d.alarm_settings_id = a.alarm_settings_id)
""" + " UNION ALL ".join(f"""
SELECT device_id, measure_id, created_at, '{limit}' AS alarm, {value} AS value, lim_{limit} AS limit_value
FROM rows WHERE {value} IS NOT NULL AND lim_{limit} IS NOT NULL AND {value} <> {FAULT}
  AND {value} {'<' if side == 'below' else '>'} lim_{limit}""" for limit, value, side in ALARM_CHECKS)

INGEST_INCREMENTING_POLL_SQL = """
SELECT *, max(measure_id) OVER () AS new_mark FROM measure WHERE measure_id > 5000"""

INGEST_POLL_SEQUENCE_SQL = " UNION ALL ".join(f"""
SELECT CAST(greatest(1, floor(epoch(created_at - TIMESTAMP '2025-03-01') / 86400) + 1) AS INTEGER) AS poll,
       '{TOPIC_PREFIX}{name}' AS topic, timezone('UTC', created_at) AS created_at
FROM {name} WHERE created_at < TIMESTAMP '2025-04-01'""" for name in TABLE_NAMES)

JSON_LOG_ROUND_TRIP_SQL = f"""
SELECT {", ".join(["measure_id", *MEASURE_VALUES])}, date_trunc('millisecond', created_at) AS created_at FROM measure"""


JOIN_GAP_HISTOGRAM_SQL = """
WITH pairs AS (
  SELECT floor((epoch_us(m.created_at) - epoch_us(d.created_at)) / (15 * 60 * 1000000)) AS bin
  FROM device d JOIN measure m ON d.measure_id = m.measure_id
  WHERE d.created_at IS NOT NULL AND m.created_at IS NOT NULL)
SELECT CAST(bin * 15 AS BIGINT) AS gap_from_minutes, CAST((bin + 1) * 15 AS BIGINT) AS gap_to_minutes,
       count(*) AS pairs, bin * 15 >= -60 AND (bin + 1) * 15 <= 60 AS within_window
FROM pairs GROUP BY bin
"""

_LATEST_SQL = "QUALIFY row_number() OVER (PARTITION BY {id} ORDER BY created_at DESC NULLS LAST, {rest}) = 1"


def _latest_sql(name: str) -> str:
    id_col, columns = TELEMETRY_TABLES[name]
    rest = ", ".join(f"{c} DESC NULLS LAST" for c in columns if c not in (id_col, "created_at"))
    return f"SELECT * FROM {name} WHERE {id_col} IS NOT NULL " + _LATEST_SQL.format(id=id_col, rest=rest)


DEVICE_SNAPSHOT_SQL = f"""
WITH latest AS (
  SELECT * FROM device WHERE device_id IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY created_at DESC, measure_id DESC NULLS LAST,
                             status_id DESC NULLS LAST, ventilation_settings_id DESC NULLS LAST,
                             alarm_settings_id DESC NULLS LAST, device_name DESC NULLS LAST) = 1),
     s AS ({_latest_sql("device_status")}),
     v AS ({_latest_sql("ventilationsettings")}),
     a AS ({_latest_sql("alarmssettings")})
SELECT l.device_id, l.device_name, l.created_at, l.measure_id, s.ventilatormode, s.ventilatorstate,
       v.vt, v.peep, v.fio2, a.ppeak AS ppeak_limit
FROM latest l LEFT JOIN s ON l.status_id = s.status_id
LEFT JOIN v ON l.ventilation_settings_id = v.ventilation_settings_id
LEFT JOIN a ON l.alarm_settings_id = a.alarm_settings_id"""


MEASURE_FAULT_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT date_trunc('hour', created_at) AS hour, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} = {FAULT}) AS faults, count(*) FILTER (WHERE {c} IS NULL) AS nulls
FROM measure WHERE created_at IS NOT NULL GROUP BY 1""" for c in MEASURE_VALUES)

DEVICE_REPORT_GAPS_SQL = """
WITH seq AS (
  SELECT device_id, created_at,
         (epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY device_id ORDER BY created_at)))
           / 1000000 AS gap
  FROM device WHERE device_id IS NOT NULL AND created_at IS NOT NULL)
SELECT device_id, count(*) AS reports, min(created_at) AS first_report, max(created_at) AS last_report,
       max(gap) AS max_gap_seconds, count(*) FILTER (WHERE gap > 3600) AS silences
FROM seq GROUP BY device_id"""


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "device_measure_join",
    "device_join_coverage",
    "device_snapshot",
    "measure_alarm_check",
    "device_setting_changes",
    "measure_hourly_averages",
    "measure_quantiles",
    "duplicate_id_check",
    "load_device_defaults",
    "device_varchar_check",
    "json_log_encode",
    "json_log_round_trip",
    "avro_transcode",
    "telemetry_ingest_poll",
    "ingest_poll_sequence",
    "ingest_incrementing_poll",
    "ingest_bulk_copy",
    "telemetry_table_sync",
    "late_measure_drops",
    "join_gap_histogram",
    "measure_fault_counts",
    "device_report_gaps",
)

LATE_MEASURE_DROPS_SQL = """
WITH arrivals AS (
  SELECT arrival, partition, timestamp, measure_id, true AS is_measure FROM measure_arrivals
  UNION ALL
  SELECT arrival, partition, timestamp, NULL, false FROM device_arrivals
), timed AS (
  SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY arrival
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM arrivals
)
SELECT arrival, partition, measure_id, timestamp,
       (epoch_us(stream_time) - epoch_us(timestamp) - 4500000000) // 1000 AS behind_ms
FROM timed WHERE is_measure AND stream_time > timestamp + INTERVAL 75 MINUTE"""
