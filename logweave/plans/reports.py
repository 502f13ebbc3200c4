"""Device reports in full: searchable documents, alarm episodes and hours in each ventilation mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timecols import ntz_epoch_micros, ntz_epoch_millis
from logweave.operators.joins import look_up
from logweave.operators.latest import latest_by_key
from logweave.operators.ordered import DEFAULT_ROWS_PER_CHUNK, previous_values, running_count
from logweave.operators.sizing import checked_join
from logweave.plans.logs import PLANNING_SAMPLE
from logweave.plans.telemetry import ALARM_CHECKS, FAULT, latest_per_id, table
from logweave.session import job_dir
from logweave.sinks.logs import write_and_read
from logweave.sources.tables import MEASURE_VALUES, TELEMETRY_TABLES

# Tables that a device report names rows of: each by the id column that both share.
NAMED_TABLES = ["measure", "device_status", "ventilationsettings", "alarmssettings"]


# ---- documents ----------------------------------------------------------------------------------

def _object(columns: list[str], *more: str) -> Column:
    """A row as a struct of its columns, with ``created_at`` as epoch milliseconds, and ``more`` columns."""
    fields = [ntz_epoch_millis(F.col(c)).alias(c) if c == "created_at" else F.col(c) for c in columns]
    return F.struct(*fields, *more)


def device_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document for each device report, holding the rows it names in the other four tables."""
    reports = table(spark, data_dir, "device")
    columns = reports.columns
    for name in NAMED_TABLES:
        id_column, named = TELEMETRY_TABLES[name][0], table(spark, data_dir, name)
        objects = latest_per_id(named, id_column).select(id_column, _object(named.columns).alias(name))
        reports = look_up(reports, objects, id_column, "created_at")
    document = F.to_json(_object(columns, *NAMED_TABLES), {"ignoreNullFields": "false"})
    return reports.select("device_id", "created_at", document.alias("document"))


# ---- alarm episodes -----------------------------------------------------------------------------

def judged_alarms(device: DataFrame, measure: DataFrame, limits: DataFrame) -> DataFrame:
    """Whether a device was in alarm at each instant at which a limit could be judged.

    Returns ``device_id, alarm, created_at, breach``, one row for each instant; null and fault values judge nothing.
    """
    reports = device.where("device_id is not null and created_at is not null and measure_id is not null "
                           "and alarm_settings_id is not null").select("device_id", "measure_id", "alarm_settings_id", "created_at")
    limits = latest_per_id(limits, "alarm_settings_id").select(
        "alarm_settings_id", *[F.col(c).alias("lim_" + c) for c, _, _ in ALARM_CHECKS])
    rows = checked_join(reports.join(measure.select("measure_id", *MEASURE_VALUES), "measure_id"), limits, "alarm_settings_id", "inner")
    checks = []
    for limit, value, side in ALARM_CHECKS:
        v, lim = F.col(value), F.col("lim_" + limit)
        breach = F.when(v != FAULT, v < lim if side == "below" else v > lim)
        checks.append(F.struct(F.lit(limit).alias("alarm"), breach.alias("breach")))
    judged = rows.select("device_id", "created_at", F.explode(F.filter(F.array(*checks), lambda c: c["breach"].isNotNull())).alias("c"))
    return judged.groupBy("device_id", "c.alarm", "created_at").agg(F.max("c.breach").alias("breach"))


def episodes(judged: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
             sample_fraction: float | None = PLANNING_SAMPLE) -> DataFrame:
    """Unbroken runs of instants in alarm, as long as possible, for each device and alarm.

    A device with very many instants is ordered in chunks, and runs continue across them: only the instants at
    which the state changes are compared with each other.
    """
    key, chunks = ["device_id", "alarm"], {"rows_per_chunk": rows_per_chunk}
    at = ntz_epoch_micros(F.col("created_at"))
    sample = None if sample_fraction is None else (judged.sample(sample_fraction, 29), sample_fraction)
    placed = running_count(judged, key, [F.col("created_at")], at, "place", sample=sample, **chunks)
    placed = previous_values(placed, key, ["created_at"], at, ["created_at", "breach"], sample_fraction=sample_fraction, **chunks)
    changes = placed.where(~F.col("_has_prev") | (F.col("breach") != F.col("prev_breach"))).drop("_has_prev", "prev_breach")
    # Seen backwards, the previous change is the next one.
    changes = previous_values(changes.withColumn("_back", -at), key, ["_back"], F.col("_back"),
                              ["created_at", "prev_created_at", "place"], "next_", sample_fraction=sample_fraction, **chunks)
    last = judged.groupBy(*key).agg(F.max("created_at").alias("last"), F.count(F.lit(1)).alias("places"))
    runs = changes.where("breach").join(last, key)
    return runs.select(
        *key, F.col("created_at").alias("started"),
        F.when(F.col("_has_prev"), F.col("next_prev_created_at")).otherwise(F.col("last")).alias("ended"),
        F.col("next_created_at").alias("cleared_at"),
        (F.when(F.col("_has_prev"), F.col("next_place")).otherwise(F.col("places") + 1) - F.col("place")).alias("readings"))


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device's measurements left their configured limits, for how long, and when they came back."""
    judged = judged_alarms(*[table(spark, data_dir, name) for name in ("device", "measure", "alarmssettings")])
    return episodes(write_and_read(judged, job_dir(spark, "alarm_episodes")))


ALARM_EPISODES_SQL = "WITH rows AS (" + f"""
  SELECT d.device_id, d.created_at AS instant, m.*, {", ".join(f"a.{c} AS lim_{c}" for c, _, _ in ALARM_CHECKS)}
  FROM device d JOIN measure m ON d.measure_id = m.measure_id
  JOIN (SELECT * FROM alarmssettings WHERE alarm_settings_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY alarm_settings_id ORDER BY created_at DESC NULLS LAST) = 1) a
    ON d.alarm_settings_id = a.alarm_settings_id
  WHERE d.device_id IS NOT NULL AND d.created_at IS NOT NULL),
judged AS (""" + " UNION ALL ".join(f"""
  SELECT device_id, instant, '{limit}' AS alarm, {value} {'<' if side == 'below' else '>'} lim_{limit} AS breach
  FROM rows WHERE {value} IS NOT NULL AND lim_{limit} IS NOT NULL AND {value} <> {FAULT}""" for limit, value, side in ALARM_CHECKS) + """),
instants AS (SELECT device_id, alarm, instant, bool_or(breach) AS breach FROM judged GROUP BY ALL),
runs AS (
  SELECT *, lead(instant) OVER w AS next_at,
         row_number() OVER w - row_number() OVER (PARTITION BY device_id, alarm, breach ORDER BY instant) AS run
  FROM instants WINDOW w AS (PARTITION BY device_id, alarm ORDER BY instant))
SELECT device_id, alarm, min(instant) AS started, max(instant) AS ended, arg_max(struct_pack(n := next_at), instant).n AS cleared_at, count(*) AS readings
FROM runs WHERE breach GROUP BY device_id, alarm, run"""


# ---- ventilation modes --------------------------------------------------------------------------

DAY_US = 86_400_000_000


def mode_hours(reports: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
               sample_fraction: float | None = PLANNING_SAMPLE) -> DataFrame:
    """Hours per device, day and mode, from ``device_id, created_at, ventilatormode``.

    A mode lasts until the device's next later report.  Of several reports at one instant the largest mode counts.
    """
    at = ntz_epoch_micros(F.col("created_at"))
    instants = reports.groupBy("device_id", at.alias("at")).agg(F.max("ventilatormode").alias("ventilatormode"))
    # Seen backwards, the previous report is the next one.
    lasting = previous_values(instants.withColumn("_back", -F.col("at")), ["device_id"], ["_back"], F.col("_back"), ["at"], "next_",
                              rows_per_chunk, sample_fraction).where("_has_prev")
    days = F.sequence(F.floor(F.col("at") / DAY_US), F.floor((F.col("next_at") - 1) / DAY_US))
    split = lasting.withColumn("day", F.explode(days))
    spent = F.least("next_at", (F.col("day") + 1) * DAY_US) - F.greatest("at", F.col("day") * DAY_US)
    hours = split.groupBy("device_id", "day", "ventilatormode").agg((F.sum(spent) / 3_600_000_000).alias("hours"))
    return hours.select("device_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "ventilatormode", "hours")


def device_mode_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each ventilator ran in each ventilation mode on each day."""
    device = table(spark, data_dir, "device").where("device_id is not null and created_at is not null")
    status = latest_by_key(table(spark, data_dir, "device_status").where("status_id is not null"), ["status_id"],
                           ["created_at", "ventilatormode"], ["ventilatormode"])
    reports = look_up(device.select("device_id", "created_at", "status_id"), status, "status_id", "created_at")
    return mode_hours(write_and_read(reports.drop("status_id"), job_dir(spark, "device_mode_hours")))


DEVICE_MODE_HOURS_SQL = """
WITH status AS (
  SELECT status_id, ventilatormode FROM device_status WHERE status_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY created_at DESC NULLS LAST, ventilatormode DESC NULLS LAST) = 1),
instants AS (
  SELECT device_id, created_at AS since, max(ventilatormode) AS ventilatormode FROM device LEFT JOIN status USING (status_id)
  WHERE device_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
lasting AS (SELECT *, lead(since) OVER (PARTITION BY device_id ORDER BY since) AS until FROM instants),
days AS (SELECT *, unnest(generate_series(date_trunc('day', since), until, INTERVAL 1 DAY)) AS day FROM lasting WHERE until IS NOT NULL),
spent AS (SELECT *, epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(since, day)) AS us FROM days)
SELECT device_id, CAST(day AS DATE) AS day, ventilatormode, sum(us) / 3600000000 AS hours FROM spent WHERE us > 0 GROUP BY ALL"""

# Jobs of this module that take (spark, data_dir).
JOBS = ("device_report_documents", "alarm_episodes", "device_mode_hours")
