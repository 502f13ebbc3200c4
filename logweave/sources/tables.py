"""The five telemetry tables as a database poller sees them.

Column lists are the tables' declared columns, in order, with lower-case names.
``created_at`` is a zoneless insert time read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEASURE_VALUES = ["ppeak", "vte", "rr", "mve", "fio2", "pmean", "pplat", "peep", "vti", "mvi",
                  "ti_ttot", "finco2", "etco2"]
STATUS_FLAGS = ["patienttype", "ventilatormode", "o2_100", "expipause", "expiflowsensor",
                "ventilatorstate", "inspipause", "niv", "co2sensor"]
VENTILATION_VALUES = ["vt", "rr", "rr_mini", "rr_vsimv", "pi", "ps", "peep", "i_e", "ti_ttot", "timax",
                      "trigi", "trige", "pressure_slope", "pi_sigh", "sigh_period", "vt_target", "fio2",
                      "flow_shape", "tplat", "vtapnea", "f_apnea", "t_apnea", "tins", "pimax", "f_ent",
                      "ps_pvaci", "fio2_cpv", "rr_cpv", "pi_cpv", "thigh_cpv", "heigh", "gender", "coeff",
                      "o2_low_pressure", "peak_flow"]
ALARM_LIMITS = ["ppeak", "vtimin", "vtimax", "vtemin", "vtemax", "mvimin", "mvimax", "mvemin", "mvemax",
                "rr_min", "rr_max", "fio2min", "fio2max", "etco2min", "etco2max", "fico2max", "pmin",
                "pplatmax", "freqctmin", "freqctmax"]

# Table name -> (id column, ordered columns).
TELEMETRY_TABLES: dict[str, tuple[str, list[str]]] = {
    "device": ("device_id", ["device_id", "device_name", "status_id", "measure_id",
                             "ventilation_settings_id", "alarm_settings_id", "created_at"]),
    "measure": ("measure_id", ["measure_id", *MEASURE_VALUES, "created_at"]),
    "device_status": ("status_id", ["status_id", *STATUS_FLAGS, "created_at"]),
    "ventilationsettings": ("ventilation_settings_id",
                            ["ventilation_settings_id", *VENTILATION_VALUES, "created_at"]),
    "alarmssettings": ("alarm_settings_id", ["alarm_settings_id", *ALARM_LIMITS, "created_at"]),
}

TABLE_NAMES = list(TELEMETRY_TABLES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one telemetry table from ``{data_dir}/{name}.parquet`` with its declared columns."""
    _, columns = TELEMETRY_TABLES[name]
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
