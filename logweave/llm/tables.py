"""Reading inputs and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import job_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs no recomputation, and values such
    as row numbers stay as they were first computed.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row per ``key`` and its number of rows in ``size``.

    Groups with over a thousandth of all grouped rows, a thousand at most, are broadcast, so
    that no task gets a large group.  The others are joined by a shuffle.  ``rows`` is
    read twice and ``groups`` several times: both should be cheap to read.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * 1000 > total
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot, key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups.where(~large), key, how), allowMissingColumns=True)
