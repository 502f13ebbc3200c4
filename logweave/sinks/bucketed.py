"""Document tables split by key hash, where a batch rewrites only the buckets it touches.

A table is a folder with one sub-folder for each merged batch, which holds new versions of the buckets that
the batch changed.  A small manifest for each batch names the latest version of every bucket.  Readers
take those files as they are, without looking at past changes.

A batch reads the manifest of the batch before it and writes its own, so merging it again
gives the same table.  Deleted keys stay in their bucket without a value, so that an older record
that comes late can't revive them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from logweave.operators.latest import latest_by_key
from logweave.session import path_exists, write_text
from logweave.sinks.keyed import BATCH

BUCKET = "bucket"


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, table: str, batch_id: int) -> dict:
    return json.loads(spark.read.text(f"{table}/manifests/{batch_id}.json", wholetext=True).first()[0])


def _buckets(spark: SparkSession, table: str, manifest: dict, wanted: set[int] | None = None) -> DataFrame:
    """The latest versions of the table's buckets, or of the ``wanted`` ones."""
    versions: dict[int, list[int]] = {}
    for bucket, batch in manifest["latest"].items():
        if wanted is None or int(bucket) in wanted:
            versions.setdefault(batch, []).append(int(bucket))
    schema = StructType.fromJson(manifest["schema"])
    if not versions:
        return spark.createDataFrame([], schema)
    full = StructType([*schema.fields]).add(BATCH, LongType()).add(BUCKET, IntegerType())
    rows = spark.read.schema(full).option("basePath", f"{table}/buckets").parquet(
        *[f"{table}/buckets/{BATCH}={batch}" for batch in versions])
    latest = F.lit(False)
    for batch, buckets in versions.items():
        latest |= (F.col(BATCH) == batch) & F.col(BUCKET).isin(buckets)
    return rows.where(latest).select(*schema.names)


def merge_batch(changes: DataFrame, table: str, batch_id: int, keys: list[str], order: list[str],
                buckets: int | None = None) -> None:
    """Merge a batch of changes: per key the row that is greatest in ``order`` stays.

    Batches are numbered 0, 1, 2 and so on.  ``buckets`` counts for a new table only; by
    default it has as many as the session has shuffle partitions.
    """
    spark = changes.sparkSession
    columns = changes.columns
    before = _manifest(spark, table, batch_id - 1) if batch_id else {
        "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), "latest": {}, "schema": changes.schema.jsonValue()}
    latest, n = dict(before["latest"]), before["buckets"]
    fresh = latest_by_key(changes, keys, order).select(*columns).withColumn(BUCKET, _bucket(keys, n))
    if latest:
        touched = {r[0] for r in changes.select(_bucket(keys, n)).distinct().collect()}   # at most ``buckets`` numbers
        known = _buckets(spark, table, before, touched)
        fresh = fresh.unionByName(known.withColumn(BUCKET, _bucket(keys, n)))
    # Rows are dealt by bucket, which also brings the rows of a key together.
    merged = latest_by_key(fresh.repartition(n, BUCKET), [BUCKET, *keys], order)
    folder = f"{table}/buckets/{BATCH}={int(batch_id)}"
    merged.select(*columns, BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(folder)
    written = spark.read.schema(f"{BUCKET} int").parquet(folder).select(BUCKET).distinct().collect()
    latest |= {str(r[0]): int(batch_id) for r in written}
    write_text(spark, f"{table}/manifests/{int(batch_id)}.json", json.dumps(before | {"latest": latest}))
    write_text(spark, f"{table}/manifests/last", str(int(batch_id)))


def read_documents(spark: SparkSession, table: str, value: str = "value") -> DataFrame:
    """The table's current documents; keys whose latest row has no ``value`` are absent."""
    if not path_exists(spark, f"{table}/manifests/last"):
        raise ValueError(f"no batch was merged into {table}")
    last = int(spark.read.text(f"{table}/manifests/last").first()[0])
    return _buckets(spark, table, _manifest(spark, table, last)).where(F.col(value).isNotNull())
