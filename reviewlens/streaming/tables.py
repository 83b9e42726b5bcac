"""Output tables of streaming jobs, written once per micro-batch and replay-safe.

Every micro-batch writes its rows into the partition `batch_id=<n>` of the
output folder with dynamic partition overwrite. A batch replayed after a
failure carries the same id and the same rows (the checkpoint fixes which
input files form it), so it replaces its own partition and nothing is ever
written twice.

Two kinds of tables are built on this:

- a changelog (update output mode): each batch holds the keys whose state
  changed, with their new values; the current table is the latest row per key;
- snapshots (complete output mode): each batch holds the whole result; the
  current table is the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources import fs

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the partition batch_id=<batch_id>, replacing a replay."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _published(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """All published rows with their batch_id; an empty table of `schema` if no batch wrote any."""
    if fs.partition_values(spark, path, BATCH) or schema is None:
        return spark.read.parquet(path)
    return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema: T.StructType | None = None) -> DataFrame:
    """The current table of a changelog: for each key, its row from the latest batch."""
    log = _published(spark, path, schema)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values])).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches that wrote rows to a table, in order."""
    return sorted(int(b) for b in fs.partition_values(spark, path, BATCH))


def read_batch(spark: SparkSession, path: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
    """The rows that one batch wrote, none if it wrote none."""
    if batch_id not in batches(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{BATCH}={batch_id}")


def read_latest_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of the latest complete snapshot; only that batch's partition is read."""
    found = batches(spark, path)
    if not found:
        if schema is not None:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no snapshot has been published under {path}")
    snap = spark.read.parquet(path).where(F.col(BATCH) == F.lit(found[-1]))
    return snap.drop(BATCH)


def read_appended(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows appended by every batch."""
    return _published(spark, path, schema).drop(BATCH)
