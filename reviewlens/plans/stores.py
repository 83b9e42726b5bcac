"""Keyed stores merged from deliveries: the de-duplicated tip store and the current reviews table.

A tip is identified by (user_id, business_id, tip_date, text), NULLs equal to
each other. The store holds one row per identity with the largest non-NULL
likes and the number of delivered rows (copies) carrying it.

Both stores only ever add files and are resolved when read. The tip store keeps
the combined rows of each source file in a partition of its own, which a rerun
replaces, so no file counts twice however its path is written. The current
reviews table appends deliveries; the latest version of a review wins on
reading, so merging rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.columns import parse_mdy_date
from reviewlens.operators.cleaning import load_reviews
from reviewlens.operators.versions import latest_versions
from reviewlens.plans import inputs
from reviewlens.plans.loading import FEED_FIELDS
from reviewlens.plans.sql_common import mdy_date
from reviewlens.sources import feed, fs

IDENTITY = ("user_id", "business_id", "tip_date", "text")
STORE_COLUMNS = (*IDENTITY, "likes", "n_copies")


def tip_rows_from_table(tips: DataFrame, *keep: str) -> DataFrame:
    """Rows of the tips table as (identity, likes) with the parsed tip date and the columns `keep`."""
    return tips.select("user_id", "business_id", parse_mdy_date("tip_date").alias("tip_date"), "text", "likes", *keep)


def tip_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Accepted raw export lines as (identity, likes)."""
    return feed.load_tip_lines(lines).select(*IDENTITY, "likes")


def combine(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per identity (and `keys`): the largest non-NULL likes and the number of copies.

    Rows already combined may be fed again with their `n_copies`; raw rows
    count one copy each. The aggregate combines map-side, so a tip repeated
    many times collapses to one row per task before the shuffle.
    """
    copies = F.col("n_copies") if "n_copies" in rows.columns else F.lit(1)
    return rows.withColumn("_c", copies).groupBy(*keys, *IDENTITY).agg(
        F.max("likes").cast("int").alias("likes"), F.sum("_c").cast("long").alias("n_copies")
    )


def tip_store_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tip store built from the tips table and the loaded raw export lines."""
    rows = tip_rows_from_table(inputs.table(spark, base_dir, "tips")).unionByName(
        tip_rows_from_lines(inputs.table(spark, base_dir, "tip_feed_lines"))
    )
    return combine(rows)


STORE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("business_id", T.StringType()),
    T.StructField("tip_date", T.DateType()), T.StructField("text", T.StringType()),
    T.StructField("likes", T.IntegerType()), T.StructField("n_copies", T.LongType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The tip store over all source files merged so far (empty if there is none)."""
    return combine(_read(spark, store_path, STORE_SCHEMA))


def merge_tips(store_path: str, rows: DataFrame) -> None:
    """Merge (identity, likes, source) rows; the rows of each source replace what it delivered before."""
    (combine(rows, "source").write.partitionBy("source").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(store_path))


REVIEW_STORE_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()), T.StructField("stars", T.DoubleType()),
    T.StructField("review_date", T.DateType()), T.StructField("text", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


def read_review_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The current reviews table: one row per review_id, the winning version."""
    return latest_versions(_read(spark, store_path, REVIEW_STORE_SCHEMA)).select(*REVIEW_STORE_SCHEMA.fieldNames())


def upsert_reviews(store_path: str, reviews: DataFrame) -> None:
    """Merge a delivery of raw review rows into the current reviews table keyed by review_id.

    The winner per id is the maximum of the version order (latest arrival,
    then stars, text, date, user, business), so an older version arriving
    later never replaces a newer one.
    """
    current = latest_versions(load_reviews(reviews)).select(*REVIEW_STORE_SCHEMA.fieldNames())
    current.write.mode("append").parquet(store_path)


def tip_store_job(spark: SparkSession, input_dir: str, store_path: str) -> None:
    """Merge the tips table and the raw export of `input_dir` into the store at `store_path`."""
    source = F.md5(F.input_file_name())
    tips = inputs.table(spark, input_dir, "tips").withColumn("source", source)
    lines = inputs.table(spark, input_dir, "tip_feed_lines")
    merge_tips(store_path, tip_rows_from_table(tips, "source"))
    merge_tips(store_path, tip_rows_from_lines(lines).withColumn("source", source))


TIP_STORE_UPSERT_SQL = f"""WITH {FEED_FIELDS},
lines AS (
    SELECT fields[1] AS user_id, fields[2] AS business_id, {mdy_date('fields[3]')} AS tip_date, fields[5] AS text,
           CASE WHEN regexp_matches(trim(fields[4]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fields[4]) AS INTEGER) END
               AS likes
    FROM classified WHERE reason IS NULL
),
all_rows AS (
    SELECT user_id, business_id, {mdy_date('tip_date')} AS tip_date, text, likes FROM tips
    UNION ALL SELECT user_id, business_id, tip_date, text, likes FROM lines
)
SELECT user_id, business_id, tip_date, text, CAST(max(likes) AS INTEGER) AS likes, CAST(count(*) AS BIGINT) AS n_copies
FROM all_rows GROUP BY ALL"""
