"""Tips followed by a review of the same user and business, matched as both tables stream in.

The two streams are read together. A tip waits for reviews until the days it
may be followed in have passed, a review only until no earlier tip can come.
The job writes these tables, a partition per micro-batch each:

- `matches`: what was found, each match once;
- `waiting`: rows that may still find a partner, a new snapshot per batch;
- `forgotten`: rows that no longer wait;
- `late`: rows older than what the job still waits for;
- `latest`: the latest date seen.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.columns import is_valid_id, parse_mdy_date
from reviewlens.plans.sql_common import mdy_date, valid_id
from reviewlens.session import scratch_path
from reviewlens.streaming.jobs import run_to_end, start_batches, table_stream
from reviewlens.streaming.tables import batches, read_appended, read_batch, write_batch

WITHIN_DAYS = 7

# Tips have no review_id; reviews always have one.
EVENTS = T.StructType([
    T.StructField("is_tip", T.BooleanType()), T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()), T.StructField("day", T.DateType()), T.StructField("review_id", T.StringType()),
])
MATCHES = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("business_id", T.StringType()),
    T.StructField("tip_date", T.DateType()), T.StructField("review_id", T.StringType()),
    T.StructField("review_date", T.DateType()), T.StructField("days_between", T.IntegerType()),
])
LATEST = T.StructType([T.StructField("latest", T.DateType())])


def events(rows: DataFrame, is_tip: bool) -> DataFrame:
    """Dated rows of valid users and businesses in the common form of both streams."""
    typed = rows.select(
        F.lit(is_tip).alias("is_tip"), "user_id", "business_id",
        parse_mdy_date("tip_date" if is_tip else "review_date").alias("day"),
        (F.lit(None).cast("string") if is_tip else F.col("review_id")).alias("review_id"))
    return typed.where(is_valid_id("user_id") & is_valid_id("business_id") & F.col("day").isNotNull())


def matched(tips: DataFrame, reviews: DataFrame, within: int) -> DataFrame:
    tips = tips.where("is_tip").select("user_id", "business_id", F.col("day").alias("tip_date"))
    reviews = reviews.where("NOT is_tip").select("user_id", "business_id", F.col("day").alias("review_date"), "review_id")
    both = tips.join(reviews, ["user_id", "business_id"]).withColumn("days_between", F.datediff("review_date", "tip_date"))
    return both.where(F.col("days_between").between(0, within)).select(*MATCHES.names)


def start_tips_then_reviews(tips: DataFrame, reviews: DataFrame, out: str, checkpoint: str, within: int = WITHIN_DAYS,
                            wait: int = 90, trigger: dict | None = None) -> StreamingQuery:
    """Publishes each pair of a tip and a review 0 to `within` days after it, once.

    Rows may come up to `wait` days of their dates after later ones; those
    that come even later are kept apart and matched by `read_tips_then_reviews`.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = max((b for b in batches(spark, f"{out}/latest") if b < batch_id), default=None)
        seen = read_batch(spark, f"{out}/latest", before, LATEST).first()
        waiting = read_batch(spark, f"{out}/waiting", before, EVENTS)
        # Repeats of waiting rows have found their partners already.
        fresh = batch.subtract(waiting).persist(StorageLevel.MEMORY_AND_DISK)
        newest = fresh.agg(F.max("day").alias("m")).first()["m"]
        latest = max((d for d in (newest, seen and seen["latest"]) if d), default=None)
        if latest is None:
            return
        late = F.col("day") < F.date_sub(F.lit(seen["latest"]), wait) if seen else F.lit(False)
        write_batch(fresh.where(late), f"{out}/late", batch_id)
        in_time = fresh.where(~late)
        write_batch(matched(in_time, in_time.unionByName(waiting), within).unionByName(matched(waiting, in_time, within)),
                    f"{out}/matches", batch_id)
        over = F.date_add("day", F.when(F.col("is_tip"), within).otherwise(0)) < F.date_sub(F.lit(latest), wait)
        everything = waiting.unionByName(in_time)
        write_batch(everything.where(over), f"{out}/forgotten", batch_id)
        write_batch(everything.where(~over), f"{out}/waiting", batch_id)
        write_batch(spark.createDataFrame([(latest,)], LATEST), f"{out}/latest", batch_id)
        fresh.unpersist()

    return start_batches(events(tips, True).unionByName(events(reviews, False)), "tips_then_reviews", publish, checkpoint,
                         "append", trigger)


def read_tips_then_reviews(spark: SparkSession, out: str, within: int = WITHIN_DAYS) -> DataFrame:
    """All matches of everything delivered: the published ones and those of late rows."""
    late = read_appended(spark, f"{out}/late", EVENTS)
    current = max(batches(spark, f"{out}/latest"), default=None)
    others = read_appended(spark, f"{out}/forgotten", EVENTS).unionByName(read_batch(spark, f"{out}/waiting", current, EVENTS))
    found = matched(late, late.unionByName(others), within).unionByName(matched(others, late, within))
    return read_appended(spark, f"{out}/matches", MATCHES).unionByName(found).distinct()


def streaming_tips_then_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tips whose user reviewed the same business within a week, from streams of both tables."""
    run = scratch_path(spark, "tips_then_reviews")
    run_to_end(start_tips_then_reviews(table_stream(spark, base_dir, "tips"), table_stream(spark, base_dir, "reviews"),
                                       f"{run}/out", f"{run}/checkpoint"))
    return read_tips_then_reviews(spark, f"{run}/out")


STREAMING_TIPS_THEN_REVIEWS_SQL = f"""WITH dated_tips AS (
    SELECT user_id, business_id, {mdy_date('tip_date')} AS tip_date FROM tips
    WHERE {valid_id('user_id')} AND {valid_id('business_id')}
),
dated_reviews AS (SELECT user_id, business_id, review_id, {mdy_date('review_date')} AS review_date FROM reviews)
SELECT DISTINCT user_id, business_id, tip_date, review_id, review_date, CAST(review_date - tip_date AS INTEGER) AS days_between
FROM dated_tips JOIN dated_reviews USING (user_id, business_id)
WHERE review_date BETWEEN tip_date AND tip_date + 7"""
