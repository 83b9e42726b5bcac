"""Sessions of review activity per user, kept from a stream of review deliveries.

A session is a longest run of a user's deliveries with no gap over some days.
Deliveries are reduced to visits, one per review and range of days as long as
the gap; all visits of a range belong to one session. The job writes these tables, a partition per
micro-batch each:

- `sessions`: sessions that have ended, and `ended`: their visits;
- `open`: the visits of sessions that may go on, a new snapshot per batch;
- `late`: deliveries older than what the job still waits for;
- `latest`: the latest arrival time seen.

A batch reads only the snapshot of the batch before it, so repeating it after
a failure gives the same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.columns import is_valid_id
from reviewlens.plans.sql_common import valid_id
from reviewlens.session import scratch_path
from reviewlens.streaming.jobs import run_to_end, start_batches, table_stream
from reviewlens.streaming.tables import batches, read_appended, read_batch, write_batch

GAP_DAYS = 7

ARRIVALS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("review_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])
VISITS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("range", T.LongType()), T.StructField("review_id", T.StringType()),
    T.StructField("first", T.TimestampNTZType()), T.StructField("last", T.TimestampNTZType()),
])
SESSIONS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("n_reviews", T.LongType()),
])
LATEST = T.StructType([T.StructField("latest", T.TimestampNTZType())])


def days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def visits(arrivals: DataFrame, gap: int) -> DataFrame:
    """One row per user, review and range of `gap` days, with the first and last arrival in it."""
    day_range = F.floor(F.unix_date(F.to_date("ingested_at")) / gap).alias("range")
    return arrivals.groupBy("user_id", day_range, "review_id").agg(
        F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))


def with_sessions(visited: DataFrame, gap: int) -> DataFrame:
    """Adds session_start and session_end. Sessions are found on one row per user and range of days."""
    ranges = visited.groupBy("user_id", "range").agg(F.min("first").alias("_first"), F.max("last").alias("_last"))
    order = Window.partitionBy("user_id").orderBy("range")
    begins = F.coalesce(F.col("_first") > F.lag("_last").over(order) + days(gap), F.lit(True))
    numbered = ranges.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(order))
    whole = Window.partitionBy("user_id", "_session")
    placed = numbered.select("user_id", "range", F.min("_first").over(whole).alias("session_start"),
                             F.max("_last").over(whole).alias("session_end"))
    return visited.join(placed, ["user_id", "range"])


def counted(visited: DataFrame) -> DataFrame:
    return visited.groupBy("user_id", "session_start", "session_end").agg(F.count_distinct("review_id").alias("n_reviews"))


def start_review_sessions(reviews: DataFrame, out: str, checkpoint: str, gap: int = GAP_DAYS, wait: int = 1,
                          trigger: dict | None = None) -> StreamingQuery:
    """Publishes a user's sessions once no delivery can extend them any more.

    Deliveries may come up to `wait` days after later ones; those that come
    even later are kept apart and joined in by `read_review_sessions`.
    """
    arrivals = reviews.where(is_valid_id("user_id") & F.col("ingested_at").isNotNull()).select(*ARRIVALS.names)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        before = max((b for b in batches(spark, f"{out}/latest") if b < batch_id), default=None)
        seen = read_batch(spark, f"{out}/latest", before, LATEST).first()
        awaited = F.lit(seen["latest"]) - days(wait) if seen else None
        late = F.col("ingested_at") < awaited if seen else F.lit(False)
        newest = batch.agg(F.max("ingested_at").alias("m")).first()["m"]
        latest = max((t for t in (newest, seen and seen["latest"]) if t), default=None)
        if latest is None:
            return
        write_batch(batch.where(late), f"{out}/late", batch_id)
        waiting = read_batch(spark, f"{out}/open", before, VISITS)
        visited = waiting.unionByName(visits(batch.where(~late), gap)).groupBy("user_id", "range", "review_id").agg(
            F.min("first").alias("first"), F.max("last").alias("last"))
        found = with_sessions(visited, gap).persist(StorageLevel.MEMORY_AND_DISK)
        ended = F.col("session_end") + days(gap) < F.lit(latest) - days(wait)
        write_batch(counted(found.where(ended)), f"{out}/sessions", batch_id)
        write_batch(found.where(ended).select(*VISITS.names), f"{out}/ended", batch_id)
        write_batch(found.where(~ended).select(*VISITS.names), f"{out}/open", batch_id)
        write_batch(spark.createDataFrame([(latest,)], LATEST), f"{out}/latest", batch_id)
        found.unpersist()
        batch.unpersist()

    return start_batches(arrivals, "review_sessions", publish, checkpoint, "append", trigger)


def read_ended_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions published so far, late deliveries left out."""
    return read_appended(spark, f"{out}/sessions", SESSIONS)


def read_review_sessions(spark: SparkSession, out: str, gap: int = GAP_DAYS) -> DataFrame:
    """All sessions of everything delivered, open and late ones included.

    Ended sessions are taken as published, except those of users with late
    deliveries, which are put together anew.
    """
    late = read_appended(spark, f"{out}/late", ARRIVALS)
    users = late.select("user_id").distinct()
    current = max(batches(spark, f"{out}/latest"), default=None)
    parts = (read_batch(spark, f"{out}/open", current, VISITS)
             .unionByName(read_appended(spark, f"{out}/ended", VISITS).join(users, "user_id", "left_semi"))
             .unionByName(visits(late, gap)))
    return counted(with_sessions(parts, gap)).unionByName(
        read_ended_sessions(spark, out).join(users, "user_id", "left_anti").select(*SESSIONS.names))


def streaming_review_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's sessions of review deliveries at most a week apart, from a stream of the reviews."""
    run = scratch_path(spark, "review_sessions")
    run_to_end(start_review_sessions(table_stream(spark, base_dir, "reviews"), f"{run}/out", f"{run}/checkpoint"))
    return read_review_sessions(spark, f"{run}/out")


STREAMING_REVIEW_SESSIONS_SQL = f"""WITH arrivals AS (
    SELECT user_id, review_id, ingested_at,
           coalesce(ingested_at - lag(ingested_at) OVER w > INTERVAL 168 HOURS, true) AS begins
    FROM reviews WHERE {valid_id('user_id')} WINDOW w AS (PARTITION BY user_id ORDER BY ingested_at)
),
numbered AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ingested_at) AS session FROM arrivals
)
SELECT user_id, min(ingested_at) AS session_start, max(ingested_at) AS session_end,
       CAST(count(DISTINCT review_id) AS BIGINT) AS n_reviews
FROM numbered GROUP BY user_id, session"""
