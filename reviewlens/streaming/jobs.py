"""Streaming jobs over the exported tables.

Each `start_*` function takes a streaming DataFrame (any source with the
table's schema), an output folder and a checkpoint folder, and starts the
query; progress and operator state live in the checkpoint, so a stopped job
restarted on the same folders resumes where it stopped without reprocessing
or double counting. The default trigger processes everything available and
stops; pass e.g. `trigger={"processingTime": "1 minute"}` to keep running.

The functions named after the analyses run a job over a table folder to
completion, in a fresh folder under the session's checkpoint root, and return
the published result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.columns import is_valid_id, parse_mdy_date
from reviewlens.operators.activity import first_last_count
from reviewlens.operators.cleaning import load_lexicon, load_reviews
from reviewlens.operators.sentiment import with_sentiment
from reviewlens.operators.versions import latest_versions
from reviewlens.plans.activity import USER_TIP_ACTIVITY_SQL
from reviewlens.plans.cities import CITY_TIP_COUNTS_SQL
from reviewlens.plans.loading import CURRENT_REVIEWS_SQL, LOAD_TIP_LINES_SQL
from reviewlens.plans.sql_common import LEXICON, LOADED_REVIEWS, scored
from reviewlens.plans.stores import REVIEW_STORE_SCHEMA
from reviewlens.session import scratch_path
from reviewlens.sources import feed, fs
from reviewlens.sources.tables import SCHEMAS, read_table, table_path
from reviewlens.streaming.tables import read_appended, read_changelog, read_latest_snapshot, write_batch

RUN_TO_END = {"availableNow": True}

# Schemas of what the jobs publish, for reading back outputs no batch has written to yet.
INGESTED_TIPS = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()), T.StructField("tip_date", T.DateType()),
    T.StructField("likes", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("type", T.StringType()),
])
QUARANTINED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
CITY_COUNTS = T.StructType([T.StructField("city", T.StringType()), T.StructField("n", T.LongType())])
ARRIVALS_PER_ID = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("review_id", T.StringType()),
    T.StructField("n", T.LongType()),
])
MONTHS = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("n_reviews", T.LongType()), T.StructField("avg_sentiment", T.DoubleType()),
    T.StructField("avg_stars", T.DoubleType()),
])
USER_ACTIVITY = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()), T.StructField("n", T.LongType()),
])


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one exported table as they arrive.

    A table stored as a folder is streamed as that folder; a table stored as
    a single `<name>.parquet` file is picked out of `base_dir` by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def start_batches(df: DataFrame, name: str, publish: Callable[[DataFrame, int], None], checkpoint: str, mode: str,
                  trigger: dict | None) -> StreamingQuery:
    """Start a query that hands every micro-batch with its id to `publish`."""
    writer = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or RUN_TO_END))
    )
    return writer.start()


def _changelog(path: str) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: write_batch(batch, path, batch_id)


# --- tip ingest ---------------------------------------------------------------------------------------------------

def start_tip_ingest(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Raw export lines -> typed tips appended to `<out>/tips`, rejected lines to `<out>/quarantine`."""
    classified = feed.classify_lines(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(feed.typed_tips(batch), f"{out}/tips", batch_id)
        rejected = batch.where(F.col("reason").isNotNull()).select("line_id", "source_file", "line_no", "line", "reason")
        write_batch(rejected, f"{out}/quarantine", batch_id)
        batch.unpersist()

    return start_batches(classified, "tip_ingest", publish, checkpoint, "append", trigger)


def read_ingested_tips(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/tips", INGESTED_TIPS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/quarantine", QUARANTINED_LINES)


# --- city tip counts ----------------------------------------------------------------------------------------------

def start_city_tip_counts(tips: DataFrame, businesses: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Tips counted per business and, with each batch, per stored city; each batch publishes all counts.

    Only one count per business is kept as state and meets the business table,
    so a business with very many tips costs the join no more than any other.
    """
    b = businesses.where(is_valid_id("business_id")).select("business_id", "city").where(
        F.col("city").isNotNull() & (F.col("city") != F.lit(""))
    )
    per_business = tips.where(is_valid_id("business_id")).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.join(b, "business_id").groupBy("city").agg(F.sum("n").alias("n")), out, batch_id)

    return start_batches(per_business, "city_tip_counts", publish, checkpoint, "complete", trigger)


# --- review upsert ------------------------------------------------------------------------------------------------

def start_review_upsert(reviews: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends each batch's typed reviews, one version per review_id.

    Reading picks the winner among the batches by the order of versions, so
    the job keeps no state and a late older version never replaces a newer one.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_versions(batch), out, batch_id)

    return start_batches(load_reviews(reviews), "review_upsert", publish, checkpoint, "append", trigger)


def read_current_reviews(spark: SparkSession, out: str) -> DataFrame:
    return latest_versions(read_appended(spark, out, REVIEW_STORE_SCHEMA))


# --- hourly arrivals ----------------------------------------------------------------------------------------------

def start_hourly_arrivals(reviews: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends each batch's number of rows per (arrival hour, review_id).

    Reading adds the batches up, so the job keeps no state and drops no row that arrives out of order.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        per_id = batch.groupBy(F.window("ingested_at", "1 hour").alias("w"), "review_id").agg(F.count(F.lit(1)).alias("n"))
        write_batch(per_id.select(F.col("w.start").alias("window_start"), "review_id", "n"), out, batch_id)

    return start_batches(reviews.select("ingested_at", "review_id"), "hourly_arrivals", publish, checkpoint, "append", trigger)


def read_hourly_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out, ARRIVALS_PER_ID).groupBy("window_start").agg(
        F.sum("n").alias("n_rows"), F.count_distinct("review_id").alias("n_review_ids")
    )


# --- monthly sentiment --------------------------------------------------------------------------------------------

def start_monthly_sentiment(reviews: DataFrame, lexicon: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Typed, scored reviews averaged per calendar (year, month); each batch publishes every month."""
    dated = load_reviews(reviews).where(F.col("review_date").isNotNull())
    rows = with_sentiment(dated, lexicon)
    months = rows.groupBy(
        F.year("review_date").cast("int").alias("year"), F.month("review_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_reviews"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.avg("stars").alias("avg_stars"),
    )
    return start_batches(months, "monthly_sentiment", _changelog(out), checkpoint, "complete", trigger)


# --- user activity ------------------------------------------------------------------------------------------------

def start_user_activity(tips: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """First tip date, last tip date and tip count per valid user; changed users are published per batch."""
    t = tips.where(is_valid_id("user_id")).select("user_id", parse_mdy_date("tip_date").alias("tip_date"))
    return start_batches(first_last_count(t, "user_id", "tip_date"), "user_activity", _changelog(out), checkpoint,
                  "update", trigger)


def read_user_activity(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, out, ["user_id"], USER_ACTIVITY).select("user_id", "first_date", "last_date", "n")


# --- runs over a table folder -------------------------------------------------------------------------------------

def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with the run-to-end trigger; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def streaming_tip_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed tips ingested from a stream of the raw export lines."""
    run = scratch_path(spark, "tip_ingest")
    run_to_end(start_tip_ingest(table_stream(spark, base_dir, "tip_feed_lines"), f"{run}/out", f"{run}/checkpoint"))
    return read_ingested_tips(spark, f"{run}/out")


def streaming_city_tip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest published per-city tip counts of a stream of tips joined to the business table."""
    run = scratch_path(spark, "city_tip_counts")
    query = start_city_tip_counts(table_stream(spark, base_dir, "tips"), read_table(spark, base_dir, "businesses"),
                                  f"{run}/out", f"{run}/checkpoint")
    run_to_end(query)
    return read_latest_snapshot(spark, f"{run}/out", CITY_COUNTS)


def streaming_review_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every review maintained from a stream of deliveries."""
    run = scratch_path(spark, "review_upsert")
    run_to_end(start_review_upsert(table_stream(spark, base_dir, "reviews"), f"{run}/out", f"{run}/checkpoint"))
    return read_current_reviews(spark, f"{run}/out")


def streaming_hourly_review_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review deliveries and distinct review ids per hour of arrival."""
    run = scratch_path(spark, "hourly_arrivals")
    run_to_end(start_hourly_arrivals(table_stream(spark, base_dir, "reviews"), f"{run}/out", f"{run}/checkpoint"))
    return read_hourly_arrivals(spark, f"{run}/out")


def streaming_monthly_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest published sentiment and stars per calendar month of a stream of reviews."""
    run = scratch_path(spark, "monthly_sentiment")
    lexicon = load_lexicon(read_table(spark, base_dir, "positive_words"), read_table(spark, base_dir, "negative_words"))
    query = start_monthly_sentiment(table_stream(spark, base_dir, "reviews"), lexicon, f"{run}/out",
                                    f"{run}/checkpoint")
    run_to_end(query)
    return read_latest_snapshot(spark, f"{run}/out", MONTHS)


def streaming_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user tip activity maintained from a stream of tips."""
    run = scratch_path(spark, "user_activity")
    run_to_end(start_user_activity(table_stream(spark, base_dir, "tips"), f"{run}/out", f"{run}/checkpoint"))
    return read_user_activity(spark, f"{run}/out")


# DuckDB statements of the final results (each equals its batch counterpart over the whole table).

STREAMING_TIP_INGEST_SQL = LOAD_TIP_LINES_SQL
STREAMING_CITY_TIP_COUNTS_SQL = CITY_TIP_COUNTS_SQL
STREAMING_REVIEW_UPSERT_SQL = CURRENT_REVIEWS_SQL
STREAMING_USER_ACTIVITY_SQL = USER_TIP_ACTIVITY_SQL

STREAMING_HOURLY_REVIEW_ARRIVALS_SQL = """SELECT date_trunc('hour', ingested_at) AS window_start,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT review_id) AS BIGINT) AS n_review_ids
FROM reviews GROUP BY 1"""

STREAMING_MONTHLY_SENTIMENT_SQL = f"""WITH {LOADED_REVIEWS}, {LEXICON},
numbered AS (SELECT row_number() OVER () AS rid, * FROM loaded_reviews WHERE review_date IS NOT NULL),
{scored('numbered', key='rid')}
SELECT CAST(year(review_date) AS INTEGER) AS year, CAST(month(review_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS n_reviews, avg(sentiment) AS avg_sentiment, avg(stars) AS avg_stars
FROM scored GROUP BY 1, 2"""


def main(argv: list[str] | None = None) -> None:
    """Run one streaming job over an export folder: `python -m reviewlens.streaming.jobs <job> ...`.

    Without `--every` the job processes what has arrived and stops (rerun it
    to pick up later files); with `--every "1 minute"` it keeps running.
    """
    import argparse

    from reviewlens.session import build_session
    from reviewlens.streaming.matches import start_tips_then_reviews
    from reviewlens.streaming.sessions import start_review_sessions

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job", choices=["tip_ingest", "city_tip_counts", "review_upsert", "hourly_arrivals",
                                        "monthly_sentiment", "user_activity", "review_sessions", "tips_then_reviews"])
    parser.add_argument("--input", required=True, help="folder holding the exported <table>.parquet files")
    parser.add_argument("--output", required=True, help="folder the job publishes to")
    parser.add_argument("--checkpoint", required=True, help="folder on the shared store for progress and state")
    parser.add_argument("--every", default=None, help="processing-time trigger, e.g. '1 minute'")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"reviewlens-stream-{args.job}", master=args.master)
    trigger = {"processingTime": args.every} if args.every else None

    def stream(name: str) -> DataFrame:
        return table_stream(spark, args.input, name, args.max_files_per_trigger)

    if args.job == "tip_ingest":
        query = start_tip_ingest(stream("tip_feed_lines"), args.output, args.checkpoint, trigger)
    elif args.job == "city_tip_counts":
        query = start_city_tip_counts(stream("tips"), read_table(spark, args.input, "businesses"), args.output,
                                      args.checkpoint, trigger)
    elif args.job == "review_upsert":
        query = start_review_upsert(stream("reviews"), args.output, args.checkpoint, trigger)
    elif args.job == "hourly_arrivals":
        query = start_hourly_arrivals(stream("reviews"), args.output, args.checkpoint, trigger)
    elif args.job == "monthly_sentiment":
        lexicon = load_lexicon(read_table(spark, args.input, "positive_words"),
                               read_table(spark, args.input, "negative_words"))
        query = start_monthly_sentiment(stream("reviews"), lexicon, args.output, args.checkpoint, trigger)
    elif args.job == "review_sessions":
        query = start_review_sessions(stream("reviews"), args.output, args.checkpoint, trigger=trigger)
    elif args.job == "tips_then_reviews":
        query = start_tips_then_reviews(stream("tips"), stream("reviews"), args.output, args.checkpoint, trigger=trigger)
    else:
        query = start_user_activity(stream("tips"), args.output, args.checkpoint, trigger)
    run_to_end(query)


if __name__ == "__main__":
    main()
