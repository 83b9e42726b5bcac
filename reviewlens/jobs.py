"""Batch jobs: read the exports from an input folder, write stages and results to an output folder.

Run one with `python -m reviewlens.jobs <job> --input DIR --output DIR`, or pass
`reviewlens/jobs.py` with the same arguments to `spark-submit` (the package on `--py-files`). Every output is written in overwrite
mode, so a rerun after a failure replaces earlier output instead of adding to it.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import relational as rel
from reviewlens.operators import similarity as sim
from reviewlens.operators.activity import first_last_count
from reviewlens.operators.cleaning import load_lexicon
from reviewlens.operators.sampling import bernoulli_sample
from reviewlens.plans import archives, exports, inputs, loading, pages, search, sentiment, similarity, stores
from reviewlens.plans.activity import user_tips
from reviewlens.sources.archive import write_by_year
from reviewlens.sources.tables import WORD_LIST, read_table
from reviewlens.sources.text import basket_lines, read_lines, tsv_line, write_lines


def top_cities_job(spark: SparkSession, input_dir: str, output_dir: str, k: int = 25, first_words: bool = False) -> None:
    """Business-tip join stage, counts of all cities, and the top k as `city<TAB>n` lines."""
    businesses = read_table(spark, input_dir, "businesses")
    tips = read_table(spark, input_dir, "tips")
    rel.business_tip_join(businesses, tips).write.mode("overwrite").parquet(f"{output_dir}/joined")
    counts = (rel.first_word_tip_counts if first_words else rel.city_tip_counts)(businesses, tips)
    write_lines(counts.orderBy("city").select(tsv_line("city", "n").alias("line")), f"{output_dir}/counts")
    top = rel.top_k_by_count(counts, k)
    write_lines(top.select(tsv_line("city", "n").alias("line")), f"{output_dir}/top", single_file=True)


def similar_businesses_job(spark: SparkSession, input_dir: str, output_dir: str, min_support: int = 10,
                           k: int = 25) -> None:
    """Basket lines stage, all supported pairs, and the k best as `a,b<TAB>support<TAB>cosine` lines."""
    rated = sim.ratings(inputs.loaded_reviews(spark, input_dir))
    write_lines(basket_lines(sim.rating_baskets(rated)), f"{output_dir}/baskets")
    # The second stage starts from the saved basket lines, as a separate job would.
    basket_pairs_job(spark, output_dir, output_dir, min_support, k)


def basket_pairs_job(spark: SparkSession, input_dir: str, output_dir: str, min_support: int = 10, k: int = 25) -> None:
    """All supported pairs and the k best, scored from the basket lines saved at `<input>/baskets` alone."""
    pairs = similarity.pairs_from_lines(read_lines(spark, f"{input_dir}/baskets"), min_support, unique_entries=True)
    pairs.write.mode("overwrite").parquet(f"{output_dir}/pairs")
    best = rel.top_k(spark.read.parquet(f"{output_dir}/pairs"), k, sim.similarity_order())
    line = tsv_line(F.concat_ws(",", "item_a", "item_b"), "support", "cosine")
    write_lines(best.select(line.alias("line")), f"{output_dir}/top", single_file=True)


def write_months(months: DataFrame, output_dir: str) -> None:
    lines = months.orderBy(F.col("month").asc_nulls_first()).select(
        tsv_line("month", "avg_sentiment", "avg_stars").alias("line")
    )
    write_lines(lines, f"{output_dir}/months", single_file=True)


def monthly_sentiment_job(spark: SparkSession, input_dir: str, output_dir: str,
                          positive_path: str | None = None, negative_path: str | None = None) -> None:
    """`month<TAB>avg_sentiment<TAB>avg_stars` lines ordered by month; word lists may come from other folders."""
    if positive_path or negative_path:
        pos = spark.read.schema(WORD_LIST).parquet(positive_path or f"{input_dir}/positive_words.parquet")
        neg = spark.read.schema(WORD_LIST).parquet(negative_path or f"{input_dir}/negative_words.parquet")
        lexicon = load_lexicon(pos, neg)
    else:
        lexicon = inputs.lexicon(spark, input_dir)
    write_months(sentiment.monthly_sentiment_from(inputs.loaded_reviews(spark, input_dir), lexicon), output_dir)


def user_activity_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """`user<TAB>MM/dd/yyyy<TAB>MM/dd/yyyy<TAB>n` lines of every valid tipping user."""
    activity = first_last_count(user_tips(spark, input_dir), "user_id", "tip_date")
    write_lines(archives.activity_lines(activity), f"{output_dir}/activity")


def tips_archive_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Accepted raw tip lines in a year-partitioned Parquet archive, replaced as a whole on rerun."""
    write_by_year(archives.tips_by_year_archive(spark, input_dir), f"{output_dir}/tips_by_year")


def reviews_archive_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Typed reviews in a year-partitioned Parquet archive; a rerun replaces the years it writes."""
    write_by_year(archives.reviews_by_year_archive(spark, input_dir), f"{output_dir}/reviews_by_year",
                  replace="partitions")


def sample_lines_job(spark: SparkSession, input_dir: str, output_dir: str, fraction: float = 0.8) -> None:
    """Raw export lines kept with probability `fraction`, written unchanged as text."""
    lines = read_table(spark, input_dir, "tip_feed_lines")
    write_lines(bernoulli_sample(lines, fraction), f"{output_dir}/sample")


def tip_store_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Merge the tips table and the raw export into the de-duplicated tip store at `<output>/tip_store`."""
    stores.tip_store_job(spark, input_dir, f"{output_dir}/tip_store")


def review_store_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Upsert the reviews of `input_dir` into the current reviews table at `<output>/current_reviews`."""
    stores.upsert_reviews(f"{output_dir}/current_reviews", read_table(spark, input_dir, "reviews"))


def load_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Typed tables of the exports, each next to the quarantined rows it left out.

    reviews (usable stars) and reviews_quarantine (unchanged raw rows);
    businesses (one row per unambiguous id) and businesses_quarantine (with
    the reason); tips from the raw export lines and tip_lines_quarantine
    (with the reason).
    """
    outputs = {
        "reviews": loading.load_reviews(spark, input_dir),
        "reviews_quarantine": loading.unusable_star_reviews(spark, input_dir),
        "businesses": loading.load_businesses(spark, input_dir),
        "businesses_quarantine": loading.quarantined_businesses(spark, input_dir),
        "tips": loading.load_tip_lines(spark, input_dir),
        "tip_lines_quarantine": loading.rejected_tip_lines(spark, input_dir),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{output_dir}/{name}")


def export_cities_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """All cities of the text exports as `city<TAB>n` lines, most tips first."""
    counts = exports.top_cities_from_exports(spark, f"{input_dir}/businesses.csv", f"{input_dir}/tips.csv", k=None)
    write_lines(counts.select(tsv_line("city", "n").alias("line")), f"{output_dir}/cities")


def export_top_cities_job(spark: SparkSession, input_dir: str, output_dir: str, k: int = 25) -> None:
    """The k cities of the text exports with the most tips as `city<TAB>n` lines."""
    top = exports.top_cities_from_exports(spark, f"{input_dir}/businesses.csv", f"{input_dir}/tips.csv", k=k)
    write_lines(top.select(tsv_line("city", "n").alias("line")), f"{output_dir}/top", single_file=True)


def export_archive_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """The lines of the tip export in one folder per year."""
    exports.archive_tips_by_year(spark, f"{input_dir}/tips.csv", f"{output_dir}/tips_by_year", fmt="text")


def export_sample_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Four fifths of the lines of the tip export, drawn one by one and written unchanged."""
    exports.sample_dataset(spark, f"{input_dir}/tips.csv", f"{output_dir}/sample")


def export_baskets_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Basket lines of the review export, from which `basket_pairs` scores the pairs."""
    write_lines(exports.baskets_from_exports(spark, f"{input_dir}/reviews.csv"), f"{output_dir}/baskets")


def export_sentiment_job(spark: SparkSession, input_dir: str, output_dir: str,
                         positive_path: str | None = None, negative_path: str | None = None) -> None:
    """Monthly sentiment lines of the review export; word lists are text files with one word a line."""
    months = exports.monthly_sentiment_from_exports(
        spark, f"{input_dir}/reviews.csv", positive_path or f"{input_dir}/positive_words.txt",
        negative_path or f"{input_dir}/negative_words.txt")
    write_months(months, output_dir)


def export_users_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Activity lines of every valid user in the tip export."""
    activity = exports.user_activity_from_exports(spark, f"{input_dir}/tips.csv")
    write_lines(archives.activity_lines(activity), f"{output_dir}/activity")


def business_pages_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """One JSON object per business with what its page shows."""
    pages.write_pages(pages.business_pages(spark, input_dir), f"{output_dir}/pages")


def search_index_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """The full-text index of the current reviews, for `reviewlens.plans.search.find_phrase`."""
    search.write_index(search.review_search_index(spark, input_dir), f"{output_dir}/index")


JOBS: dict[str, Callable[..., None]] = {
    "top_cities": top_cities_job,
    "top_city_first_words": lambda s, i, o: top_cities_job(s, i, o, first_words=True),
    "similar_businesses": similar_businesses_job,
    "monthly_sentiment": monthly_sentiment_job,
    "user_activity": user_activity_job,
    "tips_archive": tips_archive_job,
    "reviews_archive": reviews_archive_job,
    "sample_lines": sample_lines_job,
    "tip_store": tip_store_job,
    "review_store": review_store_job,
    "load": load_job,
    "business_pages": business_pages_job,
    "search_index": search_index_job,
    "basket_pairs": basket_pairs_job,
    "export_cities": export_cities_job,
    "export_top_cities": export_top_cities_job,
    "export_archive": export_archive_job,
    "export_sample": export_sample_job,
    "export_baskets": export_baskets_job,
    "export_sentiment": export_sentiment_job,
    "export_users": export_users_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the exported <table>.parquet files, <table>.csv for the export_ jobs")
    parser.add_argument("--output", required=True, help="folder for stages and results")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit, e.g. local[8]")
    parser.add_argument("--positive-words", help="word list that the sentiment jobs use instead of the input's: Parquet, or text for export_sentiment")
    parser.add_argument("--negative-words", help="the same for negative words")
    args = parser.parse_args(argv)
    lists = {"positive_path": args.positive_words, "negative_path": args.negative_words}
    if any(lists.values()) and args.job not in ("monthly_sentiment", "export_sentiment"):
        parser.error("only the sentiment jobs take word lists")
    from reviewlens.session import build_session

    spark = build_session(f"reviewlens-{args.job}", master=args.master)
    JOBS[args.job](spark, args.input, args.output, **{k: v for k, v in lists.items() if v})


if __name__ == "__main__":
    main()
