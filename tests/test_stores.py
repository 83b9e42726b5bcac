import pytest

from reviewlens.plans import inputs, stores
from tests.conftest import assert_same, data_dir, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tip_store_matches_sql(spark, folder):
    base = data_dir(folder)
    assert_same(stores.tip_store_upsert(spark, base), duck(base), stores.TIP_STORE_UPSERT_SQL)


def test_merging_a_folder_again_adds_nothing(spark, tmp_out):
    base = data_dir("odd")
    store = f"{tmp_out}/store"
    stores.tip_store_job(spark, base, store)
    first = rows_of_spark(stores.read_store(spark, store))
    assert first == rows_of_spark(stores.tip_store_upsert(spark, base))
    stores.tip_store_job(spark, f"{base}/../odd/", store)  # the same folder, written differently
    assert rows_of_spark(stores.read_store(spark, store)) == first


def test_new_files_in_a_known_folder_count(spark, tmp_out):
    for table in ("tips", "tip_feed_lines", "reviews"):
        spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").limit(50).write.parquet(f"{tmp_out}/in/{table}.parquet")
    stores.tip_store_job(spark, f"{tmp_out}/in", f"{tmp_out}/tips")
    stores.upsert_reviews(f"{tmp_out}/current", inputs.table(spark, f"{tmp_out}/in", "reviews"))
    for table in ("tips", "tip_feed_lines", "reviews"):
        spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").write.mode("append").parquet(f"{tmp_out}/in/{table}.parquet")
    stores.tip_store_job(spark, f"{tmp_out}/in", f"{tmp_out}/tips")
    stores.upsert_reviews(f"{tmp_out}/current", inputs.table(spark, f"{tmp_out}/in", "reviews"))
    assert rows_of_spark(stores.read_store(spark, f"{tmp_out}/tips")) == rows_of_spark(
        stores.tip_store_upsert(spark, f"{tmp_out}/in"))
    assert rows_of_spark(stores.read_review_store(spark, f"{tmp_out}/current")) == rows_of_spark(
        inputs.current(spark, f"{tmp_out}/in"))


def test_store_keeps_null_identities_together(spark, tmp_out):
    rows = spark.createDataFrame(
        [("u", None, None, "t", 3, "a"), ("u", None, None, "t", None, "b"), ("u", "b", None, None, 1, "a")],
        "user_id string, business_id string, tip_date date, text string, likes int, source string",
    )
    store = f"{tmp_out}/store"
    stores.merge_tips(store, rows)
    stores.merge_tips(store, rows.where("source = 'a'"))
    got = sorted((r.business_id or "", r.likes, r.n_copies) for r in stores.read_store(spark, store).collect())
    assert got == [("", 3, 2), ("b", 1, 1)]
