"""The text-export analyses on small hand-made files, under the defaults and under the old-behaviour switches."""

import datetime
import os

import pytest

from reviewlens import jobs
from reviewlens.plans import exports as ex
from reviewlens.sources import delimited

# Made-up export rows for the test: a header, a blank line, a row cut short after the date, a bad
# and an impossible date, a corrupted id, and a real tip that mentions business_id.
TIPS = """user_id,business_id,date,likes,text,type
u1,b1,5/8/2009,0,good soup,tip
u1,b2,11/22/2011,0,slow line,tip
u1,b1,10/1/2009,1,good soup,tip
u2,b3,01/02/2016,0,open late,tip
u2,b9,3/4/2010,0,no such business,tip
u3,#NAME?,6/7/2012,0,broken key,tip

u4,b1,1/1/2010,0,,
u5,b2,not-a-date,0,bad date,tip
u6,b3,2/2/2017,0,late year,tip
u7,b1,2/30/2009,0,rolls over,tip
u8,b1,4/4/2013,0,asked for my business_id,tip
"""

BUSINESSES = """business_id,c1,city,c3,c4,c5
b1,x,Las Vegas,x,x,x
b2,x,Las Cruces,x,x,x
b3,x,Mesa,x,x,x
b4,x,Tempe,x,x,x
#NAME?,x,Mesa,x,x,x
#NAME?,x,Tempe,x,x,x
"""

# Made-up reviews: doubled spaces, punctuation glued to words, a comma inside the text, a repeated
# rating (u3 rates b2 twice), an empty text, non-numeric stars and a short row.
REVIEWS = """user_id,c1,c2,business_id,c4,stars,date,c7,c8,text
u1,x,x,b1,x,5,1/5/2012,x,x,Good  food good staff
u1,x,x,b2,x,4,1/9/2014,x,x,good! but bad wine
u2,x,x,b2,x,3,2/1/2012,x,x,sharp cheese
u2,x,x,b1,x,3,2/2/2012,x,x,bad,but good later
u3,x,x,b1,x,1,3/3/2013,x,x,awful
u3,x,x,b2,x,2,3/4/2013,x,x,bad bad day today
u3,x,x,b2,x,4,3/5/2013,x,x,good
u4,x,x,b3,x,5,3/6/2013,x,x,
u5,x,x,b3,x,five,3/7/2013,x,x,good
u6,x,x,b3,x,5,3/8/2013
"""

POSITIVE = "good\nsharp\n"
NEGATIVE = "bad\nawful\nsharp\n"

SWITCHES = {"match": "substring", "lenient": True}


@pytest.fixture
def files(spark, tmp_out, monkeypatch):
    # Jobs started from the command line run in the session of the tests and leave its settings alone.
    monkeypatch.setattr("reviewlens.session.build_session", lambda *args, **options: spark)
    paths = {}
    for name, body in [("tips", TIPS), ("businesses", BUSINESSES), ("reviews", REVIEWS),
                       ("positive", POSITIVE), ("negative", NEGATIVE)]:
        paths[name] = os.path.join(tmp_out, f"{name}.csv")
        with open(paths[name], "w") as f:
            f.write(body)
    paths["out"] = tmp_out
    return paths


def test_rows_loaded(spark, files):
    assert delimited.load_tips_text(spark, files["tips"]).count() == 10
    assert delimited.load_tips_text(spark, files["tips"], match="substring").count() == 9
    assert delimited.load_businesses_text(spark, files["businesses"]).count() == 6
    assert delimited.load_reviews_text(spark, files["reviews"]).count() == 8
    users = {r.user_id for r in delimited.load_tips_text(spark, files["tips"]).collect()}
    assert "u4" not in users and "u8" in users


def test_top_cities(spark, files):
    got = [tuple(r) for r in ex.top_cities_from_exports(spark, files["businesses"], files["tips"]).collect()]
    assert got == [("Las Vegas", 4), ("Las Cruces", 2), ("Mesa", 2)]
    old = ex.top_cities_from_exports(spark, files["businesses"], files["tips"], first_word=True,
                                     match="substring", invalid=())
    assert [tuple(r) for r in old.collect()] == [("Las", 5), ("Mesa", 3), ("Tempe", 1)]


def test_user_activity(spark, files):
    rows = {r.user_id: (r.first_date, r.last_date, r.n) for r in ex.user_activity_from_exports(spark, files["tips"]).collect()}
    assert rows["u1"] == (datetime.date(2009, 5, 8), datetime.date(2011, 11, 22), 3)
    assert rows["u5"] == (None, None, 1)
    assert rows["u7"] == (None, None, 1)
    lenient = {r.user_id: (r.first_date, r.n) for r in ex.user_activity_from_exports(spark, files["tips"], **SWITCHES).collect()}
    assert lenient["u7"] == (datetime.date(2009, 3, 2), 1)


def _years(df):
    counts = {}
    for r in df.collect():
        counts[r.year] = counts.get(r.year, 0) + 1
    return counts


def test_year_archive(spark, files):
    back = ex.archive_tips_by_year(spark, files["tips"], f"{files['out']}/archive")
    assert _years(back) == {2009: 2, 2010: 1, 2011: 1, 2012: 1, 2013: 1, 2016: 1, 2017: 1, None: 2}
    old = ex.archive_tips_by_year(spark, files["tips"], f"{files['out']}/archive_old", **SWITCHES)
    assert _years(old) == {2009: 3, 2010: 1, 2011: 1, 2012: 1, 2016: 1, 2017: 1, None: 1}
    text = ex.archive_tips_by_year(spark, files["tips"], f"{files['out']}/archive_text", years=(2009, 2016),
                                   fmt="text")
    assert {r.value.split("\t")[0] for r in text.collect()} == {"2009", "2010", "2011", "2012", "2013", "2016"}
    assert all(r.value.split("\t", 1)[1].count(",") == 5 for r in text.collect())


def test_sentiment_scores_in_file_order(spark, files):
    rows = ex.sentiment_from_exports(spark, files["reviews"], files["positive"], files["negative"]).collect()
    assert [r.sentiment for r in rows] == [0.5, -0.25, 0.5, -1.0, -1.0, -0.5, 1.0, None]


def test_monthly_sentiment(spark, files):
    rows = {r.month: (round(r.avg_sentiment, 6), r.avg_stars) for r in ex.monthly_sentiment_from_exports(
        spark, files["reviews"], files["positive"], files["negative"]).collect()}
    assert rows == {"February": (-0.25, 3.0), "January": (0.125, 4.5), "March": (-0.166667, 3.0)}


def test_similar_businesses(spark, files):
    mean = ex.similar_businesses_from_exports(spark, files["reviews"], min_support=1)
    assert [tuple(r) for r in mean.collect()] == [("b1", "b2", 3, 0.927634)]
    keep = ex.similar_businesses_from_exports(spark, files["reviews"], min_support=1, repeats="keep",
                                              match="substring", invalid=())
    assert [tuple(r) for r in keep.collect()] == [("b2", "b2", 1, 1.0), ("b1", "b2", 4, 0.869582)]


def _run(spark, files, job, *options, source=None):
    jobs.main([job, "--input", source or files["out"], "--output", f"{files['out']}/results", *options])


def _result(spark, files, name):
    return [r.value.split("\t") for r in spark.read.text(f"{files['out']}/results/{name}").collect()]


def test_command_line_cities_and_users(spark, files):
    _run(spark, files, "export_cities")
    assert _result(spark, files, "cities") == [["Las Vegas", "4"], ["Las Cruces", "2"], ["Mesa", "2"]]
    _run(spark, files, "export_users")
    assert ["u1", "05/08/2009", "11/22/2011", "3"] in _result(spark, files, "activity")


def test_command_line_top_cities_archive_and_sample(spark, files):
    _run(spark, files, "export_top_cities")
    assert _result(spark, files, "top") == [["Las Vegas", "4"], ["Las Cruces", "2"], ["Mesa", "2"]]
    _run(spark, files, "export_archive")
    years = [y for y, _ in _result(spark, files, "tips_by_year")]
    assert {y: years.count(y) for y in years}["2009"] == 2 and len(years) == 10
    _run(spark, files, "export_sample")
    kept = {tuple(line) for line in _result(spark, files, "sample")}
    assert kept and kept <= {(r.value,) for r in spark.read.text(files["tips"]).collect()}


def test_command_line_sentiment_takes_two_word_lists(spark, files):
    _run(spark, files, "export_sentiment", "--positive-words", files["positive"], "--negative-words", files["negative"])
    assert [(m, float(s), float(stars)) for m, s, stars in _result(spark, files, "months")][:2] == [
        ("February", -0.25, 3.0), ("January", 0.125, 4.5)]
    with pytest.raises(SystemExit):
        _run(spark, files, "export_users", "--positive-words", files["positive"])


def test_command_line_pairs_from_saved_baskets(spark, files):
    # Made-up ratings: ten users rate both businesses alike.
    with open(files["reviews"], "w") as f:
        f.writelines(f"v{i},x,x,{b},x,4,1/5/2012,x,x,fine\n" for i in range(10) for b in ("b1", "b2"))
    _run(spark, files, "export_baskets")
    os.remove(files["reviews"])  # the second job needs the saved lines only
    _run(spark, files, "basket_pairs", source=f"{files['out']}/results")
    assert _result(spark, files, "top") == [["b1,b2", "10", "1.0"]]


def test_all_analyses_in_one_table(spark, files):
    rows = ex.all_from_exports(spark, *(files[n] for n in ("reviews", "businesses", "tips", "positive", "negative"))).collect()
    assert [(r.key, r["rank"], r.n) for r in rows if r.analysis == "cities"] == [
        ("Las Vegas", 1, 4), ("Las Cruces", 2, 2), ("Mesa", 3, 2)]
    assert {r.key for r in rows if r.analysis == "sentiment"} == {"January", "February", "March"}
    assert next(r.n for r in rows if r.analysis == "users" and r.key == "u1") == 3


def test_all_analyses_read_each_file_once(spark, files, monkeypatch):
    read = []

    def watched(load):
        return lambda spark, path, *options: read.append(path) or load(spark, path, *options)

    for name in ("load_reviews_text", "load_tips_text", "load_businesses_text"):
        monkeypatch.setattr(ex, name, watched(getattr(ex, name)))
    found = ex.all_from_exports(spark, *(files[n] for n in ("reviews", "businesses", "tips", "positive", "negative")))
    assert sorted(read) == sorted(files[n] for n in ("reviews", "businesses", "tips"))
    rows = {(r.analysis, r.key): r for r in found.collect()}
    # A text without words counts for the stars of its month only; an unusable id counts for no user or business.
    months = ex.monthly_sentiment_from_exports(spark, files["reviews"], files["positive"], files["negative"]).collect()
    assert {k: (r.score, r.avg_stars) for (a, k), r in rows.items() if a == "sentiment"} == {
        r.month: (pytest.approx(r.avg_sentiment), pytest.approx(r.avg_stars)) for r in months}
    users = ex.user_activity_from_exports(spark, files["tips"]).collect()
    assert {k: (r.first_date, r.last_date, r.n) for (a, k), r in rows.items() if a == "users"} == {
        r.user_id: (r.first_date, r.last_date, r.n) for r in users}


def test_sample_keeps_lines_unchanged(spark, files):
    body = "".join(f"line {i},x\n" for i in range(2000))
    src = os.path.join(files["out"], "lines.txt")
    with open(src, "w") as f:
        f.write(body)
    kept = [r.value for r in ex.sample_dataset(spark, src, f"{files['out']}/sample").collect()]
    assert set(kept) <= set(body.splitlines()) and len(kept) == len(set(kept))
    assert abs(len(kept) - 1600) <= 5 * (0.16 * 2000) ** 0.5 + 1
    keyed = {r.value for r in ex.sample_dataset(spark, src, f"{files['out']}/keyed", key="line").collect()}
    again = {r.value for r in ex.sample_dataset(spark, src, f"{files['out']}/keyed2", key="line").collect()}
    assert keyed == again


def test_tsv_stage_round_trip(spark, tmp_out):
    from reviewlens.sources.text import tsv_line, write_lines

    # Made-up stage rows, with a NULL city that must not shift the columns.
    rows = spark.createDataFrame([("b1", "Las Vegas", 4), ("b2", None, 2), ("b3", "Mesa", 0)],
                                 "business_id string, city string, n bigint")
    path = f"{tmp_out}/stage"
    write_lines(rows.select(tsv_line("business_id", "city", "n").alias("line")), path)
    back = delimited.read_tsv(spark, path, ["business_id", "city", "n"])
    got = sorted((r.business_id, r.city, int(r.n)) for r in back.collect())
    assert got == [("b1", "Las Vegas", 4), ("b2", "", 2), ("b3", "Mesa", 0)]
    fields = delimited.scan_delimited(spark, path, "\t").collect()
    assert all(len(r.fields) == 3 for r in fields)


def test_lines_are_split_once(spark, tmp_out):
    spark.createDataFrame([("u,r,0,b,0,5,1/2/2010,0,review,fine",)], "value string").write.text(f"{tmp_out}/lines")
    rows = delimited.load_reviews_text(spark, f"{tmp_out}/lines").where("user_id <> '' AND business_id <> ''")
    assert [tuple(r)[:3] for r in rows.collect()] == [("u", "b", 5.0)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
