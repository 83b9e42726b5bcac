"""Column rules checked against plain-Python statements of the same rules on made-up values."""

import datetime
import random

from pyspark.sql import functions as F

from reviewlens.functions import columns as C


def _values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_dates_strict_and_lenient(spark):
    values = ["5/8/2009", "05/08/2009", " 5/8/2009 ", "2/30/2013", "13/5/2012", "2013-05-04", "", None,
              "2/29/2012", "2/29/2013", "1/1/10", "junk"]
    strict = _values(spark, values, C.parse_mdy_date)
    d = datetime.date
    assert strict == [d(2009, 5, 8), d(2009, 5, 8), d(2009, 5, 8), None, None, None, None, None,
                      d(2012, 2, 29), None, None, None]
    lenient = _values(spark, values, C.parse_mdy_date_lenient)
    assert lenient[3] == d(2013, 3, 2) and lenient[4] == d(2013, 1, 5) and lenient[9] == d(2013, 3, 1)
    assert lenient[0] == d(2009, 5, 8) and lenient[5] is None and lenient[11] is None


def test_stars(spark):
    values = ["4", "4.0", " 4 ", "five", "n/a", "NaN", "", None, "0", "5.5", "3.5", "1e0", "+2", ".5"]
    assert _values(spark, values, C.parse_stars) == [4.0, 4.0, 4.0, None, None, None, None, None, None, None,
                                                     3.5, None, 2.0, None]


def test_city_normalization(spark):
    values = ["North Quarry", "north quarry", "North Quarry ", "North  Quarry", "\tNorth\nQuarry", "", "   ", None]
    assert _values(spark, values, C.norm_city) == ["north quarry"] * 5 + [None, None, None]
    assert _values(spark, ["Las Vegas", "Mesa", " Mesa"], C.first_word) == ["Las", "Mesa", ""]


def test_tokens_match_a_plain_split(spark):
    rng = random.Random(7)
    alphabet = ["a", "B", "c", "é", "!", ",", " ", " ", "\t", "\n", " ", "x"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(300)] + [None]
    got = _values(spark, texts, C.tokens)
    want = [[t for t in s.lower().split(" ") if t] if s is not None else [] for s in texts]
    assert got == want


def test_id_validity(spark):
    values = ["abc", "#NAME?", "", "  ", None, "#name?"]
    assert _values(spark, values, C.is_valid_id) == [True, False, False, False, False, True]
    assert _values(spark, values, lambda c: C.is_valid_id(c, ())) == [True, True, True, True, False, True]


def test_lenient_dates_roll_over_like_a_calendar(spark):
    def rolled(m, d, y):
        # Months past December carry into later years; days past a month's end carry into later months.
        y2, m2 = y + (m - 1) // 12, (m - 1) % 12 + 1
        return datetime.date(y2, m2, 1) + datetime.timedelta(days=d - 1)

    cases = [(m, d, y) for m in range(1, 26, 2) for d in range(1, 40, 3) for y in (1999, 2012, 2016)]
    texts = [f"{m}/{d}/{y}" for m, d, y in cases]
    got = _values(spark, texts, C.parse_mdy_date_lenient)
    assert got == [rolled(m, d, y) for m, d, y in cases]
