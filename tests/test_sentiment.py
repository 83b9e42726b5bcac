import pytest

from reviewlens.operators import sentiment as operators_sentiment
from reviewlens.operators.sentiment import with_sentiment
from reviewlens.plans import sentiment
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (sentiment.review_sentiment_scores, sentiment.REVIEW_SENTIMENT_SCORES_SQL),
    (sentiment.monthly_sentiment, sentiment.MONTHLY_SENTIMENT_SQL),
    (sentiment.monthly_sentiment_by_year, sentiment.MONTHLY_SENTIMENT_BY_YEAR_SQL),
    (sentiment.city_sentiment, sentiment.CITY_SENTIMENT_SQL),
    (sentiment.business_sentiment_ranking, sentiment.BUSINESS_SENTIMENT_RANKING_SQL),
    (sentiment.sentiment_by_stars, sentiment.SENTIMENT_BY_STARS_SQL),
    (sentiment.word_frequencies, sentiment.WORD_FREQUENCIES_SQL),
    (sentiment.learned_word_polarity, sentiment.LEARNED_WORD_POLARITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql)


def test_sentiment_laws(spark):
    rows = sentiment.review_sentiment_scores(spark, data_dir("odd")).collect()
    for r in rows:
        assert r.n_positive + r.n_negative <= r.n_tokens
        if r.n_tokens == 0:
            assert r.sentiment is None
        else:
            assert -1.0 <= r.sentiment <= 1.0


def test_lexicons_beyond_the_bound_are_refused(spark, monkeypatch):
    texts = spark.createDataFrame([("good bad Good",), (None,)], "text string")
    words = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, polarity int")
    rows = [tuple(r)[1:] for r in with_sentiment(texts, words).orderBy("text").collect()]
    assert rows == [(0, 0, 0, None), (3, 2, 1, 1 / 3)]
    assert [r.n_positive for r in with_sentiment(texts, words.limit(0)).collect()] == [0, 0]
    monkeypatch.setattr(operators_sentiment, "MOST_WORDS", 1)
    with pytest.raises(Exception, match="at most 1 words"):
        with_sentiment(texts, words).collect()
