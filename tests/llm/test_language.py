import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm.language import infer, keep_identified, learn_profiles, predict_language
from tests.llm.rows import ODD, table

PARTS = {"aa": "tion ing the ed er on wh sh".split(), "bb": "eau oi eux que ent ai ez".split(), "cc": "ung sch ei lich ver ge".split()}


def text(lang, seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(PARTS[lang], rng.integers(1, 4))) for _ in range(n))


def labelled(spark):
    return spark.createDataFrame([(text(lang, k), lang) for lang in PARTS for k in range(30)] + [(None, "aa"), ("x", None)],
                                 "text string, lang string")


def test_held_out_texts_get_their_language(spark):
    names, profiles = learn_profiles(labelled(spark))
    rows = spark.createDataFrame([(lang, text(lang, 1000 + k)) for lang in PARTS for k in range(20)], "lang string, text string")
    got = rows.select("lang", predict_language("text", names, profiles).alias("p")).select("lang", "p.*").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 59
    assert all(0 <= r["score"] <= 1 for r in got)


def test_mixture_finds_both_languages_and_their_shares(spark):
    names, profiles = learn_profiles(labelled(spark))
    chosen, share = infer(f"{text('aa', 7, 300)} {text('cc', 8, 300)}".encode(), profiles)
    assert {names[i] for i in chosen} == {"aa", "cc"}
    assert 0.3 < share[0] < 0.7


def test_odd_texts(spark):
    names, profiles = learn_profiles(labelled(spark))
    docs = table(spark, ODD)
    got = dict(docs.select("doc_id", predict_language("text", names, profiles)["lang_pred"]).collect())
    assert [i for i, p in got.items() if p == "und"] == [0, 1, 2, 4, 9]
    kept = keep_identified(docs, names, profiles)
    assert kept.columns == docs.columns and {0, 1, 2, 4, 9}.isdisjoint(r[0] for r in kept.collect())


def test_unknown_languages_go_and_clean_texts_stay(spark):
    names, profiles = learn_profiles(labelled(spark))
    rng = np.random.default_rng(3)
    # Random letters, made up for the test, stand for languages that were never learned.
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "".join(map(chr, range(0x430, 0x450))), "".join(map(chr, range(0x4E00, 0x5E00)))]
    unknown = [" ".join("".join(rng.choice(list(a), 6)) for _ in range(60)) for a in alphabets for _ in range(10)]
    clean = [text(lang, 2000 + k) for lang in PARTS for k in range(20)] + [f"{text('aa', 9, 6)} mail77@example.com 5755695738806562"]
    kept = keep_identified(table(spark, clean + unknown), names, profiles)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(len(clean)))


def test_nothing_learned(spark):
    names, profiles = learn_profiles(labelled(spark).where(F.lit(False)))
    got = table(spark, ["word"]).select(predict_language("text", names, profiles).alias("p")).first()["p"]
    assert (names, got["lang_pred"], got["score"]) == ([], "und", 0.0)
