"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

from reviewlens.llm import periodic
from tests.llm.rows import ODD, table, words


def every_run(text, least=6, times=4):
    tokens = (text or "").encode().split()
    found = {}
    for q in range(1, len(tokens) // times + 1):
        i = 0
        while i + q < len(tokens):
            end = i
            while end + q < len(tokens) and tokens[end] == tokens[end + q]:
                end += 1
            length = end - i + q
            if end > i and length >= max(least, times * q):
                found.setdefault((i, length), q)  # smaller periods come first
            i = end + 1
    return sorted((i, n, q) for (i, n), q in found.items())


def repeats(seed):
    """Made-up text: random stretches of few words, many of them repeated a number of times."""
    rng = random.Random(seed)
    parts = []
    for _ in range(rng.randint(1, 8)):
        part = [rng.choice("abc" if rng.random() < 0.6 else "abcdefghij") for _ in range(rng.randint(1, 30))]
        parts += part * rng.choice([1, 1, 2, 3, 4, 5, 9])
        parts = parts[:len(parts) - rng.randint(0, 3)]
    return " ".join(parts)


def test_runs_match_the_search_of_all_periods(spark):
    texts = ODD + [repeats(k) for k in range(300)] + [words(5, 30) + " " + words(6, 17) * 7, "a b " * 4, "a " * 5, "a " * 6]
    got = {r.doc_id: r for r in periodic.collapse_runs(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert sum(len(r.runs) for r in got.values()) > 300
    for i, text in enumerate(texts):
        runs = every_run(text)
        assert [tuple(r) for r in got[i].runs] == runs, text
        tokens = (text or "").encode().split()
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert got[i].collapsed == b" ".join(t for k, t in enumerate(tokens) if k not in dropped).decode()


def test_texts_are_searched_apart():
    texts = [repeats(k) for k in range(60)] * 2
    together = list(periodic.collapse_texts(texts, 6, 4))
    assert together == [found for t in texts for found in periodic.collapse_texts([t], 6, 4)]


def test_long_monotonous_text(spark):
    row = periodic.run_summary(table(spark, ["na " * 1_000_000 + "end"])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 1_000_000, 1, 10**9)
    assert row.collapsed_sha256 == hashlib.sha256(b"na end").hexdigest()


def test_longest_run_and_digests(spark):
    # The same length twice: the earlier run counts.
    row = periodic.run_summary(table(spark, ["a b a b a b a b x c d c d c d c d"])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 8, 2, 4000)
    assert row.runs_sha256 == hashlib.sha256(b"0,8,2\n9,8,2\n").hexdigest()


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = table(spark, ["x " * 9, None])
    both = docs.unionByName(docs).selectExpr("nullif(doc_id, 1) AS doc_id", "text", "lang AS runs", "source AS collapsed")
    rows = sorted((r.doc_id is None, r.n_runs, r.start) for r in periodic.run_summary(both).collect())
    assert rows == [(False, 1, 0), (False, 1, 0), (True, 0, None), (True, 0, None)]
    assert periodic.run_summary(table(spark, [])).count() == 0
