import numpy as np
import pytest

from reviewlens.llm import repeats
from reviewlens.llm.repeats import remove_repeats, repeated_windows
from tests.llm.rows import ODD, table, words

WIDTH = 100


def expected(texts):
    data, seen = [(t or "").encode() for t in texts], {}
    for d in data:
        for k in range(len(d) - WIDTH + 1):
            seen[d[k:k + WIDTH]] = seen.get(d[k:k + WIDTH], 0) + 1
    kept = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - WIDTH + 1):
            if seen[d[k:k + WIDTH]] > 1:
                gone[k:k + WIDTH] = True
        kept.append((np.frombuffer(d, np.uint8)[~gone].tobytes(), int(np.diff(gone.astype(int), prepend=0).clip(0).sum())))
    return dict(enumerate(kept))


def sample():
    passage, notice = words(5, 60), words(6, 25)
    texts = [f"{words(k, 40)} {passage if k % 3 else notice} {words(k + 50, 30 + k)}" for k in range(30)]
    texts += [words(99, 80)] * 3 + [words(99, 80) + " tail", words(98, 50) + " " + words(97, 50) + " " + words(98, 50)]
    return texts + ODD


@pytest.mark.parametrize("most", [repeats.AT_ONCE, 3, 1])
def test_removal_matches_counting_every_window(spark, monkeypatch, most):
    monkeypatch.setattr(repeats.repeats_among, "__defaults__", (most,))
    texts = sample() + ["\u00e9 " * 90 + words(k, 3) for k in range(6)]
    got = {r["doc_id"]: (bytes(r["kept"]), len(r["removed"])) for r in remove_repeats(table(spark, texts), WIDTH).collect()}
    assert got == expected(texts)


def test_runs_continue_over_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 1 << 12)
    passage = words(1, 2000)
    texts = [passage, words(2, 77) + passage + words(3, 9), words(4, 500)]
    got = {r["doc_id"]: (bytes(r["kept"]), len(r["removed"])) for r in remove_repeats(table(spark, texts), WIDTH).collect()}
    assert got == expected(texts)


def test_sorted_columns_find_equal_windows():
    rng = np.random.default_rng(4)
    rows = rng.integers(0, 2, (60, 20)).astype(np.uint8)
    found = repeated_windows(rows, 7)
    for column in range(14):
        texts = [r[column:column + 7].tobytes() for r in rows]
        assert found[:, column].tolist() == [texts.count(t) > 1 for t in texts]


def test_empty_table(spark):
    assert remove_repeats(table(spark, [])).count() == 0
