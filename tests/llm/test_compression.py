import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.llm.compression import ORDER, score_texts
from tests.llm.rows import ODD, table, words

TEXTS = ODD + [words(k, 30 + k) for k in range(25)] + ["zebra quagga"]


def plain_scores(texts, held_out):
    """The same model with dictionaries, one byte at a time."""
    data = [(t or "").encode().lower() for t in texts]
    trie: dict[bytes, Counter] = {}
    for d, test in zip(data, held_out):
        for i, symbol in enumerate(d + b"\xff"):
            for n in range(0 if test else min(i, ORDER) + 1):
                trie.setdefault(d[i - n:i], Counter())[symbol] += 1
    tokens = Counter(w for d, test in zip(data, held_out) if not test for w in [*d.split(), b"\n"])
    total = sum(tokens.values())
    for d in data:
        score = 0.0
        for i, symbol in enumerate(d + b"\xff"):
            excluded: set[int] = set()
            for n in range(min(i, ORDER), -2, -1):
                if n < 0:
                    score -= math.log10(257 - len(excluded))
                    break
                left = {s: c for s, c in trie.get(d[i - n:i], {}).items() if s not in excluded}
                weight = sum(left.values()) + len(left)
                if symbol in left:
                    score += math.log10(left[symbol] / weight)
                    break
                if left:
                    score += math.log10(len(left) / weight)
                excluded |= left.keys()
        found = [*d.split(), b"\n"]
        base = sum(math.log10((tokens[w] + 0.5) / (total + 0.5 * (len(tokens) + 1))) for w in found)
        yield len(found), sum(w in tokens for w in found), total, base, score


@pytest.mark.parametrize("part", [3, 1])
def test_scores_match_a_dictionary_trie(spark, part):
    docs = table(spark, TEXTS).withColumn("held_out", F.col("doc_id") % part == part - 1)
    rows = {r["doc_id"]: r for r in score_texts(docs, block_bytes=4000).collect()}
    assert len(rows) == len(TEXTS)
    for i, want in enumerate(plain_scores(TEXTS, [i % part == part - 1 for i in range(len(TEXTS))])):
        assert tuple(rows[i][c] for c in ("n_tokens", "n_known", "train_tokens")) == want[:3]
        assert (rows[i]["base_score"], rows[i]["score"]) == pytest.approx(want[3:], rel=1e-9)


def test_empty_table(spark):
    assert score_texts(table(spark, []).withColumn("held_out", F.lit(False))).count() == 0
