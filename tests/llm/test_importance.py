"""Importance resampling against a plain computation, text by text."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from reviewlens.llm.importance import resample
from tests.llm.rows import ODD, table, words


def ngrams(text, longest):
    found = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def plain(texts, target, percent, least, longest, buckets, seed):
    def hashed(text):
        return [crc32(g.encode()) % buckets for g in ngrams(text, longest)[1]]

    s, t = Counter(b for x in texts for b in hashed(x)), Counter(b for x in target for b in hashed(x))
    ns, nt = s.total(), t.total()
    rows = []
    for i, text in enumerate(texts):
        found = hashed(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (ns + buckets) / ((s[b] + 1) * (nt + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(found), weight, score))
    fit = [r for r in rows if len(ngrams(texts[r[0]], 1)[0]) >= least]
    order = sorted(fit, key=lambda r: (-r[3], r[0]))[:percent * len(fit) // 100]
    rank = {r[0]: k + 1 for k, r in enumerate(order)}
    return [(*r, rank.get(r[0])) for r in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_plain_computation(spark, longest):
    texts = ODD + [words(k, k) for k in range(200)] + [words(3, 30), "--Same, same; SAME!--", "straße İI"]
    target = [words(k, 50, 40) for k in range(1000, 1010)] + [None]
    docs = table(spark, texts).repartition(7)
    got = sorted(tuple(r) for r in resample(docs, table(spark, target), 25, 20, longest, 500, 9).collect())
    assert got == plain(texts, target, 25, 20, longest, 500, 9)


def test_drawn_documents_resemble_the_target(spark):
    # Two vocabularies: documents 0 to 199 use the target's words, the others spell them backwards.
    near, far = [words(k, 40, 30) for k in range(200)], [words(k, 40, 30)[::-1] for k in range(200, 1000)]
    drawn = resample(table(spark, near + far), table(spark, near[:20]), 10).where("rank IS NOT NULL").collect()
    assert len(drawn) == 100 and sum(r.doc_id < 200 for r in drawn) > 60


def test_missing_and_repeated_rows_and_empty_tables(spark):
    docs = table(spark, [words(1, 30), None])
    rows = docs.unionByName(docs).selectExpr("nullif(doc_id, 1) AS doc_id", "text", "lang AS rank", "body AS weight")
    got = resample(rows, table(spark, []), 50).collect()
    assert sorted((r.doc_id is None, r.n_features, r["rank"]) for r in got if r.doc_id is None) == [(True, 0, None)] * 2
    assert [r["rank"] for r in got if r.doc_id == 0].count(None) == 1
    assert resample(table(spark, []), table(spark, ["a b"])).count() == 0
