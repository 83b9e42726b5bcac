import random

import numpy as np
import xxhash

from reviewlens.llm.simhash import fingerprint_links, near_duplicates, simhash
from tests.llm.rows import ODD, table, words


def plain_simhash(text):
    found = (text or "").encode().lower().split()
    runs = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, budget=3):
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if bin(a ^ b).count("1") <= budget and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def test_fingerprints_and_components_match_all_pairs(spark):
    base = words(3, 300)
    near = [base.replace(" ", "  ", k) + " end" * (k % 3) for k in range(8)]
    texts = ODD + near + [words(k, 50) for k in range(20)]
    prints = [plain_simhash(t) for t in texts]
    assert [simhash(t) for t in texts] == prints
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, components(prints)))}


def test_links_connect_what_close_fingerprints_connect(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(15):  # a chain of drifting fingerprints
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    rows = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = fingerprint_links(spark.createDataFrame(rows, "fp long"), 3).collect()
    place = {r[0]: i for i, r in enumerate(rows)}
    label = list(range(len(values)))
    for _ in values:
        for a, b in links:
            low = min(label[place[a]], label[place[b]])
            label[place[a]] = label[place[b]] = low
    assert label == components(values)


def test_empty_table(spark):
    assert near_duplicates(table(spark, [])).count() == 0
