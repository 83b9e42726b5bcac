"""Language-model scores by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts with counts. The next byte is predicted
from the longest known context; if it was never seen there, the model escapes
to the next shorter one, where the bytes already ruled out are excluded. The
trie and the word counts live in distributed tables: every block of documents
asks for the entries it needs, so nothing has to fit into one task.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import fold, lower_ascii, read_documents, saved_in_buckets

ORDER = 4
END = b"\xff"  # closes every text; UTF-8 never contains it
END_TOKEN = b"\n"  # the token after a text's last word; no word contains white space
SLICE = 1 << 21
SYMBOLS = 257


def word_key(word: bytes) -> int:
    """Negative 63-bit hash, apart from the keys of contexts, which are positive."""
    return (xxhash.xxh64_intdigest(word) >> 1) - (1 << 63)


def longest_contexts(texts: list[bytes]) -> np.ndarray:
    """Key of each byte with up to ORDER bytes before it in its text: length in the top byte, then the bytes."""
    data = np.frombuffer(END.join([*texts, b""]), np.uint8).astype(np.int64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    place = np.arange(len(data)) - np.repeat(np.append(0, ends[:-1]), np.diff(ends, prepend=0))
    length = np.minimum(place, ORDER) + 1
    code = data.copy()
    for back in range(1, ORDER + 1):
        code[back:] |= np.where(place[back:] >= back, data[:-back] << (8 * back), 0)
    return length << 56 | code


def shorter(keys: np.ndarray) -> np.ndarray:
    """The same byte with one byte less of context."""
    length = (keys >> 56) - 1
    return length << 56 | keys & ((1 << 8 * length) - 1)


def context_of(keys: np.ndarray) -> np.ndarray:
    """The bytes before the last one, as a key; the empty context is 0."""
    return ((keys >> 56) - 1) << 56 | (keys & ((1 << 56) - 1)) >> 8


def slices(texts: list[bytes]):
    """Ranges of texts of about two megabytes."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text) + 1
        if size >= SLICE or k == len(texts) - 1:
            yield first, k + 1
            first, size = k + 1, 0


def sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(where, n, len(distinct)).astype(np.int64)


def block_counts(table: pa.Table) -> pa.Table:
    """Keys a block of documents needs, with their counts in its training documents (often 0)."""
    texts, held_out = table["body"].to_pylist(), np.array(table["held_out"].to_pylist(), bool)
    words: Counter = Counter()
    unseen: set[bytes] = set()
    found = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]  # the empty context
    for a, b in slices(texts):
        for text, test in zip(texts[a:b], held_out[a:b]):
            (unseen if test else words).update(text.split() + [END_TOKEN])
        keys = longest_contexts(texts[a:b])
        train = np.repeat(~held_out[a:b], [len(t) + 1 for t in texts[a:b]])
        for chosen in (train, ~train):
            distinct, n = np.unique(keys[chosen], return_counts=True)
            found.append((distinct, n if chosen is train else np.zeros_like(n)))
    keys, n = sums(*map(np.concatenate, zip(*found)))
    total = [(keys, n)]
    for length in range(ORDER + 1, 1, -1):  # every byte also counts in all its shorter contexts
        at = keys >> 56 == length
        low, low_n = shorter(keys[at]), n[at]
        total.append(sums(low, low_n))
        keys, n = sums(np.append(keys[~at], low), np.append(n[~at], low_n))
    keys, n = sums(*map(np.concatenate, zip(*total)))
    spelled = [*words, *(unseen - words.keys())]
    keys = np.append(keys, np.fromiter(map(word_key, spelled), np.int64, len(spelled)))
    n = np.append(n, np.fromiter((words[w] for w in spelled), np.int64, len(spelled)))
    block = pa.array(np.full(len(keys), table["block"][0].as_py(), np.int32))
    return pa.table({"block": block, "key": keys, "n": n})


def context_model(requests: DataFrame) -> DataFrame:
    """(key, n, total, followers, below) for every requested key.

    n counts the byte in its context (or the word). As a context, a key has
    `total` following bytes, `followers` distinct ones, and `below`: how often
    those followers occur in the next shorter context, which an escape excludes there.
    """
    counts = requests.groupBy("key").agg(F.sum("n").alias("n"))
    key = F.col("key")
    less = F.shiftleft(F.shiftright(key, 56) - 1, 56)
    seen = counts.where((key > 0) & (F.col("n") > 0))
    followers = seen.select(
        "n", less.bitwiseOR(F.shiftright(key.bitwiseAND((1 << 56) - 1), 8)).alias("context"),
        F.when(key >= 2 << 56, less.bitwiseOR(F.expr("key & (shiftleft(1L, int(8 * (shiftright(key, 56) - 1))) - 1)")))
        .alias("lower"))
    contexts = (followers.join(seen.select(key.alias("lower"), F.col("n").alias("lower_n")), "lower", "left")
                .groupBy(F.col("context").alias("key"))
                .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("followers"), F.sum("lower_n").alias("below")))
    return counts.join(contexts, "key", "left")


class Trie:
    """The part of the model that one block of documents needs."""

    def __init__(self, table: pa.Table):
        key = table["key"].to_numpy()
        order = np.argsort(key)
        self.key = key[order]
        self.n, self.total, self.followers, self.below = (
            table[c].fill_null(0).to_numpy()[order] for c in ("n", "total", "followers", "below"))

    def at(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.key, keys)

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each key's last byte after the bytes before it."""
        result, rest = np.zeros(len(keys)), np.arange(len(keys))
        gone_n = gone = np.zeros(len(keys), np.int64)  # occurrences and number of the excluded bytes
        while len(rest):
            context, n = self.at(context_of(keys)), self.n[self.at(keys)]
            kinds = self.followers[context] - gone
            weight = self.total[context] - gone_n + kinds
            seen = n > 0
            share = np.where(seen, n, kinds) / np.maximum(weight, 1)
            result[rest] += np.log10(np.where(seen | (kinds > 0), share, 1.0))
            last = ~seen & (keys >> 56 == 1)  # not even known without context: any byte left is as likely
            result[rest[last]] -= np.log10(SYMBOLS - self.followers[context[last]])
            go = ~seen & ~last
            rest, context, keys = rest[go], context[go], shorter(keys[go])
            gone_n, gone = self.below[context], self.followers[context]
        return result


def score_block(docs: pa.Table, model: pa.Table, tokens: int, distinct: int) -> pa.Table:
    trie, texts = Trie(model), docs["body"].to_pylist()
    rows: list[tuple] = []
    known: dict[bytes, int] = {}
    for a, b in slices(texts):
        keys, where = np.unique(longest_contexts(texts[a:b]), return_inverse=True)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts[a:b - 1])])
        scores = np.add.reduceat(trie.log_probability(keys)[where], starts)
        for text, score in zip(texts[a:b], scores):
            words = [*text.split(), END_TOKEN]
            new = list(set(words).difference(known))
            at = trie.at(np.fromiter(map(word_key, new), np.int64, len(new)))
            known.update(zip(new, trie.n[at].tolist()))
            n = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            base = np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1))).sum()
            rows.append((len(words), int((n > 0).sum()), tokens, float(base), float(score)))
    columns = [pa.array(c) for c in zip(*rows)]
    return pa.Table.from_arrays([docs["doc_id"], docs["held_out"], *columns], names=[
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, held_out: str = "held_out", text: str = "text", doc_id: str = "doc_id",
                block_bytes: int = 12_000_000) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from all rows whose `held_out` is false. `score` is the
    log10 probability of the lower-cased text and its end under PPM,
    `base_score` that under smoothed word frequencies. NULL counts as empty.
    Word counts use 63-bit hashes of the words.
    """
    body = lower_ascii(F.col(text))
    size = docs.agg(F.sum(F.octet_length(body))).first()[0] or 0
    block = F.pmod(F.xxhash64(doc_id, text), F.lit(size // block_bytes + 1)).cast("int")
    blocks = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(held_out).alias("held_out"),
                         body.cast("binary").alias("body"), block.alias("block"))
    requests = blocks.groupBy("block").applyInArrow(block_counts, "block int, key long, n long")
    requests = saved_in_buckets(requests.repartition("key"), "key", "ppm_counts", size)
    words = requests.where("key < 0").groupBy("key").agg(F.sum("n").alias("n")).agg(F.sum("n"), F.count_if(F.col("n") > 0))
    tokens, distinct = (int(x or 0) for x in words.first())
    parts = requests.select("block", "key").join(context_model(requests), "key")

    def score(texts: pa.Table, model: pa.Table) -> pa.Table:
        return score_block(texts, model, tokens, distinct)

    return blocks.groupBy("block").cogroup(parts.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document under a model of the four fifths that are not held out."""
    docs = read_documents(spark, base_dir)
    return score_texts(docs.select("doc_id", "text", (fold("doc_id", 5) == 1).alias("held_out")))
