"""Benchmark decontamination: finds benchmark items in documents, edits included.

An item with at most `1 - similarity` of its words edited keeps a run of words
intact, and each such run points at an item-sized window of the document. The
CGK embedding walks through item and window with shared random bits, which
turns their edit distance into a Hamming distance; windows that agree with the
item on sampled positions of any repetition are candidates, and the exact edit
distance in words decides. The number of repetitions follows from the wanted recall.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents

HITS = "array<struct<item_id: long, first_word: int, edits: int>>"
BLOCK_ITEMS = 20_000
BLOCK_CELLS = 50_000_000
CHECK_CELLS = 100_000
_WORD = string.ascii_lowercase + string.digits
PLAIN = bytes(ord(chr(c).lower()) if chr(c).lower() in _WORD or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
PAD = np.int64(0)
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u3400-\u4dbf"
                      "\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
# Latin-1, general, CJK and full-width punctuation.
MARKS = re.compile("[\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u3020\u3030"
                   "\u30fb\ufe30-\ufe4f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit code per word; codes hold within one process.

    Case of A-Z and punctuation are ignored. In scripts without spaces every character is a word.
    """
    text = text or ""
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", MARKS.sub(" ", text))
    words = text.encode().translate(PLAIN).split()
    return np.fromiter(map(hash, words), np.int64, len(words))


def edit_distance(items: np.ndarray, sizes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Fewest word edits that turn each padded item into some run of words of its window."""
    columns = np.arange(windows.shape[1] + 1)
    row = np.zeros((len(items), len(columns)), np.int64)
    best = np.full(len(items), np.iinfo(np.int64).max)
    for k in range(items.shape[1]):
        best = np.where(sizes == k, row.min(axis=1), best)
        step = np.empty_like(row)
        step[:, 0] = k + 1
        step[:, 1:] = np.minimum(row[:, :-1] + (windows != items[:, k:k + 1]), row[:, 1:] + 1)
        row = np.minimum.accumulate(step - columns, axis=1) + columns
    return np.where(sizes == items.shape[1], row.min(axis=1), best)


class ItemFinder:
    """Finds one block of benchmark items in texts."""

    def __init__(self, texts: list[str], similarity: float = 0.8, recall: float = 0.99, sampled: int = 2, seed: int = 7):
        self.words = [word_codes(t) for t in texts]
        self.sizes = np.array([len(w) for w in self.words])
        self.budget = np.floor((1 - similarity) * self.sizes + 1e-9).astype(np.int64)
        self.rng = np.random.default_rng(seed)
        width = max(self.sizes, default=1) or 1
        self.items = np.full((len(texts), width), PAD)
        for k, words in enumerate(self.words):
            self.items[k, :len(words)] = words
        # With e edits, some run of at least (words - e) / (e + 1) words is intact.
        intact = np.ceil((self.sizes - self.budget) / (self.budget + 1)).astype(int).clip(max=4)
        self.seeds = {q: self._runs(q, np.flatnonzero((intact == q) & (self.sizes > 0)))
                      for q in sorted(set(intact[self.sizes > 0]))}
        agree = self._agreement() ** sampled
        self.repetitions = max(1, math.ceil(math.log(1 - recall) / math.log(max(1e-9, 1 - min(agree, 0.999)))))
        self.walks = self.rng.integers(0, 2**63, (self.repetitions, 3 * width), dtype=np.int64) | 1
        self.samples = self.rng.random((self.repetitions, sampled))

    @staticmethod
    def _hash_runs(words: np.ndarray, q: int) -> np.ndarray:
        out = np.zeros(max(0, len(words) - q + 1), np.int64)
        for k in range(q):
            out = out * np.int64(1_000_003) + words[k:len(words) - q + 1 + k]
        return out

    def _runs(self, q: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted run codes with their item and position, and a bit table that rules out most other runs."""
        codes = [self._hash_runs(self.words[k], q) for k in chosen]
        code = np.concatenate(codes)
        order = np.argsort(code, kind="stable")
        table = np.zeros(1 << 20, bool)
        table[code & 0xFFFFF] = True
        item = np.repeat(chosen, [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes])
        return code[order], item[order], place[order], table

    @staticmethod
    def embed(words: np.ndarray, walk: np.ndarray) -> np.ndarray:
        """CGK embedding: emits the word under the pointer, which moves on when the step's random bit of that word is 1.

        `walk` holds the random factors of the steps, for all rows or one line for each.
        """
        at = np.zeros(len(words), np.int64)
        rows, out = np.arange(len(words)), np.empty((len(words), walk.shape[-1]), np.int64)
        padded = np.concatenate([words, np.full((len(words), 1), PAD)], axis=1)
        for step, factor in enumerate(walk.T):
            out[:, step] = padded[rows, at]
            at = np.minimum(at + (out[:, step] * factor < 0), words.shape[1])
        return out

    def _agreement(self, trials: int = 200) -> float:
        """Share of embedded positions on which items agree with copies edited up to the budget."""
        chosen = self.rng.choice(len(self.items), trials) if len(self.items) else []
        shares = []
        for k in chosen:
            words = list(self.words[k])
            for _ in range(self.budget[k]):
                at = int(self.rng.integers(0, max(1, len(words))))
                kind = self.rng.integers(0, 3)
                words[at:at + (kind != 0)] = [] if kind == 1 else [int(self.rng.integers(1, 2**62))]
            if not len(self.words[k]):
                continue
            pair = np.full((2, max(len(words), self.sizes[k])), PAD)
            pair[0, :self.sizes[k]], pair[1, :len(words)] = self.words[k], words
            walk = self.rng.integers(0, 2**63, 2 * self.sizes[k], dtype=np.int64) | 1
            shares.append(float(np.equal(*self.embed(pair, walk)).mean()))
        # Aim at items that embed badly, not at the mean.
        return float(np.quantile(shares, 0.1)) if shares else 1.0

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (item, start) pairs that an intact run of words points at."""
        found = []
        for q, (codes, item, place, table) in self.seeds.items():
            runs = self._hash_runs(words, q)
            at = np.flatnonzero(table[runs & 0xFFFFF])
            low, high = np.searchsorted(codes, runs[at], "left"), np.searchsorted(codes, runs[at], "right")
            n = high - low
            each = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append(np.stack([item[each], np.repeat(at, n) - place[each]]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item, first word, edits) of every item in the text, at its best place."""
        return self.find_in(word_codes(text))

    def find_in(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        item, start = self.windows(words)
        best: dict[int, tuple[int, int]] = {}
        for low in range(0, len(item), 4096):
            self._check(words, item[low:low + 4096], start[low:low + 4096], best)
        return [(k, first, edits) for k, (edits, first) in sorted(best.items())]

    def _check(self, words: np.ndarray, item: np.ndarray, start: np.ndarray, best: dict) -> None:
        width, slack = self.items.shape[1], int(self.budget.max(initial=0))
        padded = np.concatenate([np.full(width + slack, PAD), words, np.full(2 * (width + slack), PAD)])
        columns = np.arange(width)
        window = padded[(start + width + slack)[:, None] + columns]
        window = np.where(columns < self.sizes[item][:, None], window, PAD)
        same = (window == self.items[item]).all(axis=1)
        done = 0
        while done < self.repetitions and not same.all():
            rest = np.flatnonzero(~same)
            # As many repetitions at once as fit into arrays of bounded size.
            part = slice(done, done + max(1, CHECK_CELLS // (len(rest) * width)))
            walks, done = self.walks[part], part.stop
            steps = (self.samples[part] * 2 * self.sizes[item[rest]][:, None, None]).astype(int).reshape(-1, self.samples.shape[1])
            upto = np.tile(walks[:, :steps.max() + 1], (len(rest), 1))
            ours, theirs = (self.embed(np.repeat(x, len(walks), axis=0), upto) for x in (window[rest], self.items[item[rest]]))
            agree = (np.take_along_axis(ours, steps, 1) == np.take_along_axis(theirs, steps, 1)).all(axis=1)
            same[rest] = agree.reshape(len(rest), -1).any(axis=1)
        item, start = item[same], start[same]
        if not len(item):
            return
        around = padded[(start + width)[:, None] + np.arange(width + 2 * slack)]
        edits = edit_distance(self.items[item], self.sizes[item], around)
        for i in np.flatnonzero(edits <= self.budget[item]):
            best[int(item[i])] = min(best.get(int(item[i]), (1 << 30, 0)), (int(edits[i]), max(0, int(start[i]))))


def finders(texts: list[str]) -> Iterator[tuple[int, ItemFinder]]:
    """Finders for all texts, in blocks of similar length, each with the place of its first text.

    Texts come in order of length. A block pads its items to the longest, and its size counts that.
    """
    first = 0
    for k, text in enumerate(texts):
        if k > first and (k - first >= BLOCK_ITEMS or (k - first + 1) * len(text) > BLOCK_CELLS):
            yield first, ItemFinder(texts[first:k])
            first = k
    if texts:
        yield first, ItemFinder(texts[first:])


def found_items(text: str | Column, ids: list[int | None], texts: list[str]) -> Column:
    """Array column with the items (their ids) that the text contains."""
    held: list[tuple[int, ItemFinder]] = []

    @F.pandas_udf(HITS)
    def find(docs: pd.Series) -> pd.Series:
        if not held:
            held.extend(finders(texts))
        out = []
        for words in map(word_codes, docs):
            out.append([{"item_id": ids[first + i], "first_word": w, "edits": e}
                        for first, finder in held for i, w, e in finder.find_in(words)])
        return pd.Series(out, dtype=object)

    return find.asNondeterministic()(text)


def item_sets(benchmark: DataFrame, items: int = 200_000, characters: int = 100_000_000) -> Iterator[tuple[list[int], list[str]]]:
    """The benchmark's ids and texts in order of length, in sets small enough for every task to hold one.

    Public benchmarks fit into one set, so documents are read once; a larger
    table takes a pass per set. Items without a word are left out.
    """
    worded = benchmark.select("item_id", "text").where(F.col("text").rlike("[A-Za-z0-9\\x{80}-\\x{10FFFF}]"))
    ids, texts, size = [], [], 0
    for row in worded.orderBy(F.length("text")).toLocalIterator():
        if texts and (len(texts) == items or size + len(row["text"]) > characters):
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
    if texts:
        yield ids, texts


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, first_word, edits.

    An item is found where at most a fifth of its words are edited. Case and
    punctuation do not count. NULL texts contain nothing. An item repeated in
    the benchmark is reported under each of its ids.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, first_word int, edits int")
    for ids, texts in item_sets(benchmark):
        hits = docs.select(F.col(doc_id).alias("doc_id"), F.explode(found_items(F.col(text), ids, texts)).alias("hit"))
        found = found.unionByName(hits.select("doc_id", "hit.*"))
    return found


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows whose text contains no benchmark item; all columns stay as they are."""
    for ids, texts in item_sets(benchmark):
        docs = docs.where(F.size(found_items(F.col("text"), ids, texts)) == 0)
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark table, with the item and its edit distance."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    return contaminated(read_documents(spark, base_dir), benchmark)
