"""Token ids of texts as little-endian unsigned 32-bit arrays, and the cutting of documents into pieces."""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import types

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
END = b"\0\0\0\0"


def tokenizer_json(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer file's contents, which travel to the tasks with the function that uses them."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class ChunkIds(dict):
    """Ids of white-space separated chunks, encoded when first asked for.

    A chunk is split into words as the tokenizer does it, and each word's ids
    come from the tokenizer's merges. Once `remembered` entries are held they
    become the older generation, from which those still in use are taken over;
    the rest goes at the next turn.
    """

    # The vocabulary's word pattern, as far as it concerns printable lower-case ASCII.
    words = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
    plain = re.compile(rb"[!-@\[-~]+")

    def __init__(self, definition: str, remembered: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.remembered = Tokenizer.from_str(definition), remembered
        self.merges = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self.encode(chunk)
        if len(self) >= self.remembered:
            self.older = dict(self)
            self.clear()
        self[chunk] = ids
        return ids

    def encode(self, chunk: bytes) -> bytes:
        if b"<|" in chunk:  # may hold a special token
            found = self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
        elif self.plain.fullmatch(chunk):
            words = self.words.findall(chunk)
            if len(words) > 1:
                return b"".join([self[word] for word in words])
            found = [token.id for token in self.merges.tokenize(chunk.decode())]
        else:
            text = self.tokenizer.normalizer.normalize_str(chunk.decode())
            words = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            found = [token.id for word, _ in words for token in self.merges.tokenize(word)]
        return struct.pack(f"<{len(found)}I", *found)


class ChunkEncoder:
    """Encodes texts chunk by chunk.

    This vocabulary ignores case, drops white space and never joins tokens
    across it, so a text's ids are the ids of its chunks in a row. Natural text
    repeats most chunks, and a lookup is far cheaper than merging.
    """

    def __init__(self, definition: str, remembered: int = 500_000):
        parts = json.loads(definition)
        if "Lowercase" not in json.dumps(parts["normalizer"]) or "\\\\s" not in json.dumps(parts["pre_tokenizer"]):
            raise ValueError("the vocabulary must ignore case and split texts at white space")
        self.ids = ChunkIds(definition, remembered)

    def encode(self, text: str | None) -> bytes:
        data = (text or "").encode()
        if b"<|" not in data:  # special tokens are told apart by case
            data = data.lower()
        return b"".join(map(self.ids.__getitem__, data.split()))


def worker_encoder(definition: str) -> ChunkEncoder:
    """One encoder for all tasks a Python worker runs, so later tasks find the chunks of earlier ones.

    This code travels with each task and is new every time, so the encoder is
    kept in a module of its own that lives as long as the worker. Its two
    generations of half a million short entries take up to about 200 MB.
    """
    kept = sys.modules.setdefault("reviewlens_worker_encoder", types.ModuleType("reviewlens_worker_encoder"))
    if getattr(kept, "definition", None) != definition:
        kept.definition, kept.encoder = definition, ChunkEncoder(definition)
    return kept.encoder


def encoded(text: str | Column, definition: str) -> Column:
    """Binary column: the text's ids followed by id 0; NULL counts as empty."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = worker_encoder(definition)
        return pd.Series([encoder.encode(text) + END for text in texts], dtype=object)

    return encode.asNondeterministic()(text)  # so that the optimizer never computes it twice


def token_pieces(docs: DataFrame, definition: str, capacity: int,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids, cut only where longer than `capacity`."""
    ids = docs.select(F.col(doc_id).alias("doc_id"), encoded(F.col(text), definition).alias("all_ids"))
    last = F.floor((F.length("all_ids") / 4 - 1) / capacity).cast("int")
    cut = ids.select("doc_id", "all_ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    return cut.select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"substring(all_ids, piece * {4 * capacity} + 1, {4 * capacity})").alias("ids"),
    ).select("doc_id", "piece", "start", (F.length("ids") / 4).cast("long").alias("length"), "ids")
