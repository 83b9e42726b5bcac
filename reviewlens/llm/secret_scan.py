"""Secret scan: credential patterns, and random strings given away by how badly a tokenizer compresses them.

A vocabulary trained on text spends one token on several characters of
language but nearly one per character of a random key. Strings with few
characters per token are reported unless they are known digests or identifiers.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST = 20
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{{{LEAST},}}")
# What joins names, paths and keys; those that occur within keys come last.
SEPARATORS = "=/_+-"
# Digests of 128 to 512 bits in hexadecimal, and UUIDs: unguessable-looking, but not secret.
KNOWN = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})", re.I)
# How the vocabulary file splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of assigned credentials, access-key ids and long hexadecimal strings."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


class RandomStrings:
    """Finds strings whose characters per token stay below `most`."""

    def __init__(self, ranks: str, most: float):
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("scan", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.most = most

    def compresses_badly(self, value: str) -> bool:
        tokens = sum(len(self.encoding.encode_ordinary(value[i:i + 1000])) for i in range(0, len(value), 1000))
        return len(value) < self.most * tokens

    def parts(self, value: str, start: int, taken: list[Span], separators: str = SEPARATORS) -> list[Span]:
        """The whole string if it is random, else what is random between its separators.

        A readable name or path in front of a key would otherwise hide it.
        """
        end = start + len(value)
        if len(value) < LEAST or KNOWN.fullmatch(value):
            return []
        if not any(a < end and start < b for a, _, b in taken) and self.compresses_badly(value):
            return [(start, 3, end)]
        separators = separators.lstrip("".join(set(separators) - set(value)))
        if not separators:
            return []
        found = []
        for part in value.split(separators[0]):
            found += self.parts(part, start, taken, separators[1:])
            start += len(part) + 1
        return found

    def spans(self, text: str, taken: list[Span]) -> list[Span]:
        return [span for m in CANDIDATE.finditer(text) for span in self.parts(m[0], m.start(), taken)]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def secret_spans(text: str | Column, ranks: str, most: float = 2.0) -> Column:
    """Struct column: counts per pattern, digest of the pattern spans, and all spans as `kind:start:end`.

    Offsets count code points, ends are exclusive. NULL counts as empty.
    Random strings are reported only where no pattern already matches.
    """
    held: list[RandomStrings] = []

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        if not held:
            held.append(RandomStrings(ranks, most))
        rows = []
        for doc in texts:
            doc = doc or ""
            base = pattern_spans(doc)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            digest = hashlib.sha256(written(base).encode()).hexdigest()
            rows.append((*counts, digest, written(base + held[0].spans(doc, base))))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scan(text)


def scan_secrets(docs: DataFrame, tokenizer_dir: str | None = None,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        ranks = f.read()
    return docs.select(F.col(doc_id).alias("doc_id"), secret_spans(F.col(text), ranks).alias("s")).select("doc_id", "s.*")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_documents(spark, base_dir))
