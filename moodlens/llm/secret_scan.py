"""Secrets in texts: known forms, and random strings that a tokenizer cannot shorten.

A byte-pair vocabulary needs few tokens for language and many for random
characters. A long unbroken string with few characters per token is therefore
reported, unless it is a digest, a UUID or a plain identifier.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.sources.tables import table_path

#: Order of the kinds among spans that start together.
KINDS = ("assign", "access", "hex", "random")
#: A string of at least this length with at most so many characters per token is random.
SHORTEST, FEW_CHARACTERS = 20, 2.1
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_STRING = re.compile(r"(?<![^\W_])[A-Za-z0-9+/_-]{%d,}={0,2}(?!\w)" % SHORTEST)
#: MD5, SHA-1 and the SHA-2 family, in upper case; lower case is a known form anyway.
_DIGEST = re.compile("|".join(r"[0-9A-F]{%d}" % n for n in (32, 40, 56, 64, 96, 128)))
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_PART = r"(?:[A-Za-z]?[a-z]{1,%d}|[A-Z]{1,%d}|[0-9]{1,4})" % (SHORTEST - 2, SHORTEST - 1)
#: Short parts joined by separators. A longer run of letters may be a key, so its tokens decide.
_IDENTIFIER = re.compile(rf"{_PART}(?:[-_/+]+{_PART})*|[0-9_/+-]+")

Span = tuple[str, int, int]


def known_secrets(text: str) -> list[Span]:
    """Assigned secrets, access keys and hexadecimal keys: (kind, start, end), by start."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text) if m.end() - m.start() >= 16]
    return sorted(found, key=_order)


def random_strings(text: str, tokens: Callable[[str], int]) -> list[Span]:
    """Long strings with few characters per token; ``tokens`` counts the tokens of a string."""
    found = []
    for m in _STRING.finditer(text):
        string = m[0]
        if _DIGEST.fullmatch(string) or _UUID.fullmatch(string) or _IDENTIFIER.fullmatch(string):
            continue
        if len(string) <= FEW_CHARACTERS * tokens(string):
            found.append(("random", m.start(), m.end()))
    return found


def all_secrets(text: str | None, tokens: Callable[[str], int]) -> list[Span]:
    """Known forms, and random strings that none of them contains whole, by start. The two may overlap."""
    text = text or ""
    known = known_secrets(text)
    added = [r for r in random_strings(text, tokens) if not any(start <= r[1] and r[2] <= end for _, start, end in known)]
    return sorted(known + added, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def token_counter(ranks: bytes) -> Callable[[str], int]:
    """Counts tokens under a vocabulary in tiktoken's rank format, which is parsed at first use."""
    made: list[tiktoken.Encoding] = []

    def count(string: str) -> int:
        if not made:
            pairs = (line.split() for line in ranks.splitlines() if line)
            made.append(tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}))
        return len(made[0].encode_ordinary(string))

    return count


def find_secrets(text: Column, vocabulary: str | None = None) -> Column:
    """A struct for each whole text: ``n_assign, n_access, n_hex, n_random, base_sha256, spans``.

    ``vocabulary`` is the path of a rank file, by default that in the folder
    ``TOKENIZER_DIR`` names; its content travels with the tasks. Positions are
    in code points. A null text is an empty one and has no spans.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = token_counter(ranks)
        for texts in batches:
            rows = []
            for text in texts:
                spans = all_secrets(text, tokens)
                base = _joined([s for s in spans if s[0] != "random"])
                rows.append((*(sum(s[0] == kind for s in spans) for kind in KINDS), hashlib.sha256(base.encode()).hexdigest(), _joined(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return scan(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: ``doc_id``, counts by kind, a digest of the known forms and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return (docs.select("doc_id", find_secrets(F.col("text")).alias("found"))
            .select("doc_id", *(f"found.{c}" for c in ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"))))


def mask(text: str | None, tokens: Callable[[str], int]) -> str | None:
    """``text`` with every secret replaced by ``[SECRET]``; overlapping spans become one."""
    if text is None:
        return None
    parts, at = [], 0
    for _, start, end in all_secrets(text, tokens):
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All ``docs``, with the secrets in their texts masked and ``n_chars``, if there, brought up to date.

    A null text stays null. All other columns stay as they are.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = token_counter(ranks)
        for texts in batches:
            yield pd.Series([mask(x, tokens) for x in texts], dtype=object)

    result = docs.withColumn("text", masked("text"))
    return result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else result
