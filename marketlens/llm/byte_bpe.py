"""Byte-level BPE token ids of whole texts, and back.

The rank file is plain text with one ``base64-token rank`` pair on each line.
It is read once where the job is planned and travels with the tasks, so the
executors need no copy of it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.batches import append_columns
from marketlens.sinks import fs

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Takes a whole text as a single match.
WHOLE = r"(?s:.+)"

# The characters that \s stands for in PATTERN.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No match of PATTERN goes on from a character that isn't white space to one that is.
_SAFE = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])")
_LONG_GAP = re.compile(f"[{_WHITE}]{{1000,}}")
PIECE_CHARS = 50_000


def read_ranks(spark: SparkSession, path: str) -> str:
    text = fs.read_text(spark, path)
    if text is None:
        raise FileNotFoundError(path)
    return text


@lru_cache(maxsize=2)
def _codec(ranks: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of a long text that can be encoded one by one, and whether a part is a single match.

    Long white space is a part of its own: the regex engine needs a stack as deep as the gap.  Its last
    character stays with what follows, as the pattern has it.
    """
    start = 0
    for gap in _LONG_GAP.finditer(text):
        yield from ((part, False) for part in _runs(text, start, gap.start()))
        start = gap.end() if gap.end() == len(text) else gap.end() - 1
        yield text[gap.start() : start], True
    yield from ((part, False) for part in _runs(text, start, len(text)))


def _runs(text: str, start: int, end: int) -> Iterator[str]:
    while end - start > PIECE_CHARS:
        cut = _SAFE.search(text, start + PIECE_CHARS, end)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    if end > start:
        yield text[start:end]


def encode_text(ranks: str, text: str | None) -> list[int]:
    if not text:
        return []
    if len(text) <= 1000:
        return _codec(ranks).encode_ordinary(text)
    return [i for part, single in _pieces(text) for i in _codec(ranks, WHOLE if single else PATTERN).encode_ordinary(part)]


def decode_ids(ranks: str, ids: list[int] | None) -> bytes:
    """The bytes that the ids stand for; they need not be valid UTF-8."""
    return _codec(ranks).decode_bytes(ids or [])


def encode(docs: DataFrame, ranks: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text without special
    tokens.  A missing or empty text gets an empty list."""
    return append_columns(
        docs, text, "token_ids array<int>",
        lambda texts: [pa.array([encode_text(ranks, x) for x in texts], pa.list_(pa.int32()))], keep,
    )


def count_tokens(docs: DataFrame, ranks: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of ids that ``encode`` gives each text."""
    return append_columns(
        docs, text, "n_tokens long",
        lambda texts: [pa.array([len(encode_text(ranks, x)) for x in texts], pa.int64())], keep,
    )


def decode(docs: DataFrame, ranks: str, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the bytes of each list of ids; none for a missing list."""
    return append_columns(
        docs, ids, "decoded binary",
        lambda lists: [pa.array([decode_ids(ranks, x) for x in lists], pa.binary())], keep,
    )


def round_trip(docs: DataFrame, ranks: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` as by ``encode`` and ``decoded`` as by ``decode``.

    Both are made in one Python worker, so the ids don't travel to a second one."""

    def compute(texts: list[str | None]) -> list[pa.Array]:
        ids = [encode_text(ranks, x) for x in texts]
        return [pa.array(ids, pa.list_(pa.int32())), pa.array([decode_ids(ranks, x) for x in ids], pa.binary())]

    return append_columns(docs, text, "token_ids array<int>, decoded binary", compute, keep)
