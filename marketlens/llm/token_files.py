"""Token ids in Parquet files made for selective reads.

Documents lie in ascending order of their ids.  Token ids are list columns with
dictionary encoding (under 65,536 different ids take two bytes or less each), and
the other columns use delta encoding.  Row groups have a set size and pages a set
number of rows, with an index of their value ranges.  So reading some documents,
or only their lengths, touches few pages.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.batches import append_columns
from marketlens.sinks import fs

ROW_GROUP_BYTES = 64 * 1024 * 1024
PAGE_ROWS = 500
CACHED_WORDS = 1_250_000

WRITE_OPTIONS = {
    "parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.row.count.limit": str(PAGE_ROWS),
    "parquet.enable.dictionary": "true", "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false", "parquet.writer.version": "v2", "compression": "zstd",
}


#: Letters with and without accents, and marks that may follow a word.
LETTERS, MARKS = ascii_letters + "".join(chr(i) for i in range(0xC0, 0x100) if chr(i).isalpha()), punctuation.replace("'", "")
_PLAIN = re.compile(f"([{LETTERS}]+)([{re.escape(MARKS)}]*)")


def _model_letters(tokenizer: Tokenizer) -> dict[int, str] | None:
    """What the model gets for each of ``LETTERS``; None if a word of them isn't a piece of
    its own before ``MARKS``, or if it depends on the letters' neighbours."""
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer) or tokenizer.post_processor:
        return None
    if not all(token.special for token in tokenizer.get_added_tokens_decoder().values()):
        return None

    def pieces(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    table = {ord(letter): "".join(pieces(letter)) for letter in LETTERS}
    return table if pieces(LETTERS + MARKS) == [LETTERS.translate(table), MARKS] else None


class WordEncoder:
    """Encodes texts word by word for tokenizers that drop white space.

    Such a tokenizer never joins characters across white space, so the ids of a
    text are those of its words, and each different word is encoded once.  Words of
    ``LETTERS`` go straight to the model if the tokenizer changes them letter by letter.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, _model_letters(self.tokenizer)
        self.marks = lru_cache(10_000)(self._by_model)
        self.forget()

    def forget(self) -> None:
        """Start without known words.  They are numbered as they come; number ``i`` has the ids from ``ends[i]`` to ``ends[i + 1]``."""
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The numbers of different words; new ones are encoded."""
        before = len(self.known)
        found = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self._encode([words[i] for i in np.flatnonzero(found >= before)])
        return found

    def _encode(self, words: list[str]) -> None:
        plain = [self.letters and _PLAIN.fullmatch(word) for word in words]
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        found = [self._by_model(p[1].translate(self.letters)) + self.marks(p[2]) if p else next(others).ids for p in plain]
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])

    def _by_model(self, piece: str) -> list[int]:
        return [token.id for token in self.model.tokenize(piece)]

    def __call__(self, texts: list[str | None], end_id: int) -> pa.Array:
        split = pc.ascii_split_whitespace(pa.array([text or "" for text in texts], pa.large_string()))
        words = split.flatten().dictionary_encode()
        if len(self.known) > CACHED_WORDS:
            self.forget()
        numbers = self.numbers(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        first, lengths = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
        # Each text's ids, then the end id.
        bounds = ends[split.offsets.to_numpy()]
        offsets = pa.array(bounds + np.arange(len(bounds)), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(np.insert(ids, bounds[1:], end_id)))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode each whole text of ``docs`` by the tokenizer file, append ``end_id``,
    and write ``doc_id``, ``place``, ``n_tokens`` and ``token_ids`` to ``path``.

    ``place`` ascends with ``doc_id`` over all files.  A missing or empty text has
    the end id only.  Rows without an id come first; rows that share an id stand
    in the order of their texts.
    """
    definition = fs.read_text(spark, tokenizer)
    if definition is None:
        raise FileNotFoundError(tokenizer)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    tokens = append_columns(
        ordered, "text", "token_ids array<int>", lambda texts: [_encoder(definition)(texts, end_id)], ["doc_id"]
    )
    tokens.select(
        "doc_id", F.monotonically_increasing_id().alias("place"), F.size("token_ids").alias("n_tokens"), "token_ids"
    ).write.options(**WRITE_OPTIONS).parquet(path)


def read_starts(spark: SparkSession, path: str) -> DataFrame:
    """``place``, ``doc_id``, ``n_tokens`` and ``start``, the number of ids of all documents
    before it.  Reads no token ids.  Only one sum for each file is ordered as a whole."""
    rows = spark.read.parquet(path).select("doc_id", "place", F.col("n_tokens").cast("long"))
    rows = rows.withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("held")).select(
        "part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before")
    )
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("place")) - F.col("n_tokens")
    return rows.withColumn("within", within).join(parts, "part").select(
        "doc_id", "place", (F.col("before") + F.col("within")).alias("start"), "n_tokens"
    )


def checksums(tokens: DataFrame) -> DataFrame:
    """``place`` and ``ids_crc32``: the CRC-32 of each document's ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(sums, pa.int64())], ["place", "ids_crc32"])

    return tokens.select("place", "token_ids").mapInArrow(run, "place long, ids_crc32 long")
