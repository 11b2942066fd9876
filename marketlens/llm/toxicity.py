"""Toxicity scores from a bag of subword embeddings.

A text is the average of the embeddings of its different words and pieces of
words (hashed into buckets), followed by a linear softmax over clean and toxic.
Embeddings and softmax are trained jointly.  An unseen misspelling shares most
pieces with the word it stands for, so it lands near that word.

Because average and softmax are both linear before the exponent, scoring needs
only one number for each bucket: its embedding's effect on the toxic margin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import append_columns, limit_batches
from marketlens.llm.hashing import parts_of, release_memory, slices, subwords

PIECE_BYTES = (5, 7)
BUCKETS = 1 << 19
#: Averages of thousands of pieces are small; this brings them to the size that the softmax is sensitive to.
GAIN = 100.0


def _bags(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The different buckets of each text."""
    last = np.zeros(BUCKETS, np.int64)
    for a, b in slices([len(text or "") for text in texts]):
        found, starts = subwords(texts[a:b], PIECE_BYTES, BUCKETS)
        for i, j in zip(starts[:-1], starts[1:]):
            own, order = found[i:j], np.arange(j - i)
            last[own] = order
            yield own[last[own] == order]


@dataclass(frozen=True)
class ToxicityModel:
    margins: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of toxic for each text; one without words gets that of the bias alone."""
        odds = np.array([self.odds(bag) for bag in _bags(texts)], np.float64)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def odds(self, bag: np.ndarray) -> float:
        effects = self.margins[bag]
        return self.bias + GAIN * float(effects.sum(dtype=np.float64)) / max(1, np.count_nonzero(effects))


def _cut(margins: np.ndarray, toxic: np.ndarray) -> float:
    """The margin above which calling a text toxic makes the fewest errors."""
    order = np.argsort(margins)
    m, y = margins[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    ends = np.concatenate([[m[0] - 1], m, [m[-1] + 1]])
    best = np.flatnonzero(errors == errors.min())
    k = best[len(best) // 2]
    return float(ends[k] + ends[k + 1]) / 2


#: Standard errors by which a bucket's share among toxic texts must differ from that among clean ones to count at first.
SURE = 3.0


def _start(bags: list[np.ndarray], labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """First guess of each bucket's effect: how much more often toxic texts have it, where that is no accident."""
    clean, toxic = np.zeros((2, BUCKETS), np.int32)
    for i in rows:
        (toxic if labels[i] else clean)[bags[i]] += 1
    n_toxic = max(1, labels[rows].sum())
    n_clean = max(1, len(rows) - n_toxic)
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    error = np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return np.where(np.abs(odds) > SURE * error, odds, 0).astype(np.float32)


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Train on labelled texts."""
    return fit_bags(list(_bags(texts)), toxic)


def fit_bags(
    bags: list[np.ndarray], toxic: list[int], dims: int = 8, epochs: int = 1, min_texts: int = 5,
    rate: float = 0.02, batch: int = 64, seed: int = 7,
) -> ToxicityModel:
    """Train on the different buckets of labelled texts; ``bags`` is shortened in
    place.  Buckets seen in fewer than ``min_texts`` texts are left out, as they only let the model learn texts by heart.  An eighth of
    the texts is kept aside to place the decision at 0.5.  Without both labels
    every text scores the share of toxic texts."""
    labels = np.array(toxic, np.int64)
    if len(set(toxic)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    seen = np.zeros(BUCKETS, np.int32)
    for bag in bags:
        seen[bag] += 1
    usual = seen >= min(min_texts, max(1, len(bags) // 100))
    for i, bag in enumerate(bags):
        bags[i] = bag[usual[bag]]

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(bags))
    aside, train = order[: len(order) // 8], order[len(order) // 8 :]
    embed, speed = np.zeros((dims, BUCKETS), np.float32), np.full((dims, BUCKETS), 1e-6, np.float32)
    weights, bias = rng.normal(0, 0.5, (dims, 2)), np.zeros(2)
    embed += _start(bags, labels, train) * (direction := (weights[:, 1:] - weights[:, :1])) / (direction**2).sum()
    for _ in range(epochs):
        shuffled = rng.permutation(train)
        for rows in np.array_split(shuffled, max(1, len(shuffled) // batch)):
            sizes = np.array([len(bags[i]) for i in rows])
            pieces, inverse = np.unique(np.concatenate([bags[i] for i in rows]), return_inverse=True)
            owner, scale = np.repeat(np.arange(len(rows)), sizes), GAIN / np.maximum(sizes, 1)
            values = embed[:, pieces]
            mean = np.stack([np.bincount(owner, v[inverse], len(rows)) * scale for v in values], 1)
            odds = np.exp((z := mean @ weights + bias) - z.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ weights.T) * scale[:, None]
            for k in range(dims):
                slope = np.bincount(inverse, back[owner, k], len(pieces))
                speed[k, pieces] += slope**2
                embed[k, pieces] -= rate * slope / np.sqrt(speed[k, pieces])
            weights -= rate * mean.T @ error
            bias -= rate * error.sum(0)
    model = ToxicityModel((embed.T @ (weights[:, 1] - weights[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
    if len(set(labels[aside])) < 2:
        return model
    return ToxicityModel(model.margins, model.bias - _cut(np.array([model.odds(bags[i]) for i in aside]), labels[aside]))


def fit_on(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> ToxicityModel:
    """Train on up to ``max_rows`` labels and their documents (``doc_id``, ``text``; and
    ``doc_id``, ``toxic``), picked by a hash of the id.  Rows without a text, an
    id or a 0/1 label are not used; of repeated labels the highest counts.

    One task trains, and holds the buckets of these rows only; the model, a few
    megabytes at any corpus size, comes back."""
    limit_batches(docs.sparkSession)
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(max_rows)
    picked = (
        docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(known), "doc_id")
        .orderBy("doc_id", F.xxhash64("text")).limit(max_rows).select("text", "toxic")
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags: list[np.ndarray] = []
        toxic: list[int] = []
        for batch in batches:
            for part, texts in parts_of(batch, "text"):
                bags.extend(_bags(texts))
                toxic.extend(part.column("toxic").to_pylist())
        model = fit_bags(bags, toxic)
        bags.clear()
        release_memory()
        yield pa.RecordBatch.from_arrays([pa.array([model.margins.tobytes()]), pa.array([model.bias])], ["margins", "bias"])

    model = picked.mapInArrow(train, "margins binary, bias double").first()
    return ToxicityModel(np.frombuffer(model["margins"], np.float32), model["bias"]) if model else fit([], [])


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of each whole ``text``.  A missing or
    empty text gets the score of a text that says nothing either way."""
    return append_columns(docs, "text", "toxicity double", lambda texts: [pa.array(model.score(texts))], keep)
