"""Quality scores of whole texts from random-indexing word vectors.

Every word has a fixed sparse random index vector.  A word's vector is the sum
of the index vectors of the words around it, over all texts, so words used
alike get like vectors.  A text is the average and the spread of its words'
vectors.  A network of two layers turns that into a score, and a temperature
fitted on texts that the network did not learn from makes the score a
probability.

Words are hashed into a fixed number of slots, so the vectors keep one size
however many words the texts hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS, SIZE = 1 << 15, 64
# Every index vector has this many ones and as many minus ones.
ONES = 2
WINDOW = 2
# Long texts are worked through in pieces of so many words.
PIECE = 1 << 16
# Words so far apart are compared with each other.
GAPS = (1, 2, 3)
FEATURES = 2 * SIZE + 1 + len(GAPS)
HIDDEN = 32
STEPS = 600
PENALTY = 1e-3
#: At most about so many texts of each label are fitted, picked by a hash of their id.
FIT_TEXTS = 3000
# One of so many fitted texts is kept back for the temperature.
KEPT_BACK = 5
CUT = 0.5

# Kinds of bytes: 0 white space, 1 letters, digits and everything beyond ASCII, 2 signs.
KIND = np.full(256, 2, np.uint8)
KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KIND[[0x20, *range(0x09, 0x0E)]] = 0


def index_places() -> np.ndarray:
    """Where the index vector of each slot holds its ones and then its minus ones."""
    draw = np.random.default_rng(1).random((SLOTS, SIZE))
    return np.argpartition(draw, 2 * ONES, axis=1)[:, : 2 * ONES].astype(np.int64)


def word_slots(text: str | None) -> np.ndarray:
    """The slots of a text's words and runs of signs, in order; none for null."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    kind = KIND[data]
    starts = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1])
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(lengths.max(), 0x01000193, np.uint32), dtype=np.uint32)
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    h = np.add.reduceat((data + np.uint32(1)) * powers[place], starts, dtype=np.uint32)[kind[starts] > 0]
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x2C1B3C6D)
    return (h >> np.uint32(17)).astype(np.int64)


class ContextSums:
    """Sums of the index vectors of the words around every slot's occurrences."""

    def __init__(self) -> None:
        self.sums = np.zeros(SLOTS * SIZE, np.int64)
        self.places = index_places()
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.letters = 0

    def add(self, text: str | None) -> None:
        slots = word_slots(text)
        self.letters += len(text or "")
        for start in range(0, len(slots), PIECE):
            own = slots[start : start + PIECE]
            # A piece sees the words after it, so that no neighbours are lost between pieces.
            ahead = slots[start : start + PIECE + WINDOW]
            for gap in range(1, WINDOW + 1):
                right = ahead[gap : gap + len(own)]
                left = own[: len(right)]
                self.waiting += [left[:, None] * SIZE + self.places[right], right[:, None] * SIZE + self.places[left]]
                self.held += 4 * ONES * len(right)
            if self.held > 1 << 22:
                self.count()

    def count(self) -> None:
        if self.held:
            cells = np.concatenate(self.waiting)
            self.sums += np.bincount(cells[:, :ONES].ravel(), minlength=len(self.sums))
            self.sums -= np.bincount(cells[:, ONES:].ravel(), minlength=len(self.sums))
            self.waiting, self.held = [], 0

    def rows(self) -> pd.DataFrame:
        """One row for each slot with a sum; starts anew at zero."""
        self.count()
        rows = slot_rows(self.sums.reshape(SLOTS, SIZE), np.int32)
        self.sums[:] = 0
        self.letters = 0
        return rows


def slot_rows(table: np.ndarray, kind: type) -> pd.DataFrame:
    used = np.flatnonzero(table.any(axis=1))
    return pd.DataFrame({"slot": used, "sums": [row.tobytes() for row in table[used].astype(kind)]})


def context_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A vector of length 1 for every slot, from all texts; zero for slots that never had a neighbour.

    Every task sends one row for each slot it met, and the rows of a slot are
    added up batch by batch.  The result has ``SLOTS`` rows of ``SIZE``
    numbers, however many texts there are.
    """

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = ContextSums()
        for batch in batches:
            for t in batch["t"]:
                sums.add(t)
                if sums.letters > 1 << 28:
                    # Long before a sum could exceed 32 bits.
                    yield sums.rows()
        yield sums.rows()

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((SLOTS, SIZE), np.int64)
        for batch in batches:
            if len(batch):
                np.add.at(table, batch["slot"].to_numpy(), np.frombuffer(b"".join(batch["sums"]), np.int32).reshape(-1, SIZE))
        yield slot_rows(table, np.int64)

    schema = "slot int, sums binary"
    parts = docs.select(F.col(text).alias("t")).mapInPandas(gather, schema)
    total = parts.repartition("slot").mapInPandas(merge, schema).toPandas()
    vectors = np.zeros((SLOTS, SIZE))
    if len(total):
        vectors[total["slot"]] = np.frombuffer(b"".join(total["sums"]), np.int64).reshape(-1, SIZE)
        seen = vectors.any(axis=1)
        vectors[seen] /= np.linalg.norm(vectors[seen], axis=1, keepdims=True)
        # What all words have in common tells nothing.
        vectors[seen] -= vectors[seen].mean(axis=0)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return vectors.astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Average and spread of a text's word vectors, its length, and how alike words near each other are."""
    slots = word_slots(text)
    out = np.zeros(FEATURES)
    if len(slots):
        used, counts = np.unique(slots, return_counts=True)
        share = (counts / len(slots)).astype(np.float32)
        own = vectors[used]
        mean = share @ own
        out[:SIZE] = mean
        out[SIZE : 2 * SIZE] = np.sqrt(np.maximum(share @ (own * own) - mean * mean, 0))
        out[2 * SIZE] = np.log1p(len(slots))
        for start in range(0, len(slots), PIECE):
            near = vectors[slots[start : start + PIECE + max(GAPS)]]
            for i, gap in enumerate(GAPS, 2 * SIZE + 1):
                right = near[gap : gap + PIECE]
                out[i] += np.einsum("ij,ij->", near[: len(right)], right) / max(1, len(slots) - gap)
    return out


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    bias: float
    temperature: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh((features - self.centre) / self.scale @ self.hidden + self.hidden_bias)
        return (inner @ self.out + self.bias) / self.temperature

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(features), -50, 50)))


def fit_network(x: np.ndarray, good: np.ndarray, steps: int = STEPS) -> list[np.ndarray]:
    """Weights of the two layers; both labels weigh the same in total."""
    draw = np.random.default_rng(0)
    weight = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum())
    layers = [
        draw.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]),
        np.zeros(HIDDEN),
        draw.standard_normal(HIDDEN) / np.sqrt(HIDDEN),
        np.zeros(1),
    ]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        inner = np.tanh(x @ layers[0] + layers[1])
        margin = np.clip(inner @ layers[2] + layers[3], -50, 50)
        error = weight * (1 / (1 + np.exp(-margin)) - good)
        back = np.outer(error, layers[2]) * (1 - inner * inner)
        slopes = [x.T @ back + PENALTY * layers[0], back.sum(axis=0), inner.T @ error + PENALTY * layers[2], error.sum()]
        for p, slope, m, v in zip(layers, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return layers


def fit_temperature(margins: np.ndarray, good: np.ndarray) -> float:
    """The divisor of the margins under which the labels are likeliest, both labels weighing the same."""
    if good.all() or not good.any():
        return 1.0
    weight = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum())
    tried = np.geomspace(0.1, 10, 201)
    losses = [(weight * np.logaddexp(0, np.where(good, -margins, margins) / t)).sum() for t in tried]
    return float(tried[int(np.argmin(losses))])


def fit_quality(features: np.ndarray, good: np.ndarray, vectors: np.ndarray) -> QualityModel:
    """Fit the network and then its temperature; with fewer than two labels every text gets their smoothed share."""
    good = np.asarray(good, bool)
    centre, scale = np.zeros(FEATURES), np.ones(FEATURES)
    if not len(good) or good.all() or not good.any():
        odds = float(np.log((good.sum() + 1) / ((~good).sum() + 1)))
        return QualityModel(vectors, centre, scale, np.zeros((FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), odds, 1.0)
    back = np.arange(len(good)) % KEPT_BACK == 0
    if good[~back].all() or not good[~back].any():
        back[:] = False
    centre, scale = features[~back].mean(axis=0), features[~back].std(axis=0) + 1e-6
    hidden, hidden_bias, out, bias = fit_network((features[~back] - centre) / scale, good[~back])
    model = QualityModel(vectors, centre, scale, hidden, hidden_bias, out, float(bias[0]), 1.0)
    return replace(model, temperature=fit_temperature(model.margins(features[back]), good[back]))


def train_quality(
    docs: DataFrame, labels: DataFrame, size: int = FIT_TEXTS, key: str = "doc_id", text: str = "text", label: str = "quality"
) -> QualityModel:
    """Word vectors from all texts of ``docs`` and a network fitted on at most about ``size`` texts of each label.

    Rows of ``labels`` without a key or label are left out.  A key labelled
    more than once has its highest label.  Rows of ``docs`` that repeat a key
    are all fitted.  Without texts or labels every score is 0.5.
    """
    vectors = context_vectors(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("k"))
    known = known.agg((F.max(label) > 0).alias("good"))
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    share = F.when(F.col("good"), size / max(1, counts.get(True, 0))).otherwise(size / max(1, counts.get(False, 0)))
    picked = known.filter(F.pmod(F.xxhash64("k"), F.lit(1 << 30)) < share * float(1 << 30))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["k", "good"]].assign(features=[pooled(t, shared.value) for t in batch["t"]])

    kind = docs.schema[key].dataType.simpleString()
    # About 2 * size rows of two small values, by construction.
    texts = docs.select(F.col(key).cast(kind).alias("k"), F.col(text).alias("t")).join(F.broadcast(picked), "k")
    rows = texts.select("k", "good", "t").mapInPandas(pool, f"k {kind}, good boolean, features array<double>").toPandas()
    if not len(rows):
        return fit_quality(np.zeros((0, FEATURES)), np.zeros(0, bool), vectors)
    features = np.stack(rows["features"])
    order = np.lexsort([features[:, 0], rows["k"]])
    return fit_quality(features[order], rows["good"].to_numpy(bool)[order], vectors)


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every whole text: how likely it is good where both labels are equally common.

    Null, empty and blank texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                features = np.stack([pooled(t, shared.value.vectors) for t in batch["t"]])
                yield pd.DataFrame({"k": batch["k"], "score": shared.value.scores(features)})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
    return rows.mapInPandas(score, f"k {kind}, score double").withColumnRenamed("k", key)
