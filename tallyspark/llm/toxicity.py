"""Toxicity scores of whole texts from character n-grams.

A text is the set of its character n-grams, hashed into a fixed number of
slots.  Every slot is scaled by its naive Bayes log-count ratio: how much
more often it occurs in toxic texts than in others.  A logistic regression
on the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAMS = (5,)
SLOTS = 1 << 20
STEPS = 150
PENALTY = 1e-4
#: At most about so many texts of each label are fitted, picked by a hash of their id.
FIT_TEXTS = 1500
KEPT_SLOTS = 4000
MIN_TELLING = 3.0
CUT = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def text_slots(text: str | None, grams: tuple[int, ...] = GRAMS) -> np.ndarray:
    """Slots of all n-grams of a lower-cased text, over its UTF-8 bytes; a null text is empty."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8).astype(np.uint32)
    parts = []
    for n in grams:
        if len(data) < n:
            continue
        h = np.full(len(data) - n + 1, n, np.uint32)
        for i in range(n):
            h = h * np.uint32(0x01000193) ^ data[i : len(data) - n + 1 + i]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        parts.append((h >> np.uint32(12)).astype(np.int32))
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _row_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[ends] - total[starts]


def fit_model(texts: list[str], toxic: np.ndarray, prior: float, steps: int = STEPS) -> ToxicityModel:
    """Fit the classifier; ``prior`` is the share of toxic texts where it will be used.

    With only one label present every text gets the prior.
    """
    odds = float(np.log((prior + 1e-6) / (1 - prior + 1e-6)))
    toxic = np.asarray(toxic, bool)
    if not len(texts) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(SLOTS, np.float32), odds)
    sets = [np.unique(text_slots(t)) for t in texts]
    ends = np.cumsum([len(s) for s in sets])
    starts = ends - [len(s) for s in sets]
    slots, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), ends - starts)
    bad = np.bincount(slots[toxic[row]], minlength=SLOTS) + 1.0
    good = np.bincount(slots[~toxic[row]], minlength=SLOTS) + 1.0
    ratio = np.log(bad / (toxic.sum() + 2)) - np.log(good / ((~toxic).sum() + 2))
    # A ratio that could be chance only adds noise: keep those many standard errors from zero.
    telling = np.abs(ratio) / np.sqrt(1 / bad + 1 / good)
    ratio[telling < max(MIN_TELLING, np.partition(telling, -KEPT_SLOTS)[-KEPT_SLOTS])] = 0.0
    used = ratio[slots] != 0
    kept = np.concatenate([[0], np.cumsum(used)])
    slots, row, starts, ends = slots[used], row[used], kept[starts], kept[ends]
    scale = ratio[slots].astype(np.float32)
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    w, bias = np.zeros(SLOTS), 0.0
    m, v, mb, vb = np.zeros(SLOTS), np.zeros(SLOTS), 0.0, 0.0
    for step in range(1, steps + 1):
        margin = bias + _row_sums(w[slots] * scale, starts, ends)
        error = share * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic)
        g = np.bincount(slots, weights=error[row] * scale, minlength=SLOTS) + PENALTY * w
        gb = error.sum()
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        mb, vb = 0.9 * mb + 0.1 * gb, 0.99 * vb + 0.01 * gb * gb
        fix, fix2 = 1 - 0.9**step, 1 - 0.99**step
        w -= 0.01 * (m / fix) / (np.sqrt(v / fix2) + 1e-6)
        bias -= 0.01 * (mb / fix) / (np.sqrt(vb / fix2) + 1e-6)
    return ToxicityModel((w * ratio).astype(np.float32), bias + odds)


def score_text(model: ToxicityModel, text: str | None) -> float:
    slots = text_slots(text)
    known = np.unique(slots[model.weights[slots] != 0])
    margin = model.bias + float(model.weights[known].sum(dtype=np.float64))
    return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fitting_sample(docs: DataFrame, labels: DataFrame, size: int, key: str, text: str, label: str) -> DataFrame:
    """Whole texts of about ``size`` labelled documents of each label, picked by a hash of their id."""
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("k"))
    known = known.agg(F.max(label).cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, size / max(1, counts.get(1, 0))).otherwise(size / max(1, counts.get(0, 0)))
    picked = known.filter(F.pmod(F.xxhash64("k"), F.lit(1 << 30)) < share * float(1 << 30))
    # About 2 * size rows of two numbers, by construction.
    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(picked), "k")


def train_toxicity(
    docs: DataFrame, labels: DataFrame, size: int = FIT_TEXTS, key: str = "doc_id", text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """The classifier fitted on a bounded sample of labelled texts, in one task.

    A key labelled more than once has its highest label.  Rows of ``docs``
    that repeat a key are all fitted.  Without texts or labels every score is
    0.5.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([b for b in batches if len(b)] or [pd.DataFrame({"k": [], "t": [], "toxic": []})])
        rows = rows.sort_values("k")
        model = fit_model(rows["t"].tolist(), rows["toxic"].to_numpy() == 1, prior=0.5)
        slots = np.flatnonzero(model.weights)
        yield pd.DataFrame({"slot": [-1, *slots], "weight": [model.bias, *model.weights[slots]]})

    sample = fitting_sample(docs, labels, size, key, text, label).repartition(1)
    fitted = sample.mapInPandas(fit, "slot int, weight double").toPandas()
    weights = np.zeros(SLOTS, np.float32)
    if not len(fitted):
        return ToxicityModel(weights, 0.0)
    weights[fitted["slot"][1:]] = fitted["weight"][1:]
    return ToxicityModel(weights, float(fitted["weight"][0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every whole text; null and empty texts get the score of no n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"k": batch["k"], "score": [score_text(shared.value, t) for t in batch["t"]]})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.selectExpr(f"`{key}` AS k", f"`{text}` AS t")
    return rows.mapInPandas(score, f"k {kind}, score double").withColumnRenamed("k", key)
