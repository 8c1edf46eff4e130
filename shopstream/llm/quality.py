"""Text quality by logistic regression on hashed word n-grams.

A text's features are its words and marks (runs of punctuation) and the pairs of neighbours among
them, hashed into `FEATURES` slots; a token that repeats the one before it is read as a repeat, so
that repetition looks alike whatever is repeated. Slot counts are scaled to unit length. The weights
are learned with follow-the-regularised-leader updates (McMahan et al., 2013), which keep most of
them at zero, and a text's score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small
from ..sources.lines import load_table
from .language import held_out
from .tokens import WORDS_AND_MARKS, blocks, mix, words

FEATURES = 1 << 20
# Labelled texts to learn from, about; more are sampled by a hash of their ids.
TRAINING_TEXTS = 8000
EPOCHS = 3
# Scores from here on predict label 1.
THRESHOLD = 0.3

_REPEAT = np.uint64(0x517CC1B727220A95)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its feature slots, ascending, and their values."""
    for block in blocks(texts):
        w = words(block, WORDS_AND_MARKS)
        text_of = w.text_of()
        same_text = text_of[1:] == text_of[:-1]
        token = w.hashes.copy()
        token[1:][same_text & (w.hashes[1:] == w.hashes[:-1])] = _REPEAT
        pair = mix(token[:-1] * np.uint64(3) + token[1:])[same_text]
        slots = np.concatenate([token, pair]) % np.uint64(FEATURES)
        keys = np.concatenate([text_of, text_of[1:][same_text]]) * FEATURES + slots.astype(np.int64)
        found, counts = np.unique(keys, return_counts=True)
        cuts = np.searchsorted(found, np.arange(len(block.offsets)) * FEATURES)
        for a, b in zip(cuts, cuts[1:]):
            value = counts[a:b].astype(np.float32)
            yield (found[a:b] % FEATURES).astype(np.int32), value / np.sqrt((value * value).sum() or 1)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


class FollowTheLeader:
    """Logistic regression with per-slot learning rates and L1 and L2 penalties. Slot `FEATURES` is the constant."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        slots, values = np.append(slots, FEATURES), np.append(values, 1.0)
        w = self.weights(slots)
        gradient = (sigmoid(w @ values) - label) * values
        n = self.n[slots]
        self.z[slots] += gradient - (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / self.alpha * w
        self.n[slots] = n + gradient * gradient


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(features(batch.column(1)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array([s for s, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float32()))],
            ["turn", "label", "slots", "values"],
        )


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        rows += [(np.asarray(s.values), np.asarray(v.values), y) for s, v, y in zip(batch.column(2), batch.column(3), batch.column(1).to_pylist())]
    model = FollowTheLeader()
    for _ in range(EPOCHS):
        for slots, values, label in rows:
            model.learn(slots, values, label)
    w = model.weights()
    held = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(w[held])], ["slot", "weight"])


def learn_weights(labelled: DataFrame) -> np.ndarray:
    """The weights learned from `labelled` (`turn`, `text`, `label`), texts taken in order of `turn`.
    One task learns them all, so the rows must be a bounded sample."""
    vectors = labelled.select("turn", "text", F.col("label").cast("long")).mapInArrow(_vectors, "turn long, label long, slots array<int>, values array<float>")
    found = vectors.repartition(1).sortWithinPartitions("turn", "label", "slots").mapInArrow(_train, "slot long, weight double").toArrow()
    weights = np.zeros(FEATURES + 1)
    weights[found.column("slot").to_numpy()] = found.column("weight").to_numpy()
    return weights


def _score(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    w = weights.value
    for batch in batches:
        scores = [sigmoid(w[slots] @ values + w[FEATURES]) for slots, values in features(batch.column(2))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(scores, pa.float64()), pa.array([int(s >= THRESHOLD) for s in scores], pa.int32())],
            ["doc_id", "held_out", "score", "predicted"],
        )


def score_quality(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `held_out`, `score` (0 to 1, higher for label 1)
    and `predicted`.

    Learns from about `TRAINING_TEXTS` labelled documents outside the held-out fifth of the ids. Labels
    other than 0 and 1 and NULL labels teach nothing. NULL texts count as empty and get the constant's
    score; without labels every score is 0.5. Other columns are ignored; an empty table gives no rows.
    """
    rows = documents.select(F.col(id).alias("doc_id"), held_out(F.col(id), 5, 0).alias("held_out"), F.col(text).alias("text"))
    marks = labels.select(F.col(id).alias("doc_id"), F.col(label).alias("label")).where(F.col("label").isin(0, 1) & ~held_out(F.col(id), 5, 0)).distinct()
    share = min(1.0, TRAINING_TEXTS / max(marks.count(), 1))
    turn = F.xxhash64(F.col("doc_id").cast("string"))
    sample = marks.where(F.pmod(turn, F.lit(1_000_000)) < share * 1_000_000)
    labelled = rows.join(broadcast_if_small(sample), "doc_id").select(turn.alias("turn"), "text", "label")
    weights = documents.sparkSession.sparkContext.broadcast(learn_weights(labelled))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_score, weights=weights), f"doc_id {kind}, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good each of the `documents` is, as the quality labels of some of them mark it."""
    return score_quality(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels"))
