"""Logistic regression over hashed features, fitted on a bounded sample.

A text's features are the shares of its words, and of its runs of four bytes, that
fall into each of ``2 ** BITS`` buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.words import Block, blocks

BITS = 17
GRAM = 4
#: Features of the sample that a step multiplies at a time.
PART = 1 << 19


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte runs, and each text's bounds in them.

    The few runs that reach into the next text are left out by the bounds."""
    codes = block.prints.windows(GRAM) >> np.uint64(64 - BITS)
    ends = np.maximum(block.offsets[:-1], np.minimum(block.offsets[1:] - GRAM + 1, len(codes)))
    return codes.astype(np.int64), np.stack([np.minimum(block.offsets[:-1], len(codes)),
                                             np.minimum(ends, len(codes))])


@dataclass(frozen=True)
class HashedModel:
    """``word_weights`` and ``gram_weights`` are averaged over a text; ``slope`` and
    ``shift`` turn the sum into a calibrated logit."""
    word_weights: np.ndarray
    gram_weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probabilities(self, block: Block) -> np.ndarray:
        words = block.words
        of_words = np.concatenate([[0.0], np.cumsum(
            self.word_weights[(words.codes >> np.uint64(64 - BITS)).astype(np.int64)])])
        grams, (lo, hi) = _grams(block)
        of_grams = np.concatenate([[0.0], np.cumsum(self.gram_weights[grams])])
        score = (self.bias + np.diff(of_words[words.offsets]) / np.maximum(words.counts, 1)
                 + (of_grams[hi] - of_grams[lo]) / np.maximum(hi - lo, 1))
        return sigmoid(self.slope * score + self.shift)


def _features(column: pa.Array) -> pa.Array:
    """Buckets and shares of each text; the buckets of byte runs follow those of words."""
    rows = []
    for block in blocks(column):
        grams, bounds = _grams(block)
        words = (block.words.codes >> np.uint64(64 - BITS)).astype(np.int64)
        for i in range(block.n):
            own = (words[block.words.offsets[i]:block.words.offsets[i + 1]],
                   grams[bounds[0, i]:bounds[1, i]] + (1 << BITS))
            found = [np.unique(x, return_counts=True) for x in own]
            rows.append({"at": np.concatenate([f[0] for f in found]).astype(np.int32),
                         "share": np.concatenate([f[1] / max(len(x), 1) for f, x in zip(found, own)])
                         .astype(np.float32)})
    return pa.array(rows, pa.struct([("at", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column | None,
                    rows: int, key: str = "doc_id", most_bytes: int = 200_000) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``rows`` labelled documents for each class.

    The rows are chosen by a hash of the key.  A key with labels that differ counts as 1;
    null labels and keys are left out.  A key that repeats gives one of its texts.  The
    sample is collected, so texts of more than ``most_bytes`` are not learned from.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    if allowed is not None:
        known = known.where(allowed)
    known = known.groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("_key"), "_key").limit(rows)
              for c in (0, 1)]
    # At most 2 * rows keys, so they may be sent to every task.
    return (docs.select(F.col(key).alias("_id"), "text")
            .where(F.octet_length(F.coalesce("text", F.lit(""))) <= most_bytes)
            .join(F.broadcast(chosen[0].union(chosen[1])), F.col("_id") == F.col("_key"))
            .dropDuplicates(["_key"]).select("_key", "text", "label"))


def fit(sample: DataFrame, steps: int = 120, rate: float = 0.6, decay: float = 1e-5) -> HashedModel:
    """Fit on the rows of ``labelled_sample``; a quarter of them calibrates the result.

    With rows of one class only, or none, every text gets that class's share."""
    shape = StructType.fromDDL("at array<int>, share array<float>")
    found = sample.select("_key", "label", F.arrow_udf(_features, shape)("text").alias("f")) \
        .select("_key", "label", "f.*").orderBy("_key").toArrow()
    y = np.asarray(found["label"].to_numpy(), np.float64)
    sizes = np.concatenate([np.zeros(0, np.int32), *[pc.list_value_length(c) for c in found["at"].chunks]])
    weights, bias = np.zeros(2 << BITS), 0.0
    if len(set(y)) < 2 or not sizes.sum():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return HashedModel(weights[:1 << BITS], weights[1 << BITS:], float(np.log(share / (1 - share))))
    at, share = (np.concatenate([c.flatten().to_numpy() for c in found[name].chunks]) for name in ("at", "share"))
    del found
    row = np.repeat(np.arange(len(y), dtype=np.int32), sizes)
    # The steps go through the features part by part, so that their products stay small.
    parts = [slice(low, low + PART) for low in range(0, len(at), PART)]
    fits = np.arange(len(y)) % 4 != 0
    balance = np.where(y == 1, 0.5 / max(y[fits].mean(), 1e-9), 0.5 / max(1 - y[fits].mean(), 1e-9)) * fits
    balance /= balance.sum()

    def scores() -> np.ndarray:
        return bias + sum(np.bincount(row[p], weights[at[p]] * share[p], len(y)) for p in parts)

    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):  # Adam
        error = (sigmoid(scores()) - y) * balance
        slope = sum(np.bincount(at[p], error[row[p]] * share[p], len(weights)) for p in parts)
        slope = np.append(slope + decay * weights / len(y), error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights -= move[:-1]
        bias -= 0.1 * move[-1]
    held = scores()[~fits]
    slope, shift = calibrate(held[:, None], y[~fits])
    return HashedModel(weights[:1 << BITS], weights[1 << BITS:], bias, float(slope[0]), shift)


def calibrate(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and shift of a logistic curve over ``scores``.

    Labels are drawn in a little, so that classes without overlap give finite slopes."""
    if not len(y):
        return np.ones(scores.shape[1]), 0.0
    mean, scale = scores.mean(axis=0), scores.std(axis=0) + 1e-6
    x = np.column_stack([(scores - mean) / scale, np.ones(len(scores))])
    ones, zeros = y.sum(), len(y) - y.sum()
    y = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return float((np.logaddexp(0, z) - y * z).sum() + 0.01 * b @ b)

    beta = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps, shortened until they help
        p = sigmoid(x @ beta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(x.shape[1])
        step, now = np.linalg.solve(hessian, x.T @ (y - p) - 0.02 * beta), loss(beta)
        while np.abs(step).max() > 1e-6 and loss(beta + step) > now:
            step /= 2
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    slopes = beta[:-1] / scale
    return slopes, float(beta[-1] - slopes @ mean)
