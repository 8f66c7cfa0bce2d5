"""Toxic spans by a linear-chain conditional random field, and scores of whole texts.

Every word is either neutral or toxic.  Labels only exist for whole texts, so words
are labelled first: a word of a toxic text counts as toxic if it, or its beginning,
occurs far more often in toxic texts than in others.  The field learns from these
words; forward-backward marginals give each word's probability, and their sum over
a text, calibrated on texts that the field did not see, gives its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashed_logistic import calibrate, labelled_sample, sigmoid
from ledgerlens.llm.words import Block, Words, blocks, text_measures

BITS = 18
#: Letters of a word's beginnings that are features, beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Labelled texts of each class that the field may be fitted on.
SAMPLE_ROWS = 1500
THRESHOLD = 0.7
#: A word is labelled toxic if it follows this many different words in toxic texts, and
#: this many times as many there as in others.
LEAST_PLACES, LEAST_RATIO = 6, 16
_LANES = 512

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def letters(block: Block) -> Words:
    """Words as runs of letters, of a block in lower case."""
    return block.runs(_LETTER[block.data])


def features(words: Words) -> np.ndarray:
    """A bucket for each word's whole form and beginnings, one row for each."""
    ends = [words.ends] + [np.minimum(words.ends, words.starts + n) for n in BEGINNINGS]
    return np.stack([(words.prints.of(words.starts, e) >> np.uint64(64 - BITS)).astype(np.int64)
                     + (i << BITS) for i, e in enumerate(ends)])


def _messages(odds: np.ndarray, first: np.ndarray, step: np.ndarray, start: np.ndarray) -> np.ndarray:
    """What the words before each word say about its state, as the share of state 1.

    ``odds`` are those of state 1 by the word itself; ``first`` flags the first word
    of each text, which gets ``start``.  The words are cut into lanes that are worked
    through side by side: once to find how each lane maps what enters it, and once
    more with what does enter.
    """
    n = len(odds)
    rows = max(1, -(-n // _LANES))
    lanes = -(-n // rows)
    own = np.ones(rows * lanes)
    own[1:n] = odds[:n - 1]
    cut = np.zeros(rows * lanes, bool)
    cut[:n], cut[n:] = first, True
    own, cut = (np.ascontiguousarray(x.reshape(lanes, rows).T) for x in (own, cut))
    t = [np.where(cut, start[0], step[0, 0]), np.where(cut, start[1], step[0, 1]),
         np.where(cut, start[0], own * step[1, 0]), np.where(cut, start[1], own * step[1, 1])]
    a, b, c, d = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)
    for t00, t01, t10, t11 in zip(*t):
        a, b, c, d = a * t00 + b * t10, a * t01 + b * t11, c * t00 + d * t10, c * t01 + d * t11
        total = a + b + c + d
        a, b, c, d = a / total, b / total, c / total, d / total
    into = np.empty(lanes)
    share = 0.5
    for i, (a_, b_, c_, d_) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        into[i] = share
        zero, one = (1 - share) * a_ + share * c_, (1 - share) * b_ + share * d_
        share = one / (zero + one)
    out = np.empty((rows, lanes))
    for i, (t00, t01, t10, t11) in enumerate(zip(*t)):
        zero, one = (1 - into) * t00 + into * t10, (1 - into) * t01 + into * t11
        into = out[i] = one / (zero + one)
    return out.T.reshape(-1)[:n]


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by feature bucket, ``step[i, j]`` between states, ``start`` of a text,
    and the logistic curve over a text's sums."""
    weights: np.ndarray
    step: np.ndarray
    start: np.ndarray
    slopes: np.ndarray = None
    shift: float = 0.0

    def odds(self, found: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.weights[found].sum(axis=0), -25, 25))

    def marginals(self, odds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each word's probability to be toxic, and the messages from both sides."""
        filled = offsets[:-1][np.diff(offsets) > 0]
        first, last = np.zeros(len(odds), bool), np.zeros(len(odds), bool)
        first[filled] = True
        last[np.append(filled[1:], len(odds))[:len(filled)] - 1] = True
        before = _messages(odds, first, np.exp(self.step), np.exp(self.start) / np.exp(self.start).sum())
        after = _messages(odds[::-1], last[::-1], np.exp(self.step).T, np.full(2, 0.5))[::-1]
        one, zero = before * odds * after, (1 - before) * (1 - after)
        return one / (one + zero), before, after

    def words(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros(0)
        return self.marginals(self.odds(features(words)), words.offsets)[0]


def sums(p: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A text's expected number of toxic words and their share, as logarithms."""
    total = np.diff(np.append(0, np.cumsum(p))[offsets])
    total = np.maximum(total, 0)
    return np.column_stack([np.log(total + 0.05), np.log(total / np.maximum(np.diff(offsets), 1) + 1e-4)])


def _label_words(found: np.ndarray, text: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which words of toxic texts count as toxic.

    What counts is after how many different words a feature occurs, not how often, so
    a text that was copied many times weighs no more than one."""
    counts, before = [], np.append(0, found[0][:-1])
    for c in (0, 1):
        own = y[text] == c
        pairs = np.unique(np.concatenate([f[own] + (before[own] << 24) for f in found]))
        counts.append(np.bincount(pairs & ((1 << 24) - 1), minlength=len(found) << BITS))
    share = (counts[1] / max((y == 1).sum(), 1)) / ((counts[0] + 0.5) / max((y == 0).sum(), 1))
    toxic = (counts[1] >= LEAST_PLACES) & (share >= LEAST_RATIO)
    return toxic[found].any(axis=0) & (y[text] == 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column | None = None,
                 rows: int = SAMPLE_ROWS, steps: int = 40, rate: float = 0.4) -> ToxicityModel:
    """Fit on up to ``rows`` labelled documents of each class of ``toxic`` that ``allowed`` admits.

    A third of them only calibrates.  Without both classes every text gets the share
    of toxic texts.
    """
    sample = labelled_sample(docs, labels, "toxic", allowed, rows).toArrow().sort_by("_key")
    y = np.asarray(sample["label"].to_numpy(), np.int64)
    model = ToxicityModel(np.zeros((1 + len(BEGINNINGS)) << BITS), np.zeros((2, 2)), np.zeros(2))
    parts = [(features(w), w.offsets) for b in blocks(sample["text"], lower=True) for w in [letters(b)]]
    found = np.concatenate([p[0] for p in parts], axis=1) if parts else np.zeros((1, 0), np.int64)
    if len(set(y)) < 2 or not found.shape[1]:
        share = (y.sum() + 0.5) / (len(y) + 1)
        return ToxicityModel(model.weights, model.step, model.start, np.zeros(2), float(np.log(share / (1 - share))))
    counts = np.concatenate([np.diff(p[1]) for p in parts])
    text = np.repeat(np.arange(len(y)), counts)
    learns = np.arange(len(y)) % 3 != 0
    use = learns[text]
    states = _label_words(found[:, use], text[use], y)
    seen, offsets = found[:, use], np.append(0, np.cumsum(np.where(learns, counts, 0)))
    starts = np.zeros(len(states), bool)
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    follows = np.flatnonzero(~starts)
    pairs = np.bincount(2 * states[follows - 1] + states[follows], minlength=4).reshape(2, 2)
    begins = np.bincount(states[starts].astype(int), minlength=2)
    # Only the buckets that occur take part in the steps.
    used, at = np.unique(seen, return_inverse=True)
    at = at.reshape(seen.shape)
    theta = np.zeros(len(used) + 6)
    moments = np.zeros((2, len(theta)))
    for step in range(1, steps + 1):  # Adam on the log-likelihood
        now = ToxicityModel(theta[:-6], theta[-6:-2].reshape(2, 2), theta[-2:])
        odds = now.odds(at)
        p, before, after = now.marginals(odds, offsets)
        left = np.stack([1 - before, before * odds])[:, follows - 1]
        right = np.stack([1 - after, after * odds])[:, follows]
        both = left[:, None] * np.exp(now.step)[:, :, None] * right[None]
        both = (both / both.sum(axis=(0, 1))).sum(axis=2)
        error = states - p
        slope = np.concatenate([sum(np.bincount(a, error, len(used)) for a in at) - 0.02 * theta[:-6],
                                (pairs - both).ravel(),
                                begins - [(1 - p[starts]).sum(), p[starts].sum()]]) / len(y)
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        theta += rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-7)
    model.weights[used] = theta[:-6]
    model = ToxicityModel(model.weights, theta[-6:-2].reshape(2, 2), theta[-2:])
    every = np.append(0, np.cumsum(counts))
    held = sums(model.marginals(model.odds(found), every)[0], every)[~learns]
    slopes, shift = calibrate(held, y[~learns])
    return ToxicityModel(model.weights, model.step, model.start, slopes, shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add a text's score from 0 to 1 as column ``into``, in place of any of that name.

    Null and empty texts have no toxic words and get the score of such texts."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(block: Block) -> dict[str, np.ndarray]:
        words = letters(block)
        of_text = sums(held.value.words(words), words.offsets)
        return {"score": sigmoid(of_text @ held.value.slopes + held.value.shift)}

    return docs.withColumn(into, text_measures(score, "score double", lower=True)(F.col(text))["score"])


def toxic_spans(docs: DataFrame, model: ToxicityModel, text: str = "text", least: float = 0.5,
                into: str = "spans") -> DataFrame:
    """Add the toxic words of a text as byte offsets of its UTF-8 form, with probabilities."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    fields = "array<struct<start:long,end:long,probability:double>>"

    def find(column: pa.Array) -> pa.Array:
        out = []
        for block in blocks(column, lower=True):
            words = letters(block)
            p = held.value.words(words)
            for i in range(block.n):
                at = np.arange(words.offsets[i], words.offsets[i + 1])
                at = at[p[at] >= least]
                out.append([{"start": s, "end": e, "probability": q} for s, e, q in zip(
                    (words.starts[at] - block.offsets[i]).tolist(),
                    (words.ends[at] - block.offsets[i]).tolist(), p[at].tolist())])
        return pa.array(out, pa.list_(pa.struct(
            [("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])))

    return docs.withColumn(into, F.arrow_udf(find, fields)(F.col(text)))
