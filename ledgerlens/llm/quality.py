"""Quality rules: fixed measures of a text, and a classifier's verdict on the rest.

The classifier is a logistic regression over hashed words and byte runs, fitted on
labelled rows and calibrated on others, so its threshold is a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashed_logistic import HashedModel, fit, labelled_sample
from ledgerlens.llm.words import IS_SPACE, Block, mix, text_measures

#: Texts with fewer words, or with more than this percentage in repeated windows, fail.
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 10, 20, 5
#: A text is kept from this probability of good quality on.
LEAST_PROBABILITY = 0.05
#: Labelled rows of each class that the classifier may be fitted on.
SAMPLE_ROWS = 1500

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, probability double, kept boolean")


def _again(codes: np.ndarray) -> np.ndarray:
    """Flags all but the first of equal codes."""
    order = np.argsort(codes, kind="stable")
    out = np.zeros(len(codes), bool)
    out[order[1:]] = codes[order[1:]] == codes[order[:-1]]
    return out


def repeated_lines(block: Block) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    # A line's own break is not part of it; a text may also end without one.
    ends = ends - ((block.data[ends - 1] == 0x0A) & (ends > starts))
    filled = np.append(0, np.cumsum(~IS_SPACE[block.data]))
    some = filled[ends] > filled[starts]
    starts, ends = starts[some], ends[some]
    text = np.searchsorted(block.offsets, starts, "right") - 1
    code = block.prints.of(starts, ends) + mix(text.astype(np.uint64) + np.uint64(1))
    return np.bincount(text[_again(code)], minlength=block.n)


def repeated_words(block: Block) -> np.ndarray:
    """Words within windows of five words that the text holds twice or more."""
    words = block.words
    at, code = words.shingles(WINDOW)
    code = code + mix(words.text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    twice = at[np.concatenate([order[1:][same], order[:-1][same]])]
    edges = np.zeros(len(words.starts) + 1, np.int64)
    twice = np.unique(twice)
    edges[twice] += 1
    np.subtract.at(edges, twice + WINDOW, 1)
    covered = np.append(0, np.cumsum(np.cumsum(edges[:-1]) > 0))
    return np.diff(covered[words.offsets])


def measures(block: Block, model: HashedModel | None = None,
             least: float = LEAST_PROBABILITY) -> dict[str, np.ndarray]:
    in_word = ~IS_SPACE[block.data]
    n, again = block.words.counts.astype(np.int64), repeated_words(block)
    failed = (n < LEAST_WORDS) | (100 * again > MOST_REPEATED_PERCENT * n)
    probability = model.probabilities(block) if model else np.ones(block.n)
    return {"n_words": n, "word_chars": block.totals(in_word & (block.data & 0xC0 != 0x80)),
            "n_symbols": block.totals(_SYMBOL[block.data]), "n_dup_lines": repeated_lines(block),
            "n_repeat_words": again, "base_failed": failed, "probability": probability,
            "kept": ~failed & (probability >= least)}


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> HashedModel:
    """Fit on up to ``rows`` labelled documents of each class of ``quality``."""
    model = fit(labelled_sample(docs, labels, "quality", None, rows))
    pa.default_memory_pool().release_unused()  # the sample, which Arrow would keep
    return model


def assess_quality(docs: DataFrame, model: HashedModel | None, text: str = "text",
                   into: str = "assessment") -> DataFrame:
    """Add a struct of measures and verdicts as column ``into``, in place of any of that name.

    A null or empty text has no words and fails the base rules.  Without a model the
    base rules alone decide.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    column = text_measures(lambda block: measures(block, held.value), _FIELDS)
    return docs.withColumn(into, column(F.col(text)))
