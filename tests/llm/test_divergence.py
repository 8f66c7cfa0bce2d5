"""The audit of sources against exact counts with plain dictionaries."""

import collections
import itertools
import re

import numpy as np
import pytest

from ledgerlens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, least, top):
    held, count, groups = collections.defaultdict(set), collections.Counter(), collections.defaultdict(set)
    for i, (lang, source, text) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        for term in TERM.findall((text or "").translate(LOWER)):
            held[lang, term].add(i)
            count[lang, source, term] += 1
    for lang, sources in groups.items():
        terms = sorted(t for (own, t), docs in held.items() if own == lang and len(docs) >= least)
        n = {s: {t: count[lang, s, t] for t in terms} for s in sources}
        everywhere = {t: sum(n[s][t] for s in sources) for t in terms}

        def shares(own):
            return {t: 1 + 10**9 * (own[t] + 1) // (sum(own.values()) + len(terms)) for t in terms}

        p, q = {s: shares(n[s]) for s in sources}, shares(everywhere)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in terms), o) for o in sources - {s}]
            marked = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in terms if n[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marked, key=lambda x: (x[0], x[1].encode()))[:top])):
                yield from ((lang, s, part, item, -value, k) for k, (value, item) in enumerate(found, 1))


def documents():
    rng = np.random.default_rng(3)
    known = ["the", "The", "of", "é", "É", "word1", "two-part", "ſ", "ﬁ", "x", "0", "…"] + [
        "".join(rng.choice(list("abcé"), 3)) for _ in range(60)]
    rows = [(lang, source, " ".join(rng.choice(known, rng.integers(0, 40)))) for _ in range(6)
            for lang, source in itertools.product(["en", "de", None], ["a", "b", "", None, "c"])]
    return rows + [("fr", "a", "one two"), ("fr", "b", None), ("it", "a", "123"), ("en", "long", "the of é " * 9000),
                   ("en", "a", "x" * 5000)] + [("es", "a", "uno uno")] * 3


@pytest.mark.parametrize("limits", [{}, {"SHARD": 8, "TOGETHER": 500, "MOST_COUNTERS": 100}, {"MOST_TERMS": 5}])
def test_audit_equals_plain_counts(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    rows = documents()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(4)
    got = sorted(map(tuple, divergence.audit_sources(docs, top=20).collect()))
    assert got == sorted(plain(rows, 3, 20))


def test_an_empty_table_has_no_sources(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
