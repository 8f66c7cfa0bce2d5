"""Proofs of the manifest against a tree that is built and climbed with plain lists."""

import hashlib
import zlib

import pytest

from ledgerlens.llm import queries


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def climb(tree, at, own):
    """The siblings of leaf ``at``, and the root that ``own`` gives in its place."""
    siblings = []
    for level in tree[:-1]:
        run = level[at // 8 * 8:at // 8 * 8 + 8]
        siblings += run[:at % 8] + run[at % 8 + 1:]
        own, at = sha(*run[:at % 8], own, *run[at % 8 + 1:]), at // 8
    return siblings, own


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))])
             for g in order}
    top = levels([trees[g][-1][0] for g in order])
    for row in rows:
        tree, own = trees[row[2]], leaf(row)
        now = row
        if row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
            now = (*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4]))
        below, folded = climb(tree, tree[0].index(own), leaf(now))
        above, folded = climb(top, order.index(row[2]), folded)
        yield row[0], own, tree[-1][0], top[-1][0], sha(*below, *above), folded, folded == top[-1][0]


def documents(sizes):
    rows = []
    for lang, n in sizes.items():
        for i in range(n):
            k = len(rows)
            rows.append((k * 7 % 1009, None if k % 5 == 0 else f"s{k % 3}", lang, None if k % 7 == 0 else k,
                         [None, "", "Plain É text", "lower é", f"Text {k}"][k % 5]))
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 70}, {None: 9, "": 1, "de": 8, "en": 600, "é": 65},
                                   {f"l{i}": 1 + i % 3 for i in range(20)}, {}])
def test_proofs_equal_plain_trees(spark, tmp_path, sizes):
    rows = documents(sizes) + [(None, "odd", lang, 1, text) for lang in sizes for text in "ab"]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string") \
        .repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.prove_documents(spark, str(tmp_path))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain(rows), key=key)
