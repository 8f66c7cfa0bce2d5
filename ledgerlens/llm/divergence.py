"""How the vocabulary of each source differs from that of its language and other sources.

A first pass over the texts counts exactly in how many documents of a language each term
stands, and keeps the terms with enough of them.  A minimal perfect hash gives each kept
term of a language a slot of its own.  It is built shard by shard and sent to all tasks
together with the terms, so that a word counts only if it equals the term stored at its
slot.  The second pass then counts in arrays, one for each language and source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored
from ledgerlens.llm.words import Block, blocks, mix

#: Letters, in UTF-8: A-Z, a-z and all bytes beyond ASCII.
IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
#: Kept terms, and their bytes, that are sent to all tasks.  A larger vocabulary is counted
#: by grouping the words instead.
MOST_TERMS, MOST_BYTES = 4_000_000, 64 << 20
#: Terms in a shard of the hash, about.
SHARD = 1 << 16
#: Texts worked on together, and counters that a task holds before it passes them on, in bytes.
TOGETHER, MOST_COUNTERS = 1 << 21, 64 << 20
#: Words after which 32-bit counters are passed on, whatever their size.
MOST_WORDS = 1 << 31
UNIT = 1_000_000_000


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings ``data[starts:ends]``."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _vocabulary(block: Block) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Codes and texts of the distinct terms, then the term and the text that each word is of."""
    words = block.runs(IS_LETTER[block.data])
    codes, first, term = np.unique(words.codes, return_index=True, return_inverse=True)
    return codes, _pieces(block.data, words.starts[first], words.ends[first]), term, words.text


def _groups(batch: pa.RecordBatch, names: list[str]) -> tuple[np.ndarray, list[tuple]]:
    """A number for each row that rows equal in ``names`` share, and the values for each number."""
    number, values = np.zeros(batch.num_rows, np.int64), [()]
    for name in names:
        column = pc.dictionary_encode(batch.column(name))
        own = column.dictionary.to_pylist()
        pairs, number = np.unique(number * len(own) + column.indices.to_numpy(), return_inverse=True)
        values = [(*values[p // len(own)], own[p % len(own)]) for p in pairs.tolist()]
    return number, values


def _counted(batches: Iterator[pa.RecordBatch], names: list[str], once: bool) -> Iterator[pa.RecordBatch]:
    """``names``, ``term`` and ``n``: how often each term occurs, or in how many texts if ``once``."""
    for batch in batches:
        number, values = _groups(batch, names)
        for block in blocks(batch.column("text"), lower=True, size=TOGETHER):
            codes, terms, term, text = _vocabulary(block)
            if once:
                text, term = np.divmod(np.unique(text * len(codes) + term), len(codes)) if len(codes) else (text, term)
            pairs, n = np.unique(number[block.first + text] * max(len(codes), 1) + term, return_counts=True)
            of, term = np.divmod(pairs, max(len(codes), 1))
            own = [pa.array([v[i] for v in values], pa.string()).take(pa.array(of)) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*own, terms.take(pa.array(term)), pa.array(n)], [*names, "term", "n"])


def _codes(terms: pa.Array) -> pa.Array:
    found = [b.prints.of(b.offsets[:-1], b.offsets[1:]) for b in blocks(terms)]
    return pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64())


def _at(codes: np.ndarray, level: int, size: int) -> np.ndarray:
    return ((mix(codes + np.uint64(level + 1)) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def build_shard(shard: pa.Table) -> pa.Table:
    """A perfect hash over the terms of one language and shard, whose codes must differ.

    Each level has two places for every term that is left; those alone at theirs stay, the
    others go on.  A term's slot is the number of places taken before its own."""
    codes = shard["code"].to_numpy().view(np.uint64)
    left, place, sizes, taken, base = np.arange(len(codes)), np.zeros(len(codes), np.int64), [], [], 0
    while len(left):
        size = 2 * len(left)
        at = _at(codes[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        place[left[alone[at]]] = base + at[alone[at]]
        left, base = left[~alone[at]], base + size
        sizes.append(size)
        taken.append(alone)
    terms = shard["term"].combine_chunks().take(pa.array(np.argsort(place)))
    row = {"lang": shard["lang"][0].as_py(), "shard": shard["shard"][0].as_py(), "sizes": sizes,
           "taken": np.packbits(np.concatenate(taken)).tobytes(), "terms": terms.to_pylist()}
    return pa.Table.from_pylist([row], pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("sizes", pa.list_(
        pa.int32())), ("taken", pa.binary()), ("terms", pa.list_(pa.string()))]))


class Slots:
    """The perfect hash of one language: all its shards, and the terms by their slots."""

    def __init__(self, shards: list[dict], bits: int):
        self._bits, self._shards, base = bits, {}, 0
        for s in shards:
            taken = np.unpackbits(np.frombuffer(s["taken"], np.uint8)).astype(bool)
            self._shards[s["shard"]] = s["sizes"], taken, base + np.cumsum(taken, dtype=np.int32) - 1
            base += len(s["terms"])
        self.terms = pa.concat_arrays([s["terms"] for s in shards])

    def find(self, codes: np.ndarray, terms: pa.Array) -> np.ndarray:
        """The slot of each term, -1 for those that were not kept."""
        slot = np.full(len(codes), -1)
        own = codes >> np.uint64(64 - self._bits) if self._bits else np.zeros(len(codes), np.uint64)
        # Codes are in order, so a shard's are together.
        for shard, (sizes, taken, rank) in self._shards.items():
            left, base = np.arange(*np.searchsorted(own, [shard, shard + 1])), 0
            for level, size in enumerate(sizes):
                at = base + _at(codes[left], level, size)
                slot[left[taken[at]]] = rank[at[taken[at]]]
                left, base = left[~taken[at]], base + size
        known = np.flatnonzero(slot >= 0)
        same = pc.equal(self.terms.take(pa.array(slot[known])), terms.take(pa.array(known)))
        slot[known[~same.to_numpy(zero_copy_only=False)]] = -1
        return slot


def _recount(docs: DataFrame, shards: DataFrame, bits: int) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n``, counted in the slots of a perfect hash that all tasks get."""
    sent = docs.sparkSession.sparkContext.broadcast(shards.toArrow().combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_lang: dict[str, list[dict]] = {}
        table = sent.value
        for i in range(table.num_rows):
            row = {c: table[c][i] for c in table.column_names}
            of_lang.setdefault(row["lang"].as_py(), []).append(
                {"shard": row["shard"].as_py(), "sizes": row["sizes"].as_py(), "taken": row["taken"].as_py(),
                 "terms": row["terms"].values})
        slots = {lang: Slots(own, bits) for lang, own in of_lang.items()}
        counts: dict[tuple, np.ndarray] = {}
        seen = 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in counts.items():
                used = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(used)), pa.repeat(source, len(used)), slots[lang].terms.take(pa.array(used)),
                     pa.array(own[used].astype(np.int64))], ["lang", "source", "term", "n"])
            counts.clear()

        for batch in batches:
            number, values = _groups(batch, ["lang", "source"])
            for block in blocks(batch.column("text"), lower=True, size=TOGETHER):
                codes, terms, term, text = _vocabulary(block)
                seen += len(term)
                if seen > MOST_WORDS:
                    yield from passed_on()
                    seen = len(term)
                group = number[block.first + text]
                order = np.argsort(group, kind="stable")
                edges = np.searchsorted(group[order], np.arange(len(values) + 1))
                found = {lang: slots[lang].find(codes, terms) for lang in {v[0] for v in values} & set(slots)}
                for i, (lang, source) in enumerate(values):
                    if lang not in slots or edges[i] == edges[i + 1]:
                        continue
                    if (lang, source) not in counts:
                        if sum(c.nbytes for c in counts.values()) > MOST_COUNTERS:
                            yield from passed_on()
                        counts[lang, source] = np.zeros(len(slots[lang].terms), np.uint32)
                    at = found[lang][term[order[edges[i]:edges[i + 1]]]]
                    np.add.at(counts[lang, source], at[at >= 0], 1)
        yield from passed_on()

    return docs.mapInArrow(run, "lang string, source string, term string, n long")


def count_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``term`` and ``held`` (sources and counts) of terms in ``least`` documents of the language or more."""
    kept = docs.select("lang", "text").mapInArrow(lambda b: _counted(b, ["lang"], True), "lang string, term string, n long")
    kept = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    kept = stored(kept.select("lang", "term", F.arrow_udf(_codes, "long")("term").alias("code")), "audit-terms")
    size, codes, length = kept.agg(F.count(F.lit(1)), F.count_distinct("lang", "code"), F.coalesce(
        F.sum(F.octet_length("term")), F.lit(0))).first()
    if size == codes and size <= MOST_TERMS and length <= MOST_BYTES:
        bits = max(0, (size // SHARD).bit_length())
        shard = F.shiftrightunsigned("code", 64 - bits).cast("int") if bits else F.lit(0)
        shards = stored(kept.withColumn("shard", shard).groupBy("lang", "shard").applyInArrow(
            build_shard, "lang string, shard int, sizes array<int>, taken binary, terms array<string>"), "audit-slots")
        found = _recount(docs, shards, bits)
    else:
        found = docs.mapInArrow(lambda b: _counted(b, ["lang", "source"], False),
                                "lang string, source string, term string, n long") \
            .join(kept.select("lang", "term"), ["lang", "term"])
    # Dealt by term once: both groupings then work in place.
    return (found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
            .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("held")))


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (n + 1) / total) without overflow, three digits at a time."""
    whole, rest = np.divmod(n + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compared(batches: Iterator[pa.RecordBatch], sizes: dict[str, dict[str, int]], total: dict[str, int],
              top: int) -> Iterator[pa.RecordBatch]:
    """Sums over the terms of these batches for each two sources, and each source's most marked terms."""
    names = {lang: list(own) for lang, own in sizes.items()}
    sums = {}

    def rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.repeat(x, len(items)) for x in (lang, source, part)), items,
                                           pa.array(values)], ["lang", "source", "part", "item", "value"])

    for batch in batches:
        column = pc.dictionary_encode(batch.column("lang"))
        for i, lang in enumerate(column.dictionary.to_pylist()):
            own = batch.take(pa.array(np.flatnonzero(column.indices.to_numpy() == i)))
            held, terms, place = own.column("held"), own.column("term"), {s: k for k, s in enumerate(names[lang])}
            entries = held.flatten()
            source = pc.dictionary_encode(entries.field("source"))
            row = np.array([place[s] for s in source.dictionary.to_pylist()], np.int64)[source.indices.to_numpy()]
            n = np.zeros((len(place), len(own)), np.int64)
            n[row, np.repeat(np.arange(len(own)), pc.list_value_length(held).to_numpy())] = entries.field("n").to_numpy()
            of_all = np.array(list(sizes[lang].values()), np.int64)
            p = _shares(n, of_all[:, None] + total[lang])
            q = _shares(n.sum(axis=0), of_all.sum() + total[lang])
            pairs = sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
            for k, name in enumerate(names[lang]):
                pairs[k] += _excess(p[k], p).sum(axis=1)
                marked = np.flatnonzero((n[k] > 0) & (p[k] > q))
                value = _excess(p[k, marked], q[marked])
                if len(value) > top:  # ties with the last one stay
                    least = np.partition(value, -top)[-top]
                    marked, value = marked[value >= least], value[value >= least]
                yield rows(lang, name, "term", terms.take(pa.array(marked)), value)
    for lang, pairs in sums.items():
        for k, name in enumerate(names[lang]):
            yield rows(lang, name, "pair", pa.array(names[lang]), pairs[k])


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least: int = 3,
                  top: int = 200) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A term's share in a source, p, is (count + 1) / (all counts + terms of the language),
    in units of 10^-9, rounded down, plus one.  It exceeds another share q by
    ``(p - q)^2 / q``, rounded down.  Part ``pair`` has the sum of this over all terms for
    each other source of the language; part ``term`` has the ``top`` terms that are more
    frequent in the source than in the language.  Null columns count as empty text.
    Sources without terms take part.  An empty table gives no rows.
    """
    def filled(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    docs = docs.select(filled(lang).alias("lang"), filled(source).alias("source"), filled(text).alias("text"))
    held = stored(count_terms(docs, least), "audit-counts")
    counted = held.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = stored(docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left"), "audit-groups")
    # The result has a row for each two sources, so the sources alone are few beside it.
    sizes: dict[str, dict[str, int]] = {}
    for row in groups.orderBy("lang", "source").collect():
        sizes.setdefault(row["lang"], {})[row["source"]] = row["n"] or 0
    total = {r["lang"]: r["count"] for r in held.groupBy("lang").count().collect()}
    found = stored(held.mapInArrow(lambda batches: _compared(batches, sizes, total, top),
                                   "lang string, source string, part string, item string, value long"), "audit-values")
    other = groups.select("lang", F.col("source").alias("item"))
    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (groups.select("lang", "source").join(other, "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(terms)
