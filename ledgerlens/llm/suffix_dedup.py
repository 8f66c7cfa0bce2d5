"""Remove long strings that occur more than once, by sorting suffixes cut at that length.

Not every suffix has to be sorted.  Of the short strings within a long one, the one
with the lowest fingerprint is its anchor; equal long strings have equal anchors in
equal places.  Neighbouring long strings mostly share an anchor and form a stretch.

* A stretch whose anchor occurs once holds nothing that repeats.
* A stretch that occurs twice as a whole repeats as a whole.
* Only where one anchor has different stretches do suffixes need sorting.  One copy of
  each such stretch goes to a range of leading bytes, with splitters from a sample.
  Each range sorts its suffixes eight bytes at a time, only going on with those still
  equal.  An anchor with more stretches than a task should hold is cut over several
  ranges, whose suffixes are compared across afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import sent_if_small, stored, unused_names
from ledgerlens.llm.words import Block, Fingerprints, blocks

_SUFFIXES = 200_000
#: Different stretches of one anchor that a task sorts at most, about.
MOST_TOGETHER = 50_000
#: A stretch's place packs where it starts with two numbers of so many bits.
_BITS = 12


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])


def stretches(block: Block, length: int) -> dict[str, np.ndarray]:
    """Runs of strings of ``length`` bytes with one anchor: the text, the place, and
    fingerprints of the anchor and of all bytes.

    The place packs the first string's start, the number of strings, and the anchor's
    start from there."""
    short = length // 4
    names = ("text", "place", "anchor", "stretch")
    if len(block.data) < length:
        return {k: np.zeros(0, np.int64) for k in names}
    prints = block.prints.windows(short)
    low = (prints & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(prints), dtype=np.uint64)
    anchor = (_lowest(low, length - short + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(block.n), np.diff(block.offsets))[:len(anchor)]
    place = np.flatnonzero(np.arange(len(anchor)) + length <= block.offsets[text + 1])
    anchor = anchor[place]
    new = np.ones(len(place), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(place)))
    start, anchor = place[first], anchor[first]
    packed = ((start - block.offsets[text[start]]) << _BITS | n) << _BITS | (anchor - start)
    return dict(zip(names, (text[start], packed, prints[anchor].view(np.int64),
                            block.prints.of(start, start + n - 1 + length).view(np.int64))))


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Flags the strings of ``length`` bytes, 8 at least, from ``starts`` that equal another.

    A multikey quicksort, level by level: strings are sorted by eight bytes, and only
    those that still equal a neighbour go on to the next eight."""
    wide = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        wide = (wide[:-step] << np.uint64(8 * step)) | wide[step:]
    left, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        token = wide[starts[left] + at]
        order = np.lexsort((token, run))
        left, run, token = left[order], run[order], token[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (run[1:] != run[:-1]) | (token[1:] != token[:-1])
        again = ~(new[:-1] & new[1:])
        left, run = left[again], np.cumsum(new[:-1])[again]
    out = np.zeros(len(starts), bool)
    out[left] = True
    return out


def _sort_range(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Compare the stretches of each anchor in a sorted range.

    Returns runs of repeated strings, ``low`` to ``high``, by stretch.  Strings of an
    anchor that is cut over ranges return one by one, with a fingerprint as ``print``."""
    def compare(rows: list[tuple[int, bytes]], open_: bool) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r[1] for r in rows), np.uint8)
        sizes = np.array([len(r[1]) for r in rows])
        n = sizes - length + 1
        begin = np.cumsum(sizes) - sizes
        own = np.repeat(np.arange(len(rows)), n)
        place = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
        names, ids = ["stretch", "low", "high", "print"], np.array([r[0] for r in rows])
        if open_:
            prints = Fingerprints(data).of(begin[own] + place, begin[own] + place + length)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (
                ids[own], place, place, prints.view(np.int64))], names)
        found = np.flatnonzero(repeated_strings(data, begin[own] + place, length))
        new = np.ones(len(found) + 1, bool)
        new[1:-1] = (own[found[1:]] != own[found[:-1]]) | (found[1:] != found[:-1] + 1)
        first, last = found[new[:-1]], found[new[1:]]
        return pa.RecordBatch.from_arrays([pa.array(ids[own[first]]), pa.array(place[first]),
                                           pa.array(place[last]), pa.nulls(len(first), pa.int64())], names)

    waiting, count, now = {False: [], True: []}, 0, None
    for batch in batches:
        for anchor, cut, *row in zip(*(batch.column(c).to_pylist()
                                       for c in ("anchor", "cut", "stretch", "bytes"))):
            # Anchors stay together; strings that are only compared later need not.
            if count > _SUFFIXES and (cut or anchor != now):
                for open_, rows in waiting.items():
                    if rows:
                        yield compare(rows, open_)
                waiting, count = {False: [], True: []}, 0
            now = anchor
            waiting[cut].append(row)
            count += len(row[1]) - length + 1
    for open_, rows in waiting.items():
        if rows:
            yield compare(rows, open_)


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """Places in each text where strings that occur again start.

    ``length`` is from 8 to 4000.  ``docs`` has ``_id``, the same for equal texts only, and ``text``.  Returns ``_id``
    and ``runs``, an array of the first and last place of each run."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            for block in blocks(batch.column("text")):
                found = stretches(block, length)
                columns = {"_id": ids[block.first + found.pop("text")], **found}
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.values()],
                                                 list(columns))

    table = stored(docs.mapInArrow(
        find, "_id long, place long, anchor long, stretch long"), "stretches")
    counts = table.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.first("_id").alias("one_id"), F.first("place").alias("one"))
    anchors = counts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least"),
                                           F.sum("copies").alias("all")).where("all > 1")
    # Every stretch whose anchor occurs again; most anchors drop out here.
    start, mask = F.shiftright("one", 2 * _BITS), F.lit((1 << _BITS) - 1)
    n, at = F.shiftright("one", _BITS).bitwiseAND(mask), F.col("one").bitwiseAND(mask)
    parts = F.ceil(F.col("kinds") / MOST_TOGETHER)
    again = stored(counts.join(anchors.withColumnRenamed("anchor", "_a"), F.col("anchor") == F.col("_a"))
                   .select("anchor", "stretch", "copies", "one_id", start.alias("start"), n.alias("n"),
                           at.alias("at"), F.pmod("stretch", parts).alias("part"), (parts > 1).alias("cut"),
                           ((F.col("kinds") > 1) & (F.col("least") == 1)).alias("open")), "stretches-again")

    # The bytes of one copy of each stretch that has to be sorted.
    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, parts in zip(texts, wanted):
            data = text.as_py().encode()
            out.append([{"lead": data[p["start"] + p["at"]:p["start"] + p["at"] + 16],
                         "bytes": data[p["start"]:p["start"] + p["n"] - 1 + length]} for p in parts.as_py()])
        return pa.array(out, pa.list_(pa.struct([("lead", pa.binary()), ("bytes", pa.binary())])))

    wanted = stored(again.where("open").groupBy(F.col("one_id").alias("_of")).agg(F.collect_list(
        F.struct("anchor", "stretch", "part", "cut", "start", "n", "at")).alias("parts")), "stretches-wanted")
    texts = docs.join(sent_if_small(wanted, F.size("parts")), F.col("_id") == F.col("_of")) \
        .dropDuplicates(["_id"])
    cutter = F.arrow_udf(cut, "array<struct<lead:binary,bytes:binary>>").asNondeterministic()
    suffixes = stored(texts.withColumn("cuts", cutter("text", "parts"))
                      .select(F.explode(F.arrays_zip("parts", "cuts")).alias("s"))
                      .select("s.parts.anchor", "s.parts.part", "s.parts.cut", "s.parts.stretch", "s.cuts.*"),
                      "suffixes")
    ranges = ["lead", "anchor", "part"]
    found = stored(suffixes.repartitionByRange(*ranges).sortWithinPartitions(*ranges)
                   .mapInArrow(lambda rows: _sort_range(rows, length),
                               "stretch long, low long, high long, print long"), "suffix-runs")
    across = found.where("print is not null")
    twice = across.groupBy(F.col("print").alias("_p")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    single = found.where("print is null").unionByName(
        across.join(twice, F.col("print") == F.col("_p")).select(found.columns)) \
        .groupBy("stretch").agg(F.collect_list(F.struct("low", "high")).alias("inside"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), (F.col("n") - 1).alias("high")))
    verdict = again.join(single.withColumnRenamed("stretch", "_s"), F.col("stretch") == F.col("_s"), "left") \
        .select(F.col("stretch").alias("_s"), F.when(F.col("copies") > 1, whole).otherwise(F.col("inside"))
                .alias("inside")).where("inside is not null")
    runs = table.select("_id", F.shiftright("place", 2 * _BITS).alias("start"), "stretch") \
        .join(verdict, F.col("stretch") == F.col("_s")).select(
        "_id", F.explode(F.transform("inside", lambda r: F.struct(
            (F.col("start") + r["low"]).alias("low"), (F.col("start") + r["high"]).alias("high")))).alias("run"))
    return runs.distinct().groupBy("_id").agg(F.collect_list("run").alias("runs"))


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text",
                   into: str = "deduplicated") -> DataFrame:
    """Add a struct ``into`` with what is left of each text.

    Every byte that lies in a string of ``length`` bytes that also starts elsewhere, in
    any text, is removed; all copies go.  ``rest`` has the remaining bytes, which may cut
    through a character, ``spans`` the removed places by their bounds in bytes.  Null and
    empty texts, and those shorter than ``length``, lose nothing.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("_id"), body.alias("text"))
    runs = stored(_merged(repeated_runs(texts, length), length), "repeated-runs")

    def strip(column: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for data, cuts in zip(column, spans):
            data, at, rest = (data.as_py() or "").encode(), 0, []
            cuts = cuts.as_py() or []
            for c in cuts:
                rest.append(data[at:c["low"]])
                at = c["high"]
            rest = b"".join([*rest, data[at:]])
            out.append({"n_bytes": len(data), "n_removed": len(data) - len(rest), "spans": cuts, "rest": rest,
                        "sha256": hashlib.sha256(rest).hexdigest()})
        return pa.array(out, pa.struct([
            ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
            ("spans", pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))),
            ("rest", pa.binary()), ("sha256", pa.string())]))

    shape = "struct<n_bytes:long,n_removed:long,spans:array<struct<low:long,high:long>>,rest:binary,sha256:string>"
    stripped = F.arrow_udf(strip, shape).asNondeterministic()
    own, of, spans = unused_names(docs, "own", "of", "spans")
    runs = runs.select(F.col("_of").alias(of), F.col("_spans").alias(spans))
    return (docs.withColumn(own, F.xxhash64(body))
            .join(sent_if_small(runs, F.size(spans)), F.col(own) == F.col(of), "left")
            .withColumn(into, stripped(F.col(text), F.col(spans))).drop(own, of, spans))


def _merged(runs: DataFrame, length: int) -> DataFrame:
    """Turn runs of places into spans of bytes without overlap, in order."""
    def merge(column: pa.Array) -> pa.Array:
        edges, low = column.offsets.to_numpy(), column.flatten().field("low").to_numpy()
        high = column.flatten().field("high").to_numpy() + length
        edges = edges - edges[0]
        out = []
        for a, b in zip(edges, edges[1:]):
            order = np.argsort(low[a:b])
            start, end = low[a:b][order], np.maximum.accumulate(high[a:b][order])
            new = np.append(True, start[1:] > end[:-1])
            last = np.append(new[1:], True)
            out.append([{"low": s, "high": e} for s, e in zip(start[new].tolist(), end[last].tolist())])
        return pa.array(out, pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))
    return runs.select(F.col("_id").alias("_of"), F.arrow_udf(merge, "array<struct<low:long,high:long>>")("runs").alias("_spans"))
