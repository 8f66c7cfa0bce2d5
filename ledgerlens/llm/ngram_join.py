"""Join documents whose sets of word n-grams overlap, and group what is linked.

Documents with equal sets form a class, which is compared once.  Overlaps come from
products of document by n-gram matrices, block by block.  What has to share a block
follows from an exact bound: two sets as alike as asked differ in few n-grams, so if
all n-grams are dealt over more than half as many parts, some parts differ in one n-gram at
most.  Classes with such a part are candidates; the products then decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import Block, blocks, mix, text_measures

#: Classes in a block; candidates that are more are multiplied pair of blocks by pair.
BLOCK = 1000
#: Documents whose keys a task holds at a time.
BATCH = 2000
#: N-grams whose keys meet in a bucket, about.
BUCKET = 2_000_000
#: Keys are dealt over ``1 << LEAST_BITS`` buckets at least, so that small inputs use many tasks too.
LEAST_BITS = 4
#: Pieces of a part.  More of them make keys of more n-grams, and more keys.
PIECES = 4
#: Up to so many class ids are sent to every task; beyond, the tables are shuffled.
MOST_SENT = 2_000_000
_COLUMNS = 4096


def gram_sets(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in order, all texts in one array, and their bounds.

    A text with fewer words has the whole sequence as its only one."""
    words = block.words
    at, codes = words.shingles(n)
    text = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        whole = [mix(np.append(np.uint64(k), words.codes[words.offsets[i]:words.offsets[i + 1]])
                     * np.arange(1, k + 2, dtype=np.uint64)).sum(dtype=np.uint64)
                 for i, k in zip(short, words.counts[short])]
        text, codes = np.append(text, short), np.append(codes, np.array(whole, np.uint64))
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return codes[new], np.searchsorted(text[new], np.arange(block.n + 1))


def _class_of(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for each set that only equal sets share."""
    sums = np.append(np.uint64(0), np.cumsum(mix(codes ^ np.uint64(0x5DEECE66D))))
    return mix(np.diff(sums[bounds]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


@lru_cache
def size_levels(percent: int, most: int) -> np.ndarray:
    """The largest size of each level; sets alike enough are in one level or two that follow."""
    out, low = [], 1
    while not out or out[-1] < most:
        out.append(low * 100 // percent)
        low = out[-1] + 1
    return np.array(out)


def part_keys(codes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set, and the sets they are from.

    Two sets of up to ``s`` n-grams that are alike enough differ in at most ``d`` of
    them.  They are dealt over ``d // 2 + 1 + spare`` parts, so more than ``spare`` parts
    differ in one n-gram or none.  Each part has ``PIECES`` pieces and a key for all but one
    of them, whichever that is, so such a part has a key in common.  A set leaves out its
    keys of fewest n-grams, but of ``spare`` parts only; one common key or more remains.
    """
    sizes = np.diff(bounds)
    tops = size_levels(percent, 1 << int(max(sizes.max(initial=1), 1)).bit_length())
    own = np.searchsorted(tops, sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    keys, sets = [], []
    for top in (tops[own], (tops[own] + 1) * 100 // percent):
        differ = (100 - percent) * 2 * top // (100 + percent)
        spare = 1 + differ // 16
        parts = np.where((differ > 0) & (sizes > 0), differ // 2 + 1 + spare, 0)
        base = np.append(0, np.cumsum(parts))
        used = parts[text] > 0
        code, of = codes[used], text[used]
        pieces = (parts[of] * PIECES).astype(np.uint64)
        piece = base[of] * PIECES + ((code >> np.uint64(32)) * pieces >> np.uint64(32)).astype(np.int64)
        count = np.bincount(piece, minlength=base[-1] * PIECES)
        sums = np.append(np.uint64(0), np.cumsum(mix(code)))
        total = np.diff(sums[np.append(0, np.cumsum(count))]).reshape(-1, PIECES)
        count = count.reshape(-1, PIECES)
        total, count = total.sum(axis=1, keepdims=True) - total, count.sum(axis=1, keepdims=True) - count
        whose = np.repeat(np.arange(len(sizes)), parts)
        number = (np.arange(base[-1]) - base[whose])[:, None] * PIECES + np.arange(PIECES)
        key = mix(total + mix(number.astype(np.uint64) + (top[whose, None].astype(np.uint64) << np.uint64(32))))
        # Both sets have their common keys in this order, so the one that leaves out more decides.
        rank = np.minimum(count, 255).astype(np.uint64) << np.uint64(56) | key >> np.uint64(8)
        lowest = rank.min(axis=1, initial=np.iinfo(np.uint64).max)
        lowest = lowest[np.lexsort((lowest, whose))]
        kept = rank >= lowest[base[whose] + spare[whose]][:, None]
        keys.append(key[kept])
        sets.append(np.broadcast_to(whose[:, None], kept.shape)[kept])
    return np.concatenate(keys), np.concatenate(sets)


#: What tasks pass on: the keys of a batch that fall in a bucket, in order, as 40 bits and the
#: place of their class in the batch; or the batch's classes and a number for each.
_PACKED = "bucket int, batch long, keys binary, places binary, a array<long>, b array<long>"
_PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), ("keys", pa.binary()), ("places", pa.binary()),
                           ("a", pa.list_(pa.int64())), ("b", pa.list_(pa.int64()))])


def _batches(batches: Iterator[pa.RecordBatch], n: int, keys_of: Callable[[np.ndarray, np.ndarray], tuple]
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some documents at a time, keys in order with the places of their classes; then the classes and their sizes."""
    for batch in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
        keys, places, done, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(0, np.int64), []
        for block in blocks(batch.column(0), lower=True):
            codes, bounds = gram_sets(block, n)
            own = _class_of(codes, bounds)
            key, whose = keys_of(codes, bounds)
            first = np.zeros(len(own), bool)
            first[np.unique(own, return_index=True)[1]] = True
            first &= ~np.isin(own, done)
            place = len(done) + np.cumsum(first) - 1
            done = np.append(done, own[first])
            sizes.append(np.diff(bounds)[first])
            use = first[whose]
            keys.append(key[use])
            places.append(place[whose[use]])
        key = np.concatenate(keys)
        order = np.argsort(key, kind="stable")
        if len(done):
            yield key[order], np.concatenate(places)[order], done, np.concatenate(sizes)


def _packed(key: np.ndarray, place: np.ndarray, batch: int, bits: int) -> list[dict]:
    """One row for each bucket; seven bytes a key."""
    edges = np.searchsorted(key >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    rest, place = key << np.uint64(bits), place.astype(np.uint16)
    high, low = (rest >> np.uint64(32)).astype(np.uint32), (rest >> np.uint64(24)).astype(np.uint8)
    return [{"bucket": b, "batch": batch, "keys": high[i:j].tobytes() + low[i:j].tobytes(), "places": place[i:j].tobytes()}
            for b, i, j in zip(range(1 << bits), edges.tolist(), edges[1:].tolist()) if i < j]


def _unpacked(parts: list[tuple[int, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, batches and places of a bucket."""
    sizes = [len(p[2]) // 2 for p in parts]
    key = np.concatenate([np.frombuffer(k, np.uint32, n).astype(np.uint64) << np.uint64(8)
                          | np.frombuffer(k, np.uint8, n, 4 * n) for (_, k, _), n in zip(parts, sizes)])
    return (key, np.repeat(np.array([p[0] for p in parts]), sizes),
            np.concatenate([np.frombuffer(p[2], np.uint16) for p in parts]).astype(np.int64))


def _number(classes: np.ndarray) -> int:
    """A number for a batch that a repeated task gives again."""
    return int(mix(mix(classes.view(np.uint64)) + np.arange(len(classes), dtype=np.uint64)).sum(dtype=np.uint64).astype(np.int64))


def _grouped(rows: Iterator[pa.RecordBatch], by: str, *columns: str) -> Iterator[list[list]]:
    """``columns`` of the rows of one group after the other; rows come in the order of their groups."""
    now, parts = None, []
    for batch in rows:
        for group, *part in zip(*(batch.column(c).to_pylist() for c in (by, *columns))):
            if group != now and parts:
                yield parts
                parts = []
            now = group
            parts.append(part)
    if parts:
        yield parts


def _together(packed: DataFrame, by: str) -> DataFrame:
    return packed.repartition(by).sortWithinPartitions(by)


def _some_grams(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half of all n-grams, the same in every text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    used = codes < np.uint64(1 << 63)
    return codes[used] << np.uint64(1), text[used]


#: The place of an n-gram that only tells other batches that it exists.
_NONE = 0xFFFF


def _possible(docs: DataFrame, n: int, percent: int, grams: int) -> DataFrame:
    """The classes that may have a partner.

    A set shares ``percent`` of its n-grams or more with any partner, so it has no partner
    if more than the rest are found in no other set.  Looking at half of them is enough to
    see this of most texts, and never drops one wrongly."""
    bits = max(1, (grams // 2 // BUCKET).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, place, classes, sizes in _batches(batches, n, _some_grams):
            _, start, count = np.unique(key, return_index=True, return_counts=True)
            alone = np.repeat(count == 1, count)
            # N-grams that no text of this batch shares may still be shared with another batch.
            spare = np.bincount(place[alone], minlength=len(classes)) - (100 - percent) * sizes // 100
            number = _number(classes)
            sent = np.where(count == 1, place[start], _NONE)
            rows = _packed(key[start], sent, number, bits)
            rows.append({"bucket": number % (1 << bits), "batch": number, "a": classes, "b": spare})
            yield pa.RecordBatch.from_pylist(rows, _PACKED_ARROW)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row tells a batch how many shared n-grams each of its classes has in a bucket.
        for parts in _grouped(rows, "bucket", "batch", "keys", "places"):
            key, batch, place = _unpacked(parts)
            _, which, count = np.unique(key, return_inverse=True, return_counts=True)
            shared = (count[which] > 1) & (place != _NONE)
            found, n_shared = np.unique(np.stack([batch[shared], place[shared]]), axis=1, return_counts=True)
            batches, first = np.unique(found[0], return_index=True)
            edges = [*first.tolist(), len(n_shared)]
            places, n_shared = found[1].astype(np.uint16), n_shared.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(batches, pa.int64()), pa.array([places[i:j].tobytes() for i, j in pairwise(edges)], pa.binary()),
                 pa.array([n_shared[i:j].tobytes() for i, j in pairwise(edges)], pa.binary())], ["batch", "places", "n"])

    def enough(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _grouped(rows, "batch", "places", "n", "a", "b"):
            classes, spare = next((np.array(a, np.int64), np.array(b, np.int64)) for _, _, a, b in parts if a is not None)
            shared = np.zeros(len(classes), np.int64)
            for places, n_shared, a, _ in parts:
                if a is None:
                    shared[np.frombuffer(places, np.uint16)] += np.frombuffer(n_shared, np.uint32)
            yield pa.RecordBatch.from_arrays([pa.array(classes[spare <= shared])], ["class"])

    packed = stored(docs.select("text").mapInArrow(send, _PACKED), "ngram-grams")
    shared = _together(packed.where("keys IS NOT NULL"), "bucket").mapInArrow(count, "batch long, places binary, n binary")
    batches = packed.where("a IS NOT NULL").select("batch", "a", "b")
    return _together(shared.unionByName(batches, allowMissingColumns=True), "batch").mapInArrow(enough, "class long").distinct()


def _packed_keys(batches: Iterator[pa.RecordBatch], n: int, percent: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The part keys of all classes."""
    for key, place, classes, _ in _batches(batches, n, lambda codes, bounds: part_keys(codes, bounds, percent)):
        if not len(key):
            continue
        number = _number(classes)
        rows = _packed(key, place, number, bits)
        rows.append({"bucket": number % (1 << bits), "batch": number, "a": classes})
        yield pa.RecordBatch.from_pylist(rows, _PACKED_ARROW)


def _lowest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` members, the lowest that links ``a``, ``b`` connect it with."""
    label = np.arange(n)
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (label[label] != label).any():
            label = label[label]


def _sharing(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between classes whose keys meet in a bucket: one for each class but the first of those connected."""
    for parts in _grouped(rows, "bucket", "batch", "keys", "places"):
        key, batch, place = _unpacked(parts)
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        batches, at = np.unique(batch, return_inverse=True)
        # In the order of batch and place, which is the same in all buckets.
        members, member = np.unique(at << 16 | place, return_inverse=True)
        low = _lowest_linked(member[order[:-1][same]], member[order[1:][same]], len(members))
        linked = low != np.arange(len(members))
        a, b = members[low[linked]], members[linked]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (batches[a >> 16], a & 0xFFFF, batches[b >> 16], b & 0xFFFF)],
                                         ["batch", "place", "other", "spot"])


def _candidates(docs: DataFrame, n: int, percent: int, grams: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all classes with a key in common; ``grams`` is the number of n-grams in all sets."""
    bits = max(LEAST_BITS, (grams // BUCKET).bit_length())
    packed = stored(docs.select("text").mapInArrow(lambda rows: _packed_keys(rows, n, percent, bits), _PACKED), "ngram-keys")
    found = (_together(packed.where("keys IS NOT NULL"), "bucket")
             .mapInArrow(_sharing, "batch long, place long, other long, spot long").distinct())
    classes = packed.where("a IS NOT NULL").dropDuplicates(["batch"]) \
        .select("batch", F.posexplode("a").alias("place", "class"))
    return (found.join(classes.withColumnRenamed("class", "a"), ["batch", "place"])
            .join(classes.select(F.col("batch").alias("other"), F.col("place").alias("spot"), F.col("class").alias("b")),
                  ["other", "spot"]).select("a", "b").where("a != b"))


def _products(rows: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links found by the matrix product of each block, as few as keep it connected."""
    def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        ids, sizes = np.array(ids), np.array([len(s) for s in sets])
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.cumsum(count > 1) - 1
        row = np.repeat(np.arange(len(ids)), sizes)
        used = count[column] > 1
        row, column = row[used], place[column[used]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(ids), len(ids)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
            a, b = np.searchsorted(column, (low, low + _COLUMNS))
            part = np.zeros((len(ids), min(_COLUMNS, int(column[-1]) + 1 - low)), np.float32)
            part[row[a:b], column[a:b] - low] = 1
            shared += part @ part.T
        alike = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        label = np.arange(len(ids))
        while True:
            lower = np.where(alike, label[None, :], len(ids)).min(axis=1)
            lower = np.minimum(lower, label)[np.minimum(lower, label)]
            if (lower == label).all():
                break
            label = lower
        found = label != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[label[found]])], ["a", "b"])

    now, ids, sets = None, [], []
    for batch in rows:
        grams = batch.column("grams")
        edges, values = grams.offsets.to_numpy(), grams.values.to_numpy(zero_copy_only=False)
        for i, (block, own) in enumerate(zip(batch.column("block").to_pylist(), batch.column("class").to_pylist())):
            if block != now:
                if len(ids) > 1:
                    yield links(ids, sets)
                now, ids, sets = block, [], []
            ids.append(own)
            sets.append(values[edges[i]:edges[i + 1]].copy())
    if len(ids) > 1:
        yield links(ids, sets)


def join_ngrams(docs: DataFrame, n: int = 4, percent: int = 85, key: str = "doc_id",
                text: str = "text", keep: list[str] | None = None,
                group: str | None = None) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id``, the lowest key that links reach.

    Two documents link if their sets share ``percent`` of their union or more.  Words
    are in lower case (A-Z).  Documents without words have no n-grams and link with
    nothing, so they are components of their own.  Repeated keys and rows all return.
    ``group`` names a further column that tells components apart where keys repeat.
    """
    texts = docs.select(F.col(text).alias("text"))
    keep = keep or []

    def sizes(block: Block) -> dict[str, np.ndarray]:
        codes, bounds = gram_sets(block, n)
        return {"class": _class_of(codes, bounds), "n_shingles": np.diff(bounds)}

    measured = text_measures(sizes, "class long, n_shingles long", lower=True)
    of_docs = stored(docs.select(key, *keep, F.xxhash64(text).alias("_hash"), measured(F.col(text)).alias("_m"))
                     .select(key, *keep, "_hash", "_m.*"), "ngram-classes")
    grams = of_docs.agg(F.sum("n_shingles")).first()[0] or 0
    # One text of each class that may have a partner is enough.
    # It is known by its key and hash, as keys may be null or repeat.
    possible = stored(_possible(texts, n, percent, grams), "ngram-possible")
    chosen = of_docs.where("n_shingles > 0").groupBy("class").agg(F.min(F.struct(F.col(key).alias("key"), "_hash", "n_shingles")).alias("_of"))
    chosen = stored(chosen.join(possible, "class").select("_of.*").distinct(), "ngram-chosen")
    count, grams = chosen.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    chosen = chosen.drop("n_shingles")
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"), F.xxhash64(text).alias("_own"))
    left = rows.join(F.broadcast(chosen) if count <= MOST_SENT else chosen,
                     (F.col("_own") == F.col("_hash")) & F.col("_key").eqNullSafe(F.col("key"))).select("text")
    groups = stored(connected_components(_candidates(left, n, percent, grams)), "ngram-groups")
    members = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    groups = groups.join(members, "component").select(F.col("node").alias("class"), "component", "members")

    def sets(column: pa.Array) -> pa.Array:
        ids, grams = [], []
        for block in blocks(column, lower=True):
            codes, bounds = gram_sets(block, n)
            ids.append(_class_of(codes, bounds))
            grams += [codes[a:b].view(np.int64) for a, b in zip(bounds, bounds[1:])]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(ids)) if ids else pa.array([], pa.int64()),
             pa.array(grams, pa.list_(pa.int64()))], ["class", "grams"])

    shape = F.arrow_udf(sets, "struct<class:long,grams:array<long>>").asNondeterministic()
    found = left.select(shape("text").alias("s")).select("s.*")
    found = found.join(F.broadcast(groups) if count <= MOST_SENT else groups, "class").dropDuplicates(["class"])
    # Large groups: every pair of blocks meets once.
    own = F.pmod(F.xxhash64("class"), F.col("_blocks")).cast("int")
    found = (found.withColumn("_blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
             .withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select(F.xxhash64("component", F.least("_own", "_other"), F.greatest("_own", "_other"))
                     .alias("block"), "class", "grams"))
    links = (found.repartition("block").sortWithinPartitions("block")
             .mapInArrow(lambda rows: _products(rows, percent), "a long, b long"))
    linked = stored(connected_components(links), "ngram-links")
    whole = of_docs.join(linked, F.col("class") == F.col("node"), "left") \
        .withColumn("_group", F.coalesce("component", "class")).drop("node", "component")
    lowest = whole.where("n_shingles > 0").groupBy(F.col("_group").alias("_g")).agg(F.min(key).alias("_low"))
    return (whole.join(lowest, (F.col("_group") == F.col("_g")) & (F.col("n_shingles") > 0), "left")
            .select(key, "n_shingles", F.coalesce("_low", key).alias("component_id"), *keep,
                    *([F.col("_group").alias(group)] if group else [])))
