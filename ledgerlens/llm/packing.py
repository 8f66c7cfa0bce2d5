"""Pack documents into as few token sequences as possible by linear grouping.

Only the number of pieces of each length matters for the plan, at most ``capacity``
numbers whatever the corpus.  Long pieces are put into groups of equal size, longest
first, and count as long as the longest of their group.  Configurations of these few
lengths are chosen one by one: the longest left, and what fills the rest best.  Then
the actual lengths take their places, and short pieces go where they fit best.
"""

from __future__ import annotations

import bisect
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored, with_positions
from ledgerlens.llm.tokens import encoder, tokenizer_folder

END_OF_TEXT = 2
GROUPS = 256
PLAN = "length long, first long, n long, each long, sequence long, at long"


class _Run:
    """``n`` sequences with the same lengths inside and ``room`` left in each."""

    def __init__(self, sequence: int, n: int, room: int, parts: list[tuple[int, int, int, int]]):
        self.sequence, self.n, self.room = sequence, n, room
        #: length, its first piece's number, pieces in each sequence, place in the sequence
        self.parts = parts

    def split(self, n: int) -> _Run:
        """Cut off all but the first ``n`` sequences."""
        rest = _Run(self.sequence + n, self.n - n, self.room,
                    [(length, first + n * each, each, at) for length, first, each, at in self.parts])
        self.n = n
        return rest

    def add(self, length: int, first: int, each: int, capacity: int) -> None:
        self.parts.append((length, first, each, capacity - self.room))
        self.room -= length * each


def _fill(room: int, sizes: list[int], left: list[int]) -> dict[int, int]:
    """How many of each group come closest to ``room`` without passing it."""
    reach, stages, full = 1, [], (1 << (room + 1)) - 1
    for size, n in zip(sizes, left):
        stages.append(reach)
        for _ in range(min(n, room // size)):
            more = (reach | reach << size) & full
            if more == reach:
                break
            reach = more
    at, used = reach.bit_length() - 1, {}
    for g in range(len(sizes) - 1, -1, -1):
        while not stages[g] >> at & 1:
            at -= sizes[g]
            used[g] = used.get(g, 0) + 1
    return used


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple]:
    """Where the pieces of each length go, as rows of ``PLAN``.

    A row places ``n`` pieces of one length, from number ``first`` on: ``each`` in a
    sequence, side by side from ``at`` on, in sequences from ``sequence`` on.
    """
    small = capacity // 16
    large = sorted((x for x in counts if x > small and counts[x]), reverse=True)
    total = sum(counts[x] for x in large)
    target = max(1, -(-total // groups))
    # Groups of equal size, longest first; a length may be split between two.
    members: list[list[list[int]]] = []  # of each group: length, first number, pieces left
    room = 0
    for length in large:
        first, left = 0, counts[length]
        while left:
            if not room:
                members.append([])
                room = target
            n = min(left, room)
            members[-1].append([length, first, n])
            first, left, room = first + n, left - n, room - n
    sizes = [m[0][0] for m in members]
    left = [sum(x[2] for x in m) for m in members]
    runs: list[_Run] = []
    sequence, longest = 0, 0
    while longest < len(sizes):
        if not left[longest]:
            longest += 1
            continue
        left[longest] -= 1
        used = _fill(capacity - sizes[longest], sizes, left)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        n = min(left[g] // k for g, k in used.items())
        run = [_Run(sequence, n, capacity, [])]
        sequence += n
        for g, k in used.items():
            left[g] -= n * k
            for _ in range(k):  # the group's next n pieces, one for each sequence
                done: list[_Run] = []
                for part in run:
                    while part.n:
                        length, first, have = members[g][0]
                        rest = part.split(min(part.n, have))
                        part.add(length, first, 1, capacity)
                        members[g][0] = [length, first + part.n, have - part.n]
                        if have == part.n:
                            members[g].pop(0)
                        done.append(part)
                        part = rest
                run = done
        runs += run
    # Best fit: the longest short piece goes where the least room is left over.
    by_room: dict[int, list[_Run]] = {}
    for r in runs:
        by_room.setdefault(r.room, []).append(r)
    rooms = sorted(by_room)
    placed = []

    def keep(r: _Run) -> None:
        if r.room not in by_room:
            by_room[r.room] = []
            bisect.insort(rooms, r.room)
        by_room[r.room].append(r)

    for length in sorted((x for x in counts if x <= small and counts[x]), reverse=True):
        first, n = 0, counts[length]
        while n:
            i = bisect.bisect_left(rooms, length)
            if i == len(rooms):
                each = min(n, capacity // length)
                r = _Run(sequence, n // each, capacity, [])
                sequence += r.n
            else:
                r = by_room[rooms[i]].pop()
                if not by_room[rooms[i]]:
                    del by_room[rooms.pop(i)]
                each = min(n, r.room // length)
                if r.n > n // each:
                    keep(r.split(n // each))
            r.add(length, first, each, capacity)
            first, n = first + r.n * each, n - r.n * each
            keep(r)
    placed = [r for rs in by_room.values() for r in rs]
    return [(length, first, r.n * each, each, r.sequence, at)
            for r in placed for length, first, each, at in r.parts]


def token_pieces(docs: DataFrame, capacity: int, folder: str | None = None, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Cut every text's ids, and the id that ends it, into pieces of up to ``capacity``.

    All pieces but the first are full.  A null text counts as empty and has one piece.
    Returns ``keep`` with ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    folder = folder or tokenizer_folder()

    def cut(texts: pa.Array) -> pa.Array:
        encode = encoder(folder).encode
        end = np.uint32(END_OF_TEXT).tobytes()
        out = []
        for t in texts:
            ids = encode(t.as_py() or "") + end
            n, step = len(ids), 4 * capacity
            edges = [0, *range(n - (n - 1) // step * step, n + 1, step)]
            out.append([{"start": a // 4, "length": (b - a) // 4, "ids_crc32": zlib.crc32(ids[a:b])}
                        for a, b in zip(edges, edges[1:])])
        return pa.array(out, pa.list_(pa.struct(
            [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    pieces = F.arrow_udf(cut, "array<struct<start:long,length:long,ids_crc32:long>>").asNondeterministic()
    return (docs.select(*(keep or ["doc_id"]), pieces(F.col(text)).alias("_pieces"))
            .select(*(keep or ["doc_id"]), F.posexplode("_pieces").alias("piece", "_p"))
            .select("*", "_p.*").drop("_p"))


def pack_documents(docs: DataFrame, capacity: int = 1024, folder: str | None = None,
                   text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece of ``token_pieces``.

    The pieces of a sequence follow each other without gaps from 0.  Repeated rows are
    packed one by one.
    """
    pieces = stored(token_pieces(docs, capacity, folder, text, keep), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(plan_sequences(counts, capacity), PLAN)
    ranked = with_positions(pieces, ["length"], pieces.columns, "_rank", sum(counts.values()))
    # The plan has a few thousand rows, however many documents there are.
    plan = F.broadcast(plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns]))
    after = F.col("_rank") - F.col("_first")
    return (ranked.join(plan, (F.col("length") == F.col("_length")) & (after >= 0) & (after < F.col("_n")))
            .select(*pieces.columns,
                    (F.col("_sequence") + F.floor(after / F.col("_each"))).cast("long").alias("sequence_id"),
                    (F.col("_at") + after % F.col("_each") * F.col("length")).cast("long").alias("offset")))
