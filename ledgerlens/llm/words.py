"""Words and fingerprints of many texts at once, over their UTF-8 bytes.

Texts arrive as Arrow columns, whose bytes lie one after the other.  They are
worked on in blocks of a few megabytes (a longer text is a block of its own), with
array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_M64 = (1 << 64) - 1

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Letters A-Z as a-z, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A random number for each byte value.
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the fingerprint's base, and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _M64, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Fingerprints:
    """Fingerprints of any stretches of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The fingerprint of the ``length`` bytes from each place where so many follow."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 \
            else np.zeros(0, np.uint64)


@dataclass
class Block:
    """Some texts: ``data`` has their bytes, text i at ``offsets[i]:offsets[i + 1]``.

    ``first`` is the place of the first text in its column."""
    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    @cached_property
    def prints(self) -> Fingerprints:
        return Fingerprints(self.data)

    def runs(self, inside: np.ndarray) -> Words:
        """The unbroken runs of flagged bytes, none across two texts."""
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets), self.prints)

    @cached_property
    def words(self) -> Words:
        """Runs without ASCII white space."""
        return self.runs(~IS_SPACE[self.data])


@dataclass
class Words:
    """Words by their bytes; text i has those at ``offsets[i]:offsets[i + 1]``."""
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    prints: Fingerprints

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def codes(self) -> np.ndarray:
        return self.prints.of(self.starts, self.ends)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the fingerprint of each run of ``n`` words in a text."""
        count = len(self.codes) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        code = self.codes[:count]
        for i in range(1, n):
            code = mix(code * np.uint64(3) + self.codes[i:count + i])
        at = np.flatnonzero(self.text[:count] == self.text[n - 1:])
        return at, code[at]


def blocks(column: pa.Array, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of ``column`` block by block; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        part = data[offsets[at]:offsets[to]]
        yield Block(at, LOWER[part] if lower else part, offsets[at:to + 1] - offsets[at])
        at = to


def text_measures(measure: Callable[[Block], dict[str, np.ndarray]], fields: str,
                  lower: bool = False) -> Callable:
    """A column function that gives a text a struct of ``fields``, in the order of
    the values that ``measure`` returns for the texts of a block.

    Only the text goes to Python; all other columns stay where they are.
    """
    names = [f.split()[0] for f in fields.split(",")]

    def run(column: pa.Array) -> pa.Array:
        parts = [measure(b) for b in blocks(column, lower)]
        arrays = [pa.array(np.concatenate([p[n] for p in parts])) if parts else pa.array([], types[n])
                  for n in names]
        return pa.StructArray.from_arrays(arrays, names=names)

    schema = StructType.fromDDL(fields)
    types = {f.name: to_arrow_type(f.dataType) for f in schema}
    # Marked so that Spark never works the texts through twice.
    return F.arrow_udf(run, schema).asNondeterministic()
