"""Deal rows to shards by weighted hash draws down a tree of regions and racks.

A row descends the tree: it draws a region, then a rack of that region, then a shard of
that rack.  At each step every choice gets an exponential number, from a hash of the
row's key and the choice's place, divided by the weight of all shards below it; the
smallest number wins.  So a row only draws for the choices on its way, not for all shards.

When a shard's weight changes, only the numbers of its region, its rack and itself do.
Rows move into or out of these three and nowhere else: those of other regions stay, or
come to this region whole.  A shard that opens a region of its own only takes rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored, unit_draw, unused_names, with_positions


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. ``weight`` is its share of the rows, relative to the others."""
    number: int
    region: int
    rack: int
    weight: float = 1.0


def regular_tree(shards: int, per_rack: int = 4, racks: int = 3) -> list[Shard]:
    """Equal shards, ``per_rack`` in a rack and ``racks`` racks in a region."""
    return [Shard(s, s // (per_rack * racks), s // per_rack % racks) for s in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own, so that it only takes rows."""
    return [*tree, Shard(max(s.number for s in tree) + 1, max(s.region for s in tree) + 1, 0, weight)]


def _drawn(key: Column, place: str, weights: dict[int, float], seed: int) -> Column:
    """The choice below ``place`` whose draw for ``key`` is smallest."""
    draws = [F.struct((-F.log(unit_draw(key, F.lit(f"{place}/{c}"), F.lit(seed))) / F.lit(w)).alias("draw"),
                      F.lit(c).alias("choice")) for c, w in weights.items()]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["choice"]


def _by_case(cases: list[tuple[Column, Column]]) -> Column:
    return F.coalesce(*[F.when(condition, value) for condition, value in cases])


def with_shard(rows: DataFrame, key: str, tree: list[Shard], into: str = "shard", seed: int = 7) -> DataFrame:
    """Add the shard number that each row's key draws; null keys draw like any other value."""
    regions: dict[int, dict[int, dict[int, float]]] = {}
    for s in tree:
        if s.weight > 0:
            regions.setdefault(s.region, {}).setdefault(s.rack, {})[s.number] = float(s.weight)
    if not regions:
        raise ValueError("a shard with a weight above 0 is needed")
    racks = {r: {k: sum(shards.values()) for k, shards in inner.items()} for r, inner in regions.items()}
    region, rack = unused_names(rows, "region", "rack")
    in_region, in_rack, of = F.col(region), F.col(rack), F.col(key)
    # Each step is a column, so that its draws are made once and the next step reads the winner.
    return (rows.withColumn(region, _drawn(of, "", {r: sum(w.values()) for r, w in racks.items()}, seed))
            .withColumn(rack, _by_case([(in_region == r, _drawn(of, f"{r}", w, seed)) for r, w in racks.items()]))
            .withColumn(into, _by_case([((in_region == r) & (in_rack == k), _drawn(of, f"{r}/{k}", shards, seed))
                                        for r, inner in regions.items() for k, shards in inner.items()]))
            .drop(region, rack))


def assign_shards(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 length plus 8; a null text counts as empty, with
    checksum 0.  ``slot`` numbers a shard's rows without gaps from 0.
    ``grown_shard`` is the shard under the tree ``grown``, null without one.
    Repeated rows get slots of their own; rows with a null key share a shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    dealt = docs.select(F.col(key), (F.octet_length(body) + 8).cast("long").alias("size"),
                        F.crc32(body).alias("text_crc32"))
    dealt = with_shard(dealt, key, tree)
    dealt = (with_shard(dealt, key, grown, "grown_shard") if grown
             else dealt.withColumn("grown_shard", F.lit(None).cast("int")))
    dealt = stored(dealt, "shard-draws")  # so that the texts are read once
    return with_positions(dealt, ["shard"], [key, "size", "text_crc32"], "slot", dealt.count())


def write_shards(docs: DataFrame, tree: list[Shard], path: str, key: str = "doc_id") -> None:
    """Write whole rows as Parquet under ``path``, one ``shard=N`` folder for each shard."""
    with_shard(docs, key, tree).write.partitionBy("shard").parquet(path)
