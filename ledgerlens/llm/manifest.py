"""A Merkle tree over a table, and proofs that climb it.

Every row is a leaf, the SHA-256 of its fields.  The leaves of a group stand in order; up
to ``FANOUT`` that follow each other are hashed into their parent, level by level, until
one node is left.  These group roots, in the order of their groups, are the leaves of a
further tree, whose root stands for the whole table.

Built levels are stored as nodes that know their parent.  A recursive query climbs from
the leaves to the root: it appends the siblings met on the way, which prove a row, and
folds the hash that a row has now with them.  Rows of one run share all siblings above
it, so a run climbs once, with the folded hashes of its rows side by side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import sent_if_small, stored
from ledgerlens.session import run_folder

FANOUT = 8
#: The number of the tree over the group roots.
TOP = -1

# ``node`` is the next one to reach and ``slot`` the place among its children.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT tree, run, folded, X'' AS above, parent AS node, slot FROM {runs}
  UNION ALL
  SELECT c.tree, c.run,
         transform(c.folded, f -> unhex(sha2(array_join(
             transform(n.children, (h, i) -> lower(hex(if(i = c.slot, f, h)))), ''), 256))),
         aggregate(filter(n.children, (h, i) -> i != c.slot), c.above, (a, h) -> a || h),
         n.parent, n.slot
  FROM climb c JOIN {nodes} n ON c.node = n.node)
SELECT tree, run, folded, above FROM climb WHERE node IS NULL LIMIT ALL
"""


def row_digest(fields: list[Column]) -> Column:
    """The hash of a row's fields.  Every value follows its length, so no two rows read the same."""
    text = [c.cast("string") for c in fields]
    return F.unhex(F.sha2(F.concat(*[F.when(c.isNull(), "-").otherwise(
        F.concat(F.octet_length(c).cast("string"), F.lit(":"), c)) for c in text]), 256))


def _hashed(digests: Column) -> Column:
    """The hash over several digests; they are kept as bytes and hashed as text."""
    return F.unhex(F.sha2(F.array_join(F.transform(digests, lambda h: F.lower(F.hex(h))), ""), 256))


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``number``, their place in the whole order, from 0, nulls first.

    They are dealt over ranges, numbered within each and shifted by the ranges before.
    ``order`` should name all columns that tell rows apart."""
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = stored(rows.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), name)
    own = F.row_number().over(Window.partitionBy("_part").orderBy(*keys)) - 1
    # One row for each partition.
    before = ranged.groupBy(F.col("_part").alias("_of")).count().select("_of", (
        F.sum("count").over(Window.orderBy("_of")) - F.col("count")).alias("_before"))
    return (ranged.withColumn("_own", own).join(F.broadcast(before), F.col("_part") == F.col("_of"))
            .select(*rows.columns, (F.col("_own") + F.col("_before")).cast("long").alias("number")))


def _node(tree: Column, level: int, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), place.cast("long").alias("place"))


def _build(leaves: DataFrame, most: int, above: Callable[[Column], Column], path: str) -> DataFrame:
    """Store the levels over ``leaves`` at ``path`` and return each tree's root.

    ``leaves`` has ``tree``, ``place``, ``hash`` and ``n``, the leaves of the tree, up to
    ``most``.  ``above`` gives the node that a root of a tree belongs to."""
    spark, level, roots = leaves.sparkSession, 0, leaves.where("n = 1").select("tree", "hash")
    while level == 0 or most > 1:
        level, most = level + 1, -(-most // FANOUT)
        up, place = F.ceil(F.col("n") / FANOUT), F.floor(F.col("place") / FANOUT)
        built = (leaves.where("n > 1").groupBy("tree", up.alias("n"), place.alias("place"))
                 .agg(F.array_sort(F.collect_list(F.struct("place", "hash"))).alias("own"))
                 .withColumn("children", F.transform("own", lambda c: c["hash"]))
                 .select("tree", "n", "place", "children", _hashed(F.col("children")).alias("hash")))
        root = F.col("n") == 1
        of, slot = F.floor(F.col("place") / FANOUT), F.col("place") % FANOUT
        (built.withColumn("node", _node(F.col("tree"), level, F.col("place")))
         .withColumn("parent", F.when(root, above(F.col("tree"))).otherwise(_node(F.col("tree"), level + 1, of)))
         .withColumn("slot", F.when(root, F.col("tree") % FANOUT).otherwise(slot).cast("int"))
         .write.parquet(f"{path}/{level}"))
        leaves = spark.read.parquet(f"{path}/{level}").select("tree", "place", "hash", "n")
        roots = roots.union(leaves.where("n = 1").select("tree", "hash"))
    return roots


def prove_rows(rows: DataFrame, fields: list[str], group: str, order: str,
               changed: dict[str, Column] | None = None) -> DataFrame:
    """Return ``group``, ``order``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded`` and
    ``verified`` for each row.

    ``changed`` gives fields as they are now, where they may have changed since the tree
    was built.  ``proof`` are the siblings from leaf to root; ``folded`` is the root that
    they give with the row as it is now, and ``verified`` tells whether it is the true one.
    Null groups and order values come first, and rows equal in both are ordered by their
    hash.  An empty table gives no rows.  Digests are binary.
    """
    changed = changed or {}
    now = row_digest([changed.get(f, F.col(f)) for f in fields])
    leaves = _numbered(rows.select(F.col(group).alias("group"), F.col(order).alias("order"),
                                   row_digest([F.col(f) for f in fields]).alias("leaf"), now.alias("now")),
                       ["group", "order", "leaf", "now"], "manifest-leaves")
    groups = leaves.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = stored(_numbered(groups, ["group"], "manifest-groups").select(
        F.col("group").alias("_group"), "first", "n", F.col("number").alias("tree")), "manifest-trees")
    trees, most = groups.agg(F.count(F.lit(1)), F.max("n")).first()
    placed = leaves.join(sent_if_small(groups), F.col("group").eqNullSafe(F.col("_group"))) \
        .withColumn("place", F.col("number") - F.col("first"))
    # The leaves of each run, with what is needed to fold them.
    runs = stored(placed.groupBy("tree", "n", F.floor(F.col("place") / FANOUT).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("place", "group", "order", "leaf", "now"))).alias("members")), "manifest-runs")
    spark, path = rows.sparkSession, run_folder(rows.sparkSession, "manifest-nodes")

    def top(tree: Column) -> Column:
        return F.when(F.lit(trees > 1), _node(F.lit(TOP), 1, F.floor(tree / FANOUT)))

    built = _build(runs.select("tree", "n", F.explode("members").alias("m"))
                   .select("tree", "m.place", F.col("m.leaf").alias("hash"), "n"), most or 0, top, f"{path}/groups")
    subroots = stored(built.select("tree", F.col("hash").alias("subroot")), "manifest-subroots")
    over = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                           F.col("subroot").alias("hash"), F.lit(trees).cast("long").alias("n"))
    root = _build(over, trees, lambda tree: F.lit(None).cast("struct<tree:long,level:int,place:long>"),
                  f"{path}/top").first()

    digests = F.transform("members", lambda m: m["leaf"])
    folded = F.transform("members", lambda m, i: _hashed(F.transform(
        digests, lambda leaf, k: F.when(k == i, m["now"]).otherwise(leaf))))
    lone, last = F.col("n") == 1, F.col("n") <= FANOUT
    start = runs.select(
        "tree", "run", F.when(lone, F.transform("members", lambda m: m["now"])).otherwise(folded).alias("folded"),
        F.when(last, top(F.col("tree"))).otherwise(_node(F.col("tree"), 2, F.floor(F.col("run") / FANOUT))).alias("parent"),
        F.when(last, F.col("tree") % FANOUT).otherwise(F.col("run") % FANOUT).cast("int").alias("slot"))
    nodes = spark.read.parquet(f"{path}/groups/*", f"{path}/top/*").select("node", "children", "parent", "slot")
    climbed = stored(spark.sql(CLIMB_SQL, runs=start, nodes=nodes), "manifest-climb")

    own = F.filter(digests, lambda leaf, k: k != F.col("at"))
    return (climbed.join(runs, ["tree", "run"]).join(sent_if_small(subroots), "tree")
            .select("*", F.posexplode("members").alias("at", "m"))
            .select("m.group", "m.order", "m.leaf", "subroot", F.lit(root and root["hash"]).cast("binary").alias("root"),
                    F.concat(F.aggregate(own, F.lit(b""), lambda a, h: F.concat(a, h)), "above").alias("proof"),
                    F.get("folded", F.col("at")).alias("folded"))
            .withColumn("verified", F.col("folded") == F.col("root")))
