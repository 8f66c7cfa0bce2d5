"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, scaled by its quality weight; a source's
documents in the order of their keys are a weighted random order
(Efraimidis-Spirakis).  A source that has to give more words than it holds gives
whole epochs first, then the documents at the front of that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD, stored, unit_draw

#: Characters that clean prose rarely holds; their share lowers a document's weight.
NOISE = "#*$%&|<>!"


def prose_weight(text: Column) -> Column:
    """A quality weight from 0.5 to 1: lower the more of a text is markup or noise."""
    clean = F.length(F.translate(text, NOISE, "")) / F.greatest(F.length(text), F.lit(1))
    return F.lit(0.5) + F.coalesce(clean, F.lit(1.0)) / 2


def source_targets(sources: DataFrame, weights: list[float], share: float,
                   most_epochs: float) -> DataFrame:
    """Add ``target`` to a table with one row for each source.

    Sources in code point order, null last, take ``weights`` in turn.  Together
    they get ``share`` times all words.  A source's target stops at
    ``most_epochs`` times its words; what it can't take goes to the others by
    weight.  Ordered by words for each unit of weight, the sources that stop come
    first, so the common level of the rest follows from running sums.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn(
        "_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                           (turn % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(most_epochs))
    ranked = ranked.withColumn("_cap", cap).withColumn("_ratio", F.col("_cap") / F.col("_w"))
    earlier = every.orderBy("_ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) * F.lit(float(share))
              - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
             / (F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(earlier), F.lit(0.0))))
    ranked = ranked.withColumn("_level", level)
    common = F.min_by(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level")),
                      F.when(F.col("_level") <= F.col("_ratio"), F.col("_ratio"))).over(whole)
    target = F.least(F.coalesce(common * F.col("_w"), F.col("_cap")), F.col("_cap"))
    return ranked.withColumn("target", target).drop("_w", "_cap", "_ratio", "_level")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0,
                most_epochs: float = 2.0, quality: Column | None = None, seed: int = 11,
                keep: list[str] | None = None) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` counts words (null text: 0), ``taken`` the words that the mix takes of
    a document, repeats counted.  Documents are taken whole; the one at the border
    is taken if at least half of it lies within the target, so a source misses its
    target by half a document at most.  Repeated rows are drawn one by one.
    ``keep`` names further columns to carry along.

    A source's documents are numbered over about sqrt(its rows) ranges of the key,
    whose sums are added up first, so that no task orders a whole source.
    """
    text, keep = F.col("text"), keep or []
    quality = prose_weight(text) if quality is None else quality
    key = -F.log(unit_draw(F.col("doc_id"), text, F.lit(seed))) / quality
    # Sizes and keys are stored, so that the texts are read once.
    sized = stored(docs.select(
        "doc_id", F.col("source").alias("_source"), *keep,
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        key.alias("_key")), "mix-sizes")
    sources = sized.groupBy(F.col("_source").alias("source")).agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(sources, weights, share, most_epochs)
    placed = (sized.join(targets, F.col("_source").eqNullSafe(F.col("source")))
              .withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * F.ceil(F.sqrt("_rows")))))
    # Ranges grow with the key, so the words before a document are those of the
    # ranges before its own and of the smaller keys within it.
    sums = placed.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    before = sums.select(
        F.col("source").alias("_s"), F.col("_range").alias("_r"),
        (F.sum("_words").over(Window.partitionBy("source").orderBy("_range"))
         - F.col("_words")).alias("_before"))
    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size", *keep) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("_before") + F.col("_to") - F.col("size") / 2
    return (placed.withColumn("_to", F.sum("size").over(within))
            .join(before, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (epochs + (middle < rest).cast("int"))).cast("long")
                    .alias("taken"), *keep))
