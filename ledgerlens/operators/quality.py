"""Quality dimensions and scorecards.

A table is scored in one pass: row-level issue flags are added as boolean
columns (``flag_duplicates`` and the rule builders in ``rules``), then
``dimension_counts`` computes every count in a single fused aggregate, and
``scorecard`` turns that one-row summary into a long scorecard.

Scores: completeness = 1 - null cells / (rows x columns); every other
dimension = 1 - flagged rows / rows; rounded to 6 places and null for an empty
table.  Status is green at >= 0.95, yellow at >= 0.80, else red.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPLETENESS = "Completeness"
UNIQUENESS = "Uniqueness"
VALIDITY = "Validity"
CONSISTENCY = "Consistency"
TIMELINESS = "Timeliness"
DIMENSIONS = (COMPLETENESS, UNIQUENESS, VALIDITY, CONSISTENCY, TIMELINESS)

GREEN_AT = 0.95
YELLOW_AT = 0.80
SCORE_DIGITS = 6

SCORECARD_SCHEMA = "table_name string, dimension string, score double, issues long, status string, details string"


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def is_missing(df: DataFrame, name: str) -> Column:
    """Null test for a column; floating NaN counts as missing too."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def status_of(score: Column) -> Column:
    return (F.when(score >= GREEN_AT, "green").when(score >= YELLOW_AT, "yellow")
            .when(score.isNotNull(), "red"))


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag: str = "duplicate") -> DataFrame:
    """Add ``flag``: the row's key (null-safe) occurs in more than one row.

    The repeated keys are found by a map-side combined ``groupBy().count()``
    and joined back, so a hot key is counted without gathering its rows in one
    task; only keys that repeat travel to the join.
    """
    keys = list(keys)
    alias = {k: f"__dupkey_{i}" for i, k in enumerate(keys)}
    repeated = (df.groupBy(*keys).count().filter(F.col("count") > 1)
                .select(*[F.col(k).alias(alias[k]) for k in keys], F.lit(True).alias("__dup")))
    cond = [F.col(k).eqNullSafe(F.col(alias[k])) for k in keys]
    joined = df.join(repeated, cond, "left")
    return joined.withColumn(flag, F.coalesce(F.col("__dup"), F.lit(False))).drop(
        "__dup", *alias.values())


def dimension_counts(df: DataFrame, completeness_cols: Sequence[str] = (),
                     flags: Mapping[str, Column] | None = None,
                     key: Sequence[str] | None = None,
                     key_or: Sequence[str] = ()) -> DataFrame:
    """One-row summary: ``rows``, ``nulls`` (array of (column, n) in column
    order) and ``flag_<dimension>`` counts.

    Without ``key`` this is a single aggregate.  With ``key`` the rows are
    first aggregated per key (map-side combined, so a hot key never gathers
    its rows in one task), and a row counts for Uniqueness when its key occurs
    more than once, counting every member; dimensions named in ``key_or``
    count a row when its key repeats *or* its own flag is set.
    """
    flags = dict(flags or {})
    if key is None:
        aggs = [F.count(F.lit(1)).alias("rows")]
        aggs += [F.count_if(is_missing(df, c)).alias(f"null_{i}") for i, c in enumerate(completeness_cols)]
        aggs += [F.count_if(flag).alias(f"flag_{dim}") for dim, flag in flags.items()]
        summary = df.agg(*aggs)
    else:
        per_key = df.groupBy(*key).agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(is_missing(df, c)).alias(f"null_{i}") for i, c in enumerate(completeness_cols)],
            *[F.count_if(flag).alias(f"flag_{dim}") for dim, flag in flags.items()])
        repeated = F.col("n") > 1
        aggs = [F.sum("n").alias("rows")]
        aggs += [F.sum(f"null_{i}").alias(f"null_{i}") for i in range(len(completeness_cols))]
        for dim in flags:
            own = F.col(f"flag_{dim}")
            aggs.append(F.sum(F.when(repeated, F.col("n")).otherwise(own) if dim in key_or else own)
                        .alias(f"flag_{dim}"))
        aggs.append(F.sum(F.when(repeated, F.col("n")).otherwise(0)).alias(f"flag_{UNIQUENESS}"))
        summary = per_key.agg(*aggs)
    nulls = F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(f"null_{i}"), F.lit(0)).cast("long").alias("n"))
                      for i, c in enumerate(completeness_cols)]) if completeness_cols else \
        F.array().cast("array<struct<column:string,n:bigint>>")
    dims = list(flags) + ([UNIQUENESS] if key is not None and UNIQUENESS not in flags else [])
    return summary.select(F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                          nulls.alias("nulls"),
                          *[F.coalesce(F.col(f"flag_{d}"), F.lit(0)).cast("long").alias(f"flag_{d}") for d in dims],
                          F.lit(len(completeness_cols)).alias("ncols"))


def ratio_score(issues: Column, denominator: Column) -> Column:
    return F.round(F.lit(1.0) - F.try_divide(issues.cast("double"), denominator.cast("double")),
                   SCORE_DIGITS)


def scorecard_from_counts(counts: DataFrame, table_name: str, dims: Sequence[str]) -> DataFrame:
    """Long scorecard from a ``dimension_counts`` row, dimensions in canonical order."""
    entries = []
    for dim in DIMENSIONS:
        if dim not in dims:
            continue
        if dim == COMPLETENESS:
            issues = F.aggregate(F.col("nulls"), F.lit(0).cast("long"), lambda acc, x: acc + x["n"])
            score = ratio_score(issues, F.col("rows") * F.col("ncols"))
            detail = F.concat(issues.cast("string"), F.lit(" null cells in "), F.col("rows").cast("string"),
                              F.lit(" rows x "), F.col("ncols").cast("string"), F.lit(" columns"))
        else:
            issues = F.col(f"flag_{dim}")
            score = ratio_score(issues, F.col("rows"))
            detail = F.concat(issues.cast("string"), F.lit(" of "), F.col("rows").cast("string"),
                              F.lit(" rows flagged"))
        entries.append(F.struct(F.lit(dim).alias("dimension"), score.alias("score"),
                                issues.cast("long").alias("issues"), detail.alias("details")))
    return (counts.select(F.inline(F.array(*entries)))
            .select(F.lit(table_name).alias("table_name"), "dimension", "score", "issues",
                    status_of(F.col("score")).alias("status"), "details"))


def scorecard(df: DataFrame, table_name: str, completeness_cols: Sequence[str] = (),
              flags: Mapping[str, Column] | None = None, key: Sequence[str] | None = None,
              key_or: Sequence[str] = ()) -> DataFrame:
    """Long scorecard of ``table_name``: one row per dimension.

    ``flags`` maps dimension names to boolean columns of ``df``; Completeness
    is scored when ``completeness_cols`` is non-empty, Uniqueness when ``key``
    is given (see ``dimension_counts``).
    """
    flags = dict(flags or {})
    counts = dimension_counts(df, completeness_cols, flags, key, key_or)
    dims = ([COMPLETENESS] if completeness_cols else []) + list(flags) + ([UNIQUENESS] if key else [])
    return scorecard_from_counts(counts, table_name, dims)


def overall_score(card: DataFrame) -> DataFrame:
    """Unweighted mean of the scores per table, 4 places; 0.0 with no score."""
    return card.groupBy("table_name").agg(
        F.coalesce(F.round(F.avg("score"), 4), F.lit(0.0)).alias("overall_score"))


def comparison_pivot(cards: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Dimension x table score matrix; null where a table lacks the dimension."""
    order = F.array_position(F.array(*[F.lit(d) for d in DIMENSIONS]), F.col("dimension"))
    return (cards.groupBy("dimension").pivot("table_name", list(tables)).agg(F.first("score"))
            .orderBy(order).select("dimension", *tables))


def table_size(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, rows, columns) of one table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))


def scorecard_document(card: DataFrame, sizes: DataFrame) -> DataFrame:
    """One JSON document per table: rows, columns, overall score and dimensions.

    ``sizes`` holds (table_name, rows, columns).  The three numbers are returned
    beside the document.
    """
    per_table = card.groupBy("table_name").agg(
        F.coalesce(F.round(F.avg("score"), 4), F.lit(0.0)).alias("overall_score"),
        F.map_from_entries(F.collect_list(F.struct(
            F.lower("dimension"), F.struct("score", "issues")))).alias("dimensions"))
    doc = F.to_json(F.struct("table_name", "rows", "columns", "overall_score", "dimensions"),
                    {"ignoreNullFields": "false"})
    return per_table.join(sizes, "table_name").select(
        "table_name", F.col("rows").alias("row_count"), F.col("columns").alias("column_count"),
        "overall_score", doc.alias("document"))


def column_issues(df: DataFrame, table_name: str, completeness_cols: Sequence[str],
                  invalid_cells: Mapping[str, Column]) -> DataFrame:
    """Null cells per scored column and invalid cells per rule column, in one aggregate:
    (table_name, dimension, column_name, issues)."""
    counted = [(COMPLETENESS, c, is_missing(df, c)) for c in completeness_cols]
    counted += [(VALIDITY, c, broken) for c, broken in invalid_cells.items()]
    counts = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.lit(c).alias("column_name"),
                                F.count_if(hit).cast("long").alias("issues")) for dim, c, hit in counted])
    return df.agg(counts.alias("counts")).select(F.lit(table_name).alias("table_name"), F.inline("counts"))


def rank_findings(per_column: DataFrame, card: DataFrame, task: Column) -> DataFrame:
    """Findings with at least one issue, ranked within their table.

    Completeness and Validity come column by column from ``per_column``, the other
    dimensions once per table from the scorecard.  The dimension's score sets the
    priority; ``task`` names the cleaning task from table_name and dimension.
    """
    whole = card.where(~F.col("dimension").isin(COMPLETENESS, VALIDITY)).select(
        "table_name", "dimension", F.lit(None).cast("string").alias("column_name"), "issues")
    scored = (per_column.unionByName(whole).where(F.col("issues") > 0)
              .join(card.select("table_name", "dimension", "score"), ["table_name", "dimension"]))
    priority = (F.when(F.col("score") < YELLOW_AT, "high").when(F.col("score") < GREEN_AT, "medium")
                .otherwise("low"))
    # A table has no more findings than columns and dimensions, so its window is small.
    order = Window.partitionBy("table_name").orderBy(
        F.col("issues").desc(), F.col("dimension").asc(), F.col("column_name").asc_nulls_first())
    return scored.select("table_name", "dimension", "column_name", "issues", priority.alias("priority"),
                         task.alias("task"), F.row_number().over(order).cast("int").alias("rank"))
