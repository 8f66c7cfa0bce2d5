"""Cleaning operators: string standardisation, canonical values, date
rendering, imputation, fuzzy repair, label normalisation, chronology repair
and keep-first deduplication.

Per-value Python (Unicode composition, similarity) is applied to the
*distinct* values of a column and joined back, so the Python work grows with
the vocabulary, not with the rows; the join back is left to adaptive
execution, which broadcasts the small mapping when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import similarity as S
from ledgerlens.functions.dates import epoch_seconds, from_epoch_seconds
from ledgerlens.functions.text import col_of, is_place_name, nfc, strip_ws, title_case
from ledgerlens.session import cut_lineage

#: Values, and labels, that one task compares at most, about.
MATCH_BLOCK = 5_000


def map_distinct(df: DataFrame, column: str, fn, out: str) -> DataFrame:
    """Apply a Column function ``fn`` to the distinct values of ``column`` and
    join the result back as ``out`` (null-safe).  The mapping is stored, so that its size is
    known and a small one is sent to the rows."""
    mapping = cut_lineage(df.select(F.col(column).alias("__v")).distinct().withColumn("__out", fn(F.col("__v"))))
    joined = df.join(mapping, F.col(column).eqNullSafe(F.col("__v")), "left")
    return joined.withColumn(out, F.col("__out")).drop("__v", "__out")


def standardize_strings(c: Column | str, strip: bool = True, lower: bool = False,
                        title: bool = False) -> Column:
    """Strip Unicode white space, then lower-case, then title-case, each optional."""
    c = col_of(c)
    if strip:
        c = strip_ws(c)
    if lower:
        c = F.lower(c)
    if title:
        c = title_case(c)
    return c


def canonicalize(df: DataFrame, column: str, mapping: Mapping[str, Sequence[str]], out: str) -> DataFrame:
    """Replace known variants by their canonical value; others pass through.

    Variants and values match if they are equal once stripped, lower-cased and composed.
    A variant of several canonical values stands for the last of them."""
    def key(c: Column) -> Column:
        return nfc(F.lower(strip_ws(c)))

    rows = [F.struct(F.lit(i).alias("no"), F.lit(canonical).alias("canonical"), F.array(*map(F.lit, variants)).alias("variants"))
            for i, (canonical, variants) in enumerate(mapping.items())]
    known = (df.sparkSession.range(1).select(F.inline(F.array(*rows)))
             .select("no", "canonical", F.explode("variants").alias("variant"))
             .groupBy(key(F.col("variant")).alias("__variant")).agg(F.max_by("canonical", "no").alias("__canonical")))
    # As small as the mapping that was passed in.
    return (map_distinct(df, column, key, "__key").join(F.broadcast(known), F.col("__key") == F.col("__variant"), "left")
            .withColumn(out, F.coalesce("__canonical", column)).drop("__key", "__variant", "__canonical"))


def clean_place_candidate(c: Column) -> Column:
    """Composed text cut at the first slash or backslash, then at the first
    comma, with the bracketed part removed and the acute accent made an
    apostrophe, stripped."""
    x = F.substring_index(F.substring_index(c, "/", 1), "\\", 1)
    x = F.substring_index(x, ",", 1)
    x = F.regexp_replace(x, r"\(.*\)", "")
    x = F.translate(x, "´", "'")
    return strip_ws(x)


def clean_place_names(df: DataFrame, column: str, out: str, flag: str = "unrepairable") -> DataFrame:
    """Repair place names; keep the repair only if it is a plain place name,
    otherwise keep the raw value and set ``flag``."""
    composed = map_distinct(df, column, nfc, "__nfc")
    cand = clean_place_candidate(F.col("__nfc"))
    ok = F.coalesce(is_place_name(cand), F.lit(False))
    return composed.withColumns({
        out: F.when(F.col(column).isNull(), F.lit(None).cast("string")).when(ok, cand).otherwise(F.col(column)),
        flag: F.col(column).isNotNull() & ~ok,
    }).drop("__nfc")


def impute(df: DataFrame, column: str, strategy: str = "median", group: str | None = None,
           out: str | None = None) -> DataFrame:
    """Fill nulls (and NaN) with the mean, median or mode (smallest mode on ties),
    over the whole column or within ``group``.  Null groups and groups without
    a value stay unfilled."""
    out = out or column
    x = F.nanvl(F.col(column), F.lit(None).cast("double")) if dict(df.dtypes)[column] in ("double", "float") \
        else F.col(column)
    if strategy == "median":
        stat = F.median(x)
    elif strategy == "mean":
        stat = F.avg(x)
    elif strategy == "mode":
        stat = F.mode(x, deterministic=True)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    if group is None:
        fill = df.agg(stat.alias("__fill"))
        joined = df.crossJoin(F.broadcast(fill))
    else:
        fill = df.where(F.col(group).isNotNull()).groupBy(group).agg(stat.alias("__fill"))
        joined = df.join(fill, group, "left")
    return joined.withColumn(out, F.coalesce(x, F.col("__fill").cast(df.schema[column].dataType))).drop("__fill")


def impute_constant(c: Column | str, value, dtype: str = "string") -> Column:
    return F.coalesce(col_of(c), F.lit(value).cast(dtype))


def missing_indicator(c: Column | str) -> Column:
    return col_of(c).isNull().cast("int")


def impute_timestamps_by_group(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """Fill null timestamps with their group's exact mean second since the epoch,
    rounded half to even; null groups and groups without values stay null."""
    secs = {c: epoch_seconds(c) for c in columns}
    # Stored: their size is known when the join is planned.
    stats = cut_lineage(df.where(F.col(group).isNotNull()).groupBy(group).agg(
        *[F.sum(secs[c].cast("decimal(20,0)")).alias(f"__s{i}") for i, c in enumerate(columns)],
        *[F.count(secs[c]).alias(f"__n{i}") for i, c in enumerate(columns)]))

    def mean_rounded(i: int) -> Column:
        s, n = F.col(f"__s{i}"), F.col(f"__n{i}")
        # Exact integer arithmetic: floor division and remainder of the sum.
        q = F.expr(f"`__s{i}` div `__n{i}`") - F.when(F.expr(f"`__s{i}` % `__n{i}`") < 0, 1).otherwise(0)
        r = s - q * n
        up = (2 * r > n) | ((2 * r == n) & (q % 2 != 0))
        return F.when(n > 0, q + up.cast("long"))

    means = stats.select(group, *[mean_rounded(i).alias(f"__m{i}") for i in range(len(columns))])
    joined = df.join(means, group, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), from_epoch_seconds(F.col(f"__m{i}")))
                               for i, c in enumerate(columns)}).drop(*[f"__m{i}" for i in range(len(columns))])


def repair_chronology(df: DataFrame, carrier: str, approved: str, delivered: str, estimated: str) -> DataFrame:
    """With the carrier date present: approval after it becomes it; delivery
    before it becomes it + 1 hour; estimate before it becomes it + 1 day."""
    c = F.col(carrier)
    return df.withColumns({
        approved: F.when(c.isNotNull() & (F.col(approved) > c), c).otherwise(F.col(approved)),
        delivered: F.when(c.isNotNull() & (F.col(delivered) < c), c + F.expr("INTERVAL 1 HOUR"))
        .otherwise(F.col(delivered)),
        estimated: F.when(c.isNotNull() & (F.col(estimated) < c), c + F.expr("INTERVAL 1 DAY"))
        .otherwise(F.col(estimated)),
    })


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], removed: str = "removed") -> DataFrame:
    """One row per key: the smallest by ``order_by`` (nulls last), then by the
    remaining columns; ``removed`` counts the other input rows of the key.

    A ``min`` over a struct is an aggregate with map-side partial
    aggregation, so a hot key is reduced within each map task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = []
    for i, c in enumerate(list(order_by) + rest):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    names = list(order_by) + rest
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__first"), F.count(F.lit(1)).alias("__n"))
    return best.select(*keys, *[F.col("__first")[f"v{i}"].alias(c) for i, c in enumerate(names)],
                       (F.col("__n") - 1).cast("long").alias(removed)).select(*df.columns, removed)


def normalize_label(c: Column | str) -> Column:
    """Delete ASCII digits, then turn underscores into spaces (no trimming)."""
    return F.translate(col_of(c), "_0123456789", " ")


def fuzzy_repair(values: DataFrame, column: str, lookup: DataFrame, lookup_column: str,
                 cutoff: float = 0.8) -> DataFrame:
    """Best lookup label per distinct non-null value of ``values[column]`` that
    is not exactly a lookup label: (value, best, ratio, repaired).

    Values and labels are compared block by block, each pair of blocks in a task
    of its own, so the best ratio is exact for lookups of any size.
    """
    labels = lookup.select(F.col(lookup_column).alias("label")).where(F.col("label").isNotNull()).distinct()
    unknown = (values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
               .join(labels, F.col("value") == F.col("label"), "left_anti"))
    labels, unknown = cut_lineage(labels), cut_lineage(unknown)
    n_labels = max(1, -(-labels.count() // MATCH_BLOCK))
    n_values = max(1, -(-unknown.count() // MATCH_BLOCK))

    def dealt(df: DataFrame, column: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64(column), F.lit(n_own)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def match(found: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        known = sorted(candidates["label"])
        best = [S.best_match(v, known) if known else (None, 0.0) for v in found["value"]]
        return pd.DataFrame({"value": found["value"].astype(object),
                             "best": pd.Series([b[0] for b in best], found.index, dtype=object),
                             "ratio": pd.Series([b[1] for b in best], found.index, dtype="float64")})

    matched = (dealt(unknown, "value", "v", n_values, "l", n_labels).groupBy("v", "l")
               .cogroup(dealt(labels, "label", "l", n_labels, "v", n_values).groupBy("v", "l"))
               .applyInPandas(match, "value string, best string, ratio double")
               .groupBy("value").agg(F.max(F.struct("ratio", "best")).alias("m"))
               .select("value", "m.best", "m.ratio"))
    return matched.withColumn("repaired", F.col("ratio") >= cutoff)
