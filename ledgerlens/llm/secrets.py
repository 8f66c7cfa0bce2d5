"""Find secrets through a ledger of blobs that were scanned before.

A text is addressed by its SHA-256.  The ledger has one row for each blob and rule
version that was scanned, with the spans found.  A run scans only the pairs that
the ledger lacks, each distinct text once, and then joins the findings back to all
documents that hold the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import sent_if_small, stored, unused_names
from ledgerlens.session import run_folder


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched from left to right without overlap. A match counts if
    its ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


BASE_RULES = [
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
]
#: Private keys, beside the base rules: up to the matching end line or, without one, as far
#: as the lines are a key's.
MORE_RULES = [Rule("private_key", r"-----BEGIN ([A-Z ]{0,40})PRIVATE KEY-----"
                   r"(?:[^-]*+(?:-{1,4}(?!-)[^-]*+)*+-----END \1PRIVATE KEY-----"
                   r"|(?:(?:\s|\\[nr])*+(?:(?:Proc-Type|DEK-Info): [^\r\n]*+|[A-Za-z0-9+/=]{16,}+))*+"
                   r"(?:(?:\r?\n|\\n)[A-Za-z0-9+/=]++(?![^\s\\]))?)", version=2)]

LEDGER = "blob string, kind string, version int, spans array<struct<start:long,end:long>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end of each match that counts, in code points.

    The pieces between the matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    none = F.array().cast("array<struct<start:long,end:long>>")
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    counted = whole if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("hit"),
                          counted.alias("part"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))
        counts = F.coalesce(F.length(piece["part"]), F.lit(0)) >= rule.least
        return F.struct(end.cast("long").alias("at"),
                        F.when(counts, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(pieces, start, step, lambda s: s["spans"])) \
        .otherwise(none)


def scan_unseen(docs: DataFrame, rules: list[Rule], ledger: str, text: str = "text") -> DataFrame:
    """Scan what the ledger at path ``ledger`` lacks, append it there, and return the ledger.

    ``ledger`` need not exist yet.  A rule whose pattern changes needs a new version.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    blobs = docs.select(F.sha2(body, 256).alias("blob"), body.alias("_text")).dropDuplicates(["blob"])
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(
            F.collect_set(F.concat_ws(":", "kind", "version")).alias("_seen"))
        blobs = blobs.join(seen, "blob", "left")
    else:
        blobs = blobs.withColumn("_seen", F.lit(None).cast("array<string>"))
    rows = []
    for r in rules:
        unseen = ~F.coalesce(F.array_contains("_seen", f"{r.kind}:{r.version}"), F.lit(False))
        rows.append(F.when(unseen, F.struct(
            F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
            _spans(F.col("_text"), r).alias("spans"))))
    fresh = blobs.select("blob", F.explode(F.array_compact(F.array(*rows))).alias("row"))
    fresh.select("blob", "row.*").write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def find_secrets(docs: DataFrame, rules: list[Rule], ledger: str | None = None,
                 text: str = "text", into: str = "findings") -> DataFrame:
    """Return ``docs`` with the array ``into``.

    It has ``start``, ``rank`` (the rule's place in ``rules``), ``kind``
    and ``end``, in that order sorted; null and empty texts have none.  Without
    ``ledger`` the run starts a new one in the shared checkpoint folder.
    """
    ledger = ledger or run_folder(docs.sparkSession, "secret-ledger")
    rank = F.create_map(*[x for i, r in enumerate(rules)
                          for x in (F.lit(f"{r.kind}:{r.version}"), F.lit(i))])
    found = (scan_unseen(docs, rules, ledger, text)
             .withColumn("rank", F.element_at(rank, F.concat_ws(":", "kind", "version")))
             .where(F.col("rank").isNotNull() & (F.size("spans") > 0))
             .select(F.col("blob").alias("_found"), F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), F.col("rank"), F.col("kind"), s["end"].alias("end")))
                 .alias("_spans"))
             # a blob appended twice by runs that overlapped counts once
             .groupBy("_found").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_spans"))))
                                    .alias("_findings")))
    found = stored(found, "secret-findings")
    none = F.array().cast(found.schema["_findings"].dataType)
    blob, of, findings = unused_names(docs.withColumn(into, none), "blob", "found", "findings")
    found = found.select(F.col("_found").alias(of), F.col("_findings").alias(findings))
    paths = docs.withColumn(blob, F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    return (paths.join(sent_if_small(found, F.size(findings)), F.col(blob) == F.col(of), "left")
            .withColumn(into, F.coalesce(findings, none)).drop(blob, of, findings))


def redacted(text: Column, findings: Column) -> Column:
    """``text`` with every finding replaced by ``[SECRET]``; findings that overlap merge."""
    def step(state: Column, f: Column) -> Column:
        gap = F.when(f["start"] >= state["at"], F.concat(
            F.substring(text, (state["at"] + 1).cast("int"), (f["start"] - state["at"]).cast("int")),
            F.lit("[SECRET]"))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], f["end"]).alias("at"),
                        F.concat(state["out"], gap).alias("out"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(
        findings, start, step,
        lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.lit(2**31 - 1)))))
