"""The text operators over whole tables, with production parameters.

Each function takes the session and the folder that holds the tables, and returns
one row for each input row unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (divergence, licenses, manifest, mixing, neighbours, ngram_join, packing, quality, secrets, sharding,
                            suffix_dedup, surrogates, toxicity)

SHARDS = 24
#: Share of all words that the mix takes, and how often it may repeat a source.
MIX_SHARE, MIX_EPOCHS, MIX_WEIGHTS = 1.5, 2.0, [3.0, 1.0, 2.0]


#: Surrogates only stay the same under one secret; set LEDGERLENS_SECRET to keep yours.
SECRET = os.environ.get("LEDGERLENS_SECRET", "an example, not a secret").encode()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents over 24 shards by their id, and where they would go with one more.

    The further shard opens a region of its own.
    """
    docs = read_table(spark, base_dir, "documents")
    tree = sharding.regular_tree(SHARDS)
    out = sharding.assign_shards(docs, tree, sharding.with_new_region(tree))
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                      "grown_shard")


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a mix of all sources takes of each document."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"), MIX_WEIGHTS, MIX_SHARE,
                              MIX_EPOCHS)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")


def find_document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each kind a document holds, and where."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.BASE_RULES + secrets.MORE_RULES)
    base = F.filter("findings", lambda s: s["rank"] < len(secrets.BASE_RULES))
    count = [_count(r.kind).alias(f"n_{r.kind}") for r in secrets.BASE_RULES]
    return found.select("doc_id", *count, F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("findings")).alias("spans"))


def assess_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality measures, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, base_dir, "labels"))
    return quality.assess_quality(docs, model).select("doc_id", "assessment.*")


def score_document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that a third of the ids is kept from."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs, model, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def pack_document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of up to 1024 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def link_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the lowest id among those that near duplicates link it to."""
    return ngram_join.join_ngrams(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur again."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    out = suffix_dedup.remove_repeats(docs, 200)
    return out.select("doc_id", "deduplicated.n_bytes", "deduplicated.n_removed",
                      F.size("deduplicated.spans").cast("long").alias("n_spans"),
                      F.col("deduplicated.sha256").alias("kept_sha256"))


def find_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, base_dir, "embeddings"), "id % 100 = 0", 10)


def replace_document_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with surrogates for the personal data in it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    out = surrogates.replace_personal_data(docs, SECRET)
    return out.select("doc_id", F.size("entities").cast("long").alias("n_entities"), "text", "entities")


def find_document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license phrases and notices of every document.

    ``score`` is 1 with a phrase, otherwise the greatest share of a notice that was found."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs).select("doc_id", "licenses.*")
    starts = F.transform("places", lambda p: p["start"])
    of_phrases = F.transform("places", lambda p: p["label"])
    of_notices = F.transform("matches", lambda m: m["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(of_phrases).alias("base_labels"),
        listed(F.concat(of_phrases, of_notices)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(
            F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0))).alias("score"))


#: What a document's leaf in the manifest is the hash of.
MANIFEST_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def prove_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof in a manifest with a tree for each language, tried on changed texts.

    To show that changes are found, the texts of a third of all ids are put in lower case
    (A-Z) before they are checked."""
    docs = read_table(spark, base_dir, "documents").select(*MANIFEST_FIELDS)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    now = F.when(tampered, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    proven = manifest.prove_rows(docs, MANIFEST_FIELDS, "lang", "doc_id", {"text": now})

    def digest(c: str) -> Column:
        return F.lower(F.hex(c)).alias(c)

    return proven.select(F.col("order").alias("doc_id"), digest("leaf"), digest("subroot"), digest("root"),
                         F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"),
                         digest("folded").alias("folded_root"), "verified")


def audit_document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the words of each source are from those of other sources and of its language."""
    return divergence.audit_sources(read_table(spark, base_dir, "documents"))
