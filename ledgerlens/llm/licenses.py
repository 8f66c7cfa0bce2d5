"""Find license notices: fixed phrases, and blocks of text that contain a template.

A text is cut into blocks of consecutive words, each overlapping the next by half, so
every passage of up to half a block lies in one.  A template matches a block that holds
a given share of its distinct words.  This is an exact join of sets: words are ordered
from rare to frequent over the whole corpus, and a block can only match if it holds one
of the template's first, rarest words.  So most texts are dropped by a look at a few
words, and the rest by the lengths of the sets and the places of a common word in them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import sent_if_small, stored

#: What parts words: all ASCII characters but letters and digits.  (Capitals are in lower case before.)
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Wordings of common public license notices, by label.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
SHARE = 0.9


def words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case.

    ``lower`` would also turn the Kelvin sign into an ASCII letter, so that goes first."""
    body = F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å"))
    return F.array_remove(F.split(F.lower(body), BETWEEN), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _starts(own: Column, phrase: str, label: str) -> Column:
    """Where the words of ``phrase`` follow each other in the words ``own``; null if one is missing."""
    parts = phrase.split()
    numbered = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(p).alias("part")) for k, p in enumerate(parts)])
    at = F.filter(F.sequence(F.lit(1), F.size(own) - (len(parts) - 1)),
                  lambda i: F.forall(numbered, lambda x: F.element_at(own, i + x["k"]) == x["part"]))
    held = reduce(Column.__and__, [F.array_contains(own, part) for part in parts])
    return F.when(held & (F.size(own) >= len(parts)), F.transform(at, lambda i: F.struct(
        (i - 1).cast("long").alias("start"), F.lit(label).alias("label"))))


def _places(own: Column, phrases: dict[str, str]) -> Column:
    """Start and label of each place in the words ``own`` where a phrase stands."""
    none = F.array().cast("array<struct<start:long,label:string>>")
    return F.array_sort(F.concat(none, *[F.coalesce(_starts(own, p, label), none) for p, label in phrases.items()]))


def _template_index(texts: DataFrame, templates: dict[str, list[str]], share: float) -> tuple[list[dict], list[str]]:
    """Templates with their words from rare to frequent, and all those words in that order.

    Only the templates' own words are counted, so the counts are few."""
    sets = [(label, list(dict.fromkeys(filter(None, re.split(BETWEEN, text.lower()))))) for label, all_texts in templates.items()
            for text in all_texts]
    known = sorted({w for _, own in sets for w in own})
    held = texts.select(F.explode(F.array_intersect(_strings(known), "words")).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    order = sorted(known, key=lambda w: (counts.get(w, 0), w))
    index = []
    for label, own in sets:
        need = max(1, math.ceil(share * len(own) - 1e-9))
        index.append({"label": label, "words": sorted(own, key=order.index), "need": need,
                      "width": 2 << max(len(own) - 1, 1).bit_length()})
    return index, order


def _blocks_of(own: Column, templates: list[dict], order: list[str]) -> Column:
    """Blocks of the words ``own`` for ``templates`` of one width; null if none can match."""
    width = templates[0]["width"]
    rare = {w for t in templates for w in t["words"][:len(t["words"]) - t["need"] + 1]}
    known = _strings([w for w in order if any(w in t["words"] for t in templates)])
    starts = F.sequence(F.lit(1), F.greatest(F.size(own) - width // 2, F.lit(1)), F.lit(width // 2))
    blocks = F.transform(starts, lambda at: F.struct(
        F.lit(width).alias("width"), F.array_intersect(known, F.slice(own, at, width)).alias("held")))
    return F.when(F.arrays_overlap(own, _strings(sorted(rare))),
                  F.filter(blocks, lambda b: F.size(b["held"]) >= min(t["need"] for t in templates)))


def _blocks(own: Column, index: list[dict], order: list[str]) -> Column:
    """The blocks of the words ``own`` that may match: their width, and their template words by rarity."""
    none = F.array().cast("array<struct<width:int,held:array<string>>>")
    widths = sorted({t["width"] for t in index})
    return F.concat(none, *[F.coalesce(_blocks_of(own, [t for t in index if t["width"] == w], order), none)
                            for w in widths])


def match_templates(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, share: float = SHARE,
                    text: str = "text") -> DataFrame:
    """``blob`` (SHA-256 of a text) and ``matches``: labels and shares of the templates found in it."""
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(body.alias("text"))
    index, order = _template_index(texts.select(words(F.col("text")).alias("words")), templates, share)
    # One row for each rare word of each template: a few hundred at most.
    heads = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(t["width"]).alias("_width"), F.lit(at).alias("_at"),
                               F.lit(t["label"]).alias("label"), F.lit(t["need"]).alias("_need"),
                               _strings(t["words"]).alias("_words"))
                      for t in index for at, w in enumerate(t["words"][:len(t["words"]) - t["need"] + 1])])
    heads = docs.sparkSession.range(1).select(F.inline(heads))
    blocks = texts.select(F.sha2("text", 256).alias("blob"), F.explode(_once(
        words(F.col("text")), lambda own: _blocks(own, index, order))).alias("b")).select("blob", "b.*")
    rare = blocks.select("*", F.posexplode("held").alias("place", "_word"))
    pairs = rare.join(F.broadcast(heads), (F.col("_word") == F.col("word")) & (F.col("width") == F.col("_width")))
    # What follows the common word, itself included, bounds the overlap on both sides.
    near = pairs.where(F.least(F.size("_words") - F.col("_at"), F.size("held") - F.col("place")) >= F.col("_need"))
    overlap = F.size(F.array_intersect("held", "_words"))
    return (near.withColumn("_overlap", overlap).where("_overlap >= _need")
            .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
                "label", (F.col("_overlap") / F.size("_words")).alias("share")))).alias("matches")))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES,
                  share: float = SHARE, text: str = "text", into: str = "licenses") -> DataFrame:
    """Return ``docs`` with the struct ``into``: ``n_words``, ``places`` and ``matches``.

    ``places`` are the word numbers, from 0, where a phrase starts, with its label.
    ``matches`` are the labels of templates found, with the share of their words that a
    block holds.  Null and empty texts have neither.  Repeated rows all return, and a
    column named ``into`` is replaced.
    """
    found = stored(match_templates(docs, templates, share, text), "license-matches")
    kept = [c for c in docs.columns if c != into]
    measured = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("own"),
        _once(words(F.col(text)), lambda own: F.struct(
            F.size(own).cast("long").alias("n_words"), _places(own, phrases).alias("places"))).alias("m"))
    none = F.array().cast(found.schema["matches"].dataType)
    return measured.join(sent_if_small(found), F.col("own") == F.col("blob"), "left").select(
        "row.*", F.struct("m.n_words", "m.places", F.coalesce("matches", none).alias("matches")).alias(into))
