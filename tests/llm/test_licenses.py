"""License notices against plain loops over all blocks of words."""

import math
import re

from ledgerlens.llm import licenses, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
NOTICE = licenses.TEMPLATES["bsd"][0]
TEXTS = [None, "", "?! \n", "CC-BY cc by, c c by", "cc", "All Rights\n\nreserved! all rights all rights reserved",
         "GNU General Public License", "general public licenseé", NOTICE, NOTICE.upper() + " x" * 500,
         "filler " * 3000 + NOTICE.replace("source", "sauce") + " filler" * 40, NOTICE.replace("and", "or").replace(
             "with", "w").replace("use", "u").replace("are", "r"), "".join("gap " * 6 + w + " " for w in NOTICE.split()), "Released under the Apache License", "worK work", "É é 7" * 30,
         "Licensed under CC BY-NC 4.0. " * 40, NOTICE]


def plain(text):
    own = WORD.findall((text or "").translate(LOWER))
    places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(own))
                    if own[i:i + len(phrase.split())] == phrase.split())
    found = {}
    for label, wordings in licenses.TEMPLATES.items():
        for wording in wordings:
            words = set(WORD.findall(wording.translate(LOWER)))
            width = 2 << max(len(words) - 1, 1).bit_length()
            for at in range(0, max(len(own) - width // 2, 1), width // 2):
                held = len(words & set(own[at:at + width]))
                if held >= math.ceil(licenses.SHARE * len(words) - 1e-9):
                    found[label] = max(found.get(label, 0), held / len(words))
    return len(own), places, found


def test_notices_equal_a_search_of_all_blocks(spark):
    docs = spark.createDataFrame([(i % 15, t, "kept", "x", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, blob string, own string, licenses int").repartition(3)
    out = licenses.find_licenses(docs)
    assert out.columns == ["doc_id", "text", "blob", "own", "licenses"]
    rows = out.collect()
    assert sorted(r["text"] or "" for r in rows) == sorted(t or "" for t in TEXTS)
    for r in rows:
        best = {}
        for m in r["licenses"]["matches"]:
            best[m["label"]] = max(best.get(m["label"], 0), m["share"])
        got = r["licenses"]["n_words"], [tuple(p) for p in r["licenses"]["places"]], best
        assert got == plain(r["text"]), r["text"]
    assert plain(NOTICE)[2] == {"bsd": 1.0} and plain(TEXTS[10])[2] and not plain(TEXTS[11])[2] and not plain(TEXTS[12])[2]


def test_an_empty_table_has_no_licenses(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.find_licenses(docs).count() == 0


def test_license_rows_of_all_documents(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.find_document_licenses(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        n, places, found = plain(text)
        base = sorted({label for _, label in places})
        assert tuple(rows[i]) == (i, n, len(places), places[0][0] if places else None, places[-1][0] if places else None,
                                  ",".join(base), ",".join(sorted({*base, *found})),
                                  1.0 if places else max(found.values(), default=0.0))
