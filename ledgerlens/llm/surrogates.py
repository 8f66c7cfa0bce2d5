"""Replace personal data by surrogates that keep its type, script and format.

A surrogate is drawn from a keyed hash of what it stands for, so the same name, number
or address gets the same one in every text, however it is written.  All that was found is
then held side by side: where two would share a surrogate, or a surrogate is itself
somebody's data, it is drawn again.

Given names and surnames have surrogates of their own.  So people with different full
names stay different, and a person named in full, with or without a title, or by title
and surname alone still has one surname.
"""

from __future__ import annotations

import hashlib
import hmac
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import sent_if_small, stored, unused_names

#: Titles before names, by the gender they tell.
TITLES = {"Mr": "m", "Herr": "m", "Señor": "m", "Sr": "m", "Monsieur": "m", "Господин": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Sra": "f", "Madame": "f", "Mme": "f",
          "Госпожа": "f"}
#: Given names that tell a person without a title.  Those that are also common words are left out.
KNOWN_GIVEN = {
    "m": """Alexander Andrew Anthony Benjamin Brian Carlos Charles Christopher Daniel David Edward Fernando
        George Hans Heinrich Henry Jacques James Javier Jean Johann John Jorge Joseph José Juan Jürgen Kevin
        Klaus Luis Manuel Matthew Michael Miguel Nicholas Pablo Patrick Paul Pedro Peter Philippe Pierre Richard
        Robert Stefan Stephen Steven Thomas Timothy William Wolfgang
        Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Михаил Николай Олег Павел Пётр Сергей Юрий""",
    "f": """Alice Amanda Andrea Angela Anna Barbara Brigitte Carmen Caroline Catherine Christine Deborah Elena
        Elizabeth Emily Françoise Gabriela Hannah Heike Helen Isabel Jennifer Jessica Karen Katharina Laura Linda
        Lucía Margaret María Maria Marie Mary Michelle Monika Nancy Nathalie Patricia Rachel Rebecca Sabine
        Sandra Sarah Sofia Sophie Stephanie Susan Ursula
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия""",
}
_GENDER = {name: gender for gender, names in KNOWN_GIVEN.items() for name in names.split()}
#: Given names and syllables of surnames that surrogates are made of.
GIVEN = {
    ("m", "latin"): ["Adam", "Bruno", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Simon", "Viktor"],
    ("f", "latin"): ["Alma", "Clara", "Diana", "Emma", "Irene", "Julia", "Nora", "Olivia", "Paula", "Vera"],
    ("m", "cyrillic"): ["Антон", "Глеб", "Денис", "Егор", "Кирилл", "Артур", "Максим", "Роман", "Степан", "Фёдор"],
    ("f", "cyrillic"): ["Алла", "Вера", "Дарья", "Жанна", "Инна", "Лидия", "Нина", "Полина", "Раиса", "Софья"],
}
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "ra", "se", "ti", "vo", "wa", "zu", "lu"],
    "cyrillic": ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ра", "се", "ти", "во", "ва", "зу", "лу"],
}
#: Domains, with all below them, that name nobody: large mail providers and those reserved for examples.
OPEN_DOMAINS = re.compile(r"(?:^|\.)(?:(?:gmail|outlook|hotmail|yahoo|icloud|example)\.com|example\.(?:org|net)"
                          r"|example|invalid|test)$", re.IGNORECASE)

PATTERNS = {
    "email": re.compile(r"[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"),
    "phone": re.compile(r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
                        r"|\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){3,5})(?!\w)"),
    "card": re.compile(r"(?<![\w.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\w)"),
    "address": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"),
    "insurance": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
}
_DIGIT = re.compile(r"\d")
_CAPITAL = "A-ZÀ-ÖØ-ÞЀ-Я"
#: Two or more words in a row that start with a capital; a full stop may follow each.
_NAME_RUN = re.compile(rf"[{_CAPITAL}](?<!\w[{_CAPITAL}])[\w'’-]{{0,39}}\.?(?: [{_CAPITAL}][\w'’-]{{0,39}}\.?)+")
_NAME_END = re.compile(r"(?:['’]s)?[.'’-]*$")
_PATRONYMIC = re.compile(r"\w+(?:вич|вна|ична)$")


def find_names(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and identity of the given names and surnames in ``text``.

    A name follows a title, or starts with a known given name.  Its last word is the surname
    and those before are given names, initials and Russian patronymics among them; it has up
    to three words.  A title with one word names a surname."""
    out = []
    for run in _NAME_RUN.finditer(text):
        words, at = [], run.start()
        for word in run.group().split(" "):
            bare = _NAME_END.sub("", word)
            words.append((at, bare, bare != word))
            at += len(word) + 1
        i = 0
        while i < len(words):
            gender = TITLES.get(words[i][1])
            first = i + (gender is not None)
            i += 1
            if first == len(words) or gender is None and (words[first][1] not in _GENDER or words[first][2]):
                continue
            last = first
            # A full stop, quotation mark or possessive ends the name, but for the full stop of an initial.
            while last + 1 < len(words) and last < first + 2 and (not words[last][2] or len(words[last][1]) == 1) \
                    and words[last + 1][1] not in TITLES:
                last += 1
                if last == first + 1 and len(words[last][1]) > 1 and words[last][1] not in _GENDER \
                        and not _PATRONYMIC.match(words[last][1]):
                    break
            if gender is None and last == first:
                continue
            for start, word, _ in words[first:last]:
                own = _GENDER.get(word) or gender or _GENDER[words[first][1]]
                out.append((start, start + len(word), "given", f"{own} {word.lower()}"))
            start, word, _ = words[last]
            out.append((start, start + len(word), "surname", word.lower()))
            i = last + 1
    return out


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and identity of all personal data, in order and without overlap.

    An address of electronic mail gives two entities: what is before the @, known by the whole
    address, and the domain, unless that names nobody."""
    kinds = ["email"] if "@" in text else []
    if _DIGIT.search(text):
        kinds += ["phone", "card", "address", "insurance"]
    spans = [(m.start(), m.end(), k, identity(k, m.group())) for k in kinds for m in PATTERNS[k].finditer(text)]
    spans += find_names(text)
    out, at = [], 0
    for start, end, kind, value in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start < at:
            continue
        at = end
        if kind == "email":
            cut = start + text[start:end].index("@")
            out.append((start, cut, kind, value))
            if not OPEN_DOMAINS.search(text, cut + 1, end):
                out.append((cut + 1, end, "domain", value.split("@")[1]))
        else:
            out.append((start, end, kind, value))
    return out


def identity(kind: str, value: str) -> str:
    """What stays the same however ``value`` is written: its digits, or lower case.

    Of a phone number these are the last ten digits, so that the country may be left out."""
    if kind in ("phone", "card", "insurance"):
        return re.sub(r"\D", "", value)[-10 if kind == "phone" else 0:]
    return value.lower()


def _passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _script(letter: str) -> str:
    return "greek" if 0x370 <= ord(letter) < 0x400 else "cyrillic" if 0x400 <= ord(letter) < 0x530 else "latin"


def _draw_name(kind: str, value: str, numbers: list[int], longer: int) -> str:
    if kind == "given":
        gender, name = value.split(" ", 1)
        if _PATRONYMIC.match(name):
            fathers = "-".join(GIVEN["m", "cyrillic"][n % 10].lower() for n in numbers[:1 + longer])
            return f"{gender} {fathers}ов{'ич' if name.endswith('ич') else 'на'}"
        choices = GIVEN[gender, "cyrillic" if _script(name[0]) == "cyrillic" else "latin"]
        if len(name) == 1:  # an initial stays one while letters are free
            return f"{gender} " + "".join(choices[n % 10][0].lower() for n in numbers[:1 + longer])
        return f"{gender} " + "-".join(choices[n % 10].lower() for n in numbers[:1 + longer])
    script = "cyrillic" if _script(value[0]) == "cyrillic" else "latin"
    ending = "" if script == "latin" else "ва" if value[-1] in "ая" else "в"
    return "".join(SYLLABLES[script][n % 16] for n in numbers[:4 + longer]) + ending


def draw(kind: str, value: str, secret: bytes, attempt: int = 0) -> str:
    """A surrogate for an identity, of the same make.

    Letters stand for letters of the same script and digits for digits; given names keep their
    gender and Russian surnames their ending.  Card numbers stay valid or invalid.  Where a
    format is crowded, later attempts make the surrogate longer, numbers only after twelve."""
    seed = f"{kind}\0{value}\0{attempt}".encode()
    longer = (attempt + 1) // 2 if kind == "given" else attempt // 3
    # Enough numbers for the value, whatever its length.
    stream = hashlib.shake_256(hmac.digest(secret, seed, "sha256")).digest(2 * (len(value) + attempt) + 16)
    numbers = [stream[i] << 8 | stream[i + 1] for i in range(0, len(stream), 2)]
    if kind == "address":
        return ".".join(str(1 + n % 254) for n in numbers[:4 + attempt // 12])
    if kind in ("given", "surname"):
        return _draw_name(kind, value, numbers, longer)
    if kind in ("email", "domain"):
        value = "x" * longer + value
    elif attempt >= 12:  # nearly all numbers of this length belong to somebody
        value += "0" * (attempt // 12)
    keep_from = value.index("@") if kind == "email" else value.rindex(".") if kind == "domain" else len(value)
    first = {"latin": 97, "greek": 0x3B1, "cyrillic": 0x430}
    out = []
    for i, (c, n) in enumerate(zip(value, numbers)):
        if i >= keep_from or not c.isalnum():
            out.append(c)
        elif c.isdigit():
            out.append(str(n % 10))
        else:
            out.append(chr(first[_script(c)] + n % (26 if _script(c) == "latin" else 17)))
    if kind == "card":
        valid = _passes_luhn(value)
        for last in "0123456789":
            if _passes_luhn("".join(out[:-1]) + last) == valid:
                out[-1] = last
                break
    return "".join(out)


def write_as(kind: str, value: str, surrogate: str) -> str:
    """The surrogate in the format of ``value``.

    Of a phone number with more than ten digits, those before the last ten stay."""
    if kind in ("phone", "card", "insurance"):
        own = re.sub(r"\D", "", value)
        digits = iter(own[:max(0, len(own) - len(surrogate))] + surrogate)
        return _DIGIT.sub(lambda _: next(digits), value) + "".join(digits)
    if kind == "email":
        surrogate = surrogate.split("@")[0]
    if kind == "given":
        surrogate = surrogate.split(" ", 1)[1]
    if value.isupper() and (len(value) > 1 or kind == "email"):
        return surrogate.upper()
    return surrogate.title() if kind in ("given", "surname") else surrogate


def _draws(secret: bytes):
    def run(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([draw(k, v, secret, a) for k, v, a in zip(
            kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())], pa.string())
    return F.arrow_udf(run, "string")


def choose_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """One ``surrogate`` for each distinct ``kind`` and ``value``, none used twice.

    Of several with one surrogate the lowest value keeps it.  The others, and those whose
    surrogate is itself a value, are drawn again until no clash is left."""
    drawn = _draws(secret)
    known = stored(entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0)), "entities")
    values = known.select(F.col("kind").alias("_k"), F.col("value").alias("_v"))
    while True:
        now = stored(known.withColumn("surrogate", drawn("kind", "value", "attempt")), "surrogates")
        owner = now.groupBy(F.col("kind").alias("_k"), F.col("surrogate").alias("_v")).agg(
            F.min("value").alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = owner.where("n > 1").select("_k", "_v", "owner")
        taken = owner.join(values, ["_k", "_v"]).select("_k", "_v", F.lit(None).cast("string").alias("owner"))
        clash = stored(shared.union(taken).groupBy("_k", "_v").agg(
            F.when(F.count(F.lit(1)) == F.count("owner"), F.min("owner")).alias("owner")), "clashes")
        if clash.isEmpty():
            return now.select("kind", "value", "surrogate")
        known = now.join(clash, (F.col("kind") == F.col("_k")) & (F.col("surrogate") == F.col("_v")), "left") \
            .select("kind", "value", (F.col("attempt") + (F.col("_k").isNotNull() & ~F.col("value").eqNullSafe(
                F.col("owner"))).cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, secret: bytes, text: str = "text",
                          into: str = "entities") -> DataFrame:
    """Replace personal data in ``text`` and list it in the array ``into``.

    ``into`` has the kind, the place in the original text and the surrogate as written.
    Texts without any, null and empty ones stay as they are.
    """
    def find(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            value = value.as_py() or ""
            out.append([{"start": a, "end": b, "kind": k, "value": v} for a, b, k, v in find_entities(value)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                 ("kind", pa.string()), ("value", pa.string())])))

    finder = F.arrow_udf(find, "array<struct<start:int,end:int,kind:string,value:string>>").asNondeterministic()
    found = docs.select(F.sha2(F.col(text), 256).alias("_of"), finder(F.col(text)).alias("found"))
    mentions = stored(found.where(F.size("found") > 0).distinct().select("_of", F.explode("found").alias("e"))
                      .select("_of", "e.*"), "mentions")
    chosen = choose_surrogates(mentions, secret)
    known = stored(mentions.join(chosen, ["kind", "value"]).groupBy("_of").agg(F.array_sort(F.collect_list(
        F.struct("start", "end", "kind", "surrogate"))).alias("_found")), "replacements")

    def write(column: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(column, lists):
            value, found, parts, at, told = value.as_py(), found.as_py() or [], [], 0, []
            for e in found:
                new = write_as(e["kind"], value[e["start"]:e["end"]], e["surrogate"])
                parts += [value[at:e["start"]], new]
                at = e["end"]
                told.append({"kind": e["kind"], "start": e["start"], "end": at, "surrogate": new})
            out.append({"text": "".join([*parts, value[at:]]) if found else value, "found": told})
        return pa.array(out, pa.struct([("text", pa.string()), ("found", pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string())])))]))

    writer = F.arrow_udf(write, "struct<text:string,found:array<struct<kind:string,start:int,end:int,"
                                "surrogate:string>>>").asNondeterministic()
    of, found, own, new = unused_names(docs, "of", "found", "own", "new")
    known = known.select(F.col("_of").alias(of), F.col("_found").alias(found))
    joined = docs.withColumn(own, F.sha2(F.col(text), 256)).join(
        sent_if_small(known, F.size(found)), F.col(own) == F.col(of), "left")
    return (joined.withColumn(new, writer(F.col(text), F.col(found)))
            .withColumn(text, F.col(f"{new}.text")).withColumn(into, F.col(f"{new}.found"))
            .drop(own, of, found, new))
