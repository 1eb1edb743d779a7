"""License texts and notices found through a positional index of rare words.

The index lists, for each license text, its words that are rarest in the corpus and their places in the text.  A
file's occurrences of these words are looked up, each pointing to the place where the license would begin.  Where half
of a license's rare words agree on a place, give or take a few words, its key phrases are looked for around theirs, and
most of them must be there.  So a copy with changed, added or missing words is found, and a text that only speaks of a
license is not.

Short phrases that name a license are found in the same way: two rare words of each must agree on the exact place, and
all its words are checked.  Files without any rare word, nearly all, are done after the lookup.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.llm.license_texts import KEY_PHRASES, TEXTS
from fieldreports.llm.text import read_table

#: Phrases that a notice must contain, by label; the first three are reported place by place.
PLACED = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PHRASES = PLACED | {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}
#: Letters and digits, with A-Z already lower-cased; characters beyond ASCII belong to words.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rare words taken from each license text, and how many words a copy may have gained or lost on the way.
_RARE, _DRIFT = 16, 15


def words(text_col: str = "text") -> Column:
    """Words of a text in lower case.  The Kelvin sign is kept apart from k, into which lower() would turn it."""
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("K"), F.lit("ĸ"))
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def rare_places(docs: DataFrame, texts: list[list[str]], count: int, text_col: str = "text") -> list[dict[str, int]]:
    """The positional index: for each of ``texts`` its ``count`` words that occur in the fewest documents, with their places.

    Only words that stand once in their text are taken, so that each points to one place.
    """
    places = [{w: i for i, w in enumerate(text) if text.count(w) == 1} for text in texts]
    known = sorted({w for found in places for w in found})
    found = F.array_intersect(words(text_col), F.array(*map(F.lit, known)))
    frequency = dict(docs.select(F.explode(found).alias("word")).groupBy("word").count().collect())
    return [{w: of[w] for w in sorted(of, key=lambda w: (frequency.get(w, 0), -len(w), w))[:count]} for of in places]


def _copies(texts: dict[str, str], keys: dict[str, list[str]], index: dict[str, dict[str, int]]) -> Column:
    """``label``, ``start`` and ``share`` of the best copy of each license text, from the columns ``words`` and ``rare``."""
    def pointed(places: dict[str, int]) -> Column:
        place = F.create_map(*[F.lit(x) for pair in places.items() for x in pair])
        return F.array_sort(F.transform(F.filter("rare", lambda x: x["w"].isin(*places)),
                                        lambda x: F.struct((x["i"] - place[x["w"]]).alias("start"), x["w"].alias("w"))))

    def phrase(text: str, key: str) -> Column:
        return F.struct(F.lit(f" {text} "[: f" {text} ".index(f" {key} ")].count(" ")).alias("place"), F.lit(f" {key} ").alias("words"))

    def copy(t: Column) -> Column:
        half = F.ceil(t["size"] / 2).cast("int")

        def agreed(k: Column) -> Column:
            start = F.get(t["rare"], k)["start"]
            near = F.filter(F.slice(t["rare"], k + 1, 2 * t["size"]), lambda x: x["start"] <= start + _DRIFT)
            return F.struct((F.size(F.array_distinct(near["w"])) / t["size"]).alias("share"), (-start).alias("before"))

        def verified(x: Column) -> Column:
            def stands(key: Column) -> Column:
                around = F.slice("words", F.greatest(F.lit(1), key["place"] - x["before"] + 1 - _DRIFT), 3 * _DRIFT + 10)
                return F.concat(F.lit(" "), F.array_join(around, " "), F.lit(" ")).contains(key["words"])
            return 2 * F.size(F.filter(t["keys"], stands)) > F.size(t["keys"])

        ends = F.sequence(F.lit(0), F.size(t["rare"]) - half)
        close = F.filter(ends, lambda k: F.get(t["rare"], k + half - 1)["start"] - F.get(t["rare"], k)["start"] <= _DRIFT)
        best = F.array_max(F.filter(F.transform(close, agreed), lambda x: (x["share"] >= 0.5) & verified(x)))
        return F.when(F.size(t["rare"]) >= half, F.transform(F.array(best), lambda x: F.struct(
            t["label"].alias("label"), (-x["before"]).cast("long").alias("start"), x["share"].alias("share")))[0])

    listed = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(len(index[label])).alias("size"), pointed(index[label]).alias("rare"),
                 F.array(*[phrase(text, key) for key in keys[label]]).alias("keys"))
        for label, text in texts.items()
    ])
    return F.filter(F.transform(listed, copy), lambda x: x["share"].isNotNull())


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, texts: dict[str, str] = TEXTS,
                  keys: dict[str, list[str]] = KEY_PHRASES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find copies of license texts, and phrases that name a license, in each text.

    ``phrases`` maps each phrase to its label, ``texts`` each label to the wording of its license and ``keys`` to the
    phrases that a copy must hold most of.  Returns one row per input row, repeated rows included: the id, ``n_words``,
    ``places`` (array of ``phrase``, ``label`` and ``start``, the place of its first word), ``copies`` (array of ``label``,
    ``start`` and ``share``: for each license its most complete copy, where it begins, which is below 0 if the
    beginning is missing, and the share of its rare words found in place) and ``score`` (the largest share of a
    copy or of a phrase's words; 0 without either).  Null counts as empty; other columns are ignored.
    """
    spelled = {label: " ".join(re.findall(_WORD, text.lower())) for label, text in texts.items()}
    pairs = dict(zip(phrases, rare_places(docs, [p.split() for p in phrases], 2, text_col)))
    index = dict(zip(spelled, rare_places(docs, [t.split() for t in spelled.values()], _RARE, text_col)))
    rare = sorted({w for places in [*pairs.values(), *index.values()] for w in places})
    rows = docs.select(F.col(id_col).alias("id"), words(text_col).alias("words"))
    numbered = F.transform("words", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    rows = rows.withColumn("rare", F.when(F.arrays_overlap("words", F.array(*map(F.lit, rare))), F.filter(
        numbered, lambda x: x["w"].isin(*rare))))

    def agreed(phrase: str) -> Column:
        def begins(word: str, place: int) -> Column:
            return F.transform(F.filter("rare", lambda x: x["w"] == word), lambda x: x["i"] - place)

        def share(start: Column) -> Column:
            hits = [F.coalesce((F.get("words", start + k) == w).cast("int"), F.lit(0)) for k, w in enumerate(phrase.split())]
            return reduce(add, hits) / len(hits)

        return F.transform(reduce(F.array_intersect, [begins(*p) for p in pairs[phrase].items()]), lambda start: F.struct(
            F.lit(phrase).alias("phrase"), F.lit(phrases[phrase]).alias("label"),
            start.cast("long").alias("start"), share(start).alias("share")))

    def found(column: Column, kind: str) -> Column:
        return F.coalesce(F.when(F.col("rare").isNotNull(), column), F.array().cast(f"array<struct<{kind}>>"))

    rows = rows.select("id", F.size("words").cast("long").alias("n_words"),
                       found(F.concat(*map(agreed, phrases)), "phrase:string,label:string,start:bigint,share:double").alias("near"),
                       found(_copies(spelled, keys, index), "label:string,start:bigint,share:double").alias("copies"))
    return rows.select(
        F.col("id").alias(id_col), "n_words",
        F.transform(F.filter("near", lambda x: x["share"] == 1), lambda x: x.dropFields("share")).alias("places"), "copies",
        F.coalesce(F.array_max(F.concat(F.col("near.share"), F.col("copies.share"))), F.lit(0.0)).alias("score"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or copied in every document, with the places of the three most common phrases."""
    placed = F.filter("places", lambda x: x["phrase"].isin(*PLACED))
    starts = F.transform("placed", lambda x: x["start"])

    def labels(*found: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{x}.label") for x in found]))), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).withColumn("placed", placed).select(
        "doc_id", "n_words", F.size("placed").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("placed").alias("base_labels"), labels("places", "copies").alias("labels"),
        "score")
