"""Secrets in texts: known formats, and strings too random to be language.

Known formats are found by pattern.  Other runs of at least 20 key characters that are no plain names go through
a battery of three tests against what ordinary identifiers look like: chi-squared
uniformity over the alphabet of the inferred encoding, the number of runs of one character class, and the
correlation of neighbouring characters.  The combined p-values of a text, weighted by
length because longer strings carry more evidence, are cut off so that the expected share of false
finds stays below ``rate`` (Benjamini and Hochberg).
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.llm.text import read_table

#: Patterns of known formats in the order in which spans at one place are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
_KEY = "A-Za-z0-9+/_=-"
# Without a digit, a string needs two capitals in a row and a small letter; others are words and plain names.
_RUN = f"(?<![{_KEY}])(?=[{_KEY}]*?(?:[0-9]|[A-Z]{{2}}))(?=[{_KEY}]*?[0-9a-z])[{_KEY}]{{20,}}+"
#: Characters of keys, and places where one kind of them follows another (signs count by their code).
_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
_CHANGE = r"(?<=[0-9+/-])(?=[A-Za-z_=])|(?<=[A-Z=])(?=[0-9+/a-z_-])|(?<=[a-z_])(?=[0-9+/A-Z=-])"
_SPANS = "array<struct<start:bigint,kind:int,end:bigint,text:string>>"
KINDS = ("assign", "access", "hex", "random")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is named; NULL is not used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, pattern: str, kind: int, block: int = 128) -> Column:
    """All matches with their places in characters, from the lengths of matches and of the gaps between them.

    Places are added up within blocks of matches first and then over the blocks, as appending to one long
    list would copy it each time.
    """
    empty = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.char_length(x["gap"])
        end = begin + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["match"].alias("text"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def join(state: Column, part: Column) -> Column:
        return F.struct((state["at"] + part["at"]).alias("at"), F.array_append(state["parts"], F.struct(
            state["at"].alias("at"), part["spans"].alias("spans"))).alias("parts"))

    def placed(part: Column) -> Column:
        return F.transform(part["spans"], lambda s: F.struct(
            (part["at"] + s["start"]).alias("start"), s["kind"].alias("kind"), (part["at"] + s["end"]).alias("end"), s["text"].alias("text")))

    def all_spans(steps: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / block).cast("int")),
                             lambda i: F.aggregate(F.slice(steps, i * block + 1, F.lit(block)), start, step))
        parts = F.array().cast(f"array<struct<at:bigint,spans:{_SPANS}>>")
        joined = F.aggregate(blocks, F.struct(F.lit(0).cast("long").alias("at"), parts.alias("parts")), join, lambda s: s["parts"])
        return F.filter(F.flatten(F.transform(joined, placed)), lambda x: x["text"].isNotNull())

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    return F.when(text.rlike(pattern), _once(steps, all_spans)).otherwise(empty)


def _too_random(text: Column) -> Column:
    """Probability that an ordinary identifier looks at least as random as ``text``.

    Every sum takes one pass over the characters.
    """
    n = F.char_length(text).cast("double")
    is_hex = text.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    alphabet = F.when(is_hex, 16.0).when(text.rlike("^[A-Z2-7]+$"), 32.0).otherwise(64.0)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))

    # Chi-squared: ordinary strings repeat characters with probability ``same``, well above 1 / alphabet.
    same = F.when(is_hex, 0.14).otherwise(0.065)
    counts = F.transform(F.array(*map(F.lit, _CHARACTERS)), lambda c: (n - F.char_length(F.replace(text, c, F.lit("")))))
    chi = alphabet / n * total(F.transform(counts, lambda k: k * k)) - n
    uniform = (chi - (alphabet * (1 + (n - 1) * same) - n)) / (alphabet * F.sqrt(2 * same * (n - 1) / n))
    # Runs: ordinary strings change between digits, small and capital letters at about every seventh place.
    changes = F.regexp_count(text, F.lit(_CHANGE)).cast("double")
    runs = ((n - 1) * 0.15 - changes) / F.sqrt((n - 1) * 0.15 * 0.85)

    # Serial correlation: neighbours in ordinary strings are alike, at about 0.5; Fisher's transform.
    def correlation(codes: Column) -> Column:
        ends = F.element_at(codes, 1) + F.element_at(codes, -1)
        products = total(F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: a * b))
        sums = F.struct(total(codes).alias("one"), total(F.transform(codes, lambda c: c * c)).alias("two"), products.alias("next"), ends.alias("ends"))
        return _once(sums, lambda s: F.try_divide(
            s["next"] - s["one"] / n * (2 * s["one"] - s["ends"]) + (n - 1) * s["one"] * s["one"] / (n * n), s["two"] - s["one"] * s["one"] / n))

    codes = F.transform(F.split(text, "(?<=.)(?=.)"), lambda c: F.ascii(c).cast("double"))
    r = F.greatest(F.lit(-0.99), F.least(F.lit(0.99), F.coalesce(_once(codes, correlation), F.lit(0.99))))
    serial = (F.atanh(r) - math.atanh(0.5)) * F.sqrt(n - 3)
    z = (uniform + runs + serial) / math.sqrt(3)
    return 1 / (1 + F.exp(-(0.07056 * z * z * z + 1.5976 * z)))  # normal distribution function


def _discoveries(spans: Column, rate: float) -> Column:
    """Those spans whose length-weighted p-values pass the step-up procedure."""
    def judge(mean: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda x: F.struct(
            (_too_random(x["text"]) * mean / (x["end"] - x["start"])).alias("p"), x.alias("span"))))

    def passed(judged: Column) -> Column:
        last = F.array_max(F.transform(judged, lambda x, i: F.when(x["p"] <= rate * (i + 1) / F.size(judged), i + 1).otherwise(0)))
        return F.transform(F.slice(judged, F.lit(1), F.coalesce(last, F.lit(0))), lambda x: x["span"])

    mean = F.aggregate(spans, F.lit(0.0), lambda a, x: a + x["end"] - x["start"]) / F.size(spans)
    return _once(_once(mean, judge), passed)


def scan_secrets(docs: DataFrame, rate: float = 0.001, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in each text.

    Returns one row per input row: the id and ``spans`` (array of ``start``, ``kind``, ``end`` and ``text``;
    places in characters, end exclusive; kinds number ``KINDS``), sorted by place.  Kinds may overlap, but
    random strings are listed only outside known formats.  Null counts as empty.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    assigned = F.filter(_spans(text, ASSIGN, 0), lambda x: F.char_length(F.regexp_extract(x["text"], ASSIGN, 2)) >= 8)
    rows = rows.select("id", F.concat(assigned, _spans(text, ACCESS, 1), _spans(text, HEX, 2)).alias("known"),
                       _spans(text, _RUN, 3).alias("runs"))
    other = F.filter("runs", lambda x: ~F.exists("known", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
    rows = rows.select("id", "known", other.alias("runs"))
    found = F.when(F.size("runs") > 0, _discoveries(F.col("runs"), rate)).otherwise(F.array().cast(_SPANS))
    return rows.select(F.col("id").alias(id_col), F.array_sort(F.concat("known", found)).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats and the places of all."""
    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), x["start"], x["end"])), ",")

    known = F.filter("spans", lambda x: x["kind"] < 3)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
