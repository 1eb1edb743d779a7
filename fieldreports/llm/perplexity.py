"""Quality rules: basic counts, and the perplexity of an n-gram model with bands for each language.

The model is a modified Kneser-Ney model of four bytes.  Bytes are folded to 64 symbols, so a gram is a
24-bit number and the model has a fixed upper size however large the corpus is.  Spark counts the
grams of all texts; the model is kept as sorted arrays of gram numbers with their log-probabilities and is
looked up by binary search.  Texts far above the usual perplexity of their language are noise,
texts far below it are repetitive.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.llm.text import byte_slices, read_table, utf8

_ORDER, _BITS = 4, 6
#: White space 0, letters 1 to 26, digits 27, marks 28 to 31, bytes of other characters 32 to 63.
_FOLD = np.array([
    32 + b % 32 if b > 127 else b % 32 if chr(b).isalpha() else 27 if chr(b).isdigit()
    else 0 if b < 33 else 28 if chr(b) in ".,;:!?'\"-()" else 29 if chr(b) in "#*$%&|<>" else 30
    for b in range(256)
], np.int32)


def grams(data: np.ndarray) -> np.ndarray:
    """Numbers of all runs of four symbols; the last symbol has the lowest bits."""
    s = _FOLD[data]
    return s[:-3] << 18 | s[1:-2] << 12 | s[2:-1] << 6 | s[3:]


def count_grams(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted grams of all texts with their counts; at most 2^24, whatever the input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for data, offsets in byte_slices(batch["text"]):
                if len(data) >= _ORDER:
                    inside = np.ones(len(data) - 3, bool)
                    for k in range(1, _ORDER):  # no gram spans two texts
                        inside[offsets[(offsets >= k) & (offsets - k < len(inside))] - k] = False
                    parts.append(np.unique(grams(data)[inside], return_counts=True))
            if parts:
                keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["gram", "n"])

    got = texts.mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    keys, n = got["gram"].to_numpy(), got["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Sorted arrays of each order from one symbol up: grams, log10 probabilities, contexts, log10 backoff weights."""
    levels = [(keys, counts)]
    for order in range(_ORDER - 1, 0, -1):  # lower orders count the different symbols before a gram
        levels.insert(0, np.unique(levels[0][0] & (1 << _BITS * order) - 1, return_counts=True))
    model, lower = [], None
    for keys, counts in levels:
        n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        off = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])
        contexts, at = np.unique(keys >> _BITS, return_inverse=True)
        totals = np.bincount(at, counts)
        discounts = off[np.minimum(counts, 3)]
        backoff = np.bincount(at, discounts) / totals
        below = 2.0 ** -_BITS if lower is None else 10 ** look_up(model, keys & (1 << _BITS * len(model)) - 1)
        lower = (counts - discounts) / totals[at] + backoff[at] * below
        model.append((keys, np.log10(lower), contexts, np.log10(backoff)))
    return model


def look_up(model: list[tuple[np.ndarray, ...]], found: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's last symbol after the others, backing off to shorter grams."""
    keys, logs, contexts, backoff = model[-1]
    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    result = logs[at]
    missing = np.flatnonzero(keys[at] != found)
    if len(missing):
        rest = found[missing]
        shorter = (look_up(model[:-1], rest & (1 << _BITS * (len(model) - 1)) - 1) if len(model) > 1
                   else np.full(len(rest), -_BITS * np.log10(2)))
        at = np.minimum(np.searchsorted(contexts, rest >> _BITS), len(contexts) - 1)
        result[missing] = shorter + np.where(contexts[at] == rest >> _BITS, backoff[at], 0)
    return result


def basic_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows of three words."""
    words = text.split()
    chars = len(b"".join(words).decode())
    symbols = sum(map(text.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, done = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, done)
                done = i + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def _judge(spark: SparkSession, model: list[tuple[np.ndarray, ...]]) -> Column:
    """UDF: basic counts of a text and its mean log10 probability a byte (null below four bytes)."""
    shared = spark.sparkContext.broadcast(model)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = np.array([basic_counts(t.as_py()) for t in texts], np.int64).reshape(-1, 5)
            means = []
            for data, offsets in byte_slices(texts):
                logs = look_up(shared.value, grams(data)) if len(data) >= _ORDER else np.zeros(0)
                sums = np.concatenate((np.zeros(1), np.cumsum(logs)))
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    means.append((sums[b - 3] - sums[a]) / (b - 3 - a) if b - a >= _ORDER else None)
            yield pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(means, pa.float64())], [*names, "mean_log"])

    return F.arrow_udf(judge, ", ".join(f"{n} long" for n in names) + ", mean_log double").asNondeterministic()


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  least_words: int = 50, width: float = 1.5, least_texts: int = 50) -> DataFrame:
    """Basic counts, perplexity and verdict for each text.

    ``base_failed``: fewer than ``least_words`` words, or more than half of them in repeated windows.
    ``kept``: not failed, and the log-perplexity lies within ``width`` interquartile ranges of the
    quartiles of texts of the same language and size, taken from all that did not fail.  Perplexity varies less
    the longer texts are, so each doubling of the size has a band of its own if it has ``least_texts`` texts, and else
    that of the language.  Returns one row per input row; null counts as empty, and texts of unknown language
    share their bands.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), utf8(text_col).alias("text"))
    keys, counts = count_grams(rows.select("text"))
    judged = rows.select("id", "lang", _judge(docs.sparkSession, kneser_ney(keys, counts))("text").alias("q")) if len(keys) else (
        rows.select("id", "lang", F.expr("named_struct('n_words', 0L, 'word_chars', 0L, 'n_symbols', 0L, 'n_dup_lines', 0L, "
                                         "'n_repeat_words', 0L, 'mean_log', double(null))").alias("q")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judged.select("id", "lang", "q.*").withColumn("base_failed", failed).checkpoint()
    judged = judged.withColumn("doubling", F.floor(F.log2(F.greatest("word_chars", F.lit(1)))))
    quartiles = F.percentile_approx("mean_log", [0.25, 0.75], F.lit(10_000))
    passed, same_lang = judged.where("not base_failed"), F.col("lang").eqNullSafe(F.col("of"))
    by_lang = passed.groupBy(F.col("lang").alias("of")).agg(quartiles.alias("all_sizes"))
    by_size = (passed.groupBy(F.col("lang").alias("of"), F.col("doubling").alias("size")).agg(quartiles.alias("one_size"), F.count("*").alias("texts"))
               .where(F.col("texts") >= least_texts))
    bands = F.coalesce("one_size", "all_sizes")
    margin = width * F.greatest(bands[1] - bands[0], F.lit(0.002))
    within = F.col("mean_log").between(bands[0] - margin, bands[1] + margin)
    judged = (judged.join(F.broadcast(by_lang), same_lang, "left").drop("of")
              .join(F.broadcast(by_size), same_lang & (F.col("doubling") == F.col("size")), "left"))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
        F.pow(F.lit(10.0), -F.col("mean_log")).alias("perplexity"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
