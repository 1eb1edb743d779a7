"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three letters.  Document frequencies come from
all training texts.  The weights are learned with follow-the-regularised-leader, whose L1 penalty
keeps most of them at zero and whose L2 penalty keeps the rest small, and a temperature fitted on texts
set aside turns the scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.llm.text import fold, read_table, utf8

_BUCKETS = 1 << 16
#: Language of texts without letters.
UNKNOWN = "und"


def ngrams(text: str) -> np.ndarray:
    """Buckets of all n-grams of one to three characters; other characters than letters count as one gap."""
    letters = "".join([c if c.isalpha() else " " for c in text]) if not text.isascii() else text.translate(_GAPS)
    words = " ".join(letters.lower().split())
    if not words:
        return np.zeros(0, np.uint16)
    c = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32)
    pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + c[2:]
    grams = np.concatenate((c[1:-1], pairs, triples)) * np.uint32(0xC2B2AE35)
    return ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16)).astype(np.uint16)


_GAPS = {i: " " for i in range(128) if not chr(i).isalpha()}


@dataclass
class LanguageModel:
    """``weights`` has a row for each bucket, inverse document frequency included, and a column for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts; one small array a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(_BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen = np.zeros(_BUCKETS, bool)
                seen[ngrams(text.as_py().decode())] = True
                total += seen
                n += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(total[at], n))], ["bucket", "n"])

    got = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(got["bucket"].to_pylist(), got["n"].to_pylist()))
    texts_seen = found.pop(-1, 0)
    df = np.zeros(_BUCKETS)
    df[list(found)] = list(found.values())
    return df, texts_seen


def _learn(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int, l1: float, l2: float,
           rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader, example by example; the last row is the bias."""
    z, n = np.zeros((_BUCKETS + 1, classes)), np.zeros((_BUCKETS + 1, classes))

    def leader(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    random = np.random.default_rng(5)
    for _ in range(passes):
        for i in random.permutation(len(examples)):
            at, value, label = examples[i]
            w = leader(at)
            p = _softmax(value @ w)
            p[label] -= 1
            g = value[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = leader(slice(None))
    return w[:-1], w[-1]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 4000, passes: int = 3,
          l1: float = 0.02, l2: float = 0.1, rate: float = 0.5) -> LanguageModel | None:
    """Learn from rows with a language; None if there are none.

    Document frequencies cover every row.  The weights are fitted on a seeded sample of about ``sample``
    rows, spread evenly over the languages, a fifth of which only serves the calibration.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(utf8(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = dict(rows.groupBy("lang").count().collect())
    if not counts:
        return None
    languages = sorted(counts)
    df, total = _document_frequencies(rows.select("text"))
    idf = np.log((1 + total) / (1 + df)) + 1
    share = F.create_map(*[F.lit(x) for k, v in counts.items() for x in (k, min(1.0, sample / len(counts) / v))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(ngrams(t.as_py().decode()), return_counts=True) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([a.astype("<i4").tobytes() for a, _ in found], pa.binary()),
                 pa.array([c.astype("<i4").tobytes() for _, c in found], pa.binary())], ["lang", "at", "n"])

    drawn = rows.where(draw < share[F.col("lang")]).mapInArrow(vectors, "lang string, at binary, n binary").toArrow()
    examples = []
    for lang, at, n in sorted(zip(*(drawn[c].to_pylist() for c in drawn.column_names))):
        if at:
            at, n = np.frombuffer(at, "<i4"), np.frombuffer(n, "<i4")
            examples.append((np.append(at, _BUCKETS), np.append(_scale(n / n.sum() * idf[at]), 1.0), languages.index(lang)))
    if not examples:
        return None
    np.random.default_rng(3).shuffle(examples)
    held = examples[: len(examples) // 5] or examples
    weights, bias = _learn(examples[len(examples) // 5:], len(languages), passes, l1, l2, rate)
    scores = np.array([v[:-1] @ weights[a[:-1]] + bias for a, v, _ in held])
    labels = np.array([label for *_, label in held])
    losses = {t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
              for t in np.geomspace(0.05, 20, 60)}
    return LanguageModel(languages, (_scale(idf)[:, None] * weights).astype(np.float32), bias, min(losses, key=losses.get))


def _scale(x: np.ndarray) -> np.ndarray:
    """Term frequencies are shares of a text; this brings the features near one."""
    return 100 * x


def predictor(spark: SparkSession, model: LanguageModel | None) -> Column:
    """UDF: UTF-8 text to its language and the probability of that language."""
    shared = spark.sparkContext.broadcast(None if model is None else (model.languages, model.weights, model.bias, model.temperature))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, weights, bias, temperature = shared.value or ([], None, None, None)
        for texts in batches:
            found, sure = [], []
            for text in texts:
                grams = ngrams(text.as_py().decode()) if languages else ()
                if not len(grams):
                    found.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                total = sum((weights[grams[k: k + 100_000]].sum(axis=0, dtype=float) for k in range(0, len(grams), 100_000)))
                p = _softmax((total / len(grams) + bias) / temperature)
                found.append(languages[int(p.argmax())])
                sure.append(float(p.max()))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(sure, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()


def _model(docs: DataFrame) -> LanguageModel | None:
    return train(docs.where(fold() != 0))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four of five folds.

    A text without letters, or a table without any known language, gives ``und`` with score 0.
    """
    docs = read_table(spark, data_dir, "documents")
    predict = predictor(spark, _model(docs))
    return (docs.select("doc_id", (fold() == 0).alias("held_out"), predict(utf8()).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))


def with_known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without texts that have no letters or whose language is less than ``least`` sure, in the same columns."""
    predict = predictor(docs.sparkSession, _model(docs))
    judged = docs.withColumn("_language", predict(utf8()))
    return judged.where((F.col("_language.lang") != UNKNOWN) & (F.col("_language.score") >= least)).select(*docs.columns)
