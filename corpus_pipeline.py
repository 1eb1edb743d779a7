"""A training corpus from raw documents, in five stages.

Documents without a recognisable language go first, then exact and near copies; what remains is mixed by
source and turned into token ids.  Each stage is written as Parquet and read again by the next, so
a lost executor or a restart costs one stage at most.

    from corpus_pipeline import run
    tokens = run(spark, "/shared/inputs")
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.llm.bpe import tokenize
from fieldreports.llm.exact_duplicates import without_exact_duplicates
from fieldreports.llm.language import with_known_language
from fieldreports.llm.mixing import mixed
from fieldreports.llm.near_duplicates import without_near_duplicates
from fieldreports.llm.text import read_table
from fieldreports.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return with_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (packed, four bytes each) with their count and digests.

    The vocabulary's folder is named by ``TOKENIZER_DIR``.
    """
    encoded = tokenize(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``.

    Stages are written to a new folder beside the session's checkpoints.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
