"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import os

import numpy as np

from corpus_pipeline import STAGES, run
from fieldreports.llm.bpe import load_ranks
from tests.conftest import folder


def test_pipeline(spark):
    docs = spark.read.parquet(f"{folder('sf0.001')}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder("sf0.001")).checkpoint()
        assert docs.columns == columns and docs.count() > 0, name
        if name != "mix":
            assert docs.count() <= before
            before = docs.count()
    assert run(spark, folder("sf0.001")).count() == docs.count()


def test_token_ids_spell_the_texts(spark):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", "rb") as file:
        token = {rank: piece for piece, rank in load_ranks(file.read()).items()}
    docs = spark.read.parquet(f"{folder('sf0.001')}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = dict(STAGES)["tokens"](spark, docs, folder("sf0.001")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.n_tokens and b"".join(map(token.get, ids)).decode() == texts[r.doc_id]
