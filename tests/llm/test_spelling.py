"""Spelling variants against a plain search through all pairs."""

from __future__ import annotations

import random
from collections import Counter

from fieldreports.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def made_up_words():
    """Crowded words over few letters, repeated letters, accents, characters beyond 16 bits and a long word."""
    chance = random.Random(8)
    words = {"".join(chance.choices("abé", k=chance.randint(5, 8))) for _ in range(500)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "\U0001f600bcde", "\U0001f600bcdé", "bcde\U0001f600", "x" * 3000, "x" * 2999 + "y", "alone"}
    return {w: chance.choice([3, 3, 5, 6, 12, 40]) for w in sorted(words)}


def test_variants(spark):
    counts = made_up_words()
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.spelling_variants(table).collect()
    assert {tuple(r) for r in found} == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(found) == len(counts)
    pairs = Counter((r.word, r.near) for r in spelling.near_words(table, block=60).collect())  # groups in several blocks
    assert pairs == Counter((w, v) for w, vs in near.items() for v in vs)


def test_vocabulary(spark):
    texts = [(1, "Étude étude, ÉTUDE Hello hello-HELLO"), (2, None), (3, ""), (3, "hello it it it it"), (None, "naïve"), (3, "Étude")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, word string, n int")
    words = spelling.words_of(docs)
    assert sorted(r.word for r in words.where("doc_id = 1").collect()) == sorted(["Étude", "étude", "Étude", "hello", "hello", "hello"])
    assert {tuple(r) for r in spelling.vocabulary(words).collect()} == {("hello", 4), ("Étude", 3)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
