"""Grouping spelling variants: words one edit apart, found with an FM-index over the vocabulary.

If two words differ by one inserted, deleted or replaced character, they share the first or the second half of
either of them.  The search scheme follows from that: match one half exactly, then extend across the other and
allow one error there.  The index has both directions, as a word's first half is matched from its
beginning and its second half from its end.

A search never leaves the words that share the two characters it begins with, so the vocabulary is cut into
groups by those characters, each with an index of its own.  Groups too large for one task are cut into blocks
of words, and every block of searches visits every block of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTERS = "A-Za-zÀ-ÿ"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of letters in every text (``doc_id``, ``word``), with A-Z in lower case.  Null has none."""
    runs = F.regexp_extract_all(F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                F.lit(f"[{_LETTERS}]+"), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Distinct words of at least ``min_length`` characters with their counts ``n``, if at least ``min_count``."""
    long_enough = words.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class Index:
    """FM-index over words that stand between delimiters; patterns are matched from their last character on.

    A pattern's matches are the rows ``low`` to ``high`` of the sorted suffixes.  Ranks come from one bit
    vector for each character, with counts every 64 rows.
    """

    def __init__(self, text: np.ndarray, characters: int):
        """``text``: codes below ``characters``, with a 0 before, between and after the words."""
        n = len(text)
        ends = text == 0
        self.words = int(ends.sum()) - 1
        rank = np.where(ends, np.cumsum(ends) - 1, text + self.words)  # delimiters differ from one another
        reach = 1
        while True:
            key = rank * (n + self.words + characters)
            key[:-reach] += rank[reach:] + 1
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1:
                break
            reach *= 2
        before = text[order - 1]
        self.rows = n
        self.stride = n // 64 + 1
        bits = np.zeros((characters, self.stride * 64), bool)
        bits[before, np.arange(n)] = True
        bits = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(bits).astype(np.int32)
        self.bits, self.ones = bits.ravel(), (np.cumsum(ones, axis=1, dtype=np.int32) - ones).ravel()
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=characters))])[:-1]
        starts = order[before == 0]
        self.word_at = (np.cumsum(ends) - 1)[starts - 1]  # word that begins at the k-th row after a delimiter

    def rank(self, character: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``character`` precedes the suffixes above ``row``."""
        at = character * self.stride + (row >> 6)
        mask = (np.uint64(1) << (row & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones[at] + np.bitwise_count(self.bits[at] & mask)

    def extend(self, character: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the patterns with ``character`` put before them."""
        first = self.first[character]
        return first + self.rank(character, low), first + self.rank(character, high)


def one_edit_apart(index: Index, characters: int, last: np.ndarray, length: np.ndarray, codes: np.ndarray,
                   exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (search, word of the index) that differ by one edit before the last ``exact`` characters.

    Search i looks for the ``length[i]`` codes that end at ``codes[last[i]]``.
    """
    searches, found = [], []
    none = np.zeros(0, np.int64)
    erred = [none, none, none, none]  # search, characters matched, low, high: an error is behind them
    who = np.arange(len(last))
    low, high = np.zeros(len(last), np.int64), np.full(len(last), index.words + 1)
    letters = np.arange(1, characters)
    done = 0
    while len(who) or len(erred[0]):
        branch = who[done >= exact[who]]
        branches = [erred]
        if len(branch):
            a, b = low[branch], high[branch]
            open_ = done < length[branch]
            here = np.where(open_, codes[last[branch] - np.where(open_, done, 0)], 0)
            to_low, to_high = index.extend(letters, a[:, None], b[:, None])
            which, letter = np.nonzero((to_low < to_high) & (letters != here[:, None]))
            to_low, to_high, other = to_low[which, letter], to_high[which, letter], branch[which]
            branches.append([other, np.full(len(other), done), to_low, to_high])  # one more in the word
            more = open_[which]
            branches.append([other[more], np.full(more.sum(), done + 1), to_low[more], to_high[more]])  # replaced
            branches.append([branch[open_], np.full(open_.sum(), done + 1), a[open_], b[open_]])  # one less in the word
        search, matched, a, b = map(np.concatenate, zip(*branches))
        over = matched == length[search]
        at, to = index.rank(0, a[over]), index.rank(0, b[over])
        hit = at < to
        searches.append(search[over][hit])
        found.append(index.word_at[at[hit]])
        search, matched, a, b = search[~over], matched[~over], a[~over], b[~over]
        a, b = index.extend(codes[last[search] - matched], a, b)
        alive = a < b
        erred = [search[alive], matched[alive] + 1, a[alive], b[alive]]
        who = who[done < length[who]]
        if len(who):
            low[who], high[who] = index.extend(codes[last[who] - done], low[who], high[who])
            who = who[low[who] < high[who]]
        done += 1
    pairs = np.unique(np.concatenate(searches) * (index.words + 1) + np.concatenate(found))
    return pairs // (index.words + 1), pairs % (index.words + 1)


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, a 0 before, between and after them, and where each word's last one is."""
    text = np.frombuffer(("\0" + "\0".join(words.to_pylist()) + "\0").encode("utf-32-le"), np.uint32)
    return text, np.flatnonzero(text == 0)[1:] - 1


def _match_group(group: pa.Table) -> pa.Table:
    """Index the words of a group and let its searches run in slices."""
    group = group.combine_chunks()
    known, asking = group.filter(pc.invert(group["asks"])), group.filter(group["asks"])
    text, _ = _code_points(known["side"])
    codes, last = _code_points(asking["side"])
    points = np.unique(np.concatenate([text, codes]))
    index, codes = Index(np.searchsorted(points, text), len(points)), np.searchsorted(points, codes)
    length, exact = np.diff(last, prepend=-1) - 1, asking["exact"].to_numpy()
    pairs = [(np.zeros(0, np.int64),) * 2]
    for at in range(0, len(last), 2048):
        part = slice(at, at + 2048)
        search, word = one_edit_apart(index, len(points), last[part], length[part], codes, exact[part])
        pairs.append((search + at, word))
    search, word = map(np.concatenate, zip(*pairs))
    found = [group["from"].take(np.zeros(len(word), np.int64)), asking["word"].take(search), known["word"].take(word), known["n"].take(word)]
    return pa.table(found, names=["from", "word", "near", "near_n"])


def near_words(words: DataFrame, block: int = 1 << 15) -> DataFrame:
    """All pairs of ``words`` (``word``, distinct and of four characters at least, and ``n``) one edit apart.

    Returns ``word``, ``near`` and ``near_n``, each pair in both directions.  A group is one task's work and
    has at most about twice ``block`` words.  The number of near words is bounded by a word's length and the alphabet.
    """
    half = F.floor(F.char_length("word") / 2).cast("int")
    sides = F.array(F.struct(F.lit(0).alias("from"), F.reverse("word").alias("side"), half.alias("exact")),
                    F.struct(F.lit(1).alias("from"), F.col("word").alias("side"), (F.char_length("word") - half).alias("exact")))
    rows = words.select("word", "n", F.inline(sides)).withColumn("key", F.concat("from", F.right("side", F.lit(2))))
    # One row for each pair of characters and direction, so its size is bounded by the alphabet's.
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    small = words.count() // block + 1
    rows = rows.join(F.broadcast(sizes), "key").withColumn(
        "group", F.when(F.col("blocks") > 1, F.col("key")).otherwise(F.concat("from", F.pmod(F.xxhash64("key"), F.lit(small)))))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    known = rows.select("*", own.alias("i"), F.explode(all_blocks).alias("j"), F.lit(False).alias("asks"))
    asking = rows.select("*", F.explode(all_blocks).alias("i"), own.alias("j"), F.lit(True).alias("asks"))
    columns = ["group", "i", "j", "from", "asks", "word", "side", "exact", "n"]
    pairs = known.select(columns).union(asking.select(columns)).groupBy("group", "i", "j", "from").applyInArrow(
        _match_group, "from int, word string, near string, near_n long")
    # What shares the first half was found from that side already.
    again = (F.col("from") == 1) & F.expr("startswith(near, left(word, floor(char_length(word) / 2)))")
    return pairs.where(~again).select("word", "near", "near_n")


def spelling_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """Group the words of a vocabulary (``word``, ``n``) under their most frequent spellings.

    ``form`` is the most frequent near word (ties: the smallest), if it occurs at least ``factor`` times as often as
    the word itself; ``root`` is where following the forms ends.  Also returns ``n``, ``n_near`` and ``form_n``.
    A word without near words, or without a more frequent one, is its own root.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    usual = -F.col("best.minus") >= factor * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.minus")).alias("form_n")).checkpoint()
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps taken, and counts at least double with each step
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
