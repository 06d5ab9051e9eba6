"""Grouping of spelling variants: each word is led to the far more frequent word that it is one letter away from.

Words one letter apart are found with a bit-sliced position index.  For a block of
words it holds, for each position and letter, the set of words with that letter
there, as the bits of one integer.  A word is looked up letter by letter.  Four such
sets are carried along: words that agree so far, and words with one letter replaced,
added or left out, whose letters are read at the same, the next or the previous
position.  Each step treats the whole block at once.

Two words one letter apart agree in their first or in their last half.  Only words
that share a half are indexed together, and a half that very many words share is
split into several blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settle

SHORTEST, FEWEST = 6, 5  # letters and occurrences of the words considered
TIMES = 5  # a form is at least this many times as frequent as its variant
BLOCK = 4096  # words in one index
HELD_WORDS = 500_000  # distinct words that a counting task holds before it passes them on
#: Runs of A-Z, a-z and the letters from U+00C0 to U+00FF, in UTF-8.
RUNS = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs, A-Z read as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def hand_over() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()).cast(pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(RUNS.findall(text.encode().lower()))  # bytes.lower changes A-Z only
                if len(held) > HELD_WORDS:
                    yield hand_over()
        yield hand_over()

    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """The sets of words with a given letter at a given position, each set an integer with one bit per word."""

    def __init__(self, words: list[str]) -> None:
        self.every = (1 << len(words)) - 1
        self.letters: list[dict[str, int]] = [{} for _ in range(max(map(len, words), default=0) + 2)]
        self.lengths: dict[int, int] = {}
        for k, word in enumerate(words):
            bit = 1 << k
            self.lengths[len(word)] = self.lengths.get(len(word), 0) | bit
            for at, letter in zip(self.letters, word, strict=False):
                at[letter] = at.get(letter, 0) | bit

    def one_letter_apart(self, word: str, agreed: int = 0, unlike: int = 0) -> int:
        """Words that become ``word`` by replacing, adding or removing one letter.

        The first ``agreed`` letters are known to be common to all.  Words that have
        the first ``unlike`` letters of ``word`` are left out, if that is not 0.
        """
        same, replaced, longer, shorter, known = self.every, 0, 0, 0, 0
        for k in range(agreed, len(word)):
            letter = word[k]
            here = self.letters[k].get(letter, 0) if k < len(self.letters) else 0
            replaced = replaced & here | same
            longer = (longer | same) & (self.letters[k + 1].get(letter, 0) if k + 1 < len(self.letters) else 0)
            shorter = (shorter & self.letters[k - 1].get(letter, 0) if k and k <= len(self.letters) else 0) | same
            same &= here
            if k + 1 == unlike:
                known = same
        size, lengths = len(word), self.lengths
        return (replaced & ~same & lengths.get(size, 0) | (longer | same) & lengths.get(size + 1, 0) | shorter & lengths.get(size - 1, 0)) & ~known


def _shared_halves(words: DataFrame) -> DataFrame:
    """Each word once for every half by which a near word can be found.

    Halves are cut by the length ``short`` of the shorter of two near words: its own
    length, or one less.  ``key`` names the half, and ``cut`` its end from the left.
    """
    size = F.length("word")
    keys = []
    for short in (size, size - 1):
        cut = F.floor(short / 2).cast("int")
        keys += [F.struct(F.concat_ws(" ", short, F.lit(name), half).alias("key"), short.alias("short"), cut.alias("cut"), F.lit(name == "first").alias("first"))
                 for name, half in (("first", F.substring("word", F.lit(1), cut)), ("last", F.substring("word", size - short + cut + 1, size)))]
    return words.select("word", "n", F.explode(F.array(*keys)).alias("x")).select("x.*", "word", "n").where(F.col("short") >= SHORTEST)


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near words: their number and the most frequent one.

    ``words`` has distinct ``word`` with ``n``.  Returns ``word, n_near, best_n, best``;
    of equally frequent near words the first in code-point order is ``best``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, block in groupby(rows, itemgetter(0, 1)):
            names, counts, index, waiting = [], [], None, []
            for row in block:
                _, _, guest, short, cut, first, word, n = row
                if not guest:  # the block's own words come before those that only look for near words
                    names.append(word)
                    counts.append(n)
                    waiting.append(row)
                    continue
                if index is None:
                    index = PositionIndex(names)
                    found += _matches(index, names, counts, waiting)
                    waiting = []
                found += _matches(index, names, counts, [row])
            if waiting and len(names) > 1:
                found += _matches(PositionIndex(names), names, counts, waiting)
            if len(found) > 10_000:
                yield _as_batch(found)
                found = []
        yield _as_batch(found)

    halves = _shared_halves(words)
    crowded = halves.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = halves.join(crowded, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    guest = F.col("block") != F.pmod(F.xxhash64("word"), F.col("blocks"))
    dealt = dealt.select("key", "block", guest.alias("guest"), "short", "cut", "first", "word", "n")
    found = dealt.repartition("key", "block").sortWithinPartitions("key", "block", "guest").mapInArrow(search, "word string, near long, rank long, best string")
    best = F.min(F.struct("rank", "best"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("x")).select("word", "n_near", (-F.col("x.rank")).alias("best_n"), F.col("x.best").alias("best"))


def _matches(index: PositionIndex, names: list[str], counts: list[int], rows: list[tuple]) -> Iterator[tuple[str, int, int, str]]:
    """Near words of each row's word in one block: their number, and the best as its negative count and name."""
    for _, _, _, short, cut, first, word, _ in rows:
        near = index.one_letter_apart(word, agreed=cut) if first else index.one_letter_apart(word, unlike=cut)
        if len(word) == short + 1:  # pairs of this length are found by their own halves
            near &= index.lengths.get(short, 0)
        if near:
            hits = []
            while near:
                k = near.bit_length() - 1
                hits.append((-counts[k], names[k]))
                near ^= 1 << k
            yield word, len(hits), *min(hits)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], ["word", "near", "rank", "best"])


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word: ``word`` and the ``root`` at the end.

    Every round doubles the steps taken, so the rounds grow with the logarithm of
    the longest chain.  Chains have no loops, as a form is more frequent than its word.
    """
    reached = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = settle(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not reached.where("moved").limit(1).count():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The words of all texts, each with the form it is probably a variant of.

    Words are runs of Latin letters with A-Z read as a-z, of at least ``SHORTEST``
    letters and ``FEWEST`` occurrences.  Returns one row per word: ``word``, ``form``
    (its most frequent near word, if at least ``TIMES`` times as frequent, else null),
    ``root`` (the last form reached from it, or the word), ``n``, ``n_near`` (how many
    words are one letter away) and ``form_n``.  Null and empty texts have no words,
    repeated rows count as often as they stand there, and other columns are not read.
    """
    words = settle(count_words(docs, text_col).where((F.col("n") >= FEWEST) & (F.length("word") >= SHORTEST)))
    far_more = F.col("best_n") >= TIMES * F.col("n")
    known = settle(words.join(near_words(words), "word", "left").select(
        "word", F.when(far_more, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(far_more, F.col("best_n")).alias("form_n")))
    return known.join(last_forms(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
