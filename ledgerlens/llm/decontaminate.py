"""Benchmark decontamination by latent semantic retrieval.

Documents and benchmark items are cut into overlapping passages and described by
TF-IDF over the benchmark's words, with frequencies counted in all passages.  A
randomised SVD gives a latent space: every task multiplies its part of the matrix with
random vectors, and only the sums, one row per benchmark word, are brought together.
The space is fitted on all passages, and all are searched.  Passages
near an item in that space are candidates.  An item of few or frequent words weighs
so little that a passage can hold it and still lie far away; such passages are
candidates too.  Longest common subsequences of words settle them; where an
item is only partly there, its answer must be too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, settle, texts_by_id
from .textscan import byte_class, byte_runs, joined_ranges, word_hashes

STRIDE = 32  # a passage is two strides of words
RANK = 128
NEAR = 0.15  # cosine from which a passage is a candidate
HELD = 0.5  # part of an item's weight that a passage with most of the item has; where even that gives no cosine of NEAR, words decide
WHOLE, PART = 0.85, 0.6  # share of an item's words found in order: enough alone, or enough together with the answer
ANSWER_SHARE = 0.8
ITEMS_AT_ONCE = 5000
USUAL = 1024  # terms whose weights are kept as a full matrix

_LETTERS = byte_class((0, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_LETTERS[0x41:0x5B] = True


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a machine word of ``a`` at a time."""
    places: dict[int, int] = {}
    for k, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << k
    full = (1 << len(a)) - 1
    free = full
    for x in b:
        met = free & places.get(x, 0)
        free = ((free + met) | (free - met)) & full
    return len(a) - free.bit_count()


class Terms:
    """Finds the benchmark's words among word hashes."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.unique(words)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.words >> np.uint64(44)] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the benchmark's words, and which word stands there."""
        at = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        term = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        hit = self.words[term] == hashes[at]
        return at[hit], term[hit]

    def passages(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct ``(passage, term)`` pairs and their counts, and each text's first passage."""
        at, term = self.places(hashes)
        begin = np.concatenate([[0], np.cumsum(np.maximum(1, -(-np.diff(first) // STRIDE)))])
        text = np.searchsorted(first, at, "right") - 1
        step = (at - first[text]) // STRIDE
        passage = np.concatenate([begin[text] + step, (begin[text] + step - 1)[step > 0]])
        pairs, times = np.unique(passage * len(self.words) + np.concatenate([term, term[step > 0]]), return_counts=True)
        return pairs // len(self.words), pairs % len(self.words), times, begin


def unit_rows(passage: np.ndarray, term: np.ndarray, times: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF weights with unit length per passage: row number, weight, each row's passage, and its length before."""
    weight = (1 + np.log(times)) * idf[term]
    first = np.diff(passage, prepend=-1) > 0
    row = np.cumsum(first) - 1
    length = np.sqrt(np.bincount(row, weight ** 2))
    return row, weight / length[row], passage[first], length


class Weights:
    """Passages' weights by term: the columns of the most usual terms as a full matrix, the rest entry by entry.

    Few terms make up most entries, and a full matrix is multiplied many times faster.
    """

    def __init__(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, usual: np.ndarray) -> None:
        self.usual = usual
        column = np.full(max(usual.max(initial=0), term.max(initial=0)) + 1, -1)
        column[usual] = np.arange(len(usual))
        column, weight = column[term], weight.astype(np.float32)
        full = column >= 0
        self.full = np.zeros((row[-1] + 1 if len(row) else 0, len(usual)), np.float32)
        self.full[row[full], column[full]] = weight[full]
        self.row, self.term, self.weight = row[~full], term[~full], weight[~full, None]

    def project(self, basis: np.ndarray) -> np.ndarray:
        """The passages' rows times ``basis``, which has a row for each term."""
        out = self.full @ basis[self.usual]
        _add_runs(out, self.row, basis[self.term] * self.weight)
        return out

    def add_back(self, points: np.ndarray, total: np.ndarray) -> None:
        """Add each term's weights times the passages' ``points`` to the term's row of ``total``."""
        total[self.usual] += self.full.T @ points
        order = np.argsort(self.term, kind="stable")
        _add_runs(total, self.term[order], (points[self.row] * self.weight)[order])


def _add_runs(total: np.ndarray, at: np.ndarray, parts: np.ndarray) -> None:
    """Add each of ``parts`` to row ``at`` of ``total``; equal neighbours in ``at`` are summed first."""
    if len(at):
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        total[at[starts]] += np.add.reduceat(parts, starts, axis=0)


def rare_words(wanted: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """For each term, one bit per item: set for the item's rarest words, of which a text with ``PART`` of its words has at least one."""
    marks = np.zeros((len(idf), -(-len(wanted) // 64)), np.uint64)
    for k, terms in enumerate(wanted):
        missing = len(terms) - int(np.ceil(PART * len(terms) - 1e-9))
        marks[terms[np.argsort(-idf[terms], kind="stable")[:missing + 1]], k // 64] |= np.uint64(1 << k % 64)
    return marks


def near_rare_words(at: np.ndarray, term: np.ndarray, first: np.ndarray, begin: np.ndarray, marks: np.ndarray, reach: int) -> np.ndarray:
    """For each passage, the ``marks`` of all terms in it and ``reach`` strides around it."""
    marked = marks.any(axis=1)[term]
    at, term = at[marked], term[marked]
    text = np.searchsorted(first, at, "right") - 1
    cell = begin[text] + (at - first[text]) // STRIDE
    cells = np.zeros((begin[-1], marks.shape[1]), np.uint64)
    opens = np.flatnonzero(np.diff(cell, prepend=-1))
    if len(opens):
        cells[cell[opens]] = np.bitwise_or.reduceat(marks[term], opens, axis=0)
    around = cells.copy()
    for k in range(1, min(reach + 2, len(cells))):
        around[:-k] |= cells[k:]
        around[k:] |= cells[:-k]
    return around


def words_met(term: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, n_terms: int) -> np.ndarray:
    """How many of the distinct terms ``wanted`` stand in each range ``term[low:high]``; 64 of them at a time, as bits."""
    sizes = high - low
    if sizes.sum() < len(term):  # a few ranges only
        term, high = term[joined_ranges(low, sizes)], np.cumsum(sizes)
        low = high - sizes
    met = np.zeros(len(low), np.int64)
    ends = np.stack([low, high], axis=1).ravel()
    for k in range(0, len(wanted), 64):
        bit = np.zeros(n_terms, np.uint64)
        bit[wanted[k:k + 64]] = np.uint64(1) << np.arange(len(wanted[k:k + 64]), dtype=np.uint64)
        met += np.bitwise_count(np.bitwise_or.reduceat(np.append(bit[term], np.uint64(0)), ends)[::2])
    return np.where(high > low, met, 0)


def latent_basis(texts: DataFrame, terms: Terms, items: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inverse document frequencies, the leading right singular vectors of all passages, and the most usual terms."""
    spark = texts.sparkSession
    shared, n = spark.sparkContext.broadcast(terms), len(terms.words)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n + 1, np.int64)
        for batch in batches:
            for _, _, raw, offsets in byte_runs(batch.column("text")):
                _, term, _, begin = shared.value.passages(*word_hashes(raw, offsets, _LETTERS))
                seen += np.bincount(np.append(term, n), np.append(np.ones(len(term)), begin[-1]), n + 1).astype(np.int64)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["term", "n"])

    counts = texts.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(n + 1)
    seen[counts["term"].to_numpy()] = counts["n"].to_numpy()
    idf = np.log((2 + seen[-1]) / (1 + seen[:-1]))  # above 0 even for a word of every passage, so every item has a direction
    usual = np.argsort(-seen[:-1], kind="stable")[:USUAL]
    rank = min(RANK, n)
    noise = np.random.default_rng(1).standard_normal((n, rank)).astype(np.float32)
    model = spark.sparkContext.broadcast((idf, noise, usual))

    def add(total: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> None:
        idf, noise, usual = model.value
        passage, term, times, _ = shared.value.passages(hashes, first)
        row, weight, _, _ = unit_rows(passage, term, times, idf)
        weights = Weights(row, term, weight, usual)
        weights.add_back(weights.project(noise), total)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, rank), np.float32)
        for batch in batches:
            for _, _, raw, offsets in byte_runs(batch.column("text")):
                add(total, *word_hashes(raw, offsets, _LETTERS))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([x.tobytes() for x in total[used]], pa.binary())], ["term", "part"])

    def total_row(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["part"].to_pylist()), np.float32).reshape(-1, rank)
        return pa.table({"term": table["term"][:1], "part": pa.array([rows.sum(axis=0).tobytes()], pa.binary())})

    summed = texts.select("text").mapInArrow(sketch, "term long, part binary").groupBy("term").applyInArrow(total_row, "term long, part binary").toArrow()
    image = np.zeros((n, rank), np.float32)
    if len(summed):
        image[summed["term"].to_numpy()] = np.frombuffer(b"".join(summed["part"].to_pylist()), np.float32).reshape(-1, rank)
    add(image, *items)  # the items are passages too, so each has a place in the space
    return idf, np.linalg.svd(image, full_matrices=False)[0].astype(np.float32), usual


def find_leaks(docs: DataFrame, benchmark: DataFrame, answer_col: str | None = None) -> DataFrame:
    """Documents that hold a benchmark item, or most of one together with its answer.

    ``benchmark`` has ``item_id``, ``text`` and perhaps a column with the answer;
    without one the last quarter of an item's words is its answer.  Returns
    one row per document and item: ``doc_id, item_id, cosine, share`` (of
    the item's words, found in order) and ``first_word``, the start of the
    best passage.  Items are searched for in blocks, so a benchmark may be of any
    size.  Items and documents without words match nothing; repeated rows give
    one result; other columns are not read.
    """
    texts = texts_by_id(docs)
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"), answer.alias("answer"))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(-(-max(1, items.count()) // ITEMS_AT_ONCE))))
    found = None
    for block in sorted(r[0] for r in items.select("block").distinct().collect()):
        part = _search(texts, items.where(F.col("block") == block).toArrow())
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], _FOUND)
    best = F.max(F.struct("share", "cosine", (-F.col("first_word")).alias("before"))).alias("best")
    return settle(found).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.cosine", "best.share", (-F.col("best.before")).alias("first_word"))


_FOUND = "doc_id long, item_id long, cosine double, share double, first_word long"


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [word_hashes(raw, offsets, _LETTERS) for _, _, raw, offsets in byte_runs(texts, 1 << 40)]
    return parts[0] if parts else (np.zeros(0, np.uint64), np.zeros(1, np.int64))


def _search(texts: DataFrame, items: pa.Table) -> DataFrame:
    """Leaks of one block of items."""
    hashes, first = _hashes(items["text"])
    if not len(hashes):
        return texts.sparkSession.createDataFrame([], _FOUND)
    words = [hashes[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
    given, at = _hashes(items["answer"].fill_null(""))
    answers = [given[a:b].tolist() or w[-(-3 * len(w) // 4):] for a, b, w in zip(at[:-1], at[1:], words, strict=True)]
    terms = Terms(hashes)
    idf, basis, usual = latent_basis(texts, terms, (hashes, first))
    passage, term, times, begin = terms.passages(hashes, first)
    row, weight, which, length = unit_rows(passage, term, times, idf)
    queries = Weights(row, term, weight, usual).project(basis)
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    owner = np.searchsorted(begin, which, "right") - 1
    heaviest = np.zeros(len(words))
    np.maximum.at(heaviest, owner, length)
    model = texts.sparkSession.sparkContext.broadcast((terms, idf, basis, usual, queries, owner, heaviest[owner], words, answers, items["item_id"].to_pylist()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, idf, basis, usual, queries, owner, heaviest, words, answers, names = model.value
        own = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.array([len(w) for w in words])
        wanted = [np.searchsorted(terms.words, np.unique(np.array(w, np.uint64))) for w in words]
        rare, reach = rare_words([wanted[k] for k in owner[own]], idf), -(-int(sizes.max()) // STRIDE)
        for batch in batches:
            ids, out = batch.column("doc_id").to_pylist(), []
            for low, _, raw, offsets in byte_runs(batch.column("text")):
                hashes, first = word_hashes(raw, offsets, _LETTERS)
                passage, term, times, begin = terms.passages(hashes, first)
                row, weight, which, length = unit_rows(passage, term, times, idf)
                points = Weights(row, term, weight, usual).project(basis)
                near = points @ queries.T / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
                chosen = np.logical_or.reduceat(((near >= NEAR) | (HELD * heaviest < NEAR * length[:, None])).T, own)
                text = np.searchsorted(begin, which, "right") - 1
                start = first[text] + (which - begin[text]) * STRIDE
                at, term = terms.places(hashes)
                held = near_rare_words(at, term, first, begin, rare, reach)[which]  # without a rare word, most of an item can't be there
                chosen &= np.unpackbits(held.view(np.uint8), axis=1, count=len(own), bitorder="little").T.astype(bool)
                for low_q, high_q, passages in zip(own, [*own[1:], len(owner)], chosen, strict=True):
                    item = int(owner[low_q])
                    r = np.flatnonzero(passages)
                    if not len(r):
                        continue
                    left = np.maximum(first[text[r]], start[r] - sizes[item])
                    right = np.minimum(first[text[r] + 1], start[r] + 2 * STRIDE + sizes[item])
                    met = words_met(term, np.searchsorted(at, left), np.searchsorted(at, right), wanted[item], len(terms.words))
                    for k in np.flatnonzero(met >= PART * len(wanted[item])):
                        around = hashes[left[k]:right[k]].tolist()
                        share = common_subsequence(words[item], around) / len(words[item])
                        if share >= WHOLE or share >= PART and (
                                common_subsequence(answers[item], around) >= ANSWER_SHARE * len(answers[item])):
                            out.append((ids[low + int(text[r[k]])], names[item], float(near[r[k], low_q:high_q].max()), share, int(start[r[k]] - first[text[r[k]]])))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "cosine", "share", "first_word"])

    return texts.mapInArrow(search, _FOUND)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark items; rows without an id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
