"""Packing by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are the binary digits
of its length: as many full contexts as fit, then falling powers of two.  Every
piece is a training sequence of its own, so no sequence crosses documents and
none needs padding.  Sequences of one length are grouped into batches of equal
token count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, texts_by_id
from .tokenfiles import built, shipped, tokenizer_path

CONTEXT = 2048
BATCH_TOKENS = 1 << 16
END_ID = 1
REMEMBERED = 1_000_000  # encoded words a worker keeps before it starts anew
TEXTS_AT_ONCE = 256
MARKS = ".,:;!?|#$%&*"
PIECES_AT_ONCE = 4096  # rows of an output batch, 32 MB at most



class WordEncoder:
    """Encodes texts word by word: merges never cross blanks, so each distinct word is merged once and remembered.

    New words go to the tokenizer many at a time with a special token between
    them, which marks where each word's ids end.  Letters and the marks after
    them never merge either, so a word is not merged again for its full stop.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = built(definition)
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in special.values()]
        self.mark_id, self.mark = next((i, t.content) for i, t in special.items())
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if "<" not in w or not any(s in w for s in self.special)]
        groups = [plain[k:k + 500] for k in range(0, len(plain), 500)]
        found = self.tokenizer.encode_batch_fast([self.mark.join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found, strict=True):
            ids = np.array(encoding.ids, "<u4")
            ends = (4 * np.flatnonzero(ids == self.mark_id)).tolist()
            data = ids.tobytes()
            starts = [0, *(e + 4 for e in ends)]
            self.known.update((w, data[a:b]) for w, a, b in zip(group, starts, [*ends, len(data)], strict=True))
        for word in set(words).difference(plain):  # a special token's own text
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _is_word(self, stem: str) -> bool:
        """Whether ``stem`` is read as letters only, so that a mark behind it stands apart.

        Some letters are read as a letter and a combining sign, which stays with the mark.
        """
        return stem.isalpha() and (stem.isascii() or self.tokenizer.normalizer is None or self.tokenizer.normalizer.normalize_str(stem).isalpha())

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        # The vocabulary is lower case.  Lowering A-Z here saves merging a word once for each spelling.
        split = [(t if "<|" in t else t.encode().lower().decode()).replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        marked = [(w, stem) for w in new if (stem := w.rstrip(MARKS)) != w and self._is_word(stem)]
        new.difference_update(w for w, _ in marked)
        new.update(part for w, stem in marked for part in (stem, w[len(stem):]) if part not in self.known)
        self._learn(list(new))
        self.known.update((w, self.known[stem] + self.known[w[len(stem):]]) for w, stem in marked)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file's text."""
    return WordEncoder(definition)


def binary_pieces(length: int, context: int = CONTEXT) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: full contexts, then falling powers of two."""
    start = 0
    while length - start >= context:
        yield start, context
        start += context
    while start < length:
        size = 1 << (length - start).bit_length() - 1
        yield start, size
        start += size


def pack(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and cut every document; one row per piece, which is one sequence.

    Returns ``doc_id, start, length, ids`` (little-endian unsigned 32-bit
    token ids), ``doc_tokens, sequence_id, offset`` (always 0) and ``batch_id``,
    which groups sequences of equal length with 65,536 tokens at most.
    ``path`` names a ``tokenizers`` file that merges within words and drops
    white space.  Each document ends with token 1, so an empty or null text
    gives one piece of one token.  Repeated rows are packed each; a null id
    is kept.  Other columns of ``docs`` are not read.
    """
    definition = shipped(docs.sparkSession, path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, filled = encoder_of(definition.value), Counter()
        task = TaskContext.get().partitionId()
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "batch_id"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        rows: list[tuple] = []

        def table() -> pa.RecordBatch:
            columns = zip(zip(*rows, strict=True), kinds, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], names)

        for batch in batches:
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(low, TEXTS_AT_ONCE)
                for doc, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text").to_pylist()), strict=True):
                    ids += END_ID.to_bytes(4, "little")
                    for start, length in binary_pieces(len(ids) // 4):
                        group = task << 40 | length.bit_length() << 34 | filled[length] // BATCH_TOKENS
                        filled[length] += length
                        rows.append((doc, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, group))
                        if len(rows) == PIECES_AT_ONCE:
                            yield table()
                            rows.clear()
        if rows:
            yield table()

    pieces = texts_by_id(docs, id_col, text_col).mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, batch_id long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``pack`` with the word-level vocabulary of the training runs."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, with a checksum in place of the token ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "batch_id")
