"""Token counts with a shortcut for pre-tokens that are whole vocabulary entries.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with the
blank before it, a run of digits, and so on) and merges inside each.  Before any
text is read, every vocabulary string is encoded alone; those that come back as
the one token are proven to cost 1 wherever they are a pre-token.  Texts are
then only cut and looked up; other pre-tokens are merged once and remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .tables import read_table
from .tokenfiles import built, shipped, tokenizer_path

CONTEXT_TOKENS = 1024
REMEMBERED = 1_000_000  # merged pre-tokens a worker keeps before it starts anew

#: Unicode white space, which is what the tokenizer's own \s means.
_BLANK = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The byte-level pre-tokenizer's published pattern: contractions, words, numbers, other marks, blanks.
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_BLANK}\p{{L}}\p{{N}}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as exactly their one token."""
    tokenizer = built(definition)
    ids = range(tokenizer.get_vocab_size())
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in ids]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for i, s, e in zip(ids, strings, encoded, strict=True) if e.ids == [i])


class TokenCounter:
    """Counts tokens as the tokenizer library does with special strings inside texts taken as special tokens."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = built(definition)
        self.whole = dict.fromkeys(whole_tokens(definition), 1)
        self.cost = dict(self.whole)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def _plain(self, text: str) -> int:
        parts = PRE_TOKEN.findall(text)
        try:
            return sum(map(self.cost.__getitem__, parts))
        except KeyError:
            new = list({p for p in parts if p not in self.cost})
            merged = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.cost.update(zip(new, map(len, merged), strict=True))
        total = sum(map(self.cost.__getitem__, parts))
        if len(self.cost) > REMEMBERED:
            self.cost = dict(self.whole)
        return total

    def __call__(self, text: str) -> int:
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))


@lru_cache(maxsize=1)
def counter_of(definition: str) -> TokenCounter:
    """The worker's counter for a tokenizer file's text."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row of ``docs``.

    ``path`` names a byte-level BPE file of the ``tokenizers`` library.  Null
    texts count as empty: no bytes, no tokens.  Repeated rows are counted
    each.  Columns that already have these names are replaced; all others,
    with any names, are kept.
    """
    definition = shipped(docs.sparkSession, path)
    rest = docs.drop("n_bytes", "n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(definition.value)
        for batch in batches:
            counts = [counter(x.as_py() or "") for x in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, "n_tokens"])

    schema = StructType([*rest.schema.fields, StructField("n_tokens", LongType())])
    return rest.mapInArrow(count, schema).withColumn("n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
