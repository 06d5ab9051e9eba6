"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of ``GRAM_WORDS`` words is hashed, and of each ``WINDOW`` neighbouring
hashes the smallest is kept, the rightmost of equal ones.  Two texts that share
``WINDOW + GRAM_WORDS - 1`` words in a row therefore share a mark.  Words longer than
``LONG_WORD``, as in writing without blanks, are read as overlapping pieces, one from
each character on.  Short texts are also read in pieces, and texts of few words have
smaller windows; the smallest hash of a window is also that of any smaller window
around it, so texts with different windows still share marks.  A mark is one
number: 39 bits of hash above 24 bits that fall with the position, so the smallest
number is the smallest hash and, among equal hashes, the rightmost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table

GRAM_WORDS = 3
WINDOW = 12
WINDOW_SHARE = 8  # a window is at most this part of a text's words
LONG_WORD = 24  # characters
SHORT_TEXT = 100  # characters
POSITION_BITS = 24
_LAST = (1 << POSITION_BITS) - 1
_FIRST_KEY = -(1 << 63)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, though ``body`` reads it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _pieces(text: Column) -> Column:
    """Two characters from each place on."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(..))."), F.lit(1))


def _words(text: Column) -> Column:
    """Words between blanks, long ones in pieces."""
    is_long = lambda word: F.length(word) > LONG_WORD
    cut = lambda words: F.flatten(F.transform(words, lambda w: F.when(is_long(w), _pieces(w)).otherwise(F.array(w))))
    return _let(F.split(text, r"\s+"), lambda words: F.when(F.exists(words, is_long), cut(words)).otherwise(words))


def marks(text: Column) -> Column:
    """The kept marks of a text in order of place; a text of fewer than ``GRAM_WORDS`` words and pieces has one mark."""
    starts = lambda items, size: F.sequence(F.lit(0), F.greatest(F.size(items) - size, F.lit(0)))
    mark = lambda words, k: F.shiftrightunsigned(F.xxhash64(F.slice(words, k + 1, GRAM_WORDS)), 1).bitwiseAND(
        F.lit((1 << 63) - 1 - _LAST)).bitwiseOR((_LAST - k % (_LAST + 1)).cast("long"))
    grams = lambda words: F.transform(starts(words, GRAM_WORDS), lambda k: mark(words, k))
    window = lambda words: F.least(F.lit(WINDOW), F.greatest(F.lit(1), F.floor(F.size(words) / WINDOW_SHARE).cast("int")))
    read = _let(_words(text), lambda words: F.struct(window(words).alias("window"), _let(
        F.when(F.length(text) < SHORT_TEXT, F.concat(words, _pieces(text))).otherwise(words), grams).alias("grams")))
    return _let(read, lambda r: F.array_distinct(F.transform(
        starts(r["grams"], r["window"]), lambda k: F.array_min(F.slice(r["grams"], k + 1, r["window"])))))


def positions(found: Column) -> Column:
    """The word or piece at which each mark's run starts; counted anew after 16,777,216 words."""
    return F.transform(found, lambda m: F.lit(_LAST) - m.bitwiseAND(F.lit(_LAST)))


def as_text(found: Column) -> Column:
    """Marks as hexadecimal numbers of 16 digits, hash first."""
    return F.array_join(F.transform(found, lambda m: F.lpad(F.hex(m), 16, "0")), " ")


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared hashes over all hashes of both fingerprints: 0 for none, 1 for the same."""
    hashes = lambda found: F.array_distinct(F.transform(found, lambda m: F.shiftright(m, POSITION_BITS)))
    return _let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")),
                lambda x: 2.0 * F.size(F.array_intersect(x["a"], x["b"])) / (F.size(x["a"]) + F.size(x["b"])))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document that follows by descending ``doc_id``; the first follows the last.

    Ids are dealt into ranges of about equal size, one shuffle in all, and the
    largest document of each range is also sent to the range that it follows.
    Null ids stand last; rows that repeat an id follow each other by text.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id"), F.lit(_FIRST_KEY))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx(key, [k / ranges for k in range(1, ranges)] or [0.5], 100 * ranges)).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))).cast("array<bigint>"), lambda b: b < key))
    tops = sorted(map(tuple, docs.groupBy(part.alias("part")).agg(F.max(key)).collect()))
    follows = dict(zip([top for _, top in tops], [*(p for p, _ in tops[1:]), *(p for p, _ in tops[:1])], strict=True))
    also = F.try_element_at(F.create_map(*[F.lit(x) for top, to in follows.items() for x in (top, to)]), key) if follows else F.lit(None).cast("int")
    places = F.array(F.struct(part.alias("part"), F.lit(0).alias("lent")), F.struct(also.alias("part"), F.lit(1).alias("lent")))
    dealt = docs.withColumn("place", F.explode(F.filter(places, lambda p: p["part"].isNotNull())))
    order = Window.partitionBy("place.part").orderBy("place.lent", key.desc(), "text")
    return dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("place.lent = 0").drop("place")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited text whose last third comes from the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  Null texts are read as empty; an empty text has the
    one mark of the empty word.  Repeated rows are kept.  Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts.withColumn("marks", marks(F.col("text"))), ["text", "marks"])
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = paired.select("doc_id", "marks", "next_marks", size.cast("long").alias("n_chars"),
                           F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third)).alias("edited"))
    edited = edited.withColumn("edited_marks", marks(F.col("edited")))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"), likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table."""
    return fingerprint_documents(read_table(spark, folder, "documents"))
