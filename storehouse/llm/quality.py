"""Quality rules: likeness to trusted text, with repetition and length limits.

Words and word pairs are hashed into a fixed number of buckets.  Bucket counts
over trusted documents and over the whole corpus give two multinomials; a
document's score is the mean log-likelihood ratio of its n-grams between them.
Text that repeats what only junk contains scores low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.llm import words

BUCKET_BITS = 16
#: Occurrences that a bucket needs before its ratio weighs much.
PRIOR_COUNT = 20.0
#: Neutral n-grams added to every text, so a few words alone condemn none.
PRIOR_LENGTH = 20
LOWEST_SCORE = -0.08
#: Size of the table that tells likely trusted documents, 1 MB.
FILTER_WORDS = 1 << 17

REPEAT_WORDS = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long,"
            " n_repeat_words long, score double")


def ngram_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of all words and all pairs of neighbours."""
    pairs = words.shingles(hashes, 2) if len(hashes) > 1 else hashes[:0]
    return (np.concatenate([hashes, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each bucket between trusted and all documents.

    Counts cover every document.  ``trusted`` has the ids of trusted documents; a
    null among them stands for none.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    ids = trusted.select(F.col(id_col).alias("id")).filter("id IS NOT NULL").distinct()
    # Only texts move that are likely trusted, and they move whatever the number of ids.
    of_trusted = texts.filter(_likely_among(ids)).join(ids.hint("merge"), "id")
    everything, good = _bucket_counts(texts), _bucket_counts(of_trusted)
    ratios = np.zeros(1 << BUCKET_BITS)
    if good.any():
        expected = everything * (good.sum() / everything.sum())
        ratios = np.log((good + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    return ratios


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all ``text``."""
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for piece in words.pieces(batch.column(0), letters=words.EXACT):
                for _, hashes in piece.documents():
                    if len(hashes) > size:
                        counts += np.bincount(ngram_buckets(hashes), minlength=size)
                    else:
                        np.add.at(counts, ngram_buckets(hashes), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["bucket"].astype(np.int64)] = found["n"]
    return counts


def _likely_among(ids: DataFrame) -> Column:
    """Whether ``id`` may be one of ``ids``: true for all of them and for few others.

    The test looks up one bit in a table of ``FILTER_WORDS`` numbers.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * FILTER_WORDS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words_set = (ids.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word"))
                 .agg(F.bit_or(bit).alias("bits")))
    table = (ids.sparkSession.range(FILTER_WORDS).join(words_set, F.col("id") == F.col("word"), "left")
             .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("table"))
             .select("table.bits").scalar())
    chosen = F.get(table, F.floor(place / 64).cast("int"))
    return F.getbit(chosen, (place % 64).cast("int")) == 1


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WORDS) -> int:
    """Words inside windows that occur twice or more in the text."""
    if len(hashes) <= window:
        return 0
    runs = words.shingles(hashes, window)
    order = np.argsort(runs, kind="stable")
    equal = runs[order][1:] == runs[order][:-1]
    if not equal.any():
        return 0
    twice = np.concatenate([order[1:][equal], order[:-1][equal]])
    covered = np.zeros(len(hashes) + 1, np.int64)
    covered[np.unique(twice)] += 1
    covered[np.unique(twice) + window] -= 1
    return int((np.cumsum(covered[:-1]) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measured(docs: DataFrame, ratios: np.ndarray, text_col: str = "text",
             found_col: str = "measures") -> DataFrame:
    """``docs`` with a struct column of counts and the score of each text."""
    ratios = ratios.astype(np.float64)

    @F.arrow_udf(f"struct<{MEASURES.replace(' long', ':long').replace(' double', ':double')}>")
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts: list[list] = [[] for _ in range(6)]
            for piece in words.pieces(column, letters=words.EXACT):
                edges = piece.bounds
                counts = [np.diff(np.concatenate([[0], np.cumsum(mask)])[edges]) for mask in (
                    words.NOT_SPACE[piece.text] & ((piece.text & 0xC0) != 0x80), _SYMBOLS[piece.text])]
                parts[1] += counts[0].tolist()
                parts[2] += counts[1].tolist()
                for i, (_, hashes) in enumerate(piece.documents()):
                    parts[0].append(len(hashes))
                    parts[3].append(repeated_lines(piece.text[edges[i]:edges[i + 1]].tobytes()))
                    parts[4].append(repeated_words(hashes))
                    found = ratios[ngram_buckets(hashes)]
                    parts[5].append(float(found.sum() / (len(found) + PRIOR_LENGTH)))
            names = [m.split()[0] for m in MEASURES.split(",")]
            types = [pa.int64()] * 5 + [pa.float64()]
            yield pa.StructArray.from_arrays([pa.array(p, t) for p, t in zip(parts, types)], names)

    return docs.withColumn(found_col, measure(F.col(text_col).cast("binary")))


def quality_verdicts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Counts, score and verdict of every document.

    ``trusted`` has the ids of documents known to be good; without any, the score
    is 0 for all and only the base rules judge.  A text fails the base rules with
    fewer than 20 words, or when more than 30% of them lie in repeated windows.
    Any other text is kept when its score is at least ``LOWEST_SCORE``.  A null
    text has no words.
    """
    found = measured(docs, log_ratios(docs, trusted, id_col, text_col), text_col)
    failed = (F.col("measures.n_words") < 20) | (
        100 * F.col("measures.n_repeat_words") > 30 * F.col("measures.n_words"))
    return found.select(id_col, "measures.*", failed.alias("base_failed"),
                        (~failed & (F.col("measures.score") >= LOWEST_SCORE)).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document, trusting those labelled good."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    trusted = spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1")
    return quality_verdicts(docs, trusted)
