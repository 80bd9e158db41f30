"""Benchmark passages in training documents, found with an Aho-Corasick automaton.

Questions and answers are reduced to words, and every run of ten words becomes a
pattern of one automaton.  Each document is read once; matches are mapped back
to code points of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Words of test items in one automaton (some 100 MB); more items take further passes.
AUTOMATON_WORDS = 100_000

#: Bytes of words as themselves, A-Z as a-z, all others as blanks.
_NORMAL = bytes(c + 32 if 0x41 <= c <= 0x5A else
                c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
                for c in range(256))

FOUND = "n_words long, hits array<struct<start:int,end:int>>, n_hit long, items array<long>"


def normal_words(text: bytes | None) -> list[bytes]:
    """Digits, letters and characters beyond ASCII in runs, A-Z in lower case."""
    return (text or b"").translate(_NORMAL).split()


class Passages:
    """The automaton over the word windows of some test items."""

    def __init__(self, items: list[tuple[int | None, bytes | None]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in normal_words(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i:i + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for run, items_of_run in owners.items():
            self.automaton.add_word(run, (len(run), items_of_run))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged runs of hit words (first, end) and the items whose windows occur."""
        runs: list[tuple[int, int]] = []
        items: set = set()
        if self.empty or not words:
            return runs, items
        known = self.vocabulary.get
        found = sorted((end + 1 - length, end + 1, owners) for end, (length, owners)
                       in self.automaton.iter(tuple([known(w, 0) for w in words])))
        for first, end, owners in found:
            items |= owners
            if runs and first <= runs[-1][1]:
                runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
            else:
                runs.append((first, end))
        return runs, items


def _code_points(text: bytes, runs: list[tuple[int, int]]) -> list[dict]:
    """Where runs of words begin and end in the original text."""
    data = np.frombuffer(text, np.uint8)
    inside = np.frombuffer(text.translate(_NORMAL), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begins, ends = edges[::2], edges[1::2]
    place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": int(place[begins[a]]), "end": int(place[ends[b - 1]])} for a, b in runs]


def _scan(items: list[tuple[int | None, bytes | None]], text: Column) -> Column:
    struct = pa.struct([("n_words", pa.int64()),
                        ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        ("n_hit", pa.int64()), ("items", pa.list_(pa.int64()))])

    @F.arrow_udf(f"struct<{FOUND.replace(' long', ':long').replace(' array', ':array')}>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages = Passages(items)
        for column in columns:
            rows = []
            for value in column:
                value = value.as_py() or b""
                words = normal_words(value)
                runs, found = passages.find(words)
                rows.append({"n_words": len(words), "hits": _code_points(value, runs) if runs else [],
                             "n_hit": sum(b - a for a, b in runs), "items": list(found)})
            yield pa.array(rows, struct)

    return scan(text.cast("binary"))


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  found_col: str = "found") -> DataFrame:
    """``docs`` with a struct column that says which benchmark passages each text holds.

    A window is ten consecutive words of an item; an item of fewer words, but not
    none, is one window.  ``found`` has ``n_words``; ``hits``, the code-point
    ranges of hit words; ``n_hit``, the words in them; and ``items``, the ids of
    items with a window in the text.  A null text has no words.  An item without
    an id still hits words, and its null id is listed.

    The benchmark's size is measured first.  Up to ``AUTOMATON_WORDS`` words go
    into one automaton; a larger benchmark is split by a hash, each part scans the
    texts, and the findings are joined.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"),
                             F.col(item_text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") / 5)).first()[0] or 0
    parts = int(size // AUTOMATON_WORDS) + 1
    found = None
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        scanned = _scan([(r.item, bytes(r.text) if r.text is not None else None) for r in rows],
                        F.col(text_col))
        if parts == 1:
            return docs.withColumn(found_col, scanned)
        docs = docs.withColumn(f"{found_col}_{part}", scanned)
        found = [*(found or []), f"{found_col}_{part}"]
    return docs.withColumn(found_col, _joined(found, F.col(text_col))).drop(*found)


def _joined(parts: list[str], text: Column) -> Column:
    """The findings of several automata over the same text as one."""
    ranges = F.array_sort(F.flatten(F.array(*[F.col(p).hits for p in parts])))
    merged = F.aggregate(
        ranges, F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, r: F.when(
            (F.size(done) > 0) & (r.start <= F.element_at(done, -1).end),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1).start.alias("start"),
                F.greatest(F.element_at(done, -1).end, r.end).alias("end"))))
        ).otherwise(F.concat(done, F.array(r))))
    words = F.aggregate(merged, F.lit(0).cast("long"), lambda n, r: n + F.regexp_count(
        F.substring(text, r.start + 1, r.end - r.start), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))
    return F.struct(F.col(parts[0]).n_words.alias("n_words"), merged.alias("hits"), words.alias("n_hit"),
                    F.array_distinct(F.flatten(F.array(*[F.col(p)["items"] for p in parts]))).alias("items"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document.

    One row per document: ``doc_id, n_words, n_hit`` (words inside a passage),
    ``n_items``, ``items_sha256`` (over the item ids, sorted as strings and joined
    by commas) and ``contaminated``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_sort(F.array_compact(F.col("found.items")).cast("array<string>"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))
