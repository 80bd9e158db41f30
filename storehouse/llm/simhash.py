"""Near-duplicate documents by 64-bit fingerprints and tables of reference distances.

A fingerprint bit tells whether most word shingles of the text have that bit in
their hash, so similar texts differ in few bits.  All pairs within a few bits are
found through their Hamming distances to ``REFERENCES`` fixed fingerprints:

* Two fingerprints that differ in n bits have distances to any reference that
  differ by n at most.  A pair with a larger difference for any reference is
  discarded; only the rest is compared bit by bit.
* A fingerprint consists of ``PARTS`` parts, and a table holds the distances of
  every value of a part to the same part of all references.  Fingerprints that
  differ in up to 3 bits agree in two parts at least, hence in the distances of
  these parts.  They meet by those distances, so no other pairs are looked at.

Equal fingerprints are one node of the search, however many documents share them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse.llm import groups
from storehouse.llm.components import connected_components
from storehouse.llm.words import mixed
from storehouse.sinks.staging import Staging

SEED = 42
REFERENCES = 32
PARTS = 5
#: Any two fingerprints within this many bits agree in two parts.
FARTHEST = PARTS - 2
#: A very long text is read in pieces of about this many bytes.
PIECE_BYTES = 1 << 20
HASHES_AT_ONCE = 1 << 14

_WIDTHS = np.diff(np.linspace(0, 64, PARTS + 1).astype(int))
_SHIFTS = (np.cumsum(_WIDTHS) - _WIDTHS).astype(np.uint64)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Hashes of every run of ``size`` words of a text, repeats included, some at a time.

    A-Z count as a-z, words are joined by one space.  Fewer words form one run.
    """
    start, before, whole = 0, [], True
    while start < len(text):
        end = start + PIECE_BYTES
        gap = _SPACE.search(text, end) if end < len(text) else None
        end = gap.start() if gap else len(text)
        words = before + text[start:end].lower().split()
        start = end
        if len(words) >= size:
            yield _runs(words, size)
            whole = False
            before = words[len(words) - size + 1:]
        else:
            before = words
    if whole and before:
        yield _runs(before, len(before))


def _runs(words: list[bytes], size: int) -> np.ndarray:
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in
                        zip(starts.tolist(), (ends[size - 1:] - 1).tolist())), np.uint64, len(starts))


def fingerprint(text: bytes | None, size: int) -> int:
    """The fingerprint of a text, unsigned; 0 without words."""
    count, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text or b"", size):
        count += len(hashes)
        for i in range(0, len(hashes), HASHES_AT_ONCE):
            part = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), size) for text in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "bits"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
            .mapInArrow(run, "doc_id long, bits long"))


class DistanceTables:
    """Distances of each value of each part to that part of the references."""

    def __init__(self) -> None:
        random = np.random.default_rng(64)
        references = random.integers(0, 1 << 64, REFERENCES, dtype=np.uint64)
        factors = random.integers(1, 1 << 63, REFERENCES, dtype=np.uint64) | np.uint64(1)
        self.distances, self.keys = [], []
        for part in range(PARTS):
            values = np.arange(1 << _WIDTHS[part], dtype=np.uint64)
            table = np.bitwise_count(values[:, None] ^ self.part(references, part))
            self.distances.append(table)
            #: One number for a row of distances, to meet by.
            self.keys.append(mixed(table.astype(np.uint64) @ factors + np.uint64(part)))

    @staticmethod
    def part(bits: np.ndarray, part: int) -> np.ndarray:
        return (bits >> _SHIFTS[part]) & np.uint64((1 << int(_WIDTHS[part])) - 1)

    def meeting_keys(self, bits: np.ndarray) -> np.ndarray:
        """For each fingerprint a key for every two parts."""
        keys = [self.keys[p][self.part(bits, p)] for p in range(PARTS)]
        return np.stack([mixed(keys[a] * np.uint64(3) + keys[b]) for a, b in combinations(range(PARTS), 2)],
                        axis=1)

    def to_references(self, bits: np.ndarray) -> np.ndarray:
        """Distance of each fingerprint to every reference."""
        return sum(self.distances[p][self.part(bits, p)].astype(np.int8) for p in range(PARTS))

    def within(self, bits: np.ndarray, far: np.ndarray, left: np.ndarray, right: np.ndarray,
               most: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs (left, right) that differ in ``most`` bits at most; ``far`` has their distances."""
        for i in range(0, REFERENCES, 8):
            near = (np.abs(far[left, i:i + 8] - far[right, i:i + 8]) <= most).all(axis=1)
            left, right = left[near], right[near]
        near = np.bitwise_count(bits[left] ^ bits[right]) <= most
        return left[near], right[near]


def _links(fingerprints: DataFrame, most: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within ``most`` bits."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = DistanceTables()
        for batch in batches:
            bits = batch.column(0).to_numpy()
            keys = tables.meeting_keys(bits.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(bits, keys.shape[1]))], ["bucket", "bits"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = DistanceTables()
        for table, starts in groups.whole_groups(batches, "bucket", "low", "high"):
            own, low, high = (table.column(c).to_numpy() for c in ("own", "low", "high"))
            ids = table.column("bits").to_numpy()
            bits = ids.view(np.uint64)
            far = tables.to_references(bits)
            found = [tables.within(bits, far, left, right, most)
                     for left, right in groups.pairs_within(starts, own, low, high)]
            left, right = (np.concatenate([[], *side]).astype(np.int64) for side in zip(*found))
            labels = groups.lowest_labels(len(ids), left, right)
            rows = np.flatnonzero(labels != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[labels[rows]]), pa.array(ids[rows])],
                                             ["left", "right"])

    buckets = fingerprints.select("bits").mapInArrow(keyed, "bucket long, bits long")
    meetings = groups.meet_in_blocks(buckets, "bucket", "bits")
    return groups.gathered(meetings, "bucket").mapInArrow(linked, "left long, right long").distinct()


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, most_bits: int = FARTHEST) -> DataFrame:
    """The fingerprint of every document and the group it belongs to.

    Returns one row per input row: ``doc_id, bits`` (the fingerprint as a signed
    number) and ``component_id``, the smallest id that the document reaches over
    fingerprints that differ in ``most_bits`` bits at most, itself included.  Null,
    empty and blank texts have fingerprint 0 and are linked like any other.  Rows
    without an id take part; ``component_id`` is null where no linked row has one.
    """
    if not 0 <= most_bits <= FARTHEST:
        raise ValueError(f"most_bits must lie between 0 and {FARTHEST}")
    with Staging(docs.sparkSession) as staging:
        rows = staging.stage(_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
        classes = staging.stage(rows.groupBy("bits").agg(F.min("doc_id").alias("first")),
                                "distinct-fingerprints")
        roots = connected_components(_links(classes, most_bits)).withColumnRenamed("node", "bits")
        reached = classes.join(roots, "bits")
        lowest = reached.groupBy("root").agg(F.min("first").alias("lowest"))
        linked = reached.join(lowest, "root").select("bits", "lowest")
        of_class = (classes.join(linked, "bits", "left")
                    .select("bits", F.coalesce("lowest", "first").alias("component_id")))
        return rows.join(of_class, "bits").select("doc_id", "bits", "component_id").checkpoint()


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``.

    Fingerprints are made of three-word shingles and link at up to three differing
    bits.  Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    found = similar_fingerprints(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3)
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
