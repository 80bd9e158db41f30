"""Token ids of a corpus in compact binary files.

A canonical Huffman code, limited to ``LONGEST_CODE`` bits, is made from the id
counts of the whole corpus.  The files are a Parquet dataset in two parts:

``codebook``
    ``id, bits``: code lengths.  Codes follow from them: ids in order of length, then
    id, take ascending codes.
``blocks``
    One row per block of whole documents: ``part, block``, its place in the order of
    document ids; ``doc_ids``, ``doc_tokens``; ``payload``, the codes from the highest
    bit on; ``checkpoints``, the bit at which every 256th id starts.

A block is decoded without any other.  All its checkpoints are followed at once, each
step looking up the next code of every one in a table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storehouse.llm import words
from storehouse.session import new_scratch_dir
from storehouse.sinks.staging import Staging

END_ID = 1
LONGEST_CODE = 16
BLOCK_IDS = 1 << 18
CHECKPOINT_IDS = 256
#: A Python worker that remembers the ids of more words, some 30 MB, starts anew.
REMEMBERED_WORDS = 1_000_000
WORDS_AT_ONCE = 4096
#: Text that is encoded together; a word occurring in it again costs next to nothing.
TEXT_BYTES = 1 << 19

_known: dict[tuple[str, int], WordIds] = {}


class WordIds:
    """Token ids of texts, word by word.

    White space always separates tokens of this kind of vocabulary, so a text's ids
    are those of its words in turn, and a word met before needs no new encoding.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        #: Hashes of the words known, ascending, with the place and number of each word's ids.
        self.hashes = np.empty(0, np.uint64)
        self.begins = self.sizes = np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    @staticmethod
    def of(path: str) -> WordIds:
        key = (path, os.getpid())
        if key not in _known:
            _known[key] = WordIds(path)
        return _known[key]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Row number and ids, with the end id, of each text in a binary column."""
        for piece in words.pieces(column, letters=words.EXACT, piece_bytes=TEXT_BYTES):
            hashes, first, back = np.unique(piece.hashes, return_index=True, return_inverse=True)
            self._learn(piece, hashes, first)
            known = np.searchsorted(self.hashes, hashes)
            begins, sizes = self.begins[known], self.sizes[known]
            counts = sizes[back]
            ends = np.cumsum(counts)
            place = np.repeat(begins[back] - (ends - counts), counts)
            tokens = self.ids[place + np.arange(len(place))]
            edges = np.concatenate([[0], ends])[piece.word_bounds]
            for i in range(len(edges) - 1):
                yield piece.first + i, np.append(tokens[edges[i]:edges[i + 1]], np.uint32(END_ID))

    def _learn(self, piece: words.Piece, hashes: np.ndarray, first: np.ndarray) -> None:
        """Encode those of a piece's distinct words that are not known."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        within = place < len(self.hashes)
        new[within] = self.hashes[place[within]] != hashes[within]
        starts = piece.starts[first[new]]
        ends = starts + piece.lengths[first[new]]
        sizes, ids = [self.sizes[:0]], [self.ids]
        for i in range(0, len(starts), WORDS_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [piece.text[a:b].tobytes().decode("utf-8", "replace")
                 for a, b in zip(starts[i:i + WORDS_AT_ONCE].tolist(), ends[i:i + WORDS_AT_ONCE].tolist())],
                add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int32, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        added = np.concatenate(sizes)
        begins = len(self.ids) + np.cumsum(added) - added
        self.hashes = np.insert(self.hashes, place[new], hashes[new])
        self.begins = np.insert(self.begins, place[new], begins)
        self.sizes = np.insert(self.sizes, place[new], added)
        self.ids = np.concatenate(ids)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol in the best prefix code without codes beyond ``longest`` bits.

    Package-merge: in each of ``longest`` rounds neighbours in the sorted list are
    packed in pairs and merged with the symbols again.  A symbol's length is the
    number of rounds in which it is among the cheapest items chosen.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    single, packed = [], np.empty(0)
    for _ in range(longest):
        merged = np.concatenate([weights, packed])
        place = np.argsort(merged, kind="stable")
        single.append(place < len(weights))
        merged = merged[place]
        packed = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(used) - 2
    for is_single in reversed(single):
        symbols = int(is_single[:chosen].sum())
        lengths[order[:symbols]] += 1
        chosen = 2 * (chosen - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol, as a number of its length in bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    # In units of the longest code each symbol takes 2^(longest - length) places.
    longest = int(lengths.max(initial=1))
    spans = 1 << (longest - lengths[order])
    codes = np.zeros(len(lengths), np.uint32)
    codes[order] = (np.cumsum(spans) - spans) >> (longest - lengths[order])
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as a bit string, and the bit of every checkpoint."""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    at = ends - bits
    # Each code lies in one or two 32-bit words; codes never overlap, so sums join them.
    shifted = codes[ids].astype(np.uint64) << (64 - bits - (at & 31)).astype(np.uint64)
    word = at >> 5
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(int(ends[-1] >> 5) + 2 if len(ids) else 1, np.uint64)
    out[word[heads]] += np.add.reduceat(shifted >> np.uint64(32), heads) if len(ids) else 0
    if len(ids):
        out[word[heads] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), heads)
    return out.astype(">u4").tobytes(), at[::CHECKPOINT_IDS]


class Decoder:
    """Ids by the next bits of a payload."""

    def __init__(self, lengths: np.ndarray):
        self.longest = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.ids = np.repeat(order, 1 << (self.longest - lengths[order])).astype(np.uint32)
        self.ids = np.append(self.ids, np.zeros((1 << self.longest) - len(self.ids), np.uint32))
        self.bits = lengths[self.ids]

    def unpack(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        data = np.frombuffer(payload + b"\0\0\0", np.uint8).astype(np.uint32)
        next_24 = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        at = checkpoints.astype(np.int64)
        out = np.zeros((CHECKPOINT_IDS, len(at)), np.uint32)
        mask = (1 << self.longest) - 1
        last = len(next_24) - 1
        for step in range(min(CHECKPOINT_IDS, count)):
            seen = next_24[np.minimum(at >> 3, last)] >> (24 - self.longest - (at & 7)) & mask
            out[step] = self.ids[seen]
            at += self.bits[seen]
        return out.T.reshape(-1)[:count]


def _encoded(docs: DataFrame, tokenizer: str, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every text; ids take two bytes each where the vocabulary allows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds.of(tokenizer)
        width = np.uint16 if known.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in batches:
            first, ids, held = 0, [], 0
            for row, found in known.encode(batch.column(1)):
                ids.append(found.astype(width).tobytes())
                held += len(ids[-1])
                # A batch may hold a lot of text; its ids leave in small portions.
                if held >= TEXT_BYTES or row + 1 == batch.num_rows:
                    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // np.dtype(width).itemsize
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(ids)), pa.array(sizes), pa.array(ids, pa.binary())],
                        ["doc_id", "n_tokens", "ids"])
                    first, ids, held = row + 1, [], 0

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids binary"))


def _stored_ids(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, np.uint16 if len(data) == 2 * count else np.uint32)


def _token_counts(encoded: DataFrame) -> DataFrame:
    def run(batches):
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for size, ids in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.bincount(_stored_ids(ids, size), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    return (encoded.select("n_tokens", "ids").mapInArrow(run, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")))


BLOCKS = ("part int, block int, ids long, doc_ids array<long>, doc_tokens array<int>,"
          " checkpoints array<long>, payload binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text and write the files under ``path``, in ascending order of id.

    A null text is empty; every document ends with id 1.  Rows without an id come
    first, rows of one id follow each other.  ``tokenizer`` is the path of a
    vocabulary file that all executors can open.
    """
    spark = docs.sparkSession
    with Staging(spark) as staging:
        encoded = staging.stage(_encoded(docs, tokenizer, id_col, text_col), "token-ids")
        # One row per id of the vocabulary.
        counts = _token_counts(encoded).toPandas()
        by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
        by_id[counts["id"]] = counts["n"]
        lengths = code_lengths(by_id)
        codes = canonical_codes(lengths)

        def run(batches):
            part, block = TaskContext.get().partitionId(), 0
            doc_ids, tokens, held = [], [], 0
            for batch in batches:
                for doc_id, size, ids in zip(*(c.to_pylist() for c in batch.columns)):
                    doc_ids.append(doc_id)
                    tokens.append(_stored_ids(ids, size))
                    held += size
                    if held >= BLOCK_IDS:
                        yield _block(part, block, doc_ids, tokens, lengths, codes)
                        doc_ids, tokens, held, block = [], [], 0, block + 1
            if doc_ids:
                yield _block(part, block, doc_ids, tokens, lengths, codes)

        book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
        spark.createDataFrame(book, "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")
        (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
         .mapInArrow(run, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def _block(part, block, doc_ids, tokens, lengths, codes) -> pa.RecordBatch:
    ids = np.concatenate(tokens)
    payload, checkpoints = pack(ids, lengths, codes)
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([len(ids)], pa.int64()),
        pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(t) for t in tokens]], pa.list_(pa.int32())),
        pa.array([checkpoints], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
        ["part", "block", "ids", "doc_ids", "doc_tokens", "checkpoints", "payload"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, ids_crc32``, and ``ids`` if asked for.

    ``start`` counts the ids of all documents before; ``ids_crc32`` covers the ids as
    little-endian 32-bit numbers.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.int64)
    lengths[book["id"]] = book["bits"]
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", "ids")
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("part_ids")).withColumn(
        "before_part", F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids"))
    starts = (sizes.withColumn("before", F.sum("ids").over(Window.partitionBy("part").orderBy("block")) - F.col("ids"))
              .join(parts, "part").select("part", "block", (F.col("before_part") + F.col("before")).alias("start")))

    def run(batches):
        decoder = Decoder(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decoder.unpack(row["payload"], np.array(row["checkpoints"]), row["ids"])
                ends = np.cumsum(row["doc_tokens"])
                texts = np.split(ids, ends[:-1])
                columns = [pa.array(row["doc_ids"], pa.int64()),
                           pa.array(row["start"] + ends - row["doc_tokens"], pa.int64()),
                           pa.array(row["doc_tokens"], pa.int64()),
                           pa.array([zlib.crc32(t.astype("<u4").tobytes()) for t in texts], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([t.tolist() for t in texts], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return blocks.join(starts, ["part", "block"]).mapInArrow(run, schema)


def tokenised(docs: DataFrame, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write token files of ``docs`` and read them back.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names, ``path`` to a new folder in the shared storage.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = path or new_scratch_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer)
    return read_token_files(spark, path)


def tokenised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus' token files."""
    return tokenised(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
