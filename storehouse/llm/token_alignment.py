"""Which tokens of two vocabularies stand for the same text.

Both tokenizers split a text into tokens that cover its bytes.  Where a token of each
ends at the same byte, a group ends: the smallest stretches that both can express.
Tokens whose bytes overlap are linked, and the corpus tells how many documents link
each pair of ids.

A long text is cut into ranges of ``RANGE_BYTES``, which Spark spreads over its tasks.
A token belongs to the range in which it ends, so a range knows all group ends inside
it and yields a ``Fragment``: tokens up to its first group end, closed groups, and
tokens after the last.  Joining two neighbours closes the group between them.  Joining
is associative, so fragments are joined as a tree, a few neighbours in each task.

Documents are kept in blocks, each with one list of the pairs in it.  Counts of the
whole corpus come back to a block by that list, not by document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storehouse.sinks.staging import LARGE_ROWS, Staging

RANGE_BYTES = 1 << 16
FRAGMENTS_AT_ONCE = 8
TEXT_BYTES = 1 << 19
TEXTS_AT_ONCE = 4096
BLOCK_BYTES = 1 << 23
WORDS_AT_ONCE = 4096
#: So many words, some 50 MB, stay known to a Python worker.
REMEMBERED_WORDS = 300_000
#: Bits of an id; a pair is the first id before the second.
ID_BITS = 24

#: A blank between visible ASCII characters.  Both tokenizers start a token there,
#: whatever stands before or after.
_BREAK = re.compile(rb"(?<=[!-~]) (?=[!-~])")
#: Words that stay apart when they are joined by blanks.
_APART = re.compile(rb"[!-~](?:.*[!-~])?", re.DOTALL)
#: Stands for a blank in pieces, so a text that has it is changed.
_BLANK_MARK = "▁".encode()
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")

BLOCK = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>,"
         " n_links array<long>, groups_sha256 array<string>, sizes array<int>, places array<int>,"
         " times array<int>, pairs array<long>, documents array<long>")
RANGE = "row long, doc_id long, part long, text binary, start long, end long"
FRAGMENT = ("row long, doc_id long, part long, valid boolean, n_a long, n_b long, closed boolean,"
            " head_a array<int>, head_b array<int>, groups binary, n_groups long,"
            " pairs array<long>, times array<long>, tail_a array<int>, tail_b array<int>")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,"
          " groups_sha256 string")

_loaded: dict[tuple, Tokenizers] = {}


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves, the other bytes for the
    characters from U+0100 on, in turn.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Side:
    """The bytes of every token of a vocabulary, and its ids as text."""

    def __init__(self, tokens: list[bytes], last: bytes):
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        #: Each id followed by a comma, then each followed by what ends its side of a group.
        self.texts = [b"%d%b" % (i, end) for end in (b",", last) for i in range(len(tokens))]
        #: Ids of the words known, one after the other, and where each word's begin.
        self._ids, self._begins = np.empty(0, np.int32), np.zeros(2, np.int64)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text

    def forget(self, number: int) -> None:
        """Forget the word with this number and all later ones."""
        self._begins = self._begins[:number + 1]
        self._ids = self._ids[:self._begins[-1]]

    def learn(self, ids: np.ndarray, word_ends: np.ndarray) -> int:
        """Remember the ids of words that end at these bytes; returns the first one's number."""
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), word_ends) + 1
        first = len(self._begins) - 1
        self._begins = np.append(self._begins, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)
        return first

    def of_words(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of known words in turn."""
        begins = self._begins[numbers]
        sizes = self._begins[numbers + 1] - begins
        ends = np.cumsum(sizes)
        return self._ids[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1])]


class Tokenizers:
    """A byte-level tokenizer (a) and a piece tokenizer that adds a blank itself (b)."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(a_path)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=b_path)
        letters = _byte_letters()
        a_tokens = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.a = Side([bytes(letters[c] for c in t) for t in a_tokens], b"|")
        self.b = Side([self._piece_bytes(self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())],
                      b";")
        #: The number of each word known; 0 stands for those that a tokenizer changes.
        self._numbers: dict[bytes, int] = {}

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    @staticmethod
    def of(*paths: str) -> Tokenizers:
        key = (*paths, os.getpid())
        if key not in _loaded:
            _loaded[key] = Tokenizers(*paths)
        return _loaded[key]

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of texts that begin with a blank; None if either tokenizer changes the text."""
        split = [_BREAK.split(text[1:]) for text in texts]
        self._forget()
        self._learn([word for word in dict.fromkeys(chain.from_iterable(split)) if word not in self._numbers])
        for words in split:
            numbers = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
            yield (self.a.of_words(numbers), self.b.of_words(numbers)) if numbers.all() else None

    def _forget(self) -> None:
        """Keep the words met first, which include the frequent ones."""
        first = 0
        while len(self._numbers) > REMEMBERED_WORDS:
            first = self._numbers.popitem()[1] or first
        if first:
            self.a.forget(first)
            self.b.forget(first)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, many in one text where that keeps them apart."""
        joined = [w for w in words if _APART.fullmatch(w) and _BLANK_MARK not in w]
        for i in range(0, len(joined), WORDS_AT_ONCE):
            self._learn_together(joined[i:i + WORDS_AT_ONCE])
        for word in words:
            if word not in self._numbers:
                self._learn_together([word])

    def _learn_together(self, words: list[bytes]) -> None:
        text = b" " + b" ".join(words)
        decoded = text.decode("utf-8", "replace")
        a = self._a.encode_batch_fast([decoded], add_special_tokens=False)[0].ids
        b = self._b.encode(decoded[1:])
        if self.a.spells(a, text) and self.b.spells(b, text):
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            first = self.a.learn(np.array(a, np.int32), ends)
            self.b.learn(np.array(b, np.int32), ends)
            self._numbers.update(zip(words, range(first, first + len(words))))
        elif len(words) == 1:
            self._numbers[words[0]] = 0


class Alignment:
    """Groups and links of tokens that cover the same bytes from the same start."""

    def __init__(self, both: Tokenizers, a: np.ndarray, b: np.ndarray):
        self.both, self.a, self.b = both, a, b
        self.a_ends, self.b_ends = np.cumsum(both.a.sizes[a]), np.cumsum(both.b.sizes[b])
        self.a_last, self.b_last = _found_in(self.a_ends, self.b_ends), _found_in(self.b_ends, self.a_ends)

    def texts(self) -> list[bytes]:
        """All ids as text in order: group by group, first those of a, then those of b."""
        a_group = np.cumsum(self.a_last) - self.a_last
        b_group = np.cumsum(self.b_last) - self.b_last
        b_before = np.concatenate([[0], np.flatnonzero(self.b_last) + 1])
        a_until = np.flatnonzero(self.a_last) + 1
        words = np.empty(len(self.a) + len(self.b), object)
        words[np.arange(len(self.a)) + b_before[a_group]] = _chosen(self.both.a, self.a, self.a_last)
        words[np.arange(len(self.b)) + a_until[b_group]] = _chosen(self.both.b, self.b, self.b_last)
        return words.tolist()

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of the a token and the pair of ids, for every two tokens that overlap.

        Between two neighbouring token ends lies one token of each side, so every
        end stands for one link.
        """
        ends = np.concatenate([self.a_ends, self.b_ends[~self.b_last]])
        a = np.concatenate([np.arange(len(self.a)), np.searchsorted(self.a_ends, self.b_ends[~self.b_last])])
        b = np.searchsorted(self.b_ends, ends)
        return a, (self.a[a].astype(np.int64) << ID_BITS) | self.b[b]


def _found_in(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the ascending ``values`` occur in ``others``, also ascending."""
    if not len(others):
        return np.zeros(len(values), bool)
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def _chosen(side: Side, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
    chosen = np.empty(len(ids), object)
    chosen[:] = list(map(side.texts.__getitem__, (ids + len(side.tokens) * last).tolist()))
    return chosen


@dataclass
class Fragment:
    """A stretch of a document: open tokens, closed groups, open tokens.

    Without a group end all tokens are in the tail.  The head reaches up to and
    with the first group end.
    """

    valid: bool = True
    n_a: int = 0
    n_b: int = 0
    closed: bool = False
    head_a: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    head_b: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    groups: bytes = b""
    n_groups: int = 0
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    tail_a: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    tail_b: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))

    @staticmethod
    def of_range(both: Tokenizers, text: bytes, start: int, end: int) -> Fragment:
        """The tokens of ``text`` that end after byte ``start`` and up to byte ``end``."""
        ids = next(both.encode([text]))
        if ids is None:
            return Fragment(valid=False)
        a_ends, b_ends = np.cumsum(both.a.sizes[ids[0]]), np.cumsum(both.b.sizes[ids[1]])
        a, b = ids[0][(a_ends > start) & (a_ends <= end)], ids[1][(b_ends > start) & (b_ends <= end)]
        a_ends, b_ends = (e[(e > start) & (e <= end)] for e in (a_ends, b_ends))
        common = a_ends[_found_in(a_ends, b_ends)]
        if not len(common):
            return Fragment(n_a=len(a), n_b=len(b), tail_a=a, tail_b=b)
        (a1, a2), (b1, b2) = (np.searchsorted(e, common[[0, -1]], "right") for e in (a_ends, b_ends))
        inner = Fragment.of_groups(both, a[a1:a2], b[b1:b2])
        return Fragment(True, len(a), len(b), True, a[:a1], b[:b1], inner.groups, inner.n_groups,
                        inner.pairs, inner.times, a[a2:], b[b2:])

    @staticmethod
    def of_groups(both: Tokenizers, a: np.ndarray, b: np.ndarray) -> Fragment:
        """Whole groups, without open tokens."""
        found = Alignment(both, a, b)
        pairs, times = np.unique(found.links()[1], return_counts=True)
        return Fragment(groups=b"".join(found.texts()), n_groups=int(found.a_last.sum()), pairs=pairs, times=times)

    def join(self, after: Fragment, both: Tokenizers) -> Fragment:
        """This fragment and the one that follows it."""
        if not (self.valid and after.valid):
            return Fragment(valid=False)
        n_a, n_b = self.n_a + after.n_a, self.n_b + after.n_b
        if not after.closed:
            return Fragment(True, n_a, n_b, self.closed, self.head_a, self.head_b, self.groups, self.n_groups,
                            self.pairs, self.times, np.append(self.tail_a, after.tail_a),
                            np.append(self.tail_b, after.tail_b))
        a, b = np.append(self.tail_a, after.head_a), np.append(self.tail_b, after.head_b)
        if not self.closed:
            return Fragment(True, n_a, n_b, True, a, b, after.groups, after.n_groups, after.pairs, after.times,
                            after.tail_a, after.tail_b)
        between = Fragment.of_groups(both, a, b)
        parts = (self, between, after)
        pairs, place = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, place, np.concatenate([p.times for p in parts]))
        return Fragment(True, n_a, n_b, True, self.head_a, self.head_b, b"".join(p.groups for p in parts),
                        sum(p.n_groups for p in parts), pairs, times, after.tail_a, after.tail_b)


class _Blocks:
    """Collects documents and turns them into rows of ``BLOCK``."""

    def __init__(self) -> None:
        self.made = 0
        self._clear()

    def _clear(self) -> None:
        self.documents: list[tuple] = []
        self.sizes: list[np.ndarray] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def add(self, documents: list[tuple], sizes: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> None:
        """``documents`` as (id, n_a, n_b, n_groups, n_links, hash), and how many ``pairs`` each has."""
        self.documents += documents
        for kept, new in zip((self.sizes, self.pairs, self.times), (sizes, pairs, times)):
            kept.append(new)

    def row(self) -> pa.RecordBatch:
        """The documents so far as one row."""
        pairs, places, documents = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        block = (TaskContext.get().partitionId() << 32) + self.made
        values = [*zip(*self.documents), np.concatenate(self.sizes), places, np.concatenate(self.times), pairs,
                  documents]
        types = [*[pa.int64()] * 5, pa.string(), *[pa.int32()] * 3, *[pa.int64()] * 2]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v).cast(t))
                 for v, t in zip(values, types)]
        self.made += 1
        self._clear()
        return pa.RecordBatch.from_arrays([pa.array([block]), *lists], [c.split()[0] for c in BLOCK.split(", ")])


def _digest(groups: bytes) -> str:
    return hashlib.sha256(groups[:-1]).hexdigest()


def _align_texts(both: Tokenizers, ids: list, texts: list[bytes], blocks: _Blocks) -> None:
    """Align whole texts together; an empty one has no tokens."""
    found = iter(both.encode([b" " + t for t in texts if t]))
    tokens = [next(found) if text else None for text in texts]
    fine = [t for t in tokens if t is not None]
    sizes = np.zeros(len(texts), np.int64)
    if not fine:
        blocks.add([(i, 0, 0, 0, 0, "") for i in ids], sizes, sizes[:0], sizes[:0])
        return
    whole = Alignment(both, *(np.concatenate(side) for side in zip(*fine)))
    a_bounds, b_bounds = (np.cumsum([0, *map(len, side)]) for side in zip(*fine))
    words = whole.texts()
    group_bounds = np.append(0, np.cumsum(whole.a_last))[a_bounds]
    a, pairs = whole.links()
    text_of_a = np.repeat(np.arange(len(fine)), np.diff(a_bounds))
    links = np.bincount(text_of_a[a], minlength=len(fine))
    distinct, times = np.unique((text_of_a[a] << 2 * ID_BITS) | pairs, return_counts=True)
    documents, n = [], 0
    for doc_id, text in zip(ids, tokens):
        if text is None:
            documents.append((doc_id, 0, 0, 0, 0, ""))
            continue
        groups = b"".join(words[a_bounds[n] + b_bounds[n]:a_bounds[n + 1] + b_bounds[n + 1]])
        documents.append((doc_id, len(text[0]), len(text[1]), int(group_bounds[n + 1] - group_bounds[n]),
                          int(links[n]), _digest(groups)))
        n += 1
    sizes[[t is not None for t in tokens]] = np.bincount(distinct >> 2 * ID_BITS, minlength=len(fine))
    blocks.add(documents, sizes, distinct & ((1 << 2 * ID_BITS) - 1), times)


def _short_texts(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, blocks = Tokenizers.of(*paths), _Blocks()
        held = 0
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= TEXT_BYTES or len(texts) == TEXTS_AT_ONCE:
                    _align_texts(both, ids, texts, blocks)
                    held += size
                    ids, texts, size = [], [], 0
                    if held >= BLOCK_BYTES:
                        yield blocks.row()
                        held = 0
            if texts:
                _align_texts(both, ids, texts, blocks)
                held += size
        if blocks.documents:
            yield blocks.row()

    return docs.mapInArrow(run, BLOCK)


def ranges(text: bytes) -> Iterator[tuple[bytes, int, int]]:
    """Ranges of a text: some text around each, and where the range starts and ends in it.

    The text around a range begins and ends where both tokenizers start a token, so
    they find the same tokens in it as in the whole text.  A stretch without such a
    place is not cut.
    """
    start = 0
    while start < len(text):
        end = start + RANGE_BYTES
        found = _BREAK.search(text, end)
        until = found.start() if found else len(text)
        if until - end > RANGE_BYTES or end >= len(text):
            end = until
        since = _last_break(text, start)
        yield text[since:until], start - since, end - since
        start = end


def _last_break(text: bytes, at: int) -> int:
    """The last place up to ``at`` where both tokenizers start a token."""
    reach = 256
    while at:
        places = [m.start() for m in _BREAK.finditer(text, max(0, at - reach), at + 2) if m.start() <= at]
        if places:
            return places[-1]
        if reach >= at:
            break
        reach *= 4
    return 0


def _long_texts(docs: DataFrame, paths: tuple[str, str], staging: Staging) -> DataFrame:
    """Blocks of one document each, from ranges aligned in many tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                row += 1
                for part, (around, start, end) in enumerate(ranges(b" " + text.as_py())):
                    yield _one_row(RANGE, (row, doc_id, part, around, start, end))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers.of(*paths)
        for batch in batches:
            for row in batch.to_pylist():
                found = Fragment.of_range(both, row["text"], row["start"], row["end"])
                yield _one_row(FRAGMENT, (row["row"], row["doc_id"], row["part"], *vars(found).values()))

    def join(rows: pa.Table) -> pa.Table:
        both = Tokenizers.of(*paths)
        rows = rows.sort_by("part")
        found = reduce(lambda one, after: one.join(after, both), map(_fragment, _rows(rows)))
        head = (rows.column(c)[0].as_py() for c in ("row", "doc_id"))
        part = rows.column("part")[0].as_py() // FRAGMENTS_AT_ONCE
        return pa.Table.from_batches([_one_row(FRAGMENT, (*head, part, *vars(found).values()))])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, blocks = Tokenizers.of(*paths), _Blocks()
        for batch in batches:
            for row in _rows(batch):
                # Before its first token every document has a group end.
                found = Fragment(closed=True).join(_fragment(row), both)
                document = (row["doc_id"].as_py(), found.n_a, found.n_b, found.n_groups, int(found.times.sum()),
                            _digest(found.groups) if found.valid else "")
                blocks.add([document], np.array([len(found.pairs)]), found.pairs, found.times)
                yield blocks.row()

    cuts = staging.stage(docs.mapInArrow(cut, RANGE), "text-ranges")
    parts = cuts.agg(F.max("part")).first()[0] or 0
    fragments = cuts.repartition("row", "part").mapInArrow(align, FRAGMENT)
    while parts:
        fragments = (fragments.groupBy("row", F.floor(F.col("part") / FRAGMENTS_AT_ONCE))
                     .applyInArrow(join, FRAGMENT))
        parts //= FRAGMENTS_AT_ONCE
    return fragments.mapInArrow(finish, BLOCK).withColumn("block", -1 - F.col("block"))


def _one_row(schema: str, values: tuple) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(),
             "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    columns = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], types[t]) for v, (_, t) in zip(values, columns)],
                                      [name for name, _ in columns])


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    for i in range(table.num_rows):
        yield {name: table.column(name)[i] for name in table.schema.names}


def _fragment(row: dict) -> Fragment:
    return Fragment(**{name: value.values.to_numpy() if isinstance(value, pa.ListScalar) else value.as_py()
                       for name, value in row.items() if name in Fragment.__dataclass_fields__})


def _pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, count, best``: documents with each pair, and if no pair of its first id has more."""
    found = (blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("found"))
             .groupBy(F.col("found.pairs").alias("pair")).agg(F.sum("found.documents").alias("count")))
    of_first = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return found.withColumn("best", F.col("count") == F.max("count").over(of_first))


def _with_counts(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per document, from its block and the counts of the block's pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                sizes, places, times, count, best = (
                    row[c].values.to_numpy(zero_copy_only=False) if row[c].is_valid else np.empty(0, np.int64)
                    for c in ("sizes", "places", "times", "count", "best"))
                bounds = np.cumsum(np.append(0, sizes))
                times = times.astype(np.int64)
                n_best, count_sum = (np.diff(np.append(0, np.cumsum(times * value[places]))[bounds])
                                     for value in (best.astype(np.int64), count))
                yield pa.RecordBatch.from_arrays(
                    [*(row[c].values for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                     pa.array(n_best), pa.array(count_sum), row["groups_sha256"].values],
                    [c.split()[0] for c in RESULT.split(", ")])

    wanted = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
    lists = (wanted.groupBy("block")
             .agg(F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("found"))
             .select("block", "found.count", "found.best"))
    return blocks.drop("pairs", "documents").join(lists, "block", "left").mapInArrow(run, RESULT)


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers share the bytes of every document.

    ``a_path`` names a byte-level vocabulary of the tokenizers library, ``b_path`` a
    sentencepiece model that puts a blank before a text; a reads the same blank.

    Returns one row per input row: ``doc_id``; ``n_a``, ``n_b``, the tokens; ``n_groups``;
    ``n_links``, the overlapping pairs of tokens; ``n_best``, the links whose pair of ids
    is in as many documents as any pair with that a id; ``count_sum``, over all links the
    documents with their pair; ``groups_sha256`` of the groups written as
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that either tokenizer
    changes, have no tokens: zeros and an empty string.  Repeated rows count each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    is_long = F.coalesce(F.octet_length("text") > RANGE_BYTES, F.lit(False))
    paths = (a_path, b_path)
    with Staging(docs.sparkSession) as staging:
        blocks = staging.stage(_short_texts(texts.filter(~is_long), paths)
                               .union(_long_texts(texts.filter(is_long), paths, staging)), "aligned-tokens",
                               LARGE_ROWS)
        counts = staging.stage(_pair_counts(blocks), "pair-counts")
        return _with_counts(blocks, counts).checkpoint()


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of the two vocabularies in ``TOKENIZER_DIR`` over ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                          f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
