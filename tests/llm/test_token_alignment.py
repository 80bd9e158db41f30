"""Token groups and links against a byte-by-byte comparison."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from storehouse.llm import token_alignment as alignment
from storehouse.sinks.staging import LARGE_ROWS, Staging


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


class Plain:
    """Aligns one text at a time by giving every byte its two tokens."""

    def __init__(self, a_path, b_path):
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def tokens(self, text):
        a = self.a.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(self.letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = []
        for i in self.b.encode(text):
            piece = self.b.id_to_piece(i)
            byte = re.fullmatch("<0x(..)>", piece)
            b.append((i, bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        return (a, b) if b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole else ([], [])

    def links_and_groups(self, text):
        a, b = self.tokens(text) if text else ([], [])
        owners = [[n for n, (_, t) in enumerate(side) for _ in t] for side in (a, b)]
        links = Counter((a[i][0], b[j][0]) for i, j in set(zip(*owners)))
        groups, at = [([], [])], [0, 0]
        a, b = list(a), list(b)
        while a or b:
            side = 0 if at[0] <= at[1] else 1
            token, spelled = (a, b)[side].pop(0)
            groups[-1][side].append(str(token))
            at[side] += len(spelled)
            if at[0] == at[1]:
                groups.append(([], []))
        return links, groups[:-1]

    def table(self, rows):
        found = [(i, *self.links_and_groups(text)) for i, text in rows]
        count = Counter(pair for _, links, _ in found for pair in links)
        best = defaultdict(int)
        for (a, _), n in count.items():
            best[a] = max(best[a], n)
        return sorted(((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                        sum(links.values()), sum(n for p, n in links.items() if count[p] == best[p[0]]),
                        sum(n * count[p] for p, n in links.items()),
                        hashlib.sha256(";".join(f"{','.join(a)}|{','.join(b)}" for a, b in groups).encode())
                        .hexdigest() if groups else "")
                       for i, links, groups in found), key=repr)


ODD = ["", None, " ", "  two  blanks ", "a", "a\n\n  b\t c", "<s> <|endoftext|> </s> <0x41>", "▁ already marked",
       "日本語のテキスト と emoji 👩‍👩‍👧 é é", "a   b　 c", "x" * 300, "don't we'll 12345 3.14", "\x00\x01 \r\n"]


@pytest.mark.parametrize("range_bytes", [1 << 16, 40, 3])
def test_matches_a_comparison_of_every_byte(spark, documents, prose, paths, monkeypatch, range_bytes):
    monkeypatch.setattr(alignment, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(alignment, "TEXT_BYTES", 200)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 400)
    monkeypatch.setattr(alignment, "FRAGMENTS_AT_ONCE", 3)
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", range_bytes)
    rows = [(i, text) for i, text in enumerate(ODD)]
    rows += [(100 + i, prose(5 * i, i)) for i in range(12)] + [(100, prose(30, 1)), (None, prose(30, 1)), (105, prose(25, 5))]
    found = alignment.aligned_tokens(documents([(*r, None) for r in rows]), *paths)
    assert sorted(map(tuple, found.collect()), key=repr) == Plain(*paths).table(rows)


def test_fragments_join_in_any_order(paths, prose, monkeypatch):
    monkeypatch.setattr(alignment, "RANGE_BYTES", 7)
    both = alignment.Tokenizers.of(*paths)
    text = b" " + (prose(40, 9) + " 日本語 " + prose(9, 2)).encode()
    parts = [alignment.Fragment.of_range(both, *r) for r in alignment.ranges(text)]
    left = reduce(lambda one, after: one.join(after, both), parts)
    right = reduce(lambda after, one: one.join(after, both), reversed(parts))
    assert len(parts) > 20
    for one, other in zip(vars(left).values(), vars(right).values()):
        assert np.array_equal(one, other)


def test_an_empty_table_gives_no_rows(spark, documents, paths):
    assert alignment.aligned_tokens(documents([]), *paths).count() == 0


def test_every_document_of_a_table(spark, odd, paths):
    texts = pd.read_parquet(f"{odd}/documents.parquet", columns=["doc_id", "text"]).astype(object)
    rows = list(texts.where(texts.notna(), None).itertuples(index=False, name=None))
    found = alignment.document_alignments(spark, odd)
    assert sorted(map(tuple, found.collect()), key=repr) == Plain(*paths).table(rows)


def test_large_rows_are_written_and_read_a_few_at_a_time(spark):
    numbers = F.transform(F.sequence(F.lit(1), F.lit(500_000)), lambda i: F.xxhash64(i, "id"))
    with Staging(spark) as staging:
        rows = staging.stage(spark.range(0, 12, 1, 1).select(numbers.alias("numbers")), "large", LARGE_ROWS)
        file = pq.ParquetFile(rows.inputFiles()[0].removeprefix("file://")).metadata
        assert file.num_rows == 12
        assert max(file.row_group(i).num_rows for i in range(file.num_row_groups)) <= 4
