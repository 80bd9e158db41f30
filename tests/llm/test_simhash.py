"""Fingerprints and their groups against a plain search over all pairs."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash

from storehouse.llm import simhash


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42)
              for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids: list, bits: list[int], most: int) -> list:
    """The smallest id each row reaches, by joining groups until nothing changes."""
    group = list(range(len(ids)))
    for i, a in enumerate(bits):
        for j in range(i):
            if (a ^ bits[j]).bit_count() <= most and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for i, g in enumerate(group):
        if ids[i] is not None:
            lowest[g] = min(lowest.get(g, ids[i]), ids[i])
    return [lowest.get(g) for g in group]


def assert_like_plain(rows, texts):
    bits = [plain_fingerprint(text) for _, text in texts]
    components = plain_components([i for i, _ in texts], bits, 3)
    expected = sorted(((i, b, c) for (i, _), b, c in zip(texts, bits, components)), key=repr)
    assert sorted(((r.doc_id, r.bits % (1 << 64), r.component_id) for r in rows), key=repr) == expected


def test_groups_match_a_search_over_all_pairs(spark, documents, prose):
    long = prose(400, 1)
    texts = [(7, long), (3, long + " end"), (9, long.upper()), (4, prose(50, 2)), (4, prose(50, 2)),
             (5, None), (6, ""), (2, " \n\t "), (None, long), (None, prose(40, 3)), (1, "one"),
             (8, "One\n"), (10, "one two"), (11, "ÉTÉ été"), (12, prose(50, 2) + " a b c")]
    docs = documents([(i, t, None) for i, t in texts])
    assert_like_plain(simhash.similar_fingerprints(docs, shingle_words=3).collect(), texts)


def test_no_pair_within_three_bits_is_missed():
    random = np.random.default_rng(5)
    first = random.integers(0, 1 << 64, 3000, dtype=np.uint64)
    second = first.copy()
    for i in range(len(second)):
        for bit in random.choice(64, i % 5, replace=False):
            second[i] ^= np.uint64(1 << int(bit))
    tables = simhash.DistanceTables()
    meet = (tables.meeting_keys(first) == tables.meeting_keys(second)).any(axis=1)
    bits = np.concatenate([first, second])
    left, right = np.arange(3000), np.arange(3000, 6000)
    kept, _ = tables.within(bits, tables.to_references(bits), left, right, 3)
    near = np.bitwise_count(first ^ second) <= 3
    assert meet[near].all()
    assert kept.tolist() == np.flatnonzero(near).tolist()


def test_long_texts_are_read_in_pieces(monkeypatch, prose):
    text = prose(500, 4) + "\n" + "x" * 300 + " " + prose(20, 5)
    expected = plain_fingerprint(text)
    monkeypatch.setattr(simhash, "PIECE_BYTES", 7)
    monkeypatch.setattr(simhash, "HASHES_AT_ONCE", 5)
    assert simhash.fingerprint(text.encode(), 3) == expected


def test_an_empty_table_gives_no_rows(spark, documents):
    assert simhash.similar_fingerprints(documents([])).count() == 0


def test_every_document_of_a_table(spark, small, odd):
    for root in (small, odd):
        texts = list(pd.read_parquet(f"{root}/documents.parquet", columns=["doc_id", "text"])
                     .astype(object).where(lambda t: t.notna(), None).itertuples(index=False, name=None))
        found = simhash.document_fingerprints(spark, root).collect()
        assert_like_plain([type("Row", (), {"doc_id": r.doc_id, "bits": int(r.fingerprint, 16),
                                            "component_id": r.component_id}) for r in found], texts)
