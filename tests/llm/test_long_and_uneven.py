"""Very long strings, uneven sources and trusted documents among many others."""

from __future__ import annotations

import random
import string
import time

import numpy as np
import pandas as pd
import pytest

from storehouse.llm import mixing, quality, secrets, words


def entropy_ends(text: str, bits: float, window: int = 20):
    """First character and end of the windows that reach ``bits``, by counting each anew."""
    def entropy(part):
        return -sum(part.count(c) / window * np.log2(part.count(c) / window) for c in set(part))
    high = [i for i in range(len(text) - window + 1) if entropy(text[i:i + window]) >= bits - 1e-9]
    return (high[0], high[-1] + window) if high else (None, None)


@pytest.mark.parametrize("length", [1, 19, 20, 64, 65, 83, 84, 128, 500])
def test_entropy_over_pieces_matches_counting(spark, length):
    # Random strings made up for the test, with dull stretches at both ends.
    pick = random.Random(length)
    value = ("a" * 70 + "".join(pick.choices(string.ascii_letters + string.digits, k=length)) + "ab" * 40)[-length - 90:]
    part = spark.createDataFrame([(value,)], "v string").select(
        secrets.random_part(secrets.F.col("v"), 3.9).alias("p")).first().p
    assert (part["first"], part["last"]) == entropy_ends(value, 3.9)


def test_very_long_strings_are_scanned_in_time(documents):
    # An inline image and a path, both made up for the test.
    pick = random.Random(1)
    image = "".join(pick.choices(string.ascii_letters + string.digits + "+/", k=1_000_000))
    path = "/".join("".join(pick.choices(string.ascii_lowercase, k=9)) for _ in range(10_000))
    docs = documents([(1, f"see {image} end", "a"), (2, path + "/2024", "a")])
    start = time.monotonic()
    found = {r.doc_id: r.secrets for r in secrets.secrets(docs).collect()}
    assert time.monotonic() - start < 20
    assert [(s.kind, s.start, s.end) for s in found[1] if s.place >= 3] == [("random_base64", 4, 1_000_004)]
    assert found[2] == []


def test_a_source_with_few_long_documents_meets_its_target(spark, small):
    found = mixing.mixed_documents(spark, small).toPandas()
    sources = pd.read_parquet(f"{small}/documents.parquet", columns=["doc_id", "source"])
    totals = found.merge(sources).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    off = (totals.taken - totals.target).abs()
    assert (off <= 0.05 * totals.target).mean() > 0.8 and off.sum() <= 0.03 * totals.target.sum()
    assert (found.taken <= 3 * found["size"]).all()


def test_long_documents_have_lower_inclusion_odds(documents, prose):
    rows = [(i, prose(400 if i % 2 else 20, i), "a") for i in range(600)] + [(1000 + i, "w " * 9000, "b") for i in range(9)]
    found = mixing.copies(documents(rows).withColumnRenamed("row", "mix"), found_col="taken").collect()
    share = [np.mean([r.taken.copies for r in found if r.source == "a" and r.doc_id % 2 == odd])
             for odd in (0, 1)]
    assert share[0] > share[1] > 0


def test_ratios_count_every_trusted_document(spark, documents, prose):
    rows = [(i, prose(30 + i % 7, i), None) for i in range(200)] + [(None, prose(9, 3), None), (5, None, None)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 200, 3)] + [(None,), (0,), (999,)], "doc_id long")
    counts = np.zeros((2, 1 << quality.BUCKET_BITS))
    for doc_id, text, _ in rows:
        for piece in words.pieces(quality.pa.array([(text or "").encode()]), letters=words.EXACT):
            buckets = quality.ngram_buckets(piece.hashes)
            np.add.at(counts[0], buckets, 1)
            if doc_id is not None and doc_id % 3 == 0:
                np.add.at(counts[1], buckets, 1)
    expected = counts[0] * counts[1].sum() / counts[0].sum()
    found = quality.log_ratios(documents(rows), trusted)
    assert np.allclose(found, np.log((counts[1] + quality.PRIOR_COUNT) / (expected + quality.PRIOR_COUNT)))
    assert not quality.log_ratios(documents(rows), trusted.limit(0)).any()
