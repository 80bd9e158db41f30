"""Near duplicates and repeated passages against brute force."""

import numpy as np

from storehouse.llm import groups
from storehouse.llm.components import connected_components
from storehouse.llm.near_duplicates import Similarity, fewest_matches, near_duplicates
from storehouse.llm.stages import without_near_duplicates


def shingles(text, size):
    words = (text or "").lower().split()
    size = min(size, len(words)) or 1
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(rows, size, percent):
    sets = [shingles(t, size) for _, t, _ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    lowest = {}
    for i, row in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), row[0]), row[0])
    return sorted((row[0], len(sets[i]), lowest[find(i)]) for i, row in enumerate(rows))


def edited(text, every, shift):
    words = text.split()
    for i in range(shift, len(words), every):
        words[i] = f"new{shift}x{i}"
    return " ".join(words)


def test_groups_match_brute_force(documents, prose, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_ROWS", 4)
    base = prose(200, 1)
    rows = [(100 - i, edited(base, 70, i), "a") for i in range(1, 30)]
    rows += [(200 + i, prose(60, i + 50), None) for i in range(10)]
    rows += [(300, None, "a"), (301, "", "a"), (302, "  \n", "b"), (303, "Ka Lo", "b"), (304, "ka lo", "b"),
             (305, base, "a"), (306, base.upper(), "a"), (306, base.upper(), "a")]
    found = near_duplicates(documents(rows), like=Similarity(3, 85)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays(documents, prose):
    base = prose(300, 3)
    rows = [(1, base, "a"), (1, base, "a"), (2, edited(base, 150, 7), "b"), (3, prose(50, 9), "b"), (4, None, "b")]
    kept = without_near_duplicates(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert near_duplicates(documents([])).count() == 0


def test_different_texts_stay_without_or_under_one_id(documents, prose):
    base = prose(300, 5)
    rows = [(None, prose(50, 1), "a"), (None, prose(50, 2), "a"), (7, prose(50, 3), "a"), (7, prose(50, 4), "b"),
            (None, base, "a"), (None, base, "b"), (None, edited(base, 150, 7), "b")]
    kept = [r.text for r in without_near_duplicates(documents(rows)).collect()]
    assert len(kept) == 5 and {r[1] for r in rows[:4]} < set(kept)


def test_pruning_keeps_likely_pairs():
    fewest = fewest_matches(0.8, 100, 25, 1e-6)
    assert fewest == sorted(fewest) and 40 < fewest[-1] < 70


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "left long, right long")).collect())
    assert found == {**{i: 1 for i in range(1, 21)}, **{i: 100 for i in range(100, 140)}}
