"""Groups of near-duplicates against a comparison of all pairs, and components against a plain search."""
import random

from marketmart.llm import near_dedup
from marketmart.llm.components import connected_components


def plain_components(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def plain_set(text, width):
    words = [w.lower() for w in (text or "").split()]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_components(spark):
    pick = random.Random(5)
    links = ([(i, i + 1) for i in range(100, 140)] + [(500, 500 + i) for i in range(60)] + [(7, 7), (9, 8), (8, 9)]
             + [(pick.randrange(1000, 1200), pick.randrange(1000, 1200)) for _ in range(120)])
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links + [(3, None)], "a long, b long")).collect()}
    assert found == {x: c for x, c in plain_components(links).items() if x != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 400)  # so that buckets fall into several blocks
    pick = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "one", "ONE", "one two", "one two", "two one"]
    for _ in range(12):
        base = [pick.choice(vocabulary) for _ in range(pick.randrange(30, 120))]
        for _ in range(pick.randrange(1, 14)):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    pick.shuffle(rows)
    for width, percent in ((3, 85), (5, 80)):
        sets = [plain_set(t, width) for t in texts]
        links = [(a, b) for a in range(len(sets)) for b in range(a)
                 if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        expected = plain_components(links)
        found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, root int"), width, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {
            i: (len(s), expected.get(i, i), expected.get(i, i) == i) for i, s in enumerate(sets)}


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (9, "A b c d e f")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(((r.doc_id or -1), r.component_id, r.kept) for r in found) == [
        (-1, 4, False), (4, 4, True), (4, 4, True), (9, 4, False)]
