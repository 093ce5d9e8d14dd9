"""Fingerprints against a plain count of bits, and groups against a comparison of all pairs."""
import random

import numpy as np
import pytest
import xxhash

from marketmart.llm import fingerprints as fp


def plain_fingerprint(text, width):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashed = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashed) > len(hashed))


def plain_groups(codes, limit):
    """Smallest position reachable over links, by search from every code."""
    group = {}
    for first in range(len(codes)):
        if first in group:
            continue
        group[first], todo = first, [first]
        while todo:
            a = todo.pop()
            for b in range(len(codes)):
                if b not in group and (codes[a] ^ codes[b]).bit_count() <= limit:
                    group[b] = first
                    todo.append(b)
    return group


def made_up_codes(pick, count):
    codes = [0, (1 << 64) - 1]
    while len(codes) < count:
        code = pick.getrandbits(64)
        for _ in range(pick.randrange(1, 12)):
            for _ in range(pick.randrange(5)):
                code ^= 1 << pick.randrange(64)
            codes.append(code)
    pick.shuffle(codes)
    return codes


def test_fingerprint_of_sections(monkeypatch):
    monkeypatch.setattr(fp, "SECTION_BYTES", 20)
    pick = random.Random(3)
    texts = ["", " \t\n", "One", "one two  THREE", "a b c d", "Été   x été y z"]
    texts += [" ".join(pick.choice(["alpha", "B", "gamma" * 9, "中文"]) for _ in range(n)) for n in (3, 4, 5, 40, 90)]
    for text in texts:
        for width in (1, 4):
            assert fp.fingerprint(text.encode(), width) == plain_fingerprint(text, width)


@pytest.mark.parametrize("at_once", [64, 1 << 20])
def test_index_finds_all_pairs_of_a_bucket(monkeypatch, at_once):
    monkeypatch.setattr(fp, "PAIRS_AT_ONCE", at_once)
    codes = np.array(made_up_codes(random.Random(4), 700), np.uint64)
    bucket = np.array([k % 3 for k in range(len(codes))])
    a, b = fp.linked_codes(codes, bucket, 4)
    group = np.arange(len(codes))
    group = fp.join_groups(group, a, b)
    for k in range(3):
        rows = np.flatnonzero(bucket == k)
        expected = plain_groups([int(c) for c in codes[rows]], 4)
        names = {}
        for i, row in enumerate(rows):
            assert names.setdefault(expected[i], group[row]) == group[row]
        assert len(set(names.values())) == len(names)
    assert len(fp.linked_codes(codes[:0], bucket[:0], 4)[0]) == 0


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(fp, "BUCKET_CODES", 20)  # so that buckets are dealt again
    monkeypatch.setattr(fp, "GROUP_ROWS", 300)
    codes = list(dict.fromkeys(made_up_codes(random.Random(5), 500)))
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)]
    links = fp._links(spark.createDataFrame(rows, "doc_id long, code long"), 4)
    found = {r.node: r.component for r in fp.connected_components(links).collect()}
    assert found == {i: g for i, g in plain_groups(codes, 4).items() if i != g}


def test_documents(spark):
    schema = "doc_id long, text string, code string, component long"
    assert fp.similar_fingerprints(spark.createDataFrame([], schema)).count() == 0
    long = " ".join(f"word{i % 977} of{i % 13}" for i in range(3000))
    texts = [(7, "One two three four five"), (3, "one TWO three four five"), (9, None), (8, " "), (None, " "), (None, "alone"),
             (5, long), (4, long + " more"), (5, long), (6, "something else that is not like the others")]
    found = fp.similar_fingerprints(spark.createDataFrame([(*t, "x", 1) for t in texts], schema)).collect()
    by_text = {}
    for doc, text in texts:
        by_text.setdefault(doc, []).append(f"{plain_fingerprint(text, 4):016x}")
    assert sorted((r.doc_id or -1, r.fingerprint) for r in found) == sorted((d or -1, f) for d, fs in by_text.items() for f in fs)
    assert {(r.doc_id, r.component_id) for r in found} == {
        (7, 3), (3, 3), (9, 8), (8, 8), (None, 8), (None, None), (5, 4), (4, 4), (6, 6)}
