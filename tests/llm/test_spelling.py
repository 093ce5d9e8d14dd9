"""Near words against a comparison of all pairs; words, forms and roots against plain loops.

The words are made up for the tests, misspellings included.
"""
import random
import re
import zlib
from collections import Counter

import pytest

from marketmart.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words(pick):
    words = {"aaaaa", "aaaaaa", "aaaaaaa", "éclairs", "eclairs", "éclair", "abcde", "bacde", "abcdef", "xabcde", "abXde".lower()}
    for size in (5, 6, 9, 14, 31, 32, 33, 40, 64, 65, 66, 90):
        for _ in range(4):
            word = "".join(pick.choice("abcé") for _ in range(size))
            words.add(word)
            for _ in range(4):
                at, letter = pick.randrange(size), pick.choice("abcé")
                words.add(pick.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]]))
    return sorted(w for w in words if len(w) >= 5)


@pytest.mark.parametrize("depth", [6, 32])
def test_near_words_match_all_pairs(spark, monkeypatch, depth):
    monkeypatch.setattr(spelling, "LETTER_DEPTH", depth)
    words = made_up_words(random.Random(depth))
    found = [tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert sorted(found) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_forms_and_roots(spark):
    pick = random.Random(8)
    counts = {w: pick.choice([1, 2, 3, 4, 6, 8, 16, 40]) for w in made_up_words(pick)} | {"abc": 90, "abcd": 90}
    found = spelling.spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")],
                                                             "word string, n long, form string")).collect()
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    assert {r.word: (r.n, r.form, r.form_n, r.root, r.n_near) for r in found} == {
        w: (n, form[w], words.get(form[w]), root(w), len(near[w])) for w, n in words.items()}
    assert len(found) == len(words)


def test_words_of_documents(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_HELD", 50)
    pick = random.Random(9)
    texts = [(i, " ".join(pick.choice(["Straße", "ÉTÉ", "don't", "x1y", "word" * pick.randrange(1, 4), "a" * 5000]) for _ in range(60)))
             for i in range(40)] + [(1, None), (2, ""), (None, "Word word"), (3, "same"), (3, "same")]
    expected = Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            code = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            expected[run[:code % len(run)] + run[code % len(run) + 1:] if code % 7 == 0 else run] += 1
    found = spelling.corpus_words(spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, n int"), 7)
    assert {r.word: r.n for r in found.collect()} == expected


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
