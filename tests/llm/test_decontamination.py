"""Contamination against a search of every window in every document."""
import random
import re

from pyspark.sql import functions as F

from marketmart.llm import decontamination


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_result(text, items, window):
    doc, hit, named = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        for s in range(max(1, len(own) - window + 1)) if own else ():
            part = own[s:s + window]
            for i in range(len(doc) - len(part) + 1):
                if doc[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    named.add(item_id)
    return len(doc), len(hit), sorted(str(n) for n in named if n is not None), bool(hit) and 20 * len(hit) >= len(doc)


def test_matches_a_full_search(spark):
    pick = random.Random(9)
    letters = ["a", "B", "b", "c", "É", "é", "d1", "漢"]
    item_texts = [" ".join(pick.choices(letters, k=k)) for k in (1, 3, 5, 6, 7, 9, 14, 20)] + ["a a a a a a a a", None, "--", "a b c d1 é"]
    items = [(i if i else None, t, "x") for i, t in enumerate(item_texts)] + [(3, item_texts[4], "x")]
    texts = [None, "", "?!", "a", "a, b. C-d1 É"]
    for _ in range(60):
        parts = [" ".join(pick.choices(letters, k=pick.randrange(12))), pick.choice(item_texts) or "", " ".join(pick.choices(letters, k=pick.randrange(60)))]
        texts.append(pick.choice([" ", ", ", "\n"]).join(parts))
    docs = [(i, t, 1) for i, t in enumerate(texts)] + [(2, texts[9], 1)]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string, row int"), spark.createDataFrame(items, "item_id long, text string, word string"), window=6)
    key = lambda r: (r[0], r[1:])
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(
        ((d, *plain_result(t, [i[:2] for i in items], 6)) for d, t, _ in docs), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontamination.find_contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in decontamination.find_contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [], False)]


def test_proximity(spark):
    index = spark.createDataFrame([(1, p, t) for p, t in enumerate([5, 7, 7, 8, 7, 7, 7, 9, 5])], "row long, position int, term long")
    terms = spark.createDataFrame([(5, 8), (5, 9)], "left long, right long")
    found = decontamination.proximity_matches(index, terms, 3).select("left", "right", "left_position", "right_position")
    assert sorted(map(tuple, found.collect())) == [(5, 8, 0, 3), (5, 9, 8, 7)]
    assert found.where(F.col("left").isNull()).count() == 0
