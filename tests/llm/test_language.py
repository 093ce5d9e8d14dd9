"""Forward-backward against all label sequences, and accuracy on held-out and code-switched text."""
import itertools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketmart.llm import language


def test_forward_backward_matches_enumeration(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 3)
    pick = np.random.default_rng(1)
    first, transitions = np.array([0, 0, 1, 8, 8, 11]), pick.normal(size=(2, 2))
    factors = pick.random((11, 2))
    found = language.expected_words(factors, first, transitions)
    for d in range(5):
        own, total, expected = factors[first[d]:first[d + 1]], 0, np.zeros(2)
        for path in itertools.product(range(2), repeat=len(own)) if len(own) else ():
            for start in range(2):
                weight = np.prod([np.exp(transitions[a, b]) * f[b] for a, b, f in zip((start, *path), path, own)])
                total += weight
                expected += weight * np.bincount(path, minlength=2)
        assert np.allclose(found[d], expected / (total or 1))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.document_languages(spark, folder).where("held_out").join(docs, "doc_id").select("lang", "lang_pred", "score").collect()
    right = [r.lang == r.lang_pred for r in found]
    assert len(right) > 200 and sum(right) / len(right) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_switches_and_odd_texts(spark):
    english = ["the cat sat with that other thing", "they were thinking there", "this and that with the other"] * 8
    german = ["der Hund und die Katze ist nicht schön", "ich möchte noch ein Stück", "und dann ging sie nach Hause"] * 8
    labelled = spark.createDataFrame([(t, "en") for t in english] + [(t, "de") for t in german] + [(None, "en"), ("x", None)], "text string, lang string")
    texts = ["THE OTHER THING, that cat", "und noch nicht schön", "the other thing with that und", None, "", "12 !?", "und dann the cat sat with that thing", "漢字"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, labelled).collect()}
    assert [found[i][0] for i in range(7)] == ["en", "de", "en", "und", "und", "und", "en"]
    assert found[3][1] == 0 and found[7][0] in ("en", "de")
    assert {r.lang_pred for r in language.identify_languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), labelled).count() == 0
