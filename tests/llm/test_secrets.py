"""Secrets by form and by guess cost; every credential here is made up for the test."""
import random
import re

from marketmart.llm import secrets
from marketmart.llm.tokens import vocabulary_path


def plain_base(text):
    found = []
    for kind, pattern, least in (("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
                                 ("access", r"(AKIA)[A-Z0-9]+", 20), ("hex", r"()[0-9a-f]+", 24)):
        for m in re.finditer(pattern, text, re.I | re.A if kind == "assign" else 0):
            if len(m[2] if kind == "assign" else m[0]) >= least:
                found.append((m.start(), ("assign", "access", "hex").index(kind), m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_forms(spark):
    pick = random.Random(4)
    parts = ["password", "Token", "api_key", "apikey", "=", ": ", '"', " ", "abc", "key", "AKIA", "ABCD1234", "0a1b2c3d4e5f", "é", "ſecret", "\n", "secret"]
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "guess"] for r in secrets.scan_secrets(docs).collect()}
    assert found == {i: plain_base(t or "") for i, t in enumerate(texts)}
    assert secrets.scan_secrets(docs.limit(0)).count() == 0


def test_guess_cost():
    ranks = secrets.word_ranks(vocabulary_path(None))
    cost = lambda value: secrets.guess_cost(value, ranks)
    assert cost("") == 0 and cost("x7") == 2
    for easy in ("password", "Sunshine1999", "aaaaaaaaaaaaaaaa", "qwertyuiop", "2021-03-14", "loveyouforever"):
        assert cost(easy) < 10, easy
    for hard in ("x9#Kq2!vLp8z", "gT7_wq9ZpR4m"):
        assert cost(hard) >= 10, hard
    assert cost("correct") < cost("cOrrect") < cost("correct7")


def test_contexts():
    ranks = secrets.word_ranks(vocabulary_path(None))
    text = "é the passphrase is x9#Kq2!vLp8z. login: sunshine then password=abcdef"
    start = text.index("x9#")
    assert secrets.find_spans(text, ranks, 10.0) == [(start, start + 12, "guess"), (text.index("password="), len(text), "assign")]


def test_short_random_values():
    ranks, pick = secrets.word_ranks(vocabulary_path(None)), random.Random(8)
    for length in (8, 9):
        for _ in range(50):
            value = "".join(pick.choices("bcdfghjkmnpqrstvwxz23456789#%+", k=length))
            assert secrets.find_spans(f"passphrase: {value}", ranks, 10.0) == [(12, 12 + length, "guess")], value
    for word in ("sunshine", "password", "aaaaaaaa", "20210314", "qwertyui", "something"):
        assert secrets.find_spans(f"passphrase: {word}", ranks, 10.0) == [], word


def test_context_words_in_a_row():
    ranks = secrets.word_ranks(vocabulary_path(None))
    for before in ("login password is ", "secret passphrase: ", "login passphrase=", "authorization: bearer ", "login credentials private key -> "):
        assert secrets.find_spans(f"{before}x9#Kq2!vLp8z.", ranks, 10.0) == [(len(before), len(before) + 12, "guess")], before
    assert secrets.find_spans("login passphrase=sunshine", ranks, 10.0) == []
    inside = "passphrase: x9#Kq2!vL-token-p8zW4rT6y"
    assert secrets.find_spans(inside, ranks, 10.0) == [(12, len(inside), "guess")]


def test_long_texts_with_many_secrets():
    ranks = secrets.word_ranks(vocabulary_path(None))
    lines = "password=abcdef1 and login: x9#Kq2!vLp8z\n" * 100_000  # ends in seconds only if the work grows in proportion
    found = secrets.find_spans(lines, ranks, 10.0)
    assert [kind for *_, kind in found] == ["assign", "guess"] * 100_000
    assert secrets.find_spans("login:" * 100_000 + "password=abcdef", ranks, 10.0)[-1][2] == "assign"
