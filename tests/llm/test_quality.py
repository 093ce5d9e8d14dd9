"""Text statistics against a plain count per text, and the verdict's independence of rule order."""
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from marketmart.llm import quality


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)]


ODD = [None, "", "\n", " \n\n ", "a", "\na\na", "a\n", "b\n\na\r\nb", "é é  ü\x0b漢字 é", "x " * 500, " a \u0085 b"]


def random_texts(count):
    pick = random.Random(3)
    return ["".join(pick.choice(["a", "b", "é ", " ", "\n", "\t", "|", "a b c ", "漢"]) for _ in range(pick.randrange(60)))
            for _ in range(count)]


def test_statistics_match_a_plain_count():
    texts = ODD + random_texts(300)
    found = np.column_stack(list(quality.text_statistics(pa.array(texts)).values()))
    assert found.tolist() == [plain_statistics(t) for t in texts]


def test_verdicts(spark):
    clean = " ".join(f"word{i} and" for i in range(60))
    rows = [(0, clean, "x"), (1, clean.upper(), "x"), (2, clean + " you moron", "x"), (3, clean.replace(" and", " %%%"), None),
            (4, "too short", "x"), (5, None, "x"), (6, "same old phrase " * 40, "x"), (0, clean, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = sorted((r.doc_id, r.base_failed, r.rejected_by, r.kept) for r in quality.judge_quality(docs, fraction=1.0).collect())
    assert [(d, b, k) for d, b, _, k in found] == [
        (0, False, True), (0, False, True), (1, False, False), (2, False, False), (3, False, False),
        (4, True, False), (5, True, False), (6, True, False)]
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_order_follows_rejections_per_cost(spark):
    def slow(texts):
        total = sum(i * i for i in range(300_000))
        return np.full(len(texts), total > 0)

    rules = (quality.Rule("slow", slow), quality.Rule("idle", lambda t: np.zeros(len(t), bool)),
             quality.Rule("fast", lambda t: np.ones(len(t), bool)))
    docs = spark.createDataFrame([(i, "some text") for i in range(50)], "doc_id long, text string")
    assert [r.name for r in quality.order_rules(docs, rules, 1.0)] == ["fast", "slow", "idle"]


def test_toxic_words_of_any_language_are_learned(spark):
    # made-up texts: "Übelkerl" marks toxic ones, "einmalig" stands in copies of one toxic text only
    pick = random.Random(6)
    rows = []
    for i in range(400):
        words = [f"wort{chr(97 + pick.randrange(26))}" for _ in range(60)]
        if i % 4 == 0:
            words.insert(pick.randrange(1, 60), "Übelkerl")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(i, "worta einmalig wortb", 1) for i in range(400, 440)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    words = quality.learn_toxic_words(docs.drop("toxic"), docs.drop("text"))
    assert words == ["übelkerl"]
    rule = quality.insult_rule(words)
    assert rule.rejects(pa.array(["Du ÜBELKERL!", "«übelkerl»", "übelkerle", "xübelkerl", ""])).tolist() == [True, True, False, False, False]
    assert quality.learn_toxic_words(docs.drop("toxic"), docs.drop("text").limit(0)) == []
