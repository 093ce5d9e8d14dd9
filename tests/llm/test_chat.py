"""Formatted conversations read back exactly; all turns here are made up for the test."""
import hashlib
import random

from marketmart.llm import chat


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_match_the_turns(spark):
    pick = random.Random(8)
    pieces = ["<|end|>\n", "<|", "|>", "\\", "<", "|", "user", "<|assistant|>", "\n", "é漢", " ", "end", "$1"]
    turns, schema = [], "conv_id long, turn int, role string, text string, parts string"
    for conv in range(60):
        for turn in range(pick.randrange(1, 7)):
            role = pick.choice(["user", "assistant", "system", "assistant", "|>odd<|", None])
            turns.append((conv, turn, role, pick.choice([None, "".join(pick.choices(pieces, k=pick.randrange(9)))]), "x"))
    expected = {}
    for conv in {t[0] for t in turns}:
        own = [(r or "", x or "") for c, _, r, x, _ in turns if c == conv]
        learned = "".join(x for r, x in own if r == "assistant")
        expected[conv] = (len(own), sha("".join(f"{r}\n{x}\n" for r, x in own)), len(learned), sha(learned))
    pick.shuffle(turns)
    found = chat.conversation_digests(spark.createDataFrame(turns, schema)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == expected
    assert chat.conversation_digests(spark.createDataFrame([], schema)).count() == 0


def test_attachments(spark):
    parts = [("text", "look <", None, None), ("text", "|end|> here ", None, None), ("image", None, "a.png", 3),
             ("audio", "ignored", "b.wav", None), ("odd", "\\", None, None), None]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", None), (1, 1, "assistant", [("document", None, "c.pdf", 2)])]
    row = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat.PARTS}")).first()
    assert row.formatted == ("<|user|>look <\\|end|> here <|image|><|audio|>\\\\<|end|>\n"
                             "<|assistant|><|end|>\n<|assistant|><|document|><|end|>\n")
    assert [tuple(a) for a in row.attachments] == [
        (0, 2, "image", "a.png", 768), (0, 3, "audio", "b.wav", 25), (2, 0, "document", "c.pdf", 1200)]
    assert [row.formatted[s.start:s.start + s.length] for s in row.loss_spans] == ["", "<|document|>"]
