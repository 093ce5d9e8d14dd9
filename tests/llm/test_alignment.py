"""Aligned tokenizers against a plain walk over the tokens of whole texts."""
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from marketmart.llm import alignment

TEXTS = [None, "", " ", "a", "Some plain words, and some more.", "two  blanks\n\tand lines \r\n", " starts blank", "ends blank ",
         "<|endoftext|> <s> </s>", "ﬁ ½ Straße  中文 字 😀 x", "wide　blank   here", "a ▁ marked blank", "don't we'll 'LL",
         "x" * 500, "été à l'école " * 30, "\x00 zero \x1c"]


def plain_alignment(texts):
    """Tokens, groups and links of whole texts, and the corpus-wide counts of linked pairs."""
    folder = os.environ["TOKENIZER_DIR"]
    by_bytes = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    by_bytes.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found = []
    for text in texts:
        wanted = (" " + text).encode() if text else b""
        a, b = [], []
        if text:
            encoded = by_bytes.encode(" " + text, add_special_tokens=False)
            a = [(i, len(token)) for i, token in zip(encoded.ids, encoded.tokens)]  # a character stands for a byte
            spelled = b""
            for i in pieces.encode(text):
                part = bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
                spelled += part
                b.append((i, len(part)))
            if spelled != wanted:
                a, b = [], []
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([size for _, size in tokens]).tolist()
            spans.append([(i, end - size, end) for (i, size), end in zip(tokens, ends)])
        links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if before < e <= cut) for side in spans) for before, cut in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), groups, links))
    return found, Counter(link for *_, links in found for link in links)


def test_documents(spark):
    pick = random.Random(6)
    texts = TEXTS + [" ".join(pick.choice(["antidisestablishment", "naïve", "x1y2", "Blah.", "foo-bar", "(q)"]) for _ in range(50)) for _ in range(9)]
    found, counts = plain_alignment(texts)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = {
        i: (n_a, n_b, len(groups), len(links), sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, (n_a, n_b, groups, links) in enumerate(found)}
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, pair string")
    for known in (1 << 20, 40, 0):  # with few known pairs the others are joined
        rows = alignment.align_tokenizers(docs, known_pairs=known).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    assert sum(n_a > 0 for n_a, *_ in found) > 15


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert alignment.align_tokenizers(spark.createDataFrame([], schema)).count() == 0
    rows = alignment.align_tokenizers(spark.createDataFrame([(None, "one"), (2, "one"), (2, "one")], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 1, 3), (2, 1, 3), (2, 1, 3)]


def test_group_ends():
    assert alignment.group_ends(np.array([2, 5, 9]), np.array([3, 5, 6, 7, 9])).tolist() == [1, 1, 4, 1, 1, 4, 4, 4]


def test_cuts():
    cuts, first = alignment.cut_at_blanks(pa.array(["ab c  d é f", None, "", " x", "  y z"]))
    assert cuts.to_pylist() == [" ab", " c  d", " é", " f", "  x", "   y", " z"]
    assert first.tolist() == [0, 4, 4, 4, 5, 7]
