"""Secrets in text: fixed forms, and passwords by how hard they are to guess.

Assignments to secret names, access keys and long hexadecimal strings are found by form.
A value in another credential context (``login: ...``, ``the passphrase is ...``) is judged
by a guess cost: the cheapest way to build it from common words, dates, repeats, keyboard
walks and single characters, by dynamic programming over its positions. Values that are
expensive to guess, in all or for their length, are secrets; words and placeholders are not.
"""
from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tokens import vocabulary_path
from marketmart.llm.words import byte_slices

KINDS = ("assign", "access", "hex", "guess")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CONTEXT = re.compile(r"""(?ai)\b(?:pass(?:word|wd|phrase|code)?|pwd|login|auth(?:orization)?|bearer|credentials?|secret|token|api[_ -]?key|private[_ ]key)\b(?=["']?\s*(?:[:=]|->|\bis\b|\bbearer\b)?\s*["']?([^\s"'<>]{8}))""")
_VALUE = re.compile(r"""[^\s"'<>]+""")
#: What a text must hold for any of the patterns to match.
_HINT = r"(?i)pass|pwd|secret|token|api.?key|login|auth|bearer|credential|private.key|akia|[0-9a-f]{24}"
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_NEXT = {(a, b) for row in KEYBOARD for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d)")
LONGEST_WORD = 24
SHORTEST_VALUE = 8
#: Guess cost per character from which a short value counts; random ones come close to 1.
MIN_COST_PER_CHARACTER = 0.8


@lru_cache(maxsize=2)
def word_ranks(path: str) -> dict[str, int]:
    """Common words by rank: a tokenizer's merges are in order of frequency."""
    with open(path) as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = (token[:-4] for token in sorted(vocabulary, key=vocabulary.get) if token.endswith("</w>"))
    return {word: rank for rank, word in enumerate((w for w in words if len(w) > 2 and w.isalpha()), 1)}


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Log10 of the guesses that the cheapest segmentation needs.

    A word costs its rank, doubled for unusual capitals; a date its days in a century; a
    repeat or keyboard walk its start and length; any other character ten guesses. Each
    segment doubles the guesses, as their order is unknown too.
    """
    lower, step = value.lower(), math.log10(2)
    best = [0.0] + [math.inf] * len(value)
    for i in range(len(value)):
        here = best[i] + step
        best[i + 1] = min(best[i + 1], best[i] + 1)
        for j in range(i + 3, min(len(value), i + LONGEST_WORD) + 1):
            if rank := ranks.get(lower[i:j]):
                odd = value[i:j] not in (lower[i:j], lower[i:j].capitalize())
                best[j] = min(best[j], here + math.log10(rank + 1) + step * odd)
        if date := _DATE.match(value, i):
            best[date.end()] = min(best[date.end()], here + math.log10(36_525))
        for follows, starts in ((lambda a, b: a == b, 1.5), (lambda a, b: (a, b) in _NEXT, 1.7)):
            if i and follows(lower[i - 1], lower[i]):
                continue  # inside a run that began earlier
            j = i + 1
            while j < len(value) and follows(lower[j - 1], lower[j]):
                j += 1
                if j - i > 2:
                    best[j] = min(best[j], here + starts + math.log10(j - i))
    return best[-1]


def find_spans(text: str, ranks: dict[str, int], min_cost: float) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind), in code points."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text) if len(m[0]) >= 24]
    begins, ends = [], []  # of the stretches that hold known secrets
    for a, b, _ in sorted(spans):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            begins.append(a)
            ends.append(b)
    contexts = list(_CONTEXT.finditer(text))
    names, behind, end = {m.start() for m in contexts}, 0, 0
    for m in contexts:
        start = m.start(1)
        if start in names or start < behind:
            continue  # the next context word, which has a value of its own, or part of a secret
        if start >= end:  # else in the same run of characters, whose end is known
            end = _VALUE.match(text, start).end()
        after = bisect_right(ends, start)
        if after < len(ends) and begins[after] < end:
            continue
        value = text[start:end].rstrip(".,;:!?)")
        if len(value) >= SHORTEST_VALUE and guess_cost(value, ranks) >= min(min_cost, MIN_COST_PER_CHARACTER * len(value)):
            spans.append((start, start + len(value), "guess"))
            behind = end
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, min_cost: float = 10.0, vocabulary: str | None = None) -> DataFrame:
    """Secrets of every document as an array of (kind, start, end), by start.

    `min_cost` is the log10 of guesses from which a value in a credential context counts; for
    a short value, MIN_COST_PER_CHARACTER times its length is enough.
    `vocabulary` is a tokenizer file that ranks common words, by default the word vocabulary
    in the folder TOKENIZER_DIR. A null text is empty; rows are scanned one by one; other
    columns are not read.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = word_ranks(vocabulary_path(vocabulary))
        for batch in batches:
            for row, texts in byte_slices(batch["text"]):
                found = [[] for _ in range(len(texts))]
                hinted = pc.fill_null(pc.match_substring_regex(texts, _HINT), False)
                for k in np.flatnonzero(hinted.to_numpy(zero_copy_only=False)):
                    found[k] = [{"kind": name, "start": a, "end": b} for a, b, name in find_spans(texts[k].as_py(), ranks, min_cost)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(texts)), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:bigint,end:bigint>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document of a folder."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
