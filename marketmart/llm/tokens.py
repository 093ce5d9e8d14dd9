"""Token ids of whole text columns.

Running text repeats its words, and the word-level tokenizer used here never joins
characters across white space. So the distinct words of a batch are encoded once,
many in one call, and every document's ids are gathered from them by array lookup.
Words that come more than once stay known to a Python worker up to a fixed number, as the
next batch has most of them again. The ids are those of encoding each whole text.
"""
from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketmart.llm.words import byte_slices

END_ID = 1
VOCABULARY = "word_bpe_49k.json"
WORDS_PER_CALL = 4096
SLICE_BYTES = 4 << 20
SLICE_TOKENS = 500_000
KNOWN_WORDS = 250_000
#: Letters with ASCII punctuation behind them: one piece of letters, then one of punctuation.
_PLAIN_WORD = r"^\p{L}+[!-/:-@\[-`{-~]*$"
_PUNCTUATED = r"[!-/:-@\[-`{-~]$"


def vocabulary_path(path: str | None) -> str:
    """The tokenizer file: as given, else the word vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def _load(path: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and which of its ids end a piece of text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return tokenizer, ends


def _encode_each(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    lengths = np.array([len(ids) for ids in found], np.int64)
    return np.array([i for ids in found for i in ids], np.uint32), lengths


def encode_words(words: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words end to end, and the number of ids of each word.

    Plain words go to the tokenizer as one text. The number of pieces each of them
    must give is known, so the ids fall back into words at the piece ends; where the
    count disagrees, and for other words, each word is encoded on its own.
    """
    tokenizer, ends = _load(path)
    plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
    pieces = 1 + pc.match_substring_regex(words, _PUNCTUATED).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths, parts, places = np.zeros(len(words), np.int64), [], []
    rows = np.flatnonzero(plain)
    for k in range(0, len(rows), WORDS_PER_CALL):
        chunk = rows[k:k + WORDS_PER_CALL]
        texts = words.take(pa.array(chunk)).to_pylist()
        ids = np.array(tokenizer.encode_batch_fast([" ".join(texts)], add_special_tokens=False)[0].ids, np.uint32)
        last = np.flatnonzero(ends[ids])
        if len(last) == pieces[chunk].sum():
            size = np.diff(last[np.cumsum(pieces[chunk]) - 1], prepend=-1)
        else:
            ids, size = _encode_each(tokenizer, texts)
        lengths[chunk] = size
        parts.append(ids)
        places.append(chunk)
    rest = np.flatnonzero(~plain)
    if len(rest):
        ids, lengths[rest] = _encode_each(tokenizer, words.take(pa.array(rest)).to_pylist())
        parts.append(ids)
        places.append(rest)
    if not parts:
        return np.zeros(0, np.uint32), lengths
    order = np.concatenate(places)
    begin = np.zeros(len(words), np.int64)
    begin[order] = np.cumsum(lengths[order]) - lengths[order]
    return np.concatenate(parts)[_spans(begin, lengths)], lengths


def _spans(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions begin[i] to begin[i] + lengths[i] - 1 for every i, end to end."""
    total = np.cumsum(lengths)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + lengths, lengths)


class KnownWords:
    """Ids of repeated words that this process has encoded before, at most KNOWN_WORDS."""

    def __init__(self, path: str):
        self.path, self.words = path, pa.array([], pa.large_string())
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def look_up(self, words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A table of ids, and where in it the ids of each word begin and how many they are.

        `counts` says how often each word comes; those that come once are not remembered.
        """
        place = pc.index_in(words, value_set=self.words)
        unknown = pc.is_null(place)
        fresh = words.filter(unknown)
        ids, lengths = encode_words(fresh, self.path)
        row = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        row[row < 0] = len(self.words) + np.arange(len(fresh))
        table, sizes = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        repeated = counts[unknown.to_numpy(zero_copy_only=False)] > 1
        if len(self.words) + repeated.sum() <= KNOWN_WORDS:
            self.words = pa.concat_arrays([self.words, fresh.filter(pa.array(repeated))])
            self.ids = np.concatenate([self.ids, ids[np.repeat(repeated, lengths)]])
            self.lengths = np.concatenate([self.lengths, lengths[repeated]])
        return table, (np.cumsum(sizes) - sizes)[row], sizes[row]


_known_words = lru_cache(maxsize=1)(KnownWords)


def token_slices(texts: pa.Array, path: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of consecutive documents with their end id: first row, ids, and where each document begins.

    A null text is empty. Slices hold about SLICE_TOKENS ids, or one longer document.
    """
    for first, part in byte_slices(texts, SLICE_BYTES):
        for row, ids, offsets in _token_slices(part, path):
            yield first + row, ids, offsets


def _token_slices(texts: pa.Array, path: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    first = split.offsets.to_numpy() - split.offsets[0].as_py() if len(split) else np.zeros(1, np.int64)
    found = split.flatten().dictionary_encode()
    codes = found.indices.to_numpy()
    ids, begin, lengths = _known_words(path).look_up(found.dictionary, np.bincount(codes, minlength=len(found.dictionary)))
    ids, begin, lengths = np.append(ids, np.uint32(END_ID)), np.append(begin, len(ids)), np.append(lengths, 1)
    per_word = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(lengths[codes], out=per_word[1:])
    offsets = per_word[first] + np.arange(len(first))
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_TOKENS, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        words = np.insert(codes[first[row]:first[last]], first[row + 1:last + 1] - first[row], len(lengths) - 1)
        yield row, ids[_spans(begin[words], lengths[words])], offsets[row:last + 1] - offsets[row]
        row = last
