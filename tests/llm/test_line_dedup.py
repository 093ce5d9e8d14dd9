"""Repeated passages go from later documents only, wherever they stand."""
import random
import tracemalloc

import pyarrow as pa

from marketmart.llm import line_dedup
from marketmart.llm.words import split_words


def sentence(pick, length):
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(length)) + "."


def blocks(earlier, later, sizes, min_words):
    """Blocks of lines that `later` shares with `earlier`; line k stands for `sizes[k]` words of its own."""
    def text(lines):
        return pa.array([" ".join(" ".join(f"{line}.{k}x" for k in range(sizes[line])) + "." for line in lines)])
    sides = [line_dedup.Runs(text(lines), min_words) for lines in (later, earlier)]
    runs = [list(zip(side.bounds[side.first].tolist(), side.bounds[side.stop].tolist(), side.run.tolist())) for side in sides]
    found = line_dedup.common_blocks(*(side.words.hashes for side in sides), sides[0].bounds, *runs)
    lines = sides[0].bounds.tolist()
    return sorted((lines.index(first), lines.index(stop)) for first, stop in found)


def without_repeats(texts, min_words):
    """Texts (lists of sentences) without any run of enough words that an earlier text has, by comparing all runs."""
    held, kept = set(), []
    for lines in texts:
        runs = [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)
                if sum(len(line.split()) for line in lines[i:j]) >= min_words]
        gone = {k for i, j in runs if tuple(lines[i:j]) in held for k in range(i, j)}
        kept.append(" ".join(line for k, line in enumerate(lines) if k not in gone))
        held |= {tuple(lines[i:j]) for i, j in runs}
    return kept


def test_blocks_of_moved_and_repeated_passages():
    earlier, later = [1, 2, 3, 4, 5, 6, 7, 8, 9], [7, 8, 9, 50, 1, 2, 3, 51, 1, 2, 3, 52, 5, 53]
    sizes = dict.fromkeys(range(99), 10)
    assert blocks(earlier, later, sizes, 30) == [(0, 3), (4, 7), (8, 11)]
    assert blocks(earlier, later, sizes, 31) == []
    assert blocks(earlier, [60, 61], sizes, 1) == []


def test_longest_chain():
    assert line_dedup.longest_chain([5, 1, 2, 9, 3, 8]) == [1, 2, 4, 5]
    assert line_dedup.longest_chain([]) == []


def test_lines_and_sentences():
    texts = pa.array(["One two. Three\nfour!  Five", None, "\n\n", "a.b c"])
    words = split_words(texts)
    assert line_dedup.line_starts(words).tolist() == [0, 2, 3, 4, 5]


def test_passages_go_from_later_documents(spark):
    pick = random.Random(12)
    passages = [" ".join(sentence(pick, 12) for _ in range(5)) for _ in range(4)]
    short, own = sentence(pick, 9), [[sentence(pick, 10) for _ in range(4)] for _ in range(12)]
    rows, expected = [], {}
    for i, lines in enumerate(own):
        held = [passages[i % 4]] + ([passages[(i + 1) % 4]] if i > 5 else [])
        rows.append((i, " ".join([lines[0], lines[1], held[0]]) + "\n" + " ".join([short, lines[2], *held[1:], lines[3]]), "x", i))
        # the short line stands behind the passage in earlier documents too, so it goes with it, but not alone
        expected[i] = " ".join(lines if i > 3 else [lines[0], lines[1], held[0], short, lines[2], lines[3]])
    rows += [(20, None, None, 0), (21, "", None, 0), (22, " \n ", None, 0), (23, rows[0][1], "x", 0), (23, rows[0][1], "x", 0)]
    expected |= {20: "", 21: "", 22: "", 23: ""}
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, blocks int")
    found = line_dedup.remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "id", "blocks", "removed_words"]
    found = found.collect()
    assert len(found) == len(rows)
    assert {r.doc_id: " ".join((r.text or "").split()) for r in found} == expected
    before = {r[0]: len((r[1] or "").split()) for r in rows}
    assert all(r.removed_words == before[r.doc_id] - len((r.text or "").split()) for r in found)
    assert next(r.text for r in found if r.doc_id == 20) is None
    assert line_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_runs_reach_every_line_of_a_passage():
    assert blocks([1, 2, 3, 4], [1, 2, 3, 4], {1: 20, 2: 5, 3: 20, 4: 3}, 30) == [(0, 4)]
    # the earlier document has the first line, or both, elsewhere too
    sizes = {1: 25, 2: 28, 8: 9, 9: 9}
    assert blocks([1, 9, 1, 2], [1, 2], sizes, 30) == [(0, 2)]
    assert blocks([1, 8, 2, 9, 1, 2], [1, 2], sizes, 30) == [(0, 2)]


def test_equals_a_comparison_of_all_runs(spark):
    pick = random.Random(31)
    pool = [sentence(pick, pick.choice([3, 8, 15, 31])) for _ in range(40)]
    texts = []
    for _ in range(60):
        lines = []
        while len(lines) < 12:
            first = pick.randrange(40)
            lines += pool[first:first + pick.randrange(1, 6)] if pick.random() < 0.5 else [sentence(pick, 12)]
        texts.append(lines)
    docs = spark.createDataFrame([(i, pick.choice([" ", "\n"]).join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: " ".join(r.text.split()) for r in line_dedup.remove_repeated_passages(docs).collect()}
    expected = without_repeats(texts, 30)
    assert found == dict(enumerate(expected))
    assert sum(text != " ".join(lines) for text, lines in zip(expected, texts)) > 20


def test_blocks_grow_into_unequal_sentences(spark):
    pick = random.Random(8)
    passage, half, own = sentence(pick, 40), sentence(pick, 12)[:-1], [sentence(pick, 20)[:-1] for _ in range(4)]
    texts = [f"{own[0]} {half}. {passage} {half} {own[1]}.", f"{own[2]} {half}. {passage} {half} {own[3]}.",
             f"{own[2][::-1]}. {passage} {' '.join(half.split()[:4])} {own[3][::-1]}."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: " ".join(r.text.split()) for r in line_dedup.remove_repeated_passages(docs).collect()}
    # four equal words at an edge may be chance, so they stay
    assert found == {0: texts[0], 1: f"{own[2]} {own[3]}.", 2: texts[2].replace(passage + " ", "")}


def test_long_texts_are_aligned_in_sections(spark):
    pick = random.Random(9)
    lines, own = [sentence(pick, 25) for _ in range(600)], [sentence(pick, 25) for _ in range(300)]
    texts = [lines, own[:100] + lines[150:450] + own[100:], own[:2] + lines[598:] + [sentence(pick, 3000)]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: " ".join(r.text.split()) for r in line_dedup.remove_repeated_passages(docs).collect()}
    # every repeated line stands beside another one, so each goes
    assert found == {0: " ".join(lines), 1: " ".join(own), 2: texts[2][-1]}


def test_passage_of_lines_that_earlier_documents_have_in_parts(spark):
    pick = random.Random(5)
    lines, own = [sentence(pick, 14) for _ in range(4)], [sentence(pick, 40) for _ in range(4)]
    texts = [lines[:2] + own[:1], lines[2:] + own[1:2], lines + own[2:3], own[3:] + lines]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.text.strip(), r.removed_words) for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert found == {i: (" ".join(text), 0) for i, text in enumerate(texts[:3])} | {3: (own[3], 56)}


def test_memory_of_alignment_follows_the_text_aligned_at_once():
    pick, text = random.Random(6), pa.list_(pa.string())
    shared = [" ".join(sentence(pick, 40) for _ in range(100)) for _ in range(400)]  # made up for the test
    pairs = pa.RecordBatch.from_arrays(
        [pa.array(range(400)), pa.array([[t] for t in shared], text), pa.array([[7]] * 400), pa.array([[t] for t in shared], text)],
        ["id", "texts", "before", "earlier"])
    tracemalloc.start()
    found = [row for batch in line_dedup.align_pairs(iter([pairs]), 30) for row in batch.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [{"id": k, "first": 7, "stop": 4007} for k in range(400)]
    assert peak < 150e6
