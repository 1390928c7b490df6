"""Repeated byte strings against a count of every string of the wanted length; texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerlift.llm import repeats


@pytest.mark.parametrize("seed", range(40))
def test_suffix_order_equals_sorting_all_suffixes(seed):
    draw = random.Random(seed)
    symbols = [draw.randint(1, draw.choice([1, 2, 5])) for _ in range(draw.randint(1, 70))]
    assert repeats.suffix_order(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def without_repeats(texts, length):
    """``(kept bytes, spans)`` of every text, by counting all strings of the length."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = np.flatnonzero(np.diff([0, *gone, 0])).tolist()
        out.append((bytes(b for b, g in zip(d, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def odd_texts():
    draw = random.Random(5)
    words = ["é" + c for c in "abcdefgh"]
    parts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 100))) for _ in range(25)]
    texts = []
    for _ in range(80):
        one, two = draw.choice(parts), draw.choice(parts)
        texts.append(one[: draw.randint(0, len(one))] + str(draw.random()) * draw.randint(0, 1) + two[draw.randint(0, 9) :])
    return texts + [None, "", "a" * 500, "ab" * 77, texts[3], texts[3]]


# With one piece for each mark every shared mark takes the path for frequent ones.
@pytest.mark.parametrize("max_pieces", [1000, 1])
def test_removed_bytes_equal_a_count_of_all_strings(spark, max_pieces):
    texts = odd_texts()
    rows = [(None if i % 9 == 0 else i // 2, t, "kept by name", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ranges string, row long")
    cut = repeats.remove_repeats(docs, 40, max_pieces)
    assert cut.columns == ["doc_id", "text", "ranges", "row", "removed", "kept"]
    got = {r.row: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in cut.collect()}
    assert [got[i] for i in range(len(texts))] == without_repeats(texts, 40)


def test_text_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 100)
    draw = random.Random(2)
    text = "".join(draw.choice("abcdefghij") for _ in range(900))
    docs = [("x" + text[150:420] + "y" + text[:60],), (text,)]
    found = repeats.remove_repeats(spark.createDataFrame(docs, "text string"), 50).collect()
    got = {r.text: bytes(r.kept) for r in found}
    assert [got[t] for (t,) in docs] == [kept for kept, _ in without_repeats([t for (t,) in docs], 50)]


def test_copies_that_are_read_together_are_removed(spark):
    text = "".join(random.Random(4).choices("abcdefghij", k=90))
    docs = spark.createDataFrame([(1, text), (2, text), (3, text[::-1])], "doc_id long, text string").coalesce(1)
    kept = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, 40).collect()}
    assert kept == {1: b"", 2: b"", 3: text[::-1].encode()}


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
