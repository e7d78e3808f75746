"""The quality classifier on held-out rows, and benchmark items hidden in documents."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from shelfcast.llm import decontaminate, quality


def _prose(rng, n):
    return " ".join("".join(rng.choices(["on", "re", "th", "ea", "st", "ing"], k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        text = _prose(rng, rng.randint(20, 200))
        if i % 5 == 0:
            text = [text.upper().replace(" ", "!! "), text.replace(" ", " | "), " ".join([text.split()[0]] * 40)][i // 5 % 3]
        rows.append((i, text, 3.0, "clash"))
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 900, 2)] + [(1, None), (None, 1)], "doc_id long, quality int")
    table = spark.createDataFrame([*rows, (9001, None, 3.0, ""), (9002, "", 3.0, ""), (None, "x " * 90_000, 3.0, "")], "doc_id long, text string, score double, x string")
    found = quality.score_quality(table, labels)
    assert found.columns == ["doc_id", "text", "x", "score"]
    scores = {r.doc_id: r.score for r in found.collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values()) and scores[9001] == scores[9002]
    right = [(scores[i] >= 0.5) == (i % 5 > 0) for i in range(1, 900, 2)]
    assert sum(right) / len(right) > 0.95


def test_without_documents_or_labels(spark):
    table = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert len({r.score for r in quality.score_quality(table, labels).collect()}) == 1
    assert quality.score_quality(table.limit(0), labels).count() == 0


def test_items_are_found_whole_or_rephrased(spark):
    rng = random.Random(2)
    items = [_prose(rng, rng.randint(12, 60)) for _ in range(40)]
    docs, expected = [], set()
    for i in range(400):
        text = _prose(rng, rng.randint(0, 300))
        if i % 4 == 0:
            item = items[i // 4 % 40].split()
            if i % 8 == 0:  # every sixth word is replaced, the answer stays
                item[: len(item) - 5] = [w if k % 6 else _prose(rng, 1) for k, w in enumerate(item[:-5])]
            text = f"{text} {' '.join(item).title()} {_prose(rng, 50)}"
            expected.add((i, i // 4 % 40))
        docs.append((i, text, 0))
    docs += [(900, None, 0), (901, "", 0), (902, items[3], 0), (902, items[3], 0), (903, f"{_prose(rng, 50_000)} {items[4]}", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*enumerate(items), (100, None), (101, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, benchmark).collect()}
    expected |= {(902, 3), (903, 4)}
    assert not found - expected
    assert len(expected - found) <= 0.03 * len(expected)
    assert decontaminate.find_leaks(table.limit(0), benchmark).count() == 0
    assert decontaminate.find_leaks(table, benchmark.limit(0)).count() == 0


def test_short_items_are_found_in_prose_of_the_same_words(spark):
    rng = random.Random(3)
    items = [_prose(rng, rng.randint(15, 20)) for _ in range(60)]
    known = sorted({word for item in items for word in item.split()})
    docs, expected = [], set()
    for i in range(1200):
        item = items[i % 60].split()
        for k in rng.sample(range(len(item) - 5), len(item) * (i // 60 % 4) // 10):  # up to three tenths are replaced, the answer stays
            item[k] = rng.choice(known)
        docs.append((i, " ".join([*rng.choices(known, k=rng.randint(0, 90)), *item, *rng.choices(known, k=60)])))
        expected.add((i, i % 60))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, benchmark).collect()} == expected


def test_describing_long_batches_takes_little_memory():
    texts = pa.array([f"word{k % 97} and {k % 13} more of it, " * 80 for k in range(2000)])
    vectors = np.ones((quality.SLOTS, quality.SIZE), np.float32)
    size = sum(len(t) for t in texts.to_pylist())
    tracemalloc.start()
    n = sum(len(x) for _, x in quality.described(texts, vectors))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == len(texts) and size > 3_000_000 and peak < 150_000_000
