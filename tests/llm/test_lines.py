"""Frequent lines against a plain count, and the runs that hold their counts."""

import string
from collections import Counter

from shelfcast.llm import lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def test_every_copy_of_a_frequent_line_goes(spark):
    texts = []
    for i in range(60):
        shared = [" Share THIS\t", "É Tous", "é tous", " rare"][i % 4]
        texts.append("\n".join([f"own {i}", shared, "", shared.strip(), "all rights" if i < 9 else "none", " "]))
    texts += [None, "", "\n\n", "share this", "share this", "long line " * 20_000 + "\nshare this\r"]
    rows = [(i if i % 7 else None, t, "clash", 1) for i, t in enumerate(texts)]
    found = lines.drop_frequent_lines(spark.createDataFrame(rows, "doc_id long, text string, line string, n_lines int"), 10).collect()
    seen = Counter(k for t in texts for k in {_key(x) for x in (t or "").split("\n")} if k)
    expected = []
    for i, text in enumerate(texts):
        split = (text or "").split("\n")
        kept = [x for x in split if not _key(x) or seen[_key(x)] < 10]
        expected.append((str(i if i % 7 else None), "\n".join(kept), len(split), len(split) - len(kept)))
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in found) == sorted(expected)
    assert any(e[3] for e in expected)


def test_runs_are_merged_by_level_and_add_up(spark):
    runs = lines.LineRuns(spark, frequent_from=5, fan=2)
    for batch in range(5):
        counts = [(k, 0, 1) for k in range(20) if k % (batch + 1) == 0] + [(100 + batch, 0, 9)]
        runs.add(spark.createDataFrame(counts, "line long, check int, documents long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    again = lines.LineRuns(spark, 5, 2, runs.levels)
    assert sorted(r.line for r in again.frequent().collect()) == [0, *range(100, 105)]


def test_no_documents(spark):
    assert lines.drop_frequent_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
