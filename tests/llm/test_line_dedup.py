"""Line dedup with rows that share an id, null ids and clashing columns, against a comparison of all lines."""

import numpy as np

from loanbook.llm.line_dedup import without_repeated_lines
from loanbook.llm.tables import joined_by_key

WORDS = [f"w{i}" for i in range(400)]


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(texts):
    """Each text without the long lines that stood before, by comparing all lines with each other."""
    seen, left = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            copied = any(words == other or (min(len(words), len(other)) >= 10 and one_edit_apart(words, other)) for other in seen)
            kept += [] if copied else [line]
            seen.append(words)
        left.append("\n".join(kept))
    return left


def test_random_lines_against_all_pairs(spark):
    random = np.random.default_rng(8)
    lines = [[WORDS[i] for i in random.integers(0, 400, n)] for n in (5, 7, 9, 10, 10, 11, 12, 13, 20, 40)]
    texts = []
    for _ in range(60):
        picked = []
        for i in random.integers(0, len(lines), 3):
            line, at = list(lines[i]), int(random.integers(len(lines[i])))
            edit = random.integers(5)
            line[at : at + (edit in (1, 3))] = [f"new{random.integers(3)}"] if edit in (1, 2) else [] if edit == 3 and len(line) > 10 else line[at : at + (edit == 3)]
            picked.append(" ".join(line))
        texts.append("\n".join(picked))
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [row.text for row in sorted(found)] == expected(texts)


def test_rows_with_one_id_lose_only_their_own_copies(spark):
    line, other, third = (" ".join(WORDS[i : i + 20]) for i in (0, 50, 100))
    rows = [(1, line, "a"), (5, line, "b"), (5, other, "c"), (None, third, "d"), (None, f"{third}\n{line}", "e"), (7, third, "f"), (8, None, "g")]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, gone string")).collect()
    left = {row.gone: row.text for row in found}
    assert left["c"] == other and left["b"] == "" and left["f"] == "" and left["g"] is None
    assert sorted(line for text in left.values() if text for line in text.split("\n")) == sorted([line, other, third])


def test_key_joins_agree_with_and_without_a_broadcast(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "k int, v string")
    per_key = spark.createDataFrame([(1, 2), (2, 1), (4, 1)], "k int, n int")
    sent, shuffled = (joined_by_key(rows, per_key, ["k"], "n", most).select("k", "v", "n") for most in (3, 2))
    assert sorted(map(tuple, sent.collect())) == sorted(map(tuple, shuffled.collect())) == [(1, "a", 2), (1, "a", 2), (2, "b", 1)]


def test_a_short_list_of_removed_lines_travels_to_the_texts(spark, capsys):
    line = " ".join(WORDS[:20])
    docs = spark.createDataFrame([(1, line), (2, line)], "doc_id long, text string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = without_repeated_lines(docs)
        found.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert {row.doc_id: row.lines_removed for row in found.collect()} == {1: 0, 2: 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
