"""Spelling variants against a comparison of all words with each other."""

import re
from collections import Counter

import numpy as np
import pytest

from loanbook.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(counts, ratio=10):
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit_apart(word, other))
        form = near and -near[0][0] >= ratio * n
        rows[word] = [n, len(near), near[0][1] if form else None, -near[0][0] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][2]:
            root = rows[root][2]
        row.append(root)
    return {word: tuple(row) for word, row in rows.items()}


def found(table):
    return {row.word: (row.n, row.n_near, row.form, row.form_n, row.root) for row in table.collect()}


@pytest.mark.parametrize("most_together", [4, 2_000])
def test_variants_equal_those_of_all_pairs(spark, most_together):
    random = np.random.default_rng(most_together)
    stems = ["".join(random.choice(list("abé"), n)) for n in random.integers(6, 11, 60)] + ["a" * 9, "a" * 10, "ab" * 6, "ba" * 6, "a" * 40, "a" * 41]
    counts = {word: int(10 ** random.uniform(0.4, 5)) for word in stems}
    for word in stems:
        at = int(random.integers(len(word)))
        for variant in (word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]):
            counts.setdefault(variant, int(10 ** random.uniform(0.4, 3)))
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x"), ("nothing", None, "x")], "word string, n int, form string")
    assert found(spelling.spelling_variants(words, most_together=most_together)) == expected(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdefgh": 100_000, "abcdefg": 10_000, "abcdef": 1_000, "abcde": 100, "abcd": 10}
    assert {row[4] for row in found(spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))).values()} == {"abcdefgh"}


def test_words_are_runs_of_letters(spark):
    texts = [None, "", "Éclair-ÉCLAIR éclairs2éclairs x", "über×die÷ ABCDEFG abcdefg abcdefğ abcdefg", "letters " * 3000, "letters"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counted = spelling.word_counts(docs, least_letters=6)
    assert {row.word: row.n for row in counted.collect()} == {w: n for w, n in runs.items() if len(w) >= 6 and n >= 2}


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
