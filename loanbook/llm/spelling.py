"""Spelling variants: rare words that are one edit away from a far more frequent one.

Words are compared in sorted order, where neighbours begin alike. The edit matrix of a word against its neighbours is
filled letter by letter for each distinct beginning once, and only in the band that one edit can reach. As soon as a
beginning needs more than one edit, all words that share it are skipped at once.

No list holds the whole vocabulary. If two words differ by one edit at some place, they agree before and behind it. So
words meet only with those that agree outside a window of places, at first each half of the word. Windows in which
very many words meet are halved again, down to a single place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import sent_whole_if_small, stored
from loanbook.llm.words import ragged_take, split_words, text_blocks

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form is at least so many times as frequent as its variant.
RATIO = 10
#: Words that are scanned together in one list; windows with more are halved.
MOST_TOGETHER = 2_000
#: Rows that a task scans at once, apart from a last list that goes on.
CHUNK_ROWS = 50_000
FAR = 9
#: Lower-case letter for each ASCII letter, a space for every other byte.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def letters_only(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and a space for each byte of other characters than A-Z, a-z and U+00C0 to U+00FF."""
    texts = pc.fill_null(texts, "")
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    accented = data == 0xC3  # U+00C0 to U+00FF are this byte and one more
    accented[1:] |= accented[:-1].copy()
    cleaned = np.where(accented, data, LETTERS[data])
    return pa.Array.from_buffers(texts.type, len(texts), [None, texts.buffers()[1], pa.py_buffer(cleaned)], offset=texts.offset)


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: runs of letters in all texts and how often they occur; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(letters_only(block.column("text")))
            counts = pa.array(np.bincount(words.codes, minlength=len(words.distinct)))
            long = pc.and_(pc.greater_equal(pc.utf8_length(words.distinct), least_letters), pc.greater(counts, 0))
            yield pa.RecordBatch.from_arrays([words.distinct.filter(long), counts.filter(long)], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least_count)


def windowed(words: DataFrame, most_together: int = MOST_TOGETHER) -> DataFrame:
    """``words`` once per window of places where an edit may be, with the ``key`` of what they hold outside it.

    ``shorter`` is the length of the shorter word of a pair, since a word meets others of its length and one more or
    less. A window goes from ``first`` up to ``last``, which is left out.
    """
    shorter = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("shorter")
    middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
    halves = F.array(F.struct("first", middle.alias("last")), F.struct(middle.alias("first"), "last"))
    behind = F.greatest(F.col("shorter") - F.col("last"), F.lit(0))
    outside = F.xxhash64("shorter", "first", "last", F.substring("word", F.lit(1), F.col("first")), F.substring("word", F.char_length("word") - behind + 1, behind))

    windows = words.select("*", shorter).withColumns({"first": F.lit(0), "last": F.col("shorter") + 1, "full": F.lit(True)})
    while True:
        window = F.explode(F.when(F.col("full"), halves).otherwise(F.array(F.struct("first", "last")))).alias("window")
        windows = windows.select(*words.columns, "shorter", window).select(*words.columns, "shorter", "window.*").withColumn("key", outside)
        full = windows.where(F.col("last") - F.col("first") > 1).groupBy("key").count().where(F.col("count") > most_together)
        full = stored(full.select("key", F.lit(True).alias("full")), "spelling-windows")
        if full.isEmpty():
            return windows
        windows = windows.join(sent_whole_if_small(full), "key", "left")


class Lists(NamedTuple):
    """Sorted word lists one after the other: code points of all words, and for each word where it and its list begin."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    list_starts: np.ndarray
    list_ends: np.ndarray

    def letter(self, words: np.ndarray, place: int) -> np.ndarray:
        """Each word's letter at ``place``, 0 outside the word."""
        inside = (0 <= place) & (place < self.lengths[words])
        return np.where(inside, self.letters[np.where(inside, self.starts[words] + place, 0)], 0)


def one_edit_pairs(lists: Lists) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of one list that are exactly one edit apart, both ways round, and the first place where they differ.

    All words walk through their lists side by side. A state is a word, a range of its list that begins with the same
    ``depth`` letters, and the edits between those letters and the word's first depth - 1, depth and depth + 1.
    """
    several = np.flatnonzero(lists.list_ends - lists.list_starts > 1)
    word, low, high = several, lists.list_starts[several], lists.list_ends[several]
    less, equal, more = np.full(len(word), FAR), np.zeros(len(word), int), np.ones(len(word), int)
    apart = np.full(len(word), -1)
    shared = np.arange(len(lists.lengths)) != lists.list_starts  # begins with the same letters as the word before
    longer = np.arange(len(lists.lengths))
    found, depth = [], 0
    while len(word):
        ended = lists.lengths[low] == depth
        difference = lists.lengths[word] - depth
        edits = np.select([difference == -1, difference == 0, difference == 1], [less, equal, more], FAR)
        hit = ended & (edits == 1)
        found.append((word[hit], low[hit], np.where(apart[hit] < 0, np.minimum(depth, lists.lengths[word[hit]]), apart[hit])))
        low = low + ended

        longer = longer[lists.lengths[longer] > depth]
        same = shared[longer]
        same[same] = lists.letter(longer[same], depth) == lists.letter(longer[same] - 1, depth)
        shared[longer] = same
        begins = longer[~same]
        at, until = np.searchsorted(begins, low), np.searchsorted(begins, high)
        branch = ragged_take(at, until - at)
        state = np.repeat(np.arange(len(word)), until - at)
        word, high, less, equal, more, apart = (x[state] for x in (word, high, less, equal, more, apart))
        low, high = begins[branch], np.minimum(np.append(begins, len(lists.lengths))[branch + 1], high)

        letter = lists.letter(low, depth)
        next_less = np.minimum(less + (letter != lists.letter(word, depth - 1)), equal + 1)
        differs = letter != lists.letter(word, depth)
        next_equal = np.minimum(np.minimum(equal + differs, more + 1), next_less + 1)
        next_more = np.minimum(more + (letter != lists.letter(word, depth + 1)), next_equal + 1)
        apart = np.where((apart < 0) & differs, depth, apart)
        near = np.minimum(np.minimum(next_less, next_equal), next_more) <= 1
        word, low, high, less, equal, more, apart = (x[near] for x in (word, low, high, next_less, next_equal, next_more, apart))
        depth += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3


def near_words(rows: pa.Table) -> pa.RecordBatch:
    """For each word of complete lists: how many others are one edit apart, and the most frequent of them."""
    names = ["word", "near", "best_n", "best"]
    key, shorter, first, last, n = (rows.column(c).to_numpy() for c in ("key", "shorter", "first", "last", "n"))
    words = rows.column("word").combine_chunks()
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    begins = np.flatnonzero(np.diff(key, prepend=key[0] - 1) != 0)
    sizes = np.diff(np.append(begins, len(key)))
    list_starts = np.repeat(begins, sizes)
    lists = Lists(letters, np.cumsum(lengths) - lengths, lengths, list_starts, list_starts + np.repeat(sizes, sizes))
    word, other, apart = one_edit_pairs(lists)
    # Each pair belongs to one window only: that of its shorter length and first difference.
    own = (np.minimum(lengths[word], lengths[other]) == shorter[word]) & (first[word] <= apart) & (apart < last[word])
    word, other = word[own], other[own]
    order = np.lexsort((other, -n[other], word))
    word, other = word[order], other[order]
    leading = np.flatnonzero(np.diff(word, prepend=-1))
    near = np.diff(np.append(leading, len(word)))
    columns = [words.take(pa.array(word[leading])), pa.array(near), pa.array(n[other[leading]]), words.take(pa.array(other[leading]))]
    return pa.RecordBatch.from_arrays(columns, names)


def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the lists of a partition, which come sorted by key and word, several whole ones at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < CHUNK_ROWS:
            continue
        rows = pa.Table.from_batches(held)
        key = rows.column("key").to_numpy()
        complete = int(np.flatnonzero(key != key[-1])[-1]) + 1 if (key != key[-1]).any() else 0
        if complete:
            yield near_words(rows.slice(0, complete))
        held = rows.slice(complete).to_batches()
    if held:
        yield near_words(pa.Table.from_batches(held))


def last_forms(forms: DataFrame, ratio: float) -> DataFrame:
    """``word`` and ``root``: the end of the chain of forms that begins at each word of ``forms`` (word, form, form_n).

    Each form is ``ratio`` times as frequent as the one before, so chains are short; every round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("form_n")).first()[0] or 1
    for _ in range(int(math.log(most, ratio)).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return roots


def spelling_variants(words: DataFrame, ratio: float = RATIO, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Each word with its most frequent near word as its ``form``, if that is ``ratio`` times as frequent.

    ``words`` has distinct words and their counts ``n``; other columns are ignored, rows with a null in either go.
    Words are near if one letter was inserted, deleted or replaced. ``n_near`` counts all near words; of equally frequent
    ones the first in code-point order is the form. ``root`` follows forms to the last one, the word itself if it has none.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).dropna(), "spelling-words")
    lists = windowed(words, most_together).repartition("key").sortWithinPartitions("key", "word")
    near = lists.mapInArrow(scanned, "word string, near long, best_n long, best string").groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    )
    has_form = -F.col("best.n") >= F.lit(ratio) * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, -F.col("best.n")).alias("form_n"),
    )
    joined = stored(joined, "spelling-forms")
    roots = last_forms(joined.where("form is not null"), ratio)
    return joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
