"""Counts over the words and lines of whole texts, for a block of documents at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanbook.llm.words import WordBlock, ragged_take, segment_sums

SYMBOLS = r"[#*$%&|<>]"


def per_text(words: WordBlock, per_word: pa.Array) -> np.ndarray:
    """Sum over each text's words of a value that every distinct word has."""
    return segment_sums(per_word.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes], words.starts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten().dictionary_encode()
    codes = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    wordy = pc.match_substring_regex(lines.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False).astype(bool)[codes]
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))[wordy]
    distinct = np.unique(owner * len(lines.dictionary) + codes[wordy]) // max(1, len(lines.dictionary))
    return np.bincount(owner, minlength=len(lists)) - np.bincount(distinct, minlength=len(lists))


def repeated_window_words(words: WordBlock, size: int = 3) -> np.ndarray:
    """Words of each text inside ``size``-word windows that occur twice or more in it, first occurrences included."""
    windows = np.maximum(words.counts - size + 1, 0)
    at = ragged_take(words.starts[:-1], windows)
    keys = np.repeat(np.arange(len(windows)), windows).astype(np.uint64)
    for i in range(size):
        keys = (keys * np.uint64(0x9E3779B97F4A7C15)) ^ words.codes[at + i].astype(np.uint64)
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys)
    twice = keys[order[1:]] == keys[order[:-1]]
    inside = np.zeros(len(words.codes), bool)
    for found in (order[1:][twice], order[:-1][twice]):
        for i in range(size):
            inside[at[found] + i] = True
    return segment_sums(inside, words.starts)


def base_counts(texts: pa.Array, words: WordBlock) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated 3-word windows of every text."""
    return {
        "n_words": words.counts,
        "word_chars": per_text(words, pc.utf8_length(words.distinct)),
        "n_symbols": per_text(words, pc.count_substring_regex(words.distinct, SYMBOLS)),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_window_words(words),
    }
