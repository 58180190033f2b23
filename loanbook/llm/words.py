"""Words of whole texts as numpy arrays, one Arrow block of documents at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that a task holds as words at once; a longer single text forms a block of its own.
BLOCK_BYTES = 5_000_000
#: Bytes up to which words are hashed together.
LONG_WORD = 64


class WordBlock(NamedTuple):
    """Distinct words, the code of every word in reading order, and where each text's words start."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.starts)

    def text_of_word(self) -> np.ndarray:
        """Row number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into blocks of about ``BLOCK_BYTES`` of text; no text is ever cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = False) -> WordBlock:
    """Words between ASCII white space; null texts have none. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy()
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    kept = codes != blank
    starts = np.concatenate([[0], np.cumsum(kept)])[offsets - offsets[0]]
    return WordBlock(encoded.dictionary, codes[kept], starts)


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hash of each word: eight bytes of all words at a time, and the few very long words one by one."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    at, left = offsets[:-1], np.diff(offsets)
    text = (words.buffers()[2] or b"") if len(words) else b""
    padded = np.concatenate([np.frombuffer(text, np.uint8), np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mixed_bits(left.astype(np.uint64) + np.uint64(1))
    short = np.flatnonzero(left <= LONG_WORD)
    for done in range(0, LONG_WORD, 8):
        short = short[left[short] > done]
        unused = np.maximum(8 - (left[short] - done), 0).astype(np.uint64) * np.uint64(8)
        hashes[short] = mixed_bits(hashes[short] ^ (eight[at[short] + done] << unused))
    for row in np.flatnonzero(left > LONG_WORD):
        hashes[row] = xxhash.xxh3_64_intdigest(words[int(row)].as_py())
    return hashes


def mixed_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers in which every input bit changes about half of the output bits."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` of every row, one row after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive ``starts``; empty segments give 0."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return totals[starts[1:]] - totals[starts[:-1]]
