"""Byte-pair encoding of words, many at a time, with the ids that the tokenizers library gives.

The vocabulary file describes a lower-casing BPE whose words end in ``</w>``. White space always separates
tokens, so a text's ids are those of its words in order, and each distinct word of a block is encoded once.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanbook.llm.words import ragged_take

#: Words of other characters, longer ones and those with a special token's ``<|`` go through the library itself.
PLAIN_WORD = "^[!-~¡-įı-ňŊ-ž]{1,200}$"
#: The vocabulary's own split pattern, in RE2 syntax.
PIECE = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
NO_MERGE = np.iinfo(np.int32).max
#: Pieces merged side by side.
GROUP = 16_384


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def spaced_pieces(words: pa.Array) -> pa.Array:
    """Lower-case words with a space after each piece; letters alone, or with one mark behind, need no pattern."""
    marked = pc.match_substring_regex(words, r"^\p{L}+[.,!?;:]$")
    split = words.filter(marked)
    stem, mark = pc.utf8_slice_codeunits(split, 0, -1), pc.utf8_slice_codeunits(split, -1, None)
    words = pc.replace_with_mask(words, marked, pc.binary_join_element_wise(stem, mark, " "))
    others = pc.invert(pc.match_substring_regex(words, r"^\p{L}+( [.,!?;:])?$"))
    return pc.replace_with_mask(words, others, pc.replace_substring_regex(words.filter(others), PIECE, r"\1 "))


class PairTable:
    """Open-addressing hash table from a pair of ids to its merge rank and merged id."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = int(len(pairs) * 4).bit_length()
        size = 1 << self.bits
        self.keys = np.full(size, -1, np.int64)
        self.ranks = np.full(size, NO_MERGE, np.int32)
        self.merged = np.zeros(size, np.int32)
        for rank, (key, new) in enumerate(zip(pairs.tolist(), merged.tolist())):
            slot = int(self._slot(np.array([key], np.int64))[0])
            while self.keys[slot] not in (-1, key):
                slot = (slot + 1) & (size - 1)
            if self.keys[slot] == -1:
                self.keys[slot], self.ranks[slot], self.merged[slot] = key, rank, new

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Slot of each pair; the slot of an unknown pair holds ``NO_MERGE``."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slot(keys)
        wrong = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[wrong]]
            wrong = wrong[(found != keys[wrong]) & (found != -1)]
        return slots


class WordBpe:
    """Encoder of distinct words; ``encode`` returns all ids and each word's first position among them."""

    def __init__(self, path: str):
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.library = Tokenizer.from_file(path)
        self.inner = np.array([vocab[c] for c in byte_alphabet()], np.int32)
        self.final = np.array([vocab[c + suffix] for c in byte_alphabet()], np.int32)
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        self.table = PairTable(pairs, np.array([vocab[a + b] for a, b in merges], np.int32))
        size = self.library.get_vocab_size(with_added_tokens=True)
        self.tokens = pa.array([self.library.id_to_token(i) or "" for i in range(size)], pa.string())

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN_WORD), pc.match_substring(words, "<|"))
        plain = plain.to_numpy(zero_copy_only=False).astype(bool)
        rows = np.flatnonzero(plain)
        lowered = pc.utf8_lower(words.take(pa.array(rows)))
        pieces = pc.split_pattern(spaced_pieces(lowered), " ")
        owner = np.repeat(rows, np.diff(pieces.offsets.to_numpy()))
        encoded = pieces.flatten().dictionary_encode()
        ids, starts = self._merge_all(encoded.dictionary)
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        lengths = np.diff(starts)[codes]
        flat, flat_owner = ids[ragged_take(starts[:-1][codes], lengths)], np.repeat(owner, lengths)
        others = np.flatnonzero(~plain)
        if len(others):
            found = [e.ids for e in self.library.encode_batch(words.take(pa.array(others)).to_pylist(), add_special_tokens=False)]
            flat = np.concatenate([flat, *(np.array(x, np.int32) for x in found)])
            flat_owner = np.concatenate([flat_owner, np.repeat(others, [len(x) for x in found])])
            order = np.argsort(flat_owner, kind="stable")
            flat, flat_owner = flat[order], flat_owner[order]
        return flat, np.concatenate([[0], np.cumsum(np.bincount(flat_owner, minlength=len(words)))])

    def _merge_all(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, merged in groups that fit the processor's cache."""
        parts = [self._merge(pieces.slice(at, GROUP)) for at in range(0, len(pieces), GROUP)]
        lengths = [np.diff(starts) for _, starts in parts]
        ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)])
        return ids, np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *lengths]))])

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Merge every piece's bytes, each time its leftmost pair of lowest rank, all pieces side by side."""
        raw = pieces.cast(pa.large_binary())
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        text = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        lengths = np.diff(offsets)
        ids, owner = self.inner[text], np.repeat(np.arange(len(raw), dtype=np.int32), lengths)
        last = (offsets[1:] - offsets[0] - 1)[lengths > 0]
        ids[last] = self.final[text[last]]
        slots = np.zeros(len(ids), np.int64)
        ranks = np.full(len(ids), NO_MERGE, np.int32)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        slots[inside] = self.table.find(ids[inside], ids[inside + 1])
        ranks[inside] = self.table.ranks[slots[inside]]
        done_ids, done_owner = [], []
        while len(ids):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(first, len(ids)))
            lowest = np.minimum.reduceat(ranks, first)
            ended = np.repeat(lowest == NO_MERGE, sizes)
            if ended.any():
                done_ids.append(ids[ended])
                done_owner.append(owner[ended])
                going = ~ended
                ids, owner, slots, ranks = ids[going], owner[going], slots[going], ranks[going]
                sizes, lowest = sizes[lowest != NO_MERGE], lowest[lowest != NO_MERGE]
                if not len(ids):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            at = at[np.concatenate([[True], owner[at[1:]] != owner[at[:-1]]])]
            ids[at] = self.table.merged[slots[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            ids, owner, slots, ranks = ids[kept], owner[kept], slots[kept], ranks[kept]
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = NO_MERGE
            changed = changed[changed + 1 < len(ids)]
            changed = changed[owner[changed] == owner[changed + 1]]
            slots[changed] = self.table.find(ids[changed], ids[changed + 1])
            ranks[changed] = self.table.ranks[slots[changed]]
        if not done_ids:
            return np.zeros(0, np.int32), np.zeros(len(raw) + 1, np.int64)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(raw)))])


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a vocabulary file, built once per Python worker."""
    return WordBpe(path)
