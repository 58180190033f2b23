"""Packing token ids of documents into as few sequences of one size as possible.

Which lengths go together is decided on the number of pieces of each length. That is one number per possible length,
however large the corpus, so the plan is made in one place: for each length, an index of the sums of one, two or
three other lengths finds what fills the rest of a sequence exactly, and as many sequences of that kind are closed at
once as there are pieces for. What has no exact complement goes to the sequence with the smallest sufficient gap. A
piece then finds its place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.llm.bpe_codec import vocabulary_path
from loanbook.llm.tables import read_corpus, stored
from loanbook.llm.word_bpe import word_bpe
from loanbook.llm.words import ragged_take, segment_sums, split_words, text_blocks

#: Token ids in a full sequence, and the id that closes a document.
SEQUENCE_IDS = 2048
END_ID = 0
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary, part int, nth long"


class Complements:
    """Finds up to three available lengths with a given sum."""

    def __init__(self, available: np.ndarray):
        self.available = available
        held = (available > 0).astype(float)
        #: Sums that two lengths had when last looked at; lengths only run out, so no other sum can appear.
        self.pair_sums = np.convolve(held, held)[: len(available)] > 0.5

    def pair(self, total: int) -> tuple[int, ...]:
        """The most unequal two available lengths that add up to ``total``, if any."""
        held = self.available[: total + 1] > 0
        both = held & held[::-1]
        if total % 2 == 0 and self.available[total // 2] < 2:
            both[total // 2] = False
        found = np.flatnonzero(both)
        return (int(found[-1]), total - int(found[-1])) if len(found) else ()

    def find(self, total: int) -> tuple[int, ...]:
        """One, two or three available lengths that add up to ``total``, the fewest that do; none if there are none."""
        if self.available[total] > 0:
            return (total,)
        if pair := self.pair(total):
            return pair
        first = np.flatnonzero((self.available[: total + 1] > 0) & self.pair_sums[total::-1])
        for length in first[::-1].tolist():
            self.available[length] -= 1
            pair = self.pair(total - length)
            self.available[length] += 1
            if pair:
                return (length, *pair)
            self.pair_sums[total - length] = bool(self.pair(total - length))
        return ()


def packed_lengths(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Kinds of sequences, each with how many there are of it and the lengths it holds.

    ``counts[n]`` pieces have length n; the last index is the size of a sequence. Every piece is in one sequence.
    """
    size = len(counts) - 1
    available = np.array(counts, np.int64)
    available[0] = 0
    complements, kinds = Complements(available), []
    for length in range(size, 0, -1):
        while available[length] > 0:
            available[length] -= 1
            others = complements.find(size - length) if length < size else ()
            available[length] += 1
            if length < size and not others:
                break
            needed = Counter((length, *others))
            many = min(int(available[n]) // times for n, times in needed.items())
            for n, times in needed.items():
                available[n] -= many * times
            kinds.append((many, (length, *others)))
    return kinds + best_fit(available)


def best_fit(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """The same for pieces without exact complements: longest first, each into the smallest gap that holds it."""
    size = len(counts) - 1
    by_gap: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left and (gaps := [gap for gap in by_gap if gap >= length]):
            gap = min(gaps)
            many, held = by_gap[gap].pop()
            used = min(many, left)
            if many > used:
                by_gap[gap].append((many - used, held))
            if not by_gap[gap]:
                del by_gap[gap]
            by_gap[gap - length].append((used, (*held, length)))
            left -= used
        together = size // length
        for many, copies in ((left // together, together), (1, left % together)):
            if many and copies:
                by_gap[size - copies * length].append((many, (length,) * copies))
    return [kind for kinds in by_gap.values() for kind in kinds]


class Places(NamedTuple):
    """Where the pieces of each length go: runs of pieces, by length and first number, with sequence and offset."""

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def key(lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """One ascending number for length and number among the pieces of that length, of which 2**44 fit."""
        return (lengths.astype(np.int64) << 44) | numbers

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        asked = self.key(lengths, numbers)
        run = np.searchsorted(self.keys, asked, side="right") - 1
        return self.sequences[run] + asked - self.keys[run], self.offsets[run]


def places(kinds: list[tuple[int, tuple[int, ...]]]) -> Places:
    """Hand out the places of all sequences; pieces of one length are numbered from 0."""
    runs, given, sequence = [], Counter(), 0
    for many, lengths in kinds:
        offset = 0
        for length in lengths:
            runs.append((length, given[length], sequence, offset))
            given[length] += many
            offset += length
        sequence += many
    length, number, first, offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Places(Places.key(length, number), first, offset)


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, size: int) -> DataFrame:
    """Token ids of every document, cut where they exceed ``size``; ``nth`` numbers a task's pieces of equal length."""
    names = [column.split()[0] for column in PIECE_SCHEMA.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for block in text_blocks(batches):
            words = split_words(block.column("text"))
            word_ids, starts = word_bpe(vocabulary).encode(words.distinct)
            lengths = np.diff(starts)[words.codes]
            flat = word_ids[ragged_take(starts[words.codes], lengths)]
            ids = segment_sums(lengths, words.starts)
            flat = np.insert(flat, np.cumsum(ids), end_id).astype("<u4")
            pieces = ids // size + 1
            owner = np.repeat(np.arange(len(ids)), pieces)
            number = ragged_take(np.zeros(len(ids), np.int64), pieces)
            length = np.minimum(ids[owner] + 1 - number * size, size)
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            packed = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
            columns = [number.astype(np.int32), number * size, length, packed, np.full(len(length), part, np.int32), seen[length] + rank]
            seen += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(owner)), *map(pa.array, columns)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def packed_pieces(docs: DataFrame, vocabulary: str | None = None, end_id: int = END_ID, size: int = SEQUENCE_IDS) -> DataFrame:
    """Pieces of all documents with their ``token_ids`` (little-endian, unsigned, 32 bits) and place in a sequence.

    Each document ends with ``end_id``; null and empty texts consist of it alone. Only documents longer than ``size``
    are cut: ``piece`` counts from 0 and ``start`` is the number of the document's ids before it. ``sequence_id`` and
    ``offset`` say where the piece goes; the pieces of a sequence leave no gap. Repeated rows and null ids are documents
    like others. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = stored(document_pieces(docs, vocabulary or vocabulary_path(), end_id, size), "pieces")
    per_part = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces")), "piece-lengths")
    counts = np.zeros(size + 1, np.int64)
    for length, many in per_part.groupBy("length").agg(F.sum("pieces")).collect():  # a row per possible length at most
        counts[length] = many
    found = places(packed_lengths(counts))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = found.find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = pieces.join(before, ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "token_ids", "place.*")


def joined_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``token_ids`` of every sequence, its pieces one after the other."""
    held = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"))
    whole = F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["token_ids"]))
    return held.select("sequence_id", whole.alias("token_ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document of the corpus goes, with a checksum of its ids."""
    pieces = packed_pieces(read_corpus(spark, folder, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
