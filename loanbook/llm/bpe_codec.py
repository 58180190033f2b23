"""Token ids of whole texts and back: frequent words from a shared lexicon, all others merged exactly."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.lexicon import Lexicon, compile_lexicon
from loanbook.llm.tables import most_frequent, read_corpus
from loanbook.llm.word_bpe import word_bpe
from loanbook.llm.words import ragged_take, segment_sums, split_words, text_blocks

#: Words in the lexicon: a fixed size, whatever the corpus. Other words are encoded just as exactly.
LEXICON_WORDS = 65_536


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def frequent_words(docs: DataFrame, size: int = LEXICON_WORDS, lower: bool = False) -> list[str]:
    """The ``size`` most frequent words of all texts; every block of text reports as many of its own at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block.column("text"), lower)
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            top = np.flatnonzero(counts > 1)
            top = top[np.argsort(-counts[top], kind="stable")[:size]]
            yield pa.RecordBatch.from_arrays([words.distinct.take(pa.array(top)), pa.array(counts[top])], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in most_frequent(counted, "word", size)]


def share_lexicon(spark: SparkSession, words: list[str], vocabulary: str) -> str:
    """Compile the lexicon and give every executor a copy of its file; returns the file's name there."""
    ids, starts = word_bpe(vocabulary).encode(pa.array(words, pa.string()))
    packed = compile_lexicon([w.encode() for w in words], [ids[a:b].tolist() for a, b in zip(starts, starts[1:])])
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".npy")
    with os.fdopen(handle, "wb") as file:
        np.save(file, packed)
    spark.sparkContext.addFile(os.path.realpath(path))
    return os.path.basename(path)


@lru_cache(maxsize=2)
def mapped_lexicon(name: str) -> Lexicon:
    """The lexicon file that Spark brought to this executor, mapped into memory."""
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def encode_words(words: pa.Array, vocabulary: str, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words, one word after the other, and where each word's ids start."""
    number = lexicon.find(words)
    unseen = np.flatnonzero(number < 0)
    new_ids, new_starts = word_bpe(vocabulary).encode(words.take(pa.array(unseen)))
    begins, lengths = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    known = number >= 0
    begins[known] = lexicon.starts[number[known]]
    lengths[known] = lexicon.starts[number[known] + 1] - begins[known]
    begins[unseen], lengths[unseen] = new_starts[:-1] + len(lexicon.ids), np.diff(new_starts)
    ids = np.concatenate([lexicon.ids, new_ids])[ragged_take(begins, lengths)]
    return ids, np.concatenate([[0], np.cumsum(lengths)])


def encode_texts(docs: DataFrame, vocabulary: str | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Each row of ``docs`` with ``token_ids``: the binary ids (little-endian, unsigned, 32 bits) of its text.

    Null and empty texts have no ids. All other columns are kept; one named ``token_ids`` is replaced.
    """
    vocabulary = vocabulary or vocabulary_path()
    name = share_lexicon(docs.sparkSession, frequent_words(docs, lexicon_words), vocabulary)
    kept = [f for f in docs.schema.fields if f.name != "token_ids"]
    names = [f.name for f in kept]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block.column("text"))
            ids, starts = encode_words(words.distinct, vocabulary, mapped_lexicon(name))
            lengths = np.diff(starts)[words.codes]
            flat = ids[ragged_take(starts[words.codes], lengths)].astype("<u4")
            ends = np.concatenate([[0], np.cumsum(segment_sums(lengths, words.starts))]) * 4
            packed = pa.Array.from_buffers(pa.binary(), block.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays([*block.select(names).columns, packed], [*names, "token_ids"])

    return docs.select(*names).mapInArrow(encode, T.StructType([*kept, T.StructField("token_ids", T.BinaryType())]))


def decoded_texts(ids: pa.Array, vocabulary: str) -> pa.Array:
    """The text of each row of binary ids as the library decodes it: token strings with a space between."""
    ids = pc.fill_null(ids, b"")
    offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
    flat = np.frombuffer(ids.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].view("<u4")
    rows = pa.ListArray.from_arrays(pa.array((offsets - offsets[0]) // 4, pa.int32()), word_bpe(vocabulary).tokens.take(pa.array(flat)))
    return pc.binary_join(rows, " ")


def decode_texts(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each row with ``decoded``, the text that its ``token_ids`` stand for; null ids give an empty text."""
    vocabulary = vocabulary or vocabulary_path()
    kept = [f for f in encoded.schema.fields if f.name != "decoded"]
    names = [f.name for f in kept]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "token_ids"):
            texts = decoded_texts(block.column("token_ids"), vocabulary)
            yield pa.RecordBatch.from_arrays([*block.select(names).columns, texts], [*names, "decoded"])

    return encoded.select(*names).mapInArrow(decode, T.StructType([*kept, T.StructField("decoded", T.StringType())]))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens and SHA-256 digests of its ids and of the text decoded from them."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    vocabulary = vocabulary_path()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "token_ids"):
            ids = block.column("token_ids")
            texts = decoded_texts(ids, vocabulary)
            columns = [
                block.column("doc_id"),
                pc.divide(pc.binary_length(ids), 4).cast(pa.int64()),
                pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in texts]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode_texts(docs, vocabulary).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
