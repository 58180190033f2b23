"""Token ids of a corpus as binary shards with constant-time access by document.

A shard is one row of a Parquet folder, so any store that Spark reaches can hold it: ``payload`` has the ids of
its documents one after the other, ``bounds`` where each begins and the last one ends, ``hash_...`` a minimal perfect
hash of their keys, and ``slots`` for each hash number the key's fingerprint, its first document's place in the shard and
how many documents share the key. ``keys`` lists the keys in order for full scans; keyed reads never touch it. Shards
are numbered within the ``part`` that one task wrote; ``start`` counts the ids of a part's earlier shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.llm import perfect_hash
from loanbook.llm.bpe_codec import vocabulary_path
from loanbook.llm.tables import read_corpus
from loanbook.llm.word_bpe import word_bpe
from loanbook.llm.words import ragged_take, segment_sums, split_words, text_blocks
from loanbook.session import work_folder

#: Ids in a shard, as far as whole documents allow.
SHARD_IDS = 1_000_000
END_ID = 2
SLOT = np.dtype([("fingerprint", "<u4"), ("first", "<u4"), ("copies", "<u4")])
SHARD_SCHEMA = (
    "part int, shard int, start long, first_key long, last_key long, n_ids long, payload binary, bounds binary, "
    "hash_sizes binary, hash_words binary, hash_ranks binary, slots binary, keys binary"
)


def pack_shard(keys: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> dict:
    """What a shard row holds; ``keys`` ascend, ``ends`` are each document's end among ``ids``."""
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    index = perfect_hash.build(distinct)
    number = perfect_hash.numbers(index, distinct)
    slots = np.zeros(len(distinct), SLOT)
    slots["fingerprint"][number], slots["first"][number], slots["copies"][number] = perfect_hash.fingerprints(distinct), first, copies
    return {
        "first_key": int(keys[0]), "last_key": int(keys[-1]), "n_ids": len(ids),
        "payload": ids.astype("<u4").tobytes(), "bounds": np.concatenate([[0], ends]).astype("<i8").tobytes(),
        "hash_sizes": index.sizes.tobytes(), "hash_words": index.words.tobytes(), "hash_ranks": index.ranks.tobytes(),
        "slots": slots.tobytes(), "keys": keys.astype("<i8").tobytes(),
    }


def find_documents(shard: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First document and number of documents of each key in a shard; none for keys that it does not hold."""
    sizes, words, ranks = (np.frombuffer(shard[f"hash_{c}"], t) for c, t in (("sizes", "<u4"), ("words", "<u8"), ("ranks", "<u4")))
    slots = np.frombuffer(shard["slots"], SLOT)
    number = perfect_hash.numbers(perfect_hash.PerfectHash(sizes, words, ranks), keys)
    slot = slots[np.maximum(number, 0)]
    held = (number >= 0) & (slot["fingerprint"] == perfect_hash.fingerprints(keys))
    return slot["first"].astype(np.int64), np.where(held, slot["copies"], 0).astype(np.int64)


def write_token_shards(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> None:
    """Write ``doc_id`` and ``text`` of ``docs`` as shards in ascending order of ``doc_id``, each text closed by ``end_id``.

    Null and empty texts consist of the end id alone. Rows with equal ids stay separate documents, ordered by
    text. A null id counts as the smallest integer. An empty table gives an empty folder. Other columns are ignored.
    """
    ordered = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        for block in text_blocks(batches):
            words = split_words(block.column("text"))
            word_ids, starts = word_bpe(vocabulary).encode(words.distinct)
            lengths = np.diff(starts)[words.codes]
            flat = word_ids[ragged_take(starts[words.codes], lengths)]
            closed = np.cumsum(segment_sums(lengths, words.starts))
            flat = np.insert(flat, closed, end_id)
            ends = closed + np.arange(1, len(closed) + 1)
            keys = block.column("doc_id").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(ends // shard_ids)) + 1).tolist(), len(ends)]
            for a, b in zip(edges, edges[1:]):
                if b > a:
                    start = int(ends[a - 1]) if a else 0
                    row = {"part": part, "shard": shard, "start": before, **pack_shard(keys[a:b], flat[start : ends[b - 1]], ends[a:b] - start)}
                    shard, before = shard + 1, before + row["n_ids"]
                    yield pa.RecordBatch.from_pylist([row], schema=SHARD_ARROW)

    shards = ordered.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(pack, SHARD_SCHEMA)
    shards.write.option("compression", "zstd").parquet(path)


SHARD_ARROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64()),
    ("n_ids", pa.int64()), ("payload", pa.binary()), ("bounds", pa.binary()), ("hash_sizes", pa.binary()),
    ("hash_words", pa.binary()), ("hash_ranks", pa.binary()), ("slots", pa.binary()), ("keys", pa.binary()),
])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def read_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``doc_id`` and binary ``token_ids`` of the documents with the given keys; only their shards are read."""
    wanted = np.array(sorted(set(keys)), np.int64)
    shards = read_shards(spark, path).drop("keys")
    reach = F.exists(F.lit(wanted.tolist()).cast("array<long>"), lambda k: k.between(F.col("first_key"), F.col("last_key")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                bounds = np.frombuffer(shard["bounds"], "<i8")
                asked = wanted[(wanted >= shard["first_key"]) & (wanted <= shard["last_key"])]
                first, copies = find_documents(shard, asked)
                found = ragged_take(first, copies)
                payloads = [shard["payload"][4 * bounds[d] : 4 * bounds[d + 1]] for d in found]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asked, copies)), pa.array(payloads, pa.binary())], ["doc_id", "token_ids"])

    return shards.where(reach).mapInArrow(look_up, "doc_id long, token_ids binary")


def part_starts(shards: DataFrame) -> DataFrame:
    """``part`` and ``part_start``, the ids in all earlier parts: a row per task that wrote, so as many as shuffle partitions at most."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    return parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))


def token_positions(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Write the corpus as token shards and read back where each document's ids stand, how many they are and their CRC-32."""
    path = output_folder or work_folder(spark, "token-shards")
    write_token_shards(read_corpus(spark, folder, "documents"), path, vocabulary_path())
    shards = read_shards(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                keys = np.frombuffer(shard["keys"], "<i8")
                distinct = np.unique(keys)
                documents = ragged_take(*find_documents(shard, distinct))
                bounds = np.frombuffer(shard["bounds"], "<i8")
                payload = memoryview(shard["payload"])
                checks = [zlib.crc32(payload[4 * bounds[d] : 4 * bounds[d + 1]]) for d in documents]
                columns = [keys[documents], shard["part_start"] + shard["start"] + bounds[documents], np.diff(bounds)[documents], np.array(checks, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = shards.join(F.broadcast(part_starts(shards)), "part")
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
