"""Documents that share most of their word 5-grams, joined on their rarest ones.

A document is its set of shingles. Documents with equal sets form one class, and only each class's smallest
document goes on. Its shingles are put in one global order, rare ones first; two sets of similarity 0.75 or more
must then share a shingle within their prefixes of about a quarter. Documents meet on those shingles:

1. each first meets only the smallest document of each of its shingles, so a large group of near copies is
   linked as a star, never as all pairs;
2. where one shingle still holds documents of several groups, those outside the leading group meet all others
   there that are not yet in theirs. So no link that could join two groups is left out.

Length and position bounds drop hopeless pairs, a bound on the parts of both sets drops most others, and each
remaining pair is verified once on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.tables import most_frequent, read_corpus, sent_whole_if_small, stored
from loanbook.llm.words import WordBlock, ragged_take, split_words, text_blocks, word_hashes
from loanbook.operators.linking import connected_components
from loanbook.operators.skew import salted_key_join

WORDS = 5
#: Similarity in hundredths from which documents are linked.
SIMILARITY = 75
#: The most frequent shingles, which go last in the global order; the others count as equally rare.
RANKED = 100_000


def shingles(words: WordBlock, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and where each text's begin.

    A text of fewer words has its whole word sequence as its only shingle, one without words has none.
    """
    hashes = word_hashes(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    counts = words.counts
    windows = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    at = ragged_take(words.starts[:-1], windows)
    length = np.repeat(np.minimum(counts, size), windows)
    mixed = length.astype(np.uint64)
    for i in range(size):
        here = np.where(i < length, hashes[np.minimum(at + i, len(hashes) - 1)], np.uint64(0)) if len(at) else hashes
        mixed = (mixed ^ here) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    starts = np.concatenate([[0], np.cumsum(windows)])
    for a, b in zip(starts, starts[1:]):
        mixed[a:b].sort()
    new = np.ones(len(mixed), bool)
    new[1:] = mixed[1:] != mixed[:-1]
    new[starts[:-1][windows > 0]] = True
    return mixed[new], np.concatenate([[0], np.cumsum(new)])[starts]


def part_sizes(found: np.ndarray) -> bytes:
    """How many shingles fall into each part of a set, a byte each; two sets' part sizes bound their overlap.

    Parts grow in number with the set, by powers of two, and hold one or two shingles each, so that the bound stays
    sharp for long texts.
    """
    parts = 1 << max(int(len(found)).bit_length() - 1, 4)
    return np.bincount((found & np.uint64(parts - 1)).astype(np.int64), minlength=parts).astype(np.uint8).tobytes()


def largest_overlap(left: bytes, right: bytes) -> int:
    """The most shingles that two sets with these part sizes can share."""
    one, other = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    return int(np.minimum(one, other.reshape(-1, len(one)).sum(axis=0)).sum())


def frequent_shingles(docs: DataFrame, ranked: int = RANKED) -> tuple[np.ndarray, np.ndarray]:
    """At most ``ranked`` of the most frequent shingles, ascending, with their numbers of documents.

    They serve the order alone: any order gives the same links, a rare-first one just meets fewer documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = np.sort(shingles(split_words(block.column("text"), lower=True))[0])
            first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
            counts = np.diff(np.append(first, len(found)))
            top = np.flatnonzero(counts > 1)
            top = top[np.argsort(-counts[top], kind="stable")[:ranked]]
            yield pa.RecordBatch.from_arrays([pa.array(found[first[top]].view(np.int64)), pa.array(counts[top])], ["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = most_frequent(counted, "shingle", ranked)
    keys = np.array([row.shingle for row in top], np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.array([row.n for row in top], np.int64)[order]


def shingle_profiles(docs: DataFrame, ranked: int = RANKED) -> DataFrame:
    """Per document: size, class key, rare-first prefix and part sizes of its shingle set."""
    common, frequency = frequent_shingles(docs, ranked)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found, starts = shingles(split_words(block.column("text"), lower=True))
            sizes = np.diff(starts)
            weight = np.zeros(len(found), np.int64)
            if len(common):
                near = np.minimum(np.searchsorted(common, found), len(common) - 1)
                weight = np.where(common[near] == found, frequency[near], 0)
            keys, prefixes, parts = [], [], []
            needed = np.where(sizes > 0, sizes + (-SIMILARITY * sizes) // 100 + 1, 0)
            for a, b, n in zip(starts, starts[1:], needed):
                own = found[a:b]
                keys.append(xxhash.xxh3_128_digest(own.tobytes()) if b > a else None)
                late = weight[a:b]
                prefixes.append(own[np.argsort(late, kind="stable")[:n]] if late.any() else own[:n])
                parts.append(part_sizes(own))
            flat = np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64)
            prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(needed)]), pa.int32()), pa.array(flat))
            columns = [block.column("doc_id"), pa.array(sizes), pa.array(keys, pa.binary()), prefix, pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "prefix", "parts"])

    schema = "doc_id long, n_shingles long, set_key binary, prefix array<long>, parts binary"
    return docs.select("doc_id", "text").mapInArrow(profile, schema)


def could_match(n: str, at: str, other_n: str, other_at: str):
    """Length and position bounds for two sets whose first common shingle has these places in their orders."""
    overlap = F.least(F.col(n) - F.col(at), F.col(other_n) - F.col(other_at))
    union = F.col(n) + F.col(other_n) - overlap
    return 100 * overlap >= SIMILARITY * union


def with_both_documents(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs (a, b) with ``columns`` of both documents as a_... and b_...

    The pairs find their documents where these are read, so only documents that are in a pair travel.
    """
    asked = sent_whole_if_small(pairs)
    a, b = (table.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)) for side in "ab")
    return a.join(asked, "a").join(b.join(asked, "b"), ["a", "b"])


def verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose whole shingle sets are similar enough."""

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = zip(batch.column("a_parts").to_pylist(), batch.column("b_parts").to_pylist())
            overlap = np.array([largest_overlap(left, right) for left, right in parts], np.int64)
            union = batch.column("a_n_shingles").to_numpy() + batch.column("b_n_shingles").to_numpy() - overlap
            yield batch.select(["a", "b"]).filter(pa.array(100 * overlap >= SIMILARITY * union))

    met = stored(pairs.distinct(), "ngram-candidates")
    pairs = with_both_documents(met, profiles, ["n_shingles", "parts"]).mapInArrow(bounded, "a long, b long")
    pairs = stored(pairs.distinct(), "ngram-pairs")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "a_text"):
            (left, left_at), (right, right_at) = (shingles(split_words(block.column(c), lower=True)) for c in ("a_text", "b_text"))
            overlap = np.zeros(block.num_rows, np.int64)
            for row in range(block.num_rows):
                own, other = left[left_at[row] : left_at[row + 1]], right[right_at[row] : right_at[row + 1]]
                overlap[row] = len(np.intersect1d(own, other, assume_unique=True))
            union = np.diff(left_at) + np.diff(right_at) - overlap
            yield block.select(["a", "b"]).filter(pa.array(100 * overlap >= SIMILARITY * union))

    return with_both_documents(pairs, docs, ["text"]).mapInArrow(compared, "a long, b long").distinct()


def similar_groups(docs: DataFrame, ranked: int = RANKED) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document reachable over similar ones.

    ``docs`` has ``doc_id`` and ``text``; its other columns are ignored. Null texts and texts without words have no
    shingles and stay alone. Rows that repeat a ``doc_id`` are documents of their own that share the id.
    """
    profiles = stored(shingle_profiles(docs, ranked), "ngram-profiles")
    sized = profiles.select("doc_id", "n_shingles", "set_key")
    classes = sized.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = salted_key_join(sized.where("n_shingles > 0"), classes, ["set_key"], "copies").select(
        "doc_id", "n_shingles", "first", F.when(F.col("doc_id") != F.col("first"), F.col("set_key")).alias("copied")
    )
    members = stored(members.unionByName(sized.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("first"), F.lit(None).cast("binary").alias("copied"))), "ngram-members")
    copies = members.where("doc_id != first").select("doc_id", F.col("copied").alias("set_key")).distinct()

    places = profiles.where("n_shingles > 0").join(sent_whole_if_small(copies), ["doc_id", "set_key"], "left_anti").select(
        F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "shingle")
    )
    # Most shingles in the prefixes are found in one document alone and end here.
    met = places.withColumns({"lead": F.expr("min(struct(doc, n, at)) over (partition by shingle)"), "last": F.expr("max(doc) over (partition by shingle)")})
    lead = [F.col(f"lead.{c}").alias(f"lead_{c}") for c in ("doc", "n", "at")]
    met = stored(met.where("lead.doc < last").select("shingle", "doc", "n", "at", *lead), "ngram-meetings")
    near = met.where((F.col("doc") != F.col("lead_doc")) & could_match("n", "at", "lead_n", "lead_at"))
    links = stored(verified(near.select(F.col("lead_doc").alias("a"), F.col("doc").alias("b")), docs, profiles), "ngram-links")

    groups = connected_components(links.toDF("node", "other")).toDF("doc", "group")
    grouped = met.select("shingle", "doc", "n", "at").join(sent_whole_if_small(groups), "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    split = grouped.withColumns({"main": F.expr("min(group) over (partition by shingle)"), "other": F.expr("max(group) over (partition by shingle)")})
    split = stored(split.where("main < other").drop("other"), "ngram-split")
    strays = split.where("group != main").select("shingle", *(F.col(c).alias(f"stray_{c}") for c in ("doc", "n", "at", "group")))
    left = strays.join(split, "shingle").where((F.col("group") != F.col("stray_group")) & could_match("n", "at", "stray_n", "stray_at"))
    more = verified(left.select(F.least("doc", "stray_doc").alias("a"), F.greatest("doc", "stray_doc").alias("b")), docs, profiles)

    labels = connected_components(links.unionByName(more).toDF("node", "other")).toDF("first", "label")
    return members.join(sent_whole_if_small(labels), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "first").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest document of its group of near duplicates."""
    return similar_groups(read_corpus(spark, folder, "documents"))
