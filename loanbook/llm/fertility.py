"""Quality rules from how a public vocabulary cuts texts: characters per token, byte fallbacks, token entropy.

Text that a tokenizer was not made for (random strings, broken encodings, binary dumps) falls into many short
or byte-level tokens, and mechanical text into few different ones. What is usual differs by language and by length:
longer texts repeat more of their tokens, and the metrics of short ones scatter more. So each language's own documents
set what a text of some length is expected to have, and the band around it outside which a document is rejected.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.tables import read_corpus, sent_whole_if_small, stored
from loanbook.llm.text_statistics import base_counts
from loanbook.llm.words import ragged_take, segment_sums, split_words, text_blocks

METRICS = ("chars_per_token", "byte_share", "token_entropy")
#: Width of a band on either side, in quartile distances.
REACH = 2.5
#: Least quartile distance of each metric in long texts, for languages whose documents hardly differ.
LEAST_SPREAD = {"chars_per_token": 0.03, "byte_share": 0.01, "token_entropy": 0.008}
#: Tokens from which on a text's metrics differ by its nature more than by chance.
LONG = 1000


@lru_cache(maxsize=2)
def piece_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """A sentencepiece vocabulary and which of its ids stand for single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def token_entropy(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Entropy of each text's tokens as a share of the most that its number of tokens allows."""
    shares = np.ones(len(starts) - 1)
    for row, (a, b) in enumerate(zip(starts, starts[1:])):
        if b - a > 1:
            counts = np.bincount(ids[a:b])
            counts = counts[counts > 0]
            shares[row] = (np.log(b - a) - (counts * np.log(counts)).sum() / (b - a)) / np.log(b - a)
    return shares


def measured_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``lang``, the base counts and the vocabulary's three metrics of every text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, single_byte = piece_model(vocabulary)
        for block in text_blocks(batches):
            words = split_words(block.column("text"))
            found = model.encode(words.distinct.to_pylist(), num_threads=1)
            lengths = np.fromiter((len(x) for x in found), np.int64, len(found))
            ids = np.fromiter((i for x in found for i in x), np.int32, lengths.sum())
            begins = np.cumsum(lengths) - lengths
            flat = ids[ragged_take(begins[words.codes], lengths[words.codes])]
            starts = np.concatenate([[0], np.cumsum(segment_sums(lengths[words.codes], words.starts))])
            tokens = np.maximum(np.diff(starts), 1)
            counts = base_counts(block.column("text"), words)
            counts["n_tokens"] = np.diff(starts)
            metrics = [counts["word_chars"] / tokens, segment_sums(single_byte[flat], starts) / tokens, token_entropy(flat, starts)]
            columns = [block.column("doc_id"), block.column("lang"), *(pa.array(c.astype(np.int64)) for c in counts.values()), *map(pa.array, metrics)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *counts, *METRICS])

    schema = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, " + ", ".join(f"{m} double" for m in METRICS)
    return docs.select("doc_id", "text", "lang").mapInArrow(measure, schema)


def judged_texts(docs: DataFrame, vocabulary: str | None = None, reach: float = REACH) -> DataFrame:
    """Every document with its counts, metrics, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words or more than half of them in repeated 3-word windows.
    The others set the bands of their language, wider for short texts; a null language is one of its own. Null texts count as empty.
    Needs columns ``doc_id``, ``text`` and ``lang`` and ignores others.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measured_texts(docs, vocabulary).withColumns({"base_failed": failed, "lang": F.coalesce("lang", F.lit(""))}), "fertility")
    length = F.ln(F.greatest("n_tokens", F.lit(1)))
    usual = measured.where(~F.col("base_failed")).groupBy("lang").agg(
        F.avg(length).alias("usual_length"),
        *(F.struct(F.avg(m).alias("mean"), F.coalesce(F.regr_slope(m, length), F.lit(0.0)).alias("slope")).alias(f"{m}_usual") for m in METRICS),
    )
    scatter = F.sqrt(1 + LONG / F.greatest("n_tokens", F.lit(1)))
    strayed = lambda m: (F.col(m) - F.col(f"{m}_usual.mean") - F.col(f"{m}_usual.slope") * (length - F.col("usual_length"))) / scatter
    compared = measured.join(sent_whole_if_small(stored(usual, "fertility-usual")), "lang", "left").withColumns({f"{m}_strayed": strayed(m) for m in METRICS})
    quartiles = [F.percentile_approx(f"{m}_strayed", [0.25, 0.75], 1000).alias(f"{m}_quartiles") for m in METRICS]
    bands = compared.where(~F.col("base_failed")).groupBy("lang").agg(*quartiles)
    inside = F.lit(True)
    for metric in METRICS:
        low, high = F.col(f"{metric}_quartiles")[0], F.col(f"{metric}_quartiles")[1]
        spread = reach * F.greatest(high - low, F.lit(LEAST_SPREAD[metric]))
        inside = inside & F.col(f"{metric}_strayed").between(low - spread, high + spread)
    judged = compared.join(sent_whole_if_small(stored(bands, "fertility-bands")), "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
    return judged.select(*measured.columns, "kept")


def fertility_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, vocabulary metrics and verdict of every document of the corpus."""
    judged = judged_texts(read_corpus(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *METRICS)
