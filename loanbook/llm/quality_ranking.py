"""Document quality learned from preferences: a Bradley-Terry model over features of the text.

Each pair of a good and a bad labelled document says that the first is to be preferred. The chance of that is the
logistic function of the difference of their scores, and a score is a weighted sum of features, so fitting
means logistic loss on feature differences. A quantile of the training scores separates good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.tables import read_corpus, stored
from loanbook.llm.text_statistics import base_counts, per_text
from loanbook.llm.words import segment_sums, split_words, text_blocks

#: Labelled documents to learn from at most, the first by a hash of their ids.
MOST_LABELLED = 20_000
PAIRS = 200_000
#: Score from which a document counts as good; the separating quantile is put there.
ACCEPTED = 0.7


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features``, an array of numbers about the text alone, none of them growing with its length."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.column("text")
            words = split_words(texts)
            counts = base_counts(texts, words)
            n, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
            lines = np.maximum(pc.fill_null(pc.count_substring(texts, "\n"), 0).to_numpy(zero_copy_only=False) + 1, 1)
            owner = words.text_of_word()
            again = np.zeros(len(words.codes), bool)
            again[1:] = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
            pairs = np.unique(owner * max(1, len(words.distinct)) + words.codes) // max(1, len(words.distinct))
            distinct = np.bincount(pairs, minlength=len(n))
            share = lambda pattern: per_text(words, pc.count_substring_regex(words.distinct, pattern)) / chars
            features = np.column_stack([
                np.log(n), np.minimum(n, 50) / 50, chars / n, counts["n_symbols"] / chars, counts["n_dup_lines"] / lines,
                counts["n_repeat_words"] / n, segment_sums(again, words.starts) / n, distinct / n,
                share(r"\p{Lu}"), share(r"\p{N}"), share("!"), share(r"[^\p{L}\p{N}]"), share("[.,]"),
                per_text(words, pc.match_substring_regex(words.distinct, r"^\p{L}+[.,]?$")) / n,
                per_text(words, pc.match_substring_regex(words.distinct, r"https?:|www\.|[<>{}|]|&\w+;")) / n,
            ])
            flat = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), features.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), flat], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, features array<double>")


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights of the features and the separating score; without both kinds of label everything is accepted."""
    if good.all() or not good.any():
        return np.zeros(features.shape[1]), -1.0 if len(good) == 0 or good.all() else 1.0
    random = np.random.default_rng(seed)
    center, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    scaled = (features - center) / spread
    difference = scaled[random.choice(np.flatnonzero(good), pairs)] - scaled[random.choice(np.flatnonzero(~good), pairs)]
    weights = np.zeros(features.shape[1])
    for _ in range(30):  # Newton's method with a small penalty on large weights
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - chance) / pairs - 1e-3 * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / pairs + 1e-3 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    scores = scaled @ weights
    cuts = np.quantile(scores, np.linspace(0.002, 0.998, 499))
    right = [(scores[good] >= c).mean() + (scores[~good] < c).mean() for c in cuts]
    best = np.flatnonzero(np.array(right) >= max(right) - 1e-9)
    return weights / spread, float(cuts[best].mean() + center @ (weights / spread))


def quality_scores(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document, learned from ``labels.quality``.

    Documents whose CRC-32 of the id leaves 2 when divided by 4 are held out from learning. Null texts count as
    empty; null labels teach nothing; repeated labels count once each. Without labels of both kinds, all documents get one
    score, and without documents there are no rows. Other columns of either table are ignored.
    """
    features = stored(text_features(docs), "quality-features")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = labels.where(F.col("quality").isNotNull() & F.coalesce(~held_out, F.lit(False))).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "quality").limit(most_labelled)
    rows = features.join(F.broadcast(sample), "doc_id").orderBy("doc_id", "quality").select("features", "quality").toPandas()
    weights, cut = np.zeros(1), -1.0
    if len(rows):
        weights, cut = fit_preferences(np.array(rows["features"].tolist(), float), rows["quality"].to_numpy() == 1)
    total = F.lit(float(np.log(ACCEPTED / (1 - ACCEPTED)) - cut))
    for i, weight in enumerate(weights):
        total = total + F.col("features")[i] * float(weight)
    score = 1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(500.0)), F.lit(-500.0))))
    scored = features.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document of the corpus."""
    return quality_scores(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
