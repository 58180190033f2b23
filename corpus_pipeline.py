"""A training corpus from raw documents in five stages, each written before the next one reads it.

Documents of low quality go first. Near duplicates and repeated lines are taken out of the rest, then documents that
only now are near duplicates and those that hold benchmark passages. What is left is encoded as token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import bpe_codec, decontamination, line_dedup, ngram_join, quality_ranking
from loanbook.llm.tables import read_corpus, sent_whole_if_small, small_batches, stored
from loanbook.session import stored_so_far


def without(docs: DataFrame, judged: DataFrame, rejected: Column, since: int | None = None) -> DataFrame:
    """``docs`` but those whose ``doc_id`` was rejected, null ids included; of rows that share an id, all stay if one does.

    The work tables written ``since`` then only served the judgement and are removed.
    """
    ids = judged.groupBy(F.col("doc_id").alias("id")).agg(F.bool_and(rejected).alias("rejected")).where("rejected").select("id")
    ids = sent_whole_if_small(stored(ids, "rejected", since))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the corpus's labels and accepts all without any."""
    begun = stored_so_far()
    with small_batches(spark):
        scores = quality_ranking.quality_scores(docs, read_corpus(spark, sf_dir, "labels"))
        return without(docs, scores, F.col("predicted") == 0, begun)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; documents without words are no duplicates."""
    begun = stored_so_far()
    with small_batches(spark):
        return without(docs, ngram_join.similar_groups(docs), F.col("component_id") != F.col("doc_id"), begun)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stood in an earlier one; those of which nothing is left go.

    Near duplicates that share lines go first: without those lines nobody could recognise them any more, and their few
    changed lines would stay behind as documents. The next stage finds all other near duplicates.
    """
    begun = stored_so_far()
    cleaned = line_dedup.without_repeated_lines(without(docs, line_dedup.whole_copies(docs), F.col("copied"), begun))
    cut = F.col("lines_removed") > 0
    left = cleaned.where(~cut | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(cut, F.char_length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark; null and empty texts hold nothing and stay."""
    begun = stored_so_far()
    found = decontamination.contaminated_documents(docs, read_corpus(spark, sf_dir, "benchmark"))
    return without(docs, found, decontamination.is_contaminated(), begun)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with the ids of its tokens; null and empty texts have none."""
    begun = stored_so_far()
    with small_batches(spark):
        encoded = stored(bpe_codec.encode_texts(docs), "encoded", begun)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
