"""The whole corpus pipeline over a few made-up documents, and its stages on rows with null and repeated ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loanbook.llm.bpe_codec import vocabulary_path
from loanbook.llm.quality_ranking import quality_scores

SYLLABLES = ["ta", "ren", "mo", "lis", "ver", "an", "do", "sel", "ing", "er"]


def prose(random, n):
    return " ".join("".join(random.choice(SYLLABLES, 3)) for _ in range(n))


def test_each_kind_of_unwanted_text_goes(spark, scratch):
    random = np.random.default_rng(2)
    good = {i: prose(random, 80) for i in range(40)}
    bad = {100 + i: "BUY!! NOW!! " * (20 + i) for i in range(40)}
    lines = [prose(random, 30) for _ in range(4)]
    near = lines[2].split(" ")
    near[3], near[20] = "changed", "twice"  # two edits keep the line from being a copy, but not the document
    quoted, passage = prose(random, 60), prose(random, 20)
    docs = good | bad | {
        200: "\n".join(lines), 201: "\n".join([*lines[:2], " ".join(near), lines[3]]), 202: f"{quoted}\n{lines[0]}", 203: f"{prose(random, 30)} {passage}",
    }
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*good, *bad]], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(found) == [*good, 200, 202]
    assert found[202].text == quoted and found[202].n_chars == len(quoted)
    library = Tokenizer.from_file(vocabulary_path())
    assert np.frombuffer(found[202].token_ids, "<u4").tolist() == library.encode(quoted, add_special_tokens=False).ids


def test_rejection_spares_rows_that_share_an_id_with_a_good_one(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "doc_id long, text string")
    judged = spark.createDataFrame([(1, 0), (2, 0), (2, 1), (None, 0)], "doc_id long, good int")
    assert sorted(row.text for row in corpus_pipeline.without(docs, judged, F.col("good") == 0).collect()) == ["b", "c"]


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert {row.predicted for row in quality_scores(docs, labels.limit(0)).collect()} == {1}
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_texts_travel_to_python_in_small_batches(spark, monkeypatch):
    def batch_sizes(docs):
        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([b"\0" * 4 * batch.num_rows])], ["token_ids"])

        return docs.mapInArrow(sizes, "token_ids binary")

    monkeypatch.setattr(corpus_pipeline.bpe_codec, "encode_texts", batch_sizes)
    found = corpus_pipeline.token_ids(spark, spark.range(2_500, numPartitions=1), "").collect()
    assert sorted(row.n_tokens for row in found) == [500, 1_000, 1_000]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"
