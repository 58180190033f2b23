"""Benchmark passages inside documents, found over their rarest words.

An item's windows are its runs of 13 words, or the whole item if it is shorter. A document can only hold a window
if it holds the window's rarest word, at the same distance from the window's start. So the words of a
document meet just those anchors, and only around a match are whole windows looked up, word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.tables import read_corpus, sent_whole_if_small, stored

WINDOW = 13
#: Words that a document is cut into for the search.
PIECE = 40
#: Letters and digits of ASCII and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))


def folded(words: Column) -> Column:
    """Words with A-Z, and no other letters, in lower case."""
    return F.transform(words, lambda w: F.translate(w, ascii_uppercase, ascii_lowercase))


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows (``window``: their words) of a benchmark with the ids of the items that hold them."""
    words = items.select("item_id", folded(words_of("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def anchored_windows(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Windows with their rarest word in ``docs`` (``anchor``) and its ``place``; those with an absent word go."""
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word")).withColumn("word", F.lower("word"))
    asked = sent_whole_if_small(placed.select("word").distinct())
    seen = docs.select(F.explode(words_of("text")).alias("word")).select(F.lower("word").alias("word"))
    frequency = stored(seen.join(asked, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")), "window-words")
    # Common words stand in a large share of all windows, so the counts travel to the windows.
    ranked = placed.join(sent_whole_if_small(frequency), "word", "left").groupBy("window", "items").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest")
    )
    return ranked.where("rarest.n > 0").select(F.col("rarest.word").alias("anchor"), "rarest.place", "window", "items")


def text_pieces(docs: DataFrame, size: int) -> DataFrame:
    """Texts in pieces of ``PIECE`` words, so that a word travels with its surroundings only, however long its text.

    ``near`` holds ``margin`` words in front of the piece, the piece, and up to ``size`` - 1 words behind it; ``before``
    is the number of words in front of ``near``. Each text has a piece, if only an empty one.
    """

    def piece(first: Column) -> Column:
        margin = F.least(first, F.lit(size - 1))
        near = F.slice("words", first - margin + 1, margin + PIECE + size - 1)
        return F.struct((first - margin).alias("before"), margin.alias("margin"), near.alias("near"))

    words = docs.select("doc_id", words_of("text").alias("words"))
    return words.select("doc_id", F.inline(F.transform(F.sequence(F.lit(0), F.size("words"), F.lit(PIECE)), piece)))


def contaminated_documents(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside any window's occurrence) and ``items``, the sorted ids found.

    Null texts and texts without words have no words and hold nothing; items without words have no windows. Rows
    that repeat a ``doc_id`` count as one document's parts. Other columns of either table are ignored.
    """
    anchors = stored(anchored_windows(stored(item_windows(items, size), "windows"), docs), "anchors")
    # One row per rarest word, however many windows share it: a text's word meets it once.
    spots = anchors.groupBy("anchor").agg(F.collect_set(F.struct("place", F.size("window").alias("size"))).alias("spots"))
    spread = text_pieces(docs, size).select(
        "doc_id", "before", "margin", "near",
        # The null behind each piece's words stays in the outer joins and carries their number.
        F.posexplode(F.concat(F.slice("near", F.col("margin") + 1, PIECE), F.array(F.lit(None).cast("string")))).alias("at", "word"),
    )
    met = spread.join(sent_whole_if_small(spots), F.lower("word") == F.col("anchor"), "left")
    met = met.where("word IS NULL OR anchor IS NOT NULL").select("*", F.explode_outer("spots").alias("spot"))
    start = F.col("margin") + F.col("at") - F.col("spot.place")
    own = met.where("word IS NULL OR margin + at >= spot.place").select(
        "doc_id", F.when(F.col("word").isNull(), F.col("at")).alias("n_words"), (F.col("before") + start).alias("start"),
        F.col("spot.place").alias("place"), folded(F.slice("near", start + 1, F.col("spot.size"))).alias("window"),
    )
    hits = own.join(sent_whole_if_small(anchors.select("place", "window", "items")), ["place", "window"], "left")
    hits = hits.where("n_words IS NOT NULL OR items IS NOT NULL")
    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.size("window")).alias("stop")))
    by_doc = hits.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.collect_set(span).alias("spans"), F.collect_set("items").alias("items")
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda seen, x: F.struct(
            (seen["n"] + F.greatest(x["stop"] - F.greatest(x["start"], seen["upto"]), F.lit(0))).alias("n"),
            F.greatest(seen["upto"], x["stop"]).alias("upto"),
        ),
        lambda seen: seen["n"].cast("long"),
    )
    ids = F.array_sort(F.array_distinct(F.flatten("items")))
    return by_doc.select("doc_id", F.col("n_words").cast("long").alias("n_words"), covered.alias("n_hit"), ids.alias("items"))


def is_contaminated() -> Column:
    """At least one word in twenty is a benchmark's."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of the corpus stands in the benchmark, and in which items."""
    found = contaminated_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
