"""Credentials in texts, judged by who else has them.

A key that several owners wrote into texts of their own is an example that was copied around. Any other is likely a
live credential, and its value is marked for removal. Copies of one document make no further owners, whoever holds
them: where a value has the same text before or after it, only one of the holders counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.tables import read_corpus, stored
from loanbook.operators.skew import salted_key_join

#: Kinds of candidates in order: pattern, group that holds the value (always at the match's end), least length of it.
KINDS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key(?-i))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
#: Candidates of so many owners count as copied examples.
COPIED_OWNERS = 3
#: Characters on either side of a value that tell copies of a document from texts of their own.
SURROUNDINGS = 100
SPAN = "struct<start:int,kind:int,stop:int,value_start:int,value:binary,before:bigint,after:bigint>"


def candidate_spans(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """Spans of one kind in code points, from the lengths of the matches and of the text between them."""
    if group == 0:  # one unbroken run of characters: short runs need not match at all
        pattern = pattern[:-1] + "{%d,}" % (least - (4 if pattern.startswith("AKIA") else 0))
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))
    nothing = F.array().cast(f"array<{SPAN}>")

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.char_length(x["gap"])
        stop = start + F.char_length(x["whole"])
        value_start = stop - F.char_length(x["value"])
        before = text.substr(F.greatest(value_start - SURROUNDINGS, F.lit(0)) + 1, F.least(value_start, F.lit(SURROUNDINGS)))
        span = F.struct(
            start.alias("start"), F.lit(number).alias("kind"), stop.alias("stop"),
            value_start.alias("value_start"), F.unhex(F.sha2(x["value"], 256)).alias("value"),
            F.xxhash64(before).alias("before"), F.xxhash64(text.substr(stop + 1, F.lit(SURROUNDINGS))).alias("after"),
        )
        long_enough = F.char_length(x["value"]) >= least
        return F.struct(stop.alias("at"), F.when(long_enough, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).cast(f"array<{SPAN}>").alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def secret_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``spans``, the candidates of every text ordered by start and kind."""
    text = F.coalesce("text", F.lit(""))
    kinds = [candidate_spans(text, i, *rule) for i, rule in enumerate(KINDS.values())]
    return docs.select("doc_id", "source", F.array_sort(F.concat(*kinds)).alias("spans"))


def judged_secrets(docs: DataFrame, copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """``doc_id``, ``spans`` and ``live``: places of the values among them that fewer than ``copied_owners`` have.

    ``source`` names a document's owner; a null source is an owner of its own. Null texts hold no secrets. Rows
    that repeat a ``doc_id``, null included, count as one document with the spans of all. Other columns are ignored.
    """
    found = stored(secret_candidates(docs), "secret-candidates")
    held = found.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.explode("spans").alias("span"))
    held = held.withColumn("value", F.col("span.value"))
    places = held.groupBy("value", F.col("span.before").alias("before"), F.col("span.after").alias("after"))
    places = places.agg(F.min("source").alias("source"), F.count(F.lit(1)).alias("n"))
    # A copy that was changed on one side of the value still has the other side in common with the rest.
    places = places.withColumn("source", F.expr("min(source) over (partition by value, before)"))
    owners = places.groupBy("value", "after").agg(F.min("source").alias("source"), F.sum("n").alias("n"))
    owners = owners.groupBy("value", "source").agg(F.sum("n").alias("n")).groupBy("value")
    owners = owners.agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("uses"))
    owned = owners.where(F.col("owners") < copied_owners)
    live = salted_key_join(held, stored(owned, "secret-owners"), ["value"], "uses").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("span.value_start").alias("start"), F.col("span.stop").alias("stop")))).alias("live")
    )
    whole = found.groupBy("doc_id").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    live = live.withColumnRenamed("doc_id", "id")
    return whole.join(live, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "spans", F.array_distinct(F.coalesce("live", F.array())).alias("live")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates of every document of the corpus by kind, and all spans with those of live-looking values."""
    judged = judged_secrets(read_corpus(spark, folder, "documents"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda kind, x: F.concat_ws(":", kind, x["start"].cast("string"), x["stop"].cast("string"))
    base = F.transform("spans", lambda x: written(names[x["kind"]], x))
    row = lambda x, kind, text: F.struct(x["start"].alias("start"), kind.alias("kind"), x["stop"].alias("stop"), text.alias("text"))
    every = F.array_sort(F.concat(
        F.transform("spans", lambda x: row(x, x["kind"], written(names[x["kind"]], x))),
        F.transform("live", lambda x: row(x, F.lit(len(KINDS)), written(F.lit("live"), x))),
    ))
    found = F.transform("spans", lambda x: names[x["kind"]])
    counts = [(F.size("spans") - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return judged.select(
        "doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.transform(every, lambda x: x["text"]), ",").alias("spans"), F.size("live").cast("long").alias("n_live"),
    )
