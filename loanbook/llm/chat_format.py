"""Chat logs to training texts: events are folded into final messages, and these rendered with a loss mask.

A log holds what happened to each message in sequence: text that streamed in, edits, and regenerations that threw
a draft away. The rendered text marks turns with control strings. Where a message contains such a string itself, a
backslash behind the bracket tells it apart, so texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of events: ``delta`` appends its text, each other one replaces what the message held before.
KINDS = ("start", "delta", "edit", "regenerate")
TURN = r"(?s)<s>.*?</s>|\[INST\].*?\[/INST\]"
CONTROL = r"/?(?:s>|INST\])"
#: Characters that a role may not hold as they are, with what stands for them.
IN_ROLES = {"%": "%25", "\n": "%0A", "[": "%5B", "<": "%3C"}


def folded_messages(events: DataFrame) -> DataFrame:
    """Final ``role`` and ``text`` of every message (``conv_id``, ``message``) of an event log.

    Events carry ``seq``, ``kind``, ``role`` and ``text``. An event that was delivered again counts once; null
    texts are empty; the last role given holds, and none gives an empty one. Other columns are ignored.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_set(event)).alias("log"), F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("since")
    )
    valid = F.filter("log", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since")))
    roles = F.transform(F.filter("log", lambda e: e["role"].isNotNull()), lambda e: e["role"])
    return log.select(
        "conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"),
    )


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", r"$1$2$3")


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans``: one training text per conversation, messages in order.

    Assistant texts stand between ``<s>`` and ``</s>``; only they are learned, and ``loss_spans`` has their starts
    and ends in characters. Other turns stand in ``[INST]``, role first. A conversation is one row, so its
    messages meet in one task.
    """
    role = F.col("role")
    for char, code in IN_ROLES.items():
        role = F.replace(role, F.lit(char), F.lit(code))
    answer, text = F.col("role") == "assistant", escaped(F.col("text"))
    turn = F.when(answer, F.concat(F.lit("<s>"), text, F.lit("</s>"))).otherwise(F.concat(F.lit("[INST]"), role, F.lit("\n"), text, F.lit("[/INST]")))
    rendered = messages.select("conv_id", F.struct("message", answer.alias("answer"), turn.alias("turn")).alias("turn"))
    turns = rendered.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans")),
        lambda seen, x: F.struct(
            (seen["at"] + F.char_length(x["turn"])).alias("at"),
            F.when(x["answer"], F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + 3).alias("start"), (seen["at"] + F.char_length(x["turn"]) - 4).alias("stop")
            )))).otherwise(seen["spans"]).cast("array<struct<start:int,stop:int>>").alias("spans"),
        ),
        lambda seen: seen["spans"],
    )
    return turns.select("conv_id", F.array_join(F.transform("turns", lambda x: x["turn"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a rendered text stands for."""

    def turn(block: Column) -> Column:
        body = F.substring(block, F.lit(7), F.char_length(block) - 13)
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.char_length(role) + 2, F.char_length(body))
        for char, code in reversed(IN_ROLES.items()):
            role = F.replace(role, F.lit(code), F.lit(char))
        answer = F.struct(F.lit("assistant").alias("role"), unescaped(F.substring(block, F.lit(4), F.char_length(block) - 7)).alias("text"))
        return F.when(F.startswith(block, F.lit("<s>")), answer).otherwise(F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under the loss mask, nothing between its parts."""
    part = lambda x: unescaped(F.substring(formatted, x["start"] + 1, x["stop"] - x["start"]))
    return F.array_join(F.transform(loss_spans, part), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Fold and format an event log, then read every text back: turns, learned text and their SHA-256 digests."""
    done = formatted_conversations(folded_messages(events))
    turns, learned = read_turns(F.col("formatted")), read_learned(F.col("formatted"), F.col("loss_spans"))
    done = done.withColumns({"turns": turns, "learned": learned})
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
