"""Removal of lines that stood in the corpus before, word for word or with one word changed, inserted or missing.

Two lines of equal length differ in at most one word exactly if deleting the same place from both leaves the
same words, and one word was inserted exactly if deleting it leaves the other line. So each line emits one hashed key
per deleted place and one for itself, and lines that share a key are duplicates; the earliest keeps its place. Keys of
a whole corpus would be as many as its words. Hence a first join finds the lines that begin or end with the same
half as another one, since a single edit leaves one half as it was, and only those emit their deletions. No step
compares all lines of a group with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.tables import joined_by_key, read_corpus, sent_whole_if_small, stored
from loanbook.operators.skew import salted_key_join

#: Lines of fewer words are common phrases and stay, unless all longer lines of their document are copies.
LEAST_WORDS = 5
#: Lines of fewer words must be equal to count as duplicates: one word makes a different short line.
LEAST_WORDS_EDITED = 10


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, and ``doc``, which tells rows apart: the id, which may be null, and a hash of the text.

    The hash is 0 unless several texts share the id, so that it takes hardly any room where lines are shuffled.
    """
    text = F.xxhash64("text")
    ids = docs.groupBy(F.col("doc_id").alias("id")).agg(F.min(text).alias("least"), F.max(text).alias("most"))
    shared = stored(ids.select("id", (F.col("least") < F.col("most")).alias("shared")).where("shared"), "shared-ids")
    rows = docs.select(F.struct("*").alias("row")).join(sent_whole_if_small(shared), F.col("row.doc_id").eqNullSafe(F.col("id")), "left")
    part = F.when(F.col("shared"), F.xxhash64("row.text")).otherwise(F.lit(0))
    return rows.select("row", F.struct(F.col("row.doc_id").alias("doc_id"), part.alias("text")).alias("doc"))


def numbered_lines(texts: DataFrame) -> DataFrame:
    """``doc``, ``line`` (from 0) and ``words`` of every line of every text."""
    lines = texts.select("doc", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("line", "text"))
    return lines.select("doc", "line", F.split(F.trim("text"), " ", -1).alias("words"))


def line_keys(texts: DataFrame, least_words: int, least_words_edited: int) -> DataFrame:
    """Place, length and key of every line that is not blank, and the hashes of the halves it may share after an edit.

    Halves count half of the line's words, rounded down, and half of one word less, so that a line and one with a word
    more have a length in common.
    """
    lines = numbered_lines(texts).where((F.size("words") >= least_words) | (F.col("words") != F.array(F.lit(""))))
    half = F.floor(F.size("words") / 2).cast("int")
    first, second = F.slice("words", F.lit(1), half), F.slice("words", half + 1, F.size("words"))
    shorter = F.floor((F.size("words") - 1) / 2).cast("int")
    end = lambda length: F.xxhash64(F.slice("words", F.size("words") - length + 1, length))
    even = F.array(F.xxhash64(second), F.xxhash64(F.slice("words", F.lit(1), shorter)), end(shorter))
    halves = F.when(F.size("words") >= least_words_edited, F.when(F.size("words") % 2 == 0, even).otherwise(F.array(end(half))))
    return lines.select(
        "doc", "line", F.size("words").alias("n"), halves.alias("halves"),
        F.struct(F.xxhash64(first).alias("a"), F.xxhash64(second).alias("b")).alias("key"),
    )


def one_edit_apart(words: Column, others: Column) -> Column:
    """Whether two word lists are equal but for one word changed, inserted or missing."""
    differing = F.transform(F.arrays_zip(words.alias("a"), others.alias("b")), lambda x: ~x["a"].eqNullSafe(x["b"]))
    first = F.array_position(differing, True).cast("int")
    less = lambda x: F.concat(F.slice(x, F.lit(1), first - 1), F.slice(x, first + 1, F.size(x)))
    longer, shorter = F.when(F.size(words) > F.size(others), words).otherwise(others), F.when(F.size(words) > F.size(others), others).otherwise(words)
    same_length = F.size(F.filter(differing, lambda x: x)) <= 1
    return F.when(F.size(words) == F.size(others), same_length).otherwise((F.size(longer) == F.size(shorter) + 1) & (less(longer) == shorter))


def deletion_keys(lines: DataFrame) -> DataFrame:
    """``first``, ``place`` and ``rest`` of each line with the word at each place deleted, and whole at place -1.

    ``rest`` hashes the number of words and the pairs of neighbours, of which a deletion changes three whatever the length of the line.
    """
    pair = lambda a, b: F.xxhash64(F.coalesce(a, F.lit("")), F.lit(0), F.coalesce(b, F.lit("")))
    word = lambda at: F.when(at >= 0, F.get("words", F.greatest(at, F.lit(0))))
    whole = F.aggregate(
        F.transform("words", lambda x, at: pair(word(at - 1), x)), pair(F.element_at("words", -1), F.lit(None).cast("string")),
        lambda seen, x: seen.bitwiseXOR(x),
    )
    changed = F.transform("words", lambda x, at: pair(word(at - 1), x).bitwiseXOR(pair(x, word(at + 1))).bitwiseXOR(pair(word(at - 1), word(at + 1))))
    hashed = lines.select("first", F.size("words").alias("n"), whole.alias("whole"), changed.alias("changed"))
    deleted = hashed.select("first", "n", "whole", F.posexplode("changed").alias("place", "change"))
    deleted = deleted.select("first", "place", F.xxhash64(F.col("n") - 1, F.col("whole").bitwiseXOR(F.col("change"))).alias("rest"))
    return deleted.unionByName(hashed.select("first", F.lit(-1).alias("place"), F.xxhash64("n", "whole").alias("rest")))


def edited_lines(texts: DataFrame, kinds: DataFrame, least_words_edited: int) -> DataFrame:
    """Keys of ``kinds`` (distinct lines, each with its first place) that are an earlier one with one word edited."""
    long_enough = kinds.where(F.col("n") >= least_words_edited)
    halves = long_enough.select("key", F.explode(F.array_distinct(F.concat(F.array("key.a"), "halves"))).alias("half"))
    shared = stored(halves.groupBy("half").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "lines-halves")
    near = stored(joined_by_key(halves, shared, ["half"], "kinds").select("key").distinct(), "lines-near")
    asked = stored(long_enough.join(sent_whole_if_small(near), "key", "left_semi").select("key", "first"), "lines-asked")

    holders = sent_whole_if_small(asked.select("first.doc").distinct())
    lines = numbered_lines(texts.join(holders, "doc", "left_semi")).withColumn("first", F.struct("doc", "line"))
    lines = stored(lines.join(sent_whole_if_small(asked), "first").select("key", "first", "words"), "lines-words")
    keyed = deletion_keys(lines)
    deleted, whole = keyed.where("place >= 0"), keyed.where("place < 0")
    earliest = deleted.groupBy("rest", "place").agg(F.min("first").alias("earlier"), F.count(F.lit(1)).alias("lines")).where("lines > 1")
    changed = joined_by_key(deleted, stored(earliest, "lines-earliest"), ["rest", "place"], "lines").where("earlier < first").select("first", "earlier")
    whole = stored(whole.select("rest", F.col("first").alias("other")), "lines-whole")
    inserted = deleted.join(sent_whole_if_small(whole), "rest").select(F.greatest("first", "other").alias("first"), F.least("first", "other").alias("earlier"))
    found = stored(changed.unionByName(inserted).where("earlier < first").distinct(), "lines-pairs")

    # The pairs find their lines where these are read, so only the words of lines in a pair travel.
    pairs = sent_whole_if_small(found)
    own = lines.join(pairs, "first")
    other = lines.select(F.col("first").alias("earlier"), F.col("words").alias("earlier_words")).join(pairs, "earlier")
    return own.join(other, ["first", "earlier"]).where(one_edit_apart(F.col("words"), F.col("earlier_words"))).select("key").distinct()


def repeated_lines(texts: DataFrame, least_words: int = LEAST_WORDS, least_words_edited: int = LEAST_WORDS_EDITED) -> DataFrame:
    """``doc`` (see :func:`keyed_rows`) and ``gone``, the numbers of its lines that an earlier line makes superfluous."""
    lines = stored(line_keys(texts, least_words, least_words_edited), "lines")
    kinds = lines.groupBy("key", "n").agg(F.min(F.struct("doc", "line")).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("halves").alias("halves"))
    kinds = stored(kinds, "line-kinds")
    edited = edited_lines(texts, kinds, least_words_edited).withColumn("edited", F.lit(True))
    edited = sent_whole_if_small(stored(edited, "lines-edited"))
    superfluous = kinds.drop("halves").join(edited, "key", "left").where("edited or copies > 1")
    marked = salted_key_join(lines.drop("n", "halves"), superfluous, ["key"], "copies")
    marked = marked.where(F.coalesce("edited", F.lit(False)) | (F.struct("doc", "line") != F.col("first")))
    long = F.col("n") >= least_words
    held_before = ~long & (F.col("first.doc") < F.col("doc"))
    found = marked.groupBy("doc").agg(F.collect_set(F.when(long, F.col("line"))).alias("gone"), F.collect_set(F.when(held_before, F.col("line"))).alias("short"))
    found = stored(found.where(F.size("gone") > 0), "lines-found")
    counted = lines.where(long).join(sent_whole_if_small(found.select("doc")), "doc", "left_semi")
    counted = counted.groupBy("doc").agg(F.count_distinct("line").alias("long_lines"))
    gone = F.when(F.size("gone") == F.col("long_lines"), F.concat("gone", "short")).otherwise(F.col("gone"))
    return found.join(counted, "doc").select("doc", gone.alias("gone"))


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, least_words_edited: int = LEAST_WORDS_EDITED) -> DataFrame:
    """``docs`` with every later copy of a line taken out of ``text``, and ``lines_removed``.

    Lines are compared by their words, split at single spaces, without edge spaces; order is by ``doc_id``, null first,
    then by line. Lines of fewer than ``least_words`` go only from documents whose longer lines all go, if an earlier
    document has them. Lines of fewer than ``least_words_edited`` must be equal to count as copies.

    Null texts stay null, and an empty table stays empty. Rows with one id and different texts are different documents,
    ordered by a hash of the text. Rows repeated whole are one document and lose the same lines. All other columns are
    kept, whatever their names; one named ``lines_removed`` is replaced.
    """
    docs = docs.drop("lines_removed")
    keyed = keyed_rows(docs)
    gone = stored(repeated_lines(keyed.select("doc", "row.text"), least_words, least_words_edited), "lines-gone")
    # Names in the result come from ``docs`` alone, so no column of it can clash with those used here.
    # Line numbers of four bytes travel to the texts, which are shuffled only for a list of tens of megabytes.
    rows = keyed.join(sent_whole_if_small(gone, entries_per_row=8), "doc", "left")
    text, lines = F.col("row.text"), F.col("gone")
    kept = F.filter(F.split(text, "\n", -1), lambda line, at: ~F.array_contains(lines, at))
    left = F.when(lines.isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text")
    columns = [left if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return rows.select(*columns, F.coalesce(F.size(lines), F.lit(0)).alias("lines_removed"))


def word_shingles(words: str, size: int = 5) -> Column:
    """Hashes of the distinct runs of ``size`` words; fewer words are one run.

    ``words`` names a column of a stored table: Spark would work out an expression anew for every run.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, size))))


def whole_copies(docs: DataFrame, similarity: int = 75, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id`` and ``copied`` for every row that shares a tenth of its text with one earlier document, line by line.

    ``copied`` says whether the two are near duplicates: they have ``similarity`` hundredths of their 5-word runs in
    common. Of several earlier documents, the one with the most of the row's lines counts. Null texts are no copies.
    """
    texts = keyed_rows(docs.select("doc_id", "text")).select("doc", "row.text").where("text is not null")
    lines = texts.select("doc", F.char_length("text").alias("whole"), F.explode(F.split("text", "\n", -1)).alias("line"))
    lines = lines.where(F.size(F.split(F.trim("line"), " ", -1)) >= least_words).select("doc", "whole", F.char_length("line").alias("n"), F.xxhash64(F.trim("line")).alias("key"))
    first = lines.groupBy("key").agg(F.min("doc").alias("earlier"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    shared = salted_key_join(lines, stored(first, "copied-lines"), ["key"], "copies").where("earlier < doc")
    shared = shared.groupBy("doc", "whole", "earlier").agg(F.sum("n").alias("n")).where("10 * n >= whole")
    pairs = stored(shared.groupBy("doc").agg(F.max_by("earlier", F.struct("n", "earlier")).alias("earlier")), "copied-pairs")
    involved = sent_whole_if_small(pairs.select("doc").unionByName(pairs.select(F.col("earlier").alias("doc"))).distinct())
    words = F.filter(F.split(F.lower("text"), r"\s+", -1), lambda w: w != "")
    words = stored(texts.join(involved, "doc", "left_semi").select("doc", words.alias("words")), "copied-words")
    sets = stored(words.select("doc", word_shingles("words").alias("own")).dropDuplicates(["doc"]), "copied-shingles")
    others = sets.select(F.col("doc").alias("earlier"), F.col("own").alias("other"))
    overlap = F.size(F.array_intersect("own", "other"))
    copied = 100 * overlap >= similarity * (F.size("own") + F.size("other") - overlap)
    return pairs.join(sets, "doc").join(others, "earlier").select("doc.doc_id", copied.alias("copied"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus without the lines that stood in it or an earlier document before."""
    return without_repeated_lines(read_corpus(spark, folder, "documents")).select("doc_id", "text", "lines_removed")
