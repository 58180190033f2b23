"""A hierarchical Pitman-Yor language model of a corpus, and every text's probability under it.

A restaurant's customers are the words that were seen in a context. Whole previous words have restaurants of their
own; those with one ending share a parent, and above all endings is the restaurant of all words. A customer at a new
table goes on to the parent, from the last one to a uniform choice. Gibbs sampling seats all customers again in
several rounds, each given the tables of the round before, and a text's probability uses the mean of the later rounds.

The work follows the words: every token is sent, packed, to the partition of its word, where its counts, seating and
predictions are made. A rare word has one partition. The few thousand most frequent ones have one for each ending before
them, as no task could hold all their tokens, and only their customers in the restaurant of all words are known everywhere.

So are the numbers of customers and tables of each restaurant. To bound them, previous words with
one ending share 1,024 restaurants by their hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.bpe_codec import frequent_words
from loanbook.llm.tables import read_corpus
from loanbook.llm.words import mixed_bits, split_words, text_blocks, word_hashes

ENDINGS, PER_ENDING = 256, 1_024
CONTEXTS = ENDINGS * PER_ENDING
FREQUENT = 8_192
DISCOUNT = 0.75
#: Strength of the restaurants of previous words, and of those above.
OWN_STRENGTH, STRENGTH = 2.0, 10.0
#: Rounds of seating, and how many of the last ones predictions are averaged over.
ROUNDS, AVERAGED = 3, 2
#: Customers of a word seated one by one; the tables of later ones are drawn together.
SINGLE = 32
#: Pieces in which the restaurants' numbers are added up.
PIECES = 16
END = np.uint64(0xE0D)
#: Stands for a null id while texts are scored.
NO_ID = -(2**63)
TOKENS = "part int, learned boolean, words binary, contexts binary, doc_ids binary, sizes binary"


class Restaurants(NamedTuple):
    """Customers and tables of every restaurant of a level."""

    customers: np.ndarray
    tables: np.ndarray

    def new(self, strength: float) -> np.ndarray:
        """The weight of a new table in each."""
        return strength + DISCOUNT * self.tables


class Totals(NamedTuple):
    """A round's restaurants, and the frequent words' part in the one of all words with their training counts.

    ``sizes`` are the numbers of training tokens and of distinct words.
    """

    own: Restaurants
    endings: Restaurants
    root: Restaurants
    frequent: Restaurants
    frequent_count: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def unpacked(numbers: np.ndarray) -> Totals:
        """Totals of :func:`restaurant_numbers`; frequent words are seated in the restaurant of all words here."""
        lengths = [CONTEXTS, CONTEXTS, ENDINGS, ENDINGS, 1, 1, 2]
        *levels, (tokens, words), frequent = np.split(numbers, np.cumsum(lengths))
        customers, count = frequent.reshape(2, -1)
        words += (count > 0).sum()
        new_table = (STRENGTH + DISCOUNT * (levels[5][0] + (count > 0).sum())) / (words + 1)
        tables = seated(customers, np.full(len(customers), new_table), np.random.default_rng(len(customers)))
        root = Restaurants(levels[4] + customers.sum(), levels[5] + tables.sum())
        return Totals(Restaurants(*levels[:2]), Restaurants(*levels[2:4]), root, Restaurants(customers, tables), count, np.array([tokens, words]))

    def root_chance(self, customers: np.ndarray, tables: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """Probability of words in the restaurant of all words; ``frequent`` is their row among frequent words, or -1."""
        customers = np.where(frequent >= 0, padded(self.frequent.customers, frequent), customers)
        tables = np.where(frequent >= 0, padded(self.frequent.tables, frequent), tables)
        return (customers - DISCOUNT * tables + self.root.new(STRENGTH) / (self.sizes[1] + 1)) / (STRENGTH + self.root.customers)

    def ending_chance(self, customers: np.ndarray, tables: np.ndarray, ending: np.ndarray, above: np.ndarray) -> np.ndarray:
        """Probability of words after an ending; ``above`` is theirs in the restaurant of all words."""
        own = customers - DISCOUNT * tables
        return (own + self.endings.new(STRENGTH)[ending] * above) / (STRENGTH + self.endings.customers[ending])


class Counts(NamedTuple):
    """Training counts of a partition's words: by word, by word and context (``pair``), and the pairs' words and endings (``place``).

    ``listed`` are the frequent words of the corpus, and ``frequent`` is each word's row there, or -1.
    """

    words: np.ndarray
    total: np.ndarray
    listed: np.ndarray
    frequent: np.ndarray
    pair: np.ndarray
    count: np.ndarray
    place: np.ndarray
    place_of_pair: np.ndarray


class Seating(NamedTuple):
    """Tables of each pair, place and word, and the customers that the lower tables send up."""

    pair: np.ndarray
    place_customers: np.ndarray
    place: np.ndarray
    word_customers: np.ndarray
    word: np.ndarray


def in_training(doc_ids: np.ndarray) -> np.ndarray:
    """The rest of the documents, those whose CRC-32 of the id leaves 2 when divided by 7, is held out."""
    return np.fromiter((i == NO_ID or zlib.crc32(str(i).encode()) % 7 != 2 for i in doc_ids.tolist()), bool, len(doc_ids))


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and context of every token, an end behind each text, and where each text's tokens start."""
    words = split_words(texts, lower=True)
    endings = pc.utf8_slice_codeunits(words.distinct, -2, None).dictionary_encode()
    ending = (word_hashes(endings.dictionary) % np.uint64(ENDINGS - 1)).astype(np.int64) + 1
    hashes = word_hashes(words.distinct)
    context = ending[endings.indices.to_numpy(zero_copy_only=False)] * PER_ENDING + (hashes >> np.uint64(40)).astype(np.int64) % PER_ENDING
    tokens = np.insert(hashes[words.codes], words.starts[1:], END)
    before = np.insert(context[words.codes], words.starts[1:], 0)
    return tokens, np.concatenate([[0], before[:-1]]).astype(np.uint32), words.starts + np.arange(len(words.starts))


def rows_of(known: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Row of each asked value in the ascending ``known``, -1 if absent."""
    if not len(known):
        return np.full(len(asked), -1)
    row = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return np.where(known[row] == asked, row, -1)


def padded(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``values`` at ``rows``, 0 where the row is -1."""
    return np.append(values, 0)[rows]


def narrow(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest one needs, which the first byte tells."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def widened(data: bytes) -> np.ndarray:
    """The numbers packed by :func:`narrow`."""
    width = data[0]
    size = 1 << (width - 1).bit_length()
    return np.pad(np.frombuffer(data, np.uint8, offset=1).reshape(-1, width), ((0, 0), (0, size - width))).view(f"<u{size}").ravel()


def packed_ids(doc_ids: np.ndarray) -> bytes:
    """Ids as the first one and the steps between them, which are small where a table is in order of its ids."""
    ids = doc_ids.astype(np.int64).view(np.uint64)
    return ids[:1].tobytes() + narrow(np.diff(ids))


def unpacked_ids(data: bytes) -> np.ndarray:
    """The ids packed by :func:`packed_ids`."""
    return np.cumsum(np.append(np.frombuffer(data, np.uint64, 1), widened(data[8:]).astype(np.uint64)), dtype=np.uint64).view(np.int64)


def tokens_by_word(docs: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """Packed tokens in the partition of their word, or for frequent ones of the word and the ending before it.

    Rows hold either rare tokens, as hashes and contexts, or frequent ones, whose row among ``frequent`` and context are one number.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            doc_ids = block.column("doc_id").to_numpy()
            tokens, contexts, starts = token_stream(block.column("text"))
            owner = np.repeat(np.arange(len(doc_ids)), np.diff(starts))
            learned = in_training(doc_ids)
            often = rows_of(frequent, tokens)
            known = often >= 0
            part = tokens % np.uint64(parts)
            part[known] = mixed_bits(tokens[known] + contexts[known] // np.uint64(PER_ENDING)) % np.uint64(parts)
            group = (part.astype(np.int32) * 2 + known) * 2 + learned[owner]
            order = np.argsort(group.astype(np.min_scalar_type(4 * parts)), kind="stable")
            edges = np.searchsorted(group[order], np.arange(4 * parts + 1))
            codes = np.where(known, often * CONTEXTS + contexts, contexts)
            rows = []
            for number in np.flatnonzero(np.diff(edges)):
                own = order[edges[number] : edges[number + 1]]
                first = np.flatnonzero(np.diff(owner[own], prepend=-1))
                words = None if number & 2 else tokens[own].tobytes()
                rows.append((number // 4, bool(number & 1), words, narrow(codes[own]), packed_ids(doc_ids[owner[own[first]]]), narrow(np.diff(np.append(first, len(own))))))
            kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [f.split()[0] for f in TOKENS.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(pack, TOKENS).repartition(parts, "part").checkpoint()


def counted(words: np.ndarray, contexts: np.ndarray, weights: np.ndarray, frequent: np.ndarray) -> Counts:
    """Counts of training tokens, each given ``weights`` times."""
    known, row = np.unique(words, return_inverse=True)
    pair, at = np.unique(row * CONTEXTS + contexts, return_inverse=True)
    place, place_of_pair = np.unique(pair // PER_ENDING, return_inverse=True)
    return Counts(
        known, np.bincount(row, weights, len(known)).astype(np.int64), frequent, rows_of(frequent, known),
        pair, np.bincount(at, weights, len(pair)).astype(np.int64), place, place_of_pair,
    )


def joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    """One array of all, also of none."""
    return np.concatenate([np.zeros(0, kind), *arrays], dtype=kind, casting="unsafe")


def learned_counts(rows: list[dict], frequent: np.ndarray) -> Counts:
    """Training counts of a partition's packed tokens."""
    rare, often = ([r for r in rows if r["learned"] and (r["words"] is None) == kind] for kind in (False, True))
    words, contexts = joined([np.frombuffer(r["words"], np.uint64) for r in rare], np.uint64), joined([widened(r["contexts"]) for r in rare], np.int64)
    codes, counts = np.unique(joined([widened(r["contexts"]) for r in often], code_type(frequent)), return_counts=True)
    codes = codes.astype(np.int64)
    weights = np.concatenate([np.ones(len(words), np.int64), counts])
    return counted(np.concatenate([words, frequent[codes // CONTEXTS]]), np.concatenate([contexts, codes % CONTEXTS]), weights, frequent)


def code_type(frequent: np.ndarray) -> np.dtype:
    """The smallest type for a frequent word's row and context in one number; short ones are sorted much faster."""
    return np.min_scalar_type(len(frequent) * CONTEXTS)


def seated(customers: np.ndarray, new_table: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Tables of each word's customers, the first of whom opens one; ``new_table`` weighs a further one."""
    tables = (customers > 0).astype(float)
    for n in range(1, SINGLE):
        going = np.flatnonzero(customers > n)
        if not len(going):
            return tables
        chance = new_table[going] / (new_table[going] + n - DISCOUNT * tables[going])
        tables[going] += random.random(len(going)) < chance
    late = np.flatnonzero(customers > SINGLE)
    expected = new_table[late] * np.log((customers[late] + new_table[late]) / (SINGLE + new_table[late]))
    tables[late] = np.minimum(tables[late] + random.poisson(expected), customers[late])
    return tables


def sent_up(counts: Counts, pair: np.ndarray, seat_place, seat_word) -> Seating:
    """Seat the upper levels: every table of a level is a customer of the next."""
    place_customers = np.bincount(counts.place_of_pair, pair, len(counts.place))
    place = seat_place(place_customers)
    word_customers = np.bincount(counts.place // ENDINGS, place, len(counts.words))
    return Seating(pair, place_customers, place, word_customers, seat_word(word_customers))


def seatings(counts: Counts, rounds: list[Totals]) -> Iterator[Seating]:
    """The seating of each round so far and of the next one; a partition gets the same ones every time."""
    alone = lambda customers: np.minimum(customers, 1.0)
    seating = sent_up(counts, alone(counts.count), alone, alone)
    yield seating
    random = np.random.default_rng(len(counts.pair))
    for totals in rounds:
        ending, word = counts.place % ENDINGS, counts.place // ENDINGS
        root = totals.root_chance(seating.word_customers, seating.word, counts.frequent)[word]
        above = totals.ending_chance(seating.place_customers, seating.place, ending, root)
        new = totals.own.new(OWN_STRENGTH)[counts.pair % CONTEXTS] * above[counts.place_of_pair]
        seating = sent_up(
            counts, seated(counts.count, new, random), lambda customers: seated(customers, totals.endings.new(STRENGTH)[ending] * root, random),
            lambda customers: seated(customers, np.full(len(customers), totals.root.new(STRENGTH)[0] / (totals.sizes[1] + 1)), random),
        )
        yield seating


def restaurant_numbers(counts: Counts, seating: Seating) -> np.ndarray:
    """A partition's part of all :class:`Totals`, in one row of numbers."""
    rare, ending = counts.frequent < 0, counts.place % ENDINGS
    levels = [np.bincount(counts.pair % CONTEXTS, x, CONTEXTS) for x in (counts.count, seating.pair)]
    levels += [np.bincount(ending, x, ENDINGS) for x in (seating.place_customers, seating.place)]
    levels += [[seating.word_customers[rare].sum()], [seating.word[rare].sum()], [counts.total.sum(), rare.sum()]]
    levels += [np.bincount(counts.frequent[~rare], x[~rare], len(counts.listed)) for x in (seating.word_customers, counts.total)]
    return np.concatenate(levels).astype(float)


def gathered_totals(tokens: DataFrame, frequent: np.ndarray, rounds: list[Totals]) -> Totals:
    """Seat the next round in every partition and add up its restaurants, a fixed number of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = learned_counts([row for batch in batches for row in batch.to_pylist()], frequent)
        *_, latest = seatings(counts, rounds)
        pieces = np.array_split(restaurant_numbers(counts, latest), PIECES)
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([x.tobytes() for x in pieces], pa.binary())], ["piece", "numbers"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["piece"]] = sums.get(row["piece"], 0) + np.frombuffer(row["numbers"])
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["piece", "numbers"])

    schema = "piece int, numbers binary"
    learned = tokens.where("learned").select("learned", "words", "contexts")
    rows = sorted(learned.mapInArrow(count, schema).repartition(PIECES, "piece").mapInArrow(add_up, schema).collect())
    return Totals.unpacked(np.concatenate([np.frombuffer(row.numbers) for row in rows]))


def predictions(counts: Counts, rounds: list[Totals], asked: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training count and mean predicted probability of each asked word in its context."""
    row, frequent, ending = rows_of(counts.words, asked), rows_of(counts.listed, asked), contexts // PER_ENDING
    place = np.where(row >= 0, rows_of(counts.place, row * ENDINGS + ending), -1)
    pair = np.where(place >= 0, rows_of(counts.pair, row * CONTEXTS + contexts), -1)
    chance = np.zeros(len(asked))
    for seating, totals in list(zip(seatings(counts, rounds[:-1]), rounds))[-AVERAGED:]:
        root = totals.root_chance(padded(seating.word_customers, row), padded(seating.word, row), frequent)
        above = totals.ending_chance(padded(seating.place_customers, place), padded(seating.place, place), ending, root)
        own = padded(counts.count - DISCOUNT * seating.pair, pair)
        chance += (own + totals.own.new(OWN_STRENGTH)[contexts] * above) / (OWN_STRENGTH + totals.own.customers[contexts])
    seen = np.where(frequent >= 0, padded(rounds[-1].frequent_count, frequent), padded(counts.total, row))
    return seen, chance / min(AVERAGED, len(rounds))


SUMS = "part int, doc_ids binary, counts binary, base_scores binary, scores binary"


def packed_sums(doc_ids: np.ndarray, values: np.ndarray, parts: int) -> pa.RecordBatch:
    """Sums of ``values`` (tokens, known ones, both scores) by document, one row for each partition of documents."""
    doc_ids, of = np.unique(doc_ids, return_inverse=True)
    sums = np.stack([np.bincount(of, x, len(doc_ids)) for x in values])
    order = np.argsort(doc_ids % parts, kind="stable")
    edges = np.searchsorted((doc_ids % parts)[order], np.arange(parts + 1))
    numbers = np.flatnonzero(np.diff(edges))
    groups = [order[edges[n] : edges[n + 1]] for n in numbers]
    columns = [[packed_ids(doc_ids[g]) for g in groups], [narrow(sums[:2, g].astype(np.int64).ravel()) for g in groups]]
    columns += [[sums[2, g].tobytes() for g in groups], [sums[3, g].astype("<f4").tobytes() for g in groups]]
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], [f.split()[0] for f in SUMS.split(", ")])


def text_probabilities(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Tokens, known tokens, add-one unigram score and model score (log10) of every document.

    Null and empty texts consist of an end alone. Rows that repeat a ``doc_id``, null included, count as one document.
    Without training documents all words are equally unlikely. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7 == 2) & (F.col("doc_id") != NO_ID)
    listed = word_hashes(pa.array(frequent_words(docs.where(~held_out), frequent, lower=True), pa.string()))
    often = np.unique(np.append(listed, END))
    tokens = tokens_by_word(docs, often, parts)
    rounds: list[Totals] = []
    for _ in range(ROUNDS):
        rounds.append(gathered_totals(tokens, often, rounds))
    train_tokens, words = rounds[-1].sizes
    smoothing = np.log10(train_tokens + words + 1)

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    names = [f.split()[0] for f in schema.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        counts, doc_ids, sums = learned_counts(rows, often), [], []
        for kind in (False, True):
            own = [row for row in rows if (row["words"] is None) == kind]
            if not own:
                continue
            if kind:
                codes, of = np.unique(joined([widened(r["contexts"]) for r in own], code_type(often)), return_inverse=True)
                asked, contexts = often[codes // CONTEXTS], codes.astype(np.int64) % CONTEXTS
            else:
                asked, contexts, of = joined([np.frombuffer(r["words"], np.uint64) for r in own], np.uint64), joined([widened(r["contexts"]) for r in own], np.int64), slice(None)
            seen, chance = predictions(counts, rounds, asked, contexts)
            sizes = joined([widened(r["sizes"]) for r in own], np.int64)
            values = [np.add.reduceat(x[of], np.cumsum(sizes) - sizes) for x in ((seen > 0).astype(float), np.log10(seen + 1) - smoothing, np.log10(chance))]
            doc_ids += [unpacked_ids(r["doc_ids"]) for r in own]
            sums.append(np.stack([sizes, *values]))
        if rows:
            yield packed_sums(np.concatenate(doc_ids), np.concatenate(sums, axis=1), parts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            doc_ids, of = np.unique(np.concatenate([unpacked_ids(r["doc_ids"]) for r in rows]), return_inverse=True)
            values = [*np.concatenate([widened(r["counts"]).reshape(2, -1) for r in rows], axis=1)]
            values += [np.concatenate([np.frombuffer(r[c], kind) for r in rows]) for c, kind in (("base_scores", "<f8"), ("scores", "<f4"))]
            sums = [np.bincount(of, x, len(doc_ids)) for x in values]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids), *(pa.array(x.astype(kind)) for x, kind in zip(sums, (int, int, float, float)))], names)

    summed = tokens.mapInArrow(score, SUMS).repartition(parts, "part").mapInArrow(add_up, schema)
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return summed.select(doc_id, held_out.alias("held_out"), "n_tokens", "n_known", F.lit(int(train_tokens)).cast("long").alias("train_tokens"), "base_score", "score")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with its probability under a model learned from the corpus."""
    return text_probabilities(read_corpus(spark, folder, "documents"))
