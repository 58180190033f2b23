"""Corpus tools against plain Python versions of their definitions, over random small tables.

All texts, chat events and credentials here are made up for the tests. The tables hold nulls, empty texts and repeated rows.
"""

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm import bpe_codec, chat_format, decontamination, fertility, ngram_join, perfect_hash, secret_ownership, token_shards

WORD = r"[^\x20\x09-\x0D]+"


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Texts of up to 60 words in lines, many of them near or exact copies of earlier ones."""
    dice = random.Random(3)
    vocabulary = ["a", "The", "the", "É", "ß", "word", "x-y", "12", "#tag", "a|b", "é", "<s>", *(f"w{i}" for i in range(60))]
    found = [None, "", " \n\t", "one", "a b c d", "A b\vc d", "a b c d e"]
    while len(found) < 120:
        words = dice.choices(vocabulary, k=dice.randint(1, 60))
        if len(found) > 20 and dice.random() < 0.5:
            words = re.split("[ \n]", dice.choice(found[7:]))
            for _ in range(dice.randint(0, 2)):
                words[dice.randrange(len(words))] = dice.choice(vocabulary)
        found.append("".join(w + dice.choice("     \n") for w in words)[:-1])
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", f"s{i % 3}") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)


def test_groups_of_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(WORD, folded(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if own and other and 100 * len(own & other) >= 75 * len(own | other) and group[i] != group[j]:
                least, most = sorted((group[i], group[j]))
                group = [least if g == most else g for g in group]
    assert len(set(group)) < 100
    found = ngram_join.similar_groups(docs, ranked=20).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_benchmark_words_in_documents(spark, docs, texts):
    dice, word = random.Random(4), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    pieces = [re.findall(WORD, text or "") for text in dice.choices(texts[7:], k=25)]
    items = [(i, " ".join(words[3 : dice.randint(4, 40)])) for i, words in enumerate(pieces)] + [(90, None), (91, "--"), (92, "THE"), (92, "the"), (93, "never seen")]
    expected = []
    for doc, text in enumerate(texts):
        words, hit, held = re.findall(word, folded(text)), set(), set()
        for item, passage in items:
            own = re.findall(word, folded(passage))
            for i in range(max(len(own) - 12, 1) if own else 0):
                window = own[i : i + 13]
                places = [j for j in range(len(words) - len(window) + 1) if words[j : j + len(window)] == window]
                hit |= {j + k for j in places for k in range(len(window))}
                held |= {str(item)} if places else set()
        expected.append((doc, len(words), len(hit), sorted(held)))
    found = decontamination.contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected
    assert decontamination.contaminated_documents(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_symbols_and_repeated_lines(docs, texts):
    found = {row.doc_id: row for row in fertility.judged_texts(docs).collect()}
    for i, text in enumerate(texts):
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        assert (found[i].n_symbols, found[i].n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))


def test_token_positions(spark, docs, texts, scratch):
    docs.union(docs.where("doc_id = 9")).write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(bpe_codec.vocabulary_path())
    expected, start = [], 0
    for i in sorted([*range(len(texts)), 9]):
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_shards.token_positions(spark, scratch).collect())) == expected


@pytest.mark.parametrize("size", [0, 1, 63, 64, 50_000])
def test_perfect_hash_numbers_every_key_once(size):
    keys = np.unique(np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size))
    index = perfect_hash.build(keys)
    assert sorted(perfect_hash.numbers(index, keys).tolist()) == list(range(len(keys)))


def test_secret_spans(spark):
    dice = random.Random(5)
    parts = ["password", "API_KEY", "apikey", "token", '"', "'", " ", ": ", "=", "abc/DEF+12", "0123456789abcdef", "AKIA", "ABCDEFGH12345678", "é", "\n", "😀"]
    texts = [None, "", *("".join(dice.choices(parts, k=dice.randint(1, 25))) for _ in range(200))]
    expected = {}
    for i, text in enumerate(texts):
        spans = []
        for kind, (pattern, group, least) in enumerate((
            (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12), (r"AKIA[A-Z0-9]+", 0, 18), (r"[0-9a-f]+", 0, 16),
        )):
            spans += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        expected[i] = sorted(spans)
    rows = [(i, text, None) for i, text in enumerate(texts)]
    found = secret_ownership.judged_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {row.doc_id: [(s.start, s.kind, s.stop) for s in row.spans] for row in found.collect()} == expected
    nameless = secret_ownership.judged_secrets(spark.createDataFrame([(None, "token = abcdefghijkl", "s")], "doc_id long, text string, source string"))
    assert len(nameless.first().live) == 1


def test_chat_logs(spark):
    dice = random.Random(6)
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "\n", "ok", "é", "%0A", None]
    events, state = [], defaultdict(dict)
    for seq in range(400):
        conversation, message, kind = dice.randrange(12), dice.randrange(4), dice.choice(["delta", "delta", "delta", "edit", "regenerate", "start"])
        role, text = dice.choice([None, None, "user", "assistant", "a\nb[<%"]), dice.choice(parts)
        events += [(conversation, message, seq, kind, role, text)] * dice.choice([1, 1, 2])
        before = state[conversation].get(message, ("", ""))
        state[conversation][message] = (before[0] if role is None else role, (before[1] if kind == "delta" else "") + (text or ""))
    dice.shuffle(events)
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    done = chat_format.formatted_conversations(chat_format.folded_messages(log))
    read = done.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    found = {row.conv_id: ([tuple(t) for t in row.turns], row.learned) for row in read.collect()}
    turns = {c: [held[m] for m in sorted(held)] for c, held in state.items()}
    assert found == {c: (own, "".join(text for role, text in own if role == "assistant")) for c, own in turns.items()}
    assert chat_format.formatted_conversations(chat_format.folded_messages(log.limit(0))).count() == 0
