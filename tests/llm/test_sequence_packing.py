"""Packing of pieces: every piece once, no gaps, few sequences; and ids as the tokenizers library gives them."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanbook.llm import sequence_packing as packing
from loanbook.llm.bpe_codec import vocabulary_path


def fewest_sequences(lengths, size):
    """The fewest sequences that hold all ``lengths``, by trying every way."""
    best = len(lengths)

    def put(at, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if at == len(lengths):
            best = len(gaps)
            return
        for gap in {g for g in gaps if g >= lengths[at]}:
            others = list(gaps)
            others.remove(gap)
            put(at + 1, [*others, gap - lengths[at]])
        put(at + 1, [*gaps, size - lengths[at]])

    put(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_few_pieces_are_packed_almost_as_tightly_as_possible(seed):
    random = np.random.default_rng(seed)
    lengths = sorted(random.integers(1, 21, 9).tolist(), reverse=True)
    kinds = packing.packed_lengths(np.bincount(lengths, minlength=21))
    assert Counter(n for many, held in kinds for n in held for _ in range(many)) == Counter(lengths)
    assert all(sum(held) <= 20 for _, held in kinds)
    assert sum(many for many, _ in kinds) <= fewest_sequences(lengths, 20) + 1


def test_many_pieces_fill_their_sequences():
    random = np.random.default_rng(1)
    lengths = np.minimum(random.lognormal(5, 1.2, 1_000_000).astype(int) + 1, 2048)
    kinds = packing.packed_lengths(np.bincount(lengths, minlength=2049))
    assert sum(many for many, _ in kinds) <= -(-lengths.sum() // 2048) + 1
    assert len(kinds) < 20_000
    found = packing.places(kinds)
    order = np.argsort(lengths, kind="stable")
    number = np.arange(len(lengths)) - np.searchsorted(lengths[order], lengths[order])
    sequence, offset = found.find(lengths[order], number)
    by_place = np.lexsort((offset, sequence))
    sequence, offset, length = sequence[by_place], offset[by_place], lengths[order][by_place]
    first = np.diff(sequence, prepend=-1) > 0
    assert (offset[first] == 0).all() and (offset[1:] == offset[:-1] + length[:-1])[~first[1:]].all()


def test_pieces_hold_the_ids_of_the_library(spark):
    library = Tokenizer.from_file(vocabulary_path())
    texts = [None, "", "one two", "one two", "a b c " * 30, " ".join(f"w{i}" for i in range(50)), "É 中文"]
    rows = [(i if i != 6 else None, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = packing.packed_pieces(docs, end_id=0, size=32)
    held = pieces.collect()
    for i, text, _ in rows:
        own = sorted((row for row in held if row.doc_id == i), key=lambda row: row.piece)
        ids = np.concatenate([np.frombuffer(row.token_ids, "<u4") for row in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [row.start for row in own] == [32 * row.piece for row in own] == list(range(0, len(ids), 32))
    sequences = {row.sequence_id: row.token_ids for row in packing.joined_sequences(pieces).collect()}
    assert all(len(ids) <= 4 * 32 for ids in sequences.values())
    assert sum(map(len, sequences.values())) == sum(len(row.token_ids) for row in held)
    for row in held:
        assert sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)] == row.token_ids


def test_no_documents_give_no_pieces(spark):
    assert packing.packed_pieces(spark.createDataFrame([], "doc_id long, text string")).count() == 0
