"""The language model: learned pairs, probabilities that add up to 1, counts against plain Python, odd rows."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from loanbook.llm import pitman_yor as model


@pytest.mark.parametrize("n_frequent", [0, 5])
def test_probabilities_of_all_words_add_up_to_one(n_frequent):
    random = np.random.default_rng(1)
    words = np.minimum(random.zipf(1.3, 20_000), 200).astype(np.uint64)
    contexts = random.integers(0, 60, 20_000) * 700
    frequent = np.arange(1, n_frequent + 1, dtype=np.uint64)
    counts = model.counted(words, contexts, np.ones(len(words)), frequent)
    rounds = []
    for _ in range(model.ROUNDS):
        *_, latest = model.seatings(counts, rounds)
        rounds.append(model.Totals.unpacked(model.restaurant_numbers(counts, latest)))
    asked = np.append(counts.words, np.uint64(999))  # the last one was never seen
    for context in (0, 700, 41_300, 99_999):
        assert model.predictions(counts, rounds, asked, np.full(len(asked), context))[1].sum() == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("frequent", [1, 1_000])
def test_learned_pairs_count_more_than_their_words(spark, frequent):
    # Made-up texts: "left17 right17" and the like always stand together; ids are chosen so that the last two are held out.
    random = np.random.default_rng(3)
    held_out = [i for i in range(5000) if zlib.crc32(str(i).encode()) % 7 == 2][-2:]
    texts = [" ".join(f"left{i} right{i}" for i in random.integers(0, 40, 30)) for _ in range(300)]
    together, apart = (" ".join(f"left{i} right{(i + step) % 40}" for i in range(40)) for step in (0, 7))
    rows = [*enumerate(texts), *zip(held_out, (together, apart)), (None, "left1 right1"), (None, None)]
    docs = spark.createDataFrame([(i, text, 1.0) for i, text in rows], "doc_id long, text string, score double")
    found = {row.doc_id: row for row in model.text_probabilities(docs, frequent=frequent).collect()}
    assert found[held_out[0]].held_out and found[held_out[0]].score > found[held_out[1]].score + 10
    assert found[held_out[0]].base_score == pytest.approx(found[held_out[1]].base_score)

    tokens = lambda text: [*(text or "").lower().split(), None]
    trained = Counter(t for i, text in rows if i is None or zlib.crc32(str(i).encode()) % 7 != 2 for t in tokens(text))
    total = sum(trained.values())
    for doc_id, row in found.items():
        own = [t for i, text in rows if i == doc_id for t in tokens(text)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(trained[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((trained[t] + 1) / (total + len(trained) + 1)) for t in own))
