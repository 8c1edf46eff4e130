"""The suffix tree model against a slow, plain version of it, and what its scores must keep to."""

import math
import random
from collections import Counter, defaultdict

import pytest

from shopstream.llm import suffix_tree_model
from shopstream.llm.suffix_tree_model import DEPTH, MIN_OCCURRENCES

from .test_corpus import by_id, documents, lower, made_up_words

END = 0x0A


def text_bytes(text):
    return b"".join(w.encode() + b" " for w in lower(text).split()) + bytes([END])


def in_context(data):
    """Every byte with the bytes before it; those before the text read as its end."""
    padded = bytes([END] * DEPTH) + data
    return [(padded[i : i + DEPTH], padded[i + DEPTH]) for i in range(len(data))]


def plain_model(texts):
    """The log10 probability of a text under a tree that is learned context by context."""
    follows = defaultdict(Counter)
    for text in texts:
        for context, byte in in_context(text_bytes(text)):
            for depth in range(DEPTH + 1):
                follows[context[DEPTH - depth :]][byte] += 1

    def retained(context, parent):
        n = follows.get(context, {})
        total = sum(n.values())
        gain = sum(k * math.log(k / total / parent(b)) for b, k in n.items())
        return total >= MIN_OCCURRENCES and gain > len(n) * math.log(total + 1) / 2

    def chances(context):
        parent = chances(context[1:]) if context else (lambda byte: 1 / 256)
        if not retained(context, parent):
            return parent
        n = follows[context]
        return lambda byte: (n[byte] + len(n) * parent(byte)) / (sum(n.values()) + len(n))

    return lambda text: sum(math.log10(chances(context)(byte)) for context, byte in in_context(text_bytes(text)))


def test_scores_equal_those_of_a_plain_suffix_tree(spark, monkeypatch):
    texts = [" ".join(made_up_words(i, 12, 30)) for i in range(40)] + [None, "", "Ünseen wörds", "a", "w1 W1 w1", "w1 W1 w1"]
    got = by_id(suffix_tree_model.score_texts(documents(spark, texts)))
    score = plain_model([t for i, t in enumerate(texts) if not got[i].held_out])
    assert len(got) == len(texts) and any(r.held_out for r in got.values())
    for i, text in enumerate(texts):
        assert got[i].score == pytest.approx(score(text))
    # The same when almost nothing is broadcast and the rest is joined.
    monkeypatch.setattr(suffix_tree_model, "MIN_SHARE", 0.05)
    joined = by_id(suffix_tree_model.score_texts(documents(spark, texts)))
    assert all(joined[i][c] == pytest.approx(got[i][c]) for i in got for c in ("score", "base_score", "n_known"))


def test_longer_unseen_words_are_less_likely(spark):
    texts = [" ".join(made_up_words(i, 30)) for i in range(20)] + ["q" * n for n in (1, 20, 400)]
    ids = [7 * i for i in range(20)] + [2, 11, 15]
    got = by_id(suffix_tree_model.score_texts(documents(spark, texts, ids)))
    assert got[2].score > got[11].score > got[15].score


def test_a_rare_language_keeps_its_contexts_when_the_corpus_grows(spark):
    r = random.Random(3)
    rare = [" ".join("".join(r.choices(["ñuk", "öza", "ßil"], k=2)) for _ in range(20)) for _ in range(15)]
    contexts = lambda texts: suffix_tree_model.learn_tree(suffix_counts(spark, texts)).where("n > 0")
    small = {row.key for row in contexts(rare).collect()}
    grown = {row.key: row.log10 for row in contexts(rare + [" ".join(made_up_words(i, 200)) for i in range(150)]).collect()}
    assert small <= grown.keys()
    # After "ñu" always comes "k", however much else the corpus holds.
    after = "ñu".encode()[::-1]
    found = [log10 for key, log10 in grown.items() if key.to_bytes(DEPTH + 1, "big").startswith(after) and key & 255 == ord("k")]
    assert found and all(10**log10 > 0.9 for log10 in found)


def suffix_counts(spark, texts):
    counts = Counter()
    for text in texts:
        for context, byte in in_context(text_bytes(text)):
            counts[int.from_bytes(context[::-1] + bytes([byte]), "big")] += 1
    return spark.createDataFrame(list(counts.items()), "key long, n long")


def test_nothing_to_learn_from(spark):
    assert suffix_tree_model.score_texts(documents(spark, ["x"]).limit(0)).count() == 0
    # Id 1 is kept out of learning, so that every byte is as likely as any other.
    row = suffix_tree_model.score_texts(documents(spark, ["ab"], [1])).first()
    assert (row.held_out, row.n_known, row.train_tokens) == (True, 0, 0) and row.score == pytest.approx(4 * math.log10(1 / 256))
