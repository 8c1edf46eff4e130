"""Token alignment against a comparison of all token pairs, token by token."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopstream.llm import token_alignment

TEXTS = [
    "Plain words, and 12345 numbers.", "  spaces   everywhere  ", "line\nbreaks\n\n\tand tabs ", "naïve café – 東京 ☃ 😀", "<|endoftext|> and <s> are text</s>",
    "don't we'll I'M", "▁ is no space", "a", " ", "\n", "x" * 300, "half ½ ﬁ ligature", "", None, "naïve café – 東京 ☃ 😀", "zero​width space",
]


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, token_alignment.BYTE_VOCABULARY), os.path.join(folder, token_alignment.PIECE_VOCABULARY)


def plain_tokens(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Id, start and end of every token of both tokenizers, by the libraries themselves."""
    byte_path, piece_path = paths()
    a = Tokenizer.from_file(byte_path)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    spelling = token_alignment.ByteTokenizer(a.to_str()).bytes
    pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in range(b.get_piece_size()) for p in [b.id_to_piece(i)]]
    if not text:
        return [], []
    out = []
    for ids, words in ((a.encode(" " + text, add_special_tokens=False).ids, spelling), (b.encode(text), pieces)):
        at, side = 0, []
        for i in ids:
            side.append((i, at, at + len(words[i])))
            at += len(words[i])
        if b"".join(words[i] for i in ids) != (" " + text).encode():
            return [], []
        out.append(side)
    return out[0], out[1]


def plain_report(texts: list[str | None]) -> list[tuple]:
    sides = [plain_tokens(t) for t in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in sides]
    counts = Counter(pair for text in links for pair in text)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    out = []
    for i, ((a, b), own) in enumerate(zip(sides, links)):
        common = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ";".join(
            "|".join(",".join(str(t[0]) for t in side if start < t[2] <= end) for side in (a, b)) for start, end in zip([0, *common], common)
        )
        digest = sha256(groups.encode()).hexdigest() if groups else ""
        out.append((i, len(a), len(b), len(common), len(own), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own), digest))
    return out


@pytest.mark.parametrize("sent_pairs", [token_alignment.SENT_PAIRS, 20, 0])
def test_report_equals_a_comparison_of_all_tokens(spark, sent_pairs):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, a string").repartition(3)
    links = token_alignment.TokenLinks(rows, *paths())
    assert sorted(map(tuple, links.report(sent_pairs).collect())) == plain_report(TEXTS)


def test_counts_add_up_to_the_links(spark):
    rows = spark.createDataFrame([(None, "one text"), (None, "one text"), (3, "other text")], "doc_id long, text string")
    links = token_alignment.TokenLinks(rows, *paths())
    report = links.report().collect()
    assert len(report) == 3 and links.counts().agg({"links": "sum"}).first()[0] == sum(r.n_links for r in report)
    assert token_alignment.TokenLinks(rows.limit(0), *paths()).report().collect() == []


def test_galloping_finds_the_same_places_as_a_plain_search():
    draw = random.Random(2)
    for _ in range(300):
        longer = np.cumsum([draw.choice([1, 1, 2, 9]) for _ in range(draw.randint(1, 200))])
        ends = np.array(sorted({draw.randint(1, int(longer[-1])) for _ in range(draw.randint(1, 60))}))
        expected = np.array([draw.randrange(300) for _ in ends])
        assert (token_alignment.gallop(ends, longer, expected) == np.searchsorted(longer, ends)).all()
        assert (token_alignment.locate(ends, longer, expected) == np.searchsorted(longer, ends)).all()


def test_very_long_gaps_and_words_are_encoded():
    byte_path, piece_path = paths()
    with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        pair = token_alignment.ByteTokenizer(a.read()), token_alignment.PieceTokenizer(b.read())
    for text in (" " * 1_000_000, "ab" * 200_000):
        a, b = token_alignment.encode_pair(pair, text)
        assert sum(len(pair[0].bytes[i]) for i in np.frombuffer(a, "<u2")) == len(text) + 1 == sum(len(pair[1].bytes[i]) for i in np.frombuffer(b, "<u2"))
