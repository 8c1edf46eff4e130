"""Periodic runs against a plain search of every period, and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shopstream.llm import periodic_runs, tokens


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all periods."""
    shortest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            end = at + period
            if end - start >= max(6, 4 * period):
                shortest.setdefault((start, end), period)
            at += 1
    return sorted((s, e - s, p) for (s, e), p in shortest.items())


def repetitive_text(draw: random.Random) -> list[str]:
    """Made-up text of few words with many repeated pieces."""
    words: list[str] = []
    alphabet = "abcd"[: draw.randint(1, 4)]
    while draw.random() < 0.85 and len(words) < 300:
        words += draw.choices(alphabet, k=draw.randint(1, 12)) * draw.choice([1, 1, 4, 5, 7])
        del words[len(words) - draw.randint(0, 2) :]
    return words


def test_runs_equal_those_of_a_plain_search():
    draw = random.Random(5)
    for _ in range(400):
        texts = [repetitive_text(draw) for _ in range(draw.randint(1, 4))]
        words = tokens.words(next(tokens.blocks(pa.array([" ".join(t) for t in texts]), lower=False)))
        got = periodic_runs.find_runs(words.hashes, words.first)
        want = [(s + first, s + first + n, p) for t, first in zip(texts, words.first) for s, n, p in plain_runs(t)]
        assert [tuple(r) for r in got] == want


def test_runs_survive_equal_hashes_of_different_stretches():
    # The Thue-Morse sequence has stretches that differ but hash alike when sums wrap at 64 bits.
    bits = [bin(i).count("1") % 2 for i in range(1 << 13)]
    text = ["xy"[b] for b in bits] * 5
    words = tokens.words(next(tokens.blocks(pa.array([" ".join(text)]), lower=False)))
    runs = periodic_runs.find_runs(words.hashes, words.first)
    assert [tuple(r) for r in runs] == [(0, len(text), 1 << 13)]


def test_transform_multiplies_polynomials():
    x = np.zeros((16, 3), np.uint64)
    x[:8] = np.random.default_rng(1).integers(0, periodic_runs.PRIME, (8, 3), dtype=np.uint64)
    product = periodic_runs.transform(periodic_runs._reduce(periodic_runs.transform(x) ** 2), inverse=True)
    for k in range(3):
        plain = np.zeros(16, object)
        for i in range(8):
            for j in range(8):
                plain[i + j] += int(x[i, k]) * int(x[j, k])
        assert [int(v) * pow(16, -1, periodic_runs.PRIME) % periodic_runs.PRIME for v in product[:, k]] == [v % periodic_runs.PRIME for v in plain]


def test_report_on_odd_rows(spark):
    texts = {
        1: "no no no no no no", 2: None, 3: "", 4: " \t\n", 5: "a b\ta  b a b a b end", 6: "a a a a a", 7: "x " + "é ü " * 5 + "y y y y y y y",
        8: "No no no no no no",
    }
    rows = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(None, "z " * 9, "x"), (1, texts[1], "x")], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(rows).collect()}
    runs = {i: [tuple(x) for x in r.runs] for i, r in found.items()}
    assert runs == {
        1: [(0, 6, 1)], 2: [], 3: [], 4: [], 5: [(0, 8, 2)], 6: [], 7: [(1, 10, 2), (11, 7, 1)], 8: [], None: [(0, 9, 1)],
    }
    assert found[5].collapsed == "a b end" and found[7].collapsed == "x é ü y" and found[2].collapsed == ""
    report = periodic_runs.run_report(rows)
    assert report.count() == 10
    seven = report.where("doc_id = 7").first()
    assert (seven.n_runs, seven.start, seven.length, seven.period, seven.exponent_milli) == (2, 11, 7, 1, 7000)
    two = report.where("doc_id = 2").first()
    assert two.start is None and two.runs_sha256 == two.collapsed_sha256  # both of nothing
    assert periodic_runs.run_report(rows.limit(0)).collect() == []


def test_fewer_than_four_periods_cannot_be_asked_for():
    with pytest.raises(ValueError):
        periodic_runs.find_runs(np.zeros(9, np.uint64), np.array([0, 9]), least_periods=3)
