"""Periodic runs of words: stretches that say the same few words again and again.

A text is cut into aligned blocks of 2, 4, 8, ... words. Block convolution finds where a block
occurs again in the window after it: the sum of squared differences between the block and the
window at every distance is worked out at once by a number-theoretic transform (integers modulo a
prime, so nothing is rounded), and is zero where all words agree. A run with at least four periods holds, at the
scale that fits its period, an aligned block that occurs again one period later. Each such distance
is a seed, which is extended to both sides as far as the words repeat.

Sums are known modulo the prime, so a sum that is a multiple of it also looks like zero; the
extension weeds such seeds out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import tokens

LEAST_PERIODS = 4
LEAST_WORDS = 6

# A prime that has roots of unity for every power of two up to 2**27, and a generator of them.
PRIME = 15 * 2**27 + 1
GENERATOR = 31

# Numbers transformed at a time, so that they stay in the processor's cache.
TRANSFORMED = 1 << 15

_P = np.uint64(PRIME)
_BASE = 0x9E3779B97F4A7C15  # odd, so that multiplying by its powers loses nothing


def _reduce(x: np.ndarray) -> np.ndarray:
    """The residues of `x`. Dividing by a constant is faster than taking the remainder."""
    return x - x // _P * _P


_known_roots: dict[tuple[int, bool], np.ndarray] = {}


def _roots(n: int, inverse: bool) -> np.ndarray:
    """The first n / 2 powers of a root of unity of order n."""
    if (n, inverse) in _known_roots:
        return _known_roots[n, inverse]
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(1, np.uint64)
    while len(out) < n // 2:
        out = np.concatenate([out, _reduce(out * np.uint64(pow(root, len(out), PRIME)))])
    _known_roots[n, inverse] = out
    return out


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every column; the inverse isn't divided by the length."""
    n, columns = x.shape
    roots = _roots(n, inverse)
    done, half = 1, n // 2
    while half:
        a, b = x[: n // 2], x[n // 2 :]
        x = np.empty((half, 2, done * columns), np.uint64)
        total = a + b
        x[:, 0] = np.minimum(total, total - _P).reshape(half, -1)
        x[:, 1] = _reduce((a + (_P - b)).reshape(half, -1) * roots[::done, None])
        x = x.reshape(n, columns)
        done, half = done * 2, half // 2
    return x


def distances(size: int) -> tuple[int, int]:
    """The least and greatest period that blocks of `size` words look for. Every period belongs to one size."""
    return (2 * size + 1) // 3, (4 * size - 2) // 3


def occurrences(values: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of `size` values from `begins` occur again in the windows after them: begin and distance."""
    low, high = distances(size)
    window = size + high - low
    at = np.minimum(begins + np.arange(low, low + window)[:, None], len(values) - 1)
    there = np.zeros((2 * size, len(begins)), np.uint64)
    there[:window] = values[at]
    own = values[begins + np.arange(size)[:, None]]
    turned = np.zeros_like(there)
    turned[0], turned[size + 1 :] = own[0], own[:0:-1]
    products = transform(_reduce(transform(there) * transform(turned)), inverse=True)[: high - low + 1]
    products = _reduce(products * np.uint64(pow(2 * size, -1, PRIME)))
    squares = np.zeros((window + 1, len(begins)), np.uint64)
    np.cumsum(_reduce(there[:window] ** 2), axis=0, out=squares[1:])
    squares = squares[size:] - squares[: window + 1 - size] + _reduce(own**2).sum(axis=0)
    distance, block = np.nonzero(_reduce(squares) == _reduce(products * np.uint64(2)))
    return begins[block], distance + low


class Repeats:
    """Tells how far words repeat at a distance, by hashes of the text up to each word."""

    def __init__(self, words: np.ndarray):
        self.power = np.full(len(words) + 1, _BASE, np.uint64)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.upto = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.power[:-1], out=self.upto[1:])

    def same(self, start: np.ndarray, stop: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether the words start:stop equal those that stand `distance` later."""
        here = (self.upto[stop] - self.upto[start]) * self.power[distance]
        return here == self.upto[stop + distance] - self.upto[start + distance]

    def reach(self, at: np.ndarray, limit: np.ndarray, distance: np.ndarray, way: int) -> np.ndarray:
        """How many words from `at` on (way 1) or before `at` (way -1) repeat at the distance, `limit` at most."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            there = at + way * middle
            same = self.same(np.minimum(at, there), np.maximum(at, there), distance)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _extend_plainly(words: np.ndarray, at: int, distance: int, first: int, last: int) -> tuple[int, int]:
    """Start and end of the stretch around `at` that repeats at the distance, word by word."""
    differ = np.flatnonzero(words[first : last - distance] != words[first + distance : last]) + first
    after = int(np.searchsorted(differ, at))
    return int(differ[after - 1]) + 1 if after else first, int(differ[after]) + distance if after < len(differ) else last


def find_runs(words: np.ndarray, first: np.ndarray, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> np.ndarray:
    """The runs of several texts, whose words are `first[i]:first[i + 1]`: rows of start, end and period,
    sorted. Words are given as 64-bit hashes."""
    if least_periods < LEAST_PERIODS:
        raise ValueError(f"runs need {LEAST_PERIODS} periods or more to be found")
    lengths = np.diff(first)
    longest = int(lengths.max(initial=0))
    values = _reduce(words)
    seeds = [np.zeros((2, 0), np.int64)]
    repeats = Repeats(words) if longest >= least_words else None
    size = 2
    while max(least_words, least_periods * distances(size)[0]) <= longest:
        low, _ = distances(size)
        begins = np.arange(0, len(words), size)
        text = np.searchsorted(first, begins, "right") - 1
        room = first[text + 1] - begins
        begins = begins[(lengths[text] >= max(least_words, least_periods * low)) & (room >= size + low)]
        step = max(1, TRANSFORMED // (2 * size))
        for i in range(0, len(begins), step):
            at, distance = occurrences(values, begins[i : i + step], size)
            inside = at + distance + size <= first[np.searchsorted(first, at, "right")]
            at, distance = at[inside], distance[inside]
            true = repeats.same(at, at + size, distance)
            at, distance = at[true], distance[true]
            # A seed right behind another at the same distance belongs to the same stretch.
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != size) | (np.diff(distance) != 0)
            seeds.append(np.stack([at[new], distance[new]]))
        size *= 2
    at, distance = np.concatenate(seeds, axis=1)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    text = np.searchsorted(first, at, "right") - 1
    start = at - repeats.reach(at, at - first[text], distance, -1)
    end = at + repeats.reach(at, first[text + 1] - at - distance, distance, 1) + distance

    def long_enough(start, end, distance):
        return end - start >= np.maximum(least_words, least_periods * distance)

    held = long_enough(start, end, distance)
    runs = _shortest_periods(start[held], end[held], distance[held])
    if any((words[s : e - p] != words[s + p : e]).any() for s, e, p in runs):
        # Different words had equal hashes, which some texts that were made for it can bring about.
        plain = np.array([_extend_plainly(words, a, d, first[t], first[t + 1]) for a, d, t in zip(at, distance, text)])
        held = long_enough(plain[:, 0], plain[:, 1], distance)
        runs = _shortest_periods(plain[held, 0], plain[held, 1], distance[held])
    return runs


def _shortest_periods(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """One row for each stretch, with its shortest period, by start and period."""
    order = np.lexsort((period, end, start))
    rows = np.stack([start, end, period], axis=1)[order]
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(rows[:, 0]) != 0) | (np.diff(rows[:, 1]) != 0)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words joined by single spaces, each run cut down to its first period."""
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        words = compress(words, np.cumsum(change[:-1]) == 0)
    return b" ".join(words)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _runs(batches: Iterator[pa.RecordBatch], least_periods: int, least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tokens.blocks(batch.column(1), lower=False):
            words = tokens.words(block)
            runs = find_runs(words.hashes, words.first, least_periods, least_words)
            cuts = np.searchsorted(runs[:, 0], words.first)
            own = runs.copy()
            own[:, :2] -= np.repeat(words.first[:-1], np.diff(cuts))[:, None]
            data = block.data.tobytes()
            texts = [
                _collapsed(data[block.offsets[i] : block.offsets[i + 1]], own[cuts[i] : cuts[i + 1]]).decode()
                for i in range(block.stop - block.start)
            ]
            columns = [pa.array(own[:, 0]), pa.array(own[:, 1] - own[:, 0]), pa.array(own[:, 2])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.start, block.stop - block.start),
                    pa.array(np.diff(words.first)),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_RUN))),
                    pa.array(texts, pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(
    documents: DataFrame, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS, id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per row of `documents`: `doc_id`, `n_words`, `runs` and `collapsed`.

    Words are whatever white space separates, compared exactly. A run is a stretch whose words equal
    those one `period` later, with `least_periods` periods (4 or more) and `least_words` words at
    least, which no neighbouring word extends; `period` is its shortest. `runs` lists `start` (word
    number from 0), `length` and `period`, by start and period. `collapsed` is the text with single
    spaces, in which every run is cut down to its first period.

    A NULL or empty text has no words and no runs, and an empty `collapsed`. Repeated rows and ids are
    treated one by one, other columns are ignored, and an empty table gives no rows.
    """
    rows = documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        partial(_runs, least_periods=least_periods, least_words=least_words),
        f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def _strongest(runs: Column) -> Column:
    """The run with most periods, compared as exact fractions; of equal ones the first."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def run_report(documents: DataFrame) -> DataFrame:
    """How repetitive each document is: the number of its runs, the run with most periods, and digests
    of all runs and of the collapsed text, to tell whether two versions of a corpus agree."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = periodic_runs(documents).withColumn("run", _strongest(F.col("runs")))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("run.start").alias("start"),
        F.col("run.length").alias("length"),
        F.col("run.period").alias("period"),
        F.expr("run.length * 1000 div run.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
