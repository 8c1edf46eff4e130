"""Passages of benchmark items in documents, found by hashed word windows.

Every ten consecutive words of an item are one window; an item with fewer words is one window of
its own length. The windows' hashes are broadcast in blocks of bounded size, documents are scanned
once for each block, and every hit is verified word by word, so a hash collision marks nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lines import load_table
from .tables import Shared, saved, where_texts
from .tokens import PLAIN_WORDS, Block, Words, blocks, windows, words

WINDOW_WORDS = 10
# Benchmark text held by one broadcast; more text makes more blocks.
BLOCK_CHARACTERS = 4 << 20

_HITS = "array<struct<start:int,length:int,item:string>>"
_HIT_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item", pa.string())]))


class WindowIndex:
    """The windows of some benchmark items, sorted by hash for each window length."""

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW_WORDS):
        found: dict[int, dict[int, list[tuple[str, bytes]]]] = {}
        for item, text in items:
            block = next(blocks(pa.array([text], pa.string())))
            w = words(block, PLAIN_WORDS)
            length = min(size, len(w.hashes))
            if length:
                hashes, at = windows(w, length)
                for h, i in zip(hashes.tolist(), at.tolist()):
                    held = found.setdefault(length, {}).setdefault(h, [])
                    entry = (item, passage(block, w, i, length))
                    if entry not in held:
                        held.append(entry)
        self.lengths = {n: (np.array(sorted(by_hash), np.uint64), by_hash) for n, by_hash in found.items()}

    def hits(self, block: Block, w: Words) -> Iterator[tuple[int, int, str]]:
        """The first word, length and item of every window that occurs in a block."""
        for length, (known, by_hash) in self.lengths.items():
            hashes, at = windows(w, length)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for k in np.flatnonzero(known[place] == hashes).tolist():
                i = int(at[k])
                here = passage(block, w, i, length)
                for item, text in by_hash[int(hashes[k])]:
                    if text == here:
                        yield i, length, item


def passage(block: Block, w: Words, first: int, length: int) -> bytes:
    """The given words of a block, joined by single spaces."""
    return b" ".join(block.data[s : s + n].tobytes() for s, n in zip(w.starts[first : first + length], w.lengths[first : first + length]))


def _clean(texts: pa.Array, index) -> list[bool]:
    """For each text, whether it holds no window of the index."""
    clean = np.ones(len(texts), bool)
    for block in blocks(texts):
        w = words(block, PLAIN_WORDS)
        at = [i for i, _, _ in index.value.hits(block, w)]
        clean[block.start + np.searchsorted(w.first, at, "right") - 1] = False
    return clean.tolist()


def _mark(batches: Iterator[pa.RecordBatch], index, text: int) -> Iterator[pa.RecordBatch]:
    """Add the hits of one index to the last column of every batch."""
    for batch in batches:
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for block in blocks(batch.column(text)):
            w = words(block, PLAIN_WORDS)
            for i, length, item in index.value.hits(block, w):
                doc = int(np.searchsorted(w.first, i, "right")) - 1
                found[block.start + doc].append({"start": i - int(w.first[doc]), "length": length, "item": item})
        before = batch.column(batch.num_columns - 1).to_pylist()
        hits = pa.array([(a or []) + b for a, b in zip(before, found)], _HIT_TYPE)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], hits], schema=batch.schema.set(batch.num_columns - 1, pa.field(batch.schema.names[-1], _HIT_TYPE)))


def _indexes(items: DataFrame, size: int) -> Iterator[Shared]:
    """The windows of all items, in blocks of about `BLOCK_CHARACTERS` of their text."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + total // BLOCK_CHARACTERS
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).distinct().collect()
        yield Shared(items.sparkSession, WindowIndex([tuple(r) for r in rows], size))


def mark_passages(documents: DataFrame, items: DataFrame, text: str, hits: str, size: int = WINDOW_WORDS) -> DataFrame:
    """`documents` with a last column `hits` that lists every benchmark window in `text`.

    `items` has the columns `item_id` and `text`. The documents are saved between two blocks of
    items, so that tasks hold one block at a time.
    """
    marked = documents.withColumn(hits, F.array().cast(_HITS))
    at = documents.columns.index(text)
    for k, index in enumerate(_indexes(items, size)):
        marked = saved(marked, "marked-passages") if k else marked
        marked = marked.mapInArrow(partial(_mark, index=index, text=at), marked.schema)
    return marked


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words = np.concatenate([np.diff(words(b, PLAIN_WORDS).first) for b in blocks(batch.column(1))] or [np.zeros(0, np.int64)])
        n_hit, n_items, digests = [], [], []
        for n, hits in zip(n_words, batch.column(2).to_pylist()):
            hit = np.zeros(n, bool)
            for h in hits:
                hit[h["start"] : h["start"] + h["length"]] = True
            names = sorted({h["item"] for h in hits if h["item"] is not None})
            n_hit.append(int(hit.sum()))
            n_items.append(len(names))
            digests.append(sha256(",".join(names).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(n_items, pa.int64()), pa.array(digests), pa.array([n > 0 for n in n_hit])],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
        )


def find_passages(documents: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `n_words`, `n_hit` (words inside any benchmark
    window), `n_items`, `items_sha256` (of the sorted ids of the items found, comma-joined) and
    `contaminated`.

    NULL and empty texts have no words. Items with a NULL text or no words match nothing; those
    with a NULL id mark words but are not named. Repeated items count once. Empty tables are allowed
    on either side, and other columns are ignored.
    """
    kind = documents.schema[id].dataType.simpleString()
    marked = mark_passages(documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text")), items, "text", "hits")
    return marked.mapInArrow(_summaries, f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def drop_contaminated(documents: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """`documents` without the rows that hold a benchmark window, all columns unchanged. NULL and empty texts stay."""
    for k, index in enumerate(_indexes(items, WINDOW_WORDS)):
        documents = where_texts(saved(documents, "unmarked-documents") if k else documents, text, partial(_clean, index=index))
    return documents


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of the `documents` hold passages of `benchmark` items, and how much of them."""
    return find_passages(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))
