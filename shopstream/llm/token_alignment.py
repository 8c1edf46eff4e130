"""Which tokens of two tokenizers cover the same bytes, to carry labels or embeddings from one
vocabulary to the other.

Both tokenizers cut a text into consecutive byte ranges, so their token ends are two sorted lists.
The shorter list drives a galloping intersection: each of its ends is looked up in the longer list
by steps of doubling size from where it is expected, and then by halving the range found. Ends in
both lists cut the tokens into groups, and the difference between the ranks of a token's start and
end is the range of tokens that it overlaps.

Texts are encoded once and stored. Links between token ids are then counted over the whole corpus;
of these counts the most frequent are sent to all tasks, and the others are joined.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import new_work_dir
from ..sources.lines import load_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Pairs of ids whose counts are sent to every task (16 bytes each); the counts of rarer pairs are joined.
SENT_PAIRS = 2_000_000
# Tokens of stored texts that are aligned at a time; a longer text makes a block of its own.
ALIGNED_TOKENS = 1 << 17
# Of so many token ends, one is looked up before the others.
STRIDE = 16
# Links counted in a task before their sums are passed on.
COUNTED_LINKS = 1 << 22

# The words that byte-level tokenizers of this format see.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of this length is too long for the fast encoder's regular expressions.
_GAP = 10_000
_LONG_GAP = re.compile(r"\s{%d}" % _GAP)
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves,
    the others for those from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level vocabulary in the format of the `tokenizers` library, which encodes a text behind a space.

    `tiktoken` encodes with it, three times as fast; only very long gaps need the library itself."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        letters, vocabulary = _byte_letters(), self.tokenizer.get_vocab()
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for spelling, i in ranks.items():
            self.bytes[i] = spelling
        self.fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        text = " " + text
        if len(text) > _GAP and _LONG_GAP.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return self.fast.encode_to_numpy(text, disallowed_special=())


class PieceTokenizer:
    """A `sentencepiece` model, which puts the space before a text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            byte = _BYTE_PIECE.fullmatch(piece) if self.model.is_byte(i) else None
            self.bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def encode_pair(tokenizers: tuple[ByteTokenizer, PieceTokenizer], text: str) -> tuple[bytes, bytes]:
    """The stored ids of a text for both tokenizers; none for an empty text or if its bytes are changed,
    which only the second can do."""
    a, b = tokenizers
    pieces = b.encode(text) if text else []
    if not pieces or b"".join(map(b.bytes.__getitem__, pieces)) != (" " + text).encode():
        return b"", b""
    return a.encode(text).astype(id_type(len(a.bytes))).tobytes(), np.array(pieces, id_type(len(b.bytes))).tobytes()


def id_type(size: int) -> str:
    """The least type that holds the ids of a vocabulary of `size`."""
    return "<u2" if size <= 1 << 16 else "<u4"


def gallop(ends: np.ndarray, longer: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """For each of `ends`, the first place in the sorted list `longer` with an end as great or greater.
    Its last end must be the greatest of both lists. The search starts from the `expected` places."""
    high = np.minimum(expected, len(longer) - 1)
    low = high.copy()
    step = 1
    open_ = np.flatnonzero(longer[high] < ends)
    while len(open_):  # upwards
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, len(longer) - 1)
        open_ = open_[longer[high[open_]] < ends[open_]]
        step *= 2
    step = 1
    open_ = np.flatnonzero((low == high) & (low > 0))
    open_ = open_[longer[low[open_] - 1] >= ends[open_]]
    while len(open_):  # downwards
        high[open_] = low[open_] - 1
        low[open_] = np.maximum(high[open_] - step, 0)
        open_ = open_[low[open_] > 0]
        open_ = open_[longer[low[open_] - 1] >= ends[open_]]
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):  # the place is in low..high
        middle = (low[open_] + high[open_]) // 2
        reached = longer[middle] >= ends[open_]
        high[open_[reached]] = middle[reached]
        low[open_[~reached]] = middle[~reached] + 1
        open_ = open_[low[open_] < high[open_]]
    return high


@dataclass
class Alignment:
    """Links and common ends of two token lists, as token numbers."""

    link_a: np.ndarray
    link_b: np.ndarray
    common_a: np.ndarray  # the tokens with which groups end
    common_b: np.ndarray


def locate(ends: np.ndarray, longer: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """`gallop` for a long list: first some of its ends, from which the places of those between follow closely."""
    if len(ends) <= STRIDE:
        return gallop(ends, longer, expected)
    some = np.arange(0, len(ends), STRIDE)
    between = np.interp(np.arange(len(ends)), some, gallop(ends[some], longer, expected[some]))
    return gallop(ends, longer, between.astype(np.int64))


def align(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> Alignment:
    """Align two token lists of the same bytes by the tokens' ends. Several texts may be laid end to
    end: `first_a[i]` and `first_b[i]` are the first tokens of the i-th, and the last entries the ends."""
    if len(ends_a) > len(ends_b):
        turned = align(ends_b, ends_a, first_b, first_a)
        return Alignment(turned.link_b, turned.link_a, turned.common_b, turned.common_a)
    if not len(ends_a):
        return Alignment(*[np.zeros(0, np.int64)] * 4)
    expected = np.arange(len(ends_a)) + np.repeat(first_b[:-1] - first_a[:-1], np.diff(first_a))
    last = locate(ends_a, ends_b, expected)
    common = ends_b[last] == ends_a
    start = np.zeros_like(last)
    start[1:] = last[:-1] + common[:-1]
    overlaps = last - start + 1
    link_a = np.repeat(np.arange(len(ends_a)), overlaps)
    link_b = np.arange(len(link_a)) + np.repeat(start - np.cumsum(overlaps) + overlaps, overlaps)
    return Alignment(link_a, link_b, np.flatnonzero(common), last[common])


@dataclass
class Vocabularies:
    """Byte lengths and written forms of the ids of both vocabularies."""

    lengths_a: np.ndarray
    lengths_b: np.ndarray

    def type_of(self, side: int) -> str:
        return id_type(len((self.lengths_a, self.lengths_b)[side]))

    def written(self) -> np.ndarray:
        """For every id of either vocabulary, its number before another of its group and as the last."""
        pairs = [f"{i}{mark}" for lengths, end in ((self.lengths_a, "|"), (self.lengths_b, ";")) for i in range(len(lengths)) for mark in ("," + end)]
        return np.array(pairs, object)


@dataclass
class AlignedBlock:
    """Some stored texts with their alignment. `first_a` and `first_b` are their first tokens."""

    start: int
    stop: int
    a: np.ndarray
    b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    links: Alignment
    pairs: np.ndarray  # one number for the two ids of each link


def aligned(a: pa.Array, b: pa.Array, words: Vocabularies) -> Iterator[AlignedBlock]:
    """Align stored ids, a block of texts at a time."""
    sides = []
    for ids, side in ((a, 0), (b, 1)):
        kind = np.dtype(words.type_of(side))
        ids = ids.cast(pa.large_binary())
        _, offsets, data = ids.buffers()
        at = np.frombuffer(offsets, np.int64)[ids.offset : ids.offset + len(ids) + 1]
        sides.append((np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at, kind))
    total = sum((at - at[0]) // kind.itemsize for _, at, kind in sides)
    start = 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + ALIGNED_TOKENS, "right")) - 1)
        (ids_a, first_a), (ids_b, first_b) = (
            (data[at[start] : at[stop]].view(kind).astype(np.int64), (at[start : stop + 1] - at[start]) // kind.itemsize) for data, at, kind in sides
        )
        links = align(np.cumsum(words.lengths_a[ids_a]), np.cumsum(words.lengths_b[ids_b]), first_a, first_b)
        pairs = ids_a[links.link_a] * len(words.lengths_b) + ids_b[links.link_b]
        yield AlignedBlock(start, stop, ids_a, ids_b, first_a, first_b, links, pairs)
        start = stop


def written_groups(block: AlignedBlock, words: Vocabularies, forms: np.ndarray) -> list[bytes]:
    """The groups of each text as `a1,a2|b1;a3|b2,b3`, with the ids of both tokenizers in order."""
    last_a, last_b = np.zeros(len(block.a), np.int64), np.zeros(len(block.b), np.int64)
    last_a[block.links.common_a], last_b[block.links.common_b] = 1, 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    order = np.empty(len(block.a) + len(block.b), np.int64)
    before = np.concatenate([[0], block.links.common_b + 1])
    order[np.arange(len(block.a)) + before[group_a]] = 2 * block.a + last_a
    order[np.arange(len(block.b)) + block.links.common_a[group_b] + 1] = 2 * (len(words.lengths_a) + block.b) + last_b
    texts, cuts = forms[order].tolist(), (block.first_a + block.first_b).tolist()
    return ["".join(texts[i:j])[:-1].encode() for i, j in zip(cuts, cuts[1:])]


def _encoded(batches: Iterator[pa.RecordBatch], files) -> Iterator[pa.RecordBatch]:
    tokenizers = ByteTokenizer(files.value[0]), PieceTokenizer(files.value[1])
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            ids = [encode_pair(tokenizers, t or "") for t in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *(pa.array([x[i] for x in ids], pa.binary()) for i in (0, 1))], ["row", "doc_id", "a", "b"]
            )


def _counted(batches: Iterator[pa.RecordBatch], lengths) -> Iterator[pa.RecordBatch]:
    words = Vocabularies(*lengths.value)
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> pa.RecordBatch:
        pairs, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "links"])

    for batch in batches:
        for block in aligned(batch.column(0), batch.column(1), words):
            held.append(np.unique(block.pairs, return_counts=True))
            if sum(len(p) for p, _ in held) > COUNTED_LINKS:
                yield summed()
    if held:
        yield summed()


def _reported(batches: Iterator[pa.RecordBatch], lengths, counts) -> Iterator[pa.RecordBatch]:
    words = Vocabularies(*lengths.value)
    forms = words.written()
    pairs, links, highest = counts.value
    for batch in batches:
        for block in aligned(batch.column(2), batch.column(3), words):
            different, place = np.unique(block.pairs, return_inverse=True)
            at = np.minimum(np.searchsorted(pairs, different), max(len(pairs) - 1, 0))
            known = pairs[at] == different if len(pairs) else np.zeros(len(different), bool)
            count = np.where(known, links[at], 0) if len(pairs) else np.zeros(len(different), np.int64)
            best = known & (count == highest[different % len(words.lengths_b)])
            text = np.searchsorted(block.first_a, block.links.link_a, "right") - 1
            cuts = np.searchsorted(text, np.arange(block.stop - block.start + 1))

            def by_text(values: np.ndarray) -> np.ndarray:
                upto = np.concatenate([[0], np.cumsum(values[place], dtype=np.int64)])
                return np.diff(upto[cuts])

            rest = np.flatnonzero(~known[place])
            rest_cuts = np.searchsorted(rest, cuts)
            n = [np.diff(x) for x in (block.first_a, block.first_b, np.searchsorted(block.links.common_a, block.first_a), cuts)]
            digests = [sha256(t).hexdigest() if t else "" for t in written_groups(block, words, forms)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i).slice(block.start, block.stop - block.start) for i in (0, 1)),
                    *map(pa.array, n), pa.array(by_text(best)), pa.array(by_text(count)), pa.array(digests),
                    pa.ListArray.from_arrays(pa.array(rest_cuts, pa.int32()), pa.array(block.pairs[rest])),
                ],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rest"],
            )


class TokenLinks:
    """The documents as two tokenizers encode them, and how often their token ids are linked.

    `byte_vocabulary` is a byte-level file of the `tokenizers` library (side a), which encodes each text
    behind a space; `piece_model` is a `sentencepiece` model (side b), which adds that space itself.
    Special tokens written in a text are plain text. Texts that are NULL or empty, or that a tokenizer
    doesn't give back byte by byte, have no tokens. Other columns are ignored.
    """

    def __init__(self, documents: DataFrame, byte_vocabulary: str, piece_model: str, id: str = "doc_id", text: str = "text"):
        spark = documents.sparkSession
        with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
            files = a.read(), b.read()
        lengths = [np.array([len(x) for x in t.bytes], np.int64) for t in (ByteTokenizer(files[0]), PieceTokenizer(files[1]))]
        self.size_b = len(lengths[1])
        self.lengths = spark.sparkContext.broadcast(lengths)
        rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("doc_id"), F.col(text).alias("text"))
        self.id_type = rows.schema["doc_id"].dataType.simpleString()
        encode = partial(_encoded, files=spark.sparkContext.broadcast(files))
        path = new_work_dir(spark, "token-ids")
        rows.mapInArrow(encode, f"row long, doc_id {self.id_type}, a binary, b binary").write.option("compression", "zstd").parquet(path)
        self.encoded = spark.read.parquet(path)
        counted = self.encoded.select("a", "b").mapInArrow(partial(_counted, lengths=self.lengths), "pair long, links long")
        path = new_work_dir(spark, "token-links")
        counted.groupBy("pair").agg(F.sum("links").alias("links")).write.parquet(path)
        self._pairs = spark.read.parquet(path)

    def counts(self) -> DataFrame:
        """How many links of the whole corpus hold each pair of ids: `a_id`, `b_id`, `links`."""
        return self._pairs.selectExpr(f"pair div {self.size_b} AS a_id", f"pair % {self.size_b} AS b_id", "links")

    def report(self, sent_pairs: int = SENT_PAIRS) -> DataFrame:
        """One row per document: `doc_id`, its tokens `n_a` and `n_b`, `n_groups`, `n_links`, `n_best` (links
        whose count is the highest of their b id), `count_sum` (the counts of all links) and
        `groups_sha256`, a digest of the ids by group, empty without tokens."""
        context = self.encoded.sparkSession.sparkContext
        highest = self._pairs.groupBy((F.col("pair") % self.size_b).alias("b_id")).agg(F.max("links").alias("highest"))
        # The least power of two such that no more than sent_pairs pairs are as frequent.
        sizes = self._pairs.groupBy(F.floor(F.log2("links")).alias("size")).count().orderBy(F.desc("size")).collect()
        least, total = None, 0
        for size, n in sizes:
            total += n
            if total > sent_pairs:
                break
            least = 2**size
        frequent = self._pairs.where(F.col("links") >= least) if least else self._pairs.limit(0)
        table = frequent.toArrow()
        pairs, links = table["pair"].to_numpy(), table["links"].to_numpy()
        order = np.argsort(pairs)
        best = np.zeros(self.size_b, np.int64)
        for b_id, n in highest.collect():
            best[b_id] = n
        counts = context.broadcast((pairs[order], links[order], best))
        columns = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
        found = self.encoded.mapInArrow(
            partial(_reported, lengths=self.lengths, counts=counts), f"row long, doc_id {self.id_type}, {columns}, rest array<long>"
        )
        if total <= sent_pairs:
            return found.drop("row", "rest")
        path = new_work_dir(self.encoded.sparkSession, "token-reports")
        found.write.parquet(path)
        found = self.encoded.sparkSession.read.parquet(path)
        rare = found.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("n"))
        rare = rare.join(self._pairs, "pair").withColumn("b_id", F.col("pair") % self.size_b).join(highest, "b_id")
        more = rare.groupBy("row").agg(
            F.sum(F.when(F.col("links") == F.col("highest"), F.col("n")).otherwise(0)).alias("more_best"),
            F.sum(F.col("n") * F.col("links")).alias("more_sum"),
        )
        added = {"n_best": "more_best", "count_sum": "more_sum"}
        return found.join(more, "row", "left").withColumns({k: F.col(k) + F.coalesce(v, F.lit(0)) for k, v in added.items()}).drop(
            "row", "rest", *added.values()
        )


def document_token_links(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in each of the `documents`."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = load_table(spark, sf_dir, "documents")
    return TokenLinks(documents, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY)).report()
