"""Byte-pair encoding and decoding with the vocabulary and merge ranks of a `tokenizers` file.

Texts are cut into words as the file's pre-tokenizer does. New words are encoded together, one row
per word: a segment tree over the ranks of a word's adjacent pairs has the leftmost pair of lowest
rank at its root. Merging it changes three leaves, each updated in logarithmic time, until no pair
can be merged. Words are remembered within a task.

Files with a lower-casing NFC normalizer, byte-level characters and word ends are supported.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lines import load_table
from .tables import Shared

VOCABULARY = "word_bpe_49k.json"
# Distinct pieces of text remembered by a task; past that it starts anew, which changes no result.
REMEMBERED_WORDS = 500_000
# Leaves of the segment trees that are built at a time.
TREE_LEAVES = 1 << 16

_NONE = np.int64(2**62)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable Latin-1,
    else the next unused character from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """Ids, merge ranks, special tokens and the word pattern of a tokenizer file."""

    def __init__(self, definition: str):
        d = json.loads(definition)
        model, steps = d["model"], [n["type"] for n in (d["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != "</w>" or steps != ["NFC", "Replace", "Lowercase"] or d["decoder"]:
            raise ValueError("only lower-casing byte-pair vocabularies with word ends are supported")
        ids = model["vocab"]
        self.tokens = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in d["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.pattern = d["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters], np.int64)
        self.last = np.array([ids[c + "</w>"] for c in characters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made = pairs[order], order.astype(np.int64), made[order]

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merge rank of each pair of ids (`_NONE` if it can't be merged) and its place in the table."""
        key = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[place] == key) & (left >= 0) & (right >= 0), self.ranks[place], _NONE), place


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> list[bytes]:
    """The ids of some words of similar length, merged side by side, as little-endian 32-bit integers."""
    lengths = np.array([len(w) for w in words])
    rows, size = np.arange(len(words)), 1 << max(int(lengths.max()) - 1, 0).bit_length()
    ids = np.full((len(words), size + 1), -1, np.int64)
    inside = np.arange(size + 1) < lengths[:, None]
    ids[inside] = vocabulary.inner[np.frombuffer(b"".join(words), np.uint8)]
    ids[rows, lengths - 1] = vocabulary.last[[w[-1] for w in words]]
    after = np.tile(np.arange(1, size + 2), (len(words), 1))
    before = np.tile(np.arange(-1, size), (len(words), 1))
    # Leaf i holds the rank of the pair that starts at i, and i itself, so that ties go to the left.
    tree = np.full((len(words), 2 * size), _NONE)
    rank, _ = vocabulary.pair(ids[:, :-1], ids[:, 1:])
    tree[:, size:] = np.where(rank < _NONE, rank << 24 | np.arange(size), _NONE)
    for level in range(size.bit_length() - 1, 0, -1):
        low, high = 1 << level - 1, 1 << level
        tree[:, low:high] = np.minimum(tree[:, 2 * low : 2 * high : 2], tree[:, 2 * low + 1 : 2 * high : 2])

    def update(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
        node = at + size
        tree[row, node] = value
        while size > 1 and node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def leaf(row: np.ndarray, at: np.ndarray) -> np.ndarray:
        rank, _ = vocabulary.pair(ids[row, at], ids[row, np.minimum(after[row, at], size)])
        return np.where(rank < _NONE, rank << 24 | at, _NONE)

    active = rows[tree[:, 1] < _NONE]
    while len(active):
        at = tree[active, 1] & 0xFFFFFF
        gone = after[active, at]
        _, place = vocabulary.pair(ids[active, at], ids[active, gone])
        ids[active, at] = vocabulary.made[place]
        ids[active, gone] = -1
        follows = np.minimum(after[active, gone], size)
        after[active, at] = follows
        before[active, follows] = at
        update(active, np.minimum(gone, size - 1), np.where(gone < size, _NONE, tree[active, 2 * size - 1]))
        update(active, at, leaf(active, at))
        left = before[active, at]
        has = left >= 0
        if has.any():
            update(active[has], left[has], leaf(active[has], left[has]))
        active = active[tree[active, 1] < _NONE]
    kept = ids >= 0
    flat, ends = ids[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes and decodes texts with one vocabulary, remembering what it has encoded.

    ASCII white space always ends a word and is dropped, so texts are first cut there; normalizing
    and the vocabulary's own pattern are then applied to each distinct piece.
    """

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_WORDS):
        self.vocabulary, self.remembered = vocabulary, remembered
        self.pattern = regex.compile(vocabulary.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.pieces: dict[bytes, bytes] = {}
        self.words = {t: np.array([i], "<u4").tobytes() for t, i in vocabulary.special.items()}

    def cut(self, piece: bytes) -> list[str]:
        """The words of a piece of text and, in their places, its special tokens."""
        text = piece.decode()
        if self.special is None or b"<" not in piece:
            return self.pattern.findall(self.normal(text))
        parts = self.special.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.pattern.findall(self.normal(part)))]

    @staticmethod
    def normal(text: str) -> str:
        # Lower case is taken character by character, so a final capital sigma is no special case.
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def learn(self, pieces: set[bytes]) -> None:
        """Encode the pieces that are not yet known."""
        if len(self.pieces) + len(pieces) > self.remembered:
            self.pieces.clear()
            self.words = {t: np.array([i], "<u4").tobytes() for t, i in self.vocabulary.special.items()}
        new = {p: self.cut(p) for p in pieces if p not in self.pieces}
        words = {w for cut in new.values() for w in cut}.difference(self.words)
        coded = sorted(((w.encode(), w) for w in words), key=lambda x: len(x[0]))
        start = 0
        while start < len(coded):
            size = 1 << max(len(coded[start][0]) - 1, 0).bit_length()
            stop = start + 1
            while stop < len(coded) and len(coded[stop][0]) <= size and (stop - start) * size < TREE_LEAVES:
                stop += 1
            part = coded[start:stop]
            self.words.update(zip([w for _, w in part], merge_words(self.vocabulary, [w for w, _ in part])))
            start = stop
        ids = self.words.__getitem__
        self.pieces.update((p, b"".join(map(ids, cut))) for p, cut in new.items())

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        held, length = [], 0
        for k, text in enumerate(texts):
            held.append(text.encode().split())
            length += len(held[-1])
            if length > 1_000_000 or k == len(texts) - 1:
                self.learn(set().union(*held))
                for pieces in held:
                    yield b"".join(map(self.pieces.__getitem__, pieces))
                held, length = [], 0

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids: their tokens, joined by spaces."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, memoryview(ids).cast("I")))


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a tokenizer file that the driver can open."""
    with open(path, encoding="utf-8") as f:
        return Vocabulary(f.read())


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary.value)
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            ids = list(encoder.encode_batch([t or "" for t in part.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def encode_texts(documents: DataFrame, vocabulary_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `documents`: `doc_id` and `ids`, its tokens as little-endian unsigned
    32-bit integers. NULL counts as empty, and empty texts have no tokens; special tokens written in a
    text are encoded as such. Other columns are ignored; an empty table gives no rows."""
    spark = documents.sparkSession
    vocabulary = Shared(spark, read_vocabulary(spark, vocabulary_path))
    rows = documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(partial(_encoded, vocabulary=vocabulary), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary.value)
    for batch in batches:
        ids = batch.column(1).to_pylist()
        texts = [encoder.decode(x).encode() for x in ids]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([sha256(x).hexdigest() for x in ids]), pa.array([sha256(t).hexdigest() for t in texts]),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def token_digests(documents: DataFrame, vocabulary_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: `doc_id`, `n_tokens`, and the SHA-256 of the ids and of the
    decoded text, to compare corpora or encoders without storing either."""
    encoded = encode_texts(documents, vocabulary_path, id, text)
    vocabulary = Shared(documents.sparkSession, read_vocabulary(documents.sparkSession, vocabulary_path))
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(partial(_decoded, vocabulary=vocabulary), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all `documents`, decode them again, and return digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(load_table(spark, sf_dir, "documents"), os.path.join(folder, VOCABULARY))
