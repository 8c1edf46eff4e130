"""Words of whole texts as 64-bit hashes, computed over Arrow batches.

A batch of texts is cut into blocks of a few megabytes; within a block every word
of every text is hashed at once, so no Python object is made for a word. Two
different words share a hash with a probability of about 2**-56.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes hashed at a time; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x5851F42D4C957F2D  # odd, so that multiplying by its powers loses nothing
_BYTE = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_classes(*classes: bytes) -> np.ndarray:
    """A table from byte to token class: 0 separates tokens, a change of class starts a new one."""
    table = np.zeros(256, np.uint8)
    for number, members in enumerate(classes, 1):
        table[list(members)] = number
    return table


_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_LETTERS_AND_DIGITS = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
# Runs of anything but white space.
SPACED_WORDS = byte_classes(bytes(b for b in range(256) if b not in _SPACE))
# Runs of ASCII letters, digits and non-ASCII characters.
PLAIN_WORDS = byte_classes(_LETTERS_AND_DIGITS)
# Plain words, and runs of the punctuation between them.
WORDS_AND_MARKS = byte_classes(_LETTERS_AND_DIGITS, bytes(b for b in range(256) if b not in _SPACE + _LETTERS_AND_DIGITS))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Block:
    """Consecutive texts of a batch: `data` holds their bytes, by default with A-Z in lower case."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray  # of each text in data, and the end


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES, lower: bool = True) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks of about `limit` bytes; NULL counts as empty."""
    texts = pa.array(texts).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        part = raw[at[start] : at[stop]]
        yield Block(start, stop, _LOWER[part] if lower else part, at[start : stop + 1] - at[start])
        start = stop


@dataclass
class Words:
    """The words of a block in order: `first[i]:first[i + 1]` are those of its i-th text."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte positions in the block's data
    lengths: np.ndarray  # in bytes

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text in the block."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(block: Block, classes: np.ndarray = SPACED_WORDS) -> Words:
    """Cut the texts of a block into words and hash them."""
    kind = classes[block.data]
    held = np.flatnonzero(kind)
    if not len(held):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(block.offsets), np.int64), none, none)
    new = np.empty(len(kind), bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[block.offsets[:-1][block.offsets[:-1] < len(kind)]] = True
    begins = np.flatnonzero(new[held])
    lengths = np.diff(np.append(begins, len(held)))
    place = np.arange(len(held)) - np.repeat(begins, lengths)
    value = _BYTE[block.data[held]] * powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(value, begins) + lengths.astype(np.uint64) * _MIX)
    starts = held[begins]
    return Words(hashes, np.searchsorted(starts, block.offsets), starts, lengths)


def hash_word(word: str, classes: np.ndarray = SPACED_WORDS) -> int:
    """The hash that `words` gives to one word."""
    return int(words(next(blocks(pa.array([word]))), classes).hashes[0])


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within one text, and the number of each run's first word."""
    n = len(w.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(size)):
        total += w.hashes[k : k + n] * factor
    ends = np.repeat(w.first[1:], np.diff(w.first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(total[at] ^ powers(size + 1)[size]), at


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return hashes.view(np.int64)
