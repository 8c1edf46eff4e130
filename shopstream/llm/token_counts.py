"""Token counts of whole texts under a `tokenizers` file, with bounded memory for huge texts.

A text longer than a chunk is encoded in overlapping chunks with offsets. Neighbouring chunks are
spliced where both have the same unit (a word of the pre-tokenizer: same start, end and number of
tokens) followed by a common start: from there on both read the text alike. Where the overlap holds
no such place, it is widened, and in the end both chunks are encoded as one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.lines import load_table

VOCABULARY = "word_bpe_49k.json"
MAX_TOKENS = 2048
CHUNK_CHARACTERS = 1 << 15
OVERLAP_CHARACTERS = 1 << 9
# Distinct words remembered by a task; past that it starts anew, which changes no result.
REMEMBERED_WORDS = 2_000_000

_WORD = re.compile(r"[^ \t\n\r\f\v]+")

# A unit is (start, tokens); a chunk's last unit ends where the chunk does.
Units = list[tuple[int, int]]


class TokenCounter:
    """Counts tokens as the library does, without added special tokens."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARACTERS, overlap: int = OVERLAP_CHARACTERS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        # Where the pre-tokenizer drops white space, words are encoded alike wherever they stand.
        split = self.tokenizer.pre_tokenizer and [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("a \n b")]
        self.by_word = split == ["a", "b"]
        self.known: dict[str, int] = {}

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = words
        new = list(new)
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            self.known.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))

    def units(self, text: str, at: int) -> Units:
        """The units of a chunk that starts at `at`."""
        out: Units = []
        last = None
        code = self.tokenizer.encode(text, add_special_tokens=False)
        for word, (start, _) in zip(code.word_ids, code.offsets):
            if word is not None and word == last:
                out[-1] = (out[-1][0], out[-1][1] + 1)
            else:
                out.append((start + at, 1))
            last = word
        return out

    @staticmethod
    def common_start(left: Units, right: Units) -> int | None:
        """A start in both chunks that follows a unit on which both agree. The first unit of
        `right` and the last of `left` may have been cut and prove nothing."""
        after = {a: (b[0], a[1]) for a, b in zip(left, left[1:])}
        for a, b in zip(right[1:], right[2:]):
            if after.get(a) == (b[0], a[1]):
                return b[0]
        return None

    def count_long(self, text: str) -> int:
        """The tokens of a text that is encoded in chunks."""
        total, start, stop = 0, 0, self.chunk
        left = self.units(text[:stop], 0)
        while stop < len(text):
            overlap, cut = self.overlap, None
            while cut is None and overlap <= self.chunk // 2:
                begin = max(start, stop - overlap)
                right = self.units(text[begin : begin + self.chunk], begin)
                cut = self.common_start(left, right)
                overlap *= 2
            if cut is None:
                stop += self.chunk
                left = self.units(text[start:stop], start)
                continue
            total += sum(n for i, n in left if i < cut)
            left = [u for u in right if u[0] >= cut]
            start, stop = cut, begin + self.chunk
        return total + sum(n for _, n in left)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        short = [t if len(t) <= self.chunk else "" for t in texts]
        if self.by_word:
            words = [_WORD.findall(t) for t in short]
            self._learn(set().union(*words))
            known = self.known.__getitem__
            counts = [sum(map(known, w)) for w in words]
        else:
            counts = list(map(len, self.tokenizer.encode_batch_fast(short, add_special_tokens=False)))
        return [n if len(t) <= self.chunk else self.count_long(t) for t, n in zip(texts, counts)]


def _counts(batches: Iterator[pa.RecordBatch], definition, limit: int) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(definition.value)
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            texts = [t or "" for t in part.column(1).to_pylist()]
            counts = counter.count(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts])],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )


def count_tokens(documents: DataFrame, vocabulary_path: str, limit: int = MAX_TOKENS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `n_bytes` (UTF-8), `n_tokens`, and `over_limit`,
    whether it has more than `limit` tokens.

    NULL counts as empty, and an empty text has no tokens. Special tokens written in a text count as
    one token each. Repeated rows are counted each; other columns are ignored; an empty table gives no rows.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    rows = documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_counts, definition=definition, limit=limit), f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each of the `documents` has, and which are too long for one context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(load_table(spark, sf_dir, "documents"), os.path.join(folder, VOCABULARY))
