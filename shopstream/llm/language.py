"""Language of texts by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A language's profile is the list of the most frequent n-grams of one to three characters in its
labelled texts. A text is compared with each profile by the out-of-place distance: for each of the
text's own most frequent n-grams, how far its rank lies from its rank in the profile. The closest
profile names the language. Characters other than letters count as word ends.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.lines import load_table
from .tables import Shared, where_texts

PROFILE_SIZE = 400
# Characters whose n-grams are counted at a time.
PIECE_CHARACTERS = 1 << 20
UNKNOWN = "und"


# Texts whose closeness to every language is less are taken for none of them. Texts in a learned language
# reach 0.4 and more, even short or damaged ones; another script or random characters give about 0.
LEAST_SCORE = 0.2

# One bit for each character, whether it is a letter.
_LETTERS = np.packbits(np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000))


def _pieces(texts: list[str], size: int = PIECE_CHARACTERS) -> Iterator[str]:
    """The texts joined into pieces of about `size` characters; longer texts are cut at a space."""
    held, length = [], 0
    for text in texts:
        start = 0
        while len(text) - start > size:
            stop = text.rfind(" ", start, start + size) + 1 or start + size
            yield text[start:stop]
            start = stop
        held.append(text[start:])
        length += len(text) - start
        if length > size:
            yield " ".join(held)
            held, length = [], 0
    if held:
        yield " ".join(held)


def _grams_of_piece(text: str) -> tuple[np.ndarray, np.ndarray]:
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = _LETTERS[code >> 3] >> (7 - (code & 7)).astype(np.uint8) & 1
    code = np.concatenate([[0], np.where(letter, code, 0), [0]])
    code = code[np.append(True, (code[1:] | code[:-1]) > 0)]  # one word end between words
    two = code[:-1] << 21 | code[1:]
    three = (two[:-1] << 21 | code[2:])[code[1:-1] > 0]
    return np.unique(np.concatenate([code[code > 0], two, three]), return_counts=True)


def ngrams(*texts: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of some texts, packed with 21 bits per character, and their counts."""
    parts = [_grams_of_piece(piece) for piece in _pieces(list(texts))]
    if len(parts) == 1:
        return parts[0]
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent n-grams, most frequent first; ties go to the smaller code."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch.column(0)):
            texts = batch.column(1).filter(pc.equal(batch.column(0), lang)).to_pylist()
            grams, counts = ngrams(*texts)
            yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, text: str = "text", lang: str = "lang") -> DataFrame:
    """`lang`, `rank`, `gram`: the profile of every language over all its texts. Rows with a NULL
    text or language are left out."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    totals = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select("lang", "rank", "gram")


class Profiles:
    """The profiles of all languages as one table of ranks."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted({lang for lang, _, _ in rows})
        self.grams = np.array(sorted({gram for _, _, gram in rows}), np.int64)
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int32)
        for lang, rank, gram in rows:
            self.ranks[np.searchsorted(self.grams, gram), self.langs.index(lang)] = rank - 1

    def guess(self, text: str | None) -> tuple[str, float]:
        """The closest language and how close it is: 1 for the profile itself, 0 when nothing is shared."""
        grams, counts = ngrams(text or "")
        if not len(grams) or not len(self.langs) or grams[-1] == 0:
            return UNKNOWN, 0.0
        own = ranked(grams, counts, self.size)
        place = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = self.ranks[np.where(self.grams[place] == own, place, -1)]
        off = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None]))
        distance = off.sum(0)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (self.size * len(own)))


def _guesses(batches: Iterator[pa.RecordBatch], profiles, text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [profiles.value.guess(t.as_py()) for t in batch.column(text)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            [*batch.schema.names, "lang_pred", "score"],
        )


def guess_languages(texts: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """`texts` with the columns `lang_pred` and `score` (0 to 1), learned from `labelled`.

    Texts that are NULL or have no letter get `und` and 0. Equally close languages go to the first
    by name. Without labelled texts every text gets `und`. The names `lang_pred` and `score` must be free.
    """
    rows = [tuple(r) for r in learn_profiles(labelled).collect()]  # at most PROFILE_SIZE rows per language
    profiles = Shared(texts.sparkSession, Profiles(rows))
    schema = f"{texts.schema.simpleString()[7:-1]},lang_pred:string,score:double"
    return texts.mapInArrow(partial(_guesses, profiles=profiles, text=texts.columns.index(text)), schema)


def held_out(id: Column, folds: int, fold: int = 2) -> Column:
    """Whether a row's id falls into the fold kept out of learning; a NULL id does not."""
    return F.coalesce(F.crc32(id.cast("string")) % folds == fold, F.lit(False))


def predict_languages(documents: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `held_out`, `lang_pred`, `score`. Three quarters of
    the documents teach the profiles. Other columns are ignored; an empty table gives no rows."""
    documents = documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), held_out(F.col(id), 4).alias("held_out"))
    return guess_languages(documents.select("doc_id", "text", "held_out"), documents.where("NOT held_out")).drop("text")


def keep_known_languages(documents: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """`documents` in the languages that their labels teach, all columns unchanged.

    Texts that are NULL or have no letter go, and so do those closer to no language than `LEAST_SCORE`, such as
    texts in a script of which there is no labelled text. Without any label, all texts with a letter stay.
    """
    rows = learn_profiles(documents.where(~held_out(F.col(id), 4)), text=text, lang=lang).collect()
    profiles = Shared(documents.sparkSession, Profiles([tuple(r) for r in rows]))

    def known(texts: pa.Array) -> list[bool]:
        if not profiles.value.langs:
            return [ngrams(t.as_py() or "")[0].any() for t in texts]
        return [profiles.value.guess(t.as_py())[1] >= LEAST_SCORE for t in texts]

    return where_texts(documents, text, known)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all `documents`, learned from those that carry one."""
    return predict_languages(load_table(spark, sf_dir, "documents"))
