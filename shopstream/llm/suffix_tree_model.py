"""A language model for scoring texts: a probabilistic suffix tree over bytes.

The tree (Ron, Singer and Tishby, 1996) has contexts of zero to five bytes. A context is retained if its
next-byte distribution diverges from that of its longest retained suffix by more than its own
parameters cost. Distributions are smoothed towards that suffix, and a byte is scored from the longest
retained suffix of what came before it. So all texts together have a probability of one, and a
longer word that nobody uses is less likely than a shorter one.

The tree is a table that grows with the corpus: one level after the other is learned by joining it with
the level above. The chances of frequent bytes-in-context are broadcast, a set whose size `MIN_SHARE`
bounds, and those of all others are joined. The same goes for the counts of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.lines import load_table
from .language import held_out
from .tables import Shared, saved
from .tokens import Block, Words, blocks, signed, words

DEPTH = 5
# Times that a context must occur at least: a single one shows no distribution.
MIN_OCCURRENCES = 2
# Words and bytes in context at least this frequent are broadcast: at most 1 / MIN_SHARE of each, 16 bytes each.
MIN_SHARE = 2e-7

SPACE, END = 0x20, 0x0A
# Stands for the end of a text among the hashes of words.
END_WORD = 0


def stream(block: Block, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's texts as bytes with one space after each word and `END` after each text, and
    where each word and each text's end stand."""
    text_of = w.text_of()
    starts = np.cumsum(w.lengths + 1) - w.lengths - 1 + text_of
    ends = np.append(0, np.cumsum(w.lengths + 1))[w.first[1:]] + np.arange(len(w.first) - 1)
    out = np.full(int(ends[-1]) + 1, SPACE, np.uint8)
    out[ends] = END
    place = np.arange(int(w.lengths.sum())) - np.repeat(np.cumsum(w.lengths) - w.lengths, w.lengths)
    out[np.repeat(starts, w.lengths) + place] = block.data[np.repeat(w.starts, w.lengths) + place]
    return out, starts, ends


def contexts(text: np.ndarray) -> np.ndarray:
    """For every byte, its context and itself packed into one number, the latest context byte
    highest. Bytes before the text's start read as `END`."""
    n = len(text)
    before = np.concatenate([np.full(DEPTH, END, np.uint8), text])
    keys = np.zeros(n, np.int64)
    ended = np.zeros(n, bool)
    for k in range(1, DEPTH + 1):
        byte = before[DEPTH - k : DEPTH - k + n]
        ended |= byte == END
        keys = keys << 8 | np.where(ended, END, byte)
    return keys << 8 | text


def _sum(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def _corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the texts to learn from hold each word and each byte in context. What only other texts hold counts 0."""
    for batch in batches:
        parts: dict[bool, tuple[list, list]] = {True: ([], []), False: ([], [])}
        for held in (False, True):
            for block in blocks(batch.column(1).filter(pc.equal(batch.column(0), held))):
                w = words(block)
                text, _, ends = stream(block, w)
                for is_word, keys in ((True, np.append(signed(w.hashes), np.full(len(ends), END_WORD))), (False, contexts(text))):
                    if not (held and is_word):
                        found, n = np.unique(keys, return_counts=True)
                        parts[is_word][0].append(found)
                        parts[is_word][1].append(n * (not held))
        for is_word, (keys, counts) in parts.items():
            if keys:
                found, n = _sum(keys, counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), is_word)), pa.array(found), pa.array(n)], ["is_word", "key", "n"])


def _smoothed(level: DataFrame) -> DataFrame:
    """The chance of each `byte` after each `context`, given its count `n` and its chance `p` by the longest retained suffix."""
    context = Window.partitionBy("context")
    n, p = F.col("n"), F.col("p")
    total, kinds = F.sum("n").over(context), F.count_if(n > 0).over(context)
    gain = F.sum(F.when(n > 0, n * F.ln(F.greatest(n, F.lit(1)) / p)).otherwise(0.0)).over(context)
    sums = level.select("context", "byte", "n", "p", total.alias("total"), kinds.alias("kinds"), gain.alias("gain"))
    total, kinds = F.greatest("total", F.lit(1)), F.col("kinds")
    # Each parameter costs half the logarithm of the count that it is learned from.
    retained = (F.col("total") >= MIN_OCCURRENCES) & (F.col("gain") - total * F.ln(total) > kinds * F.ln(total + 1) / 2)
    return sums.select("context", "byte", "n", F.when(retained, (n + kinds * p) / (total + kinds)).otherwise(p).alias("p"))


def learn_tree(counts: DataFrame) -> DataFrame:
    """The chance of every byte in context (`key`, `n`) by its longest retained suffix, as `key`, `n` and `log10`."""
    levels = counts.select("key", "n", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth"))
    # The latest byte is highest, so that a shift to the right leaves a suffix of the context.
    context = F.expr(f"shiftright(key, 8 * ({DEPTH} - depth + 1))").alias("context")
    sums = saved(levels.groupBy("depth", context, F.col("key").bitwiseAND(255).alias("byte")).agg(F.sum("n").alias("n")), "context-counts")
    level = lambda depth: sums.where(F.col("depth") == depth).select("context", "byte", "n")
    tree = _smoothed(level(0).withColumn("p", F.lit(1 / 256)))
    for depth in range(1, DEPTH + 1):
        above = tree.select(F.col("context").alias("suffix"), "byte", "p")
        tree = _smoothed(level(depth).withColumn("suffix", F.shiftright("context", 8)).join(above, ["suffix", "byte"]))
    return saved(tree.select((F.shiftleft("context", 8) + F.col("byte")).alias("key"), "n", F.log10("p").alias("log10")), "suffix-tree")


def _look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each key, 0 if it isn't known, and whether it is."""
    found, place = np.unique(keys, return_inverse=True)
    if not len(known):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    hit = known[at] == found
    return np.where(hit, values[at], 0)[place], hit[place]


def _lists(keys: np.ndarray, owner: np.ndarray, rows: int) -> pa.Array:
    """The keys of each row, given in order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=rows))).astype(np.int32)), pa.array(keys))


def _scores(batches: Iterator[pa.RecordBatch], model, total: int, distinct: int) -> Iterator[pa.RecordBatch]:
    known_words, counts, known_bytes, chances = model.value
    for batch in batches:
        for block in blocks(batch.column(2)):
            w = words(block)
            text, _, ends = stream(block, w)
            rows = len(ends)
            owner = np.append(w.text_of(), np.arange(rows))
            keys = np.append(signed(w.hashes), np.full(rows, END_WORD))
            n, common = _look_up(keys, known_words, counts)
            base = np.where(common, np.log10((n + 1) / (total + distinct + 1)), 0)
            in_order = np.flatnonzero(~common)[np.argsort(owner[~common], kind="stable")]
            byte_owner = np.repeat(np.arange(rows), np.diff(ends, prepend=-1))
            byte_keys = contexts(text)
            log10, frequent = _look_up(byte_keys, known_bytes, chances)
            part = batch.slice(block.start, rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0), part.column(1), pa.array(np.diff(w.first) + 1),
                    pa.array(np.bincount(owner[common], minlength=rows)),
                    pa.array(np.bincount(owner, base, rows)), pa.array(np.bincount(byte_owner, log10, rows)),
                    _lists(keys[in_order], owner[in_order], rows), _lists(byte_keys[~frequent], byte_owner[~frequent], rows),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "base", "tree", "rare_words", "rare_bytes"],
            )


def score_texts(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`,
    `base_score` and `score`.

    Tokens are the words between white space, A-Z in lower case, and one end per text. The model
    learns from six sevenths of the ids; `n_known` tokens occur there. `score` is the text's log10
    probability, `base_score` that by smoothed word counts alone. NULL counts as empty, which leaves the
    end. Repeated rows are scored each; other columns are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id).alias("doc_id"), held_out(F.col(id), 7).alias("held_out"), F.col(text).alias("text"))
    counts = rows.select("held_out", "text").mapInArrow(_corpus_counts, "is_word boolean, key long, n long")
    counts = saved(counts.groupBy("is_word", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    vocabulary = counts.where("is_word").select("key", "n")
    tree = learn_tree(counts.where("NOT is_word"))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total_bytes = tree.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common_word, common_byte = F.col("n") >= MIN_SHARE * total, F.col("n") >= max(1, MIN_SHARE * total_bytes)
    known = [vocabulary.where(common_word).select("key", "n"), tree.where(common_byte).select("key", "log10")]
    model = Shared(spark, [column.to_numpy() for table in known for column in table.orderBy("key").toArrow().columns])
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, tree double, rare_words array<long>, rare_bytes array<long>"
    scored = rows.mapInArrow(partial(_scores, model=model, total=total, distinct=distinct), schema)
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    n = F.coalesce("n", F.lit(0))
    rare_words = scored.select("row", F.explode("rare_words").alias("key")).join(vocabulary.where(~common_word), "key", "left").groupBy("row").agg(
        F.sum((n > 0).cast("long")).alias("more_known"), F.sum(F.log10((n + 1) / F.lit(float(total + distinct + 1)))).alias("more_base")
    )
    rare_bytes = scored.select("row", F.explode("rare_bytes").alias("key")).join(tree.where(~common_byte), "key").groupBy("row").agg(F.sum("log10").alias("more_tree"))
    added = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    out = scored.drop("rare_words", "rare_bytes").join(rare_words, "row", "left").join(rare_bytes, "row", "left")
    return out.select(
        "doc_id", "held_out", "n_tokens", added("n_known", "more_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        added("base", "more_base").alias("base_score"), added("tree", "more_tree").alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each of the `documents` is under a model learned from most of them."""
    return score_texts(load_table(spark, sf_dir, "documents"))
