"""Licence notices in texts, found by a positional index of rare licence words.

Each licence template is listed under the words of its key phrase that the fewest texts hold, with their
places. Wherever a text holds such a word, it proposes the place where the template would begin. Places
proposed by all listed words of a template are kept only if its key phrase stands there word by word.
So every key phrase is found, however many notices a text holds.

Beside the templates, four plain phrases are counted wherever their words stand consecutively.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lines import load_table
from .tables import ascii_lower, saved

# Phrases counted in every text, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Licence notices: label, wording, and the key phrase that must stand in its place.
TEMPLATES = [
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
]
# One of these words stands in every phrase and in every key phrase.
SIGNS = ["license", "cc", "redistribution", "hereby"]
# Rarest distinct words looked up per key phrase; each has at least as many.
LOOKED_UP = 2

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return F.filter(F.split(ascii_lower(text), _BETWEEN), lambda w: w != "")


def phrase_at(words: Column, start: Column, phrase: Column) -> Column:
    """Whether the words of `phrase` stand in `words` from `start` (0 for the first)."""
    return F.slice(words, start + 1, F.size(phrase)) == phrase


def _literal(text: str) -> Column:
    return F.array(*[F.lit(w) for w in text.split()])


def phrase_places(words: Column, phrase: str, label: str) -> Column:
    """Where the words of `phrase` stand consecutively in `words`, as structs of `at` and `label`."""
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: phrase_at(words, i, _literal(phrase)))
    return F.transform(starts, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))


def template_table(spark: SparkSession) -> DataFrame:
    """`template`, `label`, `wording`, `key` (both as words) and `key_at`, where the key phrase stands."""
    rows = [
        F.struct(
            F.lit(i).alias("template"), F.lit(label).alias("label"), _literal(wording).alias("wording"), _literal(key).alias("key"),
            F.lit(wording[: wording.index(key)].count(" ")).alias("key_at"),
        )
        for i, (label, wording, key) in enumerate(TEMPLATES)
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _placed(found: DataFrame, templates: DataFrame) -> DataFrame:
    """`row`, `label`, `match`: the templates that stand in each text, and the share of their words in place."""
    index = templates.select("template", "key_at", F.posexplode("key").alias("at", "word"))
    listed = index.select("word").distinct()
    held = found.select("row", F.posexplode("words").alias("place", "word")).join(F.broadcast(listed), "word")
    texts_with = held.select("row", "word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    ranked = index.join(texts_with, "word").groupBy("template").agg(F.sort_array(F.collect_set(F.struct("texts", "word"))).alias("w"))
    rare = ranked.select("template", F.explode(F.slice("w.word", 1, LOOKED_UP)).alias("word"))
    proposed = (
        held.join(F.broadcast(index.join(rare, ["template", "word"])), "word")
        .groupBy("row", "template", (F.col("place") - F.col("at") - F.col("key_at")).alias("start"))
        .agg(F.count_distinct("word").alias("votes")).where(F.col("votes") == LOOKED_UP)
    )
    at = proposed.join(F.broadcast(templates), "template").join(found.select("row", "words"), "row")
    at = at.where((F.col("start") + F.col("key_at") >= 0) & phrase_at(F.col("words"), F.greatest(F.col("start") + F.col("key_at"), F.lit(0)), F.col("key")))
    in_place = F.size(F.filter(
        F.transform("wording", lambda w, i: F.when(F.col("start") + i >= 0, F.get("words", F.col("start") + i)) == w), lambda same: same,
    ))
    return at.select("row", "label", (in_place / F.size("wording")).alias("match"))


def find_licences(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `n_words`, `n_base`, `first_word`, `last_word`,
    `base_labels`, `labels` and `score`.

    `n_base` counts the places of the plain phrases, `first_word` and `last_word` are the first and last
    of them (words counted from 0; NULL without any). `labels` adds the templates found to `base_labels`;
    both are sorted and comma-joined, and empty without any. `score` is the largest share of a template's
    words in place, at least 0.5 with a plain phrase, else 0. NULL texts count as empty. Repeated
    rows are scanned each; other columns are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id).alias("doc_id"), text_words(F.col(text)).alias("words"))
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.arrays_overlap("words", F.array(*map(F.lit, SIGNS))), F.col("words")).alias("words"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "licence-words")
    found = rows.where("words IS NOT NULL").select("row", "words")
    places = F.concat(*[phrase_places(F.col("words"), phrase, label) for phrase, label in PHRASES.items()])
    base = found.select("row", places.alias("places"))
    method = _placed(found, template_table(spark)).groupBy("row").agg(F.collect_set("label").alias("more"), F.max("match").alias("match"))
    out = rows.drop("words").join(base, "row", "left").join(method, "row", "left")
    none = F.array().cast("array<string>")
    plain = F.coalesce(F.array_distinct("places.label"), none)
    n_base = F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long")
    return out.select(
        "doc_id", "n_words", n_base.alias("n_base"),
        F.array_min("places.at").alias("first_word"), F.array_max("places.at").alias("last_word"),
        F.array_join(F.array_sort(plain), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(plain, F.coalesce("more", none))), ",").alias("labels"),
        F.greatest(F.coalesce("match", F.lit(0.0)), F.when(n_base > 0, 0.5).otherwise(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices in all `documents`."""
    return find_licences(load_table(spark, sf_dir, "documents"))
