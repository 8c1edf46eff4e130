"""The corpus jobs on small made-up texts, against brute force, the tokenizer library or known answers."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm import (
    benchmark_passages, bpe, exact_copies, language, licences, near_copies, page_text, quality, suffix_tree_model, tables, token_counts,
)

SCHEMA = "doc_id long, text string, lang string, row string, keys int"


def documents(spark, texts, ids=None):
    """Documents with two further columns whose names the jobs use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in zip(ids, texts)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_words(seed, n, size=400):
    r = random.Random(seed)
    return [f"w{r.randrange(size)}" for _ in range(n)]


ODD = [None, "", " \n", "one", "Two words", "two WORDS", "x" * 100_000, "ÀÉ àé", "two words"]


def test_exact_copies_keep_the_largest_id(spark):
    got = by_id(exact_copies.find_copies(documents(spark, ODD)))
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        0: (1, 2, False), 1: (1, 2, True), 2: (2, 1, True), 3: (3, 1, True), 4: (8, 3, False), 5: (8, 3, False),
        6: (6, 1, True), 7: (7, 1, True), 8: (8, 3, True),
    }
    assert got[4].text_sha256 == sha256(b"two words").hexdigest()


def test_texts_whose_hashes_collide_stay_apart(spark):
    docs = documents(spark, ["ab", "cd", "AB", "efg"])
    got = by_id(exact_copies.find_copies(docs, content_hash=lambda text: F.length(text).cast("string")))
    assert {i: r.keep_id for i, r in got.items()} == {0: 2, 1: 1, 2: 2, 3: 3}


def test_dropping_copies_keeps_columns_and_removes_repeated_rows(spark):
    docs = documents(spark, ["a b", "A b", "c", "c", None], ids=[1, 2, 3, 3, None])
    out = exact_copies.drop_copies(docs)
    assert out.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text or "") for r in out.collect()) == [(0, ""), (2, "A b"), (3, "c")]


def similar_groups(texts):
    sets = []
    for t in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", lower(t).encode())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            same = len(sets[a] & sets[b])
            if same and 100 * same >= 75 * len(sets[a] | sets[b]):
                lo, hi = sorted((group[a], group[b]))
                group = [lo if g == hi else g for g in group]
    return group, [len(s) for s in sets]


def test_near_copies_match_brute_force(spark):
    r = random.Random(3)
    texts = list(ODD)
    for family in range(6):
        base = made_up_words(family, 40 * (family + 1), 5000)
        for _ in range(12):
            copy = list(base)
            for _ in range(r.randrange(1 + len(base) // 25)):
                copy[r.randrange(len(copy))] = f"new{r.random()}"
            texts.append(" ".join(copy))
    passage = " ".join(made_up_words(99, 60, 5000))
    texts += [passage + " " + " ".join(made_up_words(100 + i, 30, 5000)) for i in range(20)]
    groups, sizes = similar_groups(texts)
    got = by_id(near_copies.link_near_copies(documents(spark, texts)))
    assert [got[i].component_id for i in range(len(texts))] == groups
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_heavily_edited_copies_with_common_passages_match_brute_force(spark):
    r = random.Random(8)
    base, passages = made_up_words(50, 140, 5000), [made_up_words(60 + i, 12, 5000) for i in range(3)]
    texts = []
    for _ in range(120):
        copy = list(base)
        for _ in range(r.randrange(9)):
            copy[r.randrange(len(copy))] = f"new{r.randrange(300)}"
        for passage in r.sample(passages, r.randrange(3)):
            at = r.randrange(len(copy))
            copy[at:at] = passage
        texts.append(" ".join(copy))
    groups, _ = similar_groups(texts)
    assert 1 < len(set(groups)) < len(texts)
    got = by_id(near_copies.link_near_copies(documents(spark, texts)))
    assert [got[i].component_id for i in range(len(texts))] == groups


def test_near_copies_without_ids_or_with_repeated_ids_keep_every_group(spark):
    first, second, third, fourth = (" ".join(made_up_words(20 + i, 60, 5000)) for i in range(4))
    rows = [(None, first), (None, first + " end"), (None, second), (7, third), (7, fourth), (7, fourth + " end"), (7, third), (None, None), (8, second + " end")]
    docs = documents(spark, [t for _, t in rows], ids=[i for i, _ in rows])
    linked = near_copies.link_near_copies(docs).where("doc_id IS NULL AND n_shingles > 0")
    assert sorted(str(r.component_id) for r in linked.collect()) == ["8", "None", "None"]
    out = near_copies.drop_near_copies(docs)
    assert out.schema == docs.schema
    kept = sorted((r.doc_id or 0, (r.text or "").removesuffix(" end")) for r in out.collect())
    assert kept == sorted([(0, ""), (0, first), (7, third), (7, fourth), (8, second)])


def test_benchmark_passages_match_brute_force(spark):
    item = made_up_words(1, 14)
    items = spark.createDataFrame([("b", " ".join(item)), ("a", "Short, item"), ("n", None), ("e", "..."), ("b", " ".join(item))], "item_id string, text string")
    texts = [None, "", " ".join(["z", *item[:10], "z"]), " ".join(item[:9]), "a short item; " + ", ".join(item).upper(), "short x item"]
    got = by_id(benchmark_passages.find_passages(documents(spark, texts), items))
    assert [(got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) for i in range(len(texts))] == [
        (0, 0, 0, False), (0, 0, 0, False), (12, 10, 1, True), (9, 0, 0, False), (17, 16, 2, True), (3, 0, 0, False),
    ]
    assert got[4].items_sha256 == sha256(b"a,b").hexdigest()
    kept = benchmark_passages.drop_contaminated(documents(spark, texts), items)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5]


def test_several_blocks_of_benchmark_items_find_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(str(i), " ".join(made_up_words(i, 12))) for i in range(20)], "item_id string, text string")
    docs = documents(spark, [" ".join(made_up_words(i, 12)) for i in range(25)])
    whole = sorted(benchmark_passages.find_passages(docs, items).collect())
    monkeypatch.setattr(benchmark_passages, "BLOCK_CHARACTERS", 400)
    assert sorted(benchmark_passages.find_passages(docs, items).collect()) == whole
    assert sum(r.contaminated for r in whole) == 20


def test_languages_of_unseen_texts(spark):
    r = random.Random(5)
    sounds = {"xa": ["ka", "to", "mi", "ra"], "xb": ["sch", "en", "ung", "ber"], "xc": ["ció", "dad", "os", "ella"]}
    rows = [(i, " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(20)), lang, "x", 1) for i in range(240) for lang in [r.choice(list(sounds))]]
    rows += [(900, None, None, "x", 1), (901, "12 !!", "xa", "x", 1)]
    got = by_id(language.predict_languages(spark.createDataFrame(rows, SCHEMA)))
    assert all(got[i].lang_pred == lang for i, _, lang, *_ in rows[:240])
    assert {got[900].lang_pred, got[901].lang_pred} == {"und"}
    assert any(r.held_out for r in got.values()) and all(0 <= r.score <= 1 for r in got.values())
    assert language.keep_known_languages(spark.createDataFrame(rows, SCHEMA)).count() == 240


def test_quality_of_unseen_texts(spark):
    texts = [" ".join(made_up_words(i, 30)) if i % 3 else "!! ".join(made_up_words(i, 30)) for i in range(300)] + [None]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(0, 0), (7, None)], "doc_id long, quality int")
    got = by_id(quality.score_quality(documents(spark, texts), labels))
    assert len(got) == 301 and 0 <= got[300].score <= 1
    unseen = [i for i in range(300) if got[i].held_out]
    assert len(unseen) > 30 and all(got[i].predicted == int(i % 3 > 0) for i in unseen)


def test_scores_are_those_of_word_counts_and_beat_them(spark):
    # Each text uses the words of one of two made-up languages, which only context can tell.
    texts = [" ".join("ab"[i % 2] + w for w in made_up_words(i, 50)) for i in range(80)] + [None, "never seen"]
    got = by_id(suffix_tree_model.score_texts(documents(spark, texts)))
    tokens = [lower(t).split() + [None] for t in texts]
    n = Counter(w for i, t in enumerate(tokens) for w in t if not got[i].held_out)
    total = sum(n.values())
    for i, t in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(n[w] > 0 for w in t), total)
        assert got[i].base_score == pytest.approx(sum(np.log10((n[w] + 1) / (total + len(n) + 1)) for w in t))
        assert got[i].score < 0
    unseen = [i for i in range(80) if got[i].held_out]
    assert sum(got[i].score for i in unseen) > sum(got[i].base_score for i in unseen)


def test_licences_and_their_places(spark):
    texts = [
        None, "Free text, no terms.", "x Licensed under the Apache License, Version 2.0. MIT license!", "GNU General Public License",
        "This work is licensed under the GNU General Public License, version 3.", "license mit cc", "CC-BY",
    ]
    got = by_id(licences.find_licences(documents(spark, texts)))
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for _, r in sorted(got.items())] == [
        (0, 0, None, None, "", ""), (4, 0, None, None, "", ""), (11, 2, 4, 9, "apache,mit", "apache,apache-2.0,mit"),
        (4, 1, 0, 0, "gpl", "gpl"), (12, 1, 6, 6, "gpl", "gpl,gpl-3.0"), (3, 0, None, None, "", ""), (2, 1, 0, 0, "cc-by", "cc-by"),
    ]


def test_every_licence_of_a_file_with_several_notices_is_found(spark):
    # A made-up file of third-party notices, among texts that make the words of its last notice common.
    notices = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted. "
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
        "Licensed under the Apache License, Version 2.0"
    )
    got = by_id(licences.find_licences(documents(spark, [notices] + ["Licensed under the Apache License, Version 2.0"] * 3)))
    assert [got[i].labels for i in range(4)] == ["apache,apache-2.0,bsd,mit"] + ["apache,apache-2.0"] * 3


def test_page_text(spark):
    # Made-up pages.
    marked = "<html><head><title>t</title></head><body><nav>Home</nav><article><h1>A &amp; B</h1><p>one <b>two<br>three<p>four<div class='comments'>me too</div></article><footer>f</footer>"
    plain = "<body><div>All the pages of this site carry this very same long line</div><div>{}</div></body>"
    rows = [(1, "http://h/1", marked), (2, "http://h/2", plain.format("first story")), (3, "http://h/3", plain.format("second story")), (4, None, None), (5, "http://i/1", plain.format("third"))]
    got = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "A & B\n\none two three\n\nfour" and got[1].n_chars == len(got[1].text)
    assert (got[2].text, got[3].text, got[4].text) == ("first story", "second story", "")
    assert got[5].text.endswith("\n\nthird")


def test_unmarked_page_is_compared_with_marked_pages_of_its_host(spark):
    # Made-up pages: the menu is named on marked pages only, the notice on none.
    menu, notice = "All the sections of this site in one very long menu", "The owners of this site ask all readers to be kind"
    story = "A long story that the site also shows on a page made for printing"
    marked = f"<body><nav>{menu}</nav><div>{notice}</div><article>{{}}</article></body>"
    rows = [(1, "http://h/1", marked.format(story)), (2, "http://h/2", marked.format("Another one")), (3, "http://h/3", f"<body><div>{menu}</div><div>{notice}</div><div>{story}</div></body>")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: story, 2: "Another one", 3: story}


def test_marked_articles_lose_what_most_articles_of_their_host_repeat(spark):
    # Made-up pages: a notice that the markup doesn't name in all articles but one, and a passage that two share.
    notice, passage = "Readers who pay for this site can read all stories of the last ten years", "A passage of more than ten words that only two of these stories quote in full"
    page = "<article><p>Story number {}</p><p>" + notice + " since {}</p><div>Share this story</div></article>"
    rows = [(i, f"http://h/{i}", page.format(i, i)) for i in range(6)]
    rows += [(i, "http://h/q", f"<article><p>{passage}</p><p>Quoted by {i}</p></article>") for i in (6, 7)]
    # Copies of one page are no other articles, and few articles tell nothing.
    rows += [(i, "http://i/", page.format(1, 1)) for i in range(8, 18)] + [(i, "http://i/", page.format(i, i)) for i in (18, 19)]
    rows += [(i, "http://j/", f"<article>{notice}</article>" if i == 20 else page.format(i, i)) for i in range(20, 26)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == [f"Story number {i}\n\n{i}" for i in range(6)]
    assert [got[i] for i in (6, 7)] == [f"{passage}\n\nQuoted by {i}" for i in (6, 7)]
    assert all(notice in got[i] and "Share this story" in got[i] for i in range(8, 20))
    assert got[20] == notice and got[21] == "Story number 21\n\n21"


SPECIAL = ["a <|endoftext|>b", "<|ENDOFTEXT|>", "İI ΑΣ", "it's don't 12,345", "é" * 300, "ab" * 3000 + " ", "漢字 ok x\x1cý", "", "  "]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding_match_the_library(spark):
    library = Tokenizer.from_file(tokenizer_path(bpe.VOCABULARY))
    texts = SPECIAL + [" ".join(made_up_words(i, 40)) for i in range(10)]
    got = by_id(bpe.token_digests(documents(spark, [*texts, None]), tokenizer_path(bpe.VOCABULARY)))
    for i, text in enumerate([*texts, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_spliced_chunks_count_as_the_whole_text(name):
    with open(tokenizer_path(name), encoding="utf-8") as f:
        definition = f.read()
    counter = token_counts.TokenCounter(definition, chunk=200, overlap=8)
    library = Tokenizer.from_str(definition)
    texts = SPECIAL + [" ".join(made_up_words(i, 500)) for i in range(5)] + ["x, y" * 700, "word " * 60 + "q" * 900 + " end" * 200]
    assert counter.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_chunks_of_long_texts_are_encoded_in_place():
    with open(tokenizer_path(token_counts.VOCABULARY), encoding="utf-8") as f:
        definition = f.read()
    counter = token_counts.TokenCounter(definition, chunk=200, overlap=8)
    text = " ".join(made_up_words(1, 500))
    assert counter.count([text]) == [len(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)]
    assert not counter.known, "words were counted one by one"


def test_token_counts_of_odd_rows(spark):
    got = by_id(token_counts.count_tokens(documents(spark, [None, "", "é x", "a " * 3000]), tokenizer_path(token_counts.VOCABULARY)))
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for _, r in sorted(got.items())] == [(0, 0, False), (0, 0, False), (4, 2, False), (6000, 3000, True)]


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        exact_copies.find_copies(docs), exact_copies.drop_copies(docs), near_copies.link_near_copies(docs), near_copies.drop_near_copies(docs),
        benchmark_passages.find_passages(docs, items), benchmark_passages.drop_contaminated(docs, items), language.predict_languages(docs),
        quality.score_quality(docs, labels), suffix_tree_model.score_texts(docs), licences.find_licences(docs),
        bpe.encode_texts(docs, tokenizer_path(bpe.VOCABULARY)), token_counts.count_tokens(docs, tokenizer_path(token_counts.VOCABULARY)),
        page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_only_dropped_rows_are_sent_to_every_executor(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(tables, "broadcast_if_small", lambda df, *limit: sent.append(df.count()) or df)
    docs = documents(spark, ["a b", "A b", "c", "d", "e"])
    assert sorted(r.doc_id for r in exact_copies.drop_copies(docs).collect()) == [1, 2, 3, 4]
    assert sent == [1]
