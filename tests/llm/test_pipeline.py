"""The whole pipeline on made-up documents of which it is known what must stay."""

from __future__ import annotations

import random

import corpus_pipeline

from shopstream.llm import language, page_text


def sentence(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeiourstlnm", k=draw.randint(2, 8))) for _ in range(words))


def test_each_stage_drops_what_it_is_for(spark, tmp_dir):
    passage = sentence(100, 12)
    texts = {
        1: sentence(1), 2: sentence(1).upper(),  # copies apart from case; the larger id stays
        3: sentence(3), 4: sentence(3) + " end",  # near copies; the smaller id stays
        5: sentence(5) + " " + passage, 6: sentence(6), 7: "12345 --- 678", 8: None, 9: "東京都 大阪府 北海道 " * 9,
    }
    rows = [(i, t, "xx" if i != 9 else None, "made up") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, tmp_dir).collect()) == [2, 3, 6]


def test_documents_stay_when_none_has_a_language_label(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, "東京", None), (3, "12", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.keep_known_languages(docs).collect()) == [1, 2]


def test_articles_inside_page_wide_elements_are_found():
    story = "<article><p>The story.</p></article>"
    for page in (
        f"<form action=x><nav>Menu</nav>{story}<input><p>Search</p></form>", f"<div class='menu-open'><ul><li>Menu</li></ul>{story}</div>",
        f"<body><nav><a>Menu</a>{story}<footer>Imprint</footer>",
    ):
        assert page_text.page_blocks(page)[:2] == (["The story."], True)
    comments = f"{story}<section class=comments><article><p>Nice!</p></article></section>"
    assert page_text.page_blocks(comments)[:2] == (["The story."], True)
