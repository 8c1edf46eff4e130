"""Tasks run where only the driver can import this package, as on a cluster it isn't installed on."""

from __future__ import annotations

import os
import subprocess
import sys

import shopstream

JOBS = """
import os, sys
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
sys.path.insert(0, {root!r})
from shopstream.llm import (
    benchmark_passages, bpe, language, near_copies, periodic_runs, quality, suffix_tree_model, token_alignment, token_counts, vector_search,
)

text = "some words that are said again and again and again and again and again"
docs = spark.createDataFrame([(i, text + " " + str(i), "en") for i in range(4)], "doc_id long, text string, lang string")
paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (bpe.VOCABULARY, token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]
items = docs.selectExpr("doc_id AS item_id", "text")
for found in (
    language.predict_languages(docs), language.keep_known_languages(docs), bpe.token_digests(docs, paths[0]), near_copies.link_near_copies(docs),
    benchmark_passages.find_passages(docs, items), periodic_runs.run_report(docs), suffix_tree_model.score_texts(docs),
    token_alignment.TokenLinks(docs, *paths[1:]).report(), token_counts.count_tokens(docs, paths[0]),
    quality.score_quality(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")),
    vector_search.nearest(docs.selectExpr("doc_id AS vec_id", "array(1.0, doc_id) AS embedding"), lambda i: i == 0, k=4),
):
    assert found.count() in (3, 4), found.columns
assert benchmark_passages.drop_contaminated(docs, items).count() == 0
print("all jobs ran")
"""


def test_jobs_run_on_executors_without_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(shopstream.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", JOBS.format(root=root)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "all jobs ran" in run.stdout, run.stderr[-3000:]
