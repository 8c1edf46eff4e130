"""Main text of web pages, told by what the pages of a host repeat and by their markup.

Scripts, menus, headers, footers, forms, adverts, notices and comments that the markup names are
left out, and where a page marks its article, text outside it is too. What remains of every page is compared
with the other pages of its host: every place in a page's text begins a suffix, and suffixes that share their first `RUN_WORDS`
words are neighbours in the host's suffix array. Runs that start suffixes of enough pages with different texts
are boilerplate; what they cover is removed and the other runs are kept.

How many pages are enough depends on the markup. In a page without a marked article two are, and what pages show outside their
article counts too, as a menu that one page names may be unnamed on another. Marked articles are compared
among themselves only, so an article that another page shows without marks stays whole there, and a run has to stand in more
than half of them: sites put the same notice or call to subscribe into all their articles, while passages that a few
articles share are their own text. The array is held as a
Spark table grouped by host and those words, so a host with a third of all pages is no single task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small
from ..sources.lines import load_table
from .tables import saved
from .tokens import Words, blocks, mix, powers, signed, windows, words

# Least words of a repeated run; a shorter block counts as one run.
RUN_WORDS = 10

# Least different articles of a host among which most can tell boilerplate. Of fewer, most may be versions of one story.
LEAST_ARTICLES = 5

# Least pages whose runs a task holds at a time, if it has as many; at most twice as many.
_PAGES = 2000

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = set("aside button dialog footer form head header iframe menu nav noscript script select style svg template textarea title".split())
# Of these, elements whose text no reader sees.
_UNSEEN = set("head iframe noscript script style svg template textarea title".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_WHOLE_PAGE = {"html", "body", "main", "article"}
# Words in class, id or role attributes that mark text outside the article.
_MARKS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header "
    "menu nav navbar navigation newsletter notice popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Elements and marks that can stand around a whole page by mistake or habit. An article in them is still the article.
_AROUND = set("form header menu nav navbar navigation".split())
# An end tag closes open elements only up to these.
_SCOPES = {"table", "td", "th", "article", "main", "body", "html"}


class PageParser(HTMLParser):
    """Collects the text blocks of a page, each with whether it lies in the marked article, and apart
    from them the visible blocks that are left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Each open element, and whether its text is left out: 0 for no, 1 unless an article begins in it, 2 for yes.
        self.open: list[tuple[str, int]] = []
        self.found: list[tuple[bool, str]] = []
        self.text: list[str] = []
        self.left_out: list[str] = []
        self.left_out_text: list[str] = []

    def end_block(self) -> None:
        block = " ".join("".join(self.text).split())
        if block:
            self.found.append((any(tag in ("article", "main") for tag, _ in self.open), block))
        self.text = []
        if aside := " ".join("".join(self.left_out_text).split()):
            self.left_out.append(aside)
        self.left_out_text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
            self.left_out_text.append(" ")
        if tag not in _INLINE:
            self.end_block()
            if self.open and self.open[-1][0] == tag and tag in ("p", "li", "dt", "dd", "option", "tr"):
                self.open.pop()
        if tag in _VOID:
            return
        marks = {w for name, value in attrs if name in ("class", "id", "role") for w in re.split(r"[^a-z]+", (value or "").lower())}
        around = self.open[-1][1] if self.open else 0
        if tag in _WHOLE_PAGE:
            left_out = 0 if around == 1 and tag in ("article", "main") else around
        else:
            own = {tag} & _LEFT_OUT | marks & _MARKS
            left_out = max(around, (1 if own <= _AROUND else 2) if own else 0)
        self.open.append((tag, left_out))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if self.open[k][0] in _SCOPES:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)
        elif not any(tag in _UNSEEN for tag, _ in self.open):
            self.left_out_text.append(data)


def page_blocks(html: str) -> tuple[list[str], bool, list[str]]:
    """The text blocks of a page, whether the page marks them as its article, and its other visible blocks."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    inside = [text for marked, text in parser.found if marked]
    outside = [text for marked, text in parser.found if not marked]
    return (inside, True, outside + parser.left_out) if inside else (outside, False, parser.left_out)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_blocks(h.as_py() or "") for h in batch.column(2)]
        texts = [b for b, _, _ in found]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), batch.column(1), pa.array(texts, pa.list_(pa.string())), pa.array([m or not b for b, m, _ in found]),
                pa.array([blake2b("\n".join(b).encode(), digest_size=16).digest() for b in texts]),
                pa.array([o for _, _, o in found], pa.list_(pa.string())),
            ],
            ["page_id", "url", "blocks", "settled", "content", "others"],
        )


def _runs(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all runs of a block of texts, the number of each run's first word, and its words."""
    n = np.diff(w.first)
    hashes, at = windows(w, RUN_WORDS)
    found = [(hashes, at, np.full(len(at), RUN_WORDS))]
    for size in range(1, RUN_WORDS):
        at = w.first[:-1][n == size]
        total = np.zeros(len(at), np.uint64)
        for k, factor in enumerate(powers(size)):
            total += w.hashes[at + k] * factor
        found.append((mix(total ^ powers(size + 1)[size]), at, np.full(len(at), size)))
    hashes, at, sizes = map(np.concatenate, zip(*found))
    return signed(hashes), at, sizes


def _page_runs(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of every page, in order of pages, and the number of each one's page."""
    page_of = np.repeat(np.arange(len(texts)), texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    pages, runs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block in blocks(texts.flatten()):
        w = words(block)
        hashes, at, _ = _runs(w)
        pages.append(page_of[block.start + w.text_of()[at]])
        runs.append(hashes)
    return _different(np.concatenate(pages), np.concatenate(runs))[:2]


def _different(groups: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of group and run, sorted, and how often each occurs."""
    order = np.lexsort((runs, groups))
    groups, runs = groups[order], runs[order]
    first = np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]) | (runs[1:] != runs[:-1]))[: len(runs)])
    return groups[first], runs[first], np.diff(np.append(first, len(runs)))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in even parts: in a small rest, most hosts would have one page, and all of its runs were frequent."""
    for batch in batches:
        bounds = np.linspace(0, batch.num_rows, max(batch.num_rows // _PAGES, 1) + 1).astype(int).tolist()
        yield from (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        pages, runs = _page_runs(batch.column(4))
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(pages, np.arange(batch.num_rows + 1)), pa.int32()), pa.array(runs))
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], lists], ["row", "host", "content", "marked", "runs"])


def _frequent_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For parts of the pages, the runs that more than half of a host's pages there have."""
    for batch in _parts(batches):
        hosts = batch.column(0).dictionary_encode()
        host_of = hosts.indices.to_numpy()
        pages, runs = _page_runs(batch.column(1))
        host, run, count = _different(host_of[pages], runs)
        often = 2 * count > np.bincount(host_of, minlength=1)[host]
        yield pa.RecordBatch.from_arrays([hosts.dictionary.take(pa.array(host[often])), pa.array(run[often])], ["host", "run"])


def _unique_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for marked, texts, repeated in zip(*(c.to_pylist() for c in batch.columns[1:])):
            page = []
            for block in blocks(pa.array(texts, pa.string())):
                w = words(block)
                runs, at, sizes = _runs(w)
                change = np.zeros(len(w.hashes) + 1, np.int64)
                hit = np.isin(runs, np.array(repeated or [], np.int64))
                np.add.at(change, at[hit], 1)
                np.add.at(change, at[hit] + sizes[hit], -1)
                covered = np.cumsum(change) > 0
                for k, first in enumerate(w.first[:-1]):
                    page.append(" ".join(x for x, c in zip(texts[block.start + k].split(" "), covered[first : w.first[k + 1]]) if not c))
            page = [t for t in page if t]
            # An article of nothing but repeated text is still what its page is about.
            kept.append(page or texts if marked else page)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.list_(pa.string()))], ["row", "kept"])


def _in_most_articles(articles: DataFrame) -> DataFrame:
    """`host` and `run` of the runs that more than half of a host's marked articles have, whether or not copies count.

    Such a run is also in more than half of the host's articles in some part of the table. So the parts are
    searched first, and only what is found there is counted in the whole table."""
    found = saved(articles.select("host", "blocks").mapInArrow(_frequent_here, "host string, run long").distinct(), "frequent-runs")
    texts = articles.groupBy("host", "content").agg(F.count(F.lit(1)).alias("n"))
    hosts = texts.groupBy("host").agg(F.sum("n").alias("articles"), F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= LEAST_ARTICLES)
    runs = _run_table(articles, F.lit(True), "blocks").join(broadcast_if_small(found), ["host", "run"])
    counts = runs.groupBy("host", "run", "content").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.groupBy("host", "run").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_texts"))
    return counts.join(hosts, "host").where("2 * n > articles AND 2 * n_texts > texts").select("host", "run")


def _run_table(pages: DataFrame, marked: Column, texts: str) -> DataFrame:
    """A row for every different run of every page."""
    rows = pages.select("row", "host", "content", marked.alias("marked"), texts)
    runs = rows.mapInArrow(_suffixes, "row long, host string, content binary, marked boolean, runs array<long>")
    return runs.select("row", "host", "content", "marked", F.explode("runs").alias("run"))


def extract_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per row of `pages`: `page_id`, `url`, `text` and `n_chars`.

    Blocks are joined by empty lines in page order, white space within them becomes one space. NULL and
    empty pages have the text "". Pages with a NULL url or one without a host form one host. Pages with
    equal texts count as one, so copies of a page don't make it boilerplate. Other columns are
    ignored; an empty table gives no rows.
    """
    rows = pages.select(F.col(id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    parsed = rows.mapInArrow(_parsed, f"page_id {kind}, url string, blocks array<string>, settled boolean, content binary, others array<string>")
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    parsed = saved(parsed.withColumns({"row": F.monotonically_increasing_id(), "host": host}), "page-blocks")
    marked, unmarked = parsed.where("settled"), parsed.where("NOT settled")
    common = saved(_in_most_articles(marked.where(F.size("blocks") > 0)), "common-runs")
    compared = parsed.join(broadcast_if_small(unmarked.select("host").distinct()), "host", "left_semi")
    runs = _run_table(compared, F.col("settled"), "blocks").union(_run_table(compared, F.lit(False), "others"))
    repeated = runs.groupBy("host", "run", "marked").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a < b")
    repeated = repeated.select("host", "run", F.lit(False).alias("marked")).distinct().union(common.select("host", "run", F.lit(True)))
    # Marked pages of hosts whose articles have nothing in common are done, and their texts aren't shuffled.
    hosts = broadcast_if_small(common.select("host").distinct())
    cut = unmarked.union(marked.join(hosts, "host", "left_semi").select(*parsed.columns))
    by_page = _run_table(cut, F.col("settled"), "blocks").join(repeated, ["host", "run", "marked"]).groupBy("row").agg(F.collect_list("run").alias("repeated"))
    unique = cut.join(by_page, "row").select("row", "settled", "blocks", "repeated").mapInArrow(_unique_text, "row long, kept array<string>")
    texts = marked.join(hosts, "host", "left_anti").select("page_id", "url", "blocks").unionByName(
        cut.join(unique, "row", "left").select("page_id", "url", F.coalesce("kept", "blocks").alias("blocks"))
    )
    text = F.array_join("blocks", "\n\n")
    return texts.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all `pages`."""
    return extract_text(load_table(spark, sf_dir, "pages"))
