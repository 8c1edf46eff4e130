"""Near-duplicate documents, linked by bottom-k sketches of their word shingles.

A document's set holds the hashes of its distinct five-word shingles; two documents are linked
when the Jaccard similarity of their sets is 0.75 or more. The steps:

1. One hash function gives every shingle a value; a sketch keeps a set's `SKETCH_SIZE` smallest.
   Documents with equal sets form one node from here on.
2. Inverted lists map each retained value to the nodes that hold it. Linked nodes share at least
   `MIN_SHARED` retained values (fewer for small sets, whose sketch is the whole set). So if every
   node is listed only under its rarest values, all but `MIN_SHARED` - 1 of those it shares with any
   other node, linked nodes still meet in a list, and passages that many documents quote make no pairs.
3. Each node is compared with one head. A list's head is its most central node, whose retained values
   are the most widely held: of many edited copies, the one nearest to what they have in common. A node
   takes the head that it meets most often. That joins large groups of copies by one link per node. A sketch
   of the union estimates the similarity of both, and the full sets decide.
4. Nodes of different groups can still be linked. Nodes with the same head form blocks of bounded size, and two
   blocks are compared if nodes of different groups meet in a list. So a large group of loosely related copies
   makes a few pairs of blocks, not a pair for any two copies.
5. Two blocks are first compared by their sketches, and those that hold a likely pair by their full sets. From this
   come only the links themselves, one for each node and group that it is linked to.
6. Groups are the connected components of the links.

A pair of large sets at exactly 0.75 shares fewer than 28 of 64 retained values with a
probability below one in a million; no other step loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import broadcast_if_small
from ..sources.lines import load_table
from .tables import keep_rows, saved
from .tokens import blocks, signed, windows, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
MIN_SHARED = 28
# Least similarity of linked documents, in hundredths.
MIN_PERCENT = 75
# Shingles in a block of nodes that are compared at a time.
BLOCK_SHINGLES = 100_000


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; a text with fewer words has one
    shingle of all its words, a text without words none."""
    for block in blocks(texts):
        w = words(block)
        counts = np.diff(w.first)
        hashes, at = windows(w, size)
        cuts = np.searchsorted(at, w.first)
        hashes = signed(hashes)
        for i, n in enumerate(counts):
            if n >= size:
                yield np.unique(hashes[cuts[i] : cuts[i + 1]])
            elif n:
                own = words(next(blocks(pa.array(texts)[block.start + i : block.start + i + 1])))
                yield signed(windows(own, int(n))[0])
            else:
                yield hashes[:0]


def _sketches(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, sketches = [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            nodes.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            # A slice would hold on to the whole set.
            sketches.append(s[:k].copy())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "text_sha256", "n_shingles", "node", "sketch"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(0)))
        nodes = [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _least_shared(n: Column) -> Column:
    """Retained values that a set of `n` shingles shares at least with any set linked to it."""
    return F.least(F.ceil(n * MIN_PERCENT / 100), F.lit(MIN_SHARED))


def _lists(nodes: DataFrame) -> DataFrame:
    """`value`, `node`, `n`, `central`: every node under the rarest of the values it shares with others.

    `central` is the mean logarithm of how many nodes hold a value, over all that the node retains."""
    postings = nodes.select("node", "n", F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    by_node = postings.join(shared, "value").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("nodes", "value"))).alias("held"),
        (F.sum(F.log("nodes")) / F.least("n", F.lit(SKETCH_SIZE))).alias("central"),
    )
    extra = F.size("held") - _least_shared(F.col("n")).cast("int") + 1
    rare = by_node.where(extra > 0).select("node", "n", "central", F.explode(F.slice("held", F.lit(1), extra)).alias("h"))
    return rare.select(F.col("h.value").alias("value"), "node", "n", "central")


def _links(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) whose similarity is high enough: estimated on the sketch of the
    union, then computed on the full sets."""
    sketch = nodes.select("node", "sketch")
    both = pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    common = F.size(F.array_intersect(F.array_intersect(union, "sketch_a"), "sketch_b"))
    likely = both.where(common >= F.least(F.ceil(F.size(union) * MIN_PERCENT / 100), F.lit(MIN_SHARED))).select("a", "b")
    full = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    same = F.size(F.array_intersect("set_a", "set_b"))
    return full.where(100 * same >= MIN_PERCENT * (F.size("set_a") + F.size("set_b") - same)).select("a", "b")


def _heads(lists: DataFrame) -> DataFrame:
    """`a`, `b`: for every node but some heads themselves, the head it meets most often."""
    heads = lists.groupBy("value").agg(F.max(F.struct("central", "node")).alias("h")).select("value", F.col("h.node").alias("b"))
    met = lists.join(heads, "value").where("node != b").groupBy(F.col("node").alias("a"), "b").count()
    return met.groupBy("a").agg(F.max(F.struct("count", "b")).alias("m")).select("a", "m.b")


def _mixed_lists(lists: DataFrame, heads: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists in which different groups meet, with group and block of every node.

    Nodes with the same head share a block, or several if their sets hold more than `BLOCK_SHINGLES` together.
    (Two blocks may also get the same number by chance; they are then one.)"""
    rows = lists.select("value", "node", "n").join(groups, "node", "left").withColumn("grp", F.coalesce("grp", "node"))
    grp = F.xxhash64("grp")
    mixed = rows.groupBy("value").agg(F.min(grp).alias("least"), F.max(grp).alias("most")).where("least < most").select("value")
    rows = saved(rows.join(mixed, "value"), "mixed-lists")
    homes = rows.select("node", "n").distinct().join(heads.toDF("node", "head"), "node", "left").select("node", "n", F.coalesce("head", "node").alias("head"))
    pieces = homes.groupBy("head").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("pieces"))
    block = F.xxhash64("head", F.pmod(F.xxhash64("node"), "pieces")).alias("block")
    return saved(rows.join(homes.join(pieces, "head").select("node", block), "node"), "blocks-in-lists")


def _block_pairs(rows: DataFrame) -> DataFrame:
    """`a`, `b`: blocks with nodes of different groups and similar size in one list; also a block with itself."""
    grp = F.xxhash64("grp")
    met = rows.groupBy("value", "block").agg(F.min(grp).alias("g"), F.max(grp).alias("h"), F.min("n").alias("least"), F.max("n").alias("most"))
    a, b = (met.toDF("value", x, f"g_{x}", f"h_{x}", f"least_{x}", f"most_{x}") for x in "ab")
    same_group = (F.col("g_a") == F.col("h_a")) & (F.col("g_b") == F.col("h_b")) & (F.col("g_a") == F.col("g_b"))
    sizes = (100 * F.col("most_a") >= MIN_PERCENT * F.col("least_b")) & (100 * F.col("most_b") >= MIN_PERCENT * F.col("least_a"))
    return a.join(b, "value").where((F.col("a") <= F.col("b")) & ~same_group & sizes).select("a", "b").distinct()


def _shared(a: pa.Array, b: pa.Array) -> Iterator[np.ndarray]:
    """For each set in `b`, how many values it shares with each set in `a`."""
    values, owners = np.asarray(a.flatten()), np.repeat(np.arange(len(a)), np.asarray(a.value_lengths()))
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    held, cuts = np.asarray(b.flatten()), np.concatenate([[0], np.cumsum(np.asarray(b.value_lengths()))])
    low, high = np.searchsorted(values, held), np.searchsorted(values, held, "right")
    for i, j in zip(cuts, cuts[1:]):
        n = high[i:j] - low[i:j]
        at = np.arange(n.sum()) + np.repeat(low[i:j] - np.cumsum(n) + n, n)
        yield np.bincount(owners[at], minlength=len(a))


def _likely_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of blocks in which two nodes of different groups share enough retained values."""
    for batch in batches:
        likely = []
        for i in range(batch.num_rows):
            a, b = (batch.column(c).slice(i, 1).flatten() for c in ("nodes_a", "nodes_b"))
            least_a, least_b, grp_a, grp_b = (np.asarray(x.field(f)) for f in ("least", "grp") for x in (a, b))
            shared = _shared(a.field("held"), b.field("held"))
            likely.append(any(((n >= np.maximum(least_a, least_b[k])) & (grp_a != grp_b[k])).any() for k, n in enumerate(shared)))
        yield batch.select(["a", "b"]).filter(pa.array(likely, pa.bool_()))


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between nodes of different groups in two blocks: the two groups, once for each node of the second block."""
    for batch in batches:
        for i in range(batch.num_rows):
            a, b = (batch.column(c).slice(i, 1).flatten() for c in ("nodes_a", "nodes_b"))
            size_a, size_b = (np.asarray(x.field("held").value_lengths()) for x in (a, b))
            grp_a, grp_b = (np.asarray(x.field("grp")) for x in (a, b))
            links = set()
            for k, n in enumerate(_shared(a.field("held"), b.field("held"))):
                linked = (100 * n >= MIN_PERCENT * (size_a + size_b[k] - n)) & (grp_a != grp_b[k])
                links.update((int(g), int(grp_b[k])) for g in np.unique(grp_a[linked]))
            yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in links], pa.int64()) for j in (0, 1)], ["src", "dst"])


def _further_links(lists: DataFrame, heads: DataFrame, groups: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """`src`, `dst`: groups that hold linked nodes which are not each other's heads, by the hashes of their names."""
    rows = _mixed_lists(lists, heads, groups)
    pairs = saved(_block_pairs(rows), "block-pairs")
    members = saved(rows.select("node", "block", F.xxhash64("grp").alias("grp")).distinct(), "block-members")

    def compared(pairs: DataFrame, held: DataFrame) -> DataFrame:
        """The pairs of blocks with what their nodes hold."""
        used = pairs.select("a").union(pairs.select("b")).distinct().toDF("block")
        blocks = members.join(used, "block", "left_semi").join(held, "node").groupBy("block").agg(F.collect_list(F.struct("grp", *held.columns[1:])).alias("nodes"))
        return pairs.join(blocks.toDF("a", "nodes_a"), "a").join(blocks.toDF("b", "nodes_b"), "b")

    sketches = nodes.select("node", F.col("sketch").alias("held"), _least_shared(F.col("n")).cast("long").alias("least"))
    likely = saved(compared(pairs, sketches).mapInArrow(_likely_blocks, "a long, b long"), "likely-blocks")
    full = compared(likely, sets.select("node", F.col("shingles").alias("held")))
    return full.mapInArrow(_block_links, "src long, dst long").distinct()


def _groups(links: DataFrame) -> DataFrame:
    """`node`, `grp`: the smallest node that links lead to, for all nodes with a link."""
    edges = links.toDF("src", "dst")
    ends = edges.select(F.col("src").alias("node")).union(edges.select("dst"))
    return connected_components(ends, edges).select("node", F.col("component_id").alias("grp"))


def link_near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `n_shingles`, `component_id`, `kept`, `text_sha256`.

    `component_id` is the smallest id that links lead to, a document's own included, and `kept`
    tells whether the document stays for its group: the one with that id, and of several texts under
    it the one with the smallest hash. NULL texts and texts without words have no shingles and
    link with nothing. Rows that repeat an id and its text share their values; rows that repeat an id
    with another text are compared by their own text. NULL ids take part, but name a group only if it
    has no other id. An empty table gives no rows; other columns are ignored.
    """
    documents = documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.sha2(F.col(text), 256).alias("text_sha256"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    sketches = saved(
        documents.mapInArrow(partial(_sketches, k=SKETCH_SIZE), f"doc_id {kind}, text_sha256 string, n_shingles long, node binary, sketch array<long>"),
        "sketches",
    )
    # An id alone does not tell rows apart: it may be NULL or stand for several texts.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_sha256")).alias("first")
    nodes = saved(
        sketches.where("node IS NOT NULL").groupBy("node").agg(F.max("n_shingles").alias("n"), first, F.first("sketch").alias("sketch")),
        "sketched-sets",
    )
    lists = saved(_lists(nodes), "inverted-lists")
    listed = nodes.join(lists.select("node").distinct(), "node", "left_semi").select(F.col("first.doc_id").alias("id"), F.col("first.text_sha256").alias("sha256"))
    own = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sha256") == F.col("sha256"))
    texts = documents.join(broadcast_if_small(listed), own, "left_semi").select("text")
    sets = saved(texts.mapInArrow(_sets, "node binary, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")
    heads = saved(_heads(lists), "heads")
    groups = saved(_groups(_links(heads, nodes, sets)), "groups")
    further = saved(_further_links(lists, heads, groups, nodes, sets), "further-links")
    members = nodes.select("node", "first").join(groups, "node", "left").select("node", "first", F.xxhash64(F.coalesce("grp", "node")).alias("grp"))
    if not further.isEmpty():
        joined = _groups(further).toDF("grp", "whole")
        members = members.join(joined, "grp", "left").withColumn("grp", F.coalesce("whole", "grp")).drop("whole")
    least = members.groupBy("grp").agg(F.min("first").alias("stays"))
    named = members.join(least, "grp").select("node", "stays")
    out = sketches.select("doc_id", "n_shingles", "node", "text_sha256").join(named, "node", "left")
    alone = F.col("node").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id"))
    kept = alone | F.col("doc_id").eqNullSafe(component) & (F.col("text_sha256") == F.col("stays.text_sha256"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"), "text_sha256")


def drop_near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` with one row of each group of near copies, all columns unchanged.

    Rows that repeat an id and its text stay once."""
    keys = {"doc_id": F.col(id), "text_sha256": F.sha2(F.col(text), 256)}
    return keep_rows(documents, keys, link_near_copies(documents, id, text))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The groups of near copies among the `documents`, and which document of each stays."""
    return link_near_copies(load_table(spark, sf_dir, "documents")).drop("text_sha256")
