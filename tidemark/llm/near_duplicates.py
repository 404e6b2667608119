"""Near-duplicate documents by an exact Jaccard join on word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.membership import mark_possible
from tidemark.llm.storage import saved
from tidemark.llm.tokens import Texts, grams, mix, texts, words

SHINGLE = 5
# Similarity of at least 80 of 100. Sets of a and b shingles then differ in (a + b) / 9 at most.
PERCENT = 80
FRAGMENT_BITS = 4
SKETCH = [f"s{i}" for i in range(8)]


def shingle_sets(run: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Documents and their distinct shingle hashes, in this order.

    A document with fewer words than a shingle has its whole sequence as the only one.
    """
    found = words(run, lower=True)
    hashes, docs = grams(found.hashes, SHINGLE), found.docs[: max(0, len(found.docs) - SHINGLE + 1)]
    same = docs == found.docs[SHINGLE - 1 :]
    hashes, docs = [hashes[same]], [docs[same]]
    counts = np.bincount(found.docs, minlength=run.last - run.first)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        first = np.searchsorted(found.docs, short)
        if len(short):
            hashes.append(grams(found.hashes, n)[first])
            docs.append(short)
    hashes, docs = np.concatenate(hashes), np.concatenate(docs)
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(docs), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    return docs[new], hashes[new]


def _sums(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, how: np.ufunc) -> np.ndarray:
    """``how`` over each document's values; 0 for a document without any."""
    out = np.zeros(len(sizes), np.uint64)
    if len(values):
        out[sizes > 0] = how.reduceat(values, starts[sizes > 0])
    return out


def _per_document(run: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of a run with their documents; start, size and set hash of each document."""
    docs, hashes = shingle_sets(run)
    sizes = np.bincount(docs, minlength=run.last - run.first)
    starts = np.cumsum(sizes) - sizes
    nodes = mix(_sums(mix(hashes), starts, sizes, np.add) + sizes.astype(np.uint64))
    return docs, hashes, starts, sizes, nodes


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, set hash and parity sketch of every document."""
    for batch in batches:
        for run in texts(batch["text"]):
            _, hashes, starts, sizes, nodes = _per_document(run)
            bits = np.uint64(1) << (hashes & np.uint64(63))
            part = (hashes >> np.uint64(6)) & np.uint64(len(SKETCH) - 1)
            sketch = [_sums(np.where(part == i, bits, np.uint64(0)), starts, sizes, np.bitwise_xor) for i in range(len(SKETCH))]
            ids = batch["doc_id"].slice(run.first, run.last - run.first)
            columns = [ids, pa.array(sizes), *(pa.array(c.view(np.int64)) for c in (nodes, *sketch))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "node", *SKETCH])


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first shingles of each set in the order of their hashes.

    These are so many that similar sets have over a sixteenth of the smaller set in common there.
    Equal sets of one run count once, so that large groups of copies are small before they are shuffled.
    """
    for batch in batches:
        for run in texts(batch["text"]):
            docs, hashes, starts, sizes, nodes = _per_document(run)
            length = sizes - -(-sizes * PERCENT // 100) + 1 + sizes // 16
            once = np.zeros(len(nodes), bool)
            once[np.unique(nodes, return_index=True)[1]] = True
            first = (np.arange(len(docs)) - starts[docs] < length[docs]) & once[docs]
            columns = [pa.array(hashes[first].view(np.int64)), pa.array(nodes[docs[first]].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "node"])


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every set cut into fragments by the leading bits of its shingles."""
    for batch in batches:
        for run in texts(batch["text"]):
            docs, hashes, _, _, nodes = _per_document(run)
            part = (hashes >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(docs * (1 << FRAGMENT_BITS) + part, prepend=-1))
            lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(docs)), pa.int32()), pa.array(hashes.view(np.int64)))
            columns = [pa.array(nodes[docs[cuts]].view(np.int64)), pa.array(part[cuts]), lists]
            yield pa.RecordBatch.from_arrays(columns, ["node", "fragment", "shingles"])


def _difference() -> Column:
    """Number of bits in which the sketches of ``x`` and ``y`` differ.

    A bit tells whether an odd number of shingles fall on it, so this is at most the number of
    shingles that only one of the sets has.
    """
    bits = [F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in SKETCH]
    return sum(bits[1:], bits[0])


def _could_match() -> Column:
    """False for pairs ``x``, ``y`` that sizes or sketches rule out."""
    x, y = F.col("x.size"), F.col("y.size")
    alike = F.least(x, y) * 100 >= F.greatest(x, y) * PERCENT
    return alike & (_difference() * (100 + PERCENT) <= (x + y) * (100 - PERCENT))


def _cut(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The fragments of all sets in ``pairs``, each cut from one document that has it."""
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    owners = saved(sets.join(needed, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    possible = mark_possible(docs, "doc_id", owners).where("possible").drop("possible")
    return saved(possible.join(owners, "doc_id", "left_semi").mapInArrow(_fragments, "node long, fragment long, shingles array<long>"))


def _links(fragments: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that are similar, by overlaps counted fragment by fragment."""
    left = fragments.select(F.col("node").alias("a"), "fragment", F.col("shingles").alias("x"))
    right = fragments.select(F.col("node").alias("b"), "fragment", F.col("shingles").alias("y"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"])
    common = (
        partial.select("a", "b", "size_a", "size_b", "fragment", F.size(F.array_intersect("x", "y")).alias("n"))
        .groupBy("a", "b", "size_a", "size_b", "fragment")
        .agg(F.max("n").alias("n"))
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum("n").alias("n"))
    )
    return common.where(F.col("n") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("n")) * PERCENT).select("a", "b")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose nodes no chain of links connects yet."""
    ends = [groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in ("a", "b")]
    placed = pairs.join(ends[0], "a", "left").join(ends[1], "b", "left")
    return placed.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select(pairs.columns)


def _joined(docs: DataFrame, sets: DataFrame, groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """``groups`` after all ``pairs`` have been compared or connected.

    The closest pairs of each node go first. What they connect needs no comparison any more, which
    spares most pairs of a large group of similar texts. Each round takes more pairs than the last.
    """
    fragments, closest = _cut(docs, sets, pairs), 2
    while not pairs.isEmpty():
        rank = F.row_number().over(Window.partitionBy("b").orderBy("difference", "a"))
        ranked = saved(pairs.withColumn("rank", rank))
        found = _links(fragments, ranked.where(F.col("rank") <= closest))
        groups = saved(connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found)))
        pairs = saved(_apart(ranked.where(F.col("rank") > closest).drop("rank"), groups))
        closest *= 8
    return groups


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of lower-case five-word shingles have a Jaccard index of 0.8 or more.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the smallest
    ``doc_id`` that chains of such links reach. The result is exact up to 64-bit hashes:

    1. Documents with equal sets are one node.
    2. All sets are cut in one order of shingles, by hash. Similar sets share a shingle of their
       first fragment, about a quarter of the set. Such a shared shingle suggests one of its nodes to
       the others, and each is compared with the closest one suggested. So large groups of copies
       fall into place without a pair for every two.
    3. Nodes that share a shingle but are still in different components are compared with each
       other, if sizes and sketches allow a match, the closest first; pairs that get connected
       meanwhile are left out.
    4. A pair's overlap is the sum of its overlaps in each fragment.

    Null and empty texts have no shingles and are groups of their own. Rows with a null id link with
    nothing but equal sets; repeated rows are in one group.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, size long, node long, " + ", ".join(f"{s} long" for s in SKETCH)
    documents = saved(docs.mapInArrow(_profiles, schema))
    sets = documents.where("size > 0")
    nodes = saved(sets.drop("doc_id").distinct())

    # A window needs one shuffle, where counting shingles and joining the counts needs two. Its groups can spill.
    first, alike = docs.mapInArrow(_prefixes, "shingle long, node long"), Window.partitionBy("shingle")
    columns = F.min("node").over(alike).alias("hub"), F.max("node").over(alike).alias("other"), F.count("*").over(alike).alias("count")
    shared = first.select("shingle", "node", *columns).where("hub < other").drop("other").distinct()
    posts = saved(_without_commonest(shared, nodes))

    stars = posts.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    around = stars.join(nodes.alias("x"), F.col("a") == F.col("x.node")).join(nodes.alias("y"), F.col("b") == F.col("y.node"))
    closest = saved(_plausible(around).groupBy("b").agg(F.min_by(F.struct("a", "size_a", "size_b"), "difference").alias("hub")).select("hub.*", "b"))
    groups = saved(connected_components(_links(_cut(docs, sets, closest), closest)))

    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = posts.select("shingle", "node").join(saved(placed), "node")
    mixed = split.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_posts = saved(split.join(mixed.select("shingle"), "shingle"))
    apart = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component")) & _could_match()
    rest = _plausible(open_posts.alias("x").join(open_posts.alias("y"), apart)).distinct()
    groups = _joined(docs, sets, groups, saved(rest))

    named = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(names, "component").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    alone = documents.where("size = 0").select("doc_id", F.lit(0).cast("long"), F.col("doc_id"))
    return found.union(alone)


def _without_commonest(posts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop the most frequent fortieth of a set's shingles from its first ones.

    Two similar sets drop fewer than they have in common there, so they still meet. Dissimilar
    documents that share a widespread passage mostly don't.
    """
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
    return posts.withColumn("rank", rank).join(nodes.select("node", "size"), "node").where(F.col("rank") > F.floor(F.col("size") / 40)).select("shingle", "node", "hub")


def _plausible(pairs: DataFrame) -> DataFrame:
    return pairs.where(_could_match()).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.size").alias("size_a"), F.col("y.size").alias("size_b"), _difference().alias("difference")
    )
