"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity
of at least 0.75, found by bottom-k sketches of one hash function.

Each distinct set keeps its 64 smallest shingle hashes. Two sets this similar share more
than half of them, so it is enough to look at the rarer half of each sketch: inverted
lists of those values name the candidates. An estimate from the sketch of the union drops
most false ones and the full sets decide about the rest.

Naming every pair of a list would take the square of its length. Its members are first
compared with one hub each, which joins the copies of one text into one component. Only
members still in different components are then compared with each other: in short lists all
of them, and in long ones by an exact prefix filter over their full sets. No link between
components is lost.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from logfold.llm.components import connected_components
from logfold.llm.storage import read_table, stored
from logfold.operators.joins import join_small

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SHINGLE = 5
SKETCH = 64
#: Of 64 sketch values, two sets of similarity 0.75 share 48 on average; fewer than 32 has a chance below 1 in 100,000.
RARER = 33
SHORT_LIST = 32
#: Members that a list's best hub doesn't link are compared with so many of the best ones.
HUBS = 8
#: The estimate of a pair of similarity 0.75 falls below this with a chance below 1 in 100,000.
LEAST_ESTIMATE = 0.5
MIXER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles; fewer words make one."""
    words = WORDS.findall((text or "").translate(LOWER))
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words], np.uint64)
    size = min(SHINGLE, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(hashes) - size + 1 + i]) * MIXER
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def digest(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, the size of its shingle set, the set's digest and its smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([digest(s) for s in sets], pa.binary()),
                 pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))], ["doc_id", "n", "digest", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n long, digest binary, sketch array<long>")


def full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, n and the full shingle set of the given nodes, from their documents' texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([digest(s) for s in sets], pa.binary()),
                                              pa.array(sets, pa.list_(pa.int64()))], ["digest", "shingles"])

    ids = nodes.select(F.coalesce("doc_id", F.lit(-1)).alias("_id")).distinct()
    texts = docs.select("text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"))
    texts = join_small(texts, stored(ids, "ids"), "_id", "left_semi").select("text")
    sets = texts.mapInArrow(read, "digest binary, shingles array<long>").join(nodes, "digest")
    return stored(sets.select("node", "n", "shingles").dropDuplicates(["node"]), "shingle-sets")


def alike(a: str, b: str) -> Column:
    """Whether the sizes of two sets allow a similarity of 0.75."""
    return F.least(a, b) * 4 >= F.greatest(a, b) * 3


def hub_pairs(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of each list's hub and its other members. The hub is the member with the
    most company in all its lists: of many copies of one text, the one changed least. Lists
    that share most members mostly share their hub too, so a group of copies has few pairs."""
    hub = F.max(F.struct("company", "node", "n")).over(Window.partitionBy("value"))
    pairs = lists.select("node", "n", hub.alias("hub")).select("node", "n", F.col("hub.node").alias("b"), F.col("hub.n").alias("n_b"))
    return (pairs.where(F.col("node") != F.col("b")).where(alike("n", "n_b"))
            .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())


def more_hub_pairs(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of a list's members outside its hub's component and its next best hubs."""
    place = F.row_number().over(Window.partitionBy("value").orderBy(F.desc("company"), F.desc("node")))
    placed = stored(lists.withColumn("place", place), "placed")
    hubs = placed.where(F.col("place") <= HUBS).select("value", "place", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "component")))
    first = hubs.where("place = 1").select("value", F.col("component_b").alias("main"))
    outside = placed.join(first, "value").where("component <> main").select("value", "node", "n", "component")
    pairs = outside.join(hubs, "value").where("component <> component_b").where(alike("n", "n_b"))
    return pairs.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()


def pairs_apart(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of a short list's members in different components."""
    one, other = (lists.select("value", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "component"))) for x in "ab")
    pairs = one.join(other, "value").where("node_a < node_b AND component_a <> component_b").where(alike("n_a", "n_b"))
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose similarity, estimated from the sketch of their union, may suffice."""
    for x in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(x), F.col("sketch").alias(f"sketch_{x}")), x)
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b"))
    return pairs.where(F.size(shared) >= F.size(union) * LEAST_ESTIMATE).select("a", "b")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets have a similarity of at least 0.75."""
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")), x)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.where(shared * 100 >= union * 75).select("a", "b")


def apart(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of `members` (node, component) in different components that may be linked.

    Shingles are ranked from the rarest, in each set. Two sets with enough in common share
    one near the front of both, with enough shingles after it. In each shingle's list, only
    members outside its most frequent component are compared with the others."""
    rows = sets.join(members, "node").select("node", "n", "component", F.explode("shingles").alias("value"))
    often = rows.groupBy("value").agg(F.count("*").alias("often"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("often", "value"))
    front = stored(rows.join(often, "value").withColumn("place", place)
                   .where("often > 1 AND (n - place + 1) * 4 >= n * 3"), "rare-shingles")
    main = (front.groupBy("value", "component").count().groupBy("value")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1"))
    one, other = (front.select("value", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "component", "place")))
                  for x in "ab")
    after = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    return (one.join(main, "value").where("component_a <> main").join(other, "value")
            .where("component_a <> component_b").where(after * 7 >= (F.col("n_a") + F.col("n_b")) * 3)
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def inverted_lists(nodes: DataFrame) -> DataFrame:
    """value, node, n, members and company: the lists of each sketch's rarer values."""
    entries = nodes.select("node", "n", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("often")).where("often > 1")
    of_node = Window.partitionBy("node")
    rank = F.row_number().over(of_node.orderBy("often", "value"))
    alone = F.col("kept") - F.count("*").over(of_node)
    # Small sets are kept whole, and those this similar differ in a quarter of the larger one at most.
    rarer = F.when(F.col("n") <= SKETCH * 3 // 4, F.floor(F.col("n") / 4) + 1).otherwise(
        F.least(F.lit(RARER), F.floor(F.col("n") / 3) + 2))
    front = stored(entries.join(shared, "value").withColumn("place", rank + alone)
                   .where(F.col("place") <= rarer)
                   .select("value", "node", "n"), "sketch-lists")
    members = front.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    company = F.sum("members").over(Window.partitionBy("node"))
    return stored(front.join(members, "value").withColumn("company", company), "sketch-lists")


def confirmed(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The links among candidate pairs, from their sketches first and then their full sets."""
    pairs = stored(estimated(pairs, nodes), "pairs")
    touched = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    keys = nodes.select("node", "n", "digest", "doc_id")
    return stored(verified(pairs, full_sets(docs, keys.join(touched, "node"))), "links")


def split_lists(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The lists whose members are in different components, with each member's component."""
    lists = lists.drop("component").join(connected_components(links), "node", "left")
    lists = lists.withColumn("component", F.coalesce("component", "node"))
    split = lists.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return stored(lists.join(split, "value", "left_semi"), "split-lists")


def find_links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """All links (a, b) between nodes, but for some inside a component."""
    lists = inverted_lists(nodes)
    links = confirmed(docs, nodes, hub_pairs(lists))
    lists = split_lists(lists, links)
    links = links.unionByName(confirmed(docs, nodes, more_hub_pairs(lists)))
    lists = split_lists(lists, links)
    links = links.unionByName(confirmed(docs, nodes, pairs_apart(lists.where(F.col("members") <= SHORT_LIST))))
    long = lists.where(F.col("members") > SHORT_LIST)
    if long.isEmpty():
        return links
    members = stored(long.select("node", "component").distinct(), "members")
    sets = full_sets(docs, nodes.select("node", "n", "digest", "doc_id").join(members, "node", "left_semi"))
    return links.unionByName(stored(verified(apart(members, sets), sets), "links"))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id that a chain of links reaches; the document with
    that id is kept. Texts without words are linked with nothing, and null counts as such.
    Rows that repeat an id share its verdict if their texts do; a null id is kept if no
    other document is linked to it. Only doc_id and text are read."""
    rows = stored(sketch_documents(docs), "sketches")
    nodes = stored(rows.where("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.first("sketch").alias("sketch")
    ).withColumn("node", F.monotonically_increasing_id()), "nodes")
    found = connected_components(find_links(docs, nodes))
    named = nodes.select("node", "digest", "doc_id").join(found, "node", "left")
    names = named.groupBy("component").agg(F.min("doc_id").alias("name")).where("component IS NOT NULL")
    named = named.join(names, "component", "left").select("digest", F.coalesce("name", "doc_id").alias("name"))
    component = F.when(F.col("n") > 0, F.col("name")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n", "digest").join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """`docs`, with all columns, without the documents that `find_near_copies` doesn't keep."""
    dropped = find_near_copies(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return join_small(docs, stored(dropped, "dropped"), "doc_id", "left_anti").select(docs.columns)


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return find_near_copies(read_table(spark, folder, "documents"))
