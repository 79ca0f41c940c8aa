"""Near-copies among embeddings, found with a neighbour graph that improves itself.

Every vector starts with the nearest vectors of a few random orderings. Then, round by
round, vectors that list a common neighbour are compared with each other: neighbours of
neighbours are likely neighbours (NN-descent). Linked vectors then form groups.

A list that is full of near-copies says nothing about the copies beyond it. So the search is
repeated with lists that hold only vectors outside a vector's own group, and groups with a
link between them are merged, until a search finds no such link. Then samples of vectors are
compared with all others to measure which share of a vector's true links lies within its
group. Vectors of large groups are sampled apart from all others, as they have most links and
would hide what small groups miss. While either recall is below the wanted one, the search
goes on with new orderings.

In the end the groups are compared in blocks that return counts, which makes the number of
links within a group exact without writing its pairs down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlog.llm.components import connected_components
from wanderlog.session import checkpointed

NEIGHBOURS = 12
ORDERINGS = 4
ROUNDS = 2
AUDITED = 2048  # vectors of large groups, and as many others
LARGE_GROUP = 32
RECALL = 0.98
MOST_FRUITLESS = 8  # searches in a row without a new link, while the recall is too low
BLOCK = 256
GROUP_BLOCK = 1024
FOUND = "node long, other long, cosine double"


def usable(vector: Column, label: Column) -> Column:
    """Whether a vector can have links: a label, finite components only, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(
    ids: np.ndarray, labels: np.ndarray, groups: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """The k most similar vectors of the same label and another group for each vector of a block.

    Returns node, other and cosine.
    """
    k = min(k, len(ids) - 1)
    if k < 1:
        return ids[:0], ids[:0], np.zeros(0)
    cosine = rows @ rows.T
    cosine[(labels[:, None] != labels[None, :]) | (groups[:, None] == groups[None, :])] = -2
    best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    near = np.take_along_axis(cosine, best, axis=1).ravel()
    fits = near > -2
    return np.repeat(ids, k)[fits], ids[best].ravel()[fits], near[fits]


def _compare(batch: pd.DataFrame, cuts: np.ndarray, k: int) -> pd.DataFrame:
    """Neighbours within each block of a batch; block i holds the rows from cuts[i] to cuts[i + 1]."""
    ids, labels, groups = (batch[name].to_numpy() for name in ("node", "label", "component"))
    rows = units(batch["embedding"])
    found = [_nearest(ids[a:b], labels[a:b], groups[a:b], rows[a:b], k) for a, b in zip(cuts, cuts[1:])]
    return pd.DataFrame({name: np.concatenate([f[i] for f in found]) for i, name in enumerate(("node", "other", "cosine"))})


def _in_order(vectors: DataFrame, seed: int, k: int) -> DataFrame:
    """Neighbours within blocks of vectors that follow each other in a random ordering."""

    @F.pandas_udf("long")
    def code(embedding: pd.Series) -> pd.Series:
        if not len(embedding):
            return pd.Series([], dtype="int64")
        rows = units(embedding)
        planes = np.random.default_rng(seed).standard_normal((rows.shape[1], 30))
        return pd.Series((rows @ planes > 0) @ (1 << np.arange(30)[::-1]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _compare(batch, np.append(np.arange(0, len(batch), BLOCK), len(batch)), k)

    coded = vectors.withColumn("code", code("embedding"))
    return (coded.repartitionByRange("label", "code", "node").sortWithinPartitions("label", "code", "node")
            .select("node", "label", "component", "embedding").mapInPandas(compare, FOUND))


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each node's k nearest: node and near, a list of (cosine, other)."""
    return found.groupBy("node").agg(
        F.slice(F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False), 1, k).alias("near"))


def _refine(vectors: DataFrame, graph: DataFrame, turn: int, k: int) -> DataFrame:
    """One round: vectors that list the same neighbour are compared, in blocks of bounded size."""
    listed = graph.select("node", F.explode("near.other").alias("hub"))
    listed = listed.unionByName(graph.select("node", F.col("node").alias("hub")))
    hubs = listed.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = listed.join(hubs, "hub").select(
        "node", "hub", F.pmod(F.xxhash64("node", F.lit(turn)), F.col("parts")).alias("part"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # a block cut by the end of a batch is compared in two pieces
            if len(batch):
                keys = batch[["hub", "part"]].to_numpy()
                changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
                yield _compare(batch, np.concatenate([[0], changes, [len(batch)]]), max(3, k // 3))

    found = (blocks.join(vectors, "node").repartition("hub", "part").sortWithinPartitions("hub", "part")
             .select("hub", "part", "node", "label", "component", "embedding").mapInPandas(compare, FOUND))
    return _best(found.unionByName(graph.select("node", F.inline("near")).select("node", "other", "cosine")), k)


def _between(graph: DataFrame, groups: DataFrame) -> DataFrame:
    """The graph's pairs whose ends lie in two groups: node, other, cosine, group_a and group_b."""
    of = groups.select("node", F.col("component").alias("group_a"))
    to = groups.select(F.col("node").alias("other"), F.col("component").alias("group_b"))
    pairs = graph.select("node", F.inline("near")).join(of, "node").join(to, "other")
    return pairs.where("group_a <> group_b").select("node", "other", "cosine", "group_a", "group_b")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after merging those that the links (group_a, group_b) connect."""
    into = connected_components(links).select(F.col("node").alias("old"), F.col("component").alias("new"))
    return checkpointed(groups.join(into, F.col("component") == F.col("old"), "left").select(
        "node", F.coalesce("new", "component").alias("component")))


def _groups(vectors: DataFrame, least: float, k: int) -> DataFrame:
    """Each vector's group, named by its smallest node: node and component."""
    groups = checkpointed(vectors.select("node", F.col("node").alias("component")))
    graph, search, fruitless = None, 0, 0
    while True:
        placed = vectors.join(groups, "node")
        starts = _in_order(placed, ORDERINGS * search, k)
        for seed in range(1, ORDERINGS):
            starts = starts.unionByName(_in_order(placed, ORDERINGS * search + seed, k))
        if graph is not None:
            starts = starts.unionByName(_between(graph, groups).select("node", "other", "cosine"))
        graph = checkpointed(_best(starts, k))
        for turn in range(ROUNDS):
            graph = checkpointed(_refine(placed, graph, ROUNDS * search + turn, k))
        search += 1
        links = checkpointed(_between(graph, groups).where(F.col("cosine") >= least).select("group_a", "group_b"))
        if not links.isEmpty():
            groups, fruitless = _merged(groups, links), 0
            continue
        recall = _audit(vectors, groups, least, search)
        if min(recall.values()) >= RECALL:
            return groups
        fruitless += 1
        if fruitless == MOST_FRUITLESS:
            raise RuntimeError(f"share of links found in {search} searches: {recall}; wanted: {RECALL}")


def _audit(vectors: DataFrame, groups: DataFrame, least: float, search: int = 0) -> dict[str, float]:
    """Mean share of a vector's true links that lie within its group, for large groups and the others.

    Only vectors with a true link count; without any, the share is 1. Each search has its own samples.
    """
    sizes = groups.groupBy("component").agg((F.count("*") >= LARGE_GROUP).alias("large"))
    placed = vectors.join(groups, "node")
    sized = placed.join(sizes, "component")
    order = F.xxhash64("node", F.lit(search))
    sample = pd.concat([sized.where(kind).orderBy(order, "node").limit(AUDITED).toPandas()
                        for kind in (F.col("large"), ~F.col("large"))], ignore_index=True)
    if sample.empty:
        return {"large groups": 1.0, "other vectors": 1.0}
    ids, labels, own = (sample[name].to_numpy() for name in ("node", "label", "component"))
    rows = units(sample["embedding"])

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        true, met = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            for low in range(0, len(batch), GROUP_BLOCK):
                part = batch[low : low + GROUP_BLOCK]
                linked = rows @ units(part["embedding"]).T >= least
                linked &= labels[:, None] == part["label"].to_numpy()
                linked &= ids[:, None] != part["node"].to_numpy()
                true += linked.sum(axis=1)
                met += (linked & (own[:, None] == part["component"].to_numpy())).sum(axis=1)
        seen = np.flatnonzero(true)
        yield pd.DataFrame({"at": seen, "true": true[seen], "met": met[seen]})

    counts = (placed.mapInPandas(links, "at long, true long, met long")
              .groupBy("at").agg(F.sum("true").alias("true"), F.sum("met").alias("met")).toPandas())
    share = (counts["met"] / counts["true"]).to_numpy()
    large = sample["large"].to_numpy(bool)[counts["at"].to_numpy(np.int64)]
    return {name: float(share[kind].mean()) if kind.any() else 1.0
            for name, kind in (("large groups", large), ("other vectors", ~large))}


def _links_within(groups: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Exact number of links of each member of a group, counting each vector's copies."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("size")).where("size > 1").select(
        "component", F.ceil(F.col("size") / GROUP_BLOCK).cast("int").alias("parts"))
    members = groups.join(sizes, "component").join(vectors, "node").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    meetings = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "component", "node", "copies", "embedding", "own",
        F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))

    def count(part: pd.DataFrame) -> pd.DataFrame:
        low, high = part["low"].iloc[0], part["high"].iloc[0]
        rows, own, copies = units(part["embedding"]), part["own"].to_numpy(), part["copies"].to_numpy()
        linked = rows @ rows.T >= least
        np.fill_diagonal(linked, False)
        if low != high:  # links within one block are counted where it meets itself
            linked &= own[:, None] != own[None, :]
        return pd.DataFrame({"node": part["node"], "n": linked @ copies})

    return (meetings.groupBy("component", "low", "high").applyInPandas(count, "node long, n long")
            .groupBy("node").agg(F.sum("n").alias("n")))


def _of_one_length(table: DataFrame) -> DataFrame:
    """The table with zeros after its shorter embeddings."""
    size = F.size("embedding")
    shortest, longest = table.agg(F.min(size), F.max(size)).first()
    if shortest == longest:
        return table
    zero = F.lit(0).cast(table.schema["embedding"].dataType.elementType)
    return table.withColumn("embedding", F.concat("embedding", F.array_repeat(zero, F.lit(longest) - size)))


def similar_vectors(table: DataFrame, *, least: float = 0.93, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (smallest vec_id reachable by links) and kept.

    table has vec_id (unique, not null), embedding and label. Two vectors are linked if their
    labels are equal and their cosine is at least `least`. Vectors that are null, empty, zero
    or hold null or non-finite components, and rows without a label, have no links. A vector that is
    shorter than others is compared as if zeros followed. Equal vectors are searched once and
    counted each.
    """
    table = table.select("vec_id", "embedding", "label")
    fit = _of_one_length(table.where(usable(F.col("embedding"), F.col("label"))))
    copies = fit.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    vectors = checkpointed(copies.select("node", "label", "embedding", "copies"))
    groups = _groups(vectors.drop("copies"), least, neighbours)
    counts = _links_within(groups, vectors.drop("label"), least)
    known = vectors.join(groups, "node").join(counts, "node", "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"), "node", "copies",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("component").alias("component_id"))
    linked = fit.join(known, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding")))
    alone = table.where(~usable(F.col("embedding"), F.col("label"))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
