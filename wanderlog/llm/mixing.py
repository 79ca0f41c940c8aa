"""Mixing the documents of several sources to target weights, with exact, repeatable draws.

Each source gets a target number of words from its weight; no source is used more than
`most` times over. A source is cut into blocks by a hash of doc_id, which is at the same
time a random order of the blocks. Whole passes take every block; the last pass takes
blocks in that order up to the target, and of the block at the target the documents whose
hash comes first, so the words taken differ from the target by one document at most.

The drawn blocks are dealt to output shards by a splitting tree: each node divides its
quota of blocks per source between its two halves by a multivariate hypergeometric draw,
which is what shuffling all blocks would give, without shuffling them. A shard's quota is
then filled with the next blocks of each source, so shards are disjoint, and rows are
shuffled within their shard.

Everything drawn is a hash of keys and a seed: a lost task draws the same again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wanderlog.session import checkpointed

BLOCKS = 256  # per source
SHARDS = 16
BROADCAST_ROWS = 500_000
SEED = 20_011


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source: source_size and target, for rows with source and size.

    Sources in code point order, null last, take the weights in turn, repeating. Together the
    targets make `share` times all sizes. A target stops at `most` times its source's size,
    and what it leaves goes to the others by weight, until none is above its limit.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rate = (F.col("wanted") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("room", F.col("source_size") * F.lit(float(most)))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("rate", rate)
        .withColumn("full", F.col("rate") * F.col("weight") >= F.col("room"))
        .withColumn("rate", F.max(F.when(~F.col("full"), F.col("rate"))).over(everything))
        .select("source", "source_size",
                F.when(F.col("full"), F.col("room")).otherwise(F.col("rate") * F.col("weight")).alias("target"))
    )


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(blocks))


def _place() -> Column:
    """A document's place in the random order of its block."""
    return F.xxhash64("doc_id", F.lit(SEED + 1))


def plan_mix(
    sizes: DataFrame, *, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
    blocks: int = BLOCKS, shards: int = SHARDS,
) -> DataFrame:
    """What to take of each block, for rows with doc_id, source and size (its words).

    One row per source and block: source_size, target, `passes` taken of the whole block,
    `cut` (documents placed at or before it are taken once more, null for none), and `dealt`,
    the output shard of each of these passes in turn.
    """
    placed = sizes.select("source", "size", _block(blocks).alias("block"), _place().alias("place"))
    totals = placed.groupBy("source", "block").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    plan = checkpointed(
        totals.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(F.lit(1)).cast("int"))
        .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")
                    - F.coalesce(F.sum("words").over(so_far), F.lit(0)))
    )
    edge = F.broadcast(  # one block per source at most
        plan.where("left > 0 AND left < words").select(F.col("source").alias("of"), F.col("block").alias("at"), "left"))
    by_place = Window.partitionBy("source").orderBy("place")
    cuts = (
        placed.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        .withColumn("upto", F.sum("size").over(by_place) - F.col("size") / 2)
        .where("upto <= left").groupBy("of", "at").agg(F.max("place").alias("edge_cut"))
    )
    plan = (
        plan.join(cuts, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left")
        .withColumn("more", (F.col("left") > 0) & (F.col("left") >= F.col("words")) & (F.col("words") > 0))
        .select("source", "block", "source_size", "target",
                (F.col("whole") + F.col("more").cast("int")).alias("passes"), F.col("edge_cut").alias("cut"))
    )
    return _deal(checkpointed(plan), shards)


def _deal(plan: DataFrame, shards: int) -> DataFrame:
    """Adds `dealt`, the shard of each pass over each block, by the splitting tree."""
    turns = F.col("passes") + F.col("cut").isNotNull().cast("int")
    drawn = (
        plan.select("source", "block", F.explode(F.when(turns > 0, F.sequence(F.lit(1), turns))).alias("turn"))
        .withColumn("rank", F.row_number().over(
            Window.partitionBy("source").orderBy("turn", F.xxhash64("block", "turn"), "block")) - 1)
    )
    quotas = drawn.groupBy("source").agg(F.count("*").alias("quota"))
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n")).alias("name"), "quota"))).alias("quotas")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    for _ in range((shards - 1).bit_length()):
        nodes = _split(nodes)
    ends = (
        nodes.select("low", F.explode("quotas").alias("q")).select("low", "q.*")
        .withColumn("end", F.sum("quota").over(Window.partitionBy("name").orderBy("low")))
        .groupBy("name").agg(F.array_sort(F.collect_list("end")).alias("ends"))
    )
    name = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n"))
    dealt = (
        drawn.withColumn("name", name).join(ends, "name")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("rank"))))
        .groupBy("name", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "shard"))).alias("dealt"))
        .select("name", F.col("block").alias("at"), F.col("dealt.shard").alias("dealt"))
    )
    return (
        plan.withColumn("name", name)
        .join(dealt.withColumnRenamed("name", "of"), (F.col("name") == F.col("of")) & (F.col("block") == F.col("at")), "left")
        .select("source", "block", "source_size", "target", "passes", "cut", "dealt")
    )


def _split(nodes: DataFrame) -> DataFrame:
    """The two halves of every node of the tree; a node of one shard stays as it is."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["quota"])
    shards = F.col("high") - F.col("low")
    wanted = F.floor(total * (middle - F.col("low")) / shards).cast("long")

    def draw(state: Column, q: Column) -> Column:
        """Blocks of one source among those still wanted, drawn one by one without replacement."""
        urn = F.struct(q["quota"].alias("own"), F.lit(0).cast("long").alias("got"))
        turns = F.when(state["wanted"] > 0, F.sequence(F.lit(1).cast("long"), state["wanted"])).otherwise(
            F.array().cast("array<bigint>"))

        def one(s: Column, turn: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(SEED + 2), F.col("low"), F.col("high"), q["name"], turn), F.lit(1 << 30))
            hit = (chance * (state["total"] - turn + 1) < s["own"] * F.lit(1 << 30)).cast("long")
            return F.struct((s["own"] - hit).alias("own"), (s["got"] + hit).alias("got"))

        got = F.aggregate(turns, urn, one)["got"]
        return F.struct(
            (state["total"] - q["quota"]).alias("total"), (state["wanted"] - got).alias("wanted"),
            F.concat(state["drawn"], F.array(got)).alias("drawn"))

    start = F.struct(total.alias("total"), wanted.alias("wanted"), F.array().cast("array<bigint>").alias("drawn"))
    drawn = F.aggregate("quotas", start, draw)["drawn"]
    first = F.zip_with("quotas", "drawn", lambda q, n: F.struct(q["name"].alias("name"), n.alias("quota")))
    second = F.zip_with("quotas", "drawn", lambda q, n: F.struct(q["name"].alias("name"), (q["quota"] - n).alias("quota")))
    halves = F.array(
        F.struct(F.col("low"), middle.alias("high"), first.alias("quotas")),
        F.struct(middle.alias("low"), F.col("high"), second.alias("quotas")))
    alone = F.array(F.struct("low", "high", "quotas"))
    return checkpointed(
        nodes.withColumn("drawn", F.when(shards > 1, drawn))
        .select(F.explode(F.when(shards > 1, halves).otherwise(alone)).alias("half")).select("half.*"))


def with_plan(docs: DataFrame, plan: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """The documents (doc_id, source and any other columns) with `mix`, what the plan says of each.

    `mix` has source_size, target and `shards`, one shard per copy that the mix takes.
    The plan has one row per source and block; only a plan of up to BROADCAST_ROWS rows is
    sent to all tasks.
    """
    plan = checkpointed(plan)
    named = plan.select(
        F.col("source").alias("plan_source"), F.col("block").alias("plan_block"),
        F.struct("source_size", "target", "passes", "cut", "dealt").alias("mix"))
    if plan.count() <= BROADCAST_ROWS:
        named = F.broadcast(named)
    once_more = F.coalesce(_place() <= F.col("mix.cut"), F.lit(False)).cast("int")
    shards = F.slice(F.coalesce("mix.dealt", F.array().cast("array<int>")), F.lit(1), F.col("mix.passes") + once_more)
    kept = [c for c in docs.columns if c != "mix"]
    return docs.drop("mix").join(
        named, docs["source"].eqNullSafe(F.col("plan_source")) & (_block(blocks) == F.col("plan_block")), "left",
    ).select(*kept, F.struct("mix.source_size", "mix.target", shards.alias("shards")).alias("mix"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix of documents (doc_id, text, source, ...): a row per copy taken, columns unchanged.

    Rows of one shard lie together in random order.
    """
    sizes = checkpointed(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")))
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    taken = with_plan(rows, plan_mix(sizes, **settings), settings.get("blocks", BLOCKS))
    copies = taken.select("doc_id", "row", F.posexplode("mix.shards").alias("turn", "shard"))
    return (
        copies.repartition("shard", F.pmod(F.xxhash64("doc_id", "turn"), F.lit(64)))
        .sortWithinPartitions("shard", F.xxhash64("doc_id", "turn", F.lit(SEED)))
        .select("row.*")
    )
