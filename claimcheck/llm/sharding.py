"""Shards of equal size from a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of hash values.  A row belongs to
the arc where the hash of its id falls, and so to that arc's shard.  No shard
takes more than its share of the rows: what a full one can't take continues
clockwise to the next shard with room.  Rows move only where a share is
exceeded, so a changed number of shards moves few of them.

All steps are DataFrame or SQL functions.  Rows are counted by arc and cell
first; the walk round the ring sees only those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from claimcheck.session import materialize

SHARDS = 8
VIRTUAL_NODES = 32
#: The least number of arcs, and the hash bits by which they can be split further.
ARCS = 1024
SPLIT_BITS = 20
CELLS = 32


def split_bits(shards: int, nodes: int) -> int:
    """How often the arcs are halved, so that there is one at least for each virtual node."""
    return min(SPLIT_BITS, max(0, (shards * nodes - 1) // ARCS).bit_length())


def arc_of(value: Column, bits: int) -> Column:
    """Number of the equally long arc in which a hash value falls.

    A further bit halves every arc and leaves the order on the ring as it was.
    """
    within = F.shiftright(F.pmod(F.shiftright(value, 10), F.lit(1 << SPLIT_BITS)), SPLIT_BITS - bits)
    return (F.pmod(value, F.lit(ARCS)) * (1 << bits) + within).cast("int")


def ring(spark: SparkSession, shards: int, nodes: int) -> DataFrame:
    """(arc, shard): the shard of the next virtual node clockwise from each arc.

    A further shard takes over some of the arcs and leaves the others as they
    were.
    """
    bits = split_bits(shards, nodes)
    place = F.xxhash64("shard", "node")
    placed = (spark.range(shards * nodes)
              .select((F.col("id") % shards).cast("int").alias("shard"), F.expr("id div %d" % shards).alias("node"))
              .groupBy(arc_of(place, bits).cast("bigint").alias("id")).agg(F.min_by("shard", place).alias("shard")))
    clockwise = Window.orderBy("id")
    return (spark.range(ARCS << bits).join(placed, "id", "left")
            .select(F.col("id").cast("int").alias("arc"), F.coalesce(
                F.first("shard", True).over(clockwise.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
                F.first("shard", True).over(clockwise.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
                .alias("shard")))


def _walk(loads: DataFrame, shards: int) -> DataFrame:
    """(arc, first, shard): from which row of the arc on the shard takes over.

    ``loads`` has one row for each arc (arc, shard, rows).  First every arc
    gives its own shard what still fits into the shard's share, in the order
    of the ring.  The rest queues up and is walked round the ring twice; each
    virtual node that it passes takes what its shard has room for, first come
    first served.  Two rounds are enough, as the second passes every shard
    on the ring with the whole rest in the queue.  Shards whose virtual nodes
    all lost their arc to others come last and take what is left.
    """
    def share_of(total: Column) -> Column:
        return F.floor(total / shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)

    before = F.coalesce(F.sum("rows").over(
        Window.partitionBy("shard").orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = (loads.withColumn("share", share_of(F.sum("rows").over(Window.partitionBy())))
           .withColumn("kept", F.greatest(F.lit(0), F.least("rows", F.col("share") - before)))
           .withColumn("rest", F.col("rows") - F.col("kept")))
    room = (loads.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
            .join(own.groupBy("shard").agg(F.sum("kept").alias("kept")), "shard", "left")
            .crossJoin(own.agg(F.sum("rows").alias("total")))
            .select("shard", (share_of(F.col("total")) - F.coalesce("kept", F.lit(0))).alias("room")))
    queued = own.agg(F.sort_array(F.collect_list(F.struct("arc", "shard", "rest"))).alias("ring"))
    rooms = room.agg(F.transform(F.sort_array(F.collect_list(F.struct("shard", "room"))),
                                 lambda x: x["room"]).alias("rooms"))
    start = "named_struct('waiting', 0L, 'rooms', rooms, 'taken', cast(array() as array<bigint>))"
    take = "least(s.waiting + x.rest, s.rooms[x.shard])"
    step = (f"named_struct('waiting', s.waiting + x.rest - {take}, "
            f"'rooms', transform(s.rooms, (r, i) -> if(i = x.shard, r - {take}, r)), "
            f"'taken', s.taken || array({take}))")
    takers = (queued.crossJoin(rooms)
              .withColumn("stops", F.expr("ring || transform(ring, x -> named_struct("
                                          "'arc', x.arc, 'shard', x.shard, 'rest', 0L)) || "
                                          f"transform(sequence(0, {shards - 1}), x -> named_struct("
                                          "'arc', -1, 'shard', x, 'rest', 0L))"))
              .withColumn("taken", F.expr(f"aggregate(stops, {start}, (s, x) -> {step}).taken"))
              .select(F.posexplode(F.arrays_zip("stops", "taken")).alias("at", "stop"))
              .select("at", F.col("stop.stops.shard").alias("shard"), F.col("stop.taken").alias("taken")))
    upto = Window.orderBy("at")
    takers = (takers.filter("taken > 0").withColumn("high", F.sum("taken").over(upto))
              .select("shard", "high", (F.col("high") - F.col("taken")).alias("low")))
    queue = (own.filter("rest > 0").withColumn("until", F.sum("rest").over(Window.orderBy("arc")))
             .select("arc", "kept", "until", (F.col("until") - F.col("rest")).alias("since")))
    moved = (queue.join(takers, (F.col("low") < F.col("until")) & (F.col("since") < F.col("high")))
             .select("arc", (F.col("kept") + F.greatest("low", "since") - F.col("since")).alias("first"), "shard"))
    return (own.filter("kept > 0").select("arc", F.lit(0).cast("bigint").alias("first"), "shard")
            .unionByName(moved))


def assign_shards(docs: DataFrame, shards: int = SHARDS, nodes: int = VIRTUAL_NODES,
                  cells: int = CELLS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of ``docs``.

    Counts of the shards differ by at most one, and slots count from 0 without
    gaps in every shard.  size is the text's length in bytes plus 1 (1 for a
    null text), text_crc32 that of the text (of the empty one for null).  Rows
    alike in all three are counted as one until the end, so thousands of
    copies or one id with a third of all rows meet in no task.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    order = ["hash", "doc_id", "size", "text_crc32"]
    counted = materialize(
        docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
                    F.crc32(text).alias("text_crc32"))
        .groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("n"))
        .withColumn("arc", F.coalesce(arc_of(F.xxhash64(F.col("doc_id").cast("string")), split_bits(shards, nodes)), F.lit(0)))
        .withColumn("hash", F.xxhash64("doc_id", "size", "text_crc32"))
        .withColumn("cell", F.pmod(F.shiftright("hash", 20), F.lit(cells)).cast("int")))
    held = counted.groupBy("arc", "cell").agg(F.sum("n").alias("rows"))
    ahead = (held.withColumn("until", F.sum("rows").over(Window.partitionBy("arc").orderBy("cell")))
             .select("arc", "cell", (F.col("until") - F.col("rows")).alias("ahead")))
    loads = (ring(docs.sparkSession, shards, nodes)
             .join(held.groupBy("arc").agg(F.sum("rows").alias("rows")), "arc", "left")
             .fillna(0, ["rows"]))
    parts = _walk(loads, shards).join(loads.select("arc", "rows"), "arc")
    parts = parts.withColumn("last", F.coalesce(
        F.lead("first").over(Window.partitionBy("arc").orderBy("first")), F.col("rows")))
    filled = F.sum(F.col("last") - F.col("first")).over(Window.partitionBy("shard").orderBy("arc", "first"))
    parts = (parts.withColumn("base", filled - (F.col("last") - F.col("first")))
             .groupBy("arc").agg(F.collect_list(F.struct("first", "last", "shard", "base")).alias("parts")))
    upto = Window.partitionBy("arc", "cell").orderBy(*order)
    placed = (counted.withColumn("until", F.sum("n").over(upto))
              .join(F.broadcast(ahead), ["arc", "cell"]).join(F.broadcast(parts), "arc")
              .withColumn("from", F.col("ahead") + F.col("until") - F.col("n"))
              .withColumn("to", F.col("ahead") + F.col("until")))
    return (placed.select("doc_id", "size", "text_crc32", "from", "to", F.explode("parts").alias("part"))
            .filter((F.col("part.first") < F.col("to")) & (F.col("from") < F.col("part.last")))
            .select("doc_id", "size", "text_crc32", F.col("part.shard").alias("shard"),
                    F.explode(F.sequence(F.greatest("from", "part.first"),
                                         F.least("to", "part.last") - 1)).alias("row"),
                    (F.col("part.base") - F.col("part.first")).alias("shift"))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") + F.col("shift")).alias("slot")))


def shard_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; counts of the shards differ by at most one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return (assign_shards(docs).withColumn("law", F.lit("rows"))
            .withColumn("grown_shard", F.lit(None).cast(T.IntegerType()))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
