"""Mixing document sources to target weights with a Pfair schedule of source blocks."""

from __future__ import annotations

from collections.abc import Mapping
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Every source is dealt to so many lanes, each with its own running total, so no source is summed in one task.
LANES = 4096


def block_cycle(spark: SparkSession, weights: list[int]) -> DataFrame:
    """One cycle of the schedule: ``(stream, turn, slot)`` for each of the ``sum(weights)`` slots.

    Block ``k`` of a stream with weight ``w`` out of ``total`` may start at slot ``floor(k * total / w)`` and must
    be placed before slot ``ceil((k + 1) * total / w)``. Each slot takes, of the blocks that may start, the one due
    first (ties: the lower stream). This meets every deadline, so at any slot each stream has had its exact share
    to within less than one block. The table has ``sum(weights)`` rows, set by the parameter, not by the data.
    """
    total = sum(weights)
    share = F.array(*(F.lit(w) for w in weights))

    def place(state: Column, slot: Column) -> Column:
        def due(done: Column, stream: Column) -> Column:
            weight = share[stream]
            ready = F.floor(done * total / weight) <= slot
            return F.when(ready & (done < weight), F.struct(F.ceil((done + 1) * total / weight).alias("due"), stream.alias("stream"), done.alias("turn")))

        next_block = F.array_min(F.filter(F.transform(state["done"], due), lambda c: c.isNotNull()))
        return F.struct(
            F.transform(state["done"], lambda done, stream: done + F.when(stream == next_block["stream"], 1).otherwise(0)).alias("done"),
            F.concat(state["slots"], F.array(F.struct(next_block["stream"].alias("stream"), next_block["turn"].alias("turn"), slot.alias("slot")))).alias("slots"),
        )

    start = F.struct(
        F.array(*(F.lit(0) for _ in weights)).alias("done"),
        F.from_json(F.lit("[]"), "array<struct<stream:int,turn:int,slot:int>>").alias("slots"),
    )
    return spark.range(1).select(F.explode(F.aggregate(F.sequence(F.lit(0), F.lit(total - 1)), start, place)["slots"]).alias("s")).select("s.*")


def mix_sources(docs: DataFrame, weights: Mapping[str, int], other: int = 1, block_chars: int = 1 << 20) -> DataFrame:
    """Give every document its place in a mixture that holds each source at its target weight.

    ``weights`` maps a source to a positive whole weight; all other sources, null included, form one more
    stream with weight ``other``. A stream's documents, in hashed order, are cut into blocks of ``block_chars``
    characters, and a document belongs to the block in which it starts (null text: no characters). Adds the struct
    ``mix(slot, start, on_target)``: reading by ``slot``, then ``start``, every prefix of whole slots has each
    stream within one block of its target. Nothing is dropped or repeated: once a stream has run out, the others
    go on in their own proportions, and ``on_target`` is false from there on.
    """
    if other <= 0 or any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive whole numbers")
    names = sorted(weights)
    shares = [weights[n] for n in names] + [other]
    shares = [w // gcd(*shares) for w in shares]
    total = sum(shares)

    stream = F.coalesce(F.array_position(F.array(*(F.lit(n) for n in names)).cast("array<string>"), F.col("source")) - 1, F.lit(-1)).cast("int")
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    rows = docs.select(  # numbered names clash with none below, and columns that the caller drops are never shuffled
        *(F.col(f"`{c}`").alias(f"doc{i}") for i, c in enumerate(docs.columns)),
        chars.alias("chars"), F.when(stream < 0, len(names)).otherwise(stream).alias("stream"), F.xxhash64("doc_id", "source", chars).alias("key"),
    ).withColumn("lane", F.pmod("key", F.lit(LANES)).cast("int"))

    lanes = rows.groupBy("stream", "lane").agg(F.sum("chars").alias("lane_chars"))  # at most LANES rows a stream
    in_order = Window.partitionBy("stream").orderBy("lane")
    weight = F.array(*(F.lit(w) for w in shares))[F.col("stream")]
    lanes = lanes.withColumn("lane_start", F.sum("lane_chars").over(in_order) - F.col("lane_chars")).withColumn(
        "stream_end", F.floor(F.ceil(F.sum("lane_chars").over(Window.partitionBy("stream")) / block_chars) * total / weight)
    ).withColumn("first_end", F.min("stream_end").over(Window.partitionBy()))

    within = Window.partitionBy("stream", "lane").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        rows.withColumn("upto", F.sum("chars").over(within))
        .join(F.broadcast(lanes.select("stream", "lane", "lane_start", "first_end")), ["stream", "lane"])
        .withColumn("start", F.col("lane_start") + F.col("upto") - F.col("chars"))
        .withColumn("block", F.floor(F.col("start") / block_chars))
        .withColumn("turn", F.pmod("block", weight).cast("int"))
    )
    cycle = F.broadcast(block_cycle(docs.sparkSession, shares).withColumnRenamed("slot", "cycle_slot"))
    slot = F.floor(F.col("block") / weight) * total + F.col("cycle_slot")
    return placed.join(cycle, ["stream", "turn"]).select(
        *(F.col(f"doc{i}").alias(c) for i, c in enumerate(docs.columns)), F.struct(slot.alias("slot"), "start", (slot < F.col("first_end")).alias("on_target")).alias("mix")
    )
