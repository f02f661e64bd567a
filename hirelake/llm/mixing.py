"""Mixing sources to target weights, by temperature, with DataFrame functions alone.

A source's share of all tokens is raised to an exponent between 1 (as is) and 0
(all alike). The exponent is bisected until the weights' entropy is high enough
or the scarcest source would repeat too often. Each source's documents then take
places in one fixed random order, so every stretch of it holds the sources by their
weights. The order is cut into blocks of equally many tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.tables import bounded, stored

#: Each source's documents are counted in so many bins of their random order.
BINS = 1024
#: Bins of the mixture's order for each block: a block misses its budget by a part of one at each end.
BINS_PER_BLOCK = 64


def mix(docs: DataFrame, source: str = "source", text: str = "text", entropy: float = 0.97, repeats: float = 2.0,
        budget: int | None = None, block_tokens: int = 1 << 20) -> DataFrame:
    """The rows as often as the mixture has them, with a struct ``mix``: tokens, weight (the source's), copy (from 1), block and place.

    ``place`` (0 to 1) orders the mixture, and so the rows of a block. Blocks follow each other in it
    and hold about ``block_tokens`` tokens each.

    The weights' entropy shall reach ``entropy`` of its maximum, but no source
    is repeated over ``repeats`` times as often as the largest. ``budget`` is
    the mixture's number of tokens (words); without it every row is taken once
    at least. A null source counts as the empty name. Texts that are null or without
    words have no tokens: they come along once for each whole copy of their source, and
    a source that has no tokens at all is taken once. Repeated rows count each, with places of their own. A
    column named ``mix`` in the input is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "mix"]
    tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*columns).alias("row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"), tokens.alias("tokens"), F.xxhash64(*columns).alias("hash"))
    rows = _numbered(rows).withColumn("place", _place(F.xxhash64("hash", "number")))
    bins = stored(rows.groupBy("name", F.floor(F.col("place") * BINS).alias("bin")).agg(F.sum("tokens").alias("tokens")))
    plan = bounded(_plan(bins, entropy, repeats, budget))

    rows = rows.join(plan.withColumnRenamed("tokens", "source_tokens"), "name")
    copies = F.col("whole") + F.when(F.col("place") < F.col("cut"), 1).otherwise(0)
    rows = rows.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    partly = F.col("place") * (F.col("copies") - F.col("whole")) / F.col("cut")
    turn = F.col("copy") - 1 + F.when(F.col("copy") > F.col("whole"), partly).otherwise(_place(F.xxhash64("place", "copy")))
    rows = rows.withColumn("at", F.least(turn / F.col("copies"), F.lit(1 - 2.0**-53)))

    total = plan.agg(F.sum(F.col("copies") * F.col("tokens"))).first()[0] or 0
    slots = BINS_PER_BLOCK * max(1, math.ceil(total / block_tokens))
    rows = rows.withColumn("slot", F.floor(F.col("at") * slots))
    filled = stored(_running(rows.groupBy("slot").agg(F.sum("tokens").alias("slot_tokens"))))
    rows = rows.join(bounded(filled), "slot")
    reached = F.col("before") + F.col("slot_tokens") * (F.col("at") * slots - F.col("slot"))
    block = F.floor(reached / block_tokens).cast("long")
    return rows.select("row.*", F.struct("tokens", "weight", "copy", block.alias("block"), F.col("at").alias("place")).alias("mix"))


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows with a number that tells equal ones apart. Only equal rows are brought together, one from each task, and dealt out again."""
    repeated = stored(rows.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1"))
    once = rows.join(bounded(repeated.select("hash")), "hash", "left_anti").withColumn("number", F.lit(0).cast("long"))
    more = rows.join(bounded(repeated), "hash").groupBy("hash").agg(*(F.first(c).alias(c) for c in ("row", "name", "tokens", "times")))
    more = more.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select(*once.columns)
    return once.unionByName(more)


def _running(slots: DataFrame, together: int = 4096) -> DataFrame:
    """The slots with the tokens before each: summed up within groups of neighbouring slots, and over the groups."""
    slots = slots.withColumn("part", F.floor(F.col("slot") / together))
    parts = slots.groupBy("part").agg(F.sum("slot_tokens").alias("part_tokens"))
    parts = parts.withColumn("parts_before", F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens"))
    within = F.sum("slot_tokens").over(Window.partitionBy("part").orderBy("slot")) - F.col("slot_tokens")
    return slots.join(parts, "part").select("slot", "slot_tokens", (within + F.col("parts_before")).alias("before"))


def _place(number: Column) -> Column:
    """A place in [0, 1) for a hash."""
    return F.shiftrightunsigned(number, 11) / float(1 << 53)


def _plan(bins: DataFrame, entropy: float, repeats: float, budget: int | None) -> DataFrame:
    """For each source: tokens, weight, copies (with a fraction), their whole part, and the place up to which rows get another."""
    sources = stored(bins.groupBy("name").agg(F.sum("tokens").alias("tokens")))
    some = sources.where("tokens > 0")
    count, total, least, most = some.agg(F.count("*"), F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    power = _exponent(some, count, total or 1, most / least if count else 1, entropy, repeats)
    raised = F.pow(F.col("tokens") / F.lit(float(total or 1)), F.lit(power))
    summed = some.agg(F.sum(raised)).first()[0] or 1.0
    weight = F.when(F.col("tokens") > 0, raised / summed).otherwise(0.0)
    if budget is None:
        copies = F.pow(F.col("tokens") / F.lit(float(most or 1)), F.lit(power - 1))
    else:
        copies = budget * F.col("weight") / F.col("tokens")
    sources = sources.withColumn("weight", weight).withColumn("copies", F.when(F.col("tokens") > 0, F.round(copies, 9)).otherwise(1.0))
    sources = sources.withColumn("whole", F.floor("copies"))

    # The place up to which the source's bins hold the tokens of the last, partial copy.
    before = F.sum("tokens").over(Window.partitionBy("name").orderBy("bin")) - F.col("tokens")
    placed = bins.withColumn("before", before).join(sources.select("name", ((F.col("copies") - F.col("whole")) * F.col("tokens")).alias("need")), "name")
    cut = (F.col("bin") + (F.col("need") - F.col("before")) / F.col("tokens")) / BINS
    cuts = placed.where("need > before and need <= before + tokens").groupBy("name").agg(F.max(cut).alias("cut"))
    return stored(sources.join(cuts, "name", "left").fillna(0.0, ["cut"]))


def _exponent(sources: DataFrame, count: int, total: int, ratio: float, entropy: float, repeats: float) -> float:
    """The largest exponent at which the weights are even enough or the scarcest source repeats as often as it may."""
    if count < 2:
        return 1.0
    low, high, share = 0.0, 1.0, F.col("tokens") / F.lit(float(total))
    for _ in range(6):  # each pass over the sources settles five bisections
        tried = [low + (high - low) * k / 32 for k in range(1, 32)]
        sums = sources.withColumn("power", F.explode(F.array(*map(F.lit, tried)))).groupBy("power").agg(
            F.sum(F.pow(share, "power")).alias("s"), F.sum(F.pow(share, "power") * F.log(share)).alias("t")).collect()
        even = {r["power"]: math.log(r["s"]) - r["power"] * r["t"] / r["s"] for r in sums}
        done = [p for p in tried if even[p] >= entropy * math.log(count) or ratio ** (1 - p) >= repeats]
        low = max(done, default=low)
        high = min((p for p in tried if p > low), default=high)
    return low if low > 0 else 0.0
