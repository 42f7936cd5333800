"""Mix sources to target weights: how often each document is taken, and which output shard gets each copy.

A source's documents lie in the order of a hash, cut into blocks of equal hash ranges. The mix takes blocks in
that order, as often as the source's target asks for. How many blocks of each source go to which shard is
drawn by a splitting tree: a node hands half of its blocks to its left child, drawn without replacement
from its blocks of all sources (a multivariate hypergeometric draw), and the rest to the right one. So every
shard is a random sample of the whole mix, quotas add up exactly, and no block is dealt out twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodex.llm.tables import small_side

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 20_000
SHARD_WORDS = 10_000_000

BLANK = r"\\x20\\x09-\\x0D"


def word_count(text: str) -> Column:
    """Number of words that white space separates; 0 for null."""
    return F.coalesce(F.expr(f"regexp_count({text}, '[^{BLANK}]+')"), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Share the sum of all sizes among sources by weight, none above `most_repeats` times its size.

    `sizes` has source and source_size. Sources in code point order, null last, take the weights in turn. What a
    full source can't take is shared by weight among the others. Adds number (from 0) and target.
    """
    shares = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    numbered = (sizes.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                .withColumn("weight", shares).withColumn("most", F.col("source_size") * float(most_repeats)))
    # sources fill up in the order of room per weight; once one doesn't, none of the later ones does
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "number")
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    filled = numbered.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return filled.select("source", "source_size", "number", F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight")).alias("target"))


def _left_quotas(seed: int) -> str:
    """SQL for the left child's blocks of each source, given a node's `quotas`.

    Source by source, the number is drawn from the hypergeometric distribution given what is left to draw. Its
    probabilities follow from one another, so one pass adds them up around the mode and a second one stops
    at a uniform random number's share of the sum; beyond eight standard deviations they don't count.
    """
    ratio = "((own - k) * (draws - k)) / ((k + 1D) * (total - own - draws + k + 1D))"
    share = f"(pmod(xxhash64({seed}, node, i), 9007199254740992L) / 9007199254740992D)"
    within = "sqrt(draws * (own / total) * (1 - own / total) * (total - draws) / greatest(total - 1, 1D)) * 8 + 4"
    mode = "floor((draws + 1) * (own + 1) / (total + 2))"
    number = f"""element_at(transform(array(struct(greatest(0D, draws - total + own, {mode} - floor({within})) as low, least(own, draws, {mode} + floor({within})) as high)), b ->
        aggregate(sequence(cast(b.low as bigint), cast(b.high as bigint)),
            struct(1D as p, 0D as passed, cast(b.low as double) as pick,
                   {share} * aggregate(sequence(cast(b.low as bigint), cast(b.high as bigint)), struct(1D as p, 0D as sum), (a, k) -> struct(a.p * {ratio} as p, a.sum + a.p as sum), a -> a.sum) as goal),
            (a, k) -> struct(a.p * {ratio} as p, a.passed + a.p as passed, if(a.passed <= a.goal, cast(k as double), a.pick) as pick, a.goal as goal),
            a -> a.pick)), 1)"""
    for name, value in (("own", "quotas[i]"), ("draws", "s.draws"), ("total", "s.total")):
        number = number.replace(name, f"cast({value} as double)")
    start = "aggregate(quotas, 0L, (a, q) -> a + q)"
    return f"""aggregate(sequence(0, size(quotas) - 1),
        struct(({start} + node % 2) div 2 as draws, {start} as total, cast(array() as array<bigint>) as taken),
        (s, i) -> element_at(transform(array(cast(if(s.total = 0, 0D, {number}) as bigint)), x ->
            struct(s.draws - x as draws, s.total - quotas[i] as total, array_append(s.taken, x) as taken)), 1),
        s -> s.taken)"""


def shard_quotas(quotas: DataFrame, levels: int, seed: int = 0) -> DataFrame:
    """Split one row of `quotas` (blocks of each source, an array) among 2**levels shards: shard, quotas."""
    nodes = quotas.select(F.lit(0).cast("long").alias("node"), "quotas")
    for level in range(levels):
        left = nodes.withColumn("taken", F.expr(_left_quotas(seed + level)))
        nodes = left.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("taken").alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.zip_with("quotas", "taken", lambda q, t: q - t).alias("quotas")))).alias("child")).select("child.*")
        if level % 4 == 3:
            nodes = nodes.repartition(1 << min(level + 1, 10), "node").checkpoint()
    return nodes.withColumnRenamed("node", "shard")


def mix(docs: DataFrame, *, id_column: str = "doc_id", source_column: str = "source", size_column: str = "size",
        weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """Add source_size, target, taken and draws to each document, which has its size in words.

    `draws` lists the copies that the mix takes: the shard and the number of words, less than the document's size
    only for the one document of a source at which its target is reached. `taken` is their sum. Documents
    without words are never taken. A null source is a source of its own; rows that repeat an id are taken
    alike. Equal seeds give equal mixes.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 1)  # 63 bits, of which 16 number the range
    narrow = docs.select(F.col(source_column).cast("string").alias("source"), F.col(size_column).alias("size"), place.alias("place"), F.shiftright(place, 47).alias("range"))
    ranges = narrow.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    goal, size = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    targets = targets.withColumn("passes", F.floor(goal / size)).withColumn("rest", goal - F.col("passes") * F.col("source_size")).checkpoint()
    total, sources = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.count("*")).first()

    # the last pass over a source ends in one range, and there at one document
    named = targets.where("rest > 0").select(F.col("source").alias("__source"), "number", "rest")
    running = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    ends = (ranges.withColumn("before", running - F.col("words")).join(named, F.col("source").eqNullSafe(F.col("__source")))
            .where("before < rest and rest <= before + words")
            .select("__source", F.col("range").alias("__range"), "number", (F.col("rest") - F.col("before")).alias("rest")))
    inside = narrow.join(small_side(ends, 100), F.col("source").eqNullSafe(F.col("__source")) & (F.col("range") == F.col("__range")))
    inside = inside.groupBy("number", "rest", "place").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("number").orderBy("place"))
    ends = (inside.withColumn("before", running - F.col("words")).where("before < rest and rest <= before + words")
            .select("number", F.col("place").alias("end"), ((F.col("rest") - F.col("before")) / F.col("words")).alias("part")))
    plan = targets.join(ends, "number", "left").withColumn("end", F.coalesce("end", F.lit(-1))).checkpoint()

    bits = min(16, max(0, math.ceil(math.log2(max(1, total / BLOCK_WORDS / max(sources, 1))))))
    levels = min(14, max(0, math.ceil(math.log2(max(1, total / SHARD_WORDS)))))
    blocks = F.col("passes") * (1 << bits) + F.when(F.col("end") >= 0, F.shiftright("end", 63 - bits) + 1).otherwise(0)
    quotas = plan.agg(F.transform(F.sort_array(F.collect_list(F.struct("number", blocks.cast("long").alias("blocks")))), lambda s: s["blocks"]).alias("quotas")).where("size(quotas) > 0")
    shards = shard_quotas(quotas, levels, seed).select("shard", F.posexplode("quotas").alias("number", "blocks"))
    until = F.sum("blocks").over(Window.partitionBy("number").orderBy("shard"))
    dealt = (shards.withColumn("until", until).where("blocks > 0").select("number", "shard", F.explode(F.sequence(F.col("until") - F.col("blocks"), F.col("until") - 1)).alias("draw"))
             .select(F.col("number").alias("__number"), (F.col("draw") % (1 << bits)).alias("__block"), F.struct(F.floor(F.col("draw") / (1 << bits)).alias("pass"), "shard").alias("draw"))
             .groupBy("__number", "__block").agg(F.sort_array(F.collect_list("draw")).alias("__shards")).checkpoint())

    plan = plan.select(F.col("source").alias("__source"), F.struct("number", "source_size", "target", "passes", "end", "part").alias("__plan"))
    placed = docs.drop("source_size", "target", "taken", "draws").withColumn("__place", place)
    placed = (placed.join(small_side(plan, 200), placed[source_column].cast("string").eqNullSafe(F.col("__source")), "left")
              .withColumn("__number", F.col("__plan.number")).withColumn("__block", F.shiftright("__place", 63 - bits)))
    words = F.expr(f"""transform(__shards, s -> struct(s.shard as shard, cast(case
        when s.pass < __plan.passes or __place < __plan.end then {size_column}
        when __place = __plan.end then round({size_column} * __plan.part) else 0 end as bigint) as words))""")
    drawn = placed.join(small_side(dealt, 100), ["__number", "__block"], "left").withColumn("draws", F.filter(F.coalesce(words, F.array()), lambda d: d["words"] > 0))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return drawn.select(*placed.drop("__source", "__plan", "__place", "__number", "__block").columns, F.col("__plan.source_size").alias("source_size"),
                        F.col("__plan.target").alias("target"), taken.alias("taken"), "draws")


def mixed_documents(docs: DataFrame, *, text_column: str = "text", id_column: str = "doc_id", source_column: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: a row for each copy taken, with the columns of `docs`, shard by shard in random order.

    Documents stay whole: the one at which a source's target is reached is taken if the mix asks for half of it or more.
    """
    rows = docs.select(F.col(id_column).alias("__id"), F.col(source_column).alias("__source_name"), word_count(text_column).alias("__size"), F.struct("*").alias("__row"))
    copies = mix(rows, id_column="__id", source_column="__source_name", size_column="__size", seed=seed).withColumn("__copy", F.explode("draws"))
    order = F.xxhash64(F.lit(seed), "__copy", F.monotonically_increasing_id())
    return (copies.where("2 * __copy.words >= __size").select("__row", F.col("__copy.shard").alias("__shard"), order.alias("__order"))
            .repartition("__shard").sortWithinPartitions("__shard", "__order").select("__row.*"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", F.size("draws").alias("copies"), F.col("draws.shard").alias("shards"))
