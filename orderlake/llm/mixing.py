"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

Every source's documents are shuffled and laid end to end on a line of words, which is cut into
blocks of equal length. The training order is a row of slots: slot ``t`` takes the van der Corput
point of ``t``, and the source in whose share of the cumulative weights the point falls. The slots
of a source are ranked, and rank ``r`` takes the source's block ``r``; after the last block the
source is read again from its start. Any stretch of the schedule therefore holds the sources close
to their weights. All steps are DataFrame expressions; no source is ever gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderlake.llm import storage

WEIGHT_CYCLE = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 256
WORD = r"[^\x20\x09-\x0D]+"

# Shuffled documents of a source, and slots of the schedule, are numbered in this many and this
# large parts, so that the running sum of a hot source is spread over many tasks.
SHUFFLE_BITS = 10
SLOTS_PER_PART = 1 << 16
WEIGHT_CELLS = 4096
SLOT_BITS = 50


@dataclass(frozen=True)
class Mix:
    """``sizes``: a row per document with its words, its place on its source's line and its target;
    ``schedule``: a row per slot with position, source, block, repeat and words taken."""
    sizes: DataFrame
    schedule: DataFrame
    block_words: int


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``source_no``, ``weight`` and ``target`` to ``(source, source_size)`` rows.

    Sources in code point order, nulls last, weigh 3, 1, 2 and so on. Together they get
    ``MIX_SHARE`` of all words. A target stops at ``MAX_REPEATS`` times its source's size; what is
    left over goes to the other sources by weight. Sources fill up in the order of size over weight,
    so the level at which the rest stand is found by running sums.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, WEIGHT_CYCLE)), (F.col("source_no") % len(WEIGHT_CYCLE) + 1).cast("int"))
    filled = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("full_at", "source_no").rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(MIX_SHARE)
    return (sources.withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight).withColumn("cap", F.lit(float(MAX_REPEATS)) * F.col("source_size"))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", (total - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))) / F.sum("weight").over(rest))
            # The first source, in filling order, that stays below its cap sets the level for all after it.
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(everything)["level"])
            .withColumn("target", F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("weight")), F.col("cap")))
            .drop("cap", "full_at", "level"))


def _lines(docs: DataFrame, block_words: int) -> DataFrame:
    """Size, source figures and first word on the source's shuffled line for every document."""
    shuffled = F.xxhash64(F.lit("mix"), "doc_id")
    sizes = storage.written(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("h", shuffled).withColumn("part", F.shiftright("h", 64 - SHUFFLE_BITS)), "mix-sizes")
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sources = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    parts = (parts.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
             .drop("name", "part_size").withColumnRenamed("source", "name").withColumnRenamed("part", "name_part"))
    inside = Window.partitionBy("source_no", "part").orderBy("h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (sizes.join(parts, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("name_part")))
            .withColumn("start", F.col("part_start") + F.sum("size").over(inside) - F.col("size"))
            .select("doc_id", "source", "size", "source_no", "source_size", "target", "start"))


def _van_der_corput(t: Column) -> Column:
    """The binary digits of ``t`` mirrored behind the point."""
    return F.conv(F.reverse(F.lpad(F.bin(t), SLOT_BITS, "0")), 2, 10).cast("double") / float(1 << SLOT_BITS)


def _schedule(spark: SparkSession, sources: DataFrame, block_words: int) -> DataFrame:
    """A row per slot: ``position, source_no, repeat, block, words``."""
    size, take = F.col("source_size"), F.round("target").cast("long")
    per_read = F.ceil(size / block_words)
    sources = (sources.where("source_size > 0").withColumn("take", take).withColumn("per_read", per_read)
               .withColumn("slots", F.expr("take div source_size") * F.col("per_read")
                           + F.ceil((F.col("take") % size) / block_words)))
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0)).alias("n")).first()["n"]
    ordered = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    high = F.sum("slots").over(ordered) / F.lit(float(max(total, 1)))
    shares = sources.withColumn("high", high).withColumn("low", high - F.col("slots") / F.lit(float(max(total, 1))))
    cells = shares.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * WEIGHT_CELLS), F.floor(F.col("high") * WEIGHT_CELLS))).alias("cell"))
    slots = (spark.range(total).select(F.col("id").alias("position"), _van_der_corput(F.col("id")).alias("point"))
             .withColumn("cell", F.floor(F.col("point") * WEIGHT_CELLS))
             .join(cells, "cell").where("point >= low AND point < high")
             .select("position", "source_no", F.expr(f"position div {SLOTS_PER_PART}").alias("part")))
    slots = storage.written(slots, "mix-slots")
    counts = slots.groupBy("source_no", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    inside = Window.partitionBy("source_no", "part").orderBy("position")
    ranked = slots.join(counts, ["source_no", "part"]).select(
        "position", "source_no", (F.col("before") + F.row_number().over(inside) - 1).alias("rank"))
    # The points miss a source's share by a few slots at most; those slots close the schedule.
    given = counts.groupBy("source_no").agg(F.sum("n").alias("given"))
    late = (sources.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
            .where("given < slots")
            .select(F.lit(total).alias("position"), "source_no",
                    F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank")))
    first_word = F.col("repeat") * size + F.col("block") * block_words
    return (ranked.unionByName(late)
            .join(sources.select("source_no", "source_size", "take", "per_read", "slots"), "source_no")
            .where("rank < slots")
            .withColumn("repeat", F.expr("rank div per_read")).withColumn("block", F.col("rank") % F.col("per_read"))
            .withColumn("words", F.least(F.col("take") - first_word, F.lit(block_words), size - F.col("block") * block_words))
            .select("position", "source_no", "repeat", "block", "words"))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> Mix:
    """Plan the mix of ``docs`` (``doc_id, text, source``).

    Null and empty texts have no words and are never scheduled. A null source is a source of its
    own, the last one. A repeated doc_id is laid down once per row. An empty table gives an empty plan.
    """
    sizes = storage.written(_lines(docs, block_words), "mix-lines")
    sources = sizes.groupBy("source_no").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    return Mix(sizes, storage.written(_schedule(docs.sparkSession, sources, block_words), "mix-schedule"), block_words)


def taken_words(plan: Mix) -> DataFrame:
    """``plan.sizes`` with ``taken``: the words of each document that the schedule reads, repeats counted."""
    b = plan.block_words
    pieces = (plan.sizes.where("size > 0").select(
        "source_no", "start", "size", F.explode(F.sequence(F.expr(f"start div {b}"), F.expr(f"(start + size - 1) div {b}"))).alias("block"))
        .withColumn("from", F.greatest(F.col("start") - F.col("block") * b, F.lit(0)))
        .withColumn("to", F.least(F.col("start") + F.col("size") - F.col("block") * b, F.lit(b))))
    # A block is scheduled at most MAX_REPEATS times: one short row per block keeps the join one to many.
    reads = plan.schedule.groupBy("source_no", "block").agg(F.collect_list("words").alias("reads"))
    taken = F.aggregate("reads", F.lit(0).cast("long"), lambda s, w: s + F.greatest(F.least(w, F.col("to")) - F.col("from"), F.lit(0)))
    per_doc = (pieces.join(reads, ["source_no", "block"]).withColumn("taken", taken)
               .groupBy("source_no", "start").agg(F.sum("taken").alias("taken")))
    return (plan.sizes.withColumn("key", F.when(F.col("size") > 0, F.col("start")))
            .join(per_doc.withColumnRenamed("start", "key"), ["source_no", "key"], "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix reads them, to the nearest whole time."""
    times = (taken_words(mix(docs)).groupBy("doc_id").agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("share"))
             .select(F.col("doc_id").alias("_mixed"), F.floor(F.col("share") + 0.5).cast("int").alias("_times")).where("_times > 0"))
    return (docs.join(times, F.col("doc_id").eqNullSafe(F.col("_mixed")))
            .withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    return taken_words(mix(storage.documents(spark, tables_dir))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
