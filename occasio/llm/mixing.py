"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight
(Efraimidis and Spirakis); taking documents in key order until a source's
word budget is filled is a weighted sample.  A budget above a source's size
first takes whole passes over the source, then fills the rest in key order.
All steps are DataFrame expressions, aggregates and windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occasio.llm.common import WORD, staged, table

#: Keys are cut to 40 bits and narrowed down 10 bits at a time.
KEY_BITS, STEP_BITS = 40, 10


def text_quality(text: Column) -> Column:
    """A weight from 0.5 to 1.5: one half plus the share of characters that aren't digits or symbols."""
    plain = F.length(F.translate(text, "0123456789#$%&*|<>{}[]=_~^\\/@", ""))
    return F.lit(0.5) + F.coalesce(F.try_divide(plain, F.length(text)), F.lit(0.0))


def sampling_key(doc_id: Column, weight: Column, seed: int = 0) -> Column:
    """Exponential key over weight as a 40-bit integer, in the order of the key.

    The uniform draw is a hash of the id, so reruns and retried tasks agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(1)) / F.lit(float(1 << 53))
    return F.least(F.floor((1 - F.exp(F.ln(uniform) / weight)) * float(1 << KEY_BITS)), F.lit((1 << KEY_BITS) - 1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Word budget ``target`` of every row of ``sizes`` (``source``, ``source_size``; one row a source).

    Sources in code point order, null last, take ``weights`` in turn and
    split ``share`` times all words in proportion.  No target exceeds
    ``most`` times its source's size; what that leaves over is shared again
    by weight.  The fixed point of that has one level: sources whose cap per
    weight is below it are capped, the others get level times weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    caps = (sizes.withColumn("weight", turn.cast("double"))
            .withColumn("cap", F.col("source_size") * F.lit(float(most))).withColumn("ratio", F.col("cap") / F.col("weight")))
    up, every = Window.orderBy("ratio").rangeBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    total = F.least(F.sum("source_size").over(every) * F.lit(float(share)), F.sum("cap").over(every))
    caps = caps.withColumn("total", total).withColumn(
        "level", F.try_divide(F.col("total") - F.sum("cap").over(up), F.sum("weight").over(every) - F.sum("weight").over(up)))
    # The level with the sources up to this ratio capped; right where it doesn't cap them all again.
    fits = F.when(F.col("level") >= F.col("ratio"), F.struct("ratio", "level"))
    first = F.col("total") / F.sum("weight").over(every)
    level = F.greatest(F.coalesce(F.max(fits).over(every)["level"], first), first)
    return caps.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def _cuts(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes (``epochs``) and the last key (``cut``) of the partial pass after them.

    The running sum of words in key order is found coarse to fine: sums per
    key range locate the range in which the budget ends, and only that is
    looked into.  So no source is ever sorted as a whole.
    """
    ratio = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    state = staged(targets.withColumn("epochs", ratio.cast("long"))
                   .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
                   .withColumn("prefix", F.lit(0).cast("long")), "mix_0")
    for step in range(1, KEY_BITS // STEP_BITS + 1):
        shift = KEY_BITS - STEP_BITS * step
        inside = facts.join(state, facts["source"].eqNullSafe(state["source"]) & (
            F.shiftright(facts["key"], shift + STEP_BITS) == state["prefix"])).select(
            state["source"], F.shiftright("key", shift).alias("part"), "size", "rest")
        parts = inside.groupBy("source", "part", "rest").agg(F.sum("size").alias("words"))
        run = Window.partitionBy("source").orderBy("part")
        before = F.sum("words").over(run) - F.col("words")
        last = F.max(F.when(F.col("before") <= F.col("rest"), F.struct("part", "before")))
        found = (parts.withColumn("before", before).groupBy("source").agg(last.alias("last"))
                 .select(F.col("source").alias("s"), "last"))
        state = staged(state.join(found, state["source"].eqNullSafe(found["s"]), "left").select(
            "source", "source_size", "target", "epochs",
            (F.col("rest") - F.coalesce("last.before", F.lit(0))).alias("rest"),
            F.coalesce("last.part", F.shiftleft("prefix", STEP_BITS)).alias("prefix")), f"mix_{step}")
    # The document at the end of the budget is taken if that brings the sum closer to it.
    edge = facts.join(state, facts["source"].eqNullSafe(state["source"]) & (facts["key"] == state["prefix"])).groupBy(
        state["source"].alias("s")).agg(F.sum("size").alias("words"))
    cut = F.when(F.col("rest") * 2 >= F.coalesce("words", F.lit(0)), F.col("prefix")).otherwise(F.col("prefix") - 1)
    return state.join(edge, state["source"].eqNullSafe(edge["s"]), "left").select(
        F.col("source").alias("mix_source"), "source_size", "target", "epochs",
        F.when(F.col("target") > F.col("epochs") * F.col("source_size"), cut).otherwise(F.lit(-1)).alias("cut"))


def _drawn(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int, *more: Column) -> DataFrame:
    """How often each row is taken (``copies``), with the facts that tell, or with ``more`` from ``docs`` in their place."""
    doc_id, source = F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    key = sampling_key(F.col("doc_id").cast("long"), text_quality(F.col("text")), seed).alias("key")
    facts = staged(docs.select(doc_id, source, size, key), "mix_facts")
    sizes = facts.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = staged(_cuts(facts, source_targets(sizes, weights, share, most)), "mix_cuts")
    rows = docs.select(source, key, *more) if more else facts
    return rows.join(cuts, rows["source"].eqNullSafe(cuts["mix_source"])).withColumn(
        "copies", F.col("epochs") + (F.col("key") <= F.col("cut")).cast("long"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """How often the mix takes each document, as one row a document.

    Takes ``doc_id``, ``source`` and ``text`` and returns ``doc_id``,
    ``source``, ``size`` (words; null text: 0), ``source_size``, ``target``
    and ``copies``.  Null is a source of its own.  Repeated rows draw the
    same key and are taken together.  Documents without words cost nothing.
    An empty table gives an empty mix.
    """
    return _drawn(docs, weights, share, most, seed).select("doc_id", "source", "size", "source_size", "target", "copies", "key")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                    most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix` takes it.

    A row's key and its source's cut tell how often it is taken, so texts are
    read a second time but never shuffled.
    """
    # The rows travel as one value, so their columns may have any names.
    rows = _drawn(docs, weights, share, most, seed, F.struct("*").alias("row")).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share one and a half times all words."""
    return mix(table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
