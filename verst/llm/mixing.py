"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all document rates between 0
and 2, the ones closest to 1 in (bounded) relative entropy that meet the target
are exponentially tilted: the odds of a document being kept rather than left
out are ``exp(tilt * size)``, with one tilt per source. Newton steps on the convex dual find the tilts
from counts of documents by source and size; a bracket around the root keeps
each step safe. Rates then become whole copies. Their rounding error is repaid
with documents of fitting size, so a source misses its target by less than its
smallest documents.

Everything is DataFrame operations. The steps work on one row per source and
document size, whose number stops growing with the corpus, and copies within
such a class are dealt in slices of bounded size.

Defined results: null texts have size 0 and take nothing; a null source is a
source of its own, ordered last; without any words all targets are 0. The same
input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from verst.llm.links import saved
from verst.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 40
REPAYMENTS = 4
SLICE_ROWS = 4096


def word_count(text: Column) -> Column:
    """Number of runs without blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """origin, source_size and target of every source of ``sizes(origin, size)``.

    Weights repeat over the sources in code point order. A source stops at
    ``MOST_COPIES`` times its size, and the others share the excess: with
    sources in the order in which they stop, the first that does not stop fixes
    the common target per unit of weight.
    """
    per_source = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("origin.missing"), F.col("origin.name"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    most = (F.col("source_size") * MOST_COPIES).cast("double")
    ranked = per_source.withColumn("weight", weight).withColumn("most", most)
    order = Window.orderBy(F.col("most") / F.col("weight"), "origin")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    open_level = F.when(level * F.col("weight") <= F.col("most"), level)
    return (
        ranked.withColumn("level", open_level)
        .withColumn("level", F.max("level").over(everything))
        .select("origin", "source_size",
                F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))
    )


def tilted_rates(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``rate`` to ``classes(origin, size, n)`` so that rate * size * n sums to each source's target.

    With x the size relative to the source's mean, rate = 2 / (1 + exp(-tilt * x)).
    """
    scale = classes.where("size > 0").groupBy("origin").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    start = targets.join(scale, "origin")
    # A rate of p for documents of every size from the mean up needs a tilt of at most its log-odds.
    state = saved(start.where("target > 0").select(
        "origin", "source_size", "target", "mean", F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"),
        (F.col("target") < F.col("source_size") * MOST_COPIES * (1 - 1e-12)).alias("open"),
    ))
    x = F.col("size") / F.col("mean")
    rate = MOST_COPIES / (1 + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), -F.col("tilt") * x))))
    for _ in range(NEWTON_STEPS):
        sums = (
            classes.join(state.where("open"), "origin").withColumn("x", x).withColumn("rate", rate)
            .groupBy("origin").agg(
                (F.sum(F.col("n") * F.col("size") * F.col("rate")) - F.first("target")).alias("excess"),
                F.sum(F.col("n") * F.col("size") * F.col("x") * F.col("rate") * (1 - F.col("rate") / MOST_COPIES)).alias("slope"),
            )
        )
        newton = F.col("tilt") - F.col("excess") / F.greatest("slope", F.lit(1e-300))
        low = F.when(F.col("excess") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("excess") > 0, F.col("tilt")).otherwise(F.col("high"))
        # Outside the bracket, halve it on a scale that suits tilts of any size.
        bend = lambda v: F.signum(v) * F.log1p(F.abs(v))
        middle = (bend(F.col("low")) + bend(F.col("high"))) / 2
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        step = F.when(inside, newton).otherwise(F.signum(middle) * F.expm1(F.abs(middle)))
        done = F.abs("excess") <= F.greatest(F.lit(0.5), F.col("target") * 1e-9)
        state = saved(
            state.join(sums, "origin", "left").withColumns({"low": low, "high": high})
            .withColumn("tilt", F.when(F.col("open") & ~done, step).otherwise(F.col("tilt")))
            .withColumn("open", F.col("open") & ~done).drop("excess", "slope")
        )
        if state.where("open").isEmpty():
            break
    full = F.col("target") >= F.col("source_size") * MOST_COPIES * (1 - 1e-12)
    return classes.join(state, "origin", "left").select(
        "origin", "size", "n", "target",
        F.when(F.col("target").isNull() | (F.col("size") == 0), 0.0).when(full, float(MOST_COPIES)).otherwise(rate).alias("rate"),
    )


def whole_copies(rated: DataFrame) -> DataFrame:
    """Copies of each class together: ``classes(origin, size, n, copies)``.

    After rounding, each pass repays what a source still lacks or has too much,
    largest fitting documents first.
    """
    chance = F.pmod(F.xxhash64("origin", "size"), F.lit(1 << 30)) / float(1 << 30)
    classes = rated.where("size > 0").withColumn(
        "copies", F.least(F.col("n") * MOST_COPIES, F.floor(F.col("n") * F.col("rate") + chance))
    )
    source = Window.partitionBy("origin")
    larger = source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    for _ in range(REPAYMENTS):
        owed = F.first("target").over(source) - F.sum(F.col("copies") * F.col("size")).over(source)
        room = F.when(F.col("owed") > 0, F.col("n") * MOST_COPIES - F.col("copies")).otherwise(F.col("copies"))
        fitting = F.when(F.col("size") <= F.abs("owed"), room).otherwise(0)
        left = F.abs("owed") - F.coalesce(F.sum(F.col("fitting") * F.col("size")).over(larger), F.lit(0))
        moved = F.greatest(F.lit(0), F.least("fitting", F.floor(F.col("left") / F.col("size"))))
        classes = (
            classes.withColumn("owed", owed).withColumn("fitting", fitting).withColumn("left", left)
            .withColumn("copies", F.col("copies") + F.signum("owed").cast("long") * moved)
        )
    return classes.select("origin", "size", "n", "copies")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """doc_id, size, source_size, target, copies and taken for each of ``docs(doc_id, text, source)``."""
    origin = F.struct(F.col("source").isNull().alias("missing"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"))
    sizes = saved(docs.select("doc_id", origin.alias("origin"), word_count(F.col("text").cast("string")).alias("size")))
    classes = saved(sizes.groupBy("origin", "size").agg(F.count("*").alias("n")))
    targets = saved(source_targets(classes.select("origin", (F.col("size") * F.col("n")).alias("size")), weights, share))
    copied = saved(whole_copies(tilted_rates(classes, targets)))
    # Documents of a class take turns by a hash; classes are cut so that no task ranks a large one alone.
    piece = F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.ceil(F.col("n") / SLICE_ROWS))
    placed = sizes.where("size > 0").join(copied, ["origin", "size"]).withColumn("piece", piece)
    pieces = placed.groupBy("origin", "size", "piece").agg(F.count("*").alias("own"))
    earlier = Window.partitionBy("origin", "size").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("offset", F.coalesce(F.sum("own").over(earlier), F.lit(0))).drop("own")
    turn = F.row_number().over(Window.partitionBy("origin", "size", "piece").orderBy(F.xxhash64("doc_id"), "doc_id"))
    each = F.floor(F.col("copies") / F.col("n"))
    taken = (
        placed.withColumn("turn", turn).join(offsets, ["origin", "size", "piece"])
        .select("doc_id", "origin", "size",
                (each + (F.col("offset") + F.col("turn") <= F.col("copies") - each * F.col("n")).cast("int")).alias("copies"))
        .unionByName(sizes.where("size = 0").withColumn("copies", F.lit(0).cast("long")))
    )
    return taken.join(targets, "origin").select(
        "doc_id", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"),
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
    )


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: how many of each document's words it takes."""
    return mix(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
