"""Exact percentiles of any number of values in bounded memory.

``percentile`` keeps a count for every distinct value of a group, which measured
doubles do not allow. Here a sketch of fixed size brackets each wanted rank, a
second pass counts what lies below and inside the bracket, and both repeat on
the inside until little is left. Each round leaves about a three-hundredth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verst.storage import materialize

#: The sketch gives the values at so many equal steps of rank, each with an error of a tenth of a step.
STEPS = 1000
#: Brackets with no more values than this are counted value by value.
FEW_VALUES = 100_000


def _inside(values: DataFrame, brackets: DataFrame) -> DataFrame:
    return values.join(brackets, "_g").filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))


def _narrow(values: DataFrame, brackets: DataFrame) -> DataFrame:
    """Smaller brackets around the same ranks."""
    grid = F.percentile_approx("_v", [i / STEPS for i in range(STEPS + 1)], 10 * STEPS)
    sketched = _inside(values, brackets).groupBy("_g", "p").agg(grid.alias("grid"))
    low = F.floor((F.col("first") - F.col("below")) / F.col("inside") * STEPS) - 1
    high = F.ceil((F.col("last") + 1 - F.col("below")) / F.col("inside") * STEPS) + 1
    closer = brackets.join(sketched, ["_g", "p"]).select(
        "_g", "p", "first", "last", F.col("below").alias("_below"), F.col("inside").alias("_inside"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
        F.when(low > 0, F.get("grid", low.cast("int"))).otherwise(F.col("lo")).alias("lo"),
        F.when(high < STEPS, F.get("grid", high.cast("int"))).otherwise(F.col("hi")).alias("hi"),
    )
    counted = (
        values.join(closer, "_g")
        .filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("hi")))
        .groupBy("_g", "p", "first", "last", "_below", "_inside", "lo", "hi")
        .agg(F.count_if(F.col("_v") < F.col("lo")).alias("_under"), F.count("*").alias("_n"))
    )
    inside = F.col("_n") - F.col("_under")
    return counted.select(
        "_g", "p", "first", "last", (F.col("_below") + F.col("_under")).alias("below"), inside.alias("inside"), "lo", "hi",
        # A value repeated so often that its bracket cannot shrink is one row when counted.
        ((inside > FEW_VALUES) & (F.col("lo") < F.col("hi")) & (inside < F.col("_inside") / 2)).alias("wide"),
    )


def exact_percentiles(df: DataFrame, col: str, percentages: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated percentiles of the non-null values of ``col`` per
    group of ``by``: those columns, ``n`` and the array ``percentiles``. Equal
    to ``percentile``; NaN counts as greater than all numbers. Without ``by``
    there is always one row."""
    values = df.filter(F.col(col).isNotNull()).select(
        F.struct(F.lit(0).alias("_"), *by).alias("_g"), F.col(col).cast("double").alias("_v")
    )
    totals = materialize(values.groupBy("_g").agg(F.count("*").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")))
    wanted = F.posexplode(F.array(*[F.lit(float(p)) for p in percentages])).alias("p", "_share")
    ranked = totals.select("_g", "n", "lo", "hi", wanted).withColumn("_rank", F.col("_share") * (F.col("n") - 1))
    brackets = ranked.select(
        "_g", "p", F.floor("_rank").alias("first"), F.ceil("_rank").alias("last"), F.lit(0).cast("long").alias("below"),
        F.col("n").alias("inside"), "lo", "hi", ((F.col("n") > FEW_VALUES) & (F.col("lo") < F.col("hi"))).alias("wide"),
    )
    while not (wide := brackets.filter("wide")).isEmpty():
        brackets = materialize(brackets.filter("not wide").unionByName(_narrow(values, wide.drop("wide"))))
    counts = _inside(values, brackets).groupBy("_g", "p", "first", "last", "below", "_v").agg(F.count("*").alias("_n"))
    up_to = F.col("below") + F.sum("_n").over(Window.partitionBy("_g", "p").orderBy("_v"))
    found = counts.withColumn("_up_to", up_to).groupBy("_g", "p").agg(
        F.min(F.when(F.col("_up_to") > F.col("first"), F.col("_v"))).alias("_a"),
        F.min(F.when(F.col("_up_to") > F.col("last"), F.col("_v"))).alias("_b"),
    )
    share = F.col("_rank") - F.floor("_rank")
    value = F.when(share == 0, F.col("_a")).otherwise((1 - share) * F.col("_a") + share * F.col("_b"))
    each = ranked.select("_g", "n", "p", "_rank").join(found, ["_g", "p"]).select("_g", "n", F.struct("p", value.alias("v")).alias("_pv"))
    listed = F.transform(F.array_sort(F.collect_list("_pv")), lambda x: x["v"])
    result = each.groupBy("_g", "n").agg(listed.alias("percentiles")).select(*[F.col("_g")[c].alias(c) for c in by], "n", "percentiles")
    if by:
        return result
    return result.agg(F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n"), F.first("percentiles").alias("percentiles"))
