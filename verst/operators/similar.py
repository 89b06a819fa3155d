"""The most similar units of every unit, by the cosine of their word weights.

An exact top-k join of all units with each other. Pairs of units are never
rows of a shuffle, so disk use grows with the units and not with their pairs:

1. A few strong words of every unit propose first matches. What these words add
   up to is the least that the unit's k-th best score can be.
2. Units are dealt over blocks, each packed into one row with its words in order.
   Every two blocks meet in one task, which multiplies them like matrices and
   returns at most k matches for each of their units.
3. The matches from all blocks are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verst.operators.search import top_k_per_group
from verst.storage import materialize

#: Heaviest words of a unit, and units of a word, that propose first matches.
HEAVY_WORDS = 64
CHAMPIONS = 32
#: Scores are compared after rounding to so many decimals.
DECIMALS = 9
#: A block has about this many units, or fewer if they have more weights together than the second number.
SLICE_UNITS = 1024
SLICE_WEIGHTS = 1 << 20
#: Every two partitions of blocks meet in a task. There are so many partitions, or more to keep each as small as a full block.
PARTITIONS = 16
#: A word is multiplied as a column of a matrix if more than one in so many pairs of units share it, else pair by pair.
RARE = 128
COLUMNS = 1024
PRODUCTS = 1 << 21


def unit_weights(weights: DataFrame, unit: str, value: str = "tfidf") -> DataFrame:
    """Weights scaled to vectors of length one, as ``(unit, word, u, df)``.

    A word's weight has the same sign in all units, so signs are dropped: no
    product of two weights is negative. Zero weights are left out.
    """
    own = weights.select(F.col(unit).alias("unit"), "word", F.abs(value).alias("w")).filter("w > 0")
    length = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("unit")))
    df = own.groupBy("word").agg(F.count("*").alias("df"))
    return own.withColumn("u", F.col("w") / length).join(df, "word").select("unit", "word", "u", "df")


def best(scored: DataFrame, k: int, score: str) -> DataFrame:
    order = [F.round(score, DECIMALS).desc(), F.col("other").asc()]
    return top_k_per_group(scored, ["unit"], order, k, ["other"])


def first_matches(vectors: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` promising others for every unit: those for which the
    unit's heaviest words weigh most, added up to ``part`` of the cosine."""
    shared = vectors.filter("df > 1")
    heaviest = top_k_per_group(shared, ["unit"], [F.col("u").desc(), F.col("word")], HEAVY_WORDS, ["word"]).drop("rank")
    champions = top_k_per_group(shared, ["word"], [F.col("u").desc(), F.col("unit")], CHAMPIONS, ["unit"])
    others = champions.select("word", F.col("unit").alias("other"), F.col("u").alias("_v"))
    met = heaviest.join(others, "word").filter(F.col("unit") != F.col("other"))
    return best(met.groupBy("unit", "other").agg(F.sum(F.col("u") * F.col("_v")).alias("part")), k, "part")


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions from each start on, as many as its size, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def pack_block(rows: pa.Table) -> pa.Table:
    """One row for the ``(block, unit, word, value)`` rows of a block: its units in order, the least
    score of each (``value`` where ``word`` is null), and the weights by word."""
    units = pc.unique(rows.column("unit"))
    units = units.take(pc.sort_indices(units))
    who = pc.index_in(rows.column("unit"), value_set=units).to_numpy().astype(np.int32)
    value, bound = rows.column("value").to_numpy(), rows.column("word").is_null().to_numpy()
    least = np.full(len(units), np.inf)
    least[who[bound]] = value[bound]
    weights = np.flatnonzero(~bound)
    word = rows.column("word").fill_null(0).to_numpy()[weights]
    order = np.argsort(word, kind="stable")
    words, sizes = np.unique(word, return_counts=True)
    who, value = who[weights][order], value[weights][order]
    packed = [a.tobytes() for a in (least, words, sizes.astype(np.int64), who, value)]
    return pa.table({
        "block": rows.column("block").slice(0, 1),
        "units": pa.ListArray.from_arrays(pa.array([0, len(units)], pa.int32()), units),
        **{name: pa.array([data], pa.binary()) for name, data in zip(("least", "words", "sizes", "who", "value"), packed)},
    })


class Block:
    """The units of a packed block and their weights; ``who[starts[i]:starts[i] + sizes[i]]`` have word i."""

    def __init__(self, row: dict[str, pa.Scalar]):
        def array(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[name].as_buffer(), kind)

        self.number, self.units = row["block"].as_py(), row["units"].values
        self.least, self.words, self.sizes = array("least", np.float64), array("words", np.int64), array("sizes", np.int64)
        self.who, self.value = array("who", np.int32), array("value", np.float64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def columns(self, words: np.ndarray) -> np.ndarray:
        """A matrix with a row for each unit and a column for each of the words."""
        out, at = np.zeros((len(self.units), len(words))), ranges(self.starts[words], self.sizes[words])
        out[self.who[at], np.repeat(np.arange(len(words)), self.sizes[words])] = self.value[at]
        return out


def cosines(a: Block, b: Block) -> np.ndarray:
    """The cosine of every unit of ``a`` with every unit of ``b``."""
    out = np.zeros((len(a.units), len(b.units)))
    _, i, j = np.intersect1d(a.words, b.words, assume_unique=True, return_indices=True)
    pairs = a.sizes[i] * b.sizes[j]
    common = np.flatnonzero(pairs * RARE > out.size)
    for at in range(0, len(common), COLUMNS):
        part = common[at : at + COLUMNS]
        out += a.columns(i[part]) @ b.columns(j[part]).T
    rare = np.flatnonzero(pairs * RARE <= out.size)
    cuts = np.flatnonzero(np.diff(np.cumsum(pairs[rare]) // PRODUCTS)) + 1
    for part in np.split(rare, cuts):
        n, width = pairs[part], np.repeat(b.sizes[j[part]], pairs[part])
        place = ranges(np.zeros(len(part), np.int64), n)
        x = np.repeat(a.starts[i[part]], n) + place // width
        y = np.repeat(b.starts[j[part]], n) + place % width
        cell = a.who[x].astype(np.int64) * len(b.units) + b.who[y]
        out += np.bincount(cell, a.value[x] * b.value[y], out.size).reshape(out.shape)
    return out


def matches(a: Block, b: Block, scores: np.ndarray, k: int | None) -> pa.RecordBatch:
    """For each unit of ``a`` its first ``k`` others in ``b`` (all, without ``k``) that reach its least score."""
    unit, other = np.nonzero((scores > 0) & (scores >= a.least[:, None]))
    score = scores[unit, other]
    if k is not None:
        order = np.lexsort((other, -np.round(score, DECIMALS), unit))
        order = order[np.arange(len(unit)) - np.searchsorted(unit, unit) < k]
        unit, other, score = unit[order], other[order], score[order]
    return pa.RecordBatch.from_arrays([a.units.take(pa.array(unit)), b.units.take(pa.array(other)), pa.array(score)], ["unit", "other", "similarity"])


def meet(k: int | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                a, b = (Block({n[2:]: batch.column(n)[at] for n in batch.schema.names if n[0] == side}) for side in "ab")
                scores = cosines(a, b)
                if a.number == b.number:
                    np.fill_diagonal(scores, 0.0)
                else:
                    yield matches(b, a, scores.T, k)
                yield matches(a, b, scores, k)

    return run


def candidate_pairs(vectors: DataFrame, least: DataFrame, k: int | None = None) -> DataFrame:
    """Pairs ``(unit, other, similarity)`` that reach the unit's least score in ``least(unit, least)``.

    With ``k``, pairs that cannot be among the unit's ``k`` best are left out,
    but for a few. Words are told apart by a 64-bit hash.
    """
    units, weights = least.count(), vectors.count()
    blocks = max(1, -(-units // SLICE_UNITS), -(-weights // SLICE_WEIGHTS))
    block = F.pmod(F.xxhash64("unit"), F.lit(blocks)).cast("int").alias("block")
    rows = vectors.filter("df > 1").select(block, "unit", F.xxhash64("word").alias("word"), F.col("u").alias("value")).union(
        least.select(block, "unit", F.lit(None).cast("long"), F.col("least"))
    )
    kind = vectors.schema["unit"].dataType.simpleString()
    partitions = min(blocks, max(PARTITIONS, -(-weights // SLICE_WEIGHTS)))
    packed = materialize(
        rows.repartition(partitions, "block").groupBy("block").applyInArrow(
            pack_block, f"block int, units array<{kind}>, least binary, words binary, sizes binary, who binary, value binary"
        )
    )
    a, b = (packed.select(*(F.col(c).alias(f"{side}_{c}") for c in packed.columns)) for side in "ab")
    met = a.join(b.hint("shuffle_replicate_nl"), F.col("a_block") <= F.col("b_block"))
    return met.mapInArrow(meet(k), f"unit {kind}, other {kind}, similarity double")


def most_similar(weights: DataFrame, unit: str, k: int = 5, value: str = "tfidf") -> DataFrame:
    """For each unit of ``weights(unit, word, value)`` the ``k`` others with the
    highest cosine: unit, rank, ``similar_id`` and similarity. Scores are ranked
    as rounded, ties by id; units that share no weighted word never match."""
    vectors = materialize(unit_weights(weights, unit, value))
    kth = first_matches(vectors, k).filter(F.col("rank") == k)
    # Rounding may let a slightly lower score win a tie.
    slack = 2 * 10.0**-DECIMALS
    least = vectors.select("unit").distinct().join(kth, "unit", "left").select(
        "unit", F.greatest(F.coalesce(F.col("part") - slack, F.lit(0.0)), F.lit(0.0)).alias("least")
    )
    return best(candidate_pairs(vectors, materialize(least), k), k, "similarity").select(
        F.col("unit").alias(unit), "rank", F.col("other").alias("similar_id"), "similarity"
    )
