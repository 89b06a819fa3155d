"""Secrets in texts, by fixed patterns and by character Markov models.

Three patterns find values assigned to a password, token or key, access key
ids, and long hexadecimal strings. Beyond them, every long run of key characters
is read by two first-order Markov models, one of random strings and one of
ordinary identifiers; where the random model explains its letters far better,
the run is a secret too. The models are learnt from labelled samples: random
strings made by hashing and encoding, and words and compound identifiers of
the corpus.

Everything is DataFrame operations. Positions count characters from 0, ends
are exclusive. Defined results: a null text is an empty one and has no secrets;
texts of any length are searched whole.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from verst.sources.tables import read_table


class Kind(NamedTuple):
    name: str
    pattern: str
    hint: str  # matches every text that the pattern matches, and is faster


#: In the order that breaks ties between spans with the same start.
BASE_KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         r"(?i)(?:word|passwd|secret|token|key)[\"']?\x20*[:=]"),
    Kind("access", r"AKIA[A-Z0-9]{16,}", r"AKIA[A-Z0-9]{16}"),
    Kind("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}"),
)
RANDOM = Kind("random", r"[A-Za-z0-9+/_=-]{20,}", r"[A-Za-z0-9+/_=-]{20}")
ASSIGNED_CHARACTERS = 6
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Documents and random strings that the models are learnt from, at most.
SAMPLE_DOCUMENTS, SAMPLE_STRINGS = 2000, 8000
STEPS_PER_NAT = 8
#: How much likelier, in nats, the random model must make a run than the identifier model.
EVIDENCE = 30.0


def matches(text: Column, kind: Kind) -> Column:
    """Array of (start, order, end, value) of a pattern's matches, leftmost first without overlap.

    The text between matches tells where each one lies.
    """
    order = [k.name for k in (*BASE_KINDS, RANDOM)].index(kind.name)
    pieces = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value")
    )
    element = "struct<start:int,order:int,end:int,value:string>"

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    empty = F.array().cast(f"array<{element}>")
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda s: s["found"])
    return F.when(text.rlike(kind.hint), F.filter(walked, lambda m: m["value"].isNotNull())).otherwise(empty)


def long_enough(found: Column) -> Column:
    """Keep assignments whose value has six characters or more."""
    value = lambda m: F.regexp_extract(m["value"], BASE_KINDS[0].pattern, 2)
    return F.filter(found, lambda m: F.length(value(m)) >= ASSIGNED_CHARACTERS)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Strings with a flag for the random ones."""
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    text = F.base64(digest)
    random = spark.range(SAMPLE_STRINGS // 4).select(
        F.explode(F.array(
            text, F.sha2(F.concat(F.lit("x"), F.col("id").cast("string")), 256), F.regexp_replace(text, "[+/=]", ""),
            F.regexp_replace(F.upper(text), "[+/=]", ""),
        )).alias("sample"), F.lit(True).alias("random"),
    )
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.col("text").cast("string")).alias("text"))
    words = texts.select(F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}"), F.lit(0)).alias("w"))
    later = F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0)))
    pairs = F.zip_with("w", later, lambda a, b: F.concat_ws("_", F.lower(a), F.lower(b)))
    camel = F.zip_with("w", later, lambda a, b: F.concat(F.lower(a), F.initcap(F.coalesce(b, F.lit("")))))
    upper = F.zip_with("w", later, lambda a, b: F.upper(F.concat_ws("_", a, b)))
    numbered = F.transform("w", lambda a, i: F.concat(a, F.when(i % 2 == 0, F.lit("-")).otherwise(F.lit("")), (i % 100).cast("string")))
    ordinary = words.select(F.explode(F.concat("w", pairs, camel, numbered, F.when(F.size("w") % 4 == 0, upper).otherwise(F.array())))
                            .alias("sample"), F.lit(False).alias("random"))
    # Rules and padding, such as rows of dashes or zeros.
    rules = spark.range(1).select(
        F.explode(F.transform(F.split(F.lit(KEY_CHARACTERS), ""), lambda c: F.repeat(c, F.lit(400)))), F.lit(False)
    )
    return random.union(ordinary).union(rules)


def learn(samples: DataFrame) -> bytes:
    """Log-likelihood ratio of every pair of neighbouring ASCII characters.

    Byte 128 * a + b holds that of b after a, in eighths of a nat around 64. The
    driver sees one row per pair of key characters.
    """
    places = F.sequence(F.lit(1), F.length("sample") - 1)
    pairs = samples.where("length(sample) > 1").select(
        "random", F.explode(F.transform(places, lambda i: F.substring("sample", i, F.lit(2)))).alias("pair")
    )
    counts = pairs.groupBy("pair").agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    letters = KEY_CHARACTERS
    one = samples.sparkSession.range(1).select(F.explode(F.split(F.lit(letters), "")).alias("a"))
    every = one.select(F.explode(F.transform(F.split(F.lit(letters), ""), lambda b: F.concat("a", b))).alias("pair"))
    first = Window.partitionBy(F.substring("pair", 1, 1))
    likelihood = lambda c: F.log((F.col(c) + 0.5) / (F.sum(c).over(first) + 0.5 * len(letters)))
    ratios = (
        every.join(counts, "pair", "left").fillna(0, ["r", "o"])
        .select("pair", F.round((likelihood("r") - likelihood("o")) * STEPS_PER_NAT).cast("int").alias("steps"))
    )
    model = bytearray([64]) * (128 * 128)
    for pair, steps in ratios.collect():
        model[128 * ord(pair[0]) + ord(pair[1])] = min(127, max(1, 64 + steps))
    return bytes(model)


def evidence(value: Column, model: bytes) -> Column:
    """By how many nats the random model explains a string of ASCII characters better.

    The string is read as bytes, where each place is reached at once, so the
    time grows with its length alone.
    """
    table = F.lit(model)
    at = lambda data, i: F.ascii(F.substring(data, i, F.lit(1)).cast("string"))

    def total(data: Column) -> Column:
        steps = lambda i: at(table, 128 * at(data, i) + at(data, i + 1) + 1) - 64
        return F.aggregate(F.sequence(F.lit(1), F.length(data) - 1), F.lit(0), lambda sum_, i: sum_ + steps(i))

    # A lambda's argument is computed once, not again for every place.
    return F.element_at(F.transform(F.array(value.cast("binary")), total), 1) / float(STEPS_PER_NAT)


def find_secrets(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``base`` and ``secrets`` to ``docs``: sorted arrays of (start, order, end, value).

    ``secrets`` also has the random runs that lie in none of the base spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    assign, access, hexadecimal = (matches(text, kind) for kind in BASE_KINDS)
    runs = F.filter(matches(text, RANDOM), lambda m: evidence(m["value"], model) >= EVIDENCE)
    fresh = F.filter("runs", lambda m: ~F.exists("base", lambda b: (b["start"] <= m["start"]) & (b["end"] >= m["end"])))
    return (
        docs.withColumns({"base": F.array_sort(F.concat(long_enough(assign), access, hexadecimal)), "runs": runs})
        .withColumn("secrets", F.array_sort(F.concat("base", fresh))).drop("runs")
    )


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in (*BASE_KINDS, RANDOM)])
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", names[m["order"]], m["start"], m["end"])), ",")


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mask``."""

    def replace(state: Column, m: Column) -> Column:
        at, out = state["at"], state["out"]
        gap = F.substring(text, at + 1, m["start"] - at)
        joined = F.when(m["start"] >= at, F.concat(out, gap, F.lit(mask))).otherwise(out)
        return F.struct(F.greatest(at, m["end"]).alias("at"), joined.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, rest)).otherwise(text)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    count = lambda order: F.size(F.filter("base", lambda m: m["order"] == order)).cast("long")
    return find_secrets(docs, learn(labelled_samples(docs))).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(described(F.col("base")), 256).alias("base_sha256"), described(F.col("secrets")).alias("spans"),
    )
