"""Mix sources to target weights by a temperature.

A source's weight is its share of all tokens raised to an exponent and
normalised. At 1 the mix keeps the corpus's shares, at 0 all sources weigh the
same, and above 1 the large ones gain. The exponent is found by bisection: the lowest at which no source is
repeated more often than allowed, or the one that gives the mix an entropy.

The weights are then realised in documents. A source is passed over as often
as its budget of tokens allows; the last, partial pass takes its documents in
hashed order up to the budget. The order in which the mix is read is a new
permutation of each source's documents, cut into blocks by running tokens: every
block gets its share of every source's budget, to within one document.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096  # of a source's hashed order; tokens are counted by slice, and row by row in one slice only
BLOCK_TOKENS = 1_000_000
MAX_SOURCES = 100_000
MOST_EXPONENT = 64


def token_estimate(text: str = "text") -> Column:
    """One token for four bytes of text, and one for its end."""
    return F.coalesce(F.octet_length(text) / 4, F.lit(0)).cast("bigint") + 1


def temperature_weights(tokens: list[int], exponent: float) -> list[float]:
    total = sum(tokens)
    raised = [(t / total) ** exponent for t in tokens]
    return [r / sum(raised) for r in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w)


def repeats(tokens: list[int], weights: list[float]) -> float:
    """How often the most repeated source is read while the least repeated is read once."""
    passes = [w / t for w, t in zip(weights, tokens)]
    return max(passes) / min(passes)


def _bisect(enough: Callable[[float], bool]) -> float:
    """The lowest exponent from 0 that is enough, if it stays so above."""
    low, high = 0.0, 1.0
    if enough(low):
        return low
    while not enough(high):
        low, high = high, 2 * high
        if high > MOST_EXPONENT:
            raise ValueError("no weights of these sources meet the target")
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if enough(middle) else (middle, high)
    return high


def fit_weights(tokens: list[int], max_repeats: float | None = None, target_entropy: float | None = None) -> list[float]:
    """Weights that keep to a repetition limit, or have an entropy of the
    target. Equal weights have the greatest entropy; a target beyond it, or one
    that the largest sources exceed by themselves, is refused."""
    if max_repeats is None and target_entropy > math.log(len(tokens)) + 1e-9:
        raise ValueError(f"{len(tokens)} sources have an entropy of at most {math.log(len(tokens)):.3f}")
    if max_repeats is not None:
        exponent = _bisect(lambda a: repeats(tokens, temperature_weights(tokens, a)) <= max_repeats)
    else:
        exponent = _bisect(lambda a: entropy(temperature_weights(tokens, a)) <= target_entropy)
    return temperature_weights(tokens, exponent)


def _mixed(docs: DataFrame, max_repeats: float | None, target_entropy: float | None, budget: int | None, seed: int) -> tuple[DataFrame, int]:
    """The documents, once for each pass that takes them, and the mix's tokens."""
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("_doc"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source"),
        token_estimate().alias("_tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_place"),
    ).withColumn("_slice", F.shiftrightunsigned("_place", 52).cast("int"))
    slices = rows.groupBy("_source", "_slice").agg(F.sum("_tokens").alias("_tokens")).persist()
    sources = slices.groupBy("_source").agg(F.sum("_tokens").alias("t")).limit(MAX_SOURCES + 1).collect()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    schema = "_source string, _whole int, _rest bigint"
    if not sources:
        return rows.withColumn("_pass", F.lit(1)), 0
    tokens = [r.t for r in sources]
    weights = fit_weights(tokens, max_repeats, target_entropy)
    total = max(t / w for t, w in zip(tokens, weights)) if budget is None else budget
    if budget is not None and max_repeats is not None and any(total * w > t * max(max_repeats, 1) + 1 for t, w in zip(tokens, weights)):
        raise ValueError(f"{budget} tokens would repeat a source more than {max_repeats} times")
    wanted = [max(0, round(total * w)) for w in weights]
    plan = spark.createDataFrame([(r._source, n // r.t, n % r.t) for r, n in zip(sources, wanted)], schema)

    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        slices.join(F.broadcast(plan), "_source")
        .withColumn("_before", F.coalesce(F.sum("_tokens").over(before), F.lit(0)))
        .filter("_before <= _rest and _before + _tokens > _rest")
        .select("_source", "_whole", "_slice", (F.col("_rest") - F.col("_before")).alias("_left"))
        .collect()
    )
    slices.unpersist()
    cuts = F.broadcast(spark.createDataFrame(last, "_source string, _whole int, _slice int, _left bigint"))
    upto = Window.partitionBy("_source").orderBy("_place").rangeBetween(Window.unboundedPreceding, 0)
    place = (
        rows.select("_source", "_slice", "_place", "_tokens")
        .join(cuts, ["_source", "_slice"])
        .withColumn("_upto", F.sum("_tokens").over(upto))
        .filter("_upto <= _left")
        .groupBy("_source")
        .agg(F.max("_place").alias("_cut"))
    )
    limits = cuts.join(F.broadcast(place), "_source", "left").withColumnRenamed("_slice", "_last")
    taken = (F.col("_slice") < F.col("_last")) | ((F.col("_slice") == F.col("_last")) & (F.col("_place") <= F.col("_cut")))
    passes = F.col("_whole") + F.coalesce(taken, F.lit(False)).cast("int")
    mixed = (
        rows.join(F.broadcast(limits), "_source")
        .withColumn("_passes", passes)
        .filter("_passes > 0")
        .withColumn("_pass", F.explode(F.sequence(F.lit(1), "_passes")))
    )
    return mixed, sum(wanted)


def mix_sources(
    docs: DataFrame, max_repeats: float | None = 4.0, target_entropy: float | None = None, budget: int | None = None, seed: int = 17
) -> DataFrame:
    """The documents of the mix with all their columns, one row for each pass
    over their source that takes them.

    ``budget`` is the mix's size in tokens; without one, the mix is as small as
    it can be with every document in it. A source's tokens meet its budget to
    within one document, or one group of equal rows. A null source counts as
    the source named by the empty text, a null text as one token; documents
    with equal ids and texts are taken together.
    """
    mixed, _ = _mixed(docs, max_repeats, target_entropy, budget, seed)
    return mixed.select("_doc.*")


def mix_order(
    docs: DataFrame,
    max_repeats: float | None = 4.0,
    target_entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 17,
) -> DataFrame:
    """The order in which the mix is read: ``doc_id``, ``source``, ``pass``
    (from 1), ``n_tokens``, ``block`` (from 0) and ``position`` in the block
    (from 0). Documents are taken as by ``mix_sources``."""
    mixed, tokens = _mixed(docs, max_repeats, target_entropy, budget, seed)
    blocks = max(1, round(tokens / block_tokens))
    order = F.xxhash64("_place", "_pass", F.lit(seed + 1))
    dealt = mixed.select(
        "_doc.doc_id", "_doc.source", F.col("_pass").alias("pass"), F.col("_tokens").alias("n_tokens"),
        F.coalesce(F.col("_doc.source").cast("string"), F.lit("")).alias("_from"), order.alias("_order"),
        F.shiftright(order, 52).cast("int").alias("_part"),  # a source is summed up in parts, however large it is
    )
    whole = Window.partitionBy("_from")
    parts = (
        dealt.groupBy("_from", "_part")
        .agg(F.sum("n_tokens").alias("_tokens"))
        .withColumn("_upto", F.sum("_tokens").over(whole.orderBy("_part")))
        .select("_from", "_part", (F.col("_upto") - F.col("_tokens")).alias("_before"), F.sum("_tokens").over(whole).alias("_all"))
    )
    inside = F.sum("n_tokens").over(Window.partitionBy("_from", "_part").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0))
    block = F.floor((F.col("_before") + inside - F.col("n_tokens")) * F.lit(blocks) / F.col("_all"))
    placed = dealt.join(parts, ["_from", "_part"]).withColumn("block", block)
    position = F.row_number().over(Window.partitionBy("block").orderBy("_order")).cast("bigint") - 1
    return placed.select("doc_id", "source", "pass", "n_tokens", "block", position.alias("position"))
