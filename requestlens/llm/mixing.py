"""Mix sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.llm.tables import text_or_empty

#: A larger mean is drawn as a sum of Poisson numbers of at most this mean.
_MEAN_STEP = 16.0
#: Terms of one draw; with a mean of 16 the chance of a larger number is below 1e-20.
_TERMS = 80
#: Lookups of up to this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 100_000


def repetition_rates(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Mean number of repetitions per source: source, n_docs, n_chars, weight, rate.

    ``weights`` names each source's share of the mixed characters; a source that
    it doesn't name gets none. Without it, a source's share is its own share
    raised to ``temperature``, which lifts small sources. The shares are scaled
    to one, and the mix holds ``epochs`` times the characters of the input.
    """
    sizes = docs.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.char_length(text_or_empty())).alias("n_chars")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("n_chars").cast("double"), F.lit(temperature)))
    else:
        named = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "named string, weight double"
        )
        weighted = (
            sizes.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("named")), "left")
            .drop("named")
            .fillna(0.0, ["weight"])
        )
    totals = weighted.agg(
        F.sum("weight").alias("all_weight"), F.sum("n_chars").alias("all_chars")
    ).first()
    all_weight, all_chars = totals["all_weight"] or 1.0, totals["all_chars"] or 0
    per_char = F.col("weight") * F.lit(epochs * all_chars) / F.col("n_chars")
    return weighted.withColumn("weight", F.col("weight") / F.lit(float(all_weight))).withColumn(
        "rate", F.when(F.col("n_chars") > 0, per_char).otherwise(F.lit(0.0))
    )


def _uniform(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the parts alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(float(1 << 53))


def poisson(mean: Column, seed: int, *parts: Column) -> Column:
    """The Poisson number at which the cumulative distribution passes a hashed uniform number.

    Means above 16 are split into equal steps with a draw each: a sum of Poisson
    numbers is again one, and no term underflows.
    """
    steps = F.greatest(F.lit(1), F.ceil(mean / _MEAN_STEP).cast("int"))
    step_mean = mean / steps

    def draw(step: Column) -> Column:
        u = _uniform(seed, step, *parts)
        first = F.exp(-step_mean)
        start = F.struct(F.lit(0).alias("n"), first.alias("term"), first.alias("below"))

        def next_term(state: Column, k: Column) -> Column:
            term = state["term"] * step_mean / k
            passed = state["below"] > u
            return F.struct(
                F.when(passed, state["n"]).otherwise(state["n"] + 1).alias("n"),
                term.alias("term"),
                F.when(passed, state["below"]).otherwise(state["below"] + term).alias("below"),
            )

        return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, next_term, lambda s: s["n"])

    return F.aggregate(F.sequence(F.lit(1), steps), F.lit(0), lambda total, step: total + draw(step))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 0.5,
    epochs: float = 1.0,
    seed: int = 1,
) -> DataFrame:
    """Repeat, leave out and shuffle documents so that sources meet their target shares.

    Each document occurs a Poisson number of times whose mean is its source's
    rate (see ``repetition_rates``); the number follows from the seed, the id
    and the text, so a repeated run gives the same mix. Returns the columns of
    ``docs`` plus ``copy`` (from 1), in a global order that is random but fixed.

    A null source is a source of its own. Null texts have no characters: they
    share the rate of their source, and a source without any characters is left
    out. Rows that repeat an id and text get equal numbers. An empty table gives
    an empty mix.
    """
    columns = [c for c in docs.columns if c != "copy"]
    rates = repetition_rates(docs, weights, temperature, epochs).select(
        F.col("source").alias("_source"), F.col("rate").alias("_rate")
    )
    rates = rates.persist()
    if rates.count() <= BROADCAST_ROWS:
        rates = F.broadcast(rates)
    identity = [F.col("doc_id"), F.xxhash64(text_or_empty())]
    return (
        docs.select(*[F.col(f"`{c}`") for c in columns])
        .join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_times", poisson(F.col("_rate"), seed, *identity))
        .filter("_times > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), *identity, F.col("copy")))
        .orderBy("_place", "doc_id", "copy")
        .select(*[F.col(f"`{c}`") for c in columns], "copy")
    )
