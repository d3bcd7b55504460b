"""Mix sources to target weights by repeating documents a Poisson number of times.

A source's target share of the mix over its size gives the mean number of
times its documents are repeated.  Each document draws its own number from
that Poisson distribution by inverting the cumulative probabilities at a hash
of the document, so the draw needs no shared state and a retried task repeats
it.  Copies are then shuffled over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rows import field, hash_unit
from retailflow.session import stored

# A larger mean is drawn as a sum of numbers with means up to this, so that
# cumulative probabilities stay exact; the steps beyond carry no weight.
STEP_MEAN, STEP_TERMS = 16.0, 96


def source_rates(
    docs: DataFrame,
    targets: DataFrame | None = None,
    source_column: str = "source",
    text_column: str = "text",
    exponent: float = 0.5,
    size_of_mix: float = 1.0,
) -> DataFrame:
    """Mean repetitions per source: ``(source, size, weight, rate)``.

    ``targets`` has columns ``source`` and ``weight`` (any positive scale; a
    source it lacks gets none).  Without it, weights are the source sizes to
    the power ``exponent``, which lifts small sources.  ``size_of_mix`` is the
    mix's size as a multiple of the input's.  Sizes count code points plus one
    per document; documents without a source form a source of their own.
    """
    text = field(docs, text_column)
    sizes = docs.groupBy(field(docs, source_column).alias("source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).cast("double").alias("size")
    )
    if targets is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        wanted = targets.groupBy(F.col("source").alias("__source")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(wanted, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
        weighed = weighed.na.fill(0.0, ["weight"])
    weighed = stored(weighed, "source-sizes")
    # One row of totals; joining it back costs no window over all sources.
    total = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    all_size, all_weight = (total.all_size or 0.0), (total.all_weight or 0.0)
    rate = F.lit(all_size * size_of_mix / all_weight if all_weight else 0.0) * F.col("weight") / F.col("size")
    return weighed.withColumn("rate", rate)


def _cumulative(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... as an array."""
    first = F.exp(-mean)
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(STEP_TERMS)),
        F.struct(first.alias("term"), F.array(first).alias("sums")),
        lambda s, k: F.struct(
            (s["term"] * mean / k).alias("term"),
            F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["term"] * mean / k)).alias("sums"),
        ),
    )
    return steps["sums"]


def mix_sources(
    docs: DataFrame,
    targets: DataFrame | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    seed: int = 17,
    **weights,
) -> DataFrame:
    """The mixed table: each document as often as drawn, in random order.

    Columns are those of ``docs``.  Rows equal in id and text draw the same
    number.  See `source_rates` for the weights.
    """
    rates = source_rates(docs, targets, source_column, text_column, **weights)
    parts = F.greatest(F.ceil(F.col("rate") / STEP_MEAN), F.lit(1)).cast("int")
    rates = stored(
        rates.select(F.col("source").alias("__source"), parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("sums")),
        "source-rates",
    )
    rows = docs.select(
        field(docs, source_column).alias("source"),
        F.xxhash64(F.lit(seed), field(docs, id_column), field(docs, text_column)).alias("key"),
        F.struct(*[field(docs, c) for c in docs.columns]).alias("row"),
    )
    draws = F.transform(F.sequence(F.lit(1), F.col("parts")), lambda i: hash_unit(F.col("key"), i))
    # The number drawn is how many cumulative probabilities the hash reaches.
    times = F.aggregate(
        draws, F.lit(0), lambda n, u: n + F.size(F.filter(F.col("sums"), lambda p: u >= p))
    )
    copies = (
        rows.join(rates, F.col("source").eqNullSafe(F.col("__source")))
        .select("key", "row", times.alias("times"))
        .filter("times > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .select("row", F.xxhash64("key", "copy").alias("position"))
    )
    return copies.repartition("position").sortWithinPartitions("position").select("row.*")
