"""One daily price history from sources that deviate steadily from each other.

Each price is explained by a level of its date and a deviation of its source, in logarithms,
so that the sum of squared errors is least. Levels follow from deviations as means per date.
The deviations solve a linear system with one equation per source, found by conjugate
gradients: each step is one pass over the prices, summed by date and source before. No matrix
of sources is ever built, so thousands of uploads that share a date cost no more than their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullion.operators.refine import normalize_history
from bullion.session import materialize
from bullion.sources.history import type_wide_history

#: Share of the first error, in size, at which the deviations count as solved.
TOLERANCE = 1e-12
MOST_STEPS = 1000


def source_prices(wide: DataFrame, uploads: DataFrame, price_col: str = "price_usd") -> DataFrame:
    """(event_date, gold_price, source) of known dates and finite prices above zero.

    The distinct rows of the wide export are one source, each uploaded file is another. A line that was uploaded again counts once.
    """
    typed = type_wide_history(wide)
    export = typed.select(F.col("Date").alias("event_date"), F.col(f"`{price_col}`").alias("gold_price")).distinct().withColumn("source", F.lit("export"))
    lines = normalize_history(uploads, keep=("file_name", "line_no")).groupBy("file_name", "line_no").agg(F.min(F.struct("event_date", "gold_price")).alias("row"))
    files = lines.select("row.*", F.concat_ws(":", F.lit("file"), "file_name").alias("source"))
    return export.unionByName(files).where("event_date is not null and gold_price > 0 and gold_price < double('Infinity')")


def off_the_date(cells: DataFrame, value: Column) -> DataFrame:
    """(source, off): how far a source's values lie above the means of their dates, summed over its prices."""
    valued = cells.select("event_date", "source", "n", value.alias("value"))
    means = valued.groupBy("event_date").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
    return valued.join(means, "event_date").groupBy("source").agg(F.sum(F.col("n") * (F.col("value") - F.col("mean"))).alias("off"))


def deviations(cells: DataFrame) -> DataFrame:
    """(source, deviation) that fit cells (event_date, source, n, value) best.

    Errors are weighed by a source's number of prices. Starting from zero, this leaves the weighted
    deviations of each set of linked sources at a sum of zero, without a search for the sets.
    """
    sizes = cells.groupBy("source").agg(F.sum("n").alias("size"))
    state = sizes.join(off_the_date(cells, F.col("value")), "source").select("source", "size", F.lit(0.0).alias("deviation"), F.col("off").alias("error"), (F.col("off") / F.col("size")).alias("step"))
    state = materialize(state)
    squares = lambda df, error: df.agg(F.sum(error * error / F.col("size"))).first()[0] or 0.0
    first = left = squares(state, F.col("error"))
    for _ in range(MOST_STEPS):
        # Equal sources leave nothing but rounding errors of their logarithms.
        if left <= max(first * TOLERANCE**2, 1e-28):
            return state.select("source", "deviation")
        change = off_the_date(cells.join(state.select("source", "step"), "source"), F.col("step"))
        tried = materialize(state.join(change, "source"))
        length = left / tried.agg(F.sum(F.col("step") * F.col("off"))).first()[0]
        error = F.col("error") - length * F.col("off")
        before, left = left, squares(tried, error)
        state = tried.select("source", "size", (F.col("deviation") + length * F.col("step")).alias("deviation"), error.alias("error"), (error / F.col("size") + left / before * F.col("step")).alias("step"))
    raise RuntimeError(f"the deviations of the sources did not settle in {MOST_STEPS} steps")


def harmonize(prices: DataFrame) -> DataFrame:
    """One row per date of (event_date, gold_price, source): the price free of its sources' deviations, n_prices and n_sources."""
    cells = materialize(prices.groupBy("event_date", "source").agg(F.count("*").alias("n"), F.avg(F.ln("gold_price")).alias("value")))
    level = F.sum(F.col("n") * (F.col("value") - F.col("deviation"))) / F.sum("n")
    return cells.join(deviations(cells), "source").groupBy("event_date").agg(F.exp(level).alias("gold_price"), F.sum("n").alias("n_prices"), F.count("*").alias("n_sources"))
