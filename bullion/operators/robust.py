"""Iterated sigma clipping of monthly prices, as distributed aggregates.

Each round computes the mean and population deviation of every group's kept
prices, then drops prices more than ``z`` deviations away. The kept set of a
group after round r is the set of prices that passed every earlier round's
bound, so it is never stored: each group keeps a short list of its rounds'
``(mean, deviation)`` pairs, and every round re-filters the observations
against that list and re-aggregates. A round is one partial aggregate over the
observations plus a lookup of a table with one row per group; the group table
is written to the shared folder between rounds, which cuts the lineage and
gives the lookup a measured size. The loop ends when no group lost a price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.session import materialize

GROUP = ["currency", "year", "month"]


def _round_stats(kept: DataFrame) -> DataFrame:
    return kept.groupBy(*GROUP).agg(
        F.count("*").alias("n"),
        F.avg("price").alias("m"),
        F.stddev_pop("price").alias("s"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
    )


def _passes_all(bounds: str, z: float):
    # A price survives a round when it lies within z deviations of that round's
    # mean; a round whose prices are all equal removes nothing.
    return F.forall(
        F.col(bounds),
        lambda b: (b["lo"] == b["hi"]) | (F.abs(F.col("price") - b["m"]) <= F.lit(z) * b["s"]),
    )


def sigma_clipped_monthly_stats(obs: DataFrame, z: float = 3.0) -> DataFrame:
    """Per currency and month: counts, rounds, and mean, deviation and range after clipping."""
    prices = materialize(
        obs.select(
            "currency",
            F.year("full_date").alias("year"),
            F.month("full_date").alias("month"),
            "price",
        ),
        "sigma_clip",
        "prices",
    )
    first = _round_stats(prices)
    groups = materialize(
        first.select(
            *GROUP,
            F.col("n").alias("n_obs"),
            F.col("n").alias("n_kept"),
            F.lit(1).alias("n_rounds"),
            F.array(F.struct("m", "s", "lo", "hi")).alias("bounds"),
            F.lit(True).alias("active"),
        ),
        "sigma_clip",
        "groups",
    )
    while True:
        active = groups.where("active").select(*GROUP, "bounds", "n_kept", "n_rounds")
        kept = prices.join(active.select(*GROUP, "bounds"), GROUP).where(_passes_all("bounds", z))
        stats = _round_stats(kept)
        step = active.join(stats, GROUP, "left").select(
            *GROUP,
            F.coalesce("n", F.lit(0)).alias("_n"),
            "n_kept",
            "n_rounds",
            "bounds",
            "m",
            "s",
            "lo",
            "hi",
        )
        removed = F.col("_n") < F.col("n_kept")
        updated = step.select(
            *GROUP,
            F.when(removed, F.col("_n")).otherwise(F.col("n_kept")).alias("n_kept"),
            F.when(removed, F.col("n_rounds") + 1).otherwise(F.col("n_rounds")).alias("n_rounds"),
            F.when(removed, F.concat("bounds", F.array(F.struct("m", "s", "lo", "hi"))))
            .otherwise(F.col("bounds"))
            .alias("bounds"),
            removed.alias("active"),
        )
        settled = groups.where(~F.col("active")).select(*GROUP, "n_kept", "n_rounds", "bounds", "active")
        n_obs = groups.select(*GROUP, "n_obs")
        groups = materialize(
            settled.unionByName(updated).join(n_obs, GROUP), "sigma_clip", "groups"
        )
        if groups.where("active").limit(1).count() == 0:
            break
    last = F.element_at("bounds", -1)
    return groups.select(
        *GROUP,
        "n_obs",
        "n_kept",
        F.col("n_rounds").cast("int").alias("n_rounds"),
        last["m"].alias("clipped_mean"),
        last["s"].alias("clipped_std"),
        last["lo"].alias("low"),
        last["hi"].alias("high"),
    )
