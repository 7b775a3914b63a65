"""Statistics behind the distribution plots: sampling, log-scale histogram, kernel density.

All three are distributed aggregations; per-type constants (minimum, maximum, count,
standard deviation) come from one small ``groupBy('type')`` that is broadcast back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaprot.functions.columns import uniform_fraction


def sample_values(df: DataFrame, key_cols: list[str], fraction: float = 0.3, seed: int = 0) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its key.

    Independent of the value, repeatable across runs and partitionings.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must be between 0 and 1, got {fraction!r}")
    return df.where(uniform_fraction(*key_cols, seed=seed) < F.lit(fraction))


def _log_values(df: DataFrame, value_col: str) -> DataFrame:
    return df.where(F.col(value_col) > 0).select("type", F.log10(value_col).alias("x"))


def log_histogram(df: DataFrame, value_col: str = "sum_proportion", bins: int = 200) -> DataFrame:
    """Percent of positive values per equal-width bin of ``log10(value)``, per type.

    ``bins`` bins span the type's minimum to maximum; the maximum goes to the last bin
    and a type whose values are all equal has them all in bin 0. Empty bins are listed.
    """
    xs = _log_values(df, value_col)
    stats = xs.groupBy("type").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n_values")
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    raw_bin = F.floor((F.col("x") - F.col("lo")) / F.col("w"))
    binned = xs.join(F.broadcast(stats), "type").select(
        "type",
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(F.least(raw_bin, F.lit(bins - 1)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy("type", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("type", "lo", "w", "n_values", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["type", "bin"], "left").select(
        "type",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.lit(100.0) * F.coalesce(F.col("n"), F.lit(0)) / F.col("n_values")).alias("percent"),
    )


def log_density(df: DataFrame, value_col: str = "sum_proportion", grid: int = 200) -> DataFrame:
    """Gaussian kernel density of ``log10(value)`` per type on ``grid`` evenly spaced points.

    Bandwidth is Scott's rule ``h = s * n^(-1/5)`` (``s`` with divisor n - 1); the grid runs
    from ``min - 3h`` to ``max + 3h``. Equal values are merged with a multiplicity first,
    then every distinct value meets every grid point in a partially aggregated sum, so
    the work is spread over all tasks and nothing per type is collected.
    """
    xs = _log_values(df, value_col)
    stats = xs.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.countDistinct("x").alias("n_distinct"),
    ).where(F.col("n_distinct") >= 2)
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("g_lo", F.col("lo") - 3 * F.col("h")).withColumn(
        "step", ((F.col("hi") + 3 * F.col("h")) - F.col("g_lo")) / F.lit(float(grid - 1))
    )
    values = xs.groupBy("type", "x").agg(F.count(F.lit(1)).alias("m"))
    points = stats.select(
        "type", "n", "h", "g_lo", "step", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("g")
    ).withColumn("gx", F.col("g_lo") + F.col("g") * F.col("step"))
    # One row per type and grid point (two types x 200 points): bounded, so broadcast.
    pairs = values.join(F.broadcast(points), "type")
    z = (F.col("gx") - F.col("x")) / F.col("h")
    kernel = F.col("m") * F.exp(-(z * z) / F.lit(2.0))
    sums = pairs.groupBy("type", "g", "gx", "n", "h").agg(F.sum(kernel).alias("k"))
    return sums.select(
        "type",
        F.col("g").cast("int").alias("g"),
        F.col("gx").alias("x"),
        (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def log_cell_distribution(df: DataFrame, value_col: str, bins: int = 200) -> DataFrame:
    """``log_histogram`` with the bins' edges as values, and the density at each bin's middle.

    The density is a Gaussian kernel density of ``log10(value)`` with bandwidth
    ``s * n^(-1/5)``; it is null for a type whose values are all equal.
    """
    histogram = log_histogram(df, value_col, bins)
    xs = _log_values(df, value_col)
    spread = xs.groupBy("type").agg(
        (F.stddev_samp("x") * F.pow(F.count("*").cast("double"), F.lit(-0.2))).alias("h")
    )
    middles = histogram.where("bin_high > bin_low").select(
        "type", "bin", ((F.col("bin_low") + F.col("bin_high")) / 2).alias("middle")
    )
    # One row per type and bin: bounded, so broadcast.
    points = F.broadcast(middles.join(spread, "type"))
    values = xs.groupBy("type", "x").agg(F.count("*").alias("m"))
    z = (F.col("middle") - F.col("x")) / F.col("h")
    kernel = F.col("m") * F.exp(-(z * z) / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    density = values.join(points, "type").groupBy("type", "bin").agg((F.sum(kernel) / F.sum("m")).alias("density"))
    return histogram.join(density, ["type", "bin"], "left").select(
        "type", "bin",
        F.pow(F.lit(10.0), "bin_low").alias("value_low"),
        F.pow(F.lit(10.0), "bin_high").alias("value_high"),
        F.col("n").alias("n_cells"), "percent", "density",
    )
