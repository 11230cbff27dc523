"""Exact statistics of numeric series: moments, quantiles, histograms, densities and box plots.

All are computed from *value counts*: one row per ``series`` and distinct ``value`` with its
``frequency``. Map-side aggregation reduces a frequent value to one row per task before the shuffle.
Callers list their series explicitly, so a table with one row per series is safe to broadcast.
"""

import math
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillhouse.functions import quoted
from tillhouse.functions.money import null_to_zero, sum_or_zero
from tillhouse.functions.times import epoch_seconds, from_epoch_seconds
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.ranking import running_total

QUARTILES = {"p25": Decimal("0.25"), "median": Decimal("0.5"), "p75": Decimal("0.75")}
# Beyond this many bandwidths a Gaussian kernel is below 1e-31 of its peak.
KERNEL_RADIUS = 12
MIN_CURVE_HEIGHT = 1e-6


def value_counts(df: DataFrame, series_cols: Mapping[str, str]) -> DataFrame:
    """Compute value counts for several columns in a single scan.

    ``series_cols`` maps series names to columns. Null and NaN values are dropped.
    """
    renamed = df.select(
        *(F.col(column).alias(name) for name, column in series_cols.items())
    )
    unpivoted = renamed.unpivot(
        [], [quoted(name) for name in series_cols], "series", "value"
    )
    grouped = unpivoted.dropna(subset="value").groupBy("series", "value")
    return grouped.agg(F.count("*").alias("frequency"))


def _basic_stats(counts: DataFrame) -> DataFrame:
    mean = F.sum(F.col("value") * F.col("frequency")).cast("double") / F.sum(
        "frequency"
    )
    return counts.groupBy("series").agg(
        F.sum("frequency").alias("value_count"),
        # Clamp the mean to [min, max] so a constant series has a standard deviation of exactly 0.
        F.least(F.greatest(mean, F.min("value")), F.max("value")).alias("mean"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )


def _quantile(probability: Decimal) -> Column:
    """Interpolate between the two sorted values around index ``probability * (n - 1)``."""
    index = f"{probability:f} * (value_count - 1)"
    lower = f"min(value) FILTER (WHERE through > floor({index}))"
    upper = f"min(value) FILTER (WHERE through > ceil({index}))"
    fraction = f"CAST({index} % 1 AS DECIMAL(4, 4))"
    return F.expr(f"{lower} + {fraction} * ({upper} - {lower})")


def summarise(
    counts: DataFrame,
    quantiles: Mapping[str, Decimal] | None = None,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute count, mean, min, max, sample stddev, quantiles and ``extra_aggs`` per series.

    Quantiles are exact for probabilities with up to four decimal places. They use a distributed
    cumulative count, whereas Spark's ``percentile`` collects all of a series' values in one task.
    """
    if quantiles:
        counts = running_total(
            counts, "series", ["value"], F.col("frequency"), "through"
        )
    stats = _basic_stats(counts)
    sum_of_squares = F.expr("sum(frequency * pow(CAST(value AS DOUBLE) - mean, 2))")
    return (
        counts.join(F.broadcast(stats), "series")
        .groupBy(*stats.columns)
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, F.col("value_count") - 1)).alias(
                "stddev"
            ),
            *(
                _quantile(probability).alias(name)
                for name, probability in (quantiles or {}).items()
            ),
            *extra_aggs,
        )
    )


def _fill_missing_series(stats: DataFrame, series_names: Iterable[str]) -> DataFrame:
    rows = [{"series": name} for name in series_names]
    all_series = literal_rows(stats.sparkSession, rows, "series string")
    return all_series.join(stats, "series", "left").withColumn(
        "value_count", null_to_zero("value_count")
    )


def describe(counts: DataFrame, series_names: Iterable[str]) -> DataFrame:
    """Return count, mean, stddev, min, max and quartiles per series, including empty series."""
    stat_cols = ("mean", "stddev", "minimum", *QUARTILES, "maximum")
    return _fill_missing_series(summarise(counts, QUARTILES), series_names).select(
        "series", "value_count", *(F.col(name).cast("double") for name in stat_cols)
    )


def describe_timestamps(counts: DataFrame, series_names: Iterable[str]) -> DataFrame:
    """Like ``describe``, for timestamps. The exact mean and quartiles are floored to the second."""
    total = "sum(value * frequency)"
    mean = F.expr(
        f"({total} - pmod({total}, value_count)) DIV value_count AS whole_mean"
    )
    stats = summarise(
        counts.withColumn("value", epoch_seconds("value")), QUARTILES, mean
    )
    return _fill_missing_series(stats, series_names).select(
        "series",
        "value_count",
        from_epoch_seconds("whole_mean").alias("mean"),
        from_epoch_seconds("minimum").alias("earliest"),
        *(from_epoch_seconds(F.floor(name)).alias(name) for name in QUARTILES),
        from_epoch_seconds("maximum").alias("latest"),
    )


def histogram(counts: DataFrame, num_bins: Column) -> DataFrame:
    """Compute an equal-width histogram over each series' range, including empty bins.

    ``num_bins`` may depend on ``series``. Each bin includes its lower edge, and the last bin also
    includes its upper edge. The range of a constant series is padded by 0.5 on each side.
    """
    padding = F.expr("IF(minimum = maximum, 0.5, 0)")
    ranges = _basic_stats(counts).select(
        "series",
        num_bins.alias("bins"),
        (F.col("minimum") - padding).alias("low"),
        (F.col("maximum") - F.col("minimum") + 2 * padding).alias("width"),
    )
    is_float = isinstance(counts.schema["value"].dataType, FloatType | DoubleType)
    bin_index = f"floor((value - low) * bins {'/' if is_float else 'DIV'} width)"
    binned = counts.join(F.broadcast(ranges), "series").select(
        *ranges.columns,
        F.expr(f"CAST(least({bin_index} + 1, bins) AS INT) AS bin"),
        "frequency",
    )
    empty_bins = ranges.selectExpr(
        "*", "explode(sequence(1, bins)) AS bin", "0L AS frequency"
    )
    return (
        binned.unionByName(empty_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("frequency").alias("value_count"))
        .selectExpr(
            "series",
            "bin",
            "CAST(low * bins + width * (bin - 1) AS DOUBLE) / bins AS lower_edge",
            "CAST(low * bins + width * bin AS DOUBLE) / bins AS upper_edge",
            "value_count",
        )
    )


def density_curve(
    counts: DataFrame, num_bins: Column, num_points: int = 200
) -> DataFrame:
    """Estimate Gaussian kernel density at evenly spaced points, scaled to overlay ``histogram``.

    The bandwidth follows Scott's rule. Each distinct value contributes to the points within its
    kernel radius, and contributions are summed map-side. A constant series produces no rows.
    """
    grids = (
        summarise(counts)
        .filter("minimum < maximum")
        .withColumns(
            {"bins": num_bins, "width": F.expr("CAST(maximum - minimum AS DOUBLE)")}
        )
        .selectExpr(
            "series",
            "CAST(minimum AS DOUBLE) AS low",
            f"width / {num_points - 1} AS step",
            "width / bins AS bin_width",
            "stddev * pow(value_count, -0.2) AS bandwidth",
        )
    )
    radius = f"{KERNEL_RADIUS} * bandwidth"
    first_point = f"greatest(floor((value - low - {radius}) / step), 0)"
    last_point = f"least(ceil((value - low + {radius}) / step), {num_points - 1})"
    kernel_weights = (
        counts.withColumn("value", F.col("value").cast("double"))
        .join(F.broadcast(grids), "series")
        .withColumn(
            "point", F.expr(f"explode(sequence(int({first_point}), int({last_point})))")
        )
        .selectExpr(
            *grids.columns,
            "point",
            "frequency * exp(-0.5 * pow((low + point * step - value) / bandwidth, 2)) AS weight",
        )
    )
    grid_points = grids.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) point", "0D weight"
    )
    height = (
        F.sum("weight")
        * F.col("bin_width")
        / (F.col("bandwidth") * math.sqrt(math.tau))
    )
    return (
        kernel_weights.unionByName(grid_points)
        .groupBy(*grids.columns, "point")
        .agg(F.when(height >= MIN_CURVE_HEIGHT, height).otherwise(0.0).alias("height"))
        .selectExpr("series", "point", "low + point * step AS x", "height")
    )


def box_stats(counts: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts using Tukey's fences (1.5 * IQR)."""
    quartiles = summarise(counts, QUARTILES).selectExpr(
        "series", "value_count", "p25 AS q1", "median", "p75 AS q3"
    )
    is_inlier = F.expr("value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)")
    value = F.col("value").cast("double")
    return (
        counts.join(F.broadcast(quartiles), "series")
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("lower_whisker"),
            F.max(F.when(is_inlier, value)).alias("upper_whisker"),
            sum_or_zero(F.when(~is_inlier, F.col("frequency"))).alias("outlier_count"),
        )
        .withColumns(
            {name: F.col(name).cast("double") for name in ("q1", "median", "q3")}
        )
    )
