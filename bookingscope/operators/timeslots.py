"""When meetings happen: weekday by hour grid, hour histogram, weekday shares.

Every report here first reduces the rows to at most 7 x 24 counts, so the
filling, binning and windows that follow work on a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingscope.functions.numeric import percent_label
from bookingscope.functions.timefmt import weekday_index

HOURS = list(range(24))
HOUR_COLUMNS = [f"h{h:02d}" for h in HOURS]
# English weekday names, Monday first, as date_format(..., 'EEEE') prints them.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
HISTOGRAM_BINS = 24


def weekdays(spark: SparkSession) -> DataFrame:
    """Seven rows: ``weekday`` 0 (Monday) to 6 with ``day_of_week``."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return spark.range(7).select(
        F.col("id").cast("int").alias("weekday"),
        F.element_at(names, (F.col("id") + 1).cast("int")).alias("day_of_week"),
    )


def _with_weekday(view: DataFrame) -> DataFrame:
    return view.where(F.col("start_ts").isNotNull()).withColumn(
        "weekday", weekday_index(F.col("start_ts"))
    )


def weekday_hour_cells(view: DataFrame) -> DataFrame:
    """Long form of the grid: distinct bookings per (weekday, hour) that has any."""
    return (
        _with_weekday(view)
        .groupBy("weekday", F.hour("start_ts").alias("hour"))
        .agg(F.count_distinct("booking_id").alias("bookings"))
    )


def pivot_weekday_hours(cells: DataFrame) -> DataFrame:
    """Seven rows by ``h00``..``h23`` from (weekday, hour, bookings), zero-filled."""
    grid = cells.groupBy("weekday").agg(
        *[
            F.sum(F.when(F.col("hour") == h, F.col("bookings"))).alias(name)
            for h, name in zip(HOURS, HOUR_COLUMNS)
        ]
    )
    # At most seven rows, one per weekday, so broadcasting them is safe.
    filled = weekdays(cells.sparkSession).join(F.broadcast(grid), "weekday", "left")
    return filled.select(
        "weekday",
        "day_of_week",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in HOUR_COLUMNS],
    )


def weekday_hour_heatmap(view: DataFrame) -> DataFrame:
    """Distinct bookings by weekday and UTC hour of the start, any channel, 0 where none."""
    return pivot_weekday_hours(weekday_hour_cells(view))


def hour_histogram(view: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Rows in ``bins`` equal bins over the observed range of start hours.

    With ``lo`` and ``hi`` the least and greatest hour, hour ``h`` falls in
    bin ``min(bins-1, floor((h-lo)*bins/(hi-lo)))``, so the last bin is
    closed.  When every row has the same hour the bins span ``lo`` +/- 0.5
    and all rows fall in the middle bin.  No rows give no output.

    The rows are first counted per hour; those at most 24 counts are
    gathered into one summary row, from which every bin is computed, so the
    input is read once.
    """
    per_hour = (
        view.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    )
    summary = per_hour.agg(
        F.min("hour").alias("lo"),
        F.max("hour").alias("hi"),
        F.collect_list(F.struct("hour", "n")).alias("counts"),
    ).where(F.col("lo").isNotNull())
    lo, hi = F.col("lo"), F.col("hi")

    def bin_of(h):
        spread = F.least(F.lit(bins - 1), F.floor((h - lo) * bins / (hi - lo)))
        return F.when(hi > lo, spread).otherwise(F.lit(bins // 2))

    grid = summary.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi", "counts")
    in_bin = F.aggregate(
        "counts",
        F.lit(0).cast("long"),
        lambda acc, c: acc + F.when(bin_of(c["hour"]) == F.col("bin"), c["n"]).otherwise(F.lit(0)),
    )
    start = F.when(hi == lo, lo - 0.5).otherwise(lo.cast("double"))
    width = F.when(hi == lo, F.lit(1.0)).otherwise((hi - lo).cast("double"))
    return grid.select(
        F.col("bin").cast("int").alias("bin"),
        (start + F.col("bin") * width / bins).alias("lower"),
        (start + (F.col("bin") + 1) * width / bins).alias("upper"),
        in_bin.cast("long").alias("n"),
    )


def weekday_counts(view: DataFrame) -> DataFrame:
    """Rows per weekday of the start (not distinct bookings); all seven days, zeros included."""
    counts = _with_weekday(view).groupBy("weekday").agg(F.count(F.lit(1)).alias("n"))
    # At most seven rows, one per weekday, so broadcasting them is safe.
    return (
        weekdays(view.sparkSession)
        .join(F.broadcast(counts), "weekday", "left")
        .select("weekday", "day_of_week", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def weekday_share(counts: DataFrame) -> DataFrame:
    """Each weekday's percentage of all rows and its one-decimal label."""
    total = F.sum("n").over(Window.partitionBy())
    pct = F.try_divide(F.col("n") * 100.0, total)
    return counts.select("weekday", "day_of_week", "n", pct.alias("pct")).withColumn(
        "label", percent_label(F.col("pct"))
    )
