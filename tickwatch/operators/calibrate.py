"""Calibration statistics: rolling windows, score distributions and autocorrelation.

These describe a metric per coin so the detector's window and threshold can be
chosen. The rolling z-score here is the calibration score: the current row is part
of its own window and the deviation is the sample one, so it is a different number
from the detector's trailing z-score (see ``tickwatch.operators.detect``).

Rows of one coin are taken in event order: event_ts, event_id, then the metric,
NULLs last. Rows still tied are identical in every column used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.plans.workspace import save_table

VOL_SIZES = (6, 12, 18, 36, 72)
SWEEP_THRESHOLDS = (2.0, 2.5, 3.0, 3.5)
QUANTILE_PROBS = (0.001, 0.01, 0.05, 0.5, 0.95, 0.99, 0.999)


def _order_cols(metric: str) -> list[Column]:
    """Order of a key's rows in every rolling statistic."""
    return [F.col("event_ts").asc_nulls_last(), F.col("event_id").asc_nulls_last(),
            F.col(metric).asc_nulls_last()]


def _valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


SLICE_ROWS = 200_000  # rows of one key per slice of the row-count windows
RANGES: int | None = None  # tasks that put the rows in order; by default Spark decides by volume


def _numbered(rows: DataFrame, key: str, metric: str) -> DataFrame:
    """Adds _pos, the 0-based position of a row in its key's order.

    The rows are dealt to tasks by ranges of key and order, so that a busy key is spread
    by its volume, and stored in that order. A row's place in its task, shifted by what the
    key has in earlier tasks, is its position. There is one shift per key and task.
    """
    order = [F.col(key).asc_nulls_first(), *_order_cols(metric)]
    dealt = rows.repartitionByRange(RANGES, *order) if RANGES else rows.repartitionByRange(*order)
    stored = save_table(dealt.sortWithinPartitions(*order)
                        .withColumn("_row", F.monotonically_increasing_id()), "ordered-rows")
    task = F.shiftright("_row", 33)  # the upper bits of the row number
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = save_table(
        stored.groupBy(key, task.alias("_task")).agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"))
        .select(F.col(key).alias("_k"), "_task",
                (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("_shift")), "row-shifts")
    return (stored.join(shifts, F.col(key).eqNullSafe(F.col("_k")) & (task == F.col("_task")))
            .withColumn("_pos", F.col("_row") + F.col("_shift")).drop("_k", "_task", "_row", "_shift"))


def sliced_by_position(events: DataFrame, key: str, metric: str, context: int, carry: Sequence[str] = ()) -> DataFrame:
    """Cut each key's ordered rows into slices so a busy key spreads over many tasks.

    Keeps key, event_ts, event_id, metric and the carried columns, and adds ``_pos``,
    ``_slice`` and ``_own``. The last ``context`` rows of each slice are emitted once more
    into the next slice with ``_own`` false, so a frame of up to ``context`` preceding rows
    is complete. Windows then partition by (key, _slice) and order by _pos.
    """
    if context >= SLICE_ROWS:
        raise ValueError("slices must be longer than the context they carry")
    needed = dict.fromkeys([key, "event_ts", "event_id", metric, *carry])
    rows = _numbered(events.select(*needed), key, metric)
    own_slice = F.floor(F.col("_pos") / SLICE_ROWS)
    tail = F.pmod(F.col("_pos"), F.lit(SLICE_ROWS)) >= SLICE_ROWS - context
    targets = F.when(tail & F.lit(context > 0), F.array(own_slice, own_slice + 1)).otherwise(F.array(own_slice))
    return (rows.select("*", F.posexplode(targets).alias("_p", "_slice"))
            .withColumn("_own", F.col("_p") == 0).drop("_p"))


def _slice_order(key: str) -> Window:
    return Window.partitionBy(key, "_slice").orderBy("_pos")


def _last_rows(order: Window, size: int) -> Window:
    return order.rowsBetween(1 - size, Window.currentRow)


def rolling_volatility(events: DataFrame, metric: str = "percent_change_1h",
                       sizes: Sequence[int] = VOL_SIZES, key: str = "id") -> DataFrame:
    """vol_N: sample std of the metric over this row and the N - 1 before it.

    NULL until N rows exist, or when any of the N values is NULL or NaN.
    """
    rows = sliced_by_position(events, key, metric, max(sizes) - 1)
    order = _slice_order(key)
    value = F.col(metric)
    ok = F.when(_valid(value), 1)
    cols = []
    for n in sizes:
        frame = _last_rows(order, n)
        full = F.count(ok).over(frame) == n
        cols.append(F.when(full, F.stddev_samp(value).over(frame)).alias(f"vol_{n}"))
    return (rows.select(F.col(key), "event_ts", "event_id", value.alias("value"), "_own", *cols)
            .where(F.col("_own")).drop("_own"))


def rolling_stats(events: DataFrame, metric: str = "percent_change_1h", size: int = 12,
                  key: str = "id") -> DataFrame:
    """rolling_mean and rolling_std (sample) over this row and the size - 1 before it."""
    rows = sliced_by_position(events, key, metric, size - 1)
    frame = _last_rows(_slice_order(key), size)
    value = F.col(metric)
    full = F.count(F.when(_valid(value), 1)).over(frame) == size
    return rows.select(
        F.col(key), "event_ts", "event_id", value.alias("value"), "_own",
        F.when(full, F.avg(value).over(frame)).alias("rolling_mean"),
        F.when(full, F.stddev_samp(value).over(frame)).alias("rolling_std")
    ).where(F.col("_own")).drop("_own")


def rolling_zscore(events: DataFrame, metric: str = "percent_change_1h", size: int = 12,
                   key: str = "id") -> DataFrame:
    """Signed (value - rolling_mean) / rolling_std; NULL when the std is NULL or 0."""
    stats = rolling_stats(events, metric, size, key)
    std = F.col("rolling_std")
    z = F.when(std.isNotNull() & (std != 0), (F.col("value") - F.col("rolling_mean")) / std)
    return stats.select(F.col(key), "event_ts", "event_id", "value", z.alias("zscore"))


def threshold_sweep(scored: DataFrame, score_col: str = "zscore",
                    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
                    absolute: bool = True, total: Column | None = None) -> DataFrame:
    """flagged = rows with |score| > t (strictly); total = all rows unless given.

    One aggregate pass computes every threshold; the result is one row per threshold.
    """
    score = F.abs(F.col(score_col)) if absolute else F.col(score_col)
    aggs = [F.count_if(score > F.lit(float(t))).alias(f"f{i}") for i, t in enumerate(thresholds)]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    wide = scored.agg(*aggs)
    tot = F.col("_rows") if total is None else total
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"f{i}").alias("flagged"))
        for i, t in enumerate(thresholds)]))
    out = wide.select(rows.alias("s"), tot.cast("long").alias("total"))
    return out.select(
        "s.threshold", "s.flagged", "total",
        F.when(F.col("total") > 0, F.col("s.flagged") / F.col("total")).alias("rate"))


def excess_kurtosis(scored: DataFrame, score_col: str = "zscore") -> DataFrame:
    """n and biased excess kurtosis m4 / m2^2 - 3 of the non-NULL scores (one row)."""
    z = F.col(score_col)
    agg = scored.where(z.isNotNull()).agg(F.count(z).alias("n"),
                                          F.kurtosis(z).alias("k"),
                                          F.var_pop(z).alias("m2"))
    k = F.when((F.col("n") > 0) & (F.col("m2") > 0) & ~F.isnan(F.col("k")), F.col("k"))
    return agg.select(F.col("n").cast("long"), k.alias("kurtosis"))


def histogram(scored: DataFrame, score_col: str = "zscore", bins: int = 100) -> DataFrame:
    """Equal-width bins from the smallest to the largest non-NULL score, last bin closed.

    When all values are equal the range is value - 0.5 to value + 0.5. Empty bins are
    returned with count 0; no rows when there are no values. The bounds are scalar
    subqueries, so no row is brought to the driver and nothing is cross-joined.
    """
    z = F.col(score_col)
    vals = scored.where(z.isNotNull()).select(z.alias("z"))
    # one scalar subquery for both bounds, bound once in each expression below
    bounds = vals.agg(F.struct(F.min("z").alias("lo"), F.max("z").alias("hi")).alias("b")).scalar()

    def edges(b):
        flat = b["lo"] == b["hi"]
        return F.struct(F.when(flat, b["lo"] - 0.5).otherwise(b["lo"]).alias("lo"),
                        F.when(flat, b["hi"] + 0.5).otherwise(b["hi"]).alias("hi"))

    def bin_of(r):
        raw = F.floor((F.col("z") - r["lo"]) / (r["hi"] - r["lo"]) * F.lit(bins)).cast("int") + 1
        return F.least(raw, F.lit(bins))

    def bin_edges(r):
        width = (r["hi"] - r["lo"]) / F.lit(bins)
        return F.struct((r["lo"] + (F.col("bin") - 1) * width).alias("lower"),
                        (r["lo"] + F.col("bin") * width).alias("upper"),
                        r["lo"].isNotNull().alias("any"))

    # the subquery is projected once as a column and only that column is reused
    ranged = vals.select("z", bounds.alias("b")).select("z", edges(F.col("b")).alias("r"))
    counts = ranged.groupBy(bin_of(F.col("r")).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = scored.sparkSession
    # at most `bins` rows on each side: a bounded broadcast
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    joined = grid.join(F.broadcast(counts), "bin", "left")
    framed = (joined.select("bin", "count", bounds.alias("b"))
              .select("bin", "count", edges(F.col("b")).alias("r"))
              .select("bin", "count", bin_edges(F.col("r")).alias("e")))
    return (framed.where(F.col("e.any"))
            .select("bin", "e.lower", "e.upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def approx_quantiles(scored: DataFrame, score_col: str = "zscore",
                     probs: Sequence[float] = QUANTILE_PROBS, accuracy: int = 20000) -> DataFrame:
    """Approximate quantiles of the non-NULL scores, rank error at most N / accuracy."""
    z = F.col(score_col)
    q = scored.agg(F.percentile_approx(z, list(probs), accuracy).alias("q"))
    rows = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("z"))
    return q.select(F.inline(F.coalesce(
        rows, F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                           F.array_repeat(F.lit(None).cast("double"), len(probs)).alias("z")))))


def autocorrelation(events: DataFrame, metric: str = "percent_change_1h", max_lag: int = 72,
                    key: str = "id", z_band: float = 1.96) -> DataFrame:
    """Per key, ACF at lags 0..min(max_lag, n - 1) with the 95% Bartlett band.

    x is the key's metric in event order with NULL and NaN dropped, d = x - mean(x);
    acf_k = sum(d_i * d_(i-k)) / sum(d_i^2) over the whole series, and
    band_k = 1.96 * sqrt((1 + 2 * sum_{j<k, j>=1} acf_j^2) / n) (0 at lag 0).
    NULL acf and band when the series is flat. Lagged products are summed by a
    partial (map-side) aggregate; only one small row per key and lag is shuffled.
    """
    value = F.col(metric)
    x = events.where(_valid(value)).select(F.col(key), "event_ts", "event_id", value.alias("x"))
    means = x.groupBy(key).agg(F.avg("x").alias("_mu"))
    x = x.join(means, key).withColumn("d", F.col("x") - F.col("_mu"))
    x = sliced_by_position(x, key, "x", max_lag, carry=["d"])
    order = _slice_order(key)
    lagged = [F.lit(1.0) * F.col("d") * F.col("d")] + [
        F.col("d") * F.lag("d", k).over(order) for k in range(1, max_lag + 1)]
    x = x.select(F.col(key), "x", "_own", *[c.alias(f"p{k}") for k, c in enumerate(lagged)])
    x = x.where(F.col("_own"))
    sums = x.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("x") == F.max("x")).alias("flat"),
        *[F.sum(f"p{k}").alias(f"s{k}") for k in range(max_lag + 1)])
    per_lag = sums.select(
        F.col(key), "n", "flat", "s0",
        F.posexplode(F.array(*[F.col(f"s{k}") for k in range(max_lag + 1)])).alias("lag", "s"))
    per_lag = per_lag.where(F.col("lag") <= F.col("n") - 1)
    acf = F.when(~F.col("flat"), F.col("s") / F.col("s0"))
    per_lag = per_lag.withColumn("acf", acf)
    lag_order = Window.partitionBy(key).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(lag_order),
                       F.lit(0.0))
    band = F.when(F.col("flat"), F.lit(None).cast("double")).when(F.col("lag") == 0, F.lit(0.0)) \
        .otherwise(F.lit(z_band) * F.sqrt((1 + 2 * prior) / F.col("n")))
    return per_lag.select(F.col(key), F.col("lag").cast("int"), "acf", band.alias("band"))


def metric_series(quotes: DataFrame, symbol: str, metric: str = "percent_change_1h") -> DataFrame:
    """One symbol's metric in time order (NULLs last), whatever the coin id."""
    return (quotes.where(F.col("symbol") == F.lit(symbol))
            .select(F.col("last_updated").alias("event_ts"), F.col(metric).alias("value"))
            .orderBy(F.col("event_ts").asc_nulls_last()))


def order_series(events: DataFrame, n: int = 72) -> DataFrame:
    """The first n events in coin and time order, numbered from 1 (a top-k report)."""
    keys = [F.col(c).asc_nulls_last() for c in
            ("id", "event_ts", "event_id", "percent_change_1h", "symbol")]
    top = events.select("id", "event_ts", "event_id", "symbol", "price",
                        "percent_change_1h").orderBy(*keys).limit(n)
    # n rows at most: numbering them in one partition is bounded work
    pos = F.row_number().over(Window.orderBy(*keys)).cast("int")
    return top.select(pos.alias("position"), "id", "event_ts", "event_id", "symbol", "price",
                      "percent_change_1h")
