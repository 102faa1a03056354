"""Dashboard queries over the warehouse alert table and the polled quotes.

Every function returns a lazy DataFrame; nothing is collected. The symbol map
(distinct id, name, symbol) grows with the data, so joins against it carry no
broadcast hint: adaptive execution broadcasts it only when its measured size is
under the session's broadcast threshold and sort-merges it otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.display import round_stats

NO_COIN = "—"  # the dash shown when no coin qualifies

ALERT_TABLE_COLUMNS = ["alert_id", "event_id", "id", "event_ts", "curr_price", "past_prices",
                       "past_timestamps", "mean", "std", "z_score", "event_dt"]


def _day(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, date):
        return F.lit(value)
    return F.to_date(F.lit(str(value)))


def filter_alerts(alerts: DataFrame, start=None, end=None, min_z: float = 3.0) -> DataFrame:
    """z_score >= min_z and, when both dates are given, start <= event_dt <= end."""
    cond = F.col("z_score") >= F.lit(float(min_z))
    lo, hi = _day(start), _day(end)
    if lo is not None and hi is not None:
        cond = cond & F.col("event_dt").between(lo, hi)
    return alerts.where(cond)


def symbol_map(quotes: DataFrame) -> DataFrame:
    """Distinct (id, name, symbol), text as stored, ordered by symbol, NULLs last."""
    return (quotes.select("id", "name", "symbol").distinct()
            .orderBy(F.col("symbol").asc_nulls_last(), F.col("id").asc_nulls_last(),
                     F.col("name").asc_nulls_last()))


def _symbol_triples(quotes: DataFrame) -> DataFrame:
    return quotes.select("id", "name", "symbol").distinct()


def first_symbols(quotes: DataFrame) -> DataFrame:
    """Per id the lowest non-NULL symbol in code-point order (partial aggregate)."""
    return (quotes.where(F.col("symbol").isNotNull() & F.col("id").isNotNull())
            .groupBy("id").agg(F.min("symbol").alias("first_symbol")))


def label_keys(alerts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each alert's id labelled by its first symbol, else the id in decimal."""
    joined = alerts.join(first_symbols(quotes), "id", "left")
    label = F.coalesce(F.col("first_symbol"), F.col("id").cast("string"))
    return joined.select("alert_id", "event_id", "id", label.alias("label"))


def alerts_with_symbols(alerts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every alert joined on id to every symbol-map triple; renamed coins repeat."""
    triples = _symbol_triples(quotes).where(F.col("id").isNotNull())
    cols = [c for c in alerts.columns]
    return alerts.join(triples, "id", "left").select(*cols, "name", "symbol")


def resolve_symbol(quotes: DataFrame, symbol: str) -> Column:
    """Scalar subquery: the lowest id among rows whose symbol equals ``symbol`` exactly."""
    return quotes.where(F.col("symbol") == F.lit(symbol)).agg(F.min("id")).scalar()


def select_coin(events: DataFrame, quotes: DataFrame, symbol: str) -> DataFrame:
    """Every event of the coin a symbol resolves to, whatever symbol each row carries."""
    coin = resolve_symbol(quotes, symbol)
    return events.where(F.col("id") == coin).select(
        "event_id", "id", "name", "symbol", "price", "event_ts")


def price_history_with_alerts(events: DataFrame, quotes: DataFrame, alerts: DataFrame,
                              symbol: str, start=None, end=None, min_z: float = 3.0) -> DataFrame:
    """A coin's prices in time order with its filtered alerts laid over matching events."""
    coin = resolve_symbol(quotes, symbol)
    history = select_coin(events, quotes, symbol)
    marks = (filter_alerts(alerts, start, end, min_z).where(F.col("id") == coin)
             .select("event_id", F.col("curr_price").alias("alert_price"), "z_score",
                     "mean", "std"))
    return (history.join(marks, "event_id", "left")
            .select("event_id", "event_ts", "price", "alert_price", "z_score", "mean", "std")
            .orderBy(F.col("event_ts").asc_nulls_last(), "event_id"))


def price_range(quotes: DataFrame) -> DataFrame:
    """Per id the price range and the padded chart range (30% of range, or 10% of a flat price)."""
    p = F.col("price")
    agg = (quotes.where(p.isNotNull() & ~F.isnan(p) & F.col("id").isNotNull())
           .groupBy("id").agg(F.min(p).alias("price_min"), F.max(p).alias("price_max")))
    pad = F.when(F.col("price_max") != F.col("price_min"),
                 F.lit(0.3) * (F.col("price_max") - F.col("price_min"))) \
        .otherwise(F.lit(0.1) * F.col("price_min"))
    return agg.select("id", "price_min", "price_max",
                      (F.col("price_min") - pad).alias("y_min"),
                      (F.col("price_max") + pad).alias("y_max"))


def total_alerts(filtered: DataFrame) -> DataFrame:
    return filtered.agg(F.count(F.lit(1)).cast("long").alias("total_alerts"))


def max_z_score(filtered: DataFrame) -> DataFrame:
    return filtered.agg(F.coalesce(F.max("z_score"), F.lit(0.0)).alias("max_z_score"))


def keys_flagged(filtered: DataFrame) -> DataFrame:
    return filtered.agg(F.count_distinct("id").cast("long").alias("keys_flagged"))


def most_alerted(filtered: DataFrame, quotes: DataFrame) -> DataFrame:
    """The id with most filtered alerts (ties to the lowest id), labelled by first symbol.

    Always one row: the dash, NULL id and 0 alerts when no filtered row has an id.
    """
    counts = filtered.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("alerts"))
    best = counts.agg(F.max_by(F.struct("id", "alerts"),
                               F.struct(F.col("alerts"), -F.col("id").cast("long"))).alias("b"))
    best = best.select(F.col("b.id").alias("id"), F.col("b.alerts").alias("alerts"))
    labelled = best.join(first_symbols(quotes), "id", "left")
    label = F.when(F.col("id").isNull(), F.lit(NO_COIN)).otherwise(
        F.coalesce(F.col("first_symbol"), F.col("id").cast("string")))
    return labelled.select(label.alias("label"), "id",
                           F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"))


def dashboard_summary(filtered: DataFrame, quotes: DataFrame) -> DataFrame:
    """Overview row: total alerts, most alerted coin, highest z-score and coins flagged."""
    stats = filtered.agg(
        F.count(F.lit(1)).cast("long").alias("total_alerts"),
        F.coalesce(F.max("z_score"), F.lit(0.0)).alias("max_z_score"),
        F.count_distinct("id").cast("long").alias("keys_flagged"))
    label = most_alerted(filtered, quotes).select("label").scalar()
    return stats.select("total_alerts", label.alias("most_alerted"), "max_z_score",
                        "keys_flagged")


def alerts_per_day(filtered: DataFrame) -> DataFrame:
    return filtered.groupBy("event_dt").agg(F.count(F.lit(1)).cast("long").alias("alerts"))


def alert_bounds(alerts: DataFrame) -> DataFrame:
    """First and last alert date and highest z over all alerts: limits of the controls."""
    return alerts.agg(F.min("event_dt").alias("first_date"), F.max("event_dt").alias("last_date"),
                      F.max("z_score").alias("max_z"))


def recent_alerts(filtered: DataFrame, quotes: DataFrame, n: int = 50) -> DataFrame:
    """The n newest filtered alerts with coin symbol and name, rounded for display."""
    # every event kept has a row of its own at least, so n events give the first n rows
    event = [F.col("event_ts").desc_nulls_first(), F.col("event_id").asc_nulls_first()]
    newest = filtered.select("event_ts", "event_id").distinct().orderBy(*event).limit(n)
    of_event = [filtered[c].eqNullSafe(newest[c]) for c in ("event_ts", "event_id")]
    joined = alerts_with_symbols(filtered.join(newest, of_event, "left_semi"), quotes)
    keys = [F.col("event_ts").desc_nulls_first(), F.col("event_id").asc_nulls_first(),
            F.col("symbol").asc_nulls_first(), F.col("name").asc_nulls_first(),
            F.col("curr_price").asc_nulls_first(), F.col("mean").asc_nulls_first(),
            F.col("std").asc_nulls_first(), F.col("z_score").asc_nulls_first()]
    top = joined.orderBy(*keys).limit(n)
    # at most n rows: numbering them in one partition is bounded work
    pos = F.row_number().over(Window.orderBy(*keys)).cast("int")
    shaped = top.select(pos.alias("position"), F.col("event_ts").alias("time"),
                        F.col("symbol").alias("coin"), "name",
                        F.col("curr_price").alias("price_at_alert"),
                        F.col("mean").alias("window_mean"),
                        F.col("std").alias("window_stddev"), "z_score")
    return round_stats(shaped, ("price_at_alert", "window_mean", "window_stddev", "z_score"))


def symbol_choices(quotes: DataFrame, preferred: str = "BTC") -> DataFrame:
    """Distinct non-NULL symbols in code-point order; the default is marked."""
    symbols = quotes.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    has_pref = symbols.where(F.col("symbol") == F.lit(preferred)).exists()
    first = symbols.agg(F.min("symbol")).scalar()
    is_default = F.when(has_pref, F.col("symbol") == F.lit(preferred)).otherwise(
        F.col("symbol") == first)
    return symbols.select("symbol", is_default.alias("is_default")).orderBy("symbol")


def hourly_price_bars(quotes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Open, high, low and close per coin and hour of event time, with that hour's alerts.

    Repeated polls without news count once. An hour needs a priced quote to have a row.
    """
    price = F.col("price")
    priced = quotes.where(F.col("last_updated").isNotNull() & price.isNotNull() & ~F.isnan(price))
    at = F.struct("last_updated", "polled_at", "price")
    bars = priced.groupBy("id", F.date_trunc("hour", "last_updated").alias("hour")).agg(
        F.min(at)["price"].alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max(at)["price"].alias("close"), F.count_distinct(F.struct("last_updated", "price")).alias("quotes"))
    hits = alerts.groupBy("id", F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count_distinct("event_id").alias("alerts"))
    return bars.join(hits, ["id", "hour"], "left").withColumn("alerts", F.coalesce("alerts", F.lit(0)))
