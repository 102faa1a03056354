"""The streaming detector: per-coin state carried across micro-batches.

Each coin's history is kept in the state store as two flat arrays (event time in
microseconds, metric value). For each micro-batch, all of a coin's rows are gathered
first and sorted by (event_ts, event_id, value), so a large backfill split into
several Arrow chunks is still scored in event order. Each row is scored against the
stored history trimmed to the window, with the same rules as the batch detector,
then joins the history. Rows with a NULL or NaN metric are never scored and never
join the history. Rows at or behind the watermark are dropped by Spark before they
reach the state function; they still reach the raw event sink.

A row that arrives out of order in a later batch is scored against the history as
stored, which may contain newer points (a negative age passes the window test);
the batch detector, which sees all rows at once, uses true event order instead.

The state's timeout is the newest stored time plus ``timeout_hours``, and never at
or behind the current watermark, which Spark would reject. When it fires the coin's
state is dropped and nothing is emitted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickwatch.config import DetectorConfig

STATE_SCHEMA = "ts_us ARRAY<BIGINT>, vals ARRAY<DOUBLE>"


def _output_schema(key_type: str) -> str:
    return (f"id {key_type}, event_id STRING, event_ts_us BIGINT, curr_val DOUBLE, "
            "past_vals ARRAY<DOUBLE>, past_ts_us ARRAY<BIGINT>, mean DOUBLE, std DOUBLE, "
            "z_score DOUBLE")


def _micros(ts: pd.Series) -> np.ndarray:
    return ts.to_numpy(dtype="datetime64[us]").astype("int64")


def score_rows(hist_ts: list, hist_vals: list, rows: pd.DataFrame, cfg: DetectorConfig):
    """Score sorted rows against a history; returns alerts and the updated history.

    A row's baseline is the end of the history and the rows right before it, so running
    sums score all rows at once. Likely alerts are then scored from their listed baseline.
    """
    window, min_points, min_z = cfg.window_us, cfg.min_data_points, cfg.min_z_score
    ts_us = _micros(rows["event_ts"])
    order = np.argsort(np.asarray(hist_ts, dtype="int64"), kind="stable")
    h_ts = np.asarray(hist_ts, dtype="int64")[order]
    size = len(h_ts)
    times = np.concatenate([h_ts, ts_us])
    values = np.concatenate([np.asarray(hist_vals, dtype="float64")[order],
                             rows["value"].to_numpy(dtype="float64")])
    at = size + np.arange(len(ts_us))
    old = np.searchsorted(h_ts, ts_us - window)  # the baseline is old..size and new..at
    new = size + np.searchsorted(ts_us, ts_us - window)
    n = size - old + at - new

    # where the run of equal values that ends at a place began
    changed = np.concatenate([[False], values[1:] != values[:-1]])
    run = np.maximum.accumulate(np.where(changed, np.arange(len(values)), 0))
    no_old, no_new = old == size, new == at
    flat = ((no_old | (run[size - 1] <= old)) & (no_new | (run[at - 1] <= new))
            & (no_old | no_new | (values[size - 1] == values[at - 1])))

    with np.errstate(all="ignore"):
        centred = values - values.mean()
        sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
        mean, square = ((s[size] - s[old] + s[at] - s[new]) / n for s in (sums, squares))
        var = square - mean ** 2
        precise = var * n > 1e-9 * squares[-1]
        likely = ~precise | (np.abs(centred[at] - mean) / np.sqrt(var) > min_z - 1e-3 * max(1.0, abs(min_z)))
    alerts = []
    for i in np.flatnonzero((n > min_points) & np.where(flat, 0.0 > min_z, likely)):
        past = np.r_[old[i]:size, new[i]:at[i]]
        base, x = values[past], values[at[i]]
        mean = float(np.sum(base)) / len(base)
        std = 0.0 if flat[i] else float(np.sqrt(np.sum((base - mean) ** 2) / len(base)))
        z = abs(x - mean) / std if std > 0 else 0.0
        if z > min_z:
            alerts.append((rows["event_id"].iloc[i], int(ts_us[i]), float(x), base.tolist(),
                           times[past].tolist(), mean, std, z))
    keep = times >= ts_us[-1] - window
    return alerts, times[keep], values[keep]


def make_state_function(cfg: DetectorConfig):
    """The per-key function given to applyInPandasWithState."""
    timeout_ms = cfg.timeout_ms

    def update(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            stored = state.get
            hist_ts, hist_vals = list(stored[0] or []), list(stored[1] or [])
        else:
            hist_ts, hist_vals = [], []
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        rows = rows.sort_values(["event_ts", "event_id", "value"], kind="mergesort")
        alerts, h_ts, h_v = score_rows(hist_ts, hist_vals, rows, cfg)
        state.update((h_ts.tolist(), h_v.tolist()))
        newest_ms = int(h_ts.max()) // 1000 if len(h_ts) else 0
        watermark_ms = state.getCurrentWatermarkMs()
        state.setTimeoutTimestamp(max(newest_ms + timeout_ms, watermark_ms + 1))
        if alerts:
            out = pd.DataFrame(alerts, columns=["event_id", "event_ts_us", "curr_val", "past_vals",
                                                "past_ts_us", "mean", "std", "z_score"])
            out.insert(0, "id", key[0])
            yield out

    return update


def detect_stream(events: DataFrame, cfg: DetectorConfig = DetectorConfig(),
                  key: str = "id") -> DataFrame:
    """Alerts of a streaming (or batch) event DataFrame, in the detector's alert columns."""
    metric = cfg.metric_column
    m = F.col(metric)
    inputs = (events.withWatermark("event_ts", cfg.watermark_duration)
              .where(F.col(key).isNotNull() & F.col("event_ts").isNotNull()
                     & m.isNotNull() & ~F.isnan(m))
              .select(F.col(key).alias("id"), "event_id", "event_ts", m.alias("value")))
    key_type = events.schema[key].dataType.simpleString()
    raw = inputs.groupBy("id").applyInPandasWithState(
        make_state_function(cfg), _output_schema(key_type), STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
    ts = F.timestamp_micros(F.col("event_ts_us"))
    return raw.select(
        "id", "event_id", ts.alias("event_ts"), "curr_val", "past_vals",
        F.lit(metric).alias("column_name_for_val_tracked"),
        F.transform("past_ts_us", lambda t: F.timestamp_micros(t)).alias("past_timestamps"),
        "mean", "std", "z_score", F.col("event_id").alias("alert_id"),
        F.to_date(ts).alias("event_dt"))
