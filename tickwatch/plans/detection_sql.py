"""What the detection jobs return, as DuckDB SQL.

Baselines come from a plain self-join (every earlier row within the window), independent of
the running statistics that the jobs use.
"""

from __future__ import annotations

from tickwatch.plans.event_sql import QUOTE_EVENTS_CTE


def _detector_ctes(metric: str, hours: int) -> str:
    """Valid events, their processing order, and every (row, baseline row) pair."""
    return f"""{QUOTE_EVENTS_CTE},
dv AS (SELECT id, event_id, event_ts, {metric} AS value FROM quote_events
       WHERE id IS NOT NULL AND event_ts IS NOT NULL AND {metric} IS NOT NULL AND NOT isnan({metric})),
dr AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ts, event_id, value) AS rn FROM dv),
dp AS (SELECT a.id, a.rn, b.rn AS brn, b.value AS bv, b.event_ts AS bts
       FROM dr a JOIN dr b ON a.id = b.id AND b.rn < a.rn
        AND b.event_ts >= a.event_ts - INTERVAL {hours} HOUR),
ds AS (SELECT id, rn, count(*) AS n, avg(bv) AS mean, stddev_pop(bv) AS sd, min(bv) AS lo,
              max(bv) AS hi, list(bv ORDER BY brn) AS past_vals, list(bts ORDER BY brn) AS past_ts
       FROM dp GROUP BY id, rn),
dz AS (SELECT dr.*, CAST(row_number() OVER (PARTITION BY dr.id, dr.event_id ORDER BY dr.rn) AS INTEGER) AS seq,
              coalesce(ds.n, 0) AS n, ds.mean, CASE WHEN ds.lo = ds.hi THEN 0.0 ELSE ds.sd END AS std,
              CASE WHEN ds.lo = ds.hi THEN 0.0 ELSE abs(dr.value - ds.mean) / ds.sd END AS z,
              coalesce(ds.past_vals, []) AS past_vals, coalesce(ds.past_ts, []) AS past_ts
       FROM dr LEFT JOIN ds ON dr.id = ds.id AND dr.rn = ds.rn)"""


def _trailing_zscore_sql(metric: str = "percent_change_1h", hours: int = 1, min_points: int = 10) -> str:
    return f"""WITH {_detector_ctes(metric, hours)}
SELECT id, event_id, seq, event_ts, value, CAST(n AS INTEGER) AS n,
       CASE WHEN n > {min_points} THEN mean END AS mean,
       CASE WHEN n > {min_points} THEN std END AS std,
       CASE WHEN n > {min_points} THEN z END AS z_score
FROM dz"""


def _alerts_sql(metric: str = "percent_change_1h", hours: int = 1, min_points: int = 10,
                min_z: float = 2.0) -> str:
    return f"""WITH {_detector_ctes(metric, hours)}
SELECT id, event_id, seq, event_ts, value AS curr_val, past_vals,
       '{metric}' AS column_name_for_val_tracked, past_ts AS past_timestamps,
       mean, std, z AS z_score, event_id AS alert_id,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_dt
FROM dz WHERE n > {min_points} AND z > {min_z}"""


TRAILING_ZSCORE_SQL = _trailing_zscore_sql()

TRAILING_HISTORY_SQL = f"""WITH {_detector_ctes("percent_change_1h", 1)}
SELECT id, event_id, seq, event_ts, past_vals, past_ts AS past_timestamps FROM dz"""

DETECT_ALERTS_SQL = _alerts_sql()

DETECT_PRICE_ALERTS_SQL = _alerts_sql("price", 3, 10, 2.5)

DETECTOR_THRESHOLD_SWEEP_SQL = f"""WITH {_detector_ctes("percent_change_1h", 1)},
t(threshold) AS (VALUES (2.0), (2.5), (3.0), (3.5)),
tot AS (SELECT count(*) AS total FROM quote_snapshots)
SELECT t.threshold,
       (SELECT count(*) FROM dz WHERE n > 10 AND z > t.threshold) AS flagged,
       tot.total,
       CASE WHEN tot.total > 0 THEN (SELECT count(*) FROM dz WHERE n > 10 AND z > t.threshold) / tot.total END AS rate
FROM t, tot"""

WITH_EVENT_ID_SQL = f"""WITH {QUOTE_EVENTS_CTE}
SELECT id, price, event_ts, event_id FROM quote_events"""


def _moves_of(metric: str) -> str:
    """One metric's row: scored quotes joined with every later usable price within the hour."""
    return f"""(WITH {_detector_ctes(metric, 1)},
own AS (SELECT DISTINCT event_id, price FROM quote_events),
usable AS (SELECT id, event_ts, max(price) AS price FROM quote_events
           WHERE price > 0 AND isfinite(price) AND event_ts IS NOT NULL GROUP BY ALL),
scored AS (SELECT dz.id, dz.event_id, dz.event_ts, dz.rn, dz.z > 2.0 AS alert, own.price
           FROM dz LEFT JOIN own USING (event_id) WHERE n > 10),
later AS (SELECT s.id, s.rn, arg_max(u.price, u.event_ts) AS price FROM scored s JOIN usable u
          ON u.id = s.id AND u.event_ts > s.event_ts AND u.event_ts <= s.event_ts + INTERVAL 1 HOUR GROUP BY ALL),
moves AS (SELECT s.*, CASE WHEN s.price > 0 AND isfinite(s.price) THEN abs(ln(l.price / s.price)) END AS move
          FROM scored s LEFT JOIN later l ON l.id = s.id AND l.rn = s.rn)
SELECT '{metric}' AS metric, count(*) AS scored, count_if(alert) AS alerts,
       count(DISTINCT CASE WHEN alert THEN id END) AS coins,
       avg(CASE WHEN alert THEN move END) AS alert_move, avg(CASE WHEN NOT alert THEN move END) AS other_move
FROM moves)"""


BACKTEST_DETECTOR_SQL = "\nUNION ALL\n".join(_moves_of(m) for m in (
    "price", "volume_24h", "volume_change_24h", "percent_change_1h", "percent_change_24h"))

DETECTOR_BLIND_SPOTS_SQL = f"""WITH {_detector_ctes("percent_change_1h", 1)},
b AS (SELECT id, rn, event_ts, n <= 10 AS blind, lag(event_ts) OVER o AS before, lead(event_ts) OVER o AS after,
             rn - row_number() OVER (PARTITION BY id, n <= 10 ORDER BY rn) AS run
      FROM dz WINDOW o AS (PARTITION BY id ORDER BY rn))
SELECT id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS quotes,
       arg_min_null(before, rn) AS previous_at, arg_max_null(after, rn) AS resumed_at
FROM b WHERE blind GROUP BY id, run"""
