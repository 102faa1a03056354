"""What the alert review jobs return, as DuckDB SQL."""

from __future__ import annotations

from tickwatch.plans.event_sql import QUOTE_EVENTS_CTE

ALERTS_WITH_EVENTS_SQL = f"""WITH {QUOTE_EVENTS_CTE}
SELECT a.alert_id, a.event_id, a.id, a.event_ts, a.curr_price, a.z_score,
       e.name, e.symbol, e.price, e.percent_change_1h
FROM alert_log a LEFT JOIN quote_events e ON a.event_id = e.event_id"""

_STRONGEST = """best AS (SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY z_score DESC NULLS LAST, event_id ASC NULLS LAST) AS r
  FROM {src}) WHERE r = 1)"""

STRONGEST_ALERT_PER_KEY_SQL = "WITH " + _STRONGEST.format(src="alert_log") + " SELECT * FROM best"

ALERTS_TO_REVIEW_SQL = f"""WITH {QUOTE_EVENTS_CTE},
day AS (SELECT * FROM alert_log WHERE event_dt = DATE '2026-03-12'),
""" + _STRONGEST.format(src="day") + """
SELECT best.id, best.event_id, best.event_ts, best.curr_price, best.mean, best.std, best.z_score,
       e.name, e.symbol, e.price
FROM best LEFT JOIN quote_events e ON best.event_id = e.event_id
ORDER BY best.id NULLS LAST, best.event_id NULLS LAST, e.name NULLS LAST, e.symbol NULLS LAST,
         e.price NULLS LAST
LIMIT 10"""

ALERT_BANDS_SQL = """SELECT alert_id, event_id, mean - 2.5 * std AS band_lower, mean + 2.5 * std AS band_upper,
       z_score > 2.5 AS is_anomaly, mean - 12.5 * std AS view_lower, mean + 12.5 * std AS view_upper
FROM alert_log"""

ROUND_STATS_SQL = """SELECT alert_id, round_even(curr_price, 4) AS curr_price, round_even(mean, 4) AS mean,
       round_even(std, 4) AS std, round_even(z_score, 4) AS z_score FROM alert_log"""
