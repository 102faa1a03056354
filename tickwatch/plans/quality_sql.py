"""What the feed quality jobs return, as DuckDB SQL."""

from __future__ import annotations

from tickwatch.plans.event_sql import QUOTE_EVENTS_CTE

REPEATED_EVENTS_SQL = f"""WITH {QUOTE_EVENTS_CTE},
g AS (SELECT event_id, count(*) AS copies, min(id) AS id, min(event_ts) AS event_ts,
             count(DISTINCT (id, name, symbol, price, last_updated, volume_24h, volume_change_24h,
                             percent_change_1h, percent_change_24h)) AS variants
      FROM quote_events GROUP BY event_id)
SELECT event_id, id, event_ts, copies, variants = 1 AS identical FROM g WHERE copies > 1"""

LATE_QUOTES_SQL = f"""WITH {QUOTE_EVENTS_CTE},
w AS (SELECT *, max(event_ts) OVER (ORDER BY polled_at RANGE BETWEEN UNBOUNDED PRECEDING
                                     AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 3 HOUR AS watermark
      FROM quote_events)
SELECT id, event_id, event_ts, polled_at, watermark,
       CAST(floor((epoch_us(watermark) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM w WHERE event_ts IS NOT NULL AND event_ts <= watermark"""

ALERT_RATE_BY_DAY_SQL = f"""WITH {QUOTE_EVENTS_CTE},
e AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_dt, count(DISTINCT event_id) AS events
      FROM quote_events WHERE event_ts IS NOT NULL GROUP BY 1),
a AS (SELECT event_dt, count(DISTINCT event_id) AS alerts FROM alert_log WHERE event_dt IS NOT NULL GROUP BY 1)
SELECT coalesce(e.event_dt, a.event_dt) AS event_dt, coalesce(e.events, 0) AS events,
       coalesce(a.alerts, 0) AS alerts,
       CASE WHEN coalesce(e.events, 0) > 0 THEN coalesce(a.alerts, 0) / e.events END AS rate
FROM e FULL JOIN a ON e.event_dt = a.event_dt"""


COIN_NAME_HISTORY_SQL = """WITH q AS (
  SELECT id, last_updated AS seen, polled_at, trim(name) AS name, upper(trim(symbol)) AS symbol FROM quote_snapshots),
t AS (SELECT * FROM q WHERE seen IS NOT NULL AND name <> '' AND symbol <> ''
      QUALIFY row_number() OVER (PARTITION BY id, seen ORDER BY polled_at DESC, name DESC, symbol DESC) = 1),
c AS (SELECT * FROM t WINDOW o AS (PARTITION BY id ORDER BY seen)
      QUALIFY lag(name) OVER o IS DISTINCT FROM name OR lag(symbol) OVER o IS DISTINCT FROM symbol),
h AS (SELECT id, name, symbol, seen AS valid_from, lead(seen) OVER o AS valid_to, row_number() OVER o AS nr
      FROM c WINDOW o AS (PARTITION BY id ORDER BY seen))
SELECT h.id, name, symbol, valid_from, valid_to,
       (SELECT count(DISTINCT event_id) FROM alert_log a WHERE a.id = h.id AND (a.event_ts >= valid_from OR nr = 1)
        AND (valid_to IS NULL OR a.event_ts < valid_to) AND a.event_ts IS NOT NULL) AS alerts
FROM h"""
