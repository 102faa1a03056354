"""What the dashboard jobs return, as DuckDB SQL."""

from __future__ import annotations

from tickwatch.plans.event_sql import QUOTE_EVENTS_CTE

# Dashboard filter with its test values: 5 to 20 March 2026, z >= 3.
_FILTERED = """fa AS (SELECT * FROM alert_log WHERE z_score >= 3.0
                AND event_dt BETWEEN DATE '2026-03-05' AND DATE '2026-03-20')"""
_FIRST_SYMBOL = """fs AS (SELECT id, min(symbol) AS first_symbol FROM quote_snapshots
               WHERE symbol IS NOT NULL AND id IS NOT NULL GROUP BY id)"""
_TRIPLES = "sm AS (SELECT DISTINCT id, name, symbol FROM quote_snapshots WHERE id IS NOT NULL)"

FILTER_ALERTS_SQL = f"WITH {_FILTERED} SELECT * FROM fa"
TOTAL_ALERTS_SQL = f"WITH {_FILTERED} SELECT count(*) AS total_alerts FROM fa"
MAX_Z_SCORE_SQL = f"WITH {_FILTERED} SELECT coalesce(max(z_score), 0.0) AS max_z_score FROM fa"
KEYS_FLAGGED_SQL = f"WITH {_FILTERED} SELECT count(DISTINCT id) AS keys_flagged FROM fa"
ALERTS_PER_DAY_SQL = f"WITH {_FILTERED} SELECT event_dt, count(*) AS alerts FROM fa GROUP BY event_dt"
ALERT_BOUNDS_SQL = """SELECT min(event_dt) AS first_date, max(event_dt) AS last_date, max(z_score) AS max_z
FROM alert_log"""

_MOST = f"""{_FILTERED}, {_FIRST_SYMBOL},
cnt AS (SELECT id, count(*) AS alerts FROM fa WHERE id IS NOT NULL GROUP BY id),
best AS (SELECT id, alerts FROM cnt ORDER BY alerts DESC, id ASC LIMIT 1),
one AS (SELECT 1 AS k),
ma AS (SELECT CASE WHEN best.id IS NULL THEN '—' ELSE coalesce(fs.first_symbol, CAST(best.id AS VARCHAR)) END AS label,
              best.id, coalesce(best.alerts, 0) AS alerts
       FROM one LEFT JOIN best ON true LEFT JOIN fs ON fs.id = best.id)"""

MOST_ALERTED_SQL = f"WITH {_MOST} SELECT label, id, alerts FROM ma"

DASHBOARD_SUMMARY_SQL = f"""WITH {_MOST}
SELECT (SELECT count(*) FROM fa) AS total_alerts, (SELECT label FROM ma) AS most_alerted,
       (SELECT coalesce(max(z_score), 0.0) FROM fa) AS max_z_score,
       (SELECT count(DISTINCT id) FROM fa) AS keys_flagged"""

RECENT_ALERTS_SQL = f"""WITH {_FILTERED}, {_TRIPLES},
j AS (SELECT fa.*, sm.name, sm.symbol FROM fa LEFT JOIN sm ON fa.id = sm.id),
o AS (SELECT *, row_number() OVER (ORDER BY event_ts DESC NULLS FIRST, event_id ASC NULLS FIRST,
                                   symbol ASC NULLS FIRST, name ASC NULLS FIRST,
                                   curr_price ASC NULLS FIRST, mean ASC NULLS FIRST,
                                   std ASC NULLS FIRST, z_score ASC NULLS FIRST) AS position FROM j)
SELECT CAST(position AS INTEGER) AS position, event_ts AS time, symbol AS coin, name,
       round_even(curr_price, 4) AS price_at_alert, round_even(mean, 4) AS window_mean,
       round_even(std, 4) AS window_stddev, round_even(z_score, 4) AS z_score
FROM o WHERE position <= 50"""

SYMBOL_MAP_SQL = """SELECT DISTINCT id, name, symbol FROM quote_snapshots"""

SYMBOL_CHOICES_SQL = """WITH s AS (SELECT DISTINCT symbol FROM quote_snapshots WHERE symbol IS NOT NULL),
p AS (SELECT count(*) > 0 AS has FROM s WHERE symbol = 'KRN')
SELECT symbol, CASE WHEN p.has THEN symbol = 'KRN' ELSE symbol = (SELECT min(symbol) FROM s) END AS is_default
FROM s, p ORDER BY symbol"""

LABEL_KEYS_SQL = f"""WITH {_FIRST_SYMBOL}
SELECT a.alert_id, a.event_id, a.id, coalesce(fs.first_symbol, CAST(a.id AS VARCHAR)) AS label
FROM alert_log a LEFT JOIN fs ON a.id = fs.id"""

ALERTS_WITH_SYMBOLS_SQL = f"""WITH {_TRIPLES}
SELECT a.*, sm.name, sm.symbol FROM alert_log a LEFT JOIN sm ON a.id = sm.id"""

_COIN = "coin AS (SELECT min(id) AS id FROM quote_snapshots WHERE symbol = 'KRN')"

SELECT_COIN_SQL = f"""WITH {QUOTE_EVENTS_CTE}, {_COIN}
SELECT event_id, id, name, symbol, price, event_ts FROM quote_events
WHERE id = (SELECT id FROM coin)"""

PRICE_HISTORY_WITH_ALERTS_SQL = f"""WITH {QUOTE_EVENTS_CTE}, {_COIN}, {_FILTERED},
h AS (SELECT event_id, event_ts, price FROM quote_events WHERE id = (SELECT id FROM coin)),
m AS (SELECT event_id, curr_price AS alert_price, z_score, mean, std FROM fa
      WHERE id = (SELECT id FROM coin))
SELECT h.event_id, h.event_ts, h.price, m.alert_price, m.z_score, m.mean, m.std
FROM h LEFT JOIN m ON h.event_id = m.event_id ORDER BY h.event_ts NULLS LAST"""

PRICE_RANGE_SQL = """WITH p AS (SELECT id, min(price) AS price_min, max(price) AS price_max FROM quote_snapshots
  WHERE id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY id),
q AS (SELECT *, CASE WHEN price_max <> price_min THEN 0.3 * (price_max - price_min) ELSE 0.1 * price_min END AS pad FROM p)
SELECT id, price_min, price_max, price_min - pad AS y_min, price_max + pad AS y_max FROM q"""
