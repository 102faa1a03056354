"""What the calibration jobs return, as DuckDB SQL."""

from __future__ import annotations

from tickwatch.plans.event_sql import QUOTE_EVENTS_CTE

# Rolling (row-count) windows of the calibration reports.
_ROLLING_CTES = f"""{QUOTE_EVENTS_CTE},
rv AS (SELECT id, event_ts, event_id, percent_change_1h AS value,
              CASE WHEN percent_change_1h IS NOT NULL AND NOT isnan(percent_change_1h) THEN 1 END AS ok
       FROM quote_events)"""

_ORDER = "PARTITION BY id ORDER BY event_ts NULLS LAST, event_id NULLS LAST, value NULLS LAST"


def _rows(n: int) -> str:
    return f"({_ORDER} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


ROLLING_VOLATILITY_SQL = f"""WITH {_ROLLING_CTES}
SELECT id, event_ts, event_id, value,
""" + ",\n".join(
    f"  CASE WHEN count(ok) OVER {_rows(n)} = {n} THEN stddev_samp(value) OVER {_rows(n)} END AS vol_{n}"
    for n in (6, 12, 18, 36, 72)) + "\nFROM rv"

ROLLING_STATS_SQL = f"""WITH {_ROLLING_CTES}
SELECT id, event_ts, event_id, value,
  CASE WHEN count(ok) OVER {_rows(12)} = 12 THEN avg(value) OVER {_rows(12)} END AS rolling_mean,
  CASE WHEN count(ok) OVER {_rows(12)} = 12 THEN stddev_samp(value) OVER {_rows(12)} END AS rolling_std
FROM rv"""

_ZSCORE_CTES = f"""{_ROLLING_CTES},
rs AS (SELECT id, event_ts, event_id, value,
  CASE WHEN count(ok) OVER {_rows(12)} = 12 THEN avg(value) OVER {_rows(12)} END AS m,
  CASE WHEN count(ok) OVER {_rows(12)} = 12 THEN stddev_samp(value) OVER {_rows(12)} END AS s
  FROM rv),
rz AS (SELECT id, event_ts, event_id, value,
              CASE WHEN s IS NOT NULL AND s <> 0 THEN (value - m) / s END AS zscore FROM rs)"""

ROLLING_ZSCORE_SQL = f"""WITH {_ZSCORE_CTES}
SELECT id, event_ts, event_id, value, zscore FROM rz"""

THRESHOLD_SWEEP_SQL = f"""WITH {_ZSCORE_CTES},
t(threshold) AS (VALUES (2.0), (2.5), (3.0), (3.5))
SELECT t.threshold, count(CASE WHEN abs(rz.zscore) > t.threshold THEN 1 END) AS flagged,
       count(*) AS total,
       CASE WHEN count(*) > 0 THEN count(CASE WHEN abs(rz.zscore) > t.threshold THEN 1 END) / count(*) END AS rate
FROM t CROSS JOIN rz GROUP BY t.threshold"""

Z_KURTOSIS_SQL = f"""WITH {_ZSCORE_CTES},
k AS (SELECT count(zscore) AS n, avg(zscore) AS mu FROM rz),
mm AS (SELECT k.n, avg(power(zscore - k.mu, 2)) AS m2, avg(power(zscore - k.mu, 4)) AS m4
       FROM rz, k WHERE zscore IS NOT NULL GROUP BY k.n)
SELECT k.n, CASE WHEN k.n > 0 AND mm.m2 > 0 THEN mm.m4 / (mm.m2 * mm.m2) - 3 END AS kurtosis
FROM k LEFT JOIN mm ON true"""

Z_HISTOGRAM_SQL = f"""WITH {_ZSCORE_CTES},
v AS (SELECT zscore AS z FROM rz WHERE zscore IS NOT NULL),
b0 AS (SELECT min(z) AS lo0, max(z) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
c AS (SELECT least(CAST(floor((v.z - b.lo) / (b.hi - b.lo) * 100) AS INTEGER) + 1, 100) AS bin,
             count(*) AS cnt FROM v, b GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 101))
SELECT g.bin, b.lo + (g.bin - 1) * (b.hi - b.lo) / 100 AS lower, b.lo + g.bin * (b.hi - b.lo) / 100 AS upper,
       coalesce(c.cnt, 0) AS count
FROM g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin"""

AUTOCORRELATION_SQL = f"""WITH {QUOTE_EVENTS_CTE},
x AS (SELECT id, percent_change_1h AS x,
             row_number() OVER (PARTITION BY id ORDER BY event_ts NULLS LAST, event_id NULLS LAST,
                                percent_change_1h NULLS LAST) AS i
      FROM quote_events WHERE percent_change_1h IS NOT NULL AND NOT isnan(percent_change_1h)),
xs AS (SELECT id, count(*) AS n, avg(x) AS mu, min(x) = max(x) AS flat FROM x GROUP BY id),
d AS (SELECT x.id, x.i, x.x - xs.mu AS d FROM x JOIN xs USING (id)),
lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(0, 73)),
prod AS (SELECT a.id, l.lag, sum(a.d * b.d) AS s FROM d a CROSS JOIN lags l
         JOIN d b ON b.id = a.id AND b.i = a.i - l.lag GROUP BY a.id, l.lag),
acf AS (SELECT prod.id, prod.lag, xs.n, xs.flat,
               CASE WHEN NOT xs.flat THEN prod.s / p0.s END AS acf
        FROM prod JOIN xs USING (id) JOIN prod p0 ON p0.id = prod.id AND p0.lag = 0
        WHERE prod.lag <= xs.n - 1)
SELECT id, lag, acf,
       CASE WHEN flat THEN NULL WHEN lag = 0 THEN 0.0
            ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END)
                 OVER (PARTITION BY id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n)
       END AS band
FROM acf"""

METRIC_SERIES_SQL = """SELECT last_updated AS event_ts, percent_change_1h AS value
FROM quote_snapshots WHERE symbol = 'KRN' ORDER BY event_ts NULLS LAST"""

ORDER_SERIES_SQL = f"""WITH {QUOTE_EVENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY id NULLS LAST, event_ts NULLS LAST, event_id NULLS LAST,
                               percent_change_1h NULLS LAST, symbol NULLS LAST) AS INTEGER) AS position,
       id, event_ts, event_id, symbol, price, percent_change_1h
FROM quote_events
ORDER BY position LIMIT 72"""
