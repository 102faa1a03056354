"""DuckDB statement of quotes as events, shared by the statements of the jobs' results."""

from __future__ import annotations

# Quote rows as events: event_ts = last_updated and event_id = sha256 of
# id || price || time, with price rendered like Java's Double.toString (shortest
# round-trip digits, plain between 10^-3 and 10^7, d.dddE<n> outside) and time as
# 'yyyy-MM-dd HH:mm:ss' plus a fraction without trailing zeros.
QUOTE_EVENTS_CTE = """
qe0 AS (SELECT *, last_updated AS event_ts, CAST(abs(price) AS VARCHAR) AS _ps FROM quote_snapshots),
qe1 AS (SELECT *,
  CASE WHEN contains(_ps, 'e') THEN replace(split_part(_ps, 'e', 1), '.', '')
       ELSE ltrim(replace(_ps, '.', ''), '0') END AS _d0,
  CASE WHEN contains(_ps, 'e') THEN CAST(split_part(_ps, 'e', 2) AS INTEGER)
       WHEN split_part(_ps, '.', 1) <> '0' THEN length(split_part(_ps, '.', 1)) - 1
       ELSE -(length(split_part(_ps, '.', 2)) - length(ltrim(split_part(_ps, '.', 2), '0')) + 1)
  END AS _ex FROM qe0),
qe2 AS (SELECT *, CASE WHEN rtrim(_d0, '0') = '' THEN '0' ELSE rtrim(_d0, '0') END AS _dg FROM qe1),
qe3 AS (SELECT *,
  CASE WHEN price IS NULL THEN NULL
       WHEN isnan(price) THEN 'NaN'
       WHEN isinf(price) THEN CASE WHEN price > 0 THEN 'Infinity' ELSE '-Infinity' END
       WHEN price = 0 THEN CASE WHEN CAST(price AS VARCHAR) LIKE '-%' THEN '-0.0' ELSE '0.0' END
       ELSE (CASE WHEN price < 0 THEN '-' ELSE '' END) ||
         CASE WHEN _ex BETWEEN -3 AND 6 THEN
           CASE WHEN _ex >= 0 THEN rpad(left(_dg, CAST(_ex + 1 AS INTEGER)), CAST(_ex + 1 AS INTEGER), '0') || '.'
                                   || COALESCE(NULLIF(substr(_dg, _ex + 2), ''), '0')
                ELSE '0.' || repeat('0', CAST(-_ex - 1 AS BIGINT)) || _dg END
         ELSE left(_dg, 1) || '.' || COALESCE(NULLIF(substr(_dg, 2), ''), '0') || 'E'
              || CAST(_ex AS VARCHAR) END
  END AS _price_text,
  CASE WHEN event_ts IS NULL THEN NULL
       ELSE strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
            || CASE WHEN epoch_us(event_ts) % 1000000 <> 0
                    THEN '.' || rtrim(lpad(CAST(epoch_us(event_ts) % 1000000 AS VARCHAR), 6, '0'), '0')
                    ELSE '' END END AS _ts_text
  FROM qe2),
quote_events AS (
  SELECT * EXCLUDE (_ps, _d0, _ex, _dg, _price_text, _ts_text),
         sha256(concat_ws('||', CAST(id AS VARCHAR), _price_text, _ts_text)) AS event_id
  FROM qe3)"""
