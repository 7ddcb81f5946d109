"""DuckDB statements that state what the jobs over daily and corrected flight files return."""

from __future__ import annotations

from tarmac.plans.flight_sql import records_cte
from tarmac.sources.flight_lines import FLIGHT_COLUMNS


def _current_cte(table: str) -> str:
    """``cur``: the latest delivery of each flight; ``t``: those with a date, and their times in minutes."""
    def clock(name: str) -> str:
        return f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') THEN TRY_CAST({name} AS INTEGER) END"

    def minutes(name: str) -> str:
        return f"CASE WHEN {name} BETWEEN 0 AND 2400 AND {name} % 100 < 60 THEN {name} // 100 * 60 + {name} % 100 END"

    return records_cte(24).replace("FROM flight_lines", f"FROM {table}") + f""", cur AS (
  SELECT * FROM tw WHERE year_n IS NOT NULL AND month_n IS NOT NULL AND day_n IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY year_n, month_n, day_n, carrier, flight_num, origin
                             ORDER BY loaded_at DESC, src_file DESC, byte_offset DESC) = 1
), clocks AS (
  SELECT *, {clock('sched_dep_time')} AS dep_hhmm, {clock('sched_arr_time')} AS arr_hhmm,
         CASE WHEN year_n BETWEEN 1 AND 9999 AND month_n BETWEEN 1 AND 12 AND day_n BETWEEN 1 AND 31 THEN
           TRY_CAST(printf('%04d-%02d-%02d', year_n, month_n, day_n) AS DATE) END AS flown
  FROM cur
), dated AS (
  SELECT *, 1440 * date_diff('day', DATE '1970-01-01', flown) AS midnight,
         {minutes('dep_hhmm')} AS dep_min, {minutes('arr_hhmm')} AS arr_min
  FROM clocks WHERE flown IS NOT NULL
), t AS (
  SELECT *, midnight + dep_min AS leaves,
         midnight + arr_min + CASE WHEN dep_min - arr_min > 720 THEN 1440 ELSE 0 END AS due
  FROM dated WHERE dep_min IS NOT NULL
)
"""


MISSED_CONNECTIONS_SQL = _current_cte("daily_flight_lines") + """
SELECT airport, carrier, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) * 100 AS pct_missed
FROM (SELECT a.dest AS airport, a.carrier,
             a.cancelled_b OR a.diverted_b OR b.cancelled_b
             OR b.leaves + b.dep_delay_n - (a.due + a.arr_delay_n) < 20 AS missed
      FROM t a JOIN t b ON a.carrier = b.carrier AND b.origin = a.dest AND b.dest <> a.origin
        AND b.leaves - a.due BETWEEN 30 AND 120
      WHERE a.due IS NOT NULL AND b.due IS NOT NULL)
GROUP BY ALL"""

CANCELLED_FLIGHT_ALTERNATIVES_SQL = _current_cte("flight_lines") + """
SELECT c.year_n AS year, c.month_n AS month, c.day_n AS day, c.carrier, c.flight_num, c.origin, c.dest,
       o.carrier AS alt_carrier, o.flight_num AS alt_flight_num, o.leaves - c.leaves AS wait_minutes
FROM t c LEFT JOIN t o ON o.origin = c.origin AND o.dest = c.dest AND o.leaves > c.leaves
  AND NOT o.cancelled_b AND NOT o.diverted_b
WHERE c.cancelled_b
QUALIFY row_number() OVER (PARTITION BY c.year_n, c.month_n, c.day_n, c.carrier, c.flight_num, c.origin
                           ORDER BY o.leaves, o.carrier, o.flight_num) = 1"""

KNOCK_ON_DELAYS_BY_AIRPORT_SQL = _current_cte("daily_flight_lines") + """, legs AS (
  SELECT *, CASE WHEN regexp_full_match(arr_delay, '[+-]?[0-9]+') THEN TRY_CAST(arr_delay AS INTEGER) END AS arr,
         CASE WHEN regexp_full_match(dep_delay, '[+-]?[0-9]+') THEN TRY_CAST(dep_delay AS INTEGER) END AS dep,
         row_number() OVER (PARTITION BY year_n, month_n, day_n, tail_num ORDER BY
           CASE WHEN regexp_full_match(sched_dep_time, '[+-]?[0-9]+') THEN TRY_CAST(sched_dep_time AS INTEGER) END NULLS LAST,
           carrier, flight_num, origin) AS leg
  FROM cur WHERE NOT cancelled_b AND tail_num NOT IN ('', 'NA', '0', '000000', 'UNKNOW')
), marked AS (
  SELECT a.*, NOT coalesce(a.dep >= 5 AND b.arr >= 5, false) AS root
  FROM legs a LEFT JOIN legs b ON (a.year_n, a.month_n, a.day_n, a.tail_num, a.leg) = (b.year_n, b.month_n, b.day_n, b.tail_num, b.leg + 1)
  WHERE a.arr >= 5
), owned AS (
  SELECT k.root, k.arr, arg_max(r.origin, r.leg) AS airport
  FROM marked k JOIN marked r ON r.root AND r.leg <= k.leg
    AND (k.year_n, k.month_n, k.day_n, k.tail_num) = (r.year_n, r.month_n, r.day_n, r.tail_num)
  GROUP BY k.year_n, k.month_n, k.day_n, k.tail_num, k.leg, k.root, k.arr
)
SELECT airport, count(*) FILTER (WHERE root) AS roots, sum(arr) FILTER (WHERE root) AS root_minutes,
       count(*) FILTER (WHERE NOT root) AS knock_on_legs, coalesce(sum(arr) FILTER (WHERE NOT root), 0) AS knock_on_minutes
FROM owned GROUP BY airport"""

FLIGHT_CORRECTIONS_SQL = _current_cte("daily_flight_lines") + f""", fields AS (
  SELECT year_n, month_n, day_n, carrier AS c, flight_num AS f, origin AS o, loaded_at, src_file, byte_offset,
         unnest({list(FLIGHT_COLUMNS)}) AS field, unnest([{', '.join(f"coalesce({c}, '')" for c in FLIGHT_COLUMNS)}]) AS new_value
  FROM tw WHERE year_n IS NOT NULL AND month_n IS NOT NULL AND day_n IS NOT NULL
), versions AS (
  SELECT *, lag(new_value) OVER (PARTITION BY year_n, month_n, day_n, c, f, o, field ORDER BY loaded_at, src_file, byte_offset) AS old_value
  FROM fields
)
SELECT year_n AS year, month_n AS month, day_n AS day, c AS carrier, f AS flight_num, o AS origin,
       src_file, byte_offset, field, old_value, new_value
FROM versions WHERE old_value <> new_value"""

CARRIER_PUNCTUALITY_CHANGE_POINTS_SQL = _current_cte("daily_flight_lines") + """, monthly AS (
  SELECT carrier, year_n AS year, month_n AS month, count(*) AS flights,
         count(*) FILTER (WHERE arr_delay_n >= 5) / count(*) * 100 AS pct,
         row_number() OVER (PARTITION BY carrier ORDER BY year_n, month_n) AS nr
  FROM cur WHERE month_n BETWEEN 1 AND 12 GROUP BY carrier, year_n, month_n
), compared AS (
  SELECT m.carrier, m.year, m.month, m.flights, m.pct AS pct_arr_late, avg(e.pct) AS usual_pct,
         CASE WHEN stddev_samp(e.pct) >= 1e-6 THEN stddev_samp(e.pct) ELSE 0 END AS usual_spread
  FROM monthly m JOIN monthly e ON e.carrier = m.carrier AND e.nr BETWEEN m.nr - 12 AND m.nr - 1
  GROUP BY ALL HAVING count(*) >= 6
)
SELECT * FROM compared WHERE abs(pct_arr_late - usual_pct) > greatest(3 * usual_spread, 1e-6)"""

PEAK_AIRCRAFT_ON_GROUND_SQL = _current_cte("daily_flight_lines") + """, legs AS (
  SELECT c.*, t.due + t.arr_delay_n AS arrives, CASE WHEN t.due IS NOT NULL THEN t.leaves + t.dep_delay_n END AS departs,
         row_number() OVER (PARTITION BY c.year_n, c.month_n, c.day_n, c.tail_num ORDER BY
           c.dep_hhmm NULLS LAST, c.carrier, c.flight_num, c.origin) AS leg
  FROM clocks c LEFT JOIN t USING (src_file, byte_offset)
  WHERE NOT c.cancelled_b AND c.tail_num NOT IN ('', 'NA', '0', '000000', 'UNKNOW')
), stays AS (
  SELECT a.dest AS airport, a.arrives, b.departs
  FROM legs a JOIN legs b ON (a.year_n, a.month_n, a.day_n, a.tail_num, a.leg + 1) = (b.year_n, b.month_n, b.day_n, b.tail_num, b.leg)
  WHERE NOT a.diverted_b AND b.origin = a.dest AND a.arrives < b.departs
), standing AS (
  SELECT s.airport, s.arrives, count(*) AS n
  FROM (SELECT DISTINCT airport, arrives FROM stays) s
  JOIN stays o ON o.airport = s.airport AND o.arrives <= s.arrives AND s.arrives < o.departs GROUP BY ALL
)
SELECT airport, (SELECT count(*) FROM stays WHERE stays.airport = standing.airport) AS stays, max(n) AS peak,
       strftime(TIMESTAMP '1970-01-01' + to_minutes(arg_max(arrives, (n, -arrives))), '%Y-%m-%d %H:%M') AS peak_at
FROM standing GROUP BY airport"""

MONTHLY_REPORT_HISTORY_SQL = records_cte(24).replace("FROM flight_lines", "FROM daily_flight_lines") + """, r AS (
  SELECT *, DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER) AS landed
  FROM tw WHERE year_n IS NOT NULL AND month_n BETWEEN 1 AND 12 AND day_n IS NOT NULL
), days AS (
  SELECT DISTINCT year_n, month_n, landed AS as_of FROM r
), known AS (
  SELECT *, min(landed) OVER flight < as_of AND max(landed) OVER flight = as_of AS again
  FROM days JOIN r USING (year_n, month_n) WHERE landed <= as_of
  WINDOW flight AS (PARTITION BY as_of, year_n, month_n, day_n, carrier, flight_num, origin)
  QUALIFY row_number() OVER (PARTITION BY as_of, year_n, month_n, day_n, carrier, flight_num, origin
                             ORDER BY loaded_at DESC, src_file DESC, byte_offset DESC) = 1
)
SELECT year_n AS year, month_n AS month, as_of, count(*) AS flights,
       count(*) FILTER (arr_delay_n < 5) / count(*) * 100.0 AS pct_arr_on_time,
       count(*) FILTER (dep_delay_n < 5) / count(*) * 100.0 AS pct_dep_on_time,
       count(*) FILTER (arr_delay_n >= 5) / count(*) * 100.0 AS pct_arr_late,
       count(*) FILTER (dep_delay_n >= 5) / count(*) * 100.0 AS pct_dep_late,
       count(*) FILTER (cancelled_b) / count(*) * 100.0 AS pct_cancelled,
       count(*) FILTER (diverted_b) / count(*) * 100.0 AS pct_diverted,
       count(*) FILTER (again) AS redelivered
FROM known GROUP BY ALL"""
