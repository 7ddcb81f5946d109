"""DuckDB statements that state what the delivery, audit and flight statistics queries return."""

from __future__ import annotations

from tarmac.plans.flight_sql import _int, _lines_cte, _rates, records_cte

_STATUS = "CASE WHEN cancelled_b THEN 1 WHEN diverted_b THEN 2 ELSE 0 END"


def _copies(table: str) -> str:
    return f"""WITH l AS (
  SELECT src_file, loaded_at, byte_offset, regexp_replace(line, '\\r$', '') AS t FROM {table}
), f AS (
  SELECT src_file, min(loaded_at) AS loaded_at, count(*) AS lines,
         string_agg(t, chr(10) ORDER BY byte_offset) AS body
  FROM l GROUP BY src_file
), r AS (
  SELECT *,
         first_value(src_file) OVER (PARTITION BY lines, body ORDER BY loaded_at, src_file)
           AS original_file,
         first_value(loaded_at) OVER (PARTITION BY lines, body ORDER BY loaded_at, src_file)
           AS original_loaded_at
  FROM f
)
SELECT src_file, loaded_at, original_file, original_loaded_at, lines
FROM r WHERE src_file <> original_file"""


REDELIVERED_FLIGHT_FILES_SQL = _copies("flight_lines")

COPIED_TEXT_FILES_SQL = _copies("text_lines")

DEDUPLICATED_FLIGHT_RECORDS_SQL = f"""WITH {_lines_cte()},
r AS (
  SELECT src_file, byte_offset, loaded_at, t,
         row_number() OVER (PARTITION BY t ORDER BY loaded_at, src_file, byte_offset) AS rn,
         count(*) OVER (PARTITION BY t) AS copies
  FROM k WHERE NOT is_header AND NOT is_blank AND nf >= 24
)
SELECT src_file, byte_offset, loaded_at, t AS line, copies FROM r WHERE rn = 1"""

FLIGHT_FILE_AUDIT_SQL = f"""WITH {_lines_cte()}
SELECT src_file, min(loaded_at) AS loaded_at, count(*) AS lines,
       count_if(is_header) AS headers,
       count_if(NOT is_header AND is_blank) AS blank,
       count_if(NOT is_header AND NOT is_blank AND nf < 24) AS short,
       count_if(NOT is_header AND NOT is_blank AND nf >= 24) AS records,
       count_if(suffix(line, chr(13))) AS crlf_lines,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes
FROM k GROUP BY src_file"""


def _quality(name: str, lo: int | None, hi: int | None) -> str:
    good = f"({_int(name)} IS NOT NULL)"
    rng = "0" if lo is None else f"count_if({good} AND NOT ({_int(name)} BETWEEN {lo} AND {hi}))"
    return f"""SELECT '{name}' AS field, count(*) AS records,
       count_if({name} = 'NA') AS na, count_if({name} = '') AS empty,
       count_if({name} <> 'NA' AND {name} <> '' AND NOT {good}) AS other_bad,
       CAST({rng} AS BIGINT) AS out_of_range
FROM f"""


FLIGHT_FIELD_QUALITY_SQL = records_cte(24) + "\nUNION ALL\n".join(
    _quality(n, lo, hi) for n, lo, hi in (
        ("year", None, None), ("month", 1, 12), ("day", 1, 31), ("elapsed", None, None),
        ("sched_elapsed", None, None), ("arr_delay", None, None), ("dep_delay", None, None),
        ("cancelled", 0, 1), ("diverted", 0, 1)))

LATE_FLIGHT_FILES_SQL = records_cte(24) + """, per AS (
  SELECT src_file, min(loaded_at) AS loaded_at, max({'y': CAST(year_n AS BIGINT), 'm': month_n}) AS ym
  FROM tw WHERE year_n IS NOT NULL AND month_n BETWEEN 1 AND 12 GROUP BY src_file
), e AS (
  SELECT *, ym.y AS y, ym.m AS m FROM per
), d AS (
  SELECT src_file, printf('%04d-%02d', y, m) AS flight_month, loaded_at,
         -- Days from 1970 to the next month, with years that start in March.
         epoch_us(loaded_at) / 86400000000.0 - (365 * ny + floor(ny / 4) - floor(ny / 100) + floor(ny / 400)
           + floor((nm * 153 + 2) / 5) - 719468) AS lateness_days
  FROM (SELECT *, CASE WHEN m = 1 THEN y - 1 ELSE y END AS ny, (m + 10) % 12 AS nm FROM e)
)
SELECT src_file, flight_month, loaded_at, CAST(lateness_days AS DOUBLE) AS lateness_days
FROM d WHERE lateness_days > 31"""

LATE_FLIGHT_SHARE_BY_LANDING_DELAY_SQL = records_cte(24) + f""", d AS (
  SELECT *,
         CASE WHEN ny BETWEEN 1 AND 9999 THEN
           (epoch_us(loaded_at) - epoch_us(make_timestamp(ny, nm, 1, 0, 0, 0))) / 86400000000.0
         END AS delay_days
  FROM (SELECT *, CAST(year_n AS BIGINT) + CASE WHEN month_n = 12 THEN 1 ELSE 0 END AS ny,
               CASE WHEN month_n = 12 THEN 1 ELSE month_n + 1 END AS nm
        FROM tw WHERE year_n IS NOT NULL AND month_n BETWEEN 1 AND 12)
), b AS (
  SELECT *, CASE WHEN delay_days IS NULL THEN NULL WHEN delay_days > 92 THEN 3
                 WHEN delay_days > 31 THEN 2 WHEN delay_days > 0 THEN 1 ELSE 0 END AS bucket
  FROM d
), g AS (
  SELECT year_n AS year, month_n AS month, bucket, {_rates()}
  FROM b GROUP BY year_n, month_n, bucket
)
SELECT year, month, bucket,
       CAST(CASE bucket WHEN 1 THEN 0 WHEN 2 THEN 31 WHEN 3 THEN 92 END AS DOUBLE) AS after_days,
       CAST(CASE bucket WHEN 0 THEN 0 WHEN 1 THEN 31 WHEN 2 THEN 92 END AS DOUBLE) AS within_days,
       flights, pct_arr_on_time, pct_dep_on_time, pct_arr_late, pct_dep_late, pct_cancelled,
       pct_diverted, flights / sum(flights) OVER (PARTITION BY year, month) * 100.0 AS pct_of_month
FROM g"""

DAILY_FLIGHT_STATUS_COUNTS_SQL = records_cte(24) + f"""SELECT year_n AS year, month_n AS month,
       day_n AS day, count(*) AS flights, count_if({_STATUS} = 0) AS normal,
       count_if({_STATUS} = 1) AS cancelled, count_if({_STATUS} = 2) AS diverted
FROM tw GROUP BY year_n, month_n, day_n"""

HUB_CONNECTION_COUNTS_SQL = records_cte(24) + """, ends AS (
  SELECT origin AS airport, year_n, month_n, day_n, 1 AS dep, 0 AS arr FROM tw
  WHERE year_n IS NOT NULL AND month_n IS NOT NULL AND day_n IS NOT NULL AND NOT cancelled_b
  UNION ALL
  SELECT dest, year_n, month_n, day_n, 0, 1 FROM tw
  WHERE year_n IS NOT NULL AND month_n IS NOT NULL AND day_n IS NOT NULL AND NOT cancelled_b
    AND NOT diverted_b
)
SELECT airport, year_n AS year, month_n AS month, day_n AS day,
       CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(dep) + sum(arr) AS BIGINT) AS movements
FROM ends GROUP BY airport, year_n, month_n, day_n"""

AIRPORT_TAXI_TIMES_SQL = records_cte(24) + f""", ends AS (
  SELECT origin AS airport, true AS departs, {_int('field_20')} AS minutes FROM tw
  UNION ALL
  SELECT dest, false, {_int('field_19')} FROM tw
)
SELECT airport,
       CAST(count_if(departs) AS BIGINT) AS timed_departures,
       avg(CASE WHEN departs THEN minutes END) AS avg_taxi_out,
       CAST(count_if(NOT departs) AS BIGINT) AS timed_arrivals,
       avg(CASE WHEN NOT departs THEN minutes END) AS avg_taxi_in
FROM ends WHERE minutes IS NOT NULL GROUP BY airport"""

ARRIVAL_DELAY_HISTOGRAM_SQL = records_cte(19) + f""", b AS (
  SELECT carrier, CAST(floor(d / 15.0) AS BIGINT) * 15 AS bin_start, count(*) AS flights
  FROM (SELECT carrier, {_int('arr_delay')} AS d FROM tw) WHERE d IS NOT NULL
  GROUP BY carrier, bin_start
)
SELECT carrier, bin_start, bin_start + 15 AS bin_end, flights,
       flights / sum(flights) OVER (PARTITION BY carrier) * 100.0 AS pct_of_carrier
FROM b"""

AIRPORT_CARRIER_SHARES_SQL = records_cte(24) + """, c AS (
  SELECT origin, carrier, count(*) AS departures FROM tw WHERE NOT cancelled_b
  GROUP BY origin, carrier
), s AS (
  SELECT *, departures / sum(departures) OVER (PARTITION BY origin) * 100.0 AS pct_of_airport
  FROM c
)
SELECT origin, carrier, departures, pct_of_airport,
       CAST(rank() OVER (PARTITION BY origin ORDER BY departures DESC) AS INTEGER)
         AS rank_at_airport,
       sum(pct_of_airport * pct_of_airport) OVER (PARTITION BY origin) AS airport_hhi
FROM s"""

CANCELLATION_CODE_COUNTS_SQL = records_cte(24) + """SELECT carrier, cancellation_code,
       count(*) AS flights
FROM tw WHERE cancelled_b GROUP BY carrier, cancellation_code"""

_CAUSES = ("carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")

CAUSE_DELAY_TOTALS_SQL = records_cte(24) + "SELECT carrier, count_if(" + " OR ".join(
    f"{_int(c)} IS NOT NULL" for c in _CAUSES) + ") AS records_with_causes, " + ", ".join(
    f"CAST(COALESCE(sum({_int(c)}), 0) AS BIGINT) AS {c.replace('_delay', '')}_minutes"
    for c in _CAUSES) + "\nFROM f GROUP BY carrier"

TAIL_NUMBER_USAGE_SQL = records_cte(24) + f"""SELECT tail_num, count(*) AS flights,
       count(DISTINCT carrier) AS carriers, min({_int('year')}) AS first_year,
       max({_int('year')}) AS last_year
FROM f GROUP BY tail_num"""
