"""DuckDB statements that state what the flight queries return.

They run over views named after the line tables (``flight_lines``,
``carrier_lines``) and restate each rule independently of the Spark code,
so the two can be compared row for row.  Each constant is named for the
query whose result it computes.
"""

from __future__ import annotations

from tarmac.sources.flight_lines import FLIGHT_COLUMNS

_FIELDS = ",\n       ".join(
    f"CASE WHEN nf > {i} THEN a[{i + 1}] END AS {name}" for i, name in enumerate(FLIGHT_COLUMNS))


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def _lines_cte() -> str:
    return r"""k AS (
  SELECT src_file, byte_offset, loaded_at, line, t,
         CASE WHEN rtrim(t, ',') = '' THEN 0
              ELSE strlen(rtrim(t, ',')) - strlen(replace(rtrim(t, ','), ',', '')) + 1 END AS nf,
         regexp_matches(t, '^[Yy][Ee][Aa][Rr](,|$)') AS is_header,
         regexp_matches(t, '^[\x00-\x20]*$') AS is_blank
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM flight_lines)
)"""


def records_cte(min_fields: int) -> str:
    """CTEs ``k`` (classified lines), ``f`` (records) and ``tw`` (records plus typed values)."""
    typed = ",\n       ".join([
        f"{_int('year')} AS year_n", f"{_int('month')} AS month_n", f"{_int('day')} AS day_n",
        f"COALESCE({_int('elapsed')}, 0) AS elapsed_n",
        f"COALESCE({_int('sched_elapsed')}, 0) AS sched_elapsed_n",
        f"COALESCE({_int('arr_delay')}, 0) AS arr_delay_n",
        f"COALESCE({_int('dep_delay')}, 0) AS dep_delay_n",
        f"COALESCE({_int('cancelled')} = 1, false) AS cancelled_b",
        f"COALESCE({_int('diverted')} = 1, false) AS diverted_b",
    ])
    return f"""WITH {_lines_cte()},
f AS (
  SELECT src_file, byte_offset, loaded_at,
       {_FIELDS}
  FROM (SELECT *, string_split(t, ',') AS a FROM k
        WHERE NOT is_header AND NOT is_blank AND nf >= {min_fields})
),
tw AS (
  SELECT *,
       {typed}
  FROM f
)
"""


def names_cte() -> str:
    return r""",
cl AS (SELECT *, regexp_replace(line, '\r$', '') AS t FROM carrier_lines),
cp AS (
  SELECT src_file, byte_offset, loaded_at,
         CASE WHEN contains(t, '","') THEN split_part(t, '","', 1) ELSE split_part(t, ',', 1) END AS c0,
         CASE WHEN contains(t, '","') THEN split_part(t, '","', 2)
              WHEN contains(t, ',') THEN substr(t, instr(t, ',') + 1) END AS n0
  FROM cl
),
dir AS (
  SELECT src_file, byte_offset, loaded_at,
         regexp_replace(replace(c0, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS code,
         replace(n0, '"', '') AS name
  FROM cp
  WHERE n0 IS NOT NULL AND replace(n0, '"', '') <> ''
    AND lower(regexp_replace(replace(c0, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'code'
),
names AS (SELECT code, max(name) AS name FROM dir GROUP BY code)
"""


def _pad(c: str, width: int) -> str:
    return f"(CASE WHEN length({c}) >= {width} THEN {c} ELSE lpad({c}, {width}, '0') END)"


def _double_text(c: str) -> str:
    s = f"CAST({c} AS VARCHAR)"
    t = f"rtrim({s}, '0')"
    return (f"(CASE WHEN {c} < 10000000 THEN {s} || '.0' ELSE left({t}, 1) || '.' || "
            f"CASE WHEN length({t}) > 1 THEN substr({t}, 2) ELSE '0' END || 'E' || "
            f"CAST(length({s}) - 1 AS VARCHAR) END)")


def _fixed(c: str, spec: str) -> str:
    return (f"(CASE WHEN {c} < 0 THEN '-' || printf('{spec}', -{c}) "
            f"ELSE printf('{spec}', {c}) END)")


def _rates() -> str:
    return f"""count(*) AS flights,
       (count(*) - count_if(arr_delay_n >= 5)) / count(*) * 100.0 AS pct_arr_on_time,
       (count(*) - count_if(dep_delay_n >= 5)) / count(*) * 100.0 AS pct_dep_on_time,
       count_if(arr_delay_n >= 5) / count(*) * 100.0 AS pct_arr_late,
       count_if(dep_delay_n >= 5) / count(*) * 100.0 AS pct_dep_late,
       count_if(cancelled_b) / count(*) * 100.0 AS pct_cancelled,
       count_if(diverted_b) / count(*) * 100.0 AS pct_diverted"""


_DURATIONS = """count_if(elapsed_n <> 0 AND sched_elapsed_n <> 0) AS flights,
       avg(CASE WHEN elapsed_n <> 0 AND sched_elapsed_n <> 0 THEN elapsed_n END) AS avg_elapsed,
       avg(CASE WHEN elapsed_n <> 0 AND sched_elapsed_n <> 0
                THEN abs(CAST(elapsed_n AS BIGINT) - sched_elapsed_n) END) AS avg_abs_deviation"""

FLIGHT_FIELDS_SQL = records_cte(24) + "SELECT src_file, byte_offset, " + ", ".join(
    FLIGHT_COLUMNS) + " FROM f"

FLIGHT_HEADER_LINES_SQL = (
    f"WITH {_lines_cte()}\nSELECT src_file, byte_offset, line FROM k WHERE is_header")

MALFORMED_FLIGHT_LINES_SQL = f"""WITH {_lines_cte()}
SELECT src_file, byte_offset, CASE WHEN is_blank THEN 'blank' ELSE 'short' END AS reason,
       CAST(nf AS INTEGER) AS fields, line
FROM k WHERE NOT is_header AND (is_blank OR nf < 24)"""

TYPED_FLIGHTS_SQL = records_cte(24) + """SELECT src_file, byte_offset, year_n AS year,
       month_n AS month, day_n AS day, carrier, origin, dest, dep_time, arr_time,
       elapsed_n AS elapsed, sched_elapsed_n AS sched_elapsed, arr_delay_n AS arr_delay,
       dep_delay_n AS dep_delay, cancelled_b AS cancelled, diverted_b AS diverted
FROM tw"""

FLIGHT_SCHEDULE_FORMAT_SQL = records_cte(19) + f"""SELECT src_file, byte_offset,
       concat_ws('/', {_pad('month', 2)}, {_pad('day', 2)}, year) AS flight_date,
       {_pad('dep_time', 4)} AS dep_time, {_pad('sched_dep_time', 4)} AS sched_dep_time,
       {_pad('arr_time', 4)} AS arr_time, {_pad('sched_arr_time', 4)} AS sched_arr_time
FROM f"""

_SELECT_COLUMNS = f"""concat_ws('/', {_pad('month', 2)}, {_pad('day', 2)}, year) AS flight_date,
       {_pad('dep_time', 4)} AS dep_time, {_pad('arr_time', 4)} AS arr_time, origin, dest,
       distance, elapsed, sched_elapsed, dep_delay, arr_delay"""

SELECT_FLIGHTS_SQL = records_cte(19) + f"SELECT {_SELECT_COLUMNS}\nFROM f"

DELAYED_FLIGHTS_SQL = records_cte(19) + f"SELECT {_SELECT_COLUMNS}\nFROM tw WHERE arr_delay_n > 0"

PUNCTUALITY_FLAGS_SQL = records_cte(24) + """SELECT src_file, byte_offset, month_n AS month,
       dep_delay_n >= 5 AS dep_late, arr_delay_n >= 5 AS arr_late,
       cancelled_b AS cancelled, diverted_b AS diverted
FROM tw WHERE month_n BETWEEN 1 AND 12"""

_STATUS = "CASE WHEN cancelled_b THEN 1 WHEN diverted_b THEN 2 ELSE 0 END"

FLIGHT_SUMMARIES_SQL = records_cte(24) + f"""SELECT src_file, byte_offset, year_n AS year,
       month_n AS month, day_n AS day, origin, dest, carrier, dep_delay_n AS dep_delay,
       arr_delay_n AS arr_delay, {_STATUS} AS status
FROM tw"""

CANCELLED_AND_DIVERTED_FLIGHTS_SQL = records_cte(24) + """SELECT src_file, byte_offset,
       year_n AS year, month_n AS month, day_n AS day, carrier, origin, dest
FROM tw WHERE cancelled_b AND diverted_b"""


def _punctuality(keys: str, extra_where: str = "", select_keys: str | None = None) -> str:
    return records_cte(24) + f"""SELECT {select_keys or keys}, {_rates()}
FROM tw WHERE month_n BETWEEN 1 AND 12 {extra_where}
GROUP BY {keys}"""


MONTHLY_PUNCTUALITY_SQL = _punctuality("month_n", select_keys="month_n AS month")

YEAR_MONTH_PUNCTUALITY_SQL = _punctuality(
    "year_n, month_n", "AND year_n IS NOT NULL", "year_n AS year, month_n AS month")

CARRIER_LATE_SHARE_TREND_SQL = records_cte(24) + """, yearly AS (
  SELECT carrier, year_n AS year, count(*) AS flights,
         count_if(arr_delay_n >= 5) / count(*) * 100.0 AS pct_arr_late
  FROM tw WHERE month_n BETWEEN 1 AND 12 AND year_n IS NOT NULL
  GROUP BY carrier, year_n
), trend AS (
  SELECT *, lag(year) OVER (PARTITION BY carrier ORDER BY year) AS previous_year,
         lag(pct_arr_late) OVER (PARTITION BY carrier ORDER BY year) AS previous_pct_arr_late
  FROM yearly
)
SELECT carrier, year, flights, pct_arr_late, previous_year, previous_pct_arr_late,
       pct_arr_late - previous_pct_arr_late AS change_pct_points
FROM trend"""

ORIGIN_PUNCTUALITY_SQL = _punctuality("origin")

ROUTE_PUNCTUALITY_SQL = _punctuality("origin, dest")

DAY_OF_WEEK_PUNCTUALITY_SQL = _punctuality("day_of_week")

DEP_HOUR_PUNCTUALITY_SQL = records_cte(24) + f"""SELECT hour, {_rates()}
FROM (SELECT *, CAST(CASE WHEN {_int('sched_dep_time')} >= 0
                          THEN {_int('sched_dep_time')} // 100 END AS INTEGER) AS hour FROM tw)
WHERE month_n BETWEEN 1 AND 12
GROUP BY hour"""

DISTANCE_BAND_PUNCTUALITY_SQL = records_cte(24) + f"""SELECT band_start, band_end, {_rates()}
FROM (SELECT *, CAST(floor({_int('distance')} / 500.0) AS BIGINT) * 500 AS band_start,
             CAST(floor({_int('distance')} / 500.0) AS BIGINT) * 500 + 500 AS band_end FROM tw)
WHERE month_n BETWEEN 1 AND 12
GROUP BY band_start, band_end"""

WEEKDAY_HOUR_PUNCTUALITY_SQL = records_cte(24) + f"""SELECT day_of_week, hour, {_rates()}
FROM (SELECT *, CAST(CASE WHEN {_int('sched_dep_time')} >= 0
                          THEN {_int('sched_dep_time')} // 100 END AS INTEGER) AS hour FROM tw)
WHERE month_n BETWEEN 1 AND 12
GROUP BY day_of_week, hour"""

_REPORT_LINE = " || ',' || ".join(
    ["CAST(month AS VARCHAR)", _double_text("flights")]
    + [_fixed(c, "%07.4f") for c in ("pct_arr_on_time", "pct_dep_on_time", "pct_arr_late",
                                     "pct_dep_late", "pct_cancelled", "pct_diverted")])

MONTHLY_PUNCTUALITY_REPORT_SQL = (
    "SELECT CAST(floor((month - 1) * 2 / 12) + 1 AS INTEGER) AS month_range, month, "
    + _REPORT_LINE + " AS line FROM (" + MONTHLY_PUNCTUALITY_SQL + ")")

MONTHLY_REPORT_RANGES_SQL = MONTHLY_PUNCTUALITY_REPORT_SQL

CARRIER_DURATIONS_SQL = records_cte(19) + f"SELECT carrier, {_DURATIONS}\nFROM tw GROUP BY carrier"

ROUTE_DURATIONS_SQL = records_cte(19) + (
    f"SELECT origin, dest, {_DURATIONS}\nFROM tw GROUP BY origin, dest")

CARRIER_YEARLY_DURATIONS_SQL = records_cte(19) + (
    f"SELECT carrier, year_n AS year, {_DURATIONS}\nFROM tw GROUP BY carrier, year_n")


def _mean_text(c: str) -> str:
    return f"COALESCE({_fixed(c, '%07.2f')}, 'NaN')"


CARRIER_DURATIONS_REPORT_SQL = (
    "SELECT carrier, carrier || ',' || " + _double_text("flights") + " || ',' || "
    + _mean_text("avg_elapsed") + " || ',' || " + _mean_text("avg_abs_deviation")
    + " AS line FROM (" + CARRIER_DURATIONS_SQL + ")")

CARRIER_DIRECTORY_SQL = "WITH x AS (SELECT 1)" + names_cte() + (
    "SELECT src_file, byte_offset, code, name FROM dir")

FLIGHTS_WITH_CARRIER_NAMES_SQL = records_cte(24).rstrip() + names_cte() + f"""SELECT year_n AS year,
       month_n AS month, day_n AS day, origin, dest, carrier, {_STATUS} AS status,
       COALESCE(names.name, 'inconnue') AS carrier_name
FROM tw LEFT JOIN names ON tw.carrier = names.code"""

CARRIER_STATUS_COUNTS_SQL = records_cte(24).rstrip() + names_cte() + f"""SELECT carrier,
       COALESCE(any_value(names.name), 'inconnue') AS carrier_name, count(*) AS flights,
       count_if({_STATUS} = 0) AS normal, count_if({_STATUS} = 1) AS cancelled,
       count_if({_STATUS} = 2) AS diverted
FROM tw LEFT JOIN names ON tw.carrier = names.code
GROUP BY carrier"""

CARRIER_MONTHLY_PUNCTUALITY_SQL = records_cte(24).rstrip() + names_cte() + f"""SELECT carrier,
       month_n AS month, COALESCE(any_value(names.name), 'inconnue') AS carrier_name, {_rates()}
FROM tw LEFT JOIN names ON tw.carrier = names.code
WHERE month_n BETWEEN 1 AND 12
GROUP BY carrier, month_n"""

UNKNOWN_CARRIER_FLIGHTS_SQL = records_cte(24).rstrip() + names_cte() + """SELECT carrier,
       count(*) AS flights, min(year_n) AS first_year, max(year_n) AS last_year
FROM tw WHERE carrier NOT IN (SELECT code FROM names)
GROUP BY carrier"""

CARRIER_NAME_CONFLICTS_SQL = "WITH x AS (SELECT 1)" + names_cte() + """SELECT code,
       count(DISTINCT name) AS names, max(name) AS chosen_name,
       list_sort(list(DISTINCT name)) AS all_names
FROM dir GROUP BY code HAVING count(DISTINCT name) >= 2"""

CARRIER_NAME_HISTORY_SQL = "WITH x AS (SELECT 1)" + names_cte() + """,
per_file AS (SELECT code, src_file, min(loaded_at) AS loaded_at, max(name) AS name FROM dir
             GROUP BY code, src_file),
hist AS (SELECT *, lag(name) OVER (PARTITION BY code ORDER BY loaded_at, src_file) AS previous_name
         FROM per_file)
SELECT code, src_file, loaded_at, name, previous_name,
       COALESCE(previous_name <> name, false) AS renamed
FROM hist"""

DELAYED_FLIGHTS_BY_CARRIER_SQL = records_cte(24).rstrip() + names_cte() + """SELECT carrier,
       COALESCE(any_value(names.name), 'inconnue') AS carrier_name, count(*) AS flights,
       count_if(arr_delay_n > 0) AS delayed,
       count_if(arr_delay_n > 0) / count(*) * 100.0 AS pct_delayed
FROM tw LEFT JOIN names ON tw.carrier = names.code
GROUP BY carrier"""

WORST_CARRIERS_BY_LATE_ARRIVALS_SQL = records_cte(24).rstrip() + names_cte() + """,
per AS (SELECT carrier, count(*) AS flights, count_if(arr_delay_n >= 5) / count(*) * 100.0
               AS pct_arr_late
        FROM tw WHERE month_n BETWEEN 1 AND 12 GROUP BY carrier),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY pct_arr_late DESC) AS INTEGER) AS rank FROM per)
SELECT rank, carrier, COALESCE(names.name, 'inconnue') AS carrier_name, flights, pct_arr_late
FROM ranked LEFT JOIN names ON ranked.carrier = names.code
WHERE rank <= 10"""
