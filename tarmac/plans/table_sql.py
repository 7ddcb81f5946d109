"""DuckDB statements that state what the stored-table queries return once all files are applied."""

from __future__ import annotations

from tarmac.plans import flight_sql
from tarmac.plans.flight_sql import names_cte, records_cte

PARTITIONED_FLIGHT_TABLE_SQL = flight_sql.TYPED_FLIGHTS_SQL

INCREMENTAL_MONTHLY_REPORT_REFRESH_SQL = flight_sql.YEAR_MONTH_PUNCTUALITY_SQL

FLIGHT_TABLE_UPSERT_SQL = records_cte(24) + """, r AS (
  SELECT *,
         row_number() OVER (PARTITION BY year_n, month_n, day_n, carrier, flight_num, origin
                            ORDER BY loaded_at DESC, src_file DESC, byte_offset DESC) AS rn,
         count(*) OVER (PARTITION BY year_n, month_n, day_n, carrier, flight_num, origin) AS versions
  FROM tw WHERE year_n IS NOT NULL AND month_n IS NOT NULL AND day_n IS NOT NULL
)
SELECT year_n AS year, month_n AS month, day_n AS day, carrier, flight_num, origin, dest,
       src_file, byte_offset, arr_delay_n AS arr_delay, dep_delay_n AS dep_delay,
       elapsed_n AS elapsed, sched_elapsed_n AS sched_elapsed, cancelled_b AS cancelled,
       diverted_b AS diverted, versions
FROM r WHERE rn = 1"""

CARRIER_DIRECTORY_MERGE_SQL = "WITH x AS (SELECT 1)" + names_cte() + """,
per_file AS (SELECT code, src_file, loaded_at, max(name) AS name FROM dir
             GROUP BY code, src_file, loaded_at),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC,
                                        src_file DESC) AS rn FROM per_file)
SELECT code, name, src_file AS source_file, loaded_at FROM ranked WHERE rn = 1"""
