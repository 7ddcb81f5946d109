"""DuckDB statements that state what the case-preserving text queries return.

Word queries lower-case with the full Unicode mapping (final sigma, dotted
capital I), which DuckDB does not implement, so they have no statement here.
"""

from __future__ import annotations

_TRIM = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

LINE_COUNTS_SQL = f"""SELECT {_TRIM} AS line, count(*) AS n
FROM text_lines GROUP BY {_TRIM}"""

_TOKENS = r"""WITH t AS (
  SELECT src_file, byte_offset, regexp_replace(line, '\r$', '') AS s FROM text_lines
), u AS (
  SELECT src_file, byte_offset, s, regexp_replace(s, '[ -.:;?]+$', '') AS kept FROM t
), arr AS (
  SELECT src_file, byte_offset,
         CASE WHEN s = '' THEN [''] WHEN kept = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(kept, '[ -.:;?]+') END AS toks
  FROM u
)
"""

CORPUS_TOKENS_SQL = _TOKENS + """SELECT src_file, byte_offset, CAST(pos AS INTEGER) AS pos, toks[pos] AS token
FROM (SELECT src_file, byte_offset, toks, unnest(range(1, len(toks) + 1)) AS pos FROM arr)"""

TOKEN_COUNTS_SQL = _TOKENS + """SELECT token, count(*) AS n
FROM (SELECT unnest(toks) AS token FROM arr) GROUP BY token"""
