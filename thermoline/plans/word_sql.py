"""DuckDB statements stating the expected results of the text jobs.

``TOKENS`` is the token rule: an empty line gives one empty word; otherwise
trailing delimiters are dropped, a line that is then empty gives none, and the
rest is split at each single space, tab, line feed, vertical tab, form feed or
carriage return.
"""

from __future__ import annotations

_DELIMS = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"

TOKENS = f"""
WITH split_lines AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, {_DELIMS}) = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(rtrim(value, {_DELIMS}), '[ \\t\\n\\x0B\\f\\r]') END AS words
  FROM text_lines
), tokens AS (
  SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
  FROM split_lines, range(1, len(words) + 1) AS r(i)
)
"""

TEXT_WORDS = TOKENS + "SELECT line_id, pos, word FROM tokens"

TEXT_WORDS_NONEMPTY = TOKENS + "SELECT line_id, pos, word FROM tokens WHERE word <> ''"

TEXT_WORD_COUNTS = TOKENS + "SELECT word, count(*) AS count FROM tokens GROUP BY word"

TEXT_WORD_COUNTS_NONEMPTY = TOKENS + (
    "SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word"
)

TEXT_RUNNING_WORD_COUNTS = TOKENS + """
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM tokens
"""

WORD_COUNT_TEXT = TOKENS + """
SELECT word, 'WordWithCount(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM tokens GROUP BY word
"""

TEXT_LINES_LABELLED = "SELECT line_id, 'print->> ' || value AS line FROM text_lines"

FILE_KEYWORDS = """
WITH found AS (
  SELECT file, unnest(regexp_extract_all(lower(nfc_normalize(value)), '[\\p{L}\\p{M}\\p{Nd}]+')) AS word FROM text_lines
), in_file AS (
  SELECT file, word, count(*) AS n FROM found GROUP BY file, word
), scored AS (
  SELECT file, word, round(n * ln((SELECT count(DISTINCT file) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6) AS score,
         count(*) OVER (PARTITION BY word) AS files
  FROM in_file
), ranked AS (
  SELECT file, row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS rank, word, score
  FROM scored WHERE files < (SELECT count(DISTINCT file) FROM text_lines)
)
SELECT * FROM ranked WHERE rank <= 10
"""
