"""Reference SQL (DuckDB dialect) for the word statistics, used to test them.

Tokens are the runs of ASCII letters, digits and underscores of the
lower-cased text, with one leading empty token when the text is empty, or
starts with a separator and contains a word.
"""

# One row per token of prose_lines: text_id, position, token.
PROSE_TOKENS_CTE = r"""
WITH lowered AS (
    SELECT text_id, work, lower(text) AS t FROM prose_lines WHERE text IS NOT NULL
),
arrays AS (
    SELECT text_id, work,
           CASE WHEN t = '' OR (regexp_matches(t, '[a-z0-9_]') AND NOT regexp_matches(t, '^[a-z0-9_]'))
                THEN list_prepend('', regexp_extract_all(t, '[a-z0-9_]+'))
                ELSE regexp_extract_all(t, '[a-z0-9_]+') END AS toks
    FROM lowered
),
tokens AS (
    SELECT text_id, work, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token
    FROM arrays
)
"""

WORD_TOKENS_SQL = PROSE_TOKENS_CTE + "SELECT text_id, position, token FROM tokens"

WORD_COUNT_SQL = PROSE_TOKENS_CTE + "SELECT token AS word, count(*) AS occurrences FROM tokens GROUP BY 1"

WORD_COUNT_WITHOUT_EMPTY_SQL = PROSE_TOKENS_CTE + """
SELECT token AS word, count(*) AS occurrences FROM tokens WHERE token <> '' GROUP BY 1"""

TOP_WORDS_SQL = PROSE_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word COLLATE C) AS INTEGER) AS rank, word, occurrences
FROM (SELECT token AS word, count(*) AS occurrences FROM tokens WHERE token <> '' GROUP BY 1)
QUALIFY rank <= 100"""

WORD_DOCUMENT_FREQUENCY_SQL = PROSE_TOKENS_CTE + """
SELECT token AS word, count(DISTINCT text_id) AS lines FROM tokens WHERE token <> '' GROUP BY 1"""

WORD_COUNT_BY_WORK_SQL = PROSE_TOKENS_CTE + "SELECT work, token AS word, count(*) AS occurrences FROM tokens GROUP BY 1, 2"

VOCABULARY_SIZE_SQL = PROSE_TOKENS_CTE + """
SELECT count(*) AS tokens, count(DISTINCT token) AS distinct_words, count(*) FILTER (WHERE token = '') AS empty_tokens
FROM tokens"""

DOCUMENTS_WORD_COUNT_SQL = r"""
WITH lowered AS (SELECT lower(text) AS t FROM documents WHERE text IS NOT NULL),
arrays AS (
    SELECT CASE WHEN t = '' OR (regexp_matches(t, '[a-z0-9_]') AND NOT regexp_matches(t, '^[a-z0-9_]'))
                THEN list_prepend('', regexp_extract_all(t, '[a-z0-9_]+'))
                ELSE regexp_extract_all(t, '[a-z0-9_]+') END AS toks
    FROM lowered
)
SELECT word, count(*) AS occurrences FROM (SELECT unnest(toks) AS word FROM arrays) GROUP BY 1"""
