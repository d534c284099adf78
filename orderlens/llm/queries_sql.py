"""DuckDB reference SQL for the parts of the corpus queries expressible in SQL. Used only by tests."""

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_TEXT_SQL = "coalesce(text, '')"
_LOWER_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_POSITIONS_SQL = (
    "SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split"
)


def _split_words_sql(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, '[^{_WHITESPACE_CHARS}]+')"


RULE_VERDICTS_SQL = rf"""
WITH split AS (
  SELECT doc_id, {_TEXT_SQL} AS text, {_split_words_sql(_TEXT_SQL)} AS w,
         [l FOR l IN string_split({_TEXT_SQL}, chr(10)) IF regexp_matches(l, '[^{_WHITESPACE_CHARS}]')] AS lines
  FROM documents),
windows AS (
  SELECT doc_id, place,
         word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS run
  FROM ({_WORD_POSITIONS_SQL}) WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
  SELECT doc_id, count(DISTINCT covered) AS n
  FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (SELECT * FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1))
  GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(text, '[{_WHITESPACE_CHARS}]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT (base_failed OR 4 * n_symbols > n_words OR 10 * n_dup_lines > 7 * len(lines)
            OR 100 * len(regexp_extract_all(text, '\p{{Lu}}')) > 35 * length(text)
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words) AS kept
FROM split LEFT JOIN repeats USING (doc_id)
"""

DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_split_words_sql(_LOWER_TEXT_SQL)} AS w FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER run AS shingle FROM ({_WORD_POSITIONS_SQL})
  WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY place = 1 OR count(*) OVER run = 5),
sizes AS (
  SELECT doc_id, count(shingle) AS size
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
holders AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
  SELECT a.doc_id AS here, b.doc_id AS there FROM holders a JOIN holders b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION SELECT doc_id, there FROM reached JOIN links ON other = here)
SELECT doc_id, any_value(size) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id
"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
  SELECT doc_id, held_out, unnest(list_append({_split_words_sql(_LOWER_TEXT_SQL)}, ' ')) AS token
  FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT n FROM totals) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
