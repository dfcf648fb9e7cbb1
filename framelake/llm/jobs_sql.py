"""DuckDB reference queries for ``llm.jobs``, written from the definitions without hashing."""

_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[n : n + 4], ' ')
                       FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents) WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS size
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS (
        SELECT here, there
        FROM (
            SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS common
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
        WHERE 100 * common >= 75 * (a.size + b.size - common)),
    reached AS (
        SELECT doc_id, doc_id AS here FROM documents
        UNION
        SELECT doc_id, there FROM reached JOIN links USING (here))
    SELECT doc_id, size AS n_shingles, min(here) AS component_id, min(here) = doc_id AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

TEXTS_WITHOUT_REPEATED_LINES = r"""
    WITH lines AS (
        SELECT doc_id, line_no, line, row_number() OVER (ORDER BY doc_id, line_no) AS place,
               list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
        FROM (
            SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
                   generate_subscripts(string_split(text, chr(10)), 1) AS line_no
            FROM documents)),
    uses AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
    repeated AS (
        SELECT DISTINCT later.place, true AS removed
        FROM uses later JOIN uses earlier ON later.word = earlier.word
        WHERE later.place > earlier.place
          AND 100 * least(later.size, earlier.size) >= 80 * greatest(later.size, earlier.size)
        GROUP BY later.place, earlier.place, later.size, earlier.size
        HAVING 100 * count(*) >= 80 * (later.size + earlier.size - count(*))),
    edited AS (
        SELECT doc_id, count(removed)::INT AS n_removed_lines,
               string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL) AS remainder
        FROM lines LEFT JOIN repeated USING (place) GROUP BY doc_id)
    SELECT doc_id, if(text IS NULL, NULL, coalesce(remainder, '')) AS text,
           coalesce(n_removed_lines, 0) AS n_removed_lines
    FROM documents LEFT JOIN edited USING (doc_id)"""

# Computes every language scoring column except the suffix tree's own score.
BASE_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' end')) AS token
        FROM documents JOIN folds USING (doc_id)),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""
