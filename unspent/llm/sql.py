"""DuckDB reference queries, used by the tests to verify results that plain SQL can express."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# A match's start offset is the total length of all preceding gaps and matches.
BASE_SECRET_SPANS = r"""
WITH rules(place, kind, pattern, secret_group, least) AS (VALUES
    (1, 'assign',
     '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2, 8),
    (2, 'access', 'AKIA[A-Z0-9]+', 0, 16),
    (3, 'hex', '[0-9a-f]{32,}', 0, 32)
),
cut AS (
    SELECT doc_id, rules.*, regexp_split_to_array(plain, pattern) AS gaps,
           regexp_extract_all(plain, pattern) AS matches,
           regexp_extract_all(plain, pattern, secret_group) AS secrets
    FROM rules,
         (SELECT doc_id, regexp_replace(text, '[^\x00-\x7F]', '?', 'g') AS plain FROM documents)
),
spans AS (
    SELECT doc_id, place, kind,
           length(array_to_string(gaps[:n] || matches[:n], '')) AS stop,
           stop - length(matches[n]) AS start
    FROM (SELECT *, generate_subscripts(matches, 1) AS n FROM cut)
    WHERE length(secrets[n]) >= least
),
listed AS (
    SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign,
           count(*) FILTER (kind = 'access') AS n_access, count(*) FILTER (kind = 'hex') AS n_hex,
           coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, place), '')
               AS spans
    FROM documents LEFT JOIN spans USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, n_assign, n_access, n_hex, sha256(spans) AS base_sha256, spans FROM listed
"""
