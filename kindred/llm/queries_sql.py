"""Brute-force DuckDB reference implementations of the queries with the same names."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i : i + 2], ' ')
                                  FOR i IN generate_series(1, greatest(len(words) - 2, sign(len(words))))]) AS shingles
    FROM split
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id"""

URL_VERDICTS = r"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part
    FROM pages
), urls AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           part.path AS path, part.query AS query
    FROM parts
), sites (action, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), patterns (pattern, regex) AS (
    VALUES ('^casino^', '(^|[^[:alnum:]])casino([^[:alnum:]]|$)'),
           ('^bets^', '(^|[^[:alnum:]])bets([^[:alnum:]]|$)'),
           ('^cheap^*pills^', '(?s)(^|[^[:alnum:]])cheap[^[:alnum:]].*pills([^[:alnum:]]|$)'),
           ('||adult^', '^([^/?]*\.)?adult([^[:alnum:]]|$)'),
           ('^xxx^', '(^|[^[:alnum:]])xxx([^[:alnum:]]|$)'),
           ('||ads^', '^([^/?]*\.)?ads([^[:alnum:]]|$)'),
           ('||spam^', '^([^/?]*\.)?spam([^[:alnum:]]|$)'),
           ('.exe|', '\.exe$')
), matches AS (
    SELECT page_id, site || prefix AS rule, action, '||' || site || prefix AS pattern
    FROM urls JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    UNION ALL
    SELECT page_id, NULL, 'block', pattern FROM urls JOIN patterns ON regexp_matches(host || path || query, regex)
)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict, pattern
FROM urls LEFT JOIN matches USING (page_id)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY rule IS NULL, length(trim(pattern, '|')) DESC, pattern DESC) = 1"""

# The columns of `quality_verdicts` that do not depend on the fitted estimates.
TEXT_STATISTICS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 7)) AS start,
           unnest([array_to_string(words[i : i + 7], ' ') FOR i IN generate_series(1, len(words) - 7)]) AS passage
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps (step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

BENCHMARK_MATCHES = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), occurrences AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS MATERIALIZED (
    SELECT id AS doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY id))::BIGINT AS n_terms,
           count(*) OVER (PARTITION BY term) AS df
    FROM occurrences WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS all_terms FROM counts
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n_terms * n_docs) // all_terms))))::BIGINT AS score
    FROM occurrences JOIN counts USING (term), corpus WHERE is_item GROUP BY id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
