"""Index-free DuckDB implementations of the corpus queries that can be expressed in SQL."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT item_id, regexp_extract_all({_LOWER.format("text")}, '[^{_SEPARATORS}]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           array_to_string(words[place : place + 9], ' ') AS phrase
    FROM items, unnest(range(1, greatest(len(words) - 8, 2))) AS places(place)
    WHERE len(words) > 0
), texts AS (
    SELECT doc_id, {_LOWER.format("coalesce(text, '')")} AS lowered,
           regexp_extract_all(lowered, '[^{_SEPARATORS}]+') AS words,
           regexp_extract_all(lowered, '[{_SEPARATORS}]*[^{_SEPARATORS}]+') AS stretches
    FROM documents
), phrases AS (
    SELECT doc_id, size, unnest(range(1, len(words) + 1)) AS place,
           unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words))])
               AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
), occurrences AS (
    SELECT doc_id, item_id, place, size FROM phrases JOIN windows USING (size, phrase)
), hits AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + size)) AS place FROM occurrences
), hit_runs AS (
    SELECT doc_id, min(place) AS low, max(place) AS high
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM hits)
    GROUP BY doc_id, run
), spans AS (
    SELECT doc_id, sum(high - low + 1) AS n_hit,
           string_agg(
               length(array_to_string(stretches[:low], '')) - length(words[low]) || ':'
                   || length(array_to_string(stretches[:high], '')),
               ',' ORDER BY low
           ) AS spans
    FROM hit_runs JOIN texts USING (doc_id) GROUP BY doc_id
), found AS (
    SELECT doc_id, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM occurrences WHERE item_id IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0)::BIGINT AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       spans.n_hit IS NOT NULL AS contaminated, coalesce(spans.spans, '') AS spans
FROM texts LEFT JOIN spans USING (doc_id) LEFT JOIN found USING (doc_id)
"""

URL_VERDICTS_SQL = f"""
WITH sites(site, start, action) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), spam(pattern, regex) AS (
    SELECT '^' || word || '^', ' ' || word || ' '
    FROM unnest(['bets', 'betting', 'casino', 'jackpot', 'poker', 'slots', 'cialis', 'pills',
                 'viagra', 'porn', 'xxx']) AS words(word)
    UNION ALL SELECT '^cheap^*^meds^', ' cheap (.* )?meds '
), parts AS (
    SELECT page_id,
           {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           {_LOWER.format("regexp_extract(url, '(?s)://(.*)', 1)")} AS address,
           ' ' || regexp_replace(address, '[^a-z0-9]', ' ', 'g') || ' ' AS spaced
    FROM pages
), judged AS (
    SELECT page_id, host, path,
           (SELECT max_by({{'rule': site || start, 'action': action}}, length(site || start))
            FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, start)) AS fitting,
           (SELECT first(pattern ORDER BY length(pattern) DESC, pattern DESC)
            FROM spam WHERE regexp_matches(spaced, regex)) AS matching
    FROM parts
)
SELECT page_id, host, path, fitting.rule AS rule,
       coalesce(fitting.action, if(matching IS NULL, 'allow', 'block')) AS verdict,
       if(fitting.rule IS NULL, matching, NULL) AS pattern
FROM judged
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER.format("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
