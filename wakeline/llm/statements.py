"""Brute-force DuckDB reference queries for some of the corpus reports. Tests compare the reports against them."""

REPEATED_BYTES = """
WITH texts AS (
    SELECT doc_id, strlen(coalesce(text, '')) AS n_bytes, encode(coalesce(text, '')) AS data FROM documents
), places AS (
    SELECT doc_id, n_bytes, place, hex(data[place + 1:place + 1]) AS byte,
        md5_number(data[place + 1:place + 400]) AS string
    FROM (SELECT *, unnest(range(n_bytes)) AS place FROM texts)
), judged AS (
    SELECT doc_id, place, byte, place + 400 <= n_bytes AND count(*) OVER (PARTITION BY string) > 1 AS repeats
    FROM places
), covered AS (
    SELECT *,
        coalesce(max(if(repeats, place, NULL)) OVER (PARTITION BY doc_id ORDER BY place) > place - 400, false) AS gone
    FROM judged
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, array_to_string(words[place + 1:place + 10], ' ') AS passage
    FROM (SELECT *, unnest(range(greatest(len(words) - 9, 1))) AS place FROM items WHERE len(words) > 0)
), passages AS (
    SELECT doc_id, place, size, array_to_string(words[place + 1:place + size], ' ') AS passage
    FROM (SELECT *, unnest(range(len(words))) AS place FROM texts), (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM passages JOIN windows USING (size, passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NAMED_LICENSES = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), places AS (
    SELECT doc_id, place, CASE
        WHEN words[place + 1:place + 2] = ['mit', 'license'] THEN 'mit'
        WHEN words[place + 1:place + 2] = ['apache', 'license'] THEN 'apache'
        WHEN words[place + 1:place + 3] = ['general', 'public', 'license'] THEN 'gpl' END AS label
    FROM (SELECT *, unnest(range(len(words))) AS place FROM texts)
    WHERE label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""

MATCHING_URL_RULES = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, arg_max(domain || prefix, len(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
