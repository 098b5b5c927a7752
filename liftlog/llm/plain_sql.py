"""DuckDB reference queries used to validate the output of some of the jobs.

The queries favour readability over scalability.
"""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM words),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM runs WHERE len(run) = 5 OR place = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT neighbour, origin FROM reachable JOIN links USING (doc_id))
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(origin) AS component_id,
       doc_id = min(origin) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           array_to_string(words[start:start + 9], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(1, len(words) - 9))) AS start FROM items)
    WHERE len(words) > 0),
worded AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words),
stretches AS (
    SELECT doc_id, place, size, array_to_string(run[:size], ' ') AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM runs)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM stretches JOIN windows USING (size, passage))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, coalesce(len(words), 0) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

QUALITY_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS text, md5(coalesce(text, '')) AS content,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           string_split(text, chr(10)) AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
triples AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS triple
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1)),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS parts,
           regexp_replace(lower(array_to_string(parts, ' ')), '[0-9]+', '0', 'g') AS plain
    FROM (SELECT doc_id, host, content, unnest(lines) AS line,
                 generate_subscripts(lines, 1) - 1 AS number FROM docs)
    WHERE len(parts) > 0),
judged AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY host, plain) AS holders,
           holders > 10 OR holders >= 3 AND 2 * holders > hosted AS removed
    FROM lines
    JOIN (SELECT host, count(DISTINCT content) AS hosted FROM docs GROUP BY host) USING (host)),
by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies,
           string_agg(number, ',' ORDER BY number) FILTER (removed) AS numbers,
           sum(len(parts)) FILTER (removed)::BIGINT AS lost
    FROM judged GROUP BY doc_id),
by_words AS (SELECT doc_id, count(DISTINCT place) AS repeats FROM repeated GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(copies, 0) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       coalesce(numbers, '') AS removed_lines, n_words - coalesce(lost, 0) AS n_words_left,
       lost IS NOT NULL AND (n_words_left < 25 OR 2 * n_words_left < n_words) AS depleted,
       NOT (base_failed OR depleted) AS kept
FROM docs LEFT JOIN by_lines USING (doc_id) LEFT JOIN by_words USING (doc_id)
"""
