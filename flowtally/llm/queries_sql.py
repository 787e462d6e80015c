"""DuckDB reference queries used in tests to validate the `queries` columns expressible in SQL."""

_LOWERED = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

# Bitwise CRC-32 of the id's digits, using the standard reversed polynomial.
_ID_CHECKSUM = f"""xor(list_reduce(
    flatten([[(ascii(digit) >> shift & 1)::BIGINT FOR shift IN range(8)]
             FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda state, next: xor(state >> 1, (xor(state, next) & 1) * {0xEDB88320}),
    {0xFFFFFFFF}::BIGINT), {0xFFFFFFFF})"""

MATCHING_URL_RULES = """
WITH rules(domain, prefix) AS (VALUES
    ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'),
    ('net', '/fr/')),
parts AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT parts.*, max_by(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON (host = domain OR host LIKE '%.' || domain) AND path ^@ prefix
GROUP BY ALL"""

ADD_ONE_SCORES = f"""
WITH folds AS (SELECT doc_id, text, {_ID_CHECKSUM} % 7 = 2 AS held_out FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS}, ' ')) AS token FROM folds),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, max(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out"""

SOURCE_TARGETS = f"""
WITH sizes AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER capped, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS per_weight
    FROM sources WINDOW capped AS (
        ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')),
                              '[^\x20\x09]+') AS words
    FROM documents),
starts AS (
    SELECT lang, unnest([words[n:n + 4] FOR n IN range(1, len(words) + 1)]) AS words FROM pieces),
counts AS (
    SELECT lang, words[:length] AS words, count(*) AS f
    FROM starts, range(1, 6) lengths(length) WHERE length <= len(starts.words)
    GROUP BY ALL),
frequent AS (SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE f >= 100),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r, n,
           (1000::HUGEINT * c.f * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM frequent c JOIN totals USING (lang) JOIN range(1, 5) cuts(k) ON k < len(c.words)
    JOIN frequent x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN frequent y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    WHERE NOT EXISTS (
        FROM frequent o WHERE o.lang = c.lang AND o.f >= c.f AND len(o.words) > len(c.words)
        AND contains(' ' || o.phrase || ' ', ' ' || c.phrase || ' '))
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000"""

_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAPS = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM items WHERE len(words) > 0),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed),
runs AS (
    SELECT doc_id, place, words[:length] AS run
    FROM ahead, (SELECT DISTINCT len(run) AS length FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS place
    FROM runs JOIN windows USING (run))
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
