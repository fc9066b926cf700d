"""DuckDB reference SQL that the tests use to validate some of this package's queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate({{text}}, '{ascii_uppercase}', '{ascii_lowercase}')"

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents,
         unnest(regexp_split_to_array({_LOWERED.format(text="text")},
                                      '[.,;:!?\x0A-\x0D]')) p(piece)),
counts AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS f
    FROM (SELECT lang, size, unnest([array_to_string(words[i:i + size - 1], ' ')
                                     FOR i IN range(1, len(words) - size + 2)]) AS phrase
          FROM pieces, range(1, 4) sizes(size))
    GROUP BY ALL),
cuts AS MATERIALIZED (
    SELECT lang, phrase, f AS a, k, array_to_string(split(phrase, ' ')[:k], ' ') AS head,
           array_to_string(split(phrase, ' ')[k + 1:], ' ') AS tail
    FROM counts, range(1, 3) places(k) WHERE k < size AND f >= 10),
inside AS (SELECT lang, unnest([head, tail]) AS phrase, a AS longer FROM cuts),
scored AS (
    SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r,
           (1000000::HUGEINT * a * a // (h.f::HUGEINT * t.f))::BIGINT AS score
    FROM cuts c
    JOIN counts h ON h.lang = c.lang AND h.phrase = head
    JOIN counts t ON t.lang = c.lang AND t.phrase = tail
    WHERE NOT EXISTS (
        FROM inside i WHERE i.lang = c.lang AND i.phrase = c.phrase AND 100 * longer >= 50 * a)
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

_TRIMMED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

SHARED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped
    FROM (SELECT *, {_LOWERED.format(text=_TRIMMED_LINE)} AS key FROM lines))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
