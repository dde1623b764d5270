"""DuckDB SQL reference implementations of the three deduplication queries, used as test oracles."""

REPEATED_WORDS_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), repeated AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, place - back AS start, string_agg(word, ' ' ORDER BY place) AS phrase
        FROM places, range(35) AS steps(back)
        GROUP BY ALL
        HAVING count(*) = 35
    )
    QUALIFY count(*) OVER (PARTITION BY phrase) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeated)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

REPEATED_BYTES_SQL = """
WITH docs AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), strings AS (
    SELECT doc_id, unnest(places) AS place,
        unnest(list_transform(places, lambda p: bytes[p : p + 199])) AS string
    FROM (SELECT *, range(1, octet_length(bytes) + 1) AS places FROM docs)
), starts AS (
    SELECT doc_id, place, hex(string[1 : 1]) AS byte,
        octet_length(string) = 200
            AND count(*) OVER (PARTITION BY md5_number(string)) > 1 AS repeats
    FROM strings
), marked AS (
    SELECT *, place - max(CASE WHEN repeats THEN place END) OVER so_far AS behind,
        coalesce(behind < 200, false) AS removed
    FROM starts
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
), totals AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND NOT follows) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (
        SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows
        FROM marked
    )
    GROUP BY doc_id
)
SELECT doc_id, octet_length(bytes) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
    coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM docs LEFT JOIN totals USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \t-\r]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', words[start], words[start + 1]) AS shingle
    FROM docs, unnest(range(1, greatest(len(words), 2))) AS starts(start)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS shared
        FROM shingles l JOIN shingles r USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes l ON l.doc_id = a
    JOIN sizes r ON r.doc_id = b
    WHERE 100 * shared >= 80 * (l.size + r.size - shared)
), reach AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, size
"""
