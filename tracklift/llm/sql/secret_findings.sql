WITH rules(place, kind, pattern, checked_group, min_length) AS (
    VALUES (1, 'assign', '([pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]'
                         || '|[aA][pP][iI]_?[kK][eE][yY])["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2, 12),
           (2, 'access', 'AKIA[A-Z0-9]+', 0, 18),
           (3, 'hex', '[0-9a-f]+', 0, 16)
), matches AS (
    SELECT doc_id, place, kind, min_length, unnest(found) AS whole, unnest(range(len(found))) AS number,
           unnest(regexp_extract_all(text, pattern, checked_group)) AS checked,
           unnest(regexp_split_to_array(text, pattern)[:len(found)]) AS gap
    FROM (SELECT *, regexp_extract_all(text, pattern) AS found FROM documents, rules)
), spans AS (
    SELECT doc_id, place, kind, length(whole) AS size,
           sum(length(gap) + length(whole)) OVER (PARTITION BY doc_id, place ORDER BY number) AS stop
    FROM matches
    QUALIFY length(checked) >= min_length
)
SELECT doc_id,
       count(*) FILTER (kind = 'assign') AS n_assign,
       count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(kind || ':' || (stop - size) || ':' || stop, ',' ORDER BY stop - size, place), ''))
           AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
