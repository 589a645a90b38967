WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT
            doc_id,
            unnest(list_transform(
                generate_series(1, greatest(len(words) - 4, 1)),
                lambda place: array_to_string(words[place:place + 4], ' ')
            )) AS shingle
        FROM worded
        WHERE len(words) > 0
    )
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM (shingles JOIN sizes USING (doc_id)) AS one
    JOIN (shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    GROUP BY one.doc_id, one.n_shingles, other.doc_id, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
