-- Each document's number of distinct five-word shingles, and the smallest id that links of 80% similarity reach.
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT doc_id, unnest(list_distinct(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i:i + 4], ' ')
    ))) AS shingle
    FROM words
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
