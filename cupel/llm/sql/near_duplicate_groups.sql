-- Components of the documents that share at least 85% of their three-word shingles.
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents),
sets AS (
  SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
           [array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
         ) END AS shingles
  FROM worded),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
  SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
  SELECT doc_id, doc_id AS target FROM sets
  UNION SELECT doc_id, other FROM reached JOIN links ON target = one)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(target) AS component_id,
       doc_id = min(target) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
