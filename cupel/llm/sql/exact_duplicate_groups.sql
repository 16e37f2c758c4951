-- Groups of texts that are equal without white space; the longest, then the first, stays.
WITH normalised AS (
  SELECT doc_id, length(coalesce(text, '')) AS size,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER equal AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       rank() OVER equal = 1 AS kept, sha256(bare) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY bare ORDER BY size DESC, doc_id NULLS LAST)
