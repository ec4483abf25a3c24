-- Words of documents that stand in passages of benchmark items, for DuckDB over the tables
-- documents and benchmark: every window of ten item words is compared with every place.
WITH
  letters AS (SELECT '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+' AS word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big, 'abcdefghijklmnopqrstuvwxyz' AS small),
  docs AS (SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), big, small), word) AS w FROM documents, letters),
  items AS (SELECT CAST(item_id AS VARCHAR) AS item, regexp_extract_all(translate(coalesce(text, ''), big, small), word) AS w FROM benchmark, letters),
  starts AS (SELECT item, w, unnest(range(greatest(len(w) - 9, 1))) AS i FROM items WHERE len(w) > 0),
  windows AS (SELECT DISTINCT item, array_to_string(w[i + 1 : i + 10], ' ') AS passage, least(len(w), 10) AS size FROM starts),
  places AS (SELECT doc_id, w, unnest(range(len(w))) AS i FROM docs),
  sized AS (SELECT doc_id, i, size, array_to_string(w[i + 1 : i + size], ' ') AS passage FROM places, (SELECT DISTINCT size FROM windows) WHERE i + size <= len(w)),
  found AS (SELECT DISTINCT doc_id, i, size, item FROM sized JOIN windows USING (passage, size)),
  hits AS (SELECT doc_id, count(DISTINCT place) AS n_hit FROM (SELECT doc_id, unnest(range(i, i + size)) AS place FROM found) GROUP BY doc_id),
  named AS (SELECT doc_id, count(*) AS n_items, string_agg(item, ',' ORDER BY item) AS listed FROM (SELECT DISTINCT doc_id, item FROM found) GROUP BY doc_id)
SELECT
  doc_id,
  CAST(len(w) AS BIGINT) AS n_words,
  CAST(coalesce(n_hit, 0) AS BIGINT) AS n_hit,
  CAST(coalesce(n_items, 0) AS BIGINT) AS n_items,
  sha256(coalesce(listed, '')) AS items_sha256,
  coalesce(n_hit, 0) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) LEFT JOIN named USING (doc_id)
