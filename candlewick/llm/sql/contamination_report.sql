-- uses: folded_documents
WITH docs AS (
  SELECT doc_id, row, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM folded_documents
), items AS (
  SELECT item_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM benchmark
), windows AS (
  SELECT item_id, words[start:start + 12] AS phrase
  FROM items, unnest(range(1, greatest(len(words) - 12, 1) + 1)) starts(start)
  WHERE len(words) > 0
), passages AS (
  SELECT row, start, words[start:start + size - 1] AS phrase
  FROM docs, unnest(range(1, len(words) + 1)) starts(start),
       (SELECT DISTINCT len(phrase) AS size FROM windows)
), hits AS (
  SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
  FROM passages JOIN windows USING (phrase), unnest(range(start, start + len(phrase))) hit(word)
  GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (row)
