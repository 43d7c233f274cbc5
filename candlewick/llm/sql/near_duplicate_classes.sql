-- uses: folded_documents
WITH RECURSIVE docs AS (
  SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded_documents
), shingles AS (
  SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle
  FROM docs, unnest(range(1, greatest(len(words) - 3, 1) + 1)) starts(start)
  WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
  SELECT a.doc_id AS one, b.doc_id AS other
  FROM shingles a JOIN shingles b USING (shingle)
  JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
  GROUP BY one, other, x.n_shingles, y.n_shingles
  HAVING 100 * count(*) >= 85 * (x.n_shingles + y.n_shingles - count(*))
), reached(doc_id, member) AS (
  SELECT doc_id, doc_id FROM docs
  UNION
  SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, count(*) AS class_size
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
