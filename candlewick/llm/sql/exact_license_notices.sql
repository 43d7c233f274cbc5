-- uses: folded_documents
WITH docs AS (
  SELECT doc_id, row, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM folded_documents
), notices(label, phrase) AS (
  VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']),
         ('gpl', ['general', 'public', 'license'])
), places AS (
  SELECT row, start, label
  FROM docs, unnest(range(len(words))) starts(start), notices
  WHERE words[start + 1] = phrase[1] AND words[start + 1:start + len(phrase)] = phrase
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (row)
GROUP BY row, doc_id, n_words
