SELECT doc_id, row_number() OVER (ORDER BY doc_id, text) AS row,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM documents
