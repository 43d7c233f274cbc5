-- uses: feed_names
SELECT
    *,
    CASE
        WHEN feed IS NULL OR NOT ends_with(file_path, '.json') THEN 'ignored'
        WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'blank'
        WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN 'ok'
        ELSE 'broken'
    END AS status,
    if(status = 'ok', content, NULL)::JSON AS document
FROM landing_files
LEFT JOIN feed_names ON starts_with(file_path, feed || '/')
