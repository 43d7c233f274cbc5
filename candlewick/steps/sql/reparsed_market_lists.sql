SELECT
    source_file_path,
    len(payload)::INTEGER AS quotes,
    NOT coalesce(regexp_matches(to_json(payload), ':(NaN|-?Infinity)'), false) AS is_unchanged
FROM coins_markets_raw
