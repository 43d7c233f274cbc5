-- uses: trending_candidates, raw_entries
SELECT
    bronze_loaded_at, source_file_path, position,
    raw.item.data.price AS raw_price, raw.item.data.price_change_percentage_24h.usd AS raw_change,
    coin_price, price_change_24h_percent
FROM trending_candidates JOIN raw_entries USING (bronze_loaded_at, source_file_path, position)
