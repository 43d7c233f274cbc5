-- uses: silver_ohlc_history, current_names
SELECT coin_id, ohlc_timestamp, coalesce(coin_name, coin_id) AS coin_name
FROM silver_ohlc_history
LEFT JOIN current_names USING (coin_id)
