-- uses: ranked_quotes, silver_ohlc_history, silver_hourly_timeseries
SELECT
    snapshot_date, coin_id, universe_rank, market_cap_usd,
    (
        SELECT count(*) FROM silver_ohlc_history c
        WHERE c.coin_id = q.coin_id AND ohlc_date = snapshot_date
    ) AS candles,
    (
        SELECT count(*) FROM silver_hourly_timeseries h
        WHERE h.coin_id = q.coin_id AND hour_timestamp::DATE = snapshot_date
    ) AS hourly_points
FROM ranked_quotes q
WHERE universe_rank <= 50
