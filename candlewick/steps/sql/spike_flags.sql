-- uses: volume_spikes
SELECT * EXCLUDE (price_usd, market_cap_usd) FROM volume_spikes
