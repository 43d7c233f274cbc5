SELECT unnest(['coins_markets', 'ohlc', 'market_chart', 'trending', 'global']) AS feed
