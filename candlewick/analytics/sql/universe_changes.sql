-- uses: ranked_quotes
WITH universe AS (
    SELECT day_number, coin_id, universe_rank FROM ranked_quotes WHERE universe_rank <= 50
)
SELECT
    snapshot_date, coin_id, universe_rank, previous_rank,
    if(previous_rank IS NULL, 'entered', 'left') AS move
FROM universe
FULL JOIN (
    SELECT day_number + 1 AS day_number, coin_id, universe_rank AS previous_rank FROM universe
) USING (day_number, coin_id)
JOIN (SELECT DISTINCT day_number, snapshot_date FROM ranked_quotes) USING (day_number)
WHERE day_number > 1 AND (universe_rank IS NULL OR previous_rank IS NULL)
