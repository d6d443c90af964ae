-- uses: history_trend
SELECT * FROM history_trend WHERE dateId IS NOT NULL
