WITH franchises AS (SELECT wins_team_abv, min(team) AS team FROM team_mapping_wins GROUP BY wins_team_abv)
SELECT game_id, season AS year, week, h.team AS home, a.team AS away, result
FROM (SELECT * FROM schedules QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1)
JOIN franchises h ON h.wins_team_abv = home_team
JOIN franchises a ON a.wins_team_abv = away_team
WHERE game_type = 'REG' AND season BETWEEN 2013 AND 2024 AND result IS NOT NULL AND h.team <> a.team
