-- uses: team_season_record
WITH names AS (SELECT wins_team_abv AS abbreviation, min(team) AS name FROM team_mapping_wins GROUP BY wins_team_abv),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_id, loaded_at) AS copy_no,
           loaded_at = max(loaded_at) OVER (PARTITION BY game_id) AS is_last
    FROM schedules),
sides AS (
    SELECT s.season AS year, name, points, copy_no > 1 AS repeated,
           copy_no = 1 AND is_last AND points IS NOT NULL AS final,
           week IS NOT NULL AND r.team IS NOT NULL AS counted
    FROM (SELECT *, home_team AS abbreviation, (1 + sign(result)) / 2 AS points FROM numbered
          UNION ALL SELECT *, away_team, (1 - sign(result)) / 2 FROM numbered) s
    JOIN names USING (abbreviation)
    LEFT JOIN team_season_record r ON r.season = s.season AND r.team = s.abbreviation
    WHERE game_type = 'REG' AND s.season BETWEEN 2013 AND 2024 AND name IS NOT NULL),
exported AS (
    SELECT season AS year, name, sum(wins + losses + home_ties + away_ties)::BIGINT AS n,
           sum(wins + (home_ties + away_ties) / 2) / nullif(n, 0) AS pct
    FROM team_season_record JOIN names ON abbreviation = team
    GROUP BY season, name)
SELECT year, name AS team, coalesce(n, 0) AS counted_games, pct AS counted_win_pct,
       count(*) FILTER (final) AS games, avg(points) FILTER (final) AS win_pct, pct - win_pct AS difference,
       count(*) FILTER (counted AND repeated) AS repeated_rows,
       count(points) FILTER (counted AND NOT repeated AND NOT final) AS corrected_rows,
       count(*) FILTER (counted AND NOT repeated AND points IS NULL) AS unplayed_rows,
       count(*) FILTER (final AND NOT counted) AS uncounted_games
FROM sides LEFT JOIN exported USING (year, name)
GROUP BY year, name, n, pct
HAVING counted_games <> games OR abs(difference) > 1e-9
