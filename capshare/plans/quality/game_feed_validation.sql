WITH known AS (SELECT wins_team_abv FROM team_mapping_wins WHERE wins_team_abv IS NOT NULL),
checked AS (
    SELECT game_id,
           season IS NULL OR week IS NULL OR game_type IS NULL OR home_team IS NULL OR away_team IS NULL
               AS missing_field,
           result IS NULL AS no_result,
           home_team = away_team AS same_team,
           (home_team IS NOT NULL AND home_team NOT IN (SELECT * FROM known))
               OR (away_team IS NOT NULL AND away_team NOT IN (SELECT * FROM known)) AS unknown_team,
           loaded_at < max(loaded_at) OVER (PARTITION BY game_id) AS superseded,
           row_number() OVER (PARTITION BY game_id, loaded_at) > 1 AS repeated
    FROM schedules)
SELECT game_id, rule, count(*) AS row_count
FROM checked UNPIVOT (broken FOR rule IN (missing_field, no_result, same_team, unknown_team, superseded, repeated))
WHERE broken
GROUP BY game_id, rule
