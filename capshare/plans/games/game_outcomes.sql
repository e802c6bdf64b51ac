SELECT game_id, season, week,
       CASE sign(result) WHEN 1 THEN home_team WHEN -1 THEN away_team ELSE 'TIE' END AS winning_team,
       CASE sign(result) WHEN 1 THEN away_team WHEN -1 THEN home_team ELSE 'TIE' END AS losing_team,
       CASE WHEN result = 0 OR result IS NULL THEN home_team END AS tie_team_1,
       CASE WHEN result = 0 OR result IS NULL THEN away_team END AS tie_team_2
FROM schedules
WHERE game_type = 'REG' AND season BETWEEN 2013 AND 2024
