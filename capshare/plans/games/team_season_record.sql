-- uses: game_outcomes
SELECT season, team,
       (SELECT count(week) FROM game_outcomes g WHERE g.season = t.season AND g.winning_team = t.team) AS wins,
       (SELECT count(week) FROM game_outcomes g WHERE g.season = t.season AND g.losing_team = t.team) AS losses,
       (SELECT count(week) FROM game_outcomes g WHERE g.season = t.season AND g.tie_team_1 = t.team) AS home_ties,
       (SELECT count(week) FROM game_outcomes g WHERE g.season = t.season AND g.tie_team_2 = t.team) AS away_ties
FROM (SELECT season, winning_team AS team FROM game_outcomes UNION SELECT season, losing_team FROM game_outcomes) t
WHERE team <> 'TIE'
