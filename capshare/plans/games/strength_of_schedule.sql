-- uses: played_games
WITH sides AS (
    SELECT year, home AS team, away AS opponent, (1 + sign(result)) / 2 AS score FROM played_games
    UNION ALL
    SELECT year, away, home, (1 - sign(result)) / 2 FROM played_games)
SELECT year, team, avg(score) AS win_pct, count(strength) AS rated_games, avg(strength) AS opponent_win_pct
FROM (SELECT *, (SELECT avg(o.score)
                 FROM sides o
                 WHERE o.year = s.year AND o.team = s.opponent AND o.opponent <> s.team) AS strength
      FROM sides s)
GROUP BY year, team
