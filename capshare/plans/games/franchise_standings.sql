-- uses: played_games
SELECT year, team, count(*) AS games,
       count(*) FILTER (points > 0) AS wins, count(*) FILTER (points < 0) AS losses,
       count(*) FILTER (points = 0) AS ties, sum(points)::BIGINT AS margin, avg((sign(points) + 1) / 2) AS win_pct
FROM (SELECT year, home AS team, result::BIGINT AS points FROM played_games
      UNION ALL
      SELECT year, away, -result::BIGINT FROM played_games)
GROUP BY year, team
