-- uses: team_season_features
SELECT upper(name[5:]) AS position, (5 * place // n + 1)::INT AS quintile,
       count(*) AS team_seasons, avg(share) AS mean_share, avg(win_pct) AS mean_win_pct
FROM (SELECT name, share, win_pct, count(*) OVER (PARTITION BY name, year) AS n,
             row_number() OVER (PARTITION BY name, year ORDER BY round(share, 9), team) - 1 AS place
      FROM team_season_features UNPIVOT (share FOR name IN (COLUMNS('^cap_'))))
GROUP BY position, quintile
