-- uses: team_season_features
WITH grid AS (
    SELECT *, unnest([0, 1, 2, 3]) AS lag_years
    FROM (SELECT *, unnest(['DB', 'DL', 'K', 'LB', 'LS', 'OL', 'P', 'QB', 'RB', 'TE', 'WR']) AS position
          FROM (VALUES ('cap'), ('draft')) resources(resource))),
paired AS (
    SELECT name, later.year - shares.year AS lag_years, share, later.win_pct
    FROM team_season_features UNPIVOT (share FOR name IN (COLUMNS('^(?:cap|draft)_'))) shares
    JOIN team_season_features later ON later.team = shares.team AND later.year - shares.year BETWEEN 0 AND 3)
SELECT resource, position, g.lag_years, count(share) AS pairs,
       CASE WHEN max(share) - min(share) > 1e-12 AND max(win_pct) > min(win_pct) THEN corr(share, win_pct) END
           AS correlation
FROM grid g LEFT JOIN paired p ON p.name = resource || '_' || lower(position) AND p.lag_years = g.lag_years
GROUP BY resource, position, g.lag_years
