-- uses: franchise_panel
WITH grid AS (
    SELECT *, unnest(['DB', 'DL', 'K', 'LB', 'LS', 'OL', 'P', 'QB', 'RB', 'TE', 'WR']) AS position
    FROM (SELECT unnest(range(2016, 2025))::INT AS year, team FROM (SELECT DISTINCT team FROM franchise_panel)))
SELECT g.year, g.team, g.position, coalesce(sum(p.draft_value), 0) AS recent_value,
       recent_value / nullif(sum(recent_value) OVER (PARTITION BY g.year, g.team), 0) AS recent_share
FROM grid g
LEFT JOIN franchise_panel p ON p.team = g.team AND p.position = g.position AND p.year BETWEEN g.year - 3 AND g.year
GROUP BY g.year, g.team, g.position
