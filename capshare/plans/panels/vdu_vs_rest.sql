-- uses: capital_by_position_team_year
WITH panel AS (SELECT * REPLACE (nullif(team, '') AS team) FROM capital_by_position_team_year WHERE year = 2017)
SELECT p.*, cap_total, cap_total - cap_pct_team AS cap_other
FROM panel p
LEFT JOIN (SELECT team, sum(cap_pct_team) AS cap_total FROM panel GROUP BY team) t ON t.team = p.team
WHERE position = 'VDU'
