-- uses: cap_charges, draft_capital, franchise_standings
SELECT year, team, cap IS NOT NULL AS has_cap, draft IS NOT NULL AS has_draft, games IS NOT NULL AS has_games
FROM (SELECT DISTINCT year, team, 1 AS cap FROM cap_charges)
FULL JOIN (SELECT DISTINCT year, cap_team AS team, 1 AS draft FROM draft_capital) USING (year, team)
FULL JOIN (SELECT year, team, games FROM franchise_standings) USING (year, team)
WHERE team IS NOT NULL AND (cap IS NULL OR draft IS NULL OR games IS NULL)
