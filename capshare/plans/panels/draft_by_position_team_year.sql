-- uses: draft_capital
SELECT year, position, team_id,
       coalesce(sum(draft_pct_lg), 0) AS draft_pct_lg, coalesce(sum(draft_pct_team), 0) AS draft_pct_team
FROM draft_capital
WHERE position IS NOT NULL AND team_id IS NOT NULL
GROUP BY year, position, team_id
