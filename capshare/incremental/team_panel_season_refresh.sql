-- uses: capital_by_position_team_year
SELECT year, count(*) AS row_count, count(DISTINCT team) AS teams, count(*) FILTER (team IS NULL) AS draft_only,
       coalesce(sum(cap_pct_team), 0) AS cap_pct_team, coalesce(sum(draft_pct_lg), 0) AS draft_pct_lg
FROM capital_by_position_team_year
GROUP BY year
