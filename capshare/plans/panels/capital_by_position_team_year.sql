-- uses: draft_by_position_team_year, cap_by_position_team_year
SELECT year, position, coalesce(draft_pct_lg, 0) AS draft_pct_lg, coalesce(draft_pct_team, 0) AS draft_pct_team,
       team, cap_pct_team, cap_pct_lg
FROM cap_by_position_team_year
LEFT JOIN (SELECT DISTINCT cap_team, team_id FROM draft_team_mapping) ON cap_team = team
FULL JOIN draft_by_position_team_year USING (year, position, team_id)
