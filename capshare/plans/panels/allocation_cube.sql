-- uses: franchise_panel
SELECT year, team, position, count(*) AS cells,
       sum(cap_pct_team) AS cap_pct_team, sum(picks)::BIGINT AS picks, sum(draft_value) AS draft_value
FROM franchise_panel
GROUP BY CUBE (year, team, position)
HAVING count(*) > 0
