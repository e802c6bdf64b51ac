-- uses: draft_capital
SELECT year, team_id, position, count(*) AS picks, sum(fs_val) AS draft_value, min(pick) AS best_pick
FROM draft_capital
WHERE team_id IS NOT NULL AND position IS NOT NULL
GROUP BY year, team_id, position
