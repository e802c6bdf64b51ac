-- uses: draft_capital
SELECT year, team_id, count(*) AS picks, sum(fs_val) AS draft_value,
       sum(fs_val) / nullif(max(total_league_draft_value), 0) AS draft_pct_lg,
       rank() OVER (PARTITION BY year ORDER BY round(sum(fs_val), 6) DESC) AS value_rank
FROM draft_capital
WHERE team_id IS NOT NULL
GROUP BY year, team_id
