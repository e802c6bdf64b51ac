-- uses: cap_ledger, draft_capital
SELECT year, team, position, coalesce(cap_pct_team, 0) AS cap_pct_team, coalesce(picks, 0) AS picks,
       coalesce(draft_value, 0) AS draft_value, coalesce(draft_pct_team, 0) AS draft_pct_team
FROM (SELECT year, team, position, sum(cap_pct_team) AS cap_pct_team FROM cap_ledger GROUP BY year, team, position)
FULL JOIN (SELECT year, cap_team AS team, position,
                  count(*) AS picks, sum(fs_val) AS draft_value, sum(draft_pct_team) AS draft_pct_team
           FROM draft_capital
           GROUP BY year, cap_team, position) USING (year, team, position)
WHERE team IS NOT NULL AND position IS NOT NULL
