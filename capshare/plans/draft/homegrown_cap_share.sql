-- uses: cap_ledger
SELECT year, team, sum(cap_pct_team) AS player_cap,
       coalesce(sum(cap_pct_team) FILTER (homegrown), 0) AS homegrown_cap,
       count(DISTINCT otc_id) FILTER (homegrown) AS homegrown_players
FROM (SELECT *, EXISTS (SELECT 1
                        FROM contracts c
                        JOIN draft_picks d ON d.gsis_id = c.gsis_id
                        JOIN draft_team_mapping t ON t.draft_team_abv = d.team
                        WHERE c.otc_id = l.otc_id AND t.cap_team = l.team AND d.season <= l.year) AS homegrown
      FROM cap_ledger l
      WHERE otc_id IS NOT NULL AND team IS NOT NULL AND cap_pct_team IS NOT NULL)
GROUP BY year, team
