-- uses: cap_charges
WITH players AS (
    SELECT player, otc_id, year, team, position,
           CASE WHEN otc_id IS NOT NULL THEN count(cap_percent) OVER (PARTITION BY year, otc_id) END AS num_positions,
           cap_percent / num_positions AS cap_pct_team
    FROM cap_charges)
SELECT *, cap_pct_team / 32 AS cap_pct_lg
FROM (SELECT * FROM players
      UNION ALL
      SELECT 'vet_deadcap_other_alloc', NULL, year, team, 'VDU', 1, 1 - coalesce(sum(cap_pct_team), 0)
      FROM players
      WHERE team IS NOT NULL
      GROUP BY year, team)
