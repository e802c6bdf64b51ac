-- uses: cap_ledger
SELECT *,
       coalesce(sum(cap_pct_team) OVER others, 0) AS cap_other,
       avg(cap_pct_team) OVER peers AS peer_mean,
       CASE WHEN stddev_samp(cap_pct_team) OVER peers >= 1e-9
            THEN (cap_pct_team - avg(cap_pct_team) OVER peers) / stddev_samp(cap_pct_team) OVER peers END AS z_score,
       rank() OVER (PARTITION BY year, position ORDER BY round(cap_pct_team, 9) DESC) AS spend_rank
FROM (SELECT year, team, position, coalesce(sum(cap_pct_team), 0) AS cap_pct_team
      FROM cap_ledger
      WHERE team IS NOT NULL AND position IS NOT NULL
      GROUP BY year, team, position)
WINDOW peers AS (PARTITION BY year, position),
       others AS (PARTITION BY year, team ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
