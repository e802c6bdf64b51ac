-- uses: cap_ledger
SELECT year, position, count(*) AS charges, avg(cap_pct_team) AS mean, min(cap_pct_team) AS low,
       quantile_cont(cap_pct_team, 0.25) AS q1, quantile_cont(cap_pct_team, 0.5) AS median,
       quantile_cont(cap_pct_team, 0.75) AS q3, max(cap_pct_team) AS high
FROM cap_ledger
WHERE otc_id IS NOT NULL AND position IS NOT NULL AND cap_pct_team IS NOT NULL
GROUP BY year, position
