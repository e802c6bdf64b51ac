-- uses: cap_ledger
SELECT year, team, count(*) - 1 AS charges, coalesce(sum(cap_pct_team) FILTER (otc_id IS NOT NULL), 0) AS used,
       1 - used AS vdu, 1 - used < -1e-9 AS over_cap
FROM cap_ledger
WHERE team IS NOT NULL
GROUP BY year, team
