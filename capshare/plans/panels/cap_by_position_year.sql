-- uses: cap_ledger
SELECT year, position, coalesce(sum(cap_pct_team), 0) AS cap_pct_team, coalesce(sum(cap_pct_lg), 0) AS cap_pct_lg
FROM cap_ledger
WHERE position IS NOT NULL
GROUP BY year, position
