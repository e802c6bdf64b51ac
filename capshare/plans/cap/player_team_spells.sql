-- uses: cap_ledger
WITH years AS (
    SELECT otc_id, team, year, coalesce(sum(cap_pct_team), 0) AS share,
           lag(year) OVER (PARTITION BY otc_id, team ORDER BY year) IS DISTINCT FROM year - 1 AS starts
    FROM cap_ledger
    WHERE otc_id IS NOT NULL AND team IS NOT NULL
    GROUP BY otc_id, team, year)
SELECT otc_id, team, first_year, max(year) AS last_year, sum(share) AS cap_total
FROM (SELECT *, max(CASE WHEN starts THEN year END) OVER (PARTITION BY otc_id, team ORDER BY year) AS first_year
      FROM years)
GROUP BY otc_id, team, first_year
