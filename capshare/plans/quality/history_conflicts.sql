-- uses: contract_years
SELECT otc_id, year, team, count(DISTINCT cap_percent) AS versions, min(cap_percent) AS low, max(cap_percent) AS high,
       last(cap_percent ORDER BY feed_row, entry_no) AS latest
FROM contract_years
WHERE otc_id IS NOT NULL AND team IS NOT NULL AND cap_percent IS NOT NULL
GROUP BY otc_id, year, team
HAVING count(DISTINCT cap_percent) > 1
