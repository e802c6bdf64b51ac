-- uses: contract_years, cap_ledger
WITH earlier_charges AS (
    SELECT DISTINCT player, otc_id, year,
           CASE WHEN team IN ('Redskins', 'Washington') THEN 'Commanders' ELSE team END AS team,
           position_mapping AS position, cap_percent
    FROM contract_years y
    LEFT JOIN contracts_position_mapping m ON y.position IS NOT DISTINCT FROM m.contracts_data_position
    WHERE year BETWEEN 2013 AND 2024
      AND feed_row IN (SELECT feed_row
                       FROM contracts
                       WHERE scraped_at <= (SELECT max(scraped_at) - INTERVAL 168 HOUR FROM contracts))),
earlier_shares AS (
    SELECT year, team, position,
           CASE WHEN otc_id IS NOT NULL THEN cap_percent / count(cap_percent) OVER (PARTITION BY year, otc_id) END
               AS share
    FROM earlier_charges),
earlier_ledger AS (
    SELECT * FROM earlier_shares
    UNION ALL
    SELECT year, team, 'VDU', 1 - coalesce(sum(share), 0) FROM earlier_shares GROUP BY year, team)
SELECT year, team, position, CASE WHEN old_share IS NULL THEN 'added' ELSE 'updated' END AS change, old_share, new_share
FROM (SELECT year, team, position, coalesce(sum(cap_pct_team), 0) AS new_share FROM cap_ledger GROUP BY ALL)
LEFT JOIN (SELECT year, team, position, coalesce(sum(share), 0) AS old_share FROM earlier_ledger GROUP BY ALL)
    USING (year, team, position)
WHERE team IS NOT NULL AND position IS NOT NULL AND (old_share IS NULL OR abs(new_share - old_share) > 1e-9)
