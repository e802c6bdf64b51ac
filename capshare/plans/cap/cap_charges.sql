-- uses: contract_years
SELECT DISTINCT player, otc_id, year,
       CASE WHEN team IN ('Redskins', 'Washington') THEN 'Commanders' ELSE team END AS team,
       position_mapping AS position, cap_percent
FROM contract_years y
LEFT JOIN contracts_position_mapping m ON y.position IS NOT DISTINCT FROM m.contracts_data_position
WHERE year BETWEEN 2013 AND 2024
