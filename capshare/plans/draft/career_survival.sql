-- uses: contract_years
WITH careers AS (
    SELECT m.position_mapping AS position, p.round,
           coalesce(max(y.year) - p.season + 1, 0) AS length, max(y.year) IS DISTINCT FROM 2024 AS has_ended
    FROM draft_picks p
    JOIN draft_position_mapping m ON m.draft_data_position IS NOT DISTINCT FROM p.position
    LEFT JOIN (SELECT DISTINCT gsis_id, otc_id FROM contracts) c ON c.gsis_id = p.gsis_id
    LEFT JOIN (SELECT DISTINCT otc_id, year FROM contract_years WHERE cap_percent > 0) y
           ON y.otc_id = c.otc_id AND y.year BETWEEN p.season AND 2024
    WHERE p.season BETWEEN 2013 AND 2024
      AND p.round IS NOT NULL AND p.gsis_id IS NOT NULL AND m.position_mapping IS NOT NULL
    GROUP BY p.season, p.round, p.gsis_id, m.position_mapping),
steps AS (
    SELECT position, round, seasons::INT AS seasons,
           count(*) AS at_risk, count(*) FILTER (length = seasons) AS ended
    FROM careers
    JOIN range(13) s(seasons) ON length > seasons OR length = seasons AND has_ended
    GROUP BY position, round, seasons)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY position, round ORDER BY seasons) AS survival
FROM steps
