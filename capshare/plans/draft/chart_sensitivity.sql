-- uses: page_pick_values
WITH picks AS (
    SELECT pick, position_mapping AS position, count(*) AS n
    FROM draft_picks d JOIN draft_position_mapping m ON d.position IS NOT DISTINCT FROM m.draft_data_position
    WHERE season BETWEEN 2013 AND 2024 AND position_mapping IS NOT NULL
    GROUP BY pick, position_mapping),
charts AS (SELECT page_id, pick, max(fs_val) AS fs_val FROM page_pick_values GROUP BY page_id, pick),
to_price AS (
    SELECT page_id, unnest((SELECT list(picks) FROM picks), recursive := true)
    FROM (SELECT DISTINCT page_id FROM charts))
SELECT page_id, position, sum(n * coalesce(fs_val, 190)) AS draft_value,
       draft_value / nullif(sum(draft_value) OVER (PARTITION BY page_id), 0) AS draft_share
FROM to_price LEFT JOIN charts USING (page_id, pick)
GROUP BY page_id, position
