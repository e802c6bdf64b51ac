-- uses: pick_value_chart
WITH checked AS (
    SELECT season,
           pick IS NULL OR team IS NULL OR position IS NULL AS has_gap,
           row_number() OVER (PARTITION BY season, round, pick, team, gsis_id, pfr_player_name, position, category,
                                           side) > 1 AS is_copy,
           EXISTS (SELECT 1
                   FROM draft_picks o
                   WHERE o.gsis_id = d.gsis_id
                     AND (o.season IS DISTINCT FROM d.season OR o.pick IS DISTINCT FROM d.pick)) AS has_other_slot,
           (SELECT count(*) FROM pick_value_chart c WHERE c.pick = d.pick) AS prices,
           (SELECT count(*) FROM draft_team_mapping WHERE draft_team_abv IS NOT DISTINCT FROM d.team) AS teams,
           (SELECT count(*) FROM draft_position_mapping WHERE draft_data_position IS NOT DISTINCT FROM d.position)
               AS positions
    FROM draft_picks d)
SELECT season, count(*) AS row_count, count(*) FILTER (has_gap) AS incomplete, count(*) FILTER (is_copy) AS repeated,
       count(*) FILTER (has_other_slot) AS drafted_twice, count(*) FILTER (prices = 0) AS off_chart,
       count(*) FILTER (prices > 1 OR teams > 1 OR positions > 1) AS multiplied
FROM checked
GROUP BY season
