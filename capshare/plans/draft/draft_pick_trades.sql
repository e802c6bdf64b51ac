-- uses: pick_value_chart
WITH moves AS (
    SELECT season AS year,
           (SELECT min(team_id) FROM draft_team_mapping WHERE draft_team_abv = giving_team) AS giver,
           (SELECT min(team_id) FROM draft_team_mapping WHERE draft_team_abv = receiving_team) AS receiver,
           coalesce((SELECT max(fs_val) FROM pick_value_chart c WHERE c.pick = t.pick), 190) AS worth
    FROM (SELECT DISTINCT * FROM pick_trades) t
    WHERE season BETWEEN 2013 AND 2024)
SELECT year, team_id, sum(got)::BIGINT AS picks_received, sum(1 - got)::BIGINT AS picks_given,
       sum(got * worth) AS value_received, sum((1 - got) * worth) AS value_given,
       value_received - value_given AS net_value
FROM (SELECT *, receiver AS team_id, 1 AS got FROM moves UNION ALL SELECT *, giver, 0 FROM moves)
WHERE team_id IS NOT NULL AND giver IS DISTINCT FROM receiver
GROUP BY year, team_id
