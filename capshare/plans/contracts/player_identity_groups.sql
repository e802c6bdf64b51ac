WITH RECURSIVE
links AS (SELECT DISTINCT otc_id, gsis_id FROM contracts WHERE otc_id IS NOT NULL),
neighbours AS (SELECT DISTINCT a.otc_id AS one, b.otc_id AS other FROM links a JOIN links b USING (gsis_id)),
reached(otc_id, other) AS (
    SELECT otc_id, otc_id FROM links
    UNION
    SELECT r.otc_id, n.other FROM reached r JOIN neighbours n ON n.one = r.other),
grouped AS (SELECT otc_id, min(other) AS group_id FROM reached GROUP BY otc_id),
sizes AS (
    SELECT group_id, count(DISTINCT otc_id) AS otc_ids, count(DISTINCT gsis_id) AS gsis_ids
    FROM grouped JOIN links USING (otc_id)
    GROUP BY group_id)
SELECT otc_id, group_id, otc_ids, gsis_ids FROM grouped JOIN sizes USING (group_id)
