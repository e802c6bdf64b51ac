-- uses: franchise_panel
WITH shares AS (
    SELECT year, position,
           sum(cap_pct_team) / nullif(sum(sum(cap_pct_team)) OVER (PARTITION BY year), 0) AS cap_share,
           sum(draft_value) / nullif(sum(sum(draft_value)) OVER (PARTITION BY year), 0) AS draft_share
    FROM franchise_panel
    WHERE position <> 'VDU'
    GROUP BY year, position)
SELECT *, draft_share - cap_share AS gap,
       cap_share - (SELECT e.cap_share FROM shares e WHERE e.position = s.position AND e.year = s.year - 1)
           AS cap_change,
       (SELECT avg(e.draft_share) FROM shares e WHERE e.position = s.position AND e.year BETWEEN s.year - 2 AND s.year)
           AS draft_share_3y
FROM shares s
