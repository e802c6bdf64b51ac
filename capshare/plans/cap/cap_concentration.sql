-- uses: cap_ledger
WITH shares AS (
    SELECT year, team, sum(cap_pct_team) AS share
    FROM cap_ledger
    WHERE otc_id IS NOT NULL AND team IS NOT NULL AND cap_pct_team >= 0
    GROUP BY year, team, otc_id),
placed AS (
    SELECT *, row_number() OVER falling AS place, count(*) OVER (PARTITION BY year, team) AS n,
           coalesce(share - lead(share) OVER falling, 0) AS gap
    FROM shares
    WINDOW falling AS (PARTITION BY year, team ORDER BY share DESC))
SELECT year, team, count(*) AS players, sum(share) AS total,
       sum(share) FILTER (place <= 5) / nullif(sum(share), 0) AS top5_share,
       sum(share * share) / nullif(sum(share) * sum(share), 0) AS hhi,
       -- The gap below a place is part of the difference of every pair with one share on each side of it.
       sum(gap * place * (n - place)) / nullif(count(*) * sum(share), 0) AS gini
FROM placed
GROUP BY year, team
