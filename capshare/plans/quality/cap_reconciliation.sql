-- uses: cap_charges, cap_ledger
SELECT year, team, charged, without_id, charged - without_id - mapped - unmapped AS split_away,
       mapped, unmapped, vdu, vdu < -1e-9 AS over_cap
FROM (SELECT year, team, coalesce(sum(cap_percent), 0) AS charged,
             coalesce(sum(cap_percent) FILTER (otc_id IS NULL), 0) AS without_id
      FROM cap_charges
      GROUP BY year, team)
JOIN (SELECT year, team,
             coalesce(sum(cap_pct_team) FILTER (otc_id IS NOT NULL AND position IS NOT NULL), 0) AS mapped,
             coalesce(sum(cap_pct_team) FILTER (position IS NULL), 0) AS unmapped,
             sum(cap_pct_team) FILTER (otc_id IS NULL) AS vdu
      FROM cap_ledger
      GROUP BY year, team) USING (year, team)
