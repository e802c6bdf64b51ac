-- uses: cap_ledger
SELECT year, team,
       (row_number() OVER (PARTITION BY year, team ORDER BY round(cap_share, 9) DESC, otc_id))::INT AS place,
       otc_id, player, cap_share
FROM (SELECT year, team, otc_id, min(player) AS player, sum(cap_pct_team) AS cap_share
      FROM cap_ledger
      WHERE otc_id IS NOT NULL AND team IS NOT NULL AND cap_pct_team IS NOT NULL
      GROUP BY year, team, otc_id)
QUALIFY place <= 5
