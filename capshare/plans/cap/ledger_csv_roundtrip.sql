-- uses: cap_ledger
SELECT * REPLACE (nullif(player, '') AS player, nullif(team, '') AS team, nullif(position, '') AS position)
FROM cap_ledger
