SELECT feed_row, (place - 1)::INT AS entry_no, player, otc_id, position,
       TRY_CAST(trim(entry.year, ' ') AS INT) AS year, entry.team AS team,
       if(isnan(entry.cap_number), NULL, entry.cap_number) AS cap_number,
       if(isnan(entry.cap_percent), NULL, entry.cap_percent) AS cap_percent
FROM (SELECT feed_row, player, otc_id, position, unnest(cols) AS entry, generate_subscripts(cols, 1) AS place
      FROM contracts)
WHERE entry.team IS DISTINCT FROM 'Total' AND regexp_full_match(trim(entry.year, ' '), '[0-9]{4}')
