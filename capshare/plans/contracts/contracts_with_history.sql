SELECT row_number() OVER (ORDER BY feed_row) - 1 AS "index",
       feed_row, player, gsis_id, otc_id, position, len(cols)::INT AS entries
FROM contracts
WHERE cols IS NOT NULL
