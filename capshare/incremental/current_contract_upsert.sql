SELECT otc_id, feed_row, player, position, team, year_signed, if(isnan(guaranteed), NULL, guaranteed) AS guaranteed,
       count(*) OVER (PARTITION BY otc_id) AS rows_seen
FROM contracts
WHERE otc_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY otc_id ORDER BY year_signed DESC NULLS LAST, scraped_at DESC, feed_row DESC) = 1
