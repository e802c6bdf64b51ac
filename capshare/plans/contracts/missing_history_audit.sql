SELECT *
FROM (SELECT row_number() OVER (ORDER BY feed_row) - 1 AS "index",
             feed_row, player, gsis_id, otc_id, position, team, year_signed, years,
             if(isnan(value), NULL, value) AS value, if(isnan(guaranteed), NULL, guaranteed) AS guaranteed, scraped_at
      FROM contracts
      WHERE cols IS NULL)
WHERE year_signed >= 2013 AND year_signed <> 2025
