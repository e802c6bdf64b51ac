WITH yearly AS (
    SELECT feed_row, entry.year AS year, entry.team AS team,
           if(isnan(entry.cap_percent), NULL, entry.cap_percent) AS share
    FROM (SELECT feed_row, unnest(cols) AS entry FROM contracts)
    WHERE entry.team IS DISTINCT FROM 'Total')
SELECT feed_row, rule, sum(entries)::INT AS entries
FROM (SELECT feed_row, 'no_player_id' AS rule, 0 AS entries FROM contracts WHERE otc_id IS NULL
      UNION ALL
      SELECT feed_row, 'no_history', 0 FROM contracts WHERE cols IS NULL
      UNION ALL
      SELECT feed_row, 'empty_history', 0 FROM contracts ANTI JOIN yearly USING (feed_row) WHERE cols IS NOT NULL
      UNION ALL
      SELECT feed_row, 'bad_year', 1 FROM yearly WHERE year IS NULL OR NOT regexp_full_match(year, ' *[0-9]{4} *')
      UNION ALL
      SELECT feed_row, 'no_team', 1 FROM yearly WHERE team IS NULL
      UNION ALL
      SELECT feed_row, 'no_share', 1 FROM yearly WHERE share IS NULL
      UNION ALL
      SELECT feed_row, 'share_out_of_range', 1 FROM yearly WHERE share NOT BETWEEN 0 AND 1)
GROUP BY feed_row, rule
