WITH contract_values AS (
    SELECT * EXCLUDE (cols)
             REPLACE (if(isnan(value), NULL, value) + 0.0 AS value,
                      if(isnan(guaranteed), NULL, guaranteed) + 0.0 AS guaranteed)
    FROM contracts),
entry_values AS (
    SELECT entry.year AS "cols.year", entry.team AS "cols.team",
           if(isnan(entry.cap_number), NULL, entry.cap_number) + 0.0 AS "cols.cap_number",
           if(isnan(entry.cap_percent), NULL, entry.cap_percent) + 0.0 AS "cols.cap_percent"
    FROM (SELECT unnest(cols) AS entry FROM contracts))
SELECT table_name, column_name, n[1] AS value_count, n[1] - n[2] AS missing, n[3] AS distinct_values
FROM (SELECT 'contracts' AS table_name, *
      FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM contract_values)
      UNPIVOT (n FOR column_name IN (COLUMNS(*)))
      UNION ALL
      SELECT 'contracts', *
      FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM entry_values)
      UNPIVOT (n FOR column_name IN (COLUMNS(*)))
      UNION ALL
      SELECT 'draft_picks', *
      FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM draft_picks)
      UNPIVOT (n FOR column_name IN (COLUMNS(*)))
      UNION ALL
      SELECT 'schedules', *
      FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM schedules)
      UNPIVOT (n FOR column_name IN (COLUMNS(*))))
