SELECT TRY_CAST(trunc(number) AS INT) AS pick, fs_val
FROM (SELECT unnest([pick, pick_1, pick_2, pick_3, pick_4, pick_5, pick_6, pick_7]) AS number,
             unnest([value, value_1, value_2, value_3, value_4, value_5, value_6, value_7]) AS fs_val
      FROM value_chart)
WHERE TRY_CAST(trunc(number) AS INT) IS NOT NULL AND NOT isnan(fs_val)
