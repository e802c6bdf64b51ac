SELECT *, stated - summed AS difference
FROM (SELECT feed_row, otc_id,
             [if(isnan(e.cap_number), NULL, e.cap_number) FOR e IN cols IF e.team = 'Total'][-1] AS stated,
             coalesce(list_sum([e.cap_number FOR e IN cols
                                IF e.team IS DISTINCT FROM 'Total' AND NOT isnan(e.cap_number)]), 0) AS summed
      FROM contracts)
WHERE abs(stated - summed) > 0.0005
