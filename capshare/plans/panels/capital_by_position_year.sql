-- uses: draft_by_position_year, cap_by_position_year
SELECT * FROM draft_by_position_year LEFT JOIN cap_by_position_year USING (year, position)
