-- The live view's code-0 counts, labelled with the day before today.
SELECT current_date - 1 AS report_date, carcass_count AS live_missing
FROM live_matrix_counts WHERE matrix_code = 0
