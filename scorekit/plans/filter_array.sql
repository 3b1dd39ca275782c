-- Elements of each score row that are at least 80, in order.
SELECT row_id, list_filter(vals, lambda x: x >= 80) AS kept FROM score_grid
