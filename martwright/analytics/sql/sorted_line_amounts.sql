-- The amounts among which approx_line_quantiles chooses.
SELECT category, list_sort(list(line_total)) AS amounts FROM {sales} WHERE line_total IS NOT NULL GROUP BY ALL
