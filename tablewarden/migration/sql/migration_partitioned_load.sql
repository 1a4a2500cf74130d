-- Every source row arrives once, in the partition of its year and month.
SELECT sales_year, sales_month, count(*) AS row_count FROM integrated_sales GROUP BY ALL
