-- Size and control total of the year snapshots of the four days around New Year 2026.
SELECT day::DATE AS logical_date, year(day)::INT AS snapshot_year,
       strftime(day, '%Y/%m/%d/sales_contracts.csv') AS path, count(id) AS row_count, sum(amount) AS amount_sum
FROM generate_series(DATE '2025-12-30', DATE '2026-01-02', INTERVAL 1 DAY) AS series(day)
LEFT JOIN (SELECT DISTINCT * FROM sales_contracts)
       ON issue_date >= year(day) || '0101' AND issue_date < (year(day) + 1) || '0101'
GROUP BY day
