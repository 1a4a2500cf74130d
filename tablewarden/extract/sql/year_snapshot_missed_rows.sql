-- Sales contracts that sort into no year, or were entered after their year's last run.
SELECT DISTINCT id, issue_date, created_at, year::INT AS snapshot_year,
       CASE WHEN year IS NULL THEN 'no_year'
            WHEN created_at > make_timestamp(year + 1, 1, 1, 5, 0, 0) THEN 'year_closed' END AS reason
FROM sales_contracts
LEFT JOIN range(1000, 9999) AS years(year) ON issue_date >= year || '0101' AND issue_date < (year + 1) || '0101'
WHERE reason IS NOT NULL
