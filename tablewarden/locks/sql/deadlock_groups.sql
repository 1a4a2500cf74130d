-- Transactions that reach one another, from the full closure of each scrape's waits.
WITH RECURSIVE reaches AS (
    SELECT instance, scrape_ts, requesting_trx_id AS trx_id, blocking_trx_id AS other FROM lock_waits
    UNION
    SELECT r.instance, r.scrape_ts, trx_id, blocking_trx_id
    FROM reaches AS r
    JOIN lock_waits AS w ON w.instance = r.instance AND w.scrape_ts = r.scrape_ts AND requesting_trx_id = other
)
SELECT instance, scrape_ts, trx_id, min(other) AS group_id, count(*) AS group_size
FROM (SELECT * FROM reaches INTERSECT SELECT instance, scrape_ts, other, trx_id FROM reaches)
GROUP BY ALL
