-- Every walk of waits that ends at a root; no shortest one is longer than its scrape has waits.
WITH RECURSIVE waits AS (
    SELECT *, count(*) OVER (PARTITION BY instance, scrape_ts) AS longest
    FROM (SELECT DISTINCT instance, scrape_ts, requesting_trx_id AS waiter, blocking_trx_id AS trx FROM lock_waits)
), walks AS (
    SELECT instance, scrape_ts, trx AS root_trx_id, trx, 0 AS length
    FROM waits ANTI JOIN (SELECT instance, scrape_ts, waiter AS trx FROM waits) USING (instance, scrape_ts, trx)
    UNION
    SELECT instance, scrape_ts, root_trx_id, waiter, length + 1
    FROM walks JOIN waits USING (instance, scrape_ts, trx)
    WHERE length < longest
)
SELECT instance, scrape_ts, root_trx_id, count(*) FILTER (distance = 1) AS direct_waiters,
       count(*) - 1 AS total_waiters, max(distance) AS max_depth
FROM (SELECT instance, scrape_ts, root_trx_id, trx, min(length) AS distance FROM walks GROUP BY ALL)
GROUP BY ALL
