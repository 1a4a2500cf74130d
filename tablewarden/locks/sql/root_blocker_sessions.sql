-- The heads of lock-wait chains, with their transaction, latest session and last statement where known.
WITH RECURSIVE waits AS (
    SELECT DISTINCT instance, scrape_ts, requesting_trx_id AS waiter, blocking_trx_id AS trx FROM lock_waits
), reached AS (
    SELECT instance, scrape_ts, trx AS trx_id, trx
    FROM waits ANTI JOIN (SELECT instance, scrape_ts, waiter AS trx FROM waits) USING (instance, scrape_ts, trx)
    UNION
    SELECT instance, scrape_ts, trx_id, waiter FROM reached JOIN waits USING (instance, scrape_ts, trx)
), roots AS (
    SELECT * FROM (SELECT instance, scrape_ts, trx_id, count(*) - 1 AS total_waiters FROM reached GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT * FROM open_transactions) USING (instance, scrape_ts, trx_id)
), sessions AS (
    SELECT * FROM thread_snapshots WHERE processlist_user IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instance, thread_id ORDER BY snapshot_ts DESC) = 1
)
SELECT r.instance, r.scrape_ts, r.trx_id AS root_trx_id, r.total_waiters, r.thread_id, r.trx_started, r.rows_locked,
       s.processlist_id, s.processlist_user AS account, e.event_id AS statement_id, e.digest_text,
       left(e.sql_text, 500) AS sql_text
FROM roots AS r
LEFT JOIN sessions AS s ON s.instance = r.instance AND s.thread_id = r.thread_id
LEFT JOIN (FROM perf_events WHERE event_name LIKE 'statement/%') AS e
       ON e.instance = r.instance AND e.thread_id = r.thread_id AND e.started_at <= r.scrape_ts
QUALIFY row_number() OVER (PARTITION BY r.instance, r.scrape_ts, r.trx_id ORDER BY e.event_id DESC) = 1
