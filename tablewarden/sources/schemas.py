"""Schemas of the tables that a collector ingests from a fleet of database servers. All timestamps are UTC."""

from pyspark.sql.types import StructType

FLEET_SCHEMAS = {
    # Weekly snapshots of each server's tables, sizes in bytes.
    "table_catalog": """
        instance string, snapshot_ts timestamp_ntz, table_schema string, table_name string, table_type string,
        engine string, table_rows bigint, data_length bigint, index_length bigint, data_free bigint
    """,
    # The current columns of each server's tables and views.
    "column_catalog": """
        instance string, table_schema string, table_name string, column_name string, ordinal_position int,
        data_type string
    """,
    # Statement, stage and wait events, timers in picoseconds. Rows may be delivered more than once.
    "perf_events": """
        instance string, thread_id bigint, event_id bigint, nesting_event_id bigint, event_name string,
        started_at timestamp_ntz, timer_wait decimal(20,0), object_schema string, object_name string,
        digest_text string, sql_text string, rows_examined bigint, rows_sent bigint,
        collected_at timestamp_ntz
    """,
    # Each server's threads at each snapshot.
    "thread_snapshots": """
        instance string, snapshot_ts timestamp_ntz, thread_id bigint, processlist_id bigint,
        processlist_user string, processlist_command string, processlist_time bigint
    """,
    # Metadata locks captured with the thread snapshots.
    "metadata_locks": """
        instance string, snapshot_ts timestamp_ntz, object_schema string, object_name string,
        lock_type string, lock_status string, owner_thread_id bigint
    """,
    # Row-lock waits seen at each scrape.
    "lock_waits": """
        instance string, scrape_ts timestamp_ntz, requesting_trx_id bigint, blocking_trx_id bigint,
        object_schema string, object_name string, collected_at timestamp_ntz
    """,
    # Open transactions and their threads, for scrapes with lock waits.
    "open_transactions": """
        instance string, scrape_ts timestamp_ntz, trx_id bigint, thread_id bigint, trx_started timestamp_ntz,
        rows_locked bigint, collected_at timestamp_ntz
    """,
    # Status variables at each scrape.
    "global_status": """
        instance string, scrape_ts timestamp_ntz, variable_name string, variable_value string,
        collected_at timestamp_ntz
    """,
}


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
