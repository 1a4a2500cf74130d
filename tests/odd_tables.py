"""Small edge-case tables with nulls, duplicates, ties, boundary values and out-of-order timestamps.

All values, including the corrupted strings, are synthetic. They are sampled from low-cardinality pools so that
keys collide and thresholds are hit exactly.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.sources.schemas import FLEET_SCHEMAS
from tablewarden.streaming.jobs import CONTRACT_ITEMS_SCHEMA

Tables = dict[str, list[tuple]]

SALES_SCHEMAS = {
    "contract_items": CONTRACT_ITEMS_SCHEMA,
    "sales_contracts": """
        id bigint, contract_no string, user_seq bigint, issue_date string, currency string, amount decimal(16,2),
        contract_status string, remark string, created_at timestamp_ntz
    """,
    "end_users": """
        user_seq bigint, company_name string, email string, channel_code string, is_active boolean,
        call_time string, last_login string, settings_json string, created_at timestamp_ntz
    """,
    "integrated_sales": """
        user_seq bigint, product_id bigint, sales_year int, sales_month int, channel_code string, currency string,
        amount decimal(16,2), closed_on string, note string
    """,
    "extract_control": "table_name string, last_id bigint",
}
DECLARED_TYPES = {
    "contract_items": "bigint BIGINT bigint mediumint decimal double bit date DATE text datetime timestamp",
    "sales_contracts": "bigint varchar bigint varchar char decimal enum mediumtext datetime",
    "end_users": "bigint varchar varchar char bit time datetime json datetime",
    "integrated_sales": "bigint bigint year tinyint char char decimal date varchar",
    "extract_control": "varchar bigint",
}
COMMITS_SCHEMA = """
    commit_no bigint, table_name string, logical_date date, from_id bigint, last_id bigint, committed_at timestamp_ntz
"""
SCHEMAS = {**SALES_SCHEMAS, **FLEET_SCHEMAS, "extract_commits": COMMITS_SCHEMA}

TEXTS = [
    *(
        None,
        "",
        " ",
        "plain",
        "Plain",
        " padded\t",
        "\N{IDEOGRAPHIC SPACE}wide\xa0",
        "\x1cseparated\x85",
    ),
    *(
        "NULL",
        " none ",
        "NaN\n",
        "nullable",
        "00000000",
        " 0000-00-00 ",
        "0000-00-00 00:00:00",
    ),
    *(
        "__NULL__",
        "\\N",
        "__NU\rLL__",
        "\r",
        "\0",
        "\N{ZERO WIDTH SPACE}null",
        "a\N{LINE SEPARATOR}b",
    ),
    *(
        "O'Neil",
        "''",
        '"quoted", \0 and \\',
        "\\",
        "two\r\nlines",
        "lone\rreturn",
        "#comment",
        "x') VALUES (1,'y",
    ),
    *(
        "-- TABLE: x",
        "COMMIT;",
        "TO_DATE('1', '2')",
        "한글 🙂",
        "long'," * 3000,
        "가" * 1400,
    ),
]
DATE_TEXTS = [
    *(
        None,
        "",
        "2026-02-28",
        "2024-02-29",
        "2026-02-29",
        "0000-00-00",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
    ),
    *(
        "2026-1-5",
        " 2026-01-05",
        "2026-01-05 10:11:12.5",
        "2026-01-05T",
        "2026-13-01",
        "none",
    ),
]
ISSUE_DATES = [
    *(
        None,
        "",
        "00000000",
        "20251231",
        "20260101",
        "20260100",
        "20261399",
        "20270101",
        "2026-03-14",
        " 20260314",
    ),
    *(
        "20260314\n",
        "2026",
        "202",
        "20 6",
        "2x",
        "3",
        "10000101",
        "10000100",
        "99990100",
        "99990101",
        "null",
    ),
]
SALES_TIMES = [
    None,
    datetime(1000, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 2, 30, 0, 1),
    datetime(9999, 12, 30, 4),
    *(
        datetime(2026, month, day, 5) + timedelta(microseconds=offset)
        for month, day in ((1, 1), (2, 1), (6, 1), (6, 30), (7, 1), (7, 2))
        for offset in (-1, 0, 1)
    ),
]

MIB = 2**20
SERVERS = ["db-00001", "db-00002", "DB-00002"]
SNAPSHOTS = [
    datetime(2025, 12, 31),
    *(datetime(2026, *day) for day in ((1, 29), (1, 31), (2, 27), (2, 28), (3, 31))),
]
TABLE_NAMES = [
    *(
        "orders",
        "Orders",
        "audit_log",
        "seat_LOG",
        "catalog",
        "user_h",
        "auth",
        "a session",
    ),
    *("한글", "🙂", "ｚ", "t`x"),
]
# (total, free) sizes in MiB, covering tier boundaries and extreme values.
SIZES = [
    *((1024, 128), (1280, 128), (256, 32), (320, 32), (40, 4), (20, 4), (39, 4)),
    *((0, 4), (0, 0), (1, 3), (2**41, 2**42)),
]
OBJECTS = [
    ("app", "orders"),
    ("app", "orders"),
    ("app", "Orders"),
    ("app", "audit_log"),
    ("app", None),
    (None, None),
]
EVENT_NAMES = [
    *["statement/sql/select"] * 5,
    *(
        "statement/sql/call_procedure",
        "Statement/sql/select",
        "stage/sql/Sorting",
        "stage/sql/Sending",
        "idle",
    ),
    *(
        "wait/synch/mutex",
        "wait/lock/metadata/sql/mdl",
        "wait/lock/table/sql/handler",
        "wait/io/file",
    ),
]
DIGESTS = [
    None,
    "",
    "SELECT ?",
    "select ?",
    "SELECT ? ",
    *("SELECT " + "🙂" * 200 + suffix for suffix in "ab"),
]
TIMERS = [
    None,
    0,
    499_999,
    500_000,
    10**12 - 1,
    *(s * 10**12 for s in (1, 60, 600, 7200)),
    2**63 - 1,
    2**63,
    2**64 - 1,
]
READINGS = [
    None,
    "",
    "ON",
    " 7",
    "7\n",
    "-1",
    "1.5",
    "٣",
    "007",
    "1" * 19,
    *map(str, range(12)),
    "90",
    "5000",
]
NEW_YEAR = datetime(2026, 1, 1)


def make_tables(seed: int) -> Tables:
    rng = Random(seed)
    tables = {
        **_make_sales(rng),
        **_scrapes(rng),
        **_make_captures(rng),
        "perf_events": _with_duplicates(rng, list(_make_events(rng))),
    }
    fleet_catalogs = _make_catalogs(rng)
    tables |= {
        "open_transactions": _make_transactions(rng, tables["lock_waits"]),
        "extract_commits": _commits(rng),
    }
    return tables | {
        name: rows + fleet_catalogs[name] for name, rows in salesdb_catalogs().items()
    }


def salesdb_catalogs() -> Tables:
    """Return catalog rows for the sales database: five base tables, a view and a dropped table."""
    latest_snapshot = datetime(2026, 3, 31)
    schema_key = ("db-00001", "salesdb")
    table_types = {**dict.fromkeys(SALES_SCHEMAS, "BASE TABLE"), "a_view": "VIEW"}
    tables = [
        (
            schema_key[0],
            latest_snapshot,
            schema_key[1],
            name,
            table_type,
            "InnoDB",
            1,
            1,
            1,
            0,
        )
        for name, table_type in table_types.items()
    ]
    tables.append(
        (
            schema_key[0],
            datetime(2026, 1, 31),
            schema_key[1],
            "dropped",
            "BASE TABLE",
            "InnoDB",
            1,
            1,
            1,
            0,
        )
    )
    columns = []
    for name, schema in SALES_SCHEMAS.items():
        column_types = zip(
            StructType.fromDDL(schema).names, DECLARED_TYPES[name].split()
        )
        columns += [
            (*schema_key, name, column, position, data_type)
            for position, (column, data_type) in enumerate(column_types, 1)
        ]
    return {"table_catalog": tables, "column_catalog": columns[::-1]}


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
    return rng.sample(rows, len(rows))


def _draw(rng: Random, count: int, *pools: Sequence) -> list[tuple]:
    return [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]


def _make_sales(rng: Random) -> Tables:
    keys = [None, *range(-1, 40)]
    amounts = [None, Decimal("0.00"), Decimal("-0.05"), Decimal("999999999999.99")]
    rates = [None, 0.0, 0.0005, 1 / 3, -2.5, 100.0, 1e7, 0.1 + 0.2]
    flags = [None, True, False]
    dates = [None, date(1000, 1, 1), date(2026, 3, 8), date(9999, 12, 31)]
    details = _draw(
        rng,
        700,
        keys,
        keys,
        [None, -1, 3],
        amounts,
        rates,
        flags,
        dates,
        DATE_TEXTS,
        TEXTS,
    )
    # IDs generally increase with creation time, but are not monotonic.
    timestamps = sorted(
        rng.choices(SALES_TIMES, k=len(details)), key=lambda ts: ts or datetime.min
    )
    items = [
        (
            index // 2 + rng.randint(-30, 30),
            *detail,
            created_at,
            rng.choice(SALES_TIMES),
        )
        for index, (detail, created_at) in enumerate(zip(details, timestamps))
    ]
    items += [
        (900, *items[-1][1:9], null_variant, *items[-1][10:])
        for null_variant in (None, "NULL", " none")
    ]

    contract_numbers = [
        None,
        "12",
        "12.7",
        " 99.9\n",
        "100.",
        "TMP-500",
        "1e9",
        "-700",
        "9" * 19,
    ]
    time_texts = [None, "", "09:15:00", "09:15:00.250000", "838:59:59"]
    users = _draw(
        rng,
        1003,
        TEXTS,
        TEXTS,
        TEXTS[:8],
        flags,
        time_texts,
        DATE_TEXTS,
        TEXTS[:8],
        SALES_TIMES,
    )
    short_texts = TEXTS[:8]
    contracts = _draw(
        rng,
        400,
        range(30),
        contract_numbers,
        keys,
        ISSUE_DATES,
        short_texts,
        amounts,
        TEXTS[:14],
        TEXTS,
        SALES_TIMES,
    )
    sales = _draw(
        rng,
        200,
        keys,
        keys,
        [None, 0, 2025, 2026],
        [None, 1],
        TEXTS,
        short_texts,
        amounts,
        DATE_TEXTS,
        TEXTS,
    )
    return {
        "contract_items": _with_duplicates(rng, items),
        "sales_contracts": _with_duplicates(rng, contracts),
        "end_users": rng.sample(
            [(index * 3, *user) for index, user in enumerate(users)], len(users)
        ),
        "integrated_sales": _with_duplicates(rng, [(None,) * 9, *sales]),
        "extract_control": [
            ("contract_items", 200),
            ("Contract_Items", 5),
            ("end_users", None),
            ("retired", 9),
        ],
    }


def _make_catalogs(rng: Random) -> Tables:
    table_types = ["BASE TABLE"] * 8 + ["VIEW", "base table"]
    engines = ["InnoDB"] * 5 + ["innodb", None]
    tables, columns = [], []
    for server, schema, name in product(SERVERS, ("app", "App"), TABLE_NAMES):
        for snapshot in rng.sample(SNAPSHOTS, rng.randint(2, len(SNAPSHOTS))):
            total, free = (
                max(0, size * MIB + rng.choice([0, 0, -1, MIB // 8]))
                for size in rng.choice(SIZES)
            )
            size_metrics = [
                None if rng.random() < 0.05 else size
                for size in (total - total // 3, total // 3, free)
            ]
            tables.append(
                (
                    server,
                    snapshot,
                    schema,
                    name,
                    rng.choice(table_types),
                    rng.choice(engines),
                    1,
                    *size_metrics,
                )
            )
        for default_position, column in enumerate(["id", "ID", "body"], 1):
            if rng.random() < 0.75:
                position = rng.choice([default_position] * 5 + [1])
                data_type = rng.choice(["int", "INT", "int", "text"])
                columns.append((server, schema, name, column, position, data_type))
    tables.append(
        (
            "db-00009",
            SNAPSHOTS[0],
            "app",
            "gone",
            "BASE TABLE",
            "InnoDB",
            1,
            2048 * MIB,
            0,
            512 * MIB,
        )
    )
    tables.append(
        (
            "db-00009",
            SNAPSHOTS[1],
            "app",
            "only_a_view",
            "VIEW",
            None,
            None,
            None,
            None,
            None,
        )
    )
    return {"table_catalog": tables, "column_catalog": columns}


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp on a five-minute boundary around ``NEW_YEAR``, sometimes with a small offset."""
    return NEW_YEAR + timedelta(
        minutes=5 * rng.randint(-18, 18),
        microseconds=rng.choice([0, 0, 0, -1, 1, 10**6]),
    )


def _random_collected_at(rng: Random, event_time: datetime) -> datetime:
    return event_time + timedelta(
        seconds=rng.choice([30] * 8 + [-5, 3600, 3601, 100_000])
    )


def _make_events(rng: Random) -> Iterator[tuple]:
    sql_texts = [None, "", "SELECT 1", "SELECT 1 ", "SELECT '\r\n\"'", "🙂" * 501]
    for server, thread in (
        (server, thread) for server in SERVERS for thread in range(1, 5)
    ):
        count = 400 if (server, thread) == (SERVERS[0], 1) else 40
        for event_id in rng.sample(range(count + count // 8), count):
            started_at = _random_timestamp(rng)
            digest = rng.choice(DIGESTS)
            timer_wait = rng.choice(TIMERS)
            if digest == DIGESTS[2]:
                timer_wait = rng.randint(1, 1000) * (5 if started_at >= NEW_YEAR else 1)
            parent_id = rng.choice(
                [None] * 4 + [event_id - 1] * 8 + [event_id - 3, event_id, event_id + 1]
            )
            row_count = rng.choice([None, 0, 7, 10**9])
            event = (
                server,
                thread,
                event_id,
                parent_id,
                rng.choice(EVENT_NAMES),
                started_at,
                timer_wait,
                *rng.choice(OBJECTS),
            )
            yield *event, digest, rng.choice(
                sql_texts
            ), row_count, row_count, _random_collected_at(rng, started_at)


def _make_captures(rng: Random) -> Tables:
    threads, locks = [], []
    for server, captured_at in sorted(
        {(rng.choice(SERVERS), _random_timestamp(rng)) for _ in range(40)}
    ):
        for thread in rng.sample(range(1, 7), 4):
            session_pools = (
                [None, thread + 100],
                [None, "app", "App"],
                [None, "Sleep", "Query"],
                [None, 0, 5, 5],
            )
            threads.append(
                (server, captured_at, thread, *map(rng.choice, session_pools))
            )
        statuses = ["GRANTED", "GRANTED", "PENDING", "PENDING", "pending"]
        for table, *lock in _draw(
            rng,
            12,
            OBJECTS,
            ["EXCLUSIVE", "SHARED_READ"],
            statuses,
            [None, *range(1, 8)],
        ):
            locks.append((server, captured_at, *table, *lock))
    return {"thread_snapshots": threads, "metadata_locks": _with_duplicates(rng, locks)}


def _scrapes(rng: Random) -> Tables:
    lock_waits, status_rows = [], []
    variables = [
        "Slow_queries",
        "SLOW_QUERIES",
        "Slow_launch_threads",
        "SlowXqueries",
        "Questions",
        "threads_running",
    ]
    for server in SERVERS:
        scraped_at = NEW_YEAR - timedelta(hours=30)
        for _ in range(90):
            scraped_at += timedelta(
                seconds=rng.choice(
                    [600] * 6 + [599.5, 900, 900.000001, 1500, 0.25, 30_000]
                )
            )
            transaction_ids = range(rng.choice([4, 12, 30]))
            count = rng.choice([0, 0, 1, 5, 9, 10, 14, 15, 25])
            for waiter, blocker, table in _draw(
                rng, count, transaction_ids, transaction_ids, OBJECTS
            ):
                lock_waits.append(
                    (
                        server,
                        scraped_at,
                        waiter,
                        blocker,
                        *table,
                        _random_collected_at(rng, scraped_at),
                    )
                )
            for variable in rng.sample(variables, rng.choice([0, 4, 6, 6])):
                status_rows.append(
                    (
                        server,
                        scraped_at,
                        variable,
                        rng.choice(READINGS),
                        _random_collected_at(rng, scraped_at),
                    )
                )
    return {
        "lock_waits": rng.sample(lock_waits, len(lock_waits)),
        "global_status": _with_duplicates(rng, status_rows),
    }


def _make_transactions(rng: Random, lock_waits: list[tuple]) -> list[tuple]:
    blockers = sorted(
        {
            (server, scraped_at, blocker)
            for server, scraped_at, _, blocker, *_ in lock_waits
        }
    )
    details = _draw(
        rng,
        len(blockers),
        [None, *range(1, 8)],
        [None, NEW_YEAR],
        [None, 0, 7],
        [NEW_YEAR],
    )
    return _with_duplicates(
        rng,
        [
            (*blocker, *detail)
            for blocker, detail in zip(blockers, details)
            if rng.random() < 0.8
        ],
    )


def _commits(rng: Random) -> list[tuple]:
    table_names = ["contract_items"] * 4 + ["Contract_Items"]
    logical_dates = [date(2026, 2, day) for day in range(1, 12)]
    commits = _draw(
        rng,
        20,
        table_names,
        logical_dates,
        [None, -5, 0, 100, 200, 900],
        [0, 100, 101, 300, 900, 5000],
        [None],
    )
    return [(commit_no, *commit) for commit_no, commit in enumerate(commits)]
