"""Repair chat transcripts so that user and assistant turns alternate and no turn is blank or duplicated.

A conversation that fits in one task is repaired directly. Longer ones are split into parts: each part computes its
transition cost between every pair of states, those costs determine the state at each part boundary, and the parts are
then repaired in parallel.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.functions.columns import fingerprint
from tablewarden.functions.numbers import div
from tablewarden.llm import turn_edits as edits
from tablewarden.llm.tasks import prepare_tasks
from tablewarden.operators.combine import join_null_safe
from tablewarden.operators.running import RunningAggregate, with_running
from tablewarden.plans.checkpoints import materialize, materialize_and_measure
from tablewarden.plans.sizing import broadcast_if_small
from tablewarden.sources.schemas import as_struct

PART_BYTES = 4 << 20
COUNT_COLUMNS = ("gaps", *edits.FAULTS, "illegal", "cost")

# Fixed overhead per turn, so the part size limits the number of turns as well as the bytes of text.
_TURN_BYTES = 64
_WHITE_SPACE, _SENTENCE_ENDS, _LEGAL_PAIRS = (
    " \t\n\x0b\x0c\r",
    ".!?",
    ("su", "ua", "au"),
)
_SORT_COLUMNS = ["turn", "role", "text"]
_PART_KEYS = ["conv_id", "part"]
_REPAIR_SCHEMA = (
    ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    + ", audit string, turns array<struct<role:string,text:string>>"
)
_LAST_TURN_SCHEMA = "struct<turn: long, role: string>"


def repair_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Repair each conversation in a table of ``conv_id``, ``turn``, ``role`` and ``text`` with minimum-cost edits.

    Returns one row per conversation. A conversation larger than ``part_bytes`` gets one row per ``part`` of about that
    size, with ``is_whole`` set to false. Each row has the repaired ``turns``, an ``audit`` string with the initial of
    each edit (Keep, Rerole, Delete, Insert), the total ``cost`` and the fault counts. Ties on cost are broken by the
    lexicographically smallest audit.

    ``gaps`` counts skipped turn numbers and ``illegal`` counts invalid role transitions between adjacent turns; roles
    are identified by their first letter. Each turn is counted under its first fault: ``blank``, ``duplicate`` (same
    role and text as an earlier turn) or ``truncated`` (no terminal punctuation). Blank and duplicate turns are
    deleted, which also deduplicates the input rows.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text is treated as empty, and
    null ids form one conversation. Texts are never split or truncated, other columns are ignored, and empty input
    gives empty output.
    """
    text_columns = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    )
    df = turns.select("conv_id", col("turn").cast("long").alias("turn"), *text_columns)
    sizes = df.groupBy("conv_id").agg(F.sum(_weight()).alias("size"))
    long_ids, long_count = materialize_and_measure(
        sizes.where(col("size") > part_bytes).drop("size"), count("*")
    )
    if not long_count:
        return _repair_unsplit_conversations(df)
    long_ids = broadcast_if_small(long_ids)
    short_df, long_df = (
        join_null_safe(df, long_ids, ["conv_id"], how) for how in ("anti", "semi")
    )
    return _repair_unsplit_conversations(short_df).unionByName(
        _repair_in_parts(long_df, part_bytes)
    )


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, ``audit`` and the ``repaired_sha256`` of its ``role:text`` lines.

    SHA-256 must be computed sequentially, so the parts of a long conversation stream through one task in order.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    parts = repaired.select(
        *_PART_KEYS,
        "is_whole",
        *COUNT_COLUMNS,
        "audit",
        array_join(lines, "\n").alias("lines"),
    )
    unsplit = parts.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    merged = _map_sorted_groups(
        parts.where(~col("is_whole")),
        ["conv_id"],
        ["part"],
        _add_up,
        unsplit.schema[1:],
    )
    return unsplit.unionByName(merged)


def _weight() -> Column:
    return octet_length("role") + octet_length("text") + _TURN_BYTES


def _repair_unsplit_conversations(df: DataFrame) -> DataFrame:
    repaired = _map_sorted_groups(
        df,
        ["conv_id"],
        _SORT_COLUMNS,
        lambda turns: [_repair_turns(list(turns))],
        _REPAIR_SCHEMA,
    )
    part_columns = {"part": lit(0).cast("long"), "is_whole": lit(True)}
    return repaired.withColumns(part_columns).select(
        *_PART_KEYS, "is_whole", *repaired.columns[1:]
    )


def _repair_in_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    # A materialized row id breaks ties between identical rows, so even heavily duplicated rows spread across parts.
    with_ids = materialize(df.withColumn("copy", monotonically_increasing_id()))
    with_offsets = materialize(
        with_running(
            with_ids,
            ["conv_id"],
            [*_SORT_COLUMNS, "copy"],
            {"end": RunningAggregate(F.sum, _weight())},
        )
    )
    first_seen = with_offsets.groupBy("conv_id", "role", fingerprint(col("text"))).agg(
        F.min("end").alias("end")
    )
    first_seen = first_seen.select("conv_id", "end", lit(False).alias("came_before"))
    flagged = join_null_safe(
        with_offsets, first_seen, ["conv_id", "end"], "left"
    ).fillna(True, "came_before")
    turns = materialize(flagged.withColumn("part", div(col("end") - 1, part_bytes)))

    summary_schema = f"moves array<struct<source: int, target: int, cost: long, audit: int>>, last {_LAST_TURN_SCHEMA}"
    summaries = _map_sorted_groups(
        turns, _PART_KEYS, ["end"], _summarize_part_transitions, summary_schema
    )
    boundary_schema = f"part long, cut struct<source: int, target: int, previous: {_LAST_TURN_SCHEMA}, closes: boolean>"
    boundaries = _map_sorted_groups(
        summaries, ["conv_id"], ["part"], _resolve_part_boundaries, boundary_schema
    )
    repaired = _map_sorted_groups(
        join_null_safe(turns, boundaries, _PART_KEYS),
        _PART_KEYS,
        ["end"],
        _repair_part,
        _REPAIR_SCHEMA,
    )
    return repaired.withColumn("is_whole", lit(False))


def _summarize_part_transitions(part: Iterable[dict]) -> Iterator[dict]:
    turns = list(part)
    transitions = edits.compose_steps(_steps(turns, _detect_turn_faults(turns)))
    yield {
        "moves": [transition._asdict() for transition in transitions],
        "last": turns[-1],
    }


def _resolve_part_boundaries(conversation: Iterable[dict]) -> Iterator[dict]:
    """Run the minimum-cost path search with one step per part instead of per turn. Uses about 1 KB per part."""
    summaries = [
        (
            row["part"],
            row["last"],
            [edits.Transition(**fields) for fields in row["moves"]],
        )
        for row in conversation
    ]
    parts, last_turns, steps = zip(*summaries)
    path = edits.find_min_cost_path(
        [*steps, edits.FINAL_STEP], edits.START, edits.START
    )
    for part, previous, (source, target, *_) in zip(parts, (None, *last_turns), path):
        boundary = {
            "source": source,
            "target": target,
            "previous": previous,
            "closes": part == parts[-1],
        }
        yield {"part": part, "cut": boundary}


def _repair_part(part: Iterable[dict]) -> Iterator[dict]:
    turns = list(part)
    yield _repair_turns(turns, **turns[0]["cut"])


def _repair_turns(
    turns: Sequence[dict],
    source: int = edits.START,
    target: int = edits.START,
    previous: dict | None = None,
    closes: bool = True,
) -> dict:
    """Repair consecutive turns between two states. ``previous`` is the turn before them."""
    faults = _detect_turn_faults(turns)
    steps = _steps(turns, faults) + [edits.FINAL_STEP] * closes
    path = list(
        edits.find_min_cost_path(steps, source, edits.START if closes else target)
    )
    adjacent_pairs = list(pairwise([previous, *turns] if previous else turns))
    return {
        "gaps": sum(
            max(b["turn"] - a["turn"] - 1, 0)
            for a, b in adjacent_pairs
            if a["turn"] is not None
        ),
        **{fault: faults.count(fault) for fault in edits.FAULTS},
        "illegal": sum(
            a["role"][:1] + b["role"][:1] not in _LEGAL_PAIRS for a, b in adjacent_pairs
        ),
        "cost": sum(transition.cost for transition in path),
        "audit": "".join(transition.audit for transition in path),
        "turns": [
            edited
            for transition, turn in zip(path, [*turns, None])
            for edited in _apply_edits(transition, turn)
        ],
    }


def _apply_edits(
    transition: edits.Transition, turn: dict | None
) -> Iterator[tuple[str, str]]:
    state = transition.source
    for edit in transition.audit:
        role, state = edits.get_expected_turn(state)
        if edit == edits.INSERT:
            yield role, ""
        elif edit != edits.DELETE:
            yield turn["role"] if edit == edits.KEEP else role, turn["text"]


def _detect_turn_faults(turns: Iterable[dict]) -> list[str | None]:
    faults, seen = [], set()
    for turn in turns:
        last_char = turn["text"].rstrip(_WHITE_SPACE)[-1:]
        dedup_key = (turn["role"], turn["text"])
        if not last_char:
            faults.append(edits.BLANK)
        elif dedup_key in seen or turn.get("came_before"):
            faults.append(edits.DUPLICATE)
        else:
            faults.append(None if last_char in _SENTENCE_ENDS else edits.TRUNCATED)
        seen.add(dedup_key)
    return faults


def _steps(turns: Iterable[dict], faults: Iterable[str | None]) -> list[edits.Step]:
    return [
        edits.turn_step(turn["role"][:1], fault) for turn, fault in zip(turns, faults)
    ]


def _add_up(parts: Iterable[dict]) -> Iterator[dict]:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"].encode())
            separator = b"\n"
    yield totals | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each group's rows, sorted by ``order_by``, through ``func`` and prepend the key columns to its output.

    Unlike ``applyInArrow``, this neither opens an Arrow stream per small group nor loads a large group into memory.
    """
    prepare_tasks(df.sparkSession)
    output_schema = StructType(
        [*df.select(*keys).schema, *as_struct(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, batches_read, last_flush = [], 0, 1

        def iter_rows() -> Iterator[dict]:
            nonlocal batches_read
            for batches_read, batch in enumerate(batches, 1):
                yield from batch.to_pylist()

        for key, group in groupby(
            iter_rows(), lambda row: {name: row[name] for name in keys}
        ):
            buffer += [key | row for row in func(group)]
            # Flush once per input batch, which also bounds the output batch size.
            if batches_read > last_flush:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, last_flush = [], batches_read
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, output_schema)
    )
