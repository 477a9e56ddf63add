"""Incremental maintenance: stored reports merged per load, and the current
crash table merged from the change feed batch by batch.

Both keep a small ledger table next to their data. A step writes its new
state into a fresh folder first and only then appends one ledger row naming
that folder, so the ledger's last row always points at a complete state. A
rerun reads the ledger, skips the loads or batches already recorded and
continues from the recorded state; a state folder written by a step that
stopped before its ledger row is never read. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators.feed import CURRENT_COLUMNS
from ..schema import CRASH_COLUMNS, INCAPACITATING
from .reports import BUNDLE_COLUMNS, fine_counts, report_rows

_LEDGER_SCHEMA = "step STRING, state STRING, seq BIGINT, kind STRING"


def _ledger_path(store: str) -> str:
    return f"{store.rstrip('/')}/_ledger"


def read_ledger(spark: SparkSession, store: str) -> list[tuple[str, str, int]]:
    """Recorded steps in order: (step, state folder, sequence number).

    The ledger holds one short row per applied step, so collecting it is
    bounded by the number of steps, not by the data.
    """
    return [(step, state, seq) for step, state, seq, _ in _ledger_rows(spark, store)]


def _ledger_rows(spark: SparkSession, store: str) -> list[tuple[str, str, int, str]]:
    try:
        rows = spark.read.schema(_LEDGER_SCHEMA).parquet(_ledger_path(store)).collect()
    except AnalysisException:
        return []
    out = ((r["step"], r["state"], r["seq"], r["kind"] or "base") for r in rows)
    return sorted(out, key=lambda r: r[2])


def _record_many(spark: SparkSession, store: str, entries: list[tuple[str, str, int]],
                 kind: str = "base") -> None:
    """Append ledger rows in one small write, built on the JVM side."""
    rows = None
    for step, state, seq in entries:
        row = spark.range(1, numPartitions=1).select(
            F.lit(step).alias("step"), F.lit(state).alias("state"),
            F.lit(seq).cast("long").alias("seq"), F.lit(kind).alias("kind"),
        )
        rows = row if rows is None else rows.unionByName(row)
    rows.coalesce(1).write.mode("append").parquet(_ledger_path(store))


def _record(spark: SparkSession, store: str, step: str, state: str, seq: int,
            kind: str = "base") -> None:
    _record_many(spark, store, [(step, state, seq)], kind)


def _new_state_path(store: str, step: str) -> str:
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in step)
    return f"{store.rstrip('/')}/state/{safe}-{uuid.uuid4().hex}"


# Stored reports merged load by load.


def merge_report_load(spark: SparkSession, store: str, crashes: DataFrame, load_id: str,
                      severity: str = INCAPACITATING) -> bool:
    """Add one load of crash rows to the stored reports by summing counts.

    Returns False, changing nothing, when ``load_id`` was merged before.
    Groups are matched on all key columns with nulls equal, so a null key
    from a new load adds to the stored null key.
    """
    ledger = read_ledger(spark, store)
    if any(step == load_id for step, _, _ in ledger):
        return False
    added = report_rows(fine_counts(crashes, severity))
    if ledger:
        current = spark.read.parquet(ledger[-1][1])
        added = current.unionByName(added)
    keys = [c for c in BUNDLE_COLUMNS if c != "count"]
    merged = added.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))
    state = _new_state_path(store, load_id)
    merged.repartition(1).write.parquet(state)
    _record(spark, store, load_id, state, len(ledger))
    return True


def stored_reports(spark: SparkSession, store: str) -> DataFrame:
    """The stored reports after the last merged load, stacked by report name."""
    ledger = read_ledger(spark, store)
    if not ledger:
        raise FileNotFoundError(f"no load has been merged into {store}")
    stored = spark.read.parquet(ledger[-1][1]).select(*BUNDLE_COLUMNS)
    # Within each report the rows come by count, as the third and fourth reports are ordered.
    return stored.orderBy("report", "count")


# The current crash table merged from the change feed in arrival batches.
#
# The keyed state is stored merge-on-read: a base table plus one delta per
# step holding only the records whose version advanced in that step. A step
# reads just (record_id, version) of the state to decide what advanced, so
# its cost follows the batch, not the width of the table; every
# ``compact_every`` deltas the state is folded into a new base.

STATE_COLUMNS = ["record_id", "version", "change", *CRASH_COLUMNS]


def arrival_month(col: str = "received_at"):
    """Batch id of a delivery: its UTC arrival month as 'yyyy-MM'."""
    micros = F.unix_micros(F.col(col))
    day = F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
    return F.date_format(day, "yyyy-MM")


def arrival_batches(feed: DataFrame) -> dict[str, str]:
    """A step name for each arrival month: the month and a fingerprint of its messages.

    A month that gets further deliveries changes its name and so counts as
    not yet merged. The months are bounded by the calendar, not the data.
    """
    months = feed.groupBy(arrival_month().alias("batch")).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64("feed_seq").cast("decimal(38,0)")).alias("messages")
    )
    return {r.batch: f"{r.batch}/{r.rows}/{r.messages}" for r in sorted(months.collect(), key=lambda r: r.batch)}


def _live_paths(entries: list[tuple[str, str, int, str]]) -> list[str]:
    """State folders from the last base on, each once, in order."""
    start = 0
    for i, (_, _, _, kind) in enumerate(entries):
        if kind == "base":
            start = i
    paths: list[str] = []
    for _, path, _, _ in entries[start:]:
        if path not in paths:
            paths.append(path)
    return paths


def _read_state(spark: SparkSession, paths: list[str], columns: list[str], of: DataFrame | None = None) -> DataFrame | None:
    """The state given by a base and its deltas: each record's highest version."""
    if not paths:
        return None
    parts = spark.read.parquet(*paths)
    if of is not None:
        parts = parts.join(of.select("record_id"), "record_id", "left_semi")
    if len(paths) == 1:
        return parts.select(*columns)
    if columns == ["record_id", "version"]:
        return parts.groupBy("record_id").agg(F.max("version").alias("version"))
    others = [c for c in columns if c not in ("record_id",)]
    newest = F.max_by(F.struct(*others), F.col("version"))
    return parts.groupBy("record_id").agg(newest.alias("_row")).select("record_id", "_row.*")


def state_as_of(spark: SparkSession, store: str, upto: int | None = None,
                columns: list[str] = STATE_COLUMNS, of: DataFrame | None = None) -> DataFrame | None:
    """The keyed state (deletes included) after the first ``upto`` ledger rows.

    With ``of``, only the records whose ``record_id`` it holds.
    """
    entries = _ledger_rows(spark, store)
    if upto is not None:
        entries = entries[:upto]
    return _read_state(spark, _live_paths(entries), columns, of)


def _reduce_batch(batch: DataFrame) -> DataFrame:
    """Each record's highest version in a batch; ties go to the earliest batch
    of a group (``_batch``), then to the first delivery."""
    if "_batch" not in batch.columns:
        batch = batch.withColumn("_batch", F.lit(0))
    order = F.struct(
        F.col("version"), (-F.col("_batch")).alias("_b"), (-F.col("feed_seq")).alias("_f")
    )
    return (
        batch.groupBy("record_id")
        .agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), order).alias("_row"))
        .select("record_id", "_row.*")
    )


def advanced_records(known: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The batch's records whose version is higher than the known one, or new.

    ``known`` holds (record_id, version) of the state. A stored version equal
    to or above the batch's keeps the stored row, so an older version never
    replaces a newer one and a delete keeps blocking older versions.
    """
    incoming = _reduce_batch(batch)
    if known is None:
        return incoming
    k = known.select(F.col("record_id").alias("_id"), F.col("version").alias("_known"))
    joined = incoming.join(k, incoming["record_id"] == k["_id"], "left")
    return joined.where(
        F.col("_known").isNull() | (F.col("version") > F.col("_known"))
    ).select(*STATE_COLUMNS)


def apply_batch(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The full keyed state after merging one batch into ``state``."""
    delta = advanced_records(state.select("record_id", "version") if state is not None else None, batch)
    if state is None:
        return delta
    kept = state.join(delta.select("record_id"), "record_id", "left_anti")
    return kept.select(*STATE_COLUMNS).unionByName(delta)


def merge_feed_batches(spark: SparkSession, store: str, batches: Iterable[tuple[str, DataFrame]],
                       stop_after: int | None = None, per_step: int = 1,
                       compact_every: int = 16) -> int:
    """Apply feed batches in order to the keyed state kept under ``store``.

    Batches already recorded in the ledger are skipped, so a rerun after a
    stop continues where it left off and reapplying changes nothing.
    ``per_step`` consecutive pending batches may be merged in one step (the
    merge rule is associative, so the state is the same as after applying
    them one by one); every batch still gets its own ledger row.
    ``stop_after`` applies at most that many new batches, to stop a run
    partway. Returns the number of batches applied by this call.
    """
    entries = _ledger_rows(spark, store)
    done = {step for step, _, _, _ in entries}
    applied = 0
    pending: list[tuple[str, DataFrame]] = []

    def flush() -> None:
        nonlocal entries, applied, pending
        if not pending:
            return
        group = None
        for i, (_, batch) in enumerate(pending):
            part = batch.select(*STATE_COLUMNS, "feed_seq").withColumn("_batch", F.lit(i))
            group = part if group is None else group.unionByName(part)
        paths = _live_paths(entries)
        known = _read_state(spark, paths, ["record_id", "version"])
        delta_path = _new_state_path(store, pending[-1][0])
        advanced_records(known, group).write.parquet(delta_path)
        seq = len(entries)
        rows = [(step, delta_path, seq + i) for i, (step, _) in enumerate(pending)]
        _record_many(spark, store, rows, "delta")
        entries = entries + [(s, p, q, "delta") for s, p, q in rows]
        applied += len(pending)
        pending = []
        deltas = len(_live_paths(entries)) - 1
        if deltas >= compact_every:
            base_path = _new_state_path(store, "compacted")
            _read_state(spark, _live_paths(entries), STATE_COLUMNS).write.parquet(base_path)
            step = f"compacted-{len(entries)}"
            _record(spark, store, step, base_path, len(entries), "base")
            entries = entries + [(step, base_path, len(entries), "base")]

    for step, batch in batches:
        if step in done:
            continue
        if stop_after is not None and applied + len(pending) >= stop_after:
            break
        pending.append((step, batch))
        if len(pending) >= per_step:
            flush()
    flush()
    return applied


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The live rows of the merged state: one per record, deletes left out."""
    state = state_as_of(spark, store)
    if state is None:
        raise FileNotFoundError(f"no batch has been merged into {store}")
    return state.where(F.col("change") != "delete").select(*CURRENT_COLUMNS)


def incremental_feed_merge(spark: SparkSession, feed: DataFrame, store: str,
                           stop_after: int | None = None, per_step: int = 1) -> int:
    """Merge the feed's monthly arrival batches in month order.

    Months that the ledger already holds with the same messages are skipped.
    The others are written, split by month, into a folder of this call alone,
    so neither an earlier call's staging nor one that stopped halfway matters.
    A month with new deliveries is merged again as a whole, which changes only
    the records that they advance.
    """
    done = {step for step, _, _ in read_ledger(spark, store)}
    pending = {month: step for month, step in arrival_batches(feed).items() if step not in done}
    if not pending:
        return 0
    staged_path = f"{store.rstrip('/')}/batches/{uuid.uuid4().hex}"
    staged = feed.withColumn("batch", arrival_month()).where(F.col("batch").isin(list(pending)))
    staged.repartition("batch", F.pmod(F.xxhash64("record_id"), F.lit(8))).write.partitionBy("batch").parquet(staged_path)
    written = spark.read.schema(staged.schema).parquet(staged_path)
    batches = ((step, written.where(F.col("batch") == month).drop("batch")) for month, step in pending.items())
    return merge_feed_batches(spark, store, batches, stop_after, per_step)
