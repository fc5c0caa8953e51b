"""Keyed shipment state: latest event per key, conditional upsert, and the
file-by-file state fold with its change history.

The fold applies landing files one at a time in ``landed_at`` order.  For a
shipment, each file offers its latest clean event (greatest event time, then
event id, then line); a shipment without a row is inserted, and a stored row
is replaced only by a strictly newer event time.  Because an update needs a
strictly greater time, the stored time is always the running maximum of the
times offered so far, and the stored row is the row of the *earliest* file
that reached that maximum.  So the fold needs no sequential loop over files:

* the state after any set of files is one aggregation per shipment under the
  order (event time desc, landed_at asc, event id desc, line desc);
* a file's offer is an insert when nothing was stored before it and an
  update when its time beats the maximum of everything stored before it,
  which is an ordered per-shipment scan (:mod:`tracklane.operators.scan`).

Both are ordinary shuffles keyed on ``shipment_id`` with map-side partial
aggregation, so a hot shipment is reduced before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklane.operators.scan import carry_last, prior_extreme
from tracklane.schemas import (
    EVENT_TIME,
    KEY,
    LANDED_AT,
    LANDING_FILE,
    LINE_NO,
    STATE_COLUMNS,
    STATE_SCHEMA,
)

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"

DAY_MICROS = 86_400 * 1_000_000


def fold_order() -> list[Column]:
    """Winner order of the file-by-file fold, greatest first: event time,
    then earliest file, then event id, then line number."""
    return [
        F.col(EVENT_TIME),
        -F.unix_micros(F.col(LANDED_AT)),
        F.col("event_id"),
        F.col(LINE_NO),
    ]


def one_batch_order() -> list[Column]:
    """Winner order when all events form one batch, greatest first: event
    time, then event id, then landing time, then line number."""
    return [F.col(EVENT_TIME), F.col("event_id"), F.col(LANDED_AT), F.col(LINE_NO)]


def latest_per_key(
    df: DataFrame,
    order: Sequence[Column],
    key: str | Sequence[str] = KEY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple,
    carrying ``columns`` (default: all).

    A single aggregation (``max_by`` over a struct) with partial aggregation
    before the shuffle, so each map task sends at most one row per key even
    when a key holds a large share of the input.  Only the carried columns
    and the order values are projected first, so the scan reads nothing else.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    staged = df.select(*keys, *cols, *order_cols)
    return (
        staged.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*cols), F.struct(*[f"_o{i}" for i in range(len(order_cols))])).alias("_row")
        )
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def _fold_input(clean: DataFrame) -> DataFrame:
    """The clean columns the fold needs: state data, lineage, order keys."""
    return clean.select(
        *[c for c in STATE_COLUMNS if c != "_last_updated"], "event_id", LANDING_FILE, LINE_NO, LANDED_AT
    )


def as_state_rows(df: DataFrame, last_updated: Column) -> DataFrame:
    """Project clean rows onto the 11 state columns with ``_last_updated``."""
    return df.select(*[c for c in STATE_COLUMNS if c != "_last_updated"], last_updated.alias("_last_updated"))


def conditional_upsert(target: DataFrame, source: DataFrame, key: str = KEY) -> DataFrame:
    """Merge ``source`` (unique per key) into ``target`` (unique per key).

    * a source key missing from the target is inserted (``insert``);
    * a key in both takes all source columns, NULLs included, when the source
      event time is strictly later than the target's (``update``); an equal or
      older time, or a NULL target time, keeps the target row;
    * target keys without a source row stay (``unchanged``); nothing is
      deleted.

    A full outer equi-join on the key; AQE picks the strategy at run time.
    Returns the state columns plus ``change_type``.
    """
    cols = [c for c in STATE_COLUMNS if c != key]
    t = target.select(key, F.struct(*cols).alias("_t"))
    s = source.select(key, F.struct(*cols).alias("_s"))
    joined = t.join(s, key, "full_outer")
    change = (
        F.when(F.col("_t").isNull(), F.lit(INSERT))
        .when(
            F.col("_s").isNotNull() & (F.col(f"_s.{EVENT_TIME}") > F.col(f"_t.{EVENT_TIME}")),
            F.lit(UPDATE),
        )
        .otherwise(F.lit(UNCHANGED))
    )
    chosen = F.when(change == F.lit(UNCHANGED), F.col("_t")).otherwise(F.col("_s"))
    return joined.select(key, chosen.alias("_r"), change.alias("change_type")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in cols], "change_type"
    )


def enforce_state_schema(df: DataFrame, key: str = KEY) -> DataFrame:
    """Cast stored state onto the fixed 11-column schema and enforce its key.

    Evaluating the result fails with an error if any key is NULL or occurs
    twice.  The duplicate check is an aggregation with map-side combine, not
    a collect.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STATE_SCHEMA.fields])
    cols = [c for c in STATE_COLUMNS if c != key]
    checked = typed.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*cols)).alias("_r")
    )
    # A filter, not a column: it is evaluated whichever columns are read.
    valid = (
        F.when(F.col(key).isNull(), F.raise_error(F.lit("state table has a NULL shipment_id")).cast("boolean"))
        .when(
            F.col("_n") > 1,
            F.raise_error(F.concat(F.lit("state table has a duplicate shipment_id: "), F.col(key))).cast("boolean"),
        )
        .otherwise(F.lit(True))
    )
    return checked.filter(valid).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def empty_state(spark) -> DataFrame:
    return spark.createDataFrame([], STATE_SCHEMA)


# ---------------------------------------------------------------------------
# The fold over landing files


def fold_final_state(clean: DataFrame, initial: DataFrame) -> DataFrame:
    """State after folding every landing file of ``clean`` into ``initial``.

    Equal to applying the files one by one in ``landed_at`` order; rows
    written by a file carry that file's ``landed_at`` as ``_last_updated``.
    """
    best = latest_per_key(
        _fold_input(clean), fold_order(), columns=[*STATE_COLUMNS[1:-1], LANDED_AT]
    )
    source = as_state_rows(best, F.col(LANDED_AT))
    return conditional_upsert(initial.select(*STATE_COLUMNS), source).drop("change_type")


def number_files(raw: DataFrame, block_micros: int = DAY_MICROS) -> DataFrame:
    """Number landing files 1, 2, ... in ``landed_at`` order.

    Returns ``landing_file``, ``landed_at``, ``batch_id``.  The numbering is a
    two-level scan: files are ranked inside day blocks, and each block is
    offset by the number of files in earlier blocks (one row per block), so no
    single task sees the whole file list.
    """
    files = raw.select(LANDING_FILE, LANDED_AT).distinct()
    blk = F.floor(F.unix_micros(LANDED_AT) / F.lit(block_micros))
    files = files.withColumn("_blk", blk)
    local = files.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_blk").orderBy(LANDED_AT, LANDING_FILE))
    )
    # One row per block: the calendar span of the feed bounds this window.
    offsets = (
        files.groupBy("_blk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "_blk",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_off"),
        )
    )
    return local.join(offsets, "_blk").select(
        LANDING_FILE, LANDED_AT, (F.col("_off") + F.col("_pos")).cast("bigint").alias("batch_id")
    )


# Lineage of the event behind a state row, kept where the fold needs to
# break ties against a stored row (the change table of the state stream).
SOURCE_EVENT = "_src_event_id"
SOURCE_LINE = "_src_line_no"
# Marks a stored row that no landing file wrote (the starting state).
SEEDED = "_seeded"
LINEAGE_COLUMNS = (SOURCE_EVENT, SOURCE_LINE, SEEDED)

_NEVER_LANDED = 2**62


def file_offers(clean: DataFrame) -> DataFrame:
    """Each landing file's offer per shipment: its latest clean event,
    projected to state rows stamped with the file's ``landed_at``, plus the
    event's id and line (``_src_event_id``, ``_src_line_no``)."""
    # The order stands first in the row, so the greatest row is the latest event and nothing is sent twice.
    order = [EVENT_TIME, "event_id", LINE_NO]
    rest = [c for c in STATE_COLUMNS if c not in (KEY, EVENT_TIME, "_last_updated")]
    best = clean.groupBy(KEY, LANDING_FILE).agg(F.max(F.struct(*order, *rest, LANDED_AT)).alias("_row"))
    return best.select(KEY, LANDING_FILE, "_row.*").select(
        *[c for c in STATE_COLUMNS if c != "_last_updated"],
        F.col(LANDED_AT).alias("_last_updated"),
        LANDING_FILE,
        F.col("event_id").alias(SOURCE_EVENT),
        F.col(LINE_NO).alias(SOURCE_LINE),
    )


def fold_key(seeded: Column | None = None) -> Column:
    """A row's rank in the fold, as one comparable struct: event time, then
    earlier landing, then event id, then line.  A seeded row (no landing
    file wrote it) ranks above every offer with the same event time."""
    landed = -F.unix_micros("_last_updated")
    if seeded is not None:
        landed = F.when(seeded, F.lit(_NEVER_LANDED)).otherwise(landed)
    return F.struct(
        F.col(EVENT_TIME).alias("t"),
        landed.alias("l"),
        F.col(SOURCE_EVENT).alias("e"),
        F.col(SOURCE_LINE).alias("n"),
    )


def fold_changes(
    clean: DataFrame,
    initial: DataFrame,
    block_micros: int = DAY_MICROS,
) -> DataFrame:
    """Change rows of folding the landing files of ``clean`` into
    ``initial``: for each file, every shipment it inserted or updated, with
    the row as it stood after that file.

    Returns the state columns (``_last_updated`` is the file's landed_at),
    ``landing_file``, ``change_type`` and the lineage columns.
    """
    return changes_from_offers(file_offers(clean), initial, block_micros)


def changes_from_offers(
    offers: DataFrame,
    initial: DataFrame,
    block_micros: int = DAY_MICROS,
) -> DataFrame:
    """:func:`fold_changes` from precomputed :func:`file_offers` (read more
    than once, so callers may store them first).

    An offer changes the state when it ranks above everything stored before
    it (:func:`fold_key`): the stored row and the offers of earlier files.
    A stored row with no event time never changes.  ``initial`` may carry
    lineage columns (a stored row written by part of a landing file then
    loses ties to a later part of the same file exactly as inside one file);
    without them every stored row counts as seeded.

    Earlier offers of a shipment are scanned in day blocks (``block_micros``)
    so a shipment offered by very many files spreads over tasks.
    """
    lineage = set(initial.columns) >= set(LINEAGE_COLUMNS)
    init_rows = initial if lineage else initial.select(
        *STATE_COLUMNS,
        F.lit(None).cast("string").alias(SOURCE_EVENT),
        F.lit(None).cast("int").alias(SOURCE_LINE),
        F.lit(True).alias(SEEDED),
    )
    # A stored row stands before every offer of its shipment, so one scan sees both.
    init = init_rows.select(KEY, EVENT_TIME, "_last_updated", *LINEAGE_COLUMNS, F.lit(True).alias("_stored"))
    rows = offers.select(
        *STATE_COLUMNS, LANDING_FILE, SOURCE_EVENT, SOURCE_LINE, F.lit(False).alias("_stored")
    ).unionByName(init, allowMissingColumns=True)
    stored, never = F.col("_stored"), F.timestamp_micros(F.lit(_NEVER_LANDED))
    seeded = stored & F.coalesce(F.col(SEEDED), F.lit(False))
    rank = fold_key(seeded).withField("t", F.when(stored, F.coalesce(EVENT_TIME, never)).otherwise(F.col(EVENT_TIME)))
    # Files that landed at the same time are applied in the order of their names.
    turn = F.struct(~stored, F.when(~stored, F.col("_last_updated")), LANDING_FILE)
    day = F.floor(F.unix_micros("_last_updated") / F.lit(block_micros))
    scanned = prior_extreme(
        rows, key=KEY, order=turn, value=rank, block=F.when(stored, F.lit(-_NEVER_LANDED)).otherwise(day), out="_prior_max"
    ).filter(~stored)
    change = F.when(F.col("_prior_max").isNull(), F.lit(INSERT)).when(rank > F.col("_prior_max"), F.lit(UPDATE))
    return (
        scanned.withColumn("change_type", change)
        .filter(F.col("change_type").isNotNull())
        .select(*STATE_COLUMNS, LANDING_FILE, "change_type", SOURCE_EVENT, SOURCE_LINE)
    )


def change_feed(
    clean: DataFrame,
    initial: DataFrame,
    files: DataFrame,
    block_micros: int = DAY_MICROS,
) -> DataFrame:
    """:func:`fold_changes` tagged with each file's 1-based ``batch_id`` from
    ``files`` (:func:`number_files`)."""
    return number_changes(fold_changes(clean, initial, block_micros), files)


def number_changes(changed: DataFrame, files: DataFrame) -> DataFrame:
    # One row per landing file: small beside the changes.
    numbered = changed.join(F.broadcast(files.select(LANDING_FILE, "batch_id")), LANDING_FILE)
    return numbered.select("batch_id", *STATE_COLUMNS, "change_type")


def state_from_changes(
    changes: DataFrame, initial: DataFrame, include: Column | None = None
) -> DataFrame:
    """State formed by ``initial`` and the change rows selected by
    ``include`` (all when None): per shipment the change with the highest
    ``batch_id``, else the initial row."""
    picked = changes if include is None else changes.filter(include)
    rows = picked.select(*STATE_COLUMNS, F.col("batch_id").cast("bigint").alias("_v")).unionByName(
        initial.select(*STATE_COLUMNS, F.lit(0).cast("bigint").alias("_v"))
    )
    return latest_per_key(rows, [F.col("_v")], columns=list(STATE_COLUMNS))


def state_history(changes: DataFrame, files: DataFrame) -> DataFrame:
    """Per applied batch: when it was applied and how many shipments it
    inserted and updated (both can be 0)."""
    counts = changes.groupBy("batch_id").agg(
        F.count_if(F.col("change_type") == INSERT).alias("inserts"),
        F.count_if(F.col("change_type") == UPDATE).alias("updates"),
    )
    return (
        files.join(counts, "batch_id", "left")
        .select(
            "batch_id",
            LANDING_FILE,
            F.col(LANDED_AT).alias("applied_at"),
            F.coalesce("inserts", F.lit(0)).cast("bigint").alias("inserts"),
            F.coalesce("updates", F.lit(0)).cast("bigint").alias("updates"),
        )
    )


def state_lookup_as_of(
    probes: DataFrame,
    changes: DataFrame,
    initial: DataFrame,
    probe_key: str,
    probe_time: str,
    probe_id: str,
    block_micros: int = DAY_MICROS,
) -> DataFrame:
    """For each probe (``probe_id``, shipment ``probe_key``, time
    ``probe_time``), the state row its shipment had as known at that time:
    the latest change applied at or before it, else the initial row.

    An as-of join done as one ordered per-shipment scan over changes and
    probes together (no pairs are formed).  Returns ``probe_id`` and a
    ``_state`` struct of the state columns (NULL when there is none, or the
    probe's key or time is NULL).
    """
    cols = [c for c in STATE_COLUMNS]
    change_rows = changes.select(
        F.col(KEY).alias("_k"),
        F.col("_last_updated").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(probes.schema[probe_id].dataType).alias("_pid"),
        F.struct(*cols).alias("_val"),
    )
    probe_rows = probes.filter(F.col(probe_key).isNotNull() & F.col(probe_time).isNotNull()).select(
        F.col(probe_key).alias("_k"),
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.col(probe_id).alias("_pid"),
        F.lit(None).cast(change_rows.schema["_val"].dataType).alias("_val"),
    )
    scanned = carry_last(
        change_rows.unionByName(probe_rows),
        key="_k",
        order=["_t", "_kind"],
        value="_val",
        block=F.floor(F.unix_micros("_t") / F.lit(block_micros)),
        out="_found",
    ).filter(F.col("_kind") == 1)
    init = initial.select(F.col(KEY).alias("_k"), F.struct(*cols).alias("_init"))
    return scanned.join(init, "_k", "left").select(
        F.col("_pid").alias(probe_id), F.coalesce("_found", "_init").alias("_state")
    )
