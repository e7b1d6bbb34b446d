"""Spec-driven validated incremental load, shared by orders, customers and products.

One run of a load:

1. validate every raw row and log the invalid ones to the error log with
   their original text (insert-only on a stable error id);
2. keep valid rows strictly newer than the entity's watermark;
3. keep one row per key under the spec's winner order;
4. insert the keys the target lacks (insert-only, never update);
5. advance the watermark to the latest time now in the target, never back;
6. append a run-log row with the row counts, only after the writes succeed.

Every write is idempotent, and the watermark is read back from the target,
so repeating a run after a stop at any step gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeledger.functions import ts_literal
from lakeledger.operators.dedup import ASC, first_per_key
from lakeledger.operators.incremental import control_marks, quarantine_rows
from lakeledger.sources import append_log, ensure_table, insert_new_rows
from lakeledger.sources.sinks import absent_keys

CONTROL_SCHEMA = "entity string, last_load timestamp"


@dataclass(frozen=True)
class EntitySpec:
    """What differs between entity loads.

    ``rules`` maps rule names, in report order, to a function of the raw
    frame giving a boolean Column that is true when the row fails the rule.
    ``cleanse`` turns valid raw rows into typed target columns (extra columns
    may remain); ``columns`` is the target's column list. ``time_column`` is
    the watermark column (None loads without a watermark). ``winner`` orders
    the copies of one key.
    """

    name: str
    source: str
    keys: Sequence[str]
    required: Sequence[str]
    rules: dict[str, Callable[[DataFrame], Column]]
    cleanse: Callable[[DataFrame, dt.datetime], DataFrame]
    columns: Sequence[str]
    winner: Sequence[tuple[str, str]]
    time_column: str | None = None
    default_mark: dt.datetime | None = None
    pipeline_name: str = ""
    file_column: str | None = None
    extra_raw: Sequence[str] = field(default_factory=tuple)


@dataclass
class LoadPaths:
    target: str
    error_log: str
    control: str
    run_log: str

    @classmethod
    def under(cls, root: str, entity: str) -> LoadPaths:
        return cls(
            target=f"{root}/{entity}",
            error_log=f"{root}/etl_error_log",
            control=f"{root}/etl_watermark",
            run_log=f"{root}/pipeline_run_log",
        )


RUN_LOG_SCHEMA = (
    "pipeline_name string, status string, run_at timestamp, rows_read long, "
    "rows_valid long, rows_rejected long, rows_inserted long"
)


def tag_failures(spec: EntitySpec, raw: DataFrame) -> DataFrame:
    """Raw rows, unchanged, with ``is_valid`` and ``failed_rules`` in rule order."""
    failed = F.array_compact(
        F.array(*[F.when(F.coalesce(rule(raw), F.lit(True)), F.lit(name)) for name, rule in spec.rules.items()])
    )
    return raw.select(*raw.columns, (F.size(failed) == 0).alias("is_valid"), failed.alias("failed_rules"))


def stored_mark(spark: SparkSession, spec: EntitySpec, paths: LoadPaths) -> dt.datetime | None:
    """The entity's current mark from the control log, or the spec default."""
    control = ensure_table(spark, paths.control, CONTROL_SCHEMA)
    row = control_marks(control).where(F.col("entity") == spec.name).select("last_load").first()
    if row is not None and row[0] is not None:
        return row[0]
    return spec.default_mark


def target_mark(spark: SparkSession, spec: EntitySpec, paths: LoadPaths, previous: dt.datetime | None):
    """Latest time in the target, or ``previous`` when that is later or the target is empty."""
    if spec.time_column is None:
        return previous
    latest = spark.read.parquet(paths.target).agg(F.max(spec.time_column)).first()[0]
    if latest is None or (previous is not None and latest <= previous):
        return previous
    return latest


def write_rejects(spec: EntitySpec, tagged: DataFrame, paths: LoadPaths, now: dt.datetime) -> None:
    raw_cols = [c for c in tagged.columns if c not in ("is_valid", "failed_rules")]
    rejects = quarantine_rows(tagged.where(~F.col("is_valid")), spec.source, now, raw_cols)
    insert_new_rows(tagged.sparkSession, rejects, paths.error_log, ["error_id"])


def load_once(
    spark: SparkSession,
    spec: EntitySpec,
    raw: DataFrame,
    paths: LoadPaths,
    now: dt.datetime,
    mark: dt.datetime | None = None,
) -> dict:
    """One validated incremental run of ``spec`` over ``raw``; returns the run's
    counts and marks. ``mark`` overrides the stored watermark."""
    missing = [c for c in spec.required if c not in raw.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    tagged = tag_failures(spec, raw)
    counts = tagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("is_valid")).alias("rows_valid"),
        F.count_if(~F.col("is_valid")).alias("rows_rejected"),
    ).first().asDict()
    write_rejects(spec, tagged, paths, now)

    previous = mark if mark is not None else stored_mark(spark, spec, paths)
    valid = spec.cleanse(tagged.where(F.col("is_valid")), now)
    if spec.time_column is not None and previous is not None:
        valid = valid.where(F.col(spec.time_column) > ts_literal(previous))
    winners = first_per_key(valid, list(spec.keys), spec.winner).select(*spec.columns)
    before = ensure_table(spark, paths.target, winners.schema).count()
    insert_new_rows(spark, winners, paths.target, list(spec.keys))
    inserted = spark.read.parquet(paths.target).count() - before

    new_mark = target_mark(spark, spec, paths, previous)
    if spec.time_column is not None and new_mark is not None:
        append_log(
            spark.range(1).select(
                F.lit(spec.name).alias("entity"), ts_literal(new_mark).alias("last_load")
            ),
            paths.control,
        )
    stats = {**counts, "rows_inserted": inserted, "mark": previous, "new_mark": new_mark}
    run_row = spark.createDataFrame(
        [(spec.pipeline_name, "Success", now, stats["rows_read"], stats["rows_valid"],
          stats["rows_rejected"], stats["rows_inserted"])],
        RUN_LOG_SCHEMA,
    )
    append_log(run_row, paths.run_log)
    return stats


def replay_rejects(spark: SparkSession, spec: EntitySpec, paths: LoadPaths, now: dt.datetime, mark: dt.datetime | None = None) -> dict:
    """Load the rows of the error log that are valid by today's rules; returns the run's counts.

    For use after a rule was corrected. The rows are read back from their logged text. They
    are loaded from ``mark`` on (by default the spec's first mark, as they are older than the
    stored one), insert-only, so stored rows keep their values and a second replay adds
    nothing. The log keeps all its rows, and the stored watermark never moves back.
    """
    fields = ", ".join(f"`{name}` string" for name in [*spec.required, *filter(None, [spec.file_column])])
    logged = spark.read.parquet(paths.error_log).where(F.col("source") == spec.source)
    rows = logged.select(F.from_json("raw_data", fields).alias("row")).select("row.*")
    valid = tag_failures(spec, rows).where("is_valid").select(*rows.columns)
    return load_once(spark, spec, valid, paths, now, mark or spec.default_mark)


def file_marks(
    spec: EntitySpec, candidates: DataFrame, files: DataFrame, start: dt.datetime
) -> list:
    """Exact per-file watermarks of a replay that loads the files one by one.

    Run ``k`` keeps candidates strictly after the mark left by run ``k-1``; a
    key is inserted by the first run in which it is eligible, with that run's
    winning copy; the mark after run ``k`` is the latest time inserted so far.

    Given a guess of the marks, one distributed pass computes what every run
    would insert and hence new marks. If the guess is right for runs before
    ``k``, the new mark of run ``k`` is right, so each pass fixes at least one
    more run, and a guess that reproduces itself is the exact sequence. The
    starting guess, the running maximum of candidate times, is usually already
    exact, so two passes suffice in practice. Only one timestamp per landed
    file reaches the driver.
    """
    t = spec.time_column
    per_file = candidates.groupBy("_k").agg(F.max(t).alias("_m"))
    guess = _running_marks(files.join(per_file, "_k", "left"), start)
    while True:
        winners = eligible_winners(spec, candidates, guess, start)
        inserted = winners.groupBy("_k").agg(F.max(t).alias("_m"))
        new = _running_marks(files.join(inserted, "_k", "left"), start)
        if new == guess:
            return guess
        guess = new


def _running_marks(per_file: DataFrame, start: dt.datetime) -> list:
    rows = per_file.orderBy("_k").select("_k", "_m").collect()
    marks, current = [], start
    for r in rows:
        if r["_m"] is not None and r["_m"] > current:
            current = r["_m"]
        marks.append(current)
    return marks


def eligible_winners(spec: EntitySpec, candidates: DataFrame, marks: list, start: dt.datetime) -> DataFrame:
    """Rows each run would insert, given the mark sequence ``marks``."""
    spark = candidates.sparkSession
    before = [start, *marks[:-1]]
    mark_df = spark.createDataFrame(list(enumerate(before)), "_k int, _prev timestamp")
    eligible = candidates.join(mark_df, "_k").where(F.col(spec.time_column) > F.col("_prev")).drop("_prev")
    return first_per_key(eligible, list(spec.keys), [("_k", ASC), *spec.winner])


def replay_files(
    spark: SparkSession,
    spec: EntitySpec,
    raw: DataFrame,
    paths: LoadPaths,
    now: dt.datetime,
) -> list:
    """Load each landed file of ``raw`` as its own run, in file-name order.

    Files in the run log are done: the replay goes on with the others, from the last
    mark stored for a logged file. The runs' outcome is computed exactly (see
    ``file_marks``) from these files, so the result never depends on what an interrupted
    earlier attempt managed to write; every write is insert-only on its key, so
    finishing an interrupted replay, or repeating a finished one, adds nothing twice.
    Writes: the error log, the target, one watermark row and one run-log row per file,
    the run log last. Returns the marks of the files loaded.
    """
    fc = spec.file_column
    done = ensure_table(spark, paths.run_log, f"{RUN_LOG_SCHEMA}, {fc} string").select(fc)
    raw = raw.join(F.broadcast(done), fc, "left_anti").select(*raw.columns)  # a row per file
    if raw.isEmpty():
        return []
    marks_stored = ensure_table(spark, paths.control, f"{CONTROL_SCHEMA}, {fc} string").join(done, fc, "left_semi")
    start = marks_stored.where(F.col("entity") == spec.name).agg(F.max("last_load")).first()[0] or spec.default_mark
    tagged = tag_failures(spec, raw)
    files = (
        raw.select(fc).distinct()
        .withColumn("_k", (F.row_number().over(Window.orderBy(fc)) - 1).cast("int"))
    )
    cleansed = spec.cleanse(tagged.where(F.col("is_valid")), now).join(files, fc)
    # Read by every pass of the fixed point and by the final insert: parse once.
    # A persisted frame keeps its lineage, so partitions lost with an executor
    # are recomputed; it is released when the replay ends.
    candidates = cleansed.where(F.col(spec.time_column) > ts_literal(start))
    # Rows up to the mark are those of logged files; later ones an interrupted attempt left.
    loaded = ensure_table(spark, paths.target, candidates.select(*spec.columns).schema).where(F.col(spec.time_column) <= ts_literal(start))
    candidates = absent_keys(candidates, loaded, spec.keys).persist(StorageLevel.MEMORY_AND_DISK)
    marks = file_marks(spec, candidates, files.select("_k"), start)
    winners = eligible_winners(spec, candidates, marks, start)

    write_rejects(spec, tagged, paths, now)
    insert_new_rows(spark, winners.select(*spec.columns), paths.target, list(spec.keys))

    mark_rows = spark.createDataFrame(list(enumerate(marks)), "_k int, last_load timestamp")
    per_file = files.join(mark_rows, "_k")
    control = per_file.select(F.lit(spec.name).alias("entity"), "last_load", F.col(fc).alias("landed_file"))
    insert_new_rows(spark, control, paths.control, ["entity", "landed_file"])

    counts = tagged.groupBy(fc).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("is_valid")).alias("rows_valid"),
        F.count_if(~F.col("is_valid")).alias("rows_rejected"),
    )
    inserted = winners.groupBy(fc).agg(F.count(F.lit(1)).alias("rows_inserted"))
    runs = counts.join(inserted, fc, "left").select(
        F.lit(spec.pipeline_name).alias("pipeline_name"),
        F.lit("Success").alias("status"),
        ts_literal(now).alias("run_at"),
        "rows_read", "rows_valid", "rows_rejected",
        F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
        F.col(fc).alias("landed_file"),
    )
    insert_new_rows(spark, runs, paths.run_log, ["landed_file"])
    candidates.unpersist()
    return marks
