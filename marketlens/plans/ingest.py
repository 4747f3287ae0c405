"""Gated loads: the daily batch load, the checked upload, the contact load,
the summary report, the failure log and the daily application around them.

Every gate is decided before the first write: each dataset is cleaned once
into the shared work folder, one Spark job scores all of them, and only when
the gate passes are the same cleaned rows stored. Nothing is written when a
dataset fails, so the stored tables stay as they were.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import map_null_tokens
from marketlens.functions.verdicts import parsed_reply
from marketlens.operators import cleaning, quality, sampling, scoring, synthetic
from marketlens.operators.verdicts import THRESHOLD
from marketlens.plans.quality import write_quality_report
from marketlens.schemas import (BATCH_TIME_COLUMNS, COPY_KEYS, ORDER_DATASETS, REQUIRED_COLUMNS,
                                SYNTHETIC)
from marketlens.session import run_dir, work_dir
from marketlens.sources.csv import csv_scan, export_csv, read_csv_text
from marketlens.sources.exports import (bind_schema, is_path_not_found, read_export, read_exports,
                                        read_table)
from marketlens.sources.store import (append_table, read_stored, replace_tables,
                                      stored_path, table_exists)

log = logging.getLogger(__name__)

# A scorer is "rules" (every row against the quality rules), None (unscored)
# or a callable judge(prompt) -> reply for an external model.
Scorer = str | Callable[[str], str] | None

COPIES = "_copies"


def _store(spark: SparkSession, store_dir: str | None) -> str:
    return store_dir or run_dir(spark, "store")


@contextmanager
def _staged(spark: SparkSession, frames: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """The frames as Parquet in the shared work folder, for the length of a load.

    Scoring and storing then read the same rows, so the gate judges exactly
    what gets stored, each step reads only its columns, and losing an executor
    costs a re-read rather than a re-run of the cleaning.
    """
    with work_dir(spark, "cleaned") as folder:
        def write(name: str) -> DataFrame:
            frames[name].write.parquet(f"{folder}/{name}")
            return spark.read.schema(frames[name].schema).parquet(f"{folder}/{name}")

        with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            yield dict(zip(frames, pool.map(write, frames)))


def _sizes(grouped: dict[str, DataFrame]) -> list[DataFrame]:
    """Per dataset: raw rows and distinct rows, from the copy-counted groups
    (one aggregation over all datasets; an empty dataset reports zeros)."""
    if not grouped:
        return []
    union = None
    for name, g in grouped.items():
        part = g.select(F.lit(name).alias("dataset"), COPIES)
        union = part if union is None else union.unionByName(part)
    totals = union.groupBy("dataset").agg(F.sum(COPIES).alias("rows_in"),
                                          F.count(F.lit(1)).alias("rows_out"))
    names = next(iter(grouped.values())).sparkSession.createDataFrame(
        [(name,) for name in grouped], "dataset string")
    return [names.join(totals, "dataset", "left").select(
        "dataset", F.lit("sizes").alias("_kind"),
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce(F.col("rows_out"), F.lit(0)).cast("long").alias("rows_out"))]


def _profile_and_score(spark: SparkSession, grouped: dict[str, DataFrame],
                       cleaned: dict[str, DataFrame], scorer: Scorer, fingerprint: bool = False,
                       distinct: Collection[str] = ()):
    """Sizes and verdicts of every dataset, computed in as few jobs as possible.

    With the rule scorer, sizes and rule totals of all datasets are branches
    of one union, so a single Spark job computes them.
    Verdicts are ``(score, issues, status)`` with status ``OK``, ``UNSCORED``
    or ``ERROR`` (a model reply that could not be read).
    ``distinct`` names the cleaned frames without repeated rows, for which rule
    scoring needs no grouping; ``fingerprint`` groups by row fingerprints.
    """
    frames = _sizes(grouped)
    if scorer == "rules" and cleaned:
        frames.append(quality.scored(quality.rule_totals_all(cleaned, fingerprint, distinct))
                      .select("dataset", F.lit("rules").alias("_kind"), "score", "issues"))
    rows = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).collect()
            if frames else [])
    sizes = {r["dataset"]: (r["rows_in"], r["rows_out"]) for r in rows if r["_kind"] == "sizes"}
    verdicts: dict[str, tuple[int | None, list[str], str]] = {
        name: (None, [], "UNSCORED") for name in cleaned}
    if scorer == "rules":
        for r in rows:
            if r["_kind"] == "rules":
                verdicts[r["dataset"]] = (r["score"], list(r["issues"]),
                                          "OK" if r["score"] is not None else "UNSCORED")
    elif scorer is not None:
        verdicts.update(_model_verdicts(spark, cleaned, scorer))
    return sizes, verdicts


def _model_verdicts(spark: SparkSession, cleaned: dict[str, DataFrame],
                    judge: Callable[[str], str]) -> dict[str, tuple[int | None, list[str], str]]:
    """Ask ``judge`` about each dataset's head sample; land the replies, then read them."""
    samples = sampling.sample_records_json(sampling.validation_sample(cleaned))
    landing = f"{run_dir(spark, 'landing')}/model_replies"
    scoring.model_score(samples, judge).write.mode("append").parquet(landing)
    v = parsed_reply(F.col("reply"))
    rows = (spark.read.parquet(landing)
            .select("dataset", v["status"].alias("status"), v["score"].alias("score"),
                    v["issues"].alias("issues")).collect())
    out = {}
    for r in rows:
        score = None if r["score"] is None else int(r["score"] // 1)
        status = "ERROR" if r["status"] == "ERROR" else ("OK" if score is not None else "UNSCORED")
        out[r["dataset"]] = (score, list(r["issues"] or []), status)
    return out


def _passes(score: int | None, status: str, unscored_passes: bool,
            threshold: float) -> bool:
    if status == "ERROR":
        return False
    if score is None:
        return unscored_passes
    return score >= threshold


BATCH_SCHEMA = ("dataset string, rows_in bigint, rows_out bigint, score int, "
                "status string, issues array<string>")


def batch_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                 scorer: Scorer = "rules", threshold: float = THRESHOLD,
                 fingerprint: bool = False) -> DataFrame:
    """The daily load of the four order exports.

    Per dataset, in order: drop exact copies, then parse times, then score.
    The first dataset that fails the gate ends the load (its row is the last
    one returned) and nothing is written; when every present dataset passes,
    the four stored tables are replaced whole. An absent export is skipped
    with a warning. Unscored datasets pass. ``fingerprint`` finds the copies
    that time parsing creates by row fingerprints (see ``quality.rule_totals``).
    """
    exports = read_exports(spark, data_dir, list(ORDER_DATASETS), skip_missing=True)
    return load_exports(spark, exports, store_dir, scorer, threshold, fingerprint)


def batch_csv(spark: SparkSession, paths: dict[str, str], store_dir: str | None = None,
              scorer: Scorer = "rules", threshold: float = THRESHOLD,
              multiline: bool = False) -> DataFrame:
    """The daily load of CSV exports given as ``dataset -> path``; see ``batch_ingest``.

    An absent file is skipped with a warning. ``multiline`` says that quoted
    values may hold line breaks (see ``read_csv_text``).
    """
    exports = {}
    for name in ORDER_DATASETS:
        if name in paths:
            try:
                exports[name] = csv_scan(spark, paths[name], name, multiline)
            except AnalysisException as exc:
                if not is_path_not_found(exc):
                    raise
                log.warning("export %s not found at %s; skipped", name, paths[name])
    return load_exports(spark, exports, store_dir, scorer, threshold)


def load_exports(spark: SparkSession, exports: dict[str, DataFrame],
                 store_dir: str | None = None, scorer: Scorer = "rules",
                 threshold: float = THRESHOLD, fingerprint: bool = False) -> DataFrame:
    """Clean, score and store exports that were read already; see ``batch_ingest``."""
    parsed = {name: cleaning.coerce_timestamps(quality.distinct_rows(raw),
                                               BATCH_TIME_COLUMNS.get(name, []))
              for name, raw in exports.items()}
    # Only parsing times can make new copies of rows that were distinct before,
    # and not where a key tells copies.
    settled = [name for name in parsed if name in COPY_KEYS or name not in BATCH_TIME_COLUMNS]
    with _staged(spark, parsed) as grouped:
        cleaned = {name: g.drop(COPIES) for name, g in grouped.items()}
        counts, scores = _profile_and_score(spark, grouped, cleaned, scorer,
                                            fingerprint=fingerprint, distinct=settled)
        results, all_pass = [], True
        for name in cleaned:
            score, issues, status = scores[name]
            ok = _passes(score, status, True, threshold)
            results.append((name, *counts[name], score, "PASSED" if ok else "FAILED", issues))
            if not ok:
                all_pass = False
                log.error("load stopped: %s failed the quality gate (score %s, issues %s)",
                          name, score, issues)
                break
        if all_pass and cleaned:
            replace_tables(cleaned, _store(spark, store_dir))
    return spark.createDataFrame(results, BATCH_SCHEMA)


UPLOAD_SCHEMA = ("dataset string, rows_out bigint, duplicates_removed bigint, score int, "
                 "status string, issues array<string>")


def upload_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                  scorer: Scorer = "rules", threshold: float = THRESHOLD) -> DataFrame:
    """The checked upload of the four landed exports (Parquet): all load or none does.

    See ``upload_exports``.
    """
    raws = {name: read_table(spark, data_dir, table) for name, table in ORDER_DATASETS.items()}
    return upload_exports(spark, raws, store_dir, scorer, threshold)


def upload_csv(spark: SparkSession, paths: dict[str, str], store_dir: str | None = None,
               scorer: Scorer = "rules", threshold: float = THRESHOLD,
               multiline: bool = False) -> DataFrame:
    """The checked upload of four CSV exports given as ``dataset -> path``.

    All four datasets (customers, orders, items, payments) are required.
    Each file is read by header name with every value as text; contract
    columns are then cast, a value that does not convert becoming null.
    """
    absent = [name for name in ORDER_DATASETS if name not in paths]
    if absent:
        raise ValueError(f"upload needs all four exports; missing: {', '.join(absent)}")
    raws = {name: read_csv_text(spark, paths[name], multiline) for name in ORDER_DATASETS}
    return upload_exports(spark, raws, store_dir, scorer, threshold)


def upload_exports(spark: SparkSession, raws: dict[str, DataFrame],
                   store_dir: str | None = None, scorer: Scorer = "rules",
                   threshold: float = THRESHOLD) -> DataFrame:
    """Validate four exports and load all of them or none.

    Column names are checked before any row is read; a dataset lacking a
    required column is a ``SCHEMA ERROR`` and is not processed further.
    Orders parse their time-like columns before dedupe. Every dataset is
    scored; an unscored dataset fails. Returns the four-row validation log;
    failed and schema-error datasets are reported by name in the log.
    """
    frames, schema_errors = {}, {}
    for name in ORDER_DATASETS:
        raw = raws[name]
        missing = [c for c in REQUIRED_COLUMNS[name] if c not in raw.columns]
        if missing:
            schema_errors[name] = missing
            continue
        frames[name] = bind_schema(raw, name, strict=False, null_tokens=True)
    parsed = {name: (cleaning.coerce_timestamps(df, cleaning.time_like_columns(df))
                     if name == "orders" else df) for name, df in frames.items()}
    with _staged(spark, {name: quality.distinct_rows(df) for name, df in parsed.items()}) as grouped:
        cleaned = {name: g.drop(COPIES) for name, g in grouped.items()}
        counts, scores = _profile_and_score(spark, grouped, cleaned, scorer, distinct=cleaned)
        results = []
        for name in ORDER_DATASETS:
            if name in schema_errors:
                results.append((name, None, None, None, "SCHEMA ERROR", schema_errors[name]))
                continue
            rows_in, rows_out = counts[name]
            score, issues, status = scores[name]
            ok = _passes(score, status, False, threshold)
            results.append((name, rows_out, rows_in - rows_out, score,
                            "PASSED" if ok else "FAILED", issues))
        refused = [f"{r[0]} ({r[4]})" for r in results if r[4] != "PASSED"]
        if refused:
            log.error("upload refused; datasets not passing: %s", ", ".join(refused))
        else:
            replace_tables(cleaned, _store(spark, store_dir))
    return spark.createDataFrame(results, UPLOAD_SCHEMA)


SYNTHETIC_SCHEMA = ("dataset string, rows bigint, duplicate_rows bigint, invalid_emails bigint, "
                    "score int, status string, loaded boolean")


def synthetic_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                     scorer: Scorer = "rules", threshold: float = THRESHOLD) -> DataFrame:
    """Gate the landed contact list as it stands and load it uncleaned if it passes.

    See ``ingest_contacts``.
    """
    contacts = read_export(spark, data_dir, SYNTHETIC, null_tokens=False)
    return ingest_contacts(spark, contacts, store_dir, scorer, threshold)


def generate_and_ingest(spark: SparkSession, n: int = 1000, seed: int = 42,
                        store_dir: str | None = None, scorer: Scorer = "rules",
                        threshold: float = THRESHOLD) -> DataFrame:
    """Generate ``n`` contacts with planted defects, gate them, load them if they pass.

    With the defaults about 5% of the emails are broken and 10 rows are
    copied, so the rule scorer refuses the list, which is what the demo is
    for; ``scorer=None`` loads it unscored.
    """
    contacts = synthetic.synthetic_contacts_range(spark, n, seed)
    return ingest_contacts(spark, contacts, store_dir, scorer, threshold)


def ingest_contacts(spark: SparkSession, contacts: DataFrame, store_dir: str | None = None,
                    scorer: Scorer = "rules", threshold: float = THRESHOLD) -> DataFrame:
    """Gate a contact list as it stands and load it uncleaned when it passes.

    The whole table is scored, not a tail sample; copies and bad emails are
    part of what is loaded. Unscored passes.
    """
    totals = quality.contact_totals(contacts).first()
    rows, distinct, invalid = ((totals["rows"], totals["distinct_rows"], totals["invalid_emails"])
                               if totals else (0, 0, 0))
    if scorer == "rules":
        score, issues, status = ((totals["score"], totals["issues"], "OK") if totals
                                 else (None, [], "UNSCORED"))
    else:
        _, verdicts = _profile_and_score(spark, {}, {SYNTHETIC: map_null_tokens(contacts)}, scorer)
        score, issues, status = verdicts[SYNTHETIC]
    ok = _passes(score, status, True, threshold)
    if ok:
        replace_tables({SYNTHETIC: contacts}, _store(spark, store_dir))
    else:
        log.error("contact list refused: score %s, issues %s", score, issues)
    row = (SYNTHETIC, rows, rows - distinct, invalid, score, "PASSED" if ok else "FAILED", ok)
    return spark.createDataFrame([row], SYNTHETIC_SCHEMA)


SUMMARY_SCHEMA = "rank int, customer_state string, total_orders bigint, total_revenue double"


def summary_report(spark: SparkSession, data_dir: str, report_path: str | None = None,
                   n: int = 10) -> DataFrame:
    """The top-``n`` states report, computed once and written as one headed CSV."""
    from marketlens.plans.dashboard import top_states

    rows = top_states(spark, data_dir, n).collect()
    report = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    export_csv(report, report_path or f"{run_dir(spark, 'reports')}/summary_report")
    return report


def replace_export_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                          prefix: str = "") -> DataFrame:
    """Store the four exports as given, replacing earlier content; rows written per table."""
    exports = read_exports(spark, data_dir, list(ORDER_DATASETS), null_tokens=False)
    written = replace_tables(exports, _store(spark, store_dir), prefix)
    return spark.createDataFrame(written, "table_name string, rows bigint")


# ---------------------------------------------------------------- failure log

FAILURE_TABLE = "load_incidents"
# Beside the failed task, what an operator needs to act on a stopped gate.
INCIDENT_SCHEMA = ("incident_id bigint, job string, task string, run_at timestamp, "
                   "error_text string, dataset string, score int, bad_rows bigint, "
                   "broken_rules array<string>")


def log_failures(failures: DataFrame, store_dir: str, job: str, run_at: datetime) -> None:
    """Append one row per failed task to the incident table.

    ``failures`` has ``task, error_text`` and, for a dataset that a gate
    stopped, ``dataset, score, bad_rows, broken_rules``. The id is a hash of
    job, task and run time: logging a failure again gives the same id.
    A ``run_at`` without zone is UTC.
    """
    when = F.lit(run_at if run_at.tzinfo else run_at.replace(tzinfo=timezone.utc))
    known = failures.withColumns({"job": F.lit(job), "run_at": when}).withColumn(
        "incident_id", F.xxhash64("job", "task", "run_at"))
    fields = [part.strip().split(" ") for part in INCIDENT_SCHEMA.split(",")]
    append_table(known.select(*[
        (F.col(name) if name in known.columns else F.lit(None)).cast(kind).alias(name)
        for name, kind in fields]), store_dir, FAILURE_TABLE)


def logged_load(task: str, load: Callable[[], object], spark: SparkSession, store_dir: str,
                job: str, run_at: datetime) -> str | None:
    """Run ``load``; record a failure in the incident table and return its text."""
    try:
        load()
        return None
    except Exception as exc:
        log.exception("task %s failed", task)
        text = f"{type(exc).__name__}: {exc}"
        log_failures(spark.createDataFrame([(task, text)], "task string, error_text string"),
                     store_dir, job, run_at)
        return text


def gate_failure_log(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                     job: str = "daily_load", run_at: datetime | None = None,
                     threshold: float = THRESHOLD) -> DataFrame:
    """Log every dataset whose rule score fails the gate as a failed load task.

    The rows are derived in Spark from the scores and appended to the
    incident table, which is returned.
    """
    store = _store(spark, store_dir)
    scores = quality.rule_score(read_exports(spark, data_dir, list(ORDER_DATASETS) + [SYNTHETIC]))
    failed = scores.where(F.col("score") < threshold).select(
        F.concat(F.lit("load_"), "dataset").alias("task"),
        F.format_string("%s scored %d of 10, below the gate", "dataset", "score")
        .alias("error_text"),
        "dataset", "score", "bad_rows", F.col("issues").alias("broken_rules"))
    log_failures(failed, store, job, run_at or datetime.now(timezone.utc))
    if not table_exists(spark, store, FAILURE_TABLE):
        return spark.createDataFrame([], INCIDENT_SCHEMA)
    return read_stored(spark, store, FAILURE_TABLE)


# ---------------------------------------------------------------- daily application

TASKS = ("order_ingest", "weather_ingest", "synthetic_ingest", "quality_report")


def refresh_all(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                scorer: Scorer = None, job: str = "daily_load",
                run_at: datetime | None = None) -> DataFrame:
    """The daily application: three independent loads, then the quality report.

    The order load, the feed load and the contact load run concurrently and
    each runs whatever the others do; a failure is logged (job, task, run
    time, error text) to the failure log. The quality report over the stored tables runs only when
    all three succeeded, and is written as one headed CSV. Returns one row
    per task with its status.
    """
    from marketlens.plans.feed import feed_stream

    store = _store(spark, store_dir)
    when = run_at or datetime.now(timezone.utc)

    def orders_load() -> None:
        result = batch_ingest(spark, data_dir, store, scorer)
        failed = [r["dataset"] for r in result.collect() if r["status"] != "PASSED"]
        if failed:
            raise RuntimeError(f"quality gate stopped the load at {failed[0]}")

    def contacts_load() -> None:
        result = synthetic_ingest(spark, data_dir, store, scorer).collect()[0]
        if result["status"] != "PASSED":
            raise RuntimeError(f"quality gate refused the contact list (score {result['score']})")

    loads = {
        "order_ingest": orders_load,
        "weather_ingest": lambda: feed_stream(spark, data_dir, store),
        "synthetic_ingest": contacts_load,
    }
    def attempt(task: str) -> tuple[str, str | None]:
        try:
            loads[task]()
            return "success", None
        except Exception as exc:
            log.exception("task %s failed", task)
            return "failed", f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        outcomes = {task: pool.submit(attempt, task) for task in loads}
        status: dict[str, tuple[str, str | None]] = {t: f.result() for t, f in outcomes.items()}
    if all(s == "success" for s, _ in status.values()):
        try:
            contacts = (read_stored(spark, store, SYNTHETIC)
                        if table_exists(spark, store, SYNTHETIC) else None)
            customers = (read_stored(spark, store, "customers")
                         if table_exists(spark, store, "customers") else None)
            write_quality_report(spark, contacts, customers,
                                 stored_path(store, "data_quality_report"))
            status["quality_report"] = ("success", None)
        except Exception as exc:
            log.exception("task quality_report failed")
            status["quality_report"] = ("failed", f"{type(exc).__name__}: {exc}")
    else:
        status["quality_report"] = ("skipped", None)
    failures = [(t, msg) for t, (s, msg) in status.items() if s == "failed"]
    if failures:
        log_failures(spark.createDataFrame(failures, "task string, error_text string"),
                     store, job, when)
    return spark.createDataFrame([(t, *status[t]) for t in TASKS],
                                 "task_id string, status string, error_message string")
