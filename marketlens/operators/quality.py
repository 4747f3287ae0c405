"""Data-quality rules, scores and profiles over whole tables.

Every row is checked, not a sample. A row is *bad* when it is an excess copy
of an identical row or breaks any rule:

* ``missing_values``   - a required column is null;
* ``malformed_id``     - an id is not 32 lower-case hex digits (contact ids:
  a lower-case 8-4-4-4-12 UUID);
* ``unrealistic_price``- price at most 0 or over 100,000, or a negative
  freight or payment value;
* ``impossible_state`` - a state that is not two upper-case letters, an
  unknown order status, time text that is not a real
  ``YYYY-MM-DD HH:MM:SS``, or delivery before purchase;
* ``bad_email``        - an implausible contact email.

Rules other than ``missing_values`` skip nulls. Copies are counted by the key
of the export where it has one (``COPY_KEYS``), so only keys and rule flags
are shuffled. Customers and orders have none and are grouped by all columns:
the map-side partial aggregate collapses copies before the shuffle, and rule
flags are evaluated once per distinct row.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.email import is_valid_email, valid_email_sql
from marketlens.functions.text import TOKEN_LIST, is_missing, map_null_tokens, quoted
from marketlens.functions.timestamps import bad_full_time_sql, parse_timestamp_sql
from marketlens.schemas import (COPY_KEYS, EXPORT_SCHEMAS, ORDER_STATUSES, ORDER_TIME_COLUMNS,
                                REQUIRED_COLUMNS, SYNTHETIC)

RULES = ("duplicate", "missing_values", "malformed_id", "unrealistic_price",
         "impossible_state", "bad_email")

HEX_ID_PATTERN = r"^[0-9a-f]{32}\z"
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
STATE_PATTERN = r"^[A-Z]{2}\z"
MAX_PRICE = 100000

# Id columns per dataset, checked by the malformed_id rule.
ID_COLUMNS = {
    "customers": ["customer_id", "customer_unique_id"],
    "orders": ["order_id", "customer_id"],
    "items": ["order_id", "product_id", "seller_id"],
    "payments": ["order_id"],
    SYNTHETIC: ["customer_id"],
}

# Order times that may legitimately be empty (the step has not happened).
OPTIONAL_COLUMNS = {"orders": ["order_approved_at", "order_delivered_carrier_date",
                               "order_delivered_customer_date",
                               "order_estimated_delivery_date"]}

_COPIES = "_copies"


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


def _missing_counts(df: DataFrame) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [F.count_if(is_missing(c, isinstance(types[c], T.StringType))).alias(c)
            for c in df.columns]


def required_columns(dataset: str, df: DataFrame) -> list[str]:
    base = [f.name for f in EXPORT_SCHEMAS[dataset].fields]
    optional = set(OPTIONAL_COLUMNS.get(dataset, []))
    return [c for c in base if c in df.columns and c not in optional]


def rule_flag_sql(dataset: str, df: DataFrame) -> dict[str, str]:
    """SQL text of each rule (all but duplicate) for ``dataset``; never null.

    Works on landed text and on cleaned frames: time columns that are
    already parsed skip the text-shape check. Written as SQL so that the
    whole rule set is parsed once per rule on the JVM side.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def text(name: str) -> bool:
        return isinstance(types[name], T.StringType)

    def as_time(name: str) -> str:
        return f"({parse_timestamp_sql(quoted(name))})" if text(name) else quoted(name)

    parts: dict[str, list[str]] = {r: [] for r in RULES if r != "duplicate"}
    for c in required_columns(dataset, df):
        q = quoted(c)
        parts["missing_values"].append(f"{q} IS NULL OR {q} IN {TOKEN_LIST}" if text(c)
                                       else f"{q} IS NULL")
    pattern = UUID_PATTERN if dataset == SYNTHETIC else HEX_ID_PATTERN
    parts["malformed_id"] = [f"coalesce(NOT ({quoted(c)} RLIKE r'{pattern}'), false)"
                             for c in ID_COLUMNS[dataset] if c in types]
    if dataset == "items":
        parts["unrealistic_price"] = [
            f"coalesce(price <= 0 OR price > {MAX_PRICE}, false)",
            "coalesce(freight_value < 0, false)"]
    if dataset == "payments":
        parts["unrealistic_price"] = ["coalesce(payment_value < 0, false)"]
    states = parts["impossible_state"]
    if dataset == "customers":
        states.append(f"coalesce(NOT (customer_state RLIKE r'{STATE_PATTERN}'), false)")
    if dataset == "orders":
        statuses = ", ".join(f"'{x}'" for x in ORDER_STATUSES)
        states.append(f"coalesce(NOT (order_status IN ({statuses})), false)")
        if {"order_delivered_customer_date", "order_purchase_timestamp"} <= set(types):
            states.append(f"coalesce({as_time('order_delivered_customer_date')} "
                          f"< {as_time('order_purchase_timestamp')}, false)")
    time_cols = ORDER_TIME_COLUMNS if dataset == "orders" else (
        ["shipping_limit_date"] if dataset == "items" else [])
    for c in time_cols:
        if c in types and text(c):
            states.append(bad_full_time_sql(quoted(c)))
    if dataset == SYNTHETIC:
        parts["bad_email"] = [f"(email IS NOT NULL AND NOT {valid_email_sql('email')})"]
    return {rule: " OR ".join(f"({p})" for p in items) if items else "false"
            for rule, items in parts.items()}


def rule_flags(dataset: str, df: DataFrame) -> dict[str, Column]:
    """Non-null boolean rule columns for ``dataset`` (all rules but duplicate)."""
    return {rule: F.expr(sql) for rule, sql in rule_flag_sql(dataset, df).items()}


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COPIES))


def fingerprint_sql(columns: list[str], seed: int) -> str:
    """SQL: a 64-bit hash of the whole row, with a null marker beside each value.

    The markers matter: the hash skips null inputs, so without them
    ``('x', null)`` and ``(null, 'x')`` would hash alike.
    """
    parts = []
    for c in columns:
        q = quoted(c)
        parts += [q, f"{q} IS NULL"]
    return f"xxhash64({seed}, {', '.join(parts)})"


def _fingerprint_groups(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Copy counts and rule flags per 128-bit row fingerprint.

    Only two longs and the flags go through the shuffle instead of whole
    rows. Equal rows have equal fingerprints and equal flags; two different
    rows share a fingerprint with probability about N^2 / 2^129 for N rows
    (about 1e-15 for a trillion rows).
    """
    cols = list(df.columns)
    marked = df.selectExpr(f"{fingerprint_sql(cols, 1)} AS _h1",
                           f"{fingerprint_sql(cols, 2)} AS _h2",
                           *[f"{sql} AS {rule}" for rule, sql in flags.items()])
    return marked.groupBy("_h1", "_h2").agg(
        F.count(F.lit(1)).alias(_COPIES), *[F.bool_or(rule).alias(rule) for rule in flags])


def _keyed_groups(df: DataFrame, key: list[str], flags: dict[str, str]) -> DataFrame:
    """Copy counts and rule flags per key, for rows whose key tells copies."""
    marked = df.selectExpr(*[quoted(c) for c in key],
                           *[f"{sql} AS {rule}" for rule, sql in flags.items()])
    return marked.groupBy(*key).agg(
        F.count(F.lit(1)).alias(_COPIES), *[F.bool_or(rule).alias(rule) for rule in flags])


def _copy_groups(dataset: str, df: DataFrame, fingerprint: bool = False) -> DataFrame:
    """The number of copies of each distinct row."""
    if dataset in COPY_KEYS:
        return _keyed_groups(df, COPY_KEYS[dataset], {})
    return _fingerprint_groups(df, {}) if fingerprint else distinct_rows(df)


def _rule_groups(dataset: str, df: DataFrame, fingerprint: bool = False,
                 distinct: bool = False) -> DataFrame:
    """``dataset, _copies`` and one flag per rule for each distinct row (or
    fingerprint) of ``df``; rules that do not apply to the dataset are false."""
    flags = rule_flag_sql(dataset, df)
    if distinct:
        groups = df.selectExpr(f"1 AS {_COPIES}",
                               *[f"{sql} AS {rule}" for rule, sql in flags.items()])
    elif dataset in COPY_KEYS:
        groups = _keyed_groups(df, COPY_KEYS[dataset], flags)
    elif fingerprint:
        groups = _fingerprint_groups(df, flags)
    else:
        groups = distinct_rows(df).selectExpr(
            _COPIES, *[f"{sql} AS {rule}" for rule, sql in flags.items()])
    return groups.select(F.lit(dataset).alias("dataset"), _COPIES,
                         *[F.col(rule) for rule in RULES if rule != "duplicate"])


def _totals(groups: DataFrame, *more: Column) -> DataFrame:
    """Per dataset: rows, distinct_rows, bad_rows, one count per rule and ``more``."""
    rules = [r for r in RULES if r != "duplicate"]
    broken = " OR ".join(rules)
    return groups.groupBy("dataset").agg(
        F.expr(f"coalesce(sum({_COPIES}), 0)").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.expr(f"coalesce(sum(CASE WHEN {broken} THEN {_COPIES} ELSE {_COPIES} - 1 END), 0)")
        .alias("bad_rows"),
        F.expr(f"coalesce(sum({_COPIES} - 1), 0)").alias("duplicate"),
        *[F.expr(f"coalesce(sum(CASE WHEN {rule} THEN {_COPIES} ELSE 0 END), 0)").alias(rule)
          for rule in rules], *more)


def contact_totals(contacts: DataFrame) -> DataFrame:
    """Rule totals, score and issues of a contact list, with its ``invalid_emails``.

    The rules read CSV null tokens as missing; ``invalid_emails`` counts emails
    as they stand. An empty list gives no row.
    """
    marked = map_null_tokens(contacts.withColumn("_invalid", ~is_valid_email(F.col("email"))))
    groups = _keyed_groups(marked, COPY_KEYS[SYNTHETIC],
                           {**rule_flag_sql(SYNTHETIC, marked), "_invalid": "_invalid"})
    invalid = F.sum(F.when(F.col("_invalid"), F.col(_COPIES)).otherwise(0))
    return scored(_totals(groups.withColumn("dataset", F.lit(SYNTHETIC)),
                          invalid.alias("invalid_emails")))


def rule_totals(dataset: str, df: DataFrame, fingerprint: bool = False,
                distinct: bool = False) -> DataFrame:
    """One row: dataset, rows, distinct_rows, bad_rows and one count per rule.

    ``fingerprint`` finds copies by a 128-bit row fingerprint instead of
    grouping whole rows (see ``_fingerprint_groups``): much less shuffle for
    wide tables, exact unless two different rows collide. ``distinct``
    declares that ``df`` has no repeated rows (it was just deduplicated), so
    no grouping is needed at all. An empty table gives no row.
    """
    return _totals(_rule_groups(dataset, df, fingerprint, distinct))


def _dataset_names(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset name, so that empty datasets still get a row."""
    spark = next(iter(datasets.values())).sparkSession
    return spark.createDataFrame([(name,) for name in datasets], "dataset string")


def rule_totals_all(datasets: dict[str, DataFrame], fingerprint: bool = False,
                    distinct: Collection[str] = ()) -> DataFrame:
    """``rule_totals`` of several datasets with a single final aggregation.

    The copy-counted rows of all datasets are unioned and summed by dataset
    in one shuffle, instead of one single-partition merge per dataset.
    Datasets with no rows are reported with zero counts. ``distinct`` names
    the datasets without repeated rows, which need no grouping.
    """
    groups = _union([_rule_groups(name, df, fingerprint, name in distinct)
                     for name, df in datasets.items()])
    totals = _totals(groups)
    present = _dataset_names(datasets)
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ["rows", "distinct_rows", "bad_rows", *RULES]]
    return present.join(totals, "dataset", "left").select("dataset", *zero)


def score_column(bad: Column, rows: Column) -> Column:
    """``max(1, 10 - ceil(100 * bad / rows))`` in exact integer arithmetic; null if empty."""
    rounded_up = F.call_function("div", bad * 100 + rows - 1, rows)
    return F.when(rows > 0, F.greatest(F.lit(1), F.lit(10) - rounded_up).cast("int"))


def issues_column() -> Column:
    """Sorted names of the rules broken at least once."""
    named = F.array(*[F.when(F.col(rule) > 0, F.lit(rule)) for rule in RULES])
    return F.array_sort(F.filter(named, lambda x: x.isNotNull()))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def scored(totals: DataFrame) -> DataFrame:
    """Add ``score`` and ``issues`` to rule totals."""
    return totals.withColumns({
        "score": score_column(F.col("bad_rows"), F.col("rows")),
        "issues": issues_column(),
    })


def rule_score(datasets: dict[str, DataFrame], fingerprint: bool = False) -> DataFrame:
    """Per dataset: rows, bad_rows, a 1-10 score (null when empty) and issues."""
    totals = rule_totals_all(datasets, fingerprint)
    return scored(totals).select("dataset", "rows", "bad_rows", "score", "issues")


def rule_violation_counts(datasets: dict[str, DataFrame],
                          fingerprint: bool = False) -> DataFrame:
    """Per dataset and broken rule: the rows breaking it (excess copies for duplicate)."""
    totals = rule_totals_all(datasets, fingerprint)
    long = totals.unpivot("dataset", list(RULES), "rule", "violating_rows")
    return long.where(F.col("violating_rows") > 0).orderBy("dataset", "rule")


def sample_fraction(rows: int, max_error: float = 0.002, z: float = 2.8) -> float:
    """Bernoulli sampling fraction for a bad-rate estimate within ``max_error``.

    Worst case p = 0.5; with finite-population correction the estimator's
    variance is (1 - f) p (1 - p) / (f N), so f = n0 / (n0 + N) with
    n0 = z^2 / (4 max_error^2). z = 2.8 leaves margin over the 99% quantile.
    """
    if rows <= 0:
        return 1.0
    n0 = z * z / (4.0 * max_error * max_error)
    return min(1.0, n0 / (n0 + rows))


def sampled_rule_score(spark: SparkSession, datasets: dict[str, DataFrame],
                       max_error: float = 0.002, seed: int = 17) -> DataFrame:
    """Per dataset: exact rows and the share of rule-breaking rows, estimated.

    One job counts the rows of every dataset; the fractions follow from the
    counts, and a second job evaluates the rules on the Bernoulli samples
    only. Duplicates are not judged, as a sample cannot see them.
    """
    counted = _union([df.select(F.lit(name).alias("dataset")) for name, df in datasets.items()])
    rows = {name: 0 for name in datasets}
    rows.update({r["dataset"]: int(r["count"])
                 for r in counted.groupBy("dataset").count().collect()})
    parts = []
    for name, df in datasets.items():
        bad = _any(list(rule_flags(name, df).values()))
        fraction = sample_fraction(rows[name], max_error)
        sample = df if fraction >= 1.0 else df.sample(False, fraction, seed)
        parts.append(sample.select(F.lit(name).alias("dataset"), bad.cast("double").alias("bad")))
    estimates = _union(parts).groupBy("dataset").agg(F.avg("bad").alias("bad_rate_estimate"))
    row_counts = spark.createDataFrame(list(rows.items()), "dataset string, rows bigint")
    return row_counts.join(estimates, "dataset", "left").select(
        "dataset", "rows", "bad_rate_estimate")


def duplicate_profile(datasets: dict[str, DataFrame], fingerprint: bool = False) -> DataFrame:
    """Per dataset: rows, distinct rows and excess copies (see ``rule_totals``
    for ``fingerprint``)."""
    groups = _union([
        _copy_groups(name, df, fingerprint).select(F.lit(name).alias("dataset"), _COPIES)
        for name, df in datasets.items()])
    totals = groups.groupBy("dataset").agg(F.sum(_COPIES).alias("rows"),
                                           F.count(F.lit(1)).alias("distinct_rows"))
    present = _dataset_names(datasets)
    return (present.join(totals, "dataset", "left")
            .select("dataset",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long")
                    .alias("distinct_rows"))
            .withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows")))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows and missing values (nulls or tokens).

    Each table is one global aggregate with a count per column, then turned
    into rows; no shuffle beyond the single-row merge.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *_missing_counts(df))
        parts.append(counts.unpivot("_rows", df.columns, "column_name", "null_count")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("_rows").alias("rows"), "null_count"))
    return _union(parts)


def schema_check(spark: SparkSession, columns: dict[str, list[str]]) -> DataFrame:
    """Per dataset: the required columns it lacks, in contract order, and a status.

    Takes column lists (from file footers), so no row is read.
    """
    rows = []
    for dataset, present in columns.items():
        missing = [c for c in REQUIRED_COLUMNS[dataset] if c not in present]
        rows.append((dataset, missing, "OK" if not missing else "SCHEMA ERROR"))
    return spark.createDataFrame(
        rows, "dataset string, missing_columns array<string>, status string")


def email_validity(contacts: DataFrame) -> DataFrame:
    """Each contact row with its email and whether the email is plausible."""
    return contacts.select("customer_id", "email",
                           is_valid_email(F.col("email")).alias("valid"))


def invalid_email_count(contacts: DataFrame) -> DataFrame:
    return contacts.agg(F.count_if(~is_valid_email(F.col("email"))).alias("invalid_emails"))


_REPORT_SCHEMA = ("dataset string, total_rows bigint, duplicate_rows bigint, "
                  "invalid_emails bigint, null_states bigint")


def quality_report(contacts: DataFrame | None, customers: DataFrame | None) -> DataFrame | None:
    """Side-by-side report of the contact list and the customer export.

    Contacts report invalid emails; customers report missing states. An
    absent table gives no row; with both absent the result is ``None``.
    ``customers`` is expected with CSV null tokens already mapped to null.
    """
    parts = []
    if contacts is not None:
        g = _keyed_groups(contacts.withColumn("_invalid", ~is_valid_email(F.col("email"))),
                          COPY_KEYS[SYNTHETIC], {"_invalid": "_invalid"})
        parts.append(g.agg(
            F.lit(SYNTHETIC).alias("dataset"),
            F.coalesce(F.sum(_COPIES), F.lit(0)).alias("total_rows"),
            (F.coalesce(F.sum(_COPIES), F.lit(0)) - F.count(F.lit(1))).alias("duplicate_rows"),
            F.coalesce(F.sum(F.when(F.col("_invalid"), F.col(_COPIES)).otherwise(0)),
                       F.lit(0)).alias("invalid_emails"),
            F.lit(None).cast("bigint").alias("null_states")))
    if customers is not None:
        g = distinct_rows(customers)
        parts.append(g.agg(
            F.lit("customers").alias("dataset"),
            F.coalesce(F.sum(_COPIES), F.lit(0)).alias("total_rows"),
            (F.coalesce(F.sum(_COPIES), F.lit(0)) - F.count(F.lit(1))).alias("duplicate_rows"),
            F.lit(None).cast("bigint").alias("invalid_emails"),
            F.coalesce(F.sum(F.when(F.col("customer_state").isNull(), F.col(_COPIES))
                             .otherwise(0)), F.lit(0)).alias("null_states")))
    if not parts:
        return None
    return _union(parts).select(*[c.split()[0] for c in _REPORT_SCHEMA.split(", ")])
