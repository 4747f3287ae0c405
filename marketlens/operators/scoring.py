"""Asking an external model to score samples.

The model call is the one place where Python must run per row: one call per
dataset sample (or per partition-key sample). Prompts are built inside the
JVM; only the prompt text crosses into Python. Replies are returned with the
time they arrived and the error text of a failed call, and callers land them
in a table before any reuse, because a retried task would call again and a
model need not answer the same way twice.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = "dataset string, reply string, error_message string, received_at timestamp"
KEYED_REPLY_SCHEMA = ("dataset string, key string, reply string, error_message string, "
                      "received_at timestamp")

# What the rule scorer checks in each dataset, put as questions for a reader.
CHECKS = {
    "customers": "Is customer_state two capital letters? Are both ids 32 hexadecimal digits?",
    "orders": "Does order_status name a known step, and does no delivery precede its purchase?",
    "items": "Is each price above zero and no more than a household would pay?",
    "payments": "Is payment_value never below zero, and is a payment_type given?",
    "synthetic_customers": "Could a letter reach each email? Does any person occur twice?",
}
RECORDS_START = "-----\n"
REQUEST = """Dataset {dataset}, {n} rows, one JSON object each, follow the line of dashes.
{checks}
Take every row that fails a question, or lacks a value it needs, as bad. Start from 10 and take
off one point for each started hundredth of bad rows; 1 is the least. Loads need 7.
Return JSON alone, with the number under quality_score_1_to_10 and, under issues_found, a list
that names each column at fault and how it fails.
""" + RECORDS_START


def prompt_text(dataset: F.Column, count: F.Column, records: F.Column) -> F.Column:
    """The scoring request for one sample, built in the JVM."""
    checks = F.create_map(*[F.lit(x) for pair in CHECKS.items() for x in pair])
    text = F.lit(REQUEST)
    for name, value in (("dataset", dataset), ("n", count.cast("string")),
                        ("checks", F.coalesce(checks[dataset], F.lit("")))):
        text = F.replace(text, F.lit("{" + name + "}"), value)
    return F.concat(text, records)


def records_of(prompt: str) -> str:
    """The JSON records inside a scoring request, for models that take data apart."""
    return prompt.split(RECORDS_START, 1)[1]


def _caller(judge: Callable[[str], str], keyed: bool):
    def call(batches):
        for pdf in batches:
            replies, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    replies.append(judge(prompt))
                    errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = {"dataset": pdf["dataset"]}
            if keyed:
                out["key"] = pdf["key"]
            out.update({"reply": replies, "error_message": errors,
                        "received_at": pd.Timestamp.now(tz="UTC")})
            yield pd.DataFrame(out)
    return call


def model_score(samples: DataFrame, judge: Callable[[str], str],
                parallelism: int | None = None) -> DataFrame:
    """Call ``judge(prompt) -> reply`` once per sample row.

    ``samples`` has ``dataset, records, record_count`` and, for samples per
    key, ``key`` (see ``sampling.sample_records_json``). A call that raises
    gives a null reply and its error text, which the verdict parser reads
    as ``ERROR``. Samples are spread over ``parallelism`` tasks (default:
    the cluster's default parallelism) so that calls run side by side.
    """
    keyed = "key" in samples.columns
    ids = ["dataset", "key"] if keyed else ["dataset"]
    prompts = samples.select(*ids, prompt_text(F.col("dataset"), F.col("record_count"),
                                               F.col("records")).alias("prompt"))
    tasks = parallelism or samples.sparkSession.sparkContext.defaultParallelism
    return prompts.repartition(tasks, *ids).mapInPandas(
        _caller(judge, keyed), KEYED_REPLY_SCHEMA if keyed else REPLY_SCHEMA)
