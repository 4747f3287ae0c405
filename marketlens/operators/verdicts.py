"""Model verdicts: parsing, gating and labelling, and the upload validation log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.verdicts import issues_label, parsed_reply, score_label

THRESHOLD = 7.0


def parse_verdict(replies: DataFrame) -> DataFrame:
    """``reply_id, dataset, status, score, issues`` for each landed reply.

    A null reply (the call failed) and a reply that is not a JSON object are
    ``ERROR``; a JSON object without a score is ``OK`` and unscored.
    """
    v = parsed_reply(F.col("reply"))
    return replies.select("reply_id", "dataset", v["status"].alias("status"),
                          v["score"].alias("score"), v["issues"].alias("issues"))


def gate_columns(status, score, threshold: float = THRESHOLD):
    """(batch_pass, upload_pass): unscored passes a batch load but fails an upload."""
    ok = status == "OK"
    batch = ok & (score.isNull() | (score >= threshold))
    upload = ok & F.coalesce(score >= threshold, F.lit(False))
    return F.coalesce(batch, F.lit(False)), F.coalesce(upload, F.lit(False))


def quality_gate(verdicts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Both gate decisions for each parsed verdict."""
    batch, upload = gate_columns(F.col("status"), F.col("score"), threshold)
    return verdicts.select("reply_id", "dataset", "status", "score",
                           batch.alias("batch_pass"), upload.alias("upload_pass"))


def verdict_labels(verdicts: DataFrame) -> DataFrame:
    """``7/10``-style score labels and comma-joined issue labels."""
    return verdicts.select("reply_id",
                           score_label(F.col("score")).alias("score_label"),
                           issues_label(F.col("issues")).alias("issues_label"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """The newest reply per dataset (by receipt time, then reply id)."""
    return replies.groupBy("dataset").agg(
        F.max_by(F.col("reply"), F.struct("received_at", "reply_id")).alias("reply"))


def validation_log(profiles: DataFrame, replies: DataFrame,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Per dataset: rows after dedupe, duplicates removed, latest verdict and status.

    ``profiles`` holds ``dataset, rows, distinct_rows`` (see
    ``quality.duplicate_profile``). A dataset without a reply is unscored and
    fails, as an upload requires a score.
    """
    latest = latest_replies(replies)
    v = parsed_reply(F.col("reply"))
    verdicts = latest.select("dataset", v["status"].alias("v_status"),
                             v["score"].alias("score"), v["issues"].alias("issues"))
    _, upload = gate_columns(F.col("v_status"), F.col("score"), threshold)
    return (profiles.join(verdicts, "dataset", "left")
            .select("dataset",
                    F.col("distinct_rows").alias("rows"),
                    (F.col("rows") - F.col("distinct_rows")).alias("duplicates_removed"),
                    score_label(F.col("score")).alias("score_label"),
                    F.when(upload, F.lit("PASSED")).otherwise(F.lit("FAILED")).alias("status"),
                    issues_label(F.col("issues")).alias("issues_label")))
