"""Views that join code submissions with their token attributions: the
per-submission summary and the highlighted HTML code view."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.plans.attribution import (METHODS, SHORT, band_of, color_of, importance_bands, normalized_scores,
                                        token_importance, top_tokens)
from vulnlake.session import materialize
from vulnlake.sources.intake import validate_submissions
from vulnlake.sources.tables import read_table
from vulnlake.workers import ship_package

SPAN_STYLE = "color: white; font-weight: bold; padding: 2px 4px; border-radius: 2px;"


def highlight_code(submissions: DataFrame, tokens: DataFrame) -> DataFrame:
    """HTML view of each accepted submission that has important tokens.

    ``tokens`` are token-importance rows (with ``first_pos``). The code is
    HTML-escaped; then, for each banded token in order of its
    first position, every case-insensitive whole-word match (Unicode word
    boundaries) is wrapped in a span with the band colour. Replacements run
    one after another on the running text, so a later token may match
    earlier markup. Tokens recur in most submissions, so each task compiles the
    pattern of a token once.
    """
    ship_package(submissions.sparkSession)
    bands = tokens.select("request_id", "token", "first_pos",
                          color_of(band_of(F.col("importance"))).alias("color"))
    marks = (bands.groupBy("request_id")
             .agg(F.array_sort(F.collect_list(F.struct("first_pos", "token", "color"))).alias("marks")))
    code = submissions.filter(F.col("status") == "accepted").select("request_id", "code")

    def highlight(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = []
            for text, row in zip(batch["code"].to_pylist(), batch["marks"].to_pylist()):
                text = html.escape(text)
                for mark in row:
                    # Only ASCII letters have a single other case.
                    if mark["token"] in text.lower() or not text.isascii():
                        text = whole_word(mark["token"]).sub(span(mark["token"], mark["color"]), text)
                views.append(text)
            yield pa.RecordBatch.from_arrays([batch["request_id"], pa.array(views, pa.string())], names=["request_id", "html"])

    return code.join(marks, "request_id").select("request_id", "code", "marks").mapInArrow(highlight, "request_id long, html string")


@lru_cache(maxsize=100_000)
def whole_word(token: str) -> re.Pattern:
    return re.compile(rf"\b{re.escape(token)}\b", re.IGNORECASE)


@lru_cache(maxsize=100_000)
def span(token: str, color: str) -> str:
    """The marked token, as a replacement text."""
    return (f'<span style="background-color: #{color}; {SPAN_STYLE}">{html.escape(token.lower())}</span>').replace("\\", r"\\")


def attribution_summary(scores: DataFrame, submissions: DataFrame) -> DataFrame:
    """One row per attributed submission: accepted code size, distinct
    positions, count and mean of important tokens, and the rank-1 token and
    score of each method."""
    base = scores.groupBy("request_id").agg(F.count_distinct("pos").cast("int").alias("token_count"))
    imp = (token_importance(scores).groupBy("request_id")
           .agg(F.count(F.lit(1)).alias("important_tokens"),
                F.avg("importance").alias("mean_importance")))
    firsts = (top_tokens(scores, 1).groupBy("request_id").agg(*[
        F.max(F.when(F.col("method") == m, F.struct("token", "score"))).alias(SHORT[m]) for m in METHODS]))
    code = (submissions.filter(F.col("status") == "accepted")
            .select("request_id", F.col("code_chars").cast("int")))
    out = (base.join(code, "request_id", "left").join(imp, "request_id", "left")
           .join(firsts, "request_id", "left"))
    return out.select(
        "request_id", "code_chars", "token_count",
        F.coalesce(F.col("important_tokens"), F.lit(0)).cast("bigint").alias("important_tokens"),
        "mean_importance",
        *[c for m in METHODS for c in (F.col(f"{SHORT[m]}.token").alias(f"top_token_{SHORT[m]}"),
                                       F.col(f"{SHORT[m]}.score").alias(f"top_score_{SHORT[m]}"))])


def highlight_code_query(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = read_table(spark, base_dir, "token_attributions")
    subs = validate_submissions(read_table(spark, base_dir, "intake_requests"))
    return highlight_code(subs, token_importance(scores))


def attribution_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = read_table(spark, base_dir, "token_attributions")
    subs = validate_submissions(read_table(spark, base_dir, "intake_requests"))
    return attribution_summary(scores, subs)


def attribution_drift(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Week-by-week profile of each attribution method, to spot a model or
    tokeniser change: per UTC week (Monday start) of the submission's
    arrival and method, the number of attributed submissions, their mean
    and median per-submission mean normalised score, the share of positions
    in the top score bin (normalised score of 0.95 or more), and the mean
    series length.

    Positions are first folded per (submission, method) on the request
    partitioning of the normalised scores; only those small per-submission
    rows are joined with the arrival times and grouped by week."""
    norm = normalized_scores(scores)
    per_sub = (norm.groupBy("request_id", "method")
               .agg(F.avg("norm_score").alias("_mean"), F.count(F.lit(1)).alias("_n"),
                    F.count(F.when(F.col("norm_score") >= 0.95, 1)).alias("_top")))
    arrivals = requests.select("request_id", F.to_date(F.date_trunc("week", "received_at")).alias("week_start"))
    rows = per_sub.join(arrivals, "request_id", "inner")
    return (rows.groupBy("week_start", "method")
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.avg("_mean").alias("mean_norm_score"),
                 F.percentile_approx("_mean", 0.5, 10000).alias("median_norm_score"),
                 (F.sum("_top") / F.sum("_n")).alias("top_bin_share"),
                 F.avg("_n").alias("mean_positions")))


def attribution_drift_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribution_drift(read_table(spark, base_dir, "token_attributions"),
                             read_table(spark, base_dir, "intake_requests"))


def recurring_risk_tokens(requests: DataFrame, scores: DataFrame, least: int = 2) -> DataFrame:
    """Tokens that are critical in at least ``least`` different pieces of code of
    a workspace: in how many and what share of its pieces, on how many machines,
    and when they were seen. A retry that sends the same code doesn't count again."""
    accepted = validate_submissions(requests).where("status = 'accepted'").select(
        "request_id", F.btrim(F.btrim("workspace_id", F.lit(" ")), F.lit("/")).alias("workspace"), F.sha2("code", 256).alias("piece"),
        "machine_id", "received_at")
    banded = materialize(importance_bands(token_importance(scores)).join(accepted, "request_id"), "banded-tokens")
    pieces = banded.groupBy("workspace").agg(F.count_distinct("piece").alias("_pieces"))
    found = banded.where("band = 'critical'").groupBy("workspace", "token").agg(
        F.count_distinct("piece").alias("codes"), F.count_distinct("machine_id").alias("machines"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))
    return found.where(F.col("codes") >= least).join(pieces, "workspace").select(
        "workspace", "token", "codes", (F.col("codes") / F.col("_pieces")).alias("code_share"), "machines", "first_seen", "last_seen")


def recurring_risk_tokens_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return recurring_risk_tokens(read_table(spark, base_dir, "intake_requests"), read_table(spark, base_dir, "token_attributions"))
