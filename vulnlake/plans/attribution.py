"""Token-attribution analytics over per-token scores of code submissions.

Input rows are ``(request_id, method, pos, token, score)`` with methods
``saliency``, ``integrated_gradients`` and ``attention``. Every statistic is
per submission, so all plans here first hash-partition the rows by
``request_id``; the later windows and aggregates keyed by ``request_id``
plus other columns reuse that partitioning instead of shuffling again. A
submission holds at most a few hundred positions per method, so no task
ever holds more than one bounded group per key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.operators.stats import correlation_p_value, pearson
from vulnlake.sources.tables import read_table

SALIENCY = "saliency"
IG = "integrated_gradients"
ATTENTION = "attention"
METHODS = [SALIENCY, IG, ATTENTION]
SHORT = {SALIENCY: "saliency", IG: "ig", ATTENTION: "attn"}

# Tokens that mark sequence boundaries or padding, never shown as important.
SPECIAL_TOKENS = ["[CLS]", "[SEP]", "<s>", "</s>", "[PAD]", ""]
# Marker of a word-piece continuation, removed from cleaned tokens.
SUBWORD_MARKERS = ["##"]

# Importance bands: lower bounds (exclusive) and display colours.
BANDS = [("critical", 0.4, "ff6b6b"), ("medium", 0.25, "ffa94d"), ("low", None, "51cf66")]


def by_submission(scores: DataFrame) -> DataFrame:
    """Hash-partition attribution rows by submission once for all later steps."""
    return scores.select("request_id", "method", "pos", "token", "score").repartition("request_id")


def normalized_scores(scores: DataFrame) -> DataFrame:
    """Min-max normalise each (submission, method) series; a constant series is all 1.0."""
    w = Window.partitionBy("request_id", "method")
    lo, hi = F.min("score").over(w), F.max("score").over(w)
    norm = F.when(hi == lo, F.lit(1.0)).otherwise((F.col("score") - lo) / (hi - lo))
    return by_submission(scores).select("request_id", "method", "pos", "token",
                                        norm.alias("norm_score"))


def top_tokens(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest raw scores per (submission, method), ties by position."""
    w = Window.partitionBy("request_id", "method").orderBy(F.col("score").desc(), F.col("pos").asc())
    return (by_submission(scores).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("request_id", "method", "rank", "pos", "token", "score"))


def clean_token(token, markers=SUBWORD_MARKERS):
    """Lower-cased token with every subword marker removed."""
    out = token
    for marker in markers:
        out = F.replace(out, F.lit(marker), F.lit(""))
    return F.lower(out)


def token_importance(scores: DataFrame, markers=SUBWORD_MARKERS, special=SPECIAL_TOKENS) -> DataFrame:
    """Combined importance per distinct cleaned token of a submission.

    The mean of the normalised integrated-gradients and attention scores at
    each position both cover is divided by its maximum over the submission
    (special tokens included); special tokens and cleaned tokens shorter
    than two characters are then dropped, and each cleaned token keeps its
    greatest importance and its first position. ``markers`` are the
    subword markers to strip (``##`` for word-piece vocabularies; pass
    others for other tokenisers) and ``special`` the boundary tokens.
    """
    norm = normalized_scores(scores).filter(F.col("method").isin(IG, ATTENTION))
    per_pos = (norm.groupBy("request_id", "pos")
               .agg(F.max(F.when(F.col("method") == IG, F.col("norm_score"))).alias("ig"),
                    F.max(F.when(F.col("method") == ATTENTION, F.col("norm_score"))).alias("attn"),
                    F.max(F.when(F.col("method") == IG, F.col("token"))).alias("token"))
               .filter(F.col("ig").isNotNull() & F.col("attn").isNotNull())
               .withColumn("avg", (F.col("ig") + F.col("attn")) / 2.0))
    m = F.max("avg").over(Window.partitionBy("request_id"))
    imp = per_pos.withColumn("importance", F.when(m == 0, F.lit(0.0)).otherwise(F.col("avg") / m))
    kept = (imp.filter(~F.trim(F.col("token")).isin(*special))
            .withColumn("clean", clean_token(F.col("token"), markers))
            .filter(F.char_length("clean") >= 2))
    return (kept.groupBy("request_id", F.col("clean").alias("token"))
            .agg(F.max("importance").alias("importance"), F.min("pos").alias("first_pos"))
            .select("request_id", "token", "importance", F.col("first_pos").cast("int")))


def snippet_importance(tokens: list[str], ig: np.ndarray, attention: np.ndarray, markers=SUBWORD_MARKERS,
                       special=SPECIAL_TOKENS) -> list[tuple[str, float, int]]:
    """:func:`token_importance` of one submission whose scores are at hand:
    token, importance and first position."""

    def normalized(scores: np.ndarray) -> np.ndarray:
        low, high = scores.min(), scores.max()
        return np.ones(len(scores)) if high == low else (scores - low) / (high - low)

    mean = (normalized(ig) + normalized(attention)) / 2.0
    found: dict[str, tuple[float, int]] = {}
    for pos, (token, importance) in enumerate(zip(tokens, (mean / (mean.max() or 1.0)).tolist())):
        if token.strip(" ") in special:
            continue
        for marker in markers:
            token = token.replace(marker, "")
        token = token.lower()
        if len(token) >= 2:
            best, first = found.get(token, (importance, pos))
            found[token] = max(best, importance), first
    return [(token, importance, first) for token, (importance, first) in found.items()]


def band_of(importance):
    expr = None
    for name, lower, _ in BANDS:
        if lower is None:
            expr = expr.otherwise(F.lit(name))
        else:
            cond = importance > F.lit(lower)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def color_of(band):
    expr = None
    for name, _, color in BANDS:
        expr = F.when(band == name, F.lit(color)) if expr is None else expr.when(band == name, F.lit(color))
    return expr


def importance_bands(tokens: DataFrame, *more: str) -> DataFrame:
    """Band each important token (critical above 0.4, medium above 0.25, else
    low) with its display colour; ``more`` names further columns to keep."""
    banded = tokens.withColumn("band", band_of(F.col("importance")))
    return banded.select("request_id", "token", "importance", "band",
                         color_of(F.col("band")).alias("color"), *more)


def score_histogram(scores: DataFrame, bins: int = 20) -> DataFrame:
    """Positions per equal-width bin of normalised score, per submission and method."""
    b = F.least(F.floor(F.col("norm_score") * bins) + 1, F.lit(bins)).cast("int")
    return (normalized_scores(scores).withColumn("bin", b)
            .groupBy("request_id", "method", "bin").agg(F.count(F.lit(1)).alias("tokens"))
            .select("request_id", "method", "bin",
                    ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"), "tokens"))


def top_token_overlap(scores: DataFrame, k: int = 5) -> DataFrame:
    """Distinct top-``k`` tokens shared by each pair of methods and by all three."""
    top = top_tokens(scores, k)
    sets = (top.groupBy("request_id")
            .agg(F.count_distinct("method").alias("_methods"),
                 *[F.collect_set(F.when(F.col("method") == m, F.col("token"))).alias(SHORT[m])
                   for m in METHODS])
            .filter(F.col("_methods") == len(METHODS)))
    both = lambda a, b: F.array_intersect(F.col(a), F.col(b))
    shared = F.array_intersect(both("saliency", "ig"), F.col("attn"))
    return sets.select(
        "request_id",
        F.size(both("saliency", "ig")).alias("sal_ig"),
        F.size(both("saliency", "attn")).alias("sal_attn"),
        F.size(both("ig", "attn")).alias("ig_attn"),
        F.size(shared).alias("all_three"),
        F.array_sort(shared).alias("shared_tokens"))


def method_agreement(scores: DataFrame) -> DataFrame:
    """Pearson and Spearman agreement of the three methods per submission.

    Over positions common to all three methods (more than two needed), each
    pair gets Pearson on raw scores and Spearman as Pearson on average
    ranks, each with a two-sided Student-t p-value. ``mean_spearman`` grades
    the agreement (high above 0.7, medium above 0.5, else low).
    """
    s = by_submission(scores)
    wide = (s.groupBy("request_id", "pos")
            .agg(*[F.max(F.when(F.col("method") == m, F.col("score"))).alias(SHORT[m]) for m in METHODS])
            .filter(F.col("saliency").isNotNull() & F.col("ig").isNotNull() & F.col("attn").isNotNull()))
    for m in METHODS:
        c = SHORT[m]
        lower = F.rank().over(Window.partitionBy("request_id").orderBy(c))
        ties = F.count(F.lit(1)).over(Window.partitionBy("request_id", c))
        wide = wide.withColumn(f"r_{c}", lower + (ties - 1) / 2.0)
    pairs = [(SALIENCY, IG), (SALIENCY, ATTENTION), (IG, ATTENTION)]
    stats = wide.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[pearson(SHORT[a], SHORT[b]).alias(f"p_{SHORT[a]}_{SHORT[b]}") for a, b in pairs],
        *[pearson(f"r_{SHORT[a]}", f"r_{SHORT[b]}").alias(f"s_{SHORT[a]}_{SHORT[b]}") for a, b in pairs],
    ).filter(F.col("n") > 2)
    mean_sp = sum(F.col(f"s_{SHORT[a]}_{SHORT[b]}") for a, b in pairs) / 3.0
    stats = stats.withColumn("mean_spearman", mean_sp)
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("method_a"), F.lit(b).alias("method_b"),
                 F.col(f"p_{SHORT[a]}_{SHORT[b]}").alias("pearson"),
                 F.col(f"s_{SHORT[a]}_{SHORT[b]}").alias("spearman"))
        for a, b in pairs]))
    long = stats.select("request_id", "n", "mean_spearman", rows.alias("r")).select(
        "request_id", "n", "mean_spearman", "r.*")
    grade = (F.when(F.col("mean_spearman").isNull(), F.lit(None).cast("string"))
             .when(F.col("mean_spearman") > 0.7, F.lit("high"))
             .when(F.col("mean_spearman") > 0.5, F.lit("medium"))
             .otherwise(F.lit("low")))
    return long.select(
        "request_id", "method_a", "method_b",
        "pearson", correlation_p_value(F.col("pearson"), F.col("n")).alias("pearson_p"),
        "spearman", correlation_p_value(F.col("spearman"), F.col("n")).alias("spearman_p"),
        "mean_spearman", grade.alias("agreement"))


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "token_attributions")


def normalized_scores_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized_scores(_scores(spark, base_dir))


def top_tokens_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_tokens(_scores(spark, base_dir))


def token_importance_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_importance(_scores(spark, base_dir))


def importance_bands_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return importance_bands(token_importance(_scores(spark, base_dir)))


def score_histogram_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_histogram(_scores(spark, base_dir))


def top_token_overlap_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_token_overlap(_scores(spark, base_dir))


def method_agreement_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return method_agreement(_scores(spark, base_dir))


# Reference SQL (DuckDB): min-max normalised scores per submission and method.
NORMALIZED_SCORES_SQL = """
SELECT request_id, method, pos, token,
       CASE WHEN MAX(score) OVER w = MIN(score) OVER w THEN 1.0
            ELSE (score - MIN(score) OVER w) / (MAX(score) OVER w - MIN(score) OVER w) END AS norm_score
FROM token_attributions
WINDOW w AS (PARTITION BY request_id, method)
"""

# Reference SQL (DuckDB): ten best positions per submission and method.
TOP_TOKENS_SQL = """
SELECT request_id, method, CAST(rank AS INTEGER) AS rank, pos, token, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id, method ORDER BY score DESC, pos ASC) AS rank
  FROM token_attributions) t
WHERE rank <= 10
"""

# Reference SQL (DuckDB): combined importance per cleaned token.
TOKEN_IMPORTANCE_SQL = """
WITH n AS (""" + NORMALIZED_SCORES_SQL + """),
p AS (
  SELECT request_id, pos,
         MAX(norm_score) FILTER (WHERE method = 'integrated_gradients') AS ig,
         MAX(norm_score) FILTER (WHERE method = 'attention') AS attn,
         MAX(token) FILTER (WHERE method = 'integrated_gradients') AS token
  FROM n GROUP BY request_id, pos),
a AS (
  SELECT request_id, pos, token, (ig + attn) / 2.0 AS avg FROM p
  WHERE ig IS NOT NULL AND attn IS NOT NULL),
i AS (
  SELECT request_id, pos, token,
         CASE WHEN MAX(avg) OVER (PARTITION BY request_id) = 0 THEN 0.0
              ELSE avg / MAX(avg) OVER (PARTITION BY request_id) END AS importance
  FROM a),
c AS (
  SELECT request_id, pos, importance, lower(replace(token, '##', '')) AS clean FROM i
  WHERE trim(token) NOT IN ('[CLS]', '[SEP]', '<s>', '</s>', '[PAD]', ''))
SELECT request_id, clean AS token, MAX(importance) AS importance, CAST(MIN(pos) AS INTEGER) AS first_pos
FROM c WHERE length(clean) >= 2
GROUP BY request_id, clean
"""

# Reference SQL (DuckDB): importance bands and colours.
IMPORTANCE_BANDS_SQL = """
SELECT request_id, token, importance,
       CASE WHEN importance > 0.4 THEN 'critical' WHEN importance > 0.25 THEN 'medium' ELSE 'low' END AS band,
       CASE WHEN importance > 0.4 THEN 'ff6b6b' WHEN importance > 0.25 THEN 'ffa94d' ELSE '51cf66' END AS color
FROM (""" + TOKEN_IMPORTANCE_SQL + """) t
"""

# Reference SQL (DuckDB): 20-bin histogram of normalised scores.
SCORE_HISTOGRAM_SQL = """
SELECT request_id, method, bin, (bin - 1) / 20.0 AS bin_low, COUNT(*) AS tokens FROM (
  SELECT request_id, method, CAST(LEAST(FLOOR(norm_score * 20) + 1, 20) AS INTEGER) AS bin
  FROM (""" + NORMALIZED_SCORES_SQL + """) n) t
GROUP BY request_id, method, bin
"""

# Reference SQL (DuckDB): shared distinct top-5 tokens per method pair.
TOP_TOKEN_OVERLAP_SQL = """
WITH t AS (""" + TOP_TOKENS_SQL.replace("WHERE rank <= 10", "WHERE rank <= 5") + """),
s AS (
  SELECT request_id,
         list_distinct(list(token) FILTER (WHERE method = 'saliency')) AS sal,
         list_distinct(list(token) FILTER (WHERE method = 'integrated_gradients')) AS ig,
         list_distinct(list(token) FILTER (WHERE method = 'attention')) AS attn,
         COUNT(DISTINCT method) AS methods
  FROM t GROUP BY request_id)
SELECT request_id,
       CAST(len(list_intersect(sal, ig)) AS INTEGER) AS sal_ig,
       CAST(len(list_intersect(sal, attn)) AS INTEGER) AS sal_attn,
       CAST(len(list_intersect(ig, attn)) AS INTEGER) AS ig_attn,
       CAST(len(list_intersect(list_intersect(sal, ig), attn)) AS INTEGER) AS all_three,
       list_sort(list_intersect(list_intersect(sal, ig), attn)) AS shared_tokens
FROM s WHERE methods = 3
"""
