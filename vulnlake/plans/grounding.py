"""Which weaknesses the generated explanations name, and whether they were given
to the model and exist in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.plans.catalog import CatalogRun
from vulnlake.plans.scoring import CodeAnalysis, accepted_snippets, generate_explanations
from vulnlake.session import materialize
from vulnlake.sources.tables import read_table


def explanation_grounding(answers: DataFrame, context: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per row of ``answers`` (request_id, answer, which may be NULL) the ids it
    cites, and those of them that weren't in its context (``context``: request_id,
    weakness_id), that are deprecated in every source, or that no source has."""
    cited = F.array_sort(F.array_distinct(F.regexp_extract_all(F.coalesce("answer", F.lit("")), F.lit("(?i:CWE)-([0-9]+)"), 1)))
    cited = answers.select("request_id", F.col("answer").alias("explanation"), cited.alias("cited_ids"))
    given = context.groupBy("request_id").agg(F.array_sort(F.collect_set("weakness_id")).alias("context_ids"))
    usable = silver.select("weakness_id").distinct().withColumn("usable", F.lit(True))
    known = bronze.select("weakness_id").distinct().join(usable, "weakness_id", "left").select("weakness_id", F.coalesce("usable", F.lit(False)).alias("usable"))
    doubtful = (cited.select("request_id", F.explode("cited_ids").alias("weakness_id")).join(known, "weakness_id", "left")
                .groupBy("request_id").agg(
                    F.array_sort(F.collect_list(F.when(~F.col("usable"), F.col("weakness_id")))).alias("deprecated"),
                    F.array_sort(F.collect_list(F.when(F.col("usable").isNull(), F.col("weakness_id")))).alias("unknown")))
    none = F.array().cast("array<string>")
    full = cited.join(given, "request_id", "left").join(doubtful, "request_id", "left").withColumn("context_ids", F.coalesce("context_ids", none))
    return full.select("request_id", "explanation", "context_ids", "cited_ids", F.array_except("cited_ids", "context_ids").alias("outside_context"),
                       F.coalesce("deprecated", none).alias("cited_deprecated"), F.coalesce("unknown", none).alias("cited_unknown"))


def explanation_grounding_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyses and explains all accepted submissions, then checks the answers."""
    run = CatalogRun(read_table(spark, base_dir, "catalog_releases"), materialize=True)
    run.bronze = materialize(run.bronze, "catalog-bronze")
    snippets = accepted_snippets(read_table(spark, base_dir, "intake_requests"))
    prompts = CodeAnalysis(snippets, run.silver).explained.where("question is not null").withColumn("context_ids", F.col("hits.entry.weakness_id"))
    found = materialize(generate_explanations(prompts, kept=["context_ids"]).drop("error"), "explanations")
    # Submissions that got no prompt have no explanation.
    answers = snippets.select("request_id").join(found.select("request_id", "answer"), "request_id", "left")
    context = found.select("request_id", F.explode("context_ids").alias("weakness_id"))
    return explanation_grounding(answers, context, run.bronze, run.silver)
