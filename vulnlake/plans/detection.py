"""What the labelled code dataset says about the detector, the catalog search and
the catalog: how much vulnerable code is found, how well a search with that code
ranks its known weakness, and every sample with the catalog's account of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators.ranking import COSINE, FUSED, best_entries
from vulnlake.operators.textindex import query_words
from vulnlake.plans.catalog import CatalogRun
from vulnlake.plans.dataset_quality import code_digest, parsed_lines
from vulnlake.plans.scoring import score_snippets
from vulnlake.plans.search import KEYS, indexed
from vulnlake.session import materialize
from vulnlake.sources.tables import read_table

CATALOG_COLUMNS = ["source_id", "title", "description", "likelihood_of_exploit", "potential_mitigations"]


def named_weakness(cwe: Column) -> Column:
    """The digits of ``CWE-<digits>``, in any case, as written; else NULL."""
    digits = F.regexp_extract(cwe, r"\A(?i:CWE)-([0-9]+)\z", 1)
    return F.when(digits != "", digits)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Of ``samples`` (line_id, label, code, cwe) with label 1 or 0, each different
    code once, as its first line has it: digest, label, code, cwe. Codes that
    occur under both labels say nothing and are left out."""
    judged = samples.where("label in ('0', '1')").withColumn("digest", code_digest(F.col("code"))).where("digest is not null")
    first = F.min(F.struct("line_id", "cwe", "code")).alias("s")
    return (judged.groupBy("digest").agg(F.min("label").alias("label"), F.max("label").alias("_other"), first)
            .where("label = _other").select("digest", "label", "s.code", "s.cwe"))


def detector_evaluation(samples: DataFrame, model=None) -> DataFrame:
    """Per label and weakness of ``samples`` (see :func:`distinct_samples`): how
    many the model flags as vulnerable, and its mean probability. Samples on which
    it fails are counted apart."""
    scores = score_snippets(samples, model, key="digest").select("digest", "prob_vulnerable", "error")
    scored = F.col("error").isNull()
    groups = samples.select("digest", "label", "cwe").join(scores, "digest").groupBy("label", "cwe").agg(
        F.count("*").alias("samples"), F.count_if(~scored).alias("failed"),
        F.count_if(scored & (F.col("prob_vulnerable") > 0.5)).alias("flagged"),
        F.avg(F.when(scored, F.col("prob_vulnerable"))).alias("mean_probability"))
    return groups.select("label", "cwe", "samples", "failed", "flagged",
                         F.try_divide("flagged", F.col("samples") - F.col("failed")).alias("flagged_share"), "mean_probability")


def search_evaluation(samples: DataFrame, silver: DataFrame, k: int = 10) -> DataFrame:
    """How well a search with vulnerable code finds the weakness the sample is
    known for: per search method and weakness, recall among the first ``k`` hits
    and mean reciprocal rank. Samples that find nothing count with 0."""
    sought = samples.where("label = '1'").select(F.col("digest").alias("query_id"), F.col("code").alias("query_text"),
                                                 named_weakness(F.col("cwe")).alias("weakness_id"))
    sought = materialize(sought.where("weakness_id is not null"), "sought-weaknesses")
    asked = query_words(sought).join(sought.select("query_id", "weakness_id"), "query_id").select(
        F.struct("query_id", "weakness_id").alias("query"), "terms")
    counts = sought.groupBy("weakness_id").agg(F.count("*").alias("samples"))
    known = silver.select("weakness_id").distinct().withColumn("in_catalog", F.lit(True))
    reports = []
    for method, ranking in (("vector", COSINE), ("hybrid", FUSED)):
        hits = best_entries(asked, indexed(silver), KEYS, ranking, k)
        first = F.array_min(F.transform(F.filter("hits", lambda hit: hit["entry"]["weakness_id"] == F.col("query.weakness_id")), lambda hit: hit["rank"]))
        found = hits.select("query.weakness_id", first.alias("rank")).groupBy("weakness_id").agg(
            F.count("rank").alias("found"), F.sum(1 / F.col("rank")).alias("total"))
        reports.append(counts.join(found, "weakness_id", "left").join(known, "weakness_id", "left").select(
            F.lit(method).alias("method"), "weakness_id", "samples", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
            F.coalesce("found", F.lit(0).cast("long")).alias("found"), (F.coalesce("found", F.lit(0)) / F.col("samples")).alias("recall"),
            (F.coalesce("total", F.lit(0.0)) / F.col("samples")).alias("mean_reciprocal_rank")))
    return reports[0].union(reports[1])


def merge_with_catalog(samples: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Every one of ``samples`` (line_id, code, label, cwe) with what the catalog
    says of its weakness, from the first source that has it. ``match`` tells why a
    sample has no entry: it names none, or one that is deprecated or unknown."""
    entries = silver.groupBy("weakness_id").agg(F.min(F.struct(*CATALOG_COLUMNS)).alias("entry"))
    known = bronze.select("weakness_id").distinct().join(entries, "weakness_id", "left").withColumn("known", F.lit(True))
    match = (F.when(F.col("weakness_id").isNull(), "no_id").when(F.col("entry").isNotNull(), "matched")
             .when(F.col("known"), "deprecated").otherwise("unknown_id"))
    return (samples.withColumn("weakness_id", named_weakness(F.btrim("cwe", F.lit(" ")))).join(known, "weakness_id", "left")
            .select("line_id", "code", "label", "cwe", "weakness_id", match.alias("match"), *[f"entry.{c}" for c in CATALOG_COLUMNS]))


def landed_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_lines(read_table(spark, base_dir, "code_dataset_lines")).where("readable").select("line_id", "label", "code", "cwe")


def detector_evaluation_query(spark: SparkSession, base_dir: str) -> DataFrame:
    samples = materialize(distinct_samples(landed_samples(spark, base_dir)), "evaluated-samples")
    return detector_evaluation(samples)


def search_evaluation_query(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = CatalogRun(read_table(spark, base_dir, "catalog_releases"), materialize=True).silver
    return search_evaluation(distinct_samples(landed_samples(spark, base_dir)), silver)


def code_dataset_catalog_merge_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the merged table and returns it."""
    run = CatalogRun(read_table(spark, base_dir, "catalog_releases"), materialize=True)
    bronze = materialize(run.bronze, "catalog-bronze")
    return materialize(merge_with_catalog(landed_samples(spark, base_dir), bronze, run.silver), "code-with-weaknesses")
