"""Quality of a landed JSON-lines dataset of labelled code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.functions.numeric import quantile
from vulnlake.session import materialize, scratch_path
from vulnlake.sources.tables import read_table


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``lines`` that aren't blank, with ``readable`` and the sample's ``label``,
    ``code`` and ``cwe`` as text. A line is readable if it holds one JSON object
    and nothing else."""
    # As the only element of an array, so that text after the object is an error.
    listed = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), "array<struct<label: string, code: string, cwe: string>>",
                         {"allowSingleQuotes": "false"})
    sample = F.when(F.size(listed) == 1, listed[0])
    held = lines.where(~F.col("line").rlike(r"^\s*$"))
    return held.select(*lines.columns, sample.alias("s")).select(
        *lines.columns, F.col("s").isNotNull().alias("readable"), "s.label", "s.code", "s.cwe")


def code_digest(code: Column) -> Column:
    """Equal for codes that differ in white space alone; NULL for blank ones."""
    plain = F.btrim(F.regexp_replace(code, r"[ \t\r\n]+", " "), F.lit(" "))
    return F.when(plain != "", F.sha2(plain, 256))


def code_dataset_quality(samples: DataFrame) -> DataFrame:
    """Per label of ``samples`` (label, code): its share, missing and repeated
    codes, codes that another label has too, and how long codes are. Codes that
    differ in white space alone count as equal; null labels contradict none."""
    rows = samples.select("label", code_digest(F.col("code")).alias("digest"), F.char_length("code").cast("long").alias("chars"))
    rows = materialize(rows, "code-samples")
    per_code = rows.where("digest is not null").groupBy("digest", "label").agg(F.count("*").alias("n"))
    # A code that has many copies is one row per label here.
    same = Window.partitionBy("digest")
    per_code = per_code.select("label", "n", F.sum("n").over(same).alias("copies"), F.count("label").over(same).alias("labels"))
    repeats = per_code.groupBy("label").agg(
        F.count("*").alias("distinct_codes"), F.sum(F.when(F.col("copies") > 1, F.col("n")).otherwise(0)).alias("duplicate_samples"),
        F.sum(F.when(F.col("label").isNotNull() & (F.col("labels") > 1), F.col("n")).otherwise(0)).alias("conflicting_samples"))
    chars = F.when(F.col("digest").isNotNull(), F.col("chars"))
    sizes = rows.withColumn("chars", chars).groupBy("label").agg(
        F.count("*").alias("samples"), F.count_if(F.col("digest").isNull()).alias("missing_code"), F.min("chars").alias("chars_min"),
        *[quantile(share, "chars").cast("long").alias(f"chars_p{share * 100:.0f}") for share in (0.5, 0.9, 0.99)], F.max("chars").alias("chars_max"))
    both = sizes.join(repeats.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label")), "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return both.select("label", "samples", (F.col("samples") / F.lit(rows.count())).alias("share"), "missing_code", zero("distinct_codes"),
                       zero("duplicate_samples"), zero("conflicting_samples"), "chars_min", "chars_p50", "chars_p90", "chars_p99", "chars_max")


def code_dataset_quality_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports on the readable lines; the others go to a quarantine table."""
    parsed = materialize(parsed_lines(read_table(spark, base_dir, "code_dataset_lines")), "code-lines")
    parsed.where("not readable").select("file_name", "line").write.parquet(scratch_path(spark, "code-lines-quarantine"))
    return code_dataset_quality(parsed.where("readable"))
