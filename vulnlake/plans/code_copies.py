"""Known vulnerable code that was copied into workspaces.

Files and samples are compared by fragments: a few consecutive lines, whatever
their indentation. Each distinct text is cut up once, however many copies it has,
and only digests of fragments are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.plans.dataset_quality import code_digest
from vulnlake.plans.detection import landed_samples
from vulnlake.plans.workspace import stored_workspaces
from vulnlake.session import materialize


def fragments(texts: DataFrame, min_lines: int) -> DataFrame:
    """The distinct fragments of ``texts`` (digest, text), each with the number of
    the ``line`` at which it first starts. Blank lines are skipped, but counted."""
    lines = F.transform(F.split("text", r"\r\n|\r|\n", -1), lambda line, i: F.struct(
        (i + 1).alias("line"), F.btrim(F.regexp_replace(line, r"[ \t]+", " "), F.lit(" ")).alias("text")))
    held = texts.select("digest", F.filter(lines, lambda line: line["text"] != "").alias("lines"))
    count = F.greatest(F.size("lines") - (min_lines - 1), F.lit(0))
    # The same lines shifted by 0, 1, ... side by side.
    runs = F.arrays_zip(*[F.slice("lines", F.lit(i + 1), count).alias(f"l{i}") for i in range(min_lines)])
    run = held.select("digest", F.explode(runs).alias("run"))
    text = F.concat_ws("\n", *[f"run.l{i}.text" for i in range(min_lines)])
    return run.groupBy("digest", F.sha2(text, 256).alias("fragment")).agg(F.min("run.l0.line").alias("line"))


def copied_fragments(files: DataFrame, samples: DataFrame, min_lines: int = 3) -> DataFrame:
    """Per text of ``files`` (digest, text) and vulnerable text of ``samples``
    (digest, text, label) that share fragments: how many, and the first line of the
    file at which one starts. Fragments that safe samples hold too don't count."""
    vulnerable = fragments(samples.where("label = '1'").select("digest", "text").distinct(), min_lines)
    safe = fragments(samples.where("label = '0'").select("digest", "text").distinct(), min_lines)
    telling = vulnerable.join(safe, "fragment", "left_anti").select("fragment", F.col("digest").alias("sample"))
    return fragments(files, min_lines).join(telling, "fragment").groupBy("digest", "sample").agg(
        F.count("*").alias("fragments"), F.min("line").cast("long").alias("first_line"))


def copied_vulnerable_code_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored workspace file and each vulnerable sample it shares code with."""
    store = stored_workspaces(spark, base_dir)
    held = store.contents.read().join(store.files.read().select("digest"), "digest", "left_semi")
    texts = held.select("digest", F.col("content").cast("string").alias("text")).where(F.is_valid_utf8("text"))
    judged = landed_samples(spark, base_dir).where(F.col("label").isin("0", "1") & code_digest(F.col("code")).isNotNull())
    samples = materialize(judged.select("line_id", "cwe", "label", F.sha2("code", 256).alias("digest"), F.col("code").alias("text")), "known-code")
    pairs = copied_fragments(texts, samples)
    known = samples.where("label = '1'").select("line_id", "cwe", F.col("digest").alias("sample")).distinct()
    return (store.files.read().select("path", "digest").join(pairs, "digest").join(known, "sample")
            .select("path", "line_id", "cwe", "fragments", "first_line"))
