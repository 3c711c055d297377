"""From raw documents to training sequences, one stored table per stage.

Texts without a clear language go, one document of each group of near
duplicates stays, sources are mixed to their target weights, and the mix is
packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlake.llm.jaccard import distinct_documents
from vulnlake.llm.language import identified_documents
from vulnlake.llm.mixing import mix_documents
from vulnlake.llm.packing import default_tokenizer, pack_documents
from vulnlake.llm.scratch import Scratch
from vulnlake.sources.tables import read_table


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return identified_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # The workers still hold memory of earlier stages, so they remember fewer words here.
    return pack_documents(docs, default_tokenizer(), memo_words=400_000)


STAGES = [
    ("language", keep_clear_languages),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns where each token piece lies."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
