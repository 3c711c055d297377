"""Language identification of code-switched texts, word by word.

A conditional random field labels every word of a text with a language; the
text's language is the one with the largest mean probability. The lexicon
counts every labelled text. The field's weights are fitted on a bounded
sample of spans, spliced together so that the language changes within a
sequence and the transitions between languages can be learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.llm import crf
from vulnlake.llm.scratch import Scratch
from vulnlake.llm.tokens import slices
from vulnlake.sources.tables import read_table
from vulnlake.workers import ship_package

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]{1,%d}" % crf.LONGEST)

# A lexicon word makes up at least this share of a language's words, so a
# language has at most 50,000 of them.
LEXICON_SHARE = 2e-5
SPAN_WORDS = 40
SPANS_PER_TEXT = 4
SHARE_TEXTS = 500
OVERSAMPLED = 8


def letter_words(text: str | None) -> list[str]:
    words = LETTERS.findall(text.lower()) if text else []
    if not words or text.isascii():
        return words
    # The pattern also takes signs such as fractions for letters.
    return [part for part in (word if word.isalpha() else "".join(filter(str.isalpha, word)) for word in words) if part]


def build_lexicon(labelled: DataFrame, scratch: Scratch) -> tuple[list[str], dict[str, np.ndarray]]:
    """The languages, and for each frequent word the log of its share in each
    language against its mean share. Counts cover every labelled text."""
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counts = scratch.keep(labelled.select("lang", words).where("word != ''").groupBy("lang", "word")
                          .agg(F.count("*").alias("n")), "words")
    totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    labels = sorted(totals)
    total = F.element_at(F.create_map(*(F.lit(x) for item in totals.items() for x in item)), F.col("lang")) \
        if totals else F.lit(1)
    frequent = counts.where(F.col("n") >= total * LEXICON_SHARE).collect()
    scratch.drop(counts)
    number = {label: i for i, label in enumerate(labels)}
    shares: dict[str, np.ndarray] = {}
    for row in frequent:
        share = shares.setdefault(row["word"], np.full(len(labels), LEXICON_SHARE / 4))
        share[number[row["lang"]]] = row["n"] / totals[row["lang"]]
    logs = {word: np.log(share) for word, share in shares.items()}
    return labels, {word: (x - x.mean()).astype(np.float32) for word, x in logs.items()}


def sample_spans(labelled: DataFrame, per_language: int) -> DataFrame:
    """One span of words from each of at most ``per_language`` texts a
    language, chosen by a hash of the text, at a place the hash chooses.

    A language is drawn in shares of at most ``SHARE_TEXTS``, few enough for
    Spark to apply the limit before the shuffle as well, and only texts with low
    hashes take part, so that little is shuffled however many texts there are."""
    shares = -(-per_language // SHARE_TEXTS)
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled.sparkSession.createDataFrame([], "lang string, order long, words array<string>")
    # Hashes up to this one leave several times the texts that are needed.
    highest = {lang: min(1 << 64, OVERSAMPLED * per_language * (1 << 64) // count) - (1 << 63) - 1 for lang, count in counts.items()}
    below = F.element_at(F.create_map(*(F.lit(x) for item in highest.items() for x in item)), F.col("lang"))
    chosen = (labelled.select("lang", "text", F.xxhash64("text").alias("_order")).where(F.col("_order") <= below)
              .withColumn("_share", F.pmod("_order", F.lit(shares)))
              .withColumn("_rank", F.row_number().over(Window.partitionBy("lang", "_share").orderBy("_order")))
              .where(F.col("_rank") <= per_language // shares))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text, order in zip(batch["text"].to_pylist(), batch["_order"].to_pylist()):
                words = letter_words(text)
                size = 1 + order % SPAN_WORDS
                start = (order >> 8) % max(1, len(words) - size + 1)
                spans.append(words[start:start + size])
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], batch["_order"], pa.array(spans, pa.list_(pa.string()))], names=["lang", "order", "words"])

    return chosen.select("lang", "text", "_order").mapInArrow(cut, "lang string, order long, words array<string>")


def fit(labelled: DataFrame, per_language: int = 1500) -> crf.Model:
    """Learn from ``labelled`` (text, lang; neither null). The lexicon covers
    all of it; the weights at most ``per_language`` texts of each language."""
    ship_package(labelled.sparkSession)
    labels, lexicon = build_lexicon(labelled, Scratch(labelled.sparkSession, "lexicon"))
    number = {label: i for i, label in enumerate(labels)}
    spans = [row for row in sample_spans(labelled, per_language).collect() if row["words"] and row["lang"] in number]
    spans.sort(key=lambda row: (row["order"], row["lang"]))
    spliced = [[(word, number[row["lang"]]) for row in spans[i:i + SPANS_PER_TEXT] for word in row["words"]]
               for i in range(0, len(spans), SPANS_PER_TEXT)]
    return crf.train(spliced, labels, lexicon)


class WordScores(dict):
    """Row numbers of words in a growing table of label scores, so that a word
    is scored once. The memo starts afresh at ``limit`` words."""

    def __init__(self, model: crf.Model, limit: int = 400_000):
        self.model, self.limit = model, limit
        self.table = np.zeros((0, len(model.labels)), np.float32)

    def look_up(self, words: list[str]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
            self.table = self.table[:0]
        chunks = crf.by_length(set(words) - self.keys())
        for chunk in chunks:
            self.update(zip(chunk, range(len(self), len(self) + len(chunk))))
        if chunks:
            self.table = np.concatenate([self.table, *map(self.model.scores, chunks)]).astype(np.float32)
        return self.table[np.fromiter(map(self.__getitem__, words), np.int64, len(words))]


def label_texts(texts: list[str | None], memo: WordScores) -> tuple[list[str], list[float]]:
    """Each text's language and that language's mean probability per word."""
    split = [letter_words(text) for text in texts]
    sizes = np.array([len(words) for words in split])
    languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    filled = np.flatnonzero(sizes)
    if not len(filled) or not memo.model.labels:
        return languages, scores
    first = np.cumsum(sizes[filled]) - sizes[filled]
    starts = np.zeros(sizes.sum(), bool)
    starts[first] = True
    chance, _ = crf.forward_backward(memo.look_up([w for words in split for w in words]), starts, memo.model.transitions)
    mean = np.add.reduceat(chance, first, axis=0) / sizes[filled, None]
    for at, best, row in zip(filled.tolist(), mean.argmax(axis=1).tolist(), mean):
        languages[at], scores[at] = memo.model.labels[best], min(1.0, float(row[best]))
    return languages, scores


def predict(docs: DataFrame, model: crf.Model) -> DataFrame:
    """Put ``lang_pred`` and ``score`` in place of the ``text`` of ``docs``, of
    which alone they are made. Null text and text without a letter get ``und`` and 0."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordScores(shared.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices(np.array([len(text or "") for text in texts]), 2_000_000):
                languages, scores = label_texts(texts[part], memo)
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [rows[name] for name in kept] + [pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    names=[*kept, "lang_pred", "score"])

    kept = [name for name in docs.columns if name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept)
    return docs.mapInArrow(label, f"{schema}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from; a null
    id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text, lang): whether it was held out
    of training, its predicted language and the score. An empty table, or one
    without labels, gives ``und`` throughout."""
    model = fit(docs.where(~held_out(F.col("doc_id"))).where("lang is not null and text is not null"))
    return predict(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)


def identified_documents(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (text and lang among its columns) whose language is
    clear: one language holds at least half of the probability of all words."""
    model = fit(docs.where(~held_out(F.col("doc_id"))).where("lang is not null and text is not null"))
    rows = predict(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return rows.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("row.*")


def language_id_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every whole document."""
    return language_report(read_table(spark, base_dir, "documents"))
