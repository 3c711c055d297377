"""Model stages over code submissions: classification, token attribution
(gradient saliency, integrated gradients, attention) and the whole code
analysis job (verdict, important tokens, related weaknesses, prompt and
explanation).

Models run inside ``mapInPandas`` tasks: rows stream through in Arrow
batches, each task tokenises and scores its own rows with the adapter
(loaded once per Python worker), and only the per-token results come back
to Spark, where every later step is a DataFrame operation. Code longer than
the model's input is scored in overlapping windows that cover all of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnlake.models.classifier import StandInClassifier, softmax
from vulnlake.models.generator import ExtractiveGenerator
from vulnlake.operators.ranking import COSINE, best_entries
from vulnlake.operators.textindex import terms_of
from vulnlake.plans.attribution import ATTENTION, IG, SALIENCY, band_of, snippet_importance
from vulnlake.plans.catalog import CatalogRun
from vulnlake.plans.search import KEYS, context_of, document, indexed
from vulnlake.session import shuffle_partitions
from vulnlake.sources.intake import validate_submissions
from vulnlake.sources.tables import read_table
from vulnlake.workers import ship_package

SCORE_DDL = ("label string, prob_vulnerable double, confidence double, "
             "logits array<double>, token_count int, error string")
ATTRIBUTION_DDL = "request_id bigint, method string, pos int, token string, score double, error string"


def spread(snippets: DataFrame, key: str = "request_id") -> DataFrame:
    """Round-robin the snippets over the shuffle partitions before a model
    stage: model time per row dwarfs the cost of moving the code text, and
    a few large input files would otherwise leave most cores idle."""
    ship_package(snippets.sparkSession)
    return snippets.select(key, "code").repartition(shuffle_partitions(snippets.sparkSession))


def _labelled(logits: np.ndarray) -> tuple[str, float, float]:
    p = softmax(logits)
    label = "VULNERABLE" if len(p) > 1 and int(np.argmax(p)) == 1 else "SAFE"
    prob = float(p[1] if len(p) > 1 else p[0])
    return label, prob, float(p.max())


def windows(count: int, size: int) -> list[np.ndarray]:
    """Positions of ``count`` tokens in windows of at most ``size``. Each holds
    both boundary markers and overlaps the next by about half."""
    last, inner = count - 1, size - 2
    step = max(1, inner // 2)
    more = -(-max(0, last - 1 - inner) // step)
    return [np.r_[0, start:min(start + inner, last), last] for start in range(1, 2 + more * step, step)]


def embedded(model, tokens: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows of a snippet with their embeddings."""
    for window in windows(len(tokens), model.max_length):
        yield window, model.embed([tokens[i] for i in window])


def _most_vulnerable(found: list[tuple]) -> np.ndarray:
    """Logits of the window most likely vulnerable: one weak spot makes the
    whole snippet vulnerable."""
    return max((np.asarray(logits, dtype=float) for logits, _ in found), key=lambda logits: _labelled(logits)[1])


def score_snippets(snippets: DataFrame, model=None, key: str = "request_id") -> DataFrame:
    """Label (VULNERABLE only when class 1 wins), probability of class 1
    and confidence per ``(key, code)`` row, from its window most likely
    vulnerable; a row the model cannot score gets NULLs and its error."""
    model = model or StandInClassifier()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rid, code in zip(pdf[key], pdf["code"]):
                try:
                    tokens = model.tokenize(code)
                    logits = _most_vulnerable([model.forward(x) for _, x in embedded(model, tokens)])
                    label, prob, conf = _labelled(logits)
                    rows.append((rid, label, prob, conf, [float(v) for v in logits], len(tokens), None))
                except Exception as exc:  # one bad snippet must not fail the batch
                    rows.append((rid, None, None, None, None, None, type(exc).__name__))
            if rows:
                yield pd.DataFrame(rows, columns=[key, "label", "prob_vulnerable", "confidence",
                                                  "logits", "token_count", "error"])

    return spread(snippets, key).mapInPandas(run, f"{key} {snippets.schema[key].dataType.simpleString()}, {SCORE_DDL}")


def _token_scores(model, count: int, inputs: Iterable[tuple], methods: list[str], steps: int,
                  baseline: str) -> dict[str, np.ndarray]:
    """Per method, each of ``count`` tokens' mean score over the windows that hold
    it. ``inputs`` are the windows, their embeddings and, where known, what the
    model made of them."""
    held, total = np.zeros(count), {method: np.zeros(count) for method in methods}
    for window, x, *known in inputs:
        held[window] += 1
        for method, scores in _window_scores(model, x, methods, steps, baseline, *known).items():
            total[method][window] += scores
    return {method: scores / held for method, scores in total.items()}


def _window_scores(model, x: np.ndarray, methods: list[str], steps: int, baseline: str,
                   known: tuple | None = None) -> dict[str, np.ndarray]:
    n = len(x)
    out = {}
    if SALIENCY in methods:
        try:
            out[SALIENCY] = np.linalg.norm(model.loss_gradient(x), axis=1)
        except (AttributeError, NotImplementedError):
            out[SALIENCY] = np.ones(n)
    if IG in methods:
        b = model.baseline(baseline, n)
        alphas = np.arange(steps, dtype=float)[:, None, None] / steps
        try:
            # All steps in one call when the adapter accepts a stack of inputs.
            grads = np.asarray(model.loss_gradient(b + alphas * (x - b))).mean(axis=0)
        except (ValueError, TypeError):
            grads = sum(model.loss_gradient(b + (k / steps) * (x - b)) for k in range(steps)) / steps
        out[IG] = np.linalg.norm(grads * (x - b), axis=1)
    if ATTENTION in methods:
        try:
            _, att = known or model.forward(x)
        except (AttributeError, NotImplementedError, TypeError):
            att = None
        att = None if att is None else np.asarray(att, dtype=float)
        if att is None or att.ndim != 3 or att.shape[-1] != n:
            out[ATTENTION] = np.full(n, 1.0 / n)
        else:
            out[ATTENTION] = att.mean(axis=1).mean(axis=0)
    return out


def attribute(snippets: DataFrame, model=None, methods: list[str] | None = None, steps: int = 20,
              baseline: str = "zero") -> DataFrame:
    """Per-token attribution rows ``(request_id, method, pos, token, score)``
    for the chosen methods, all computed from one tokenisation per snippet:
    saliency is the L2 norm of the loss gradient per token, integrated
    gradients the L2 norm of the mean gradient at ``alpha = k / steps``
    (k = 0 .. steps-1) times the input minus the baseline, attention the
    first position's attention averaged over heads, then layers. A snippet
    that the model cannot attribute has one row with only its ``error``."""
    model = model or StandInClassifier()
    methods = methods or [SALIENCY, IG, ATTENTION]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            cols = {"request_id": [], "method": [], "pos": [], "token": [], "score": [], "error": []}
            for rid, code in zip(pdf["request_id"], pdf["code"]):
                try:
                    tokens = model.tokenize(code)
                    scores = _token_scores(model, len(tokens), embedded(model, tokens), methods, steps, baseline)
                except Exception as exc:  # one bad snippet must not fail the batch
                    for name, value in zip(cols, (rid, None, None, None, None, type(exc).__name__)):
                        cols[name].append(value)
                    continue
                for method, values in scores.items():
                    cols["request_id"].extend([rid] * len(tokens))
                    cols["method"].extend([method] * len(tokens))
                    cols["pos"].extend(range(len(tokens)))
                    cols["token"].extend(tokens)
                    cols["score"].extend(float(v) for v in values)
                    cols["error"].extend([None] * len(tokens))
            if cols["request_id"]:
                yield pd.DataFrame(cols).astype({"pos": "Int32"})

    return spread(snippets).mapInPandas(run, ATTRIBUTION_DDL)


ATTRIBUTIONS = "attributions array<struct<method:string,pos:int,token:string,score:double>>"
IMPORTANCE = "tokens array<struct<token:string,importance:double,first_pos:int>>"


def analyze_snippets(snippets: DataFrame, model=None, methods: list[str] | None = None, steps: int = 20,
                     baseline: str = "zero", combined: bool = False) -> DataFrame:
    """Score and attribute each snippet in one model pass: the score
    columns of :func:`score_snippets` plus an array of the per-token
    attributions of :func:`attribute`, so a job needing both tokenises,
    embeds and classifies once. ``combined`` returns the ``tokens`` that
    :func:`token_importance` makes of the attributions in place of these, which
    are many times as large, and the ``code``."""
    model = model or StandInClassifier()
    methods = methods or [SALIENCY, IG, ATTENTION]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rid, code in zip(pdf["request_id"], pdf["code"]):
                try:
                    tokens = model.tokenize(code)
                    inputs = [(window, x, model.forward(x)) for window, x in embedded(model, tokens)]
                    logits = _most_vulnerable([known for _, _, known in inputs])
                    label, prob, conf = _labelled(logits)
                    scores = _token_scores(model, len(tokens), inputs, methods, steps, baseline)
                    if combined:
                        found = snippet_importance(tokens, scores[IG], scores[ATTENTION])
                    else:
                        found = [(m, i, t, float(v)) for m, vals in scores.items()
                                 for i, (t, v) in enumerate(zip(tokens, vals))]
                    rows.append((rid, label, prob, conf, [float(v) for v in logits], len(tokens), None, found))
                except Exception as exc:  # one bad snippet must not fail the batch
                    rows.append((rid, None, None, None, None, None, type(exc).__name__, []))
            if rows:
                found = pd.DataFrame(rows, columns=["request_id", "label", "prob_vulnerable", "confidence", "logits",
                                                    "token_count", "error", "tokens" if combined else "attributions"])
                yield found.assign(code=pdf["code"]) if combined else found

    return spread(snippets).mapInPandas(
        run, f"request_id bigint, {SCORE_DDL}, {IMPORTANCE + ', code string' if combined else ATTRIBUTIONS}")


def accepted_snippets(requests: DataFrame) -> DataFrame:
    return (validate_submissions(requests).filter(F.col("status") == "accepted")
            .select("request_id", "code"))


# Prompt wording (our own): the system role and the two questions.
SYSTEM_PROMPT = ("You are a security reviewer. Explain findings about source code using the "
                 "weakness catalog entries provided as context, and cite their CWE ids.")
VULNERABLE_QUESTION = ("Which CWE weakness does this code most likely contain, and why? "
                       "Key tokens: {tokens}.")
SAFE_QUESTION = "Why is this code likely safe from common CWE weaknesses? Key tokens: {tokens}."


def question_about(label: Column, tokens: Column, top: int = 5) -> Column:
    """The question chosen by a snippet's verdict, naming its most important
    tokens; NULL without a verdict. It is also the search query."""
    ranked = F.array_sort(F.transform(tokens, lambda t: F.struct(
        (-t["importance"]).alias("k"), t["first_pos"].alias("first_pos"), t["token"].alias("token"))))
    names = F.array_join(F.slice(ranked, 1, top)["token"], ", ")
    return F.when(label == "VULNERABLE", F.format_string(VULNERABLE_QUESTION.replace("{tokens}", "%s"), names)).when(
        label.isNotNull(), F.format_string(SAFE_QUESTION.replace("{tokens}", "%s"), names))


def prompt(question: Column, code: Column, context: Column) -> Column:
    """System and user messages about a snippet: question, code and context."""
    user = F.concat(question, F.lit("\n\nCode:\n```\n"), code, F.lit("\n```\n\n"), context)
    messages = F.array(F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_PROMPT).alias("content")),
                       F.struct(F.lit("user").alias("role"), user.alias("content")))
    return F.when(question.isNotNull(), messages)


def generate_explanations(prompts: DataFrame, generator=None, max_tokens: int = 1024,
                          temperature: float = 0.7, kept: Sequence[str] = ()) -> DataFrame:
    """One answer per prompt from ``generator``; a failing prompt gets a
    NULL answer and its error. ``kept`` names further columns to return."""
    generator = generator or ExtractiveGenerator()

    def ask(convs: list) -> list:
        return generator(convs, max_tokens=max_tokens, temperature=temperature)

    def ask_alone(conv: list) -> tuple:
        try:
            return ask([conv])[0], None
        except Exception as exc:
            return None, type(exc).__name__

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            convs = [[{"role": m["role"], "content": m["content"]} for m in msgs]
                     for msgs in pdf["messages"]]
            try:
                found = [(answer, None) for answer in ask(convs)]
            except Exception:
                # Some prompt of the batch fails; ask one by one to keep the others.
                found = [ask_alone(conv) for conv in convs]
            answers, errors = zip(*found) if found else ((), ())
            yield pd.DataFrame({"request_id": pdf["request_id"], "answer": answers, "error": errors} | {name: pdf[name] for name in kept})

    ship_package(prompts.sparkSession)
    schema = StructType().add("request_id", "long").add("answer", "string").add("error", "string")
    for name in kept:
        schema.add(prompts.schema[name])
    return prompts.select("request_id", "messages", *kept).mapInPandas(run, schema)


class CodeAnalysis:
    """The analysis job over accepted submissions. What the model made of a
    snippet goes along with its question through the search, so each result
    comes from one pass over the snippets that stores and joins nothing."""

    def __init__(self, snippets: DataFrame, silver: DataFrame, model=None, generator=None, k: int = 10):
        self.snippets = snippets
        self.silver = silver
        self.model = model or StandInClassifier()
        self.generator = generator
        self.k = k

    @cached_property
    def model_pass(self) -> DataFrame:
        return analyze_snippets(self.snippets, self.model, combined=True)

    @cached_property
    def tokens(self) -> DataFrame:
        return self.model_pass.select("request_id", F.inline("tokens"))

    @cached_property
    def explained(self) -> DataFrame:
        """The rows of the model pass with their question, related entries
        (``hits``) and prompt (``messages``); a snippet that the model could not
        score has neither."""
        asked = self.model_pass.withColumn("question", question_about(F.col("label"), F.col("tokens")))
        asked = asked.select(F.struct(*asked.columns).alias("query"), F.array_join(terms_of(F.col("question")), " ").alias("terms"))
        found = best_entries(asked, indexed(self.silver, ["title", document()]), KEYS, COSINE, self.k)
        return found.select("query.*", "hits", prompt(F.col("query.question"), F.col("query.code"), context_of(F.col("hits"))).alias("messages"))

    @cached_property
    def prompts(self) -> DataFrame:
        return self.explained.where("question is not null").select("request_id", "label", "question", "messages")

    def report(self) -> DataFrame:
        tokens = F.array_sort(F.transform("tokens", lambda t: F.struct(
            t["first_pos"].alias("first_pos"), t["token"].alias("token"), t["importance"].alias("importance"),
            band_of(t["importance"]).alias("band"))))
        related = F.transform("hits", lambda hit: F.struct(
            hit["rank"].alias("rank"), *[hit["entry"][name].alias(name) for name in (*KEYS, "title")], hit["score"].alias("score")))
        return self.explained.select("request_id", "label", "prob_vulnerable", "confidence", "error",
                                     F.when(F.size("tokens") > 0, tokens).alias("important_tokens"),
                                     F.when(F.size("hits") > 0, related).alias("related"), "question", "messages")


def _analysis(spark: SparkSession, base_dir: str) -> CodeAnalysis:
    snippets = accepted_snippets(read_table(spark, base_dir, "intake_requests"))
    return CodeAnalysis(snippets, CatalogRun(read_table(spark, base_dir, "catalog_releases"), materialize=True).silver)


def score_snippets_query(spark, base_dir):
    return score_snippets(accepted_snippets(read_table(spark, base_dir, "intake_requests")))


def gradient_saliency_query(spark, base_dir):
    return attribute(accepted_snippets(read_table(spark, base_dir, "intake_requests")), methods=[SALIENCY])


def integrated_gradients_query(spark, base_dir):
    return attribute(accepted_snippets(read_table(spark, base_dir, "intake_requests")), methods=[IG])


def attention_scores_query(spark, base_dir):
    return attribute(accepted_snippets(read_table(spark, base_dir, "intake_requests")), methods=[ATTENTION])


def code_analysis_query(spark, base_dir):
    return _analysis(spark, base_dir).report()


def prompt_build_query(spark, base_dir):
    return _analysis(spark, base_dir).prompts


def explanation_generation_query(spark, base_dir):
    return generate_explanations(_analysis(spark, base_dir).prompts)
