"""Best entries of a term index for many queries at once.

Queries that share common terms with a catalog match nearly all of it, so a table
of all matching pairs grows with queries times entries. Here no pair becomes a
row, and no entry is copied for each group of queries: the entries are written once
to the shared checkpoint folder, where every task reads them and keeps the ``k``
best for each of its queries. All rankings are exact.

A task holds the postings of the entries as arrays, and the scores of one query at
a time. Its worker opens the checkpoint folder through Arrow's file systems.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from vulnlake.session import materialize, shuffle_partitions
from vulnlake.workers import ship_package

ANSWER_ROWS = 256
COSINE, PRUNED, FUSED = "cosine", "pruned", "fused"
# Ranks at which reciprocal-rank fusion starts to count.
FUSION = 60
MILLION = 1e6


def gathered(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per document of ``vectors`` (keys, term, tf, weight): its terms,
    separated by blanks, and their counts."""
    found = F.array_sort(F.collect_list(F.struct("term", "tf")))
    return (vectors.groupBy(*keys).agg(found.alias("_found"))
            .select(*keys, F.array_join("_found.term", " ").alias("terms"), F.col("_found.tf").alias("counts")))


class Corpus:
    """Entries in the order that breaks ties, as postings sorted by term."""

    def __init__(self, entries: pa.Table):
        words = pc.split_pattern(entries["terms"].combine_chunks(), " ")
        coded = words.flatten().dictionary_encode()
        self.numbers = {word: i for i, word in enumerate(coded.dictionary.to_pylist())}
        codes = coded.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        entry = np.repeat(np.arange(len(entries)), words.value_lengths().to_numpy())
        tf = entries["counts"].combine_chunks().flatten().to_numpy().astype(float)
        self.word, self.entry, self.tf = codes[order], entry[order], tf[order]
        self.length = np.bincount(entry, tf, len(entries))
        self.norm = np.sqrt(np.bincount(entry, tf * tf, len(entries)))


class View:
    """The ``ranked`` ones of the entries ``held`` at some time. Corpus statistics
    count all held ones."""

    def __init__(self, corpus: Corpus, held: np.ndarray, ranked: np.ndarray, k1: float, b: float):
        inside = held[corpus.entry]
        df = np.bincount(corpus.word[inside], minlength=len(corpus.numbers))
        idf = np.log(1 + (held.sum() - df + 0.5) / (df + 0.5))
        mean = corpus.length[held].mean() if held.any() else 1.0
        kept = inside & ranked[corpus.entry]
        word, entry, tf = corpus.word[kept], corpus.entry[kept], corpus.tf[kept]
        self.corpus, self.places = corpus, np.flatnonzero(held & ranked)
        self.entry = np.searchsorted(self.places, entry)
        self.starts = np.searchsorted(word, np.arange(len(corpus.numbers) + 1))
        self.parts = {"cosine": tf / corpus.norm[entry],
                      "bm25": idf[word] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * corpus.length[entry] / mean))}
        self.backwards = np.arange(len(self.places))[::-1].copy()
        self.greatest = np.zeros(len(corpus.numbers))
        np.maximum.at(self.greatest, word, self.parts["cosine"])
        self.rows: dict = {}

    def _row(self, part: str, term: int) -> np.ndarray:
        """What a term adds to the score of every entry. Terms of many entries are
        faster as full rows, of which there are only a few times the mean number
        of terms."""
        if (part, term) not in self.rows:
            at = slice(self.starts[term], self.starts[term + 1])
            self.rows[part, term] = np.zeros(len(self.places))
            self.rows[part, term][self.entry[at]] = self.parts[part][at]
        return self.rows[part, term]

    def _scores(self, part: str, terms: list[int], weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.places))
        for term, weight in zip(terms, weights):
            at = slice(self.starts[term], self.starts[term + 1])
            if 4 * (at.stop - at.start) < len(total):
                total[self.entry[at]] += weight * self.parts[part][at]
            else:
                total += weight * self._row(part, term)
        return total

    def _order(self, scores: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
        """Distinct numbers that rise with the score, rounded to 6 decimals, and at
        equal scores with an earlier place; -1 for entries that match nothing."""
        size = len(self.places)
        order = (scores * MILLION + 0.5).astype(np.int64) * size + (self.backwards if places is None else self.backwards[places])
        order[scores <= 0] = -1
        return order

    def _places(self, order: np.ndarray) -> np.ndarray:
        return len(self.places) - 1 - order[order >= 0] % len(self.places)

    def _pruned(self, terms: list[int], weights: np.ndarray, k: int, max_df_ratio: float) -> np.ndarray:
        """:meth:`_order` by cosine of the entries that share a selective term, one
        that at most this share of the entries hold, with the query, if these surely
        include the ``k`` best: all others score at most the sum of the common terms'
        greatest contributions. Otherwise, of all entries."""
        often = np.diff(self.starts)[terms] > max_df_ratio * len(self.places)
        common = [(weight, self._row("cosine", term)) for term, weight in zip(np.array(terms)[often], weights[often])]
        total = self._scores("cosine", np.array(terms)[~often], weights[~often])
        chosen = np.flatnonzero(total)
        bound = (weights[often] * self.greatest[np.array(terms)[often]]).sum()
        if not bound or len(chosen) >= k:
            scores = total[chosen] + sum(weight * row[chosen] for weight, row in common)
            if not bound or np.partition(scores, -k)[-k] > bound + 2 / MILLION:
                return self._order(scores, chosen)
        return self._order(total + sum(weight * row for weight, row in common))

    def best(self, method: str, terms: Sequence[str], counts: np.ndarray, k: int, max_df_ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best entries and their scores."""
        size, numbers = len(self.places), [self.corpus.numbers.get(term) for term in terms]
        known = [i for i, number in enumerate(numbers) if number is not None]
        if not size or not known:
            return self.places[:0], np.zeros(0)
        numbers, weights = [numbers[i] for i in known], (counts / np.sqrt((counts * counts).sum()))[known]
        if method == PRUNED:
            cosine = self._pruned(numbers, weights, k, max_df_ratio)
        else:
            cosine = self._order(self._scores("cosine", numbers, weights))
        if method != FUSED:
            top = np.sort(np.partition(cosine, -k)[-k:] if len(cosine) > k else cosine)[::-1]
            top = top[top >= 0]
            return self.places[self._places(top)], top // size / MILLION
        orders = cosine, self._order(self._scores("bm25", numbers, np.ones(len(numbers))))
        rising = [np.sort(order) for order in orders]
        # An entry below this place in both rankings scores less than the first k of either.
        depth = FUSION + 2 * k
        found = np.unique(np.concatenate([self._places(order[-depth:]) for order in rising]))
        ranks = [size - np.searchsorted(order, own[found]) for order, own in zip(rising, orders)]
        fused = np.round(1 / (FUSION + ranks[1]) + 1 / (FUSION + ranks[0]), 9)
        top = np.lexsort((found, -fused))[:k]
        return self.places[found[top]], fused[top]


def _answers(rows: pa.Table, entries: pa.Table, corpus: Corpus, method: str, k: int, max_df_ratio: float,
             k1: float, b: float) -> Iterator[pa.RecordBatch]:
    """``rows`` with their hits. Requests with a time see the entries of that time."""
    timed = "asked_at" in rows.column_names
    count = len(entries)
    ranked = entries["ranked"].to_numpy() if "ranked" in entries.column_names else np.ones(count, bool)
    if timed:
        asked = rows["asked_at"].to_numpy()
        since, until = (entries[name].to_numpy() for name in ("since", "until"))
    view, low, high = None, 0, 0
    carried = entries["entry"].combine_chunks()
    for start in range(0, len(rows), ANSWER_ROWS):
        part = rows.slice(start, ANSWER_ROWS)
        found = []
        for i, words in enumerate(part["terms"].to_pylist(), start):
            if view is None or timed and not low <= asked[i] < high:
                held = np.ones(count, bool)
                if timed:
                    held = (since <= asked[i]) & (asked[i] < until)
                    changes = np.concatenate([since, until])
                    low = changes[changes <= asked[i]].max(initial=np.iinfo(np.int64).min)
                    high = changes[changes > asked[i]].min(initial=np.iinfo(np.int64).max)
                view = View(corpus, held, ranked, k1, b)
            terms, counts = zip(*sorted(Counter(words.split(" ")).items()))
            found.append(view.best(method, terms, np.array(counts, float), k, max_df_ratio))
        sizes = [len(places) for places, _ in found]
        hits = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.arange(1, n + 1) for n in sizes]), pa.int32()),
             pa.array(np.concatenate([scores for _, scores in found]), pa.float64()),
             carried.take(pa.array(np.concatenate([places for places, _ in found]), pa.int64()))], names=["rank", "score", "entry"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), hits)
        yield pa.RecordBatch.from_arrays([part["query"].combine_chunks(), lists], names=["query", "hits"])


def stored_entries(files: Sequence[str], keys: Sequence[str], asked: tuple[int, int] | None = None) -> pa.Table:
    """The entries in ``files``, sorted by ``keys``: all, or those held at some time
    between the first and the last moment ``asked`` for."""
    store, _ = fs.FileSystem.from_uri(files[0])
    held = None if asked is None else (ds.field("since") <= asked[1]) & (ds.field("until") > asked[0])
    table = ds.dataset([fs.FileSystem.from_uri(file)[1] for file in files], format="parquet", filesystem=store).to_table(filter=held)
    names = pa.table({key: pc.struct_field(table["entry"], key) for key in keys})
    return table.take(pc.sort_indices(names, [(key, "ascending") for key in keys], null_placement="at_start"))


def best_entries(queries: DataFrame, entries: DataFrame, keys: Sequence[str], method: str, k: int,
                 max_df_ratio: float = 0.2, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """``query`` and ``hits`` (rank, score, entry), its ``k`` best entries, for each
    row of ``queries``: by cosine, by cosine with common terms left out where a
    bound allows it, or by reciprocal-rank fusion of cosine and BM25.

    ``queries`` has ``query`` (a struct of anything) and ``terms``, its words with
    blanks between; each of its partitions is answered by one task. ``entries`` has
    ``entry`` (a struct with ``keys``, by which ties are broken, and without times)
    and the ``terms`` and ``counts`` of :func:`gathered`. Queries with ``asked_at``
    see the entries with ``since <= asked_at < until``. Entries that aren't
    ``ranked`` count for the corpus statistics only."""
    ship_package(queries.sparkSession)
    timed = "asked_at" in queries.columns
    if timed:
        entries = entries.withColumns({name: F.unix_micros(name) for name in ("since", "until")})
        # Tasks follow each other in time, so that each needs the entries of its time.
        queries = queries.withColumn("asked_at", F.unix_micros("asked_at")).repartitionByRange(
            shuffle_partitions(queries.sparkSession), "asked_at").sortWithinPartitions("asked_at")
    files = materialize(entries, "search-entries").inputFiles()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = corpus = None
        for batch in filter(len, batches):
            if timed or corpus is None:
                times = pc.min_max(batch["asked_at"]).as_py() if timed else None
                table = stored_entries(files, keys, times and (times["min"], times["max"]))
                corpus = Corpus(table)
            yield from _answers(pa.Table.from_batches([batch]), table, corpus, method, k, max_df_ratio, k1, b)

    hit = StructType().add("rank", "integer").add("score", "double").add("entry", entries.schema["entry"].dataType)
    return queries.mapInArrow(answer, StructType().add("query", queries.schema["query"].dataType).add("hits", ArrayType(hit)))
