"""Pack token pieces into as few fixed-length sequences as possible.

Pieces are dealt into groups of bounded size that tasks pack side by side.
A group starts from a best-fit packing, longest pieces first, and improves it
by local search: while the free space adds up to a whole sequence, the
emptiest sequence gives its pieces to fuller ones, by a move, a swap of one
for one, or one piece for two shorter ones. Each step raises the sum of the
squared fills; it ends when sequences are emptied or nothing fits. What the
emptiest sequences of each group hold is then packed again across groups.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.scratch import Scratch
from vulnlake.llm.tokens import MEMO_WORDS, token_pieces
from vulnlake.sources.tables import read_table

GROUP_ROWS = 20_000
FAN_IN = 50
SEQUENCE_BITS = 24


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows in bins: each row, longest first, goes where it leaves least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room for exactly r more
    for row in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[row])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(row)
        else:
            room, at = capacity, len(bins)
            bins.append([row])
        if room > length:
            with_room[room - length].append(at)
            rooms |= 1 << room - length
    return bins


def _exchange(pool: list[tuple[int, int]], held: list[tuple[int, int]], room: int):
    """The exchange that fills a bin most: the pool's piece to take and the
    bin's none, one or two pieces to give, as (gain, taken, given)."""
    best = (0, None, ())
    for given in [(), *((x,) for x in held), *combinations(held, 2)]:
        freed = sum(length for length, _ in given)
        at = bisect_right(pool, (freed + room, float("inf"))) - 1
        if at >= 0 and pool[at][0] - freed > best[0]:
            best = (pool[at][0] - freed, pool[at], given)
    return best


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty bins, the emptiest first, while all free space together would
    hold a whole bin and an exchange still succeeds."""
    size = lengths.tolist()
    full = [b for b in bins if sum(size[r] for r in b) == capacity]
    open_bins = [[sum(size[r] for r in b), b] for b in bins if sum(size[r] for r in b) < capacity]
    while len(open_bins) * capacity - sum(fill for fill, _ in open_bins) >= capacity:
        open_bins.sort(key=lambda b: b[0])
        emptiest = open_bins.pop(0)
        pool = sorted((size[r], r) for r in emptiest[1])
        changed = False
        for target in reversed(open_bins):
            while pool and target[0] < capacity:
                gain, taken, given = _exchange(pool, [(size[r], r) for r in target[1]], capacity - target[0])
                if not gain:
                    break
                pool.remove(taken)
                target[1].append(taken[1])
                for piece in given:
                    target[1].remove(piece[1])
                    insort(pool, piece)
                target[0] += gain
                changed = True
            if not pool:
                break
        if pool:
            open_bins.append([sum(length for length, _ in pool), [r for _, r in pool]])
        full += [b for fill, b in open_bins if fill == capacity]
        open_bins = [b for b in open_bins if b[0] < capacity]
        if not changed:
            break
    return full + [b for _, b in open_bins]


def pack_group(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: its bin, its offset there and the bin's fill."""
    bins = local_search(best_fit(lengths, capacity), lengths, capacity)
    rows = np.fromiter((r for b in bins for r in b), np.int64, len(lengths))
    counts = np.array([len(b) for b in bins], np.int64)
    first = np.cumsum(counts) - counts
    ends = np.cumsum(lengths[rows])
    starts = ends - lengths[rows]
    fills = np.add.reduceat(lengths[rows], first) if len(rows) else counts
    number, offset, fill = (np.empty(len(lengths), np.int64) for _ in range(3))
    number[rows] = np.repeat(np.arange(len(bins)), counts)
    offset[rows] = starts - np.repeat(starts[first], counts)
    fill[rows] = np.repeat(fills, counts)
    return number, offset, fill


def _pack_round(pieces: DataFrame, groups: int, capacity: int, level: int, hand_over: int) -> DataFrame:
    """Pack each group; ``open`` marks at most ``hand_over`` rows of its
    emptiest sequences, for the next round."""

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        number, offset, fill = pack_group(lengths, capacity)
        order = np.lexsort((number, fill))
        cut = order[:hand_over + 1]
        kept_whole = number[cut[-1]] if len(order) > hand_over else -1
        open_rows = np.zeros(len(lengths), bool)
        open_rows[cut[(number[cut] != kept_whole) & (fill[cut] < capacity)]] = True
        group = table["_group"][0].as_py()
        sequence = ((level << 32) + group << SEQUENCE_BITS) + number
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)).append_column("open", pa.array(open_rows)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long, open boolean")


def pack(pieces: DataFrame, capacity: int, scratch: Scratch, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from
    1 to ``capacity`` and any other columns. ``pieces`` must be a stored table.

    Pieces of full length are sequences of their own. The others are dealt
    evenly by position, so repeated rows and ids crowd no group.
    """
    done = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest, level = pieces.where(F.col("length") < capacity), 0
    groups = -(-rest.count() // group_rows)
    while groups:
        last = groups == 1
        packed = scratch.keep(_pack_round(rest, groups, capacity, level, 0 if last else group_rows // FAN_IN), "packed")
        done = done.unionByName(packed.where("not open").drop("open"))
        rest, level = packed.where("open").select(*pieces.columns), level + 1
        groups = 0 if last else -(-groups // FAN_IN)
    return done


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, memo_words: int = MEMO_WORDS) -> DataFrame:
    """Where each piece of ``docs`` (doc_id, text) lies in the training
    sequences: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Null and empty texts hold the end id alone. Rows with the same doc_id are
    packed each for itself. An empty table gives no sequences.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = token_pieces(docs, tokenizer, capacity, memo_words).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(scratch.keep(pieces, "pieces"), capacity, scratch)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), default_tokenizer())
