"""How far the sources of a language diverge in their words, and by which words.

Terms are counted where the texts lie, in packed form. Short terms become one or two 64-bit words,
which are radix-sorted; equal terms then lie side by side and are counted as runs. Longer terms are
kept as bytes, in buckets by length that are sorted on their own. Only one row for each term of a
source leaves a task.

All shares are whole numbers, so results don't depend on the order of any sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.common import blocks
from feedloom.operators.joins import small
from feedloom.storage import materialize

# Shares are counted in this many parts.
SCALE = 1_000_000_000

# Entries that a task collects before it sends them on.
HELD = 1 << 21

# Entries of one block of terms when sources are compared.
BLOCK_ENTRIES = 100_000

_TERM = np.zeros(256, bool)
_TERM[65:91] = _TERM[97:123] = _TERM[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by unsigned columns, the first one most significant, 16 bits at a time."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        for shift in range(0, 8 * column.dtype.itemsize, 16):
            digit = ((column >> column.dtype.type(shift)) & column.dtype.type(0xFFFF)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]  # a radix sort for 16 bits
    return order


def _order(terms: list[np.ndarray], groups: list[np.ndarray]) -> np.ndarray:
    """Stable order of packed terms within groups; long terms are sorted as bytes."""
    if terms[0].dtype.kind == "u":
        return radix_order([*groups, *terms])
    order = np.argsort(terms[0], kind="stable")
    return order[radix_order([g[order] for g in groups])] if groups else order


def _new(columns: list[np.ndarray]) -> np.ndarray:
    """Marks rows that differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def packed_terms(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """(width, first bytes, packed terms) of all terms of a block of bytes, by width.

    Terms of up to 8 and 16 bytes are one and two words, longer ones bytes of the next power of two.
    """
    part = _TERM[data]
    edges = np.flatnonzero(part[1:] != part[:-1]) + 1  # a block starts and ends with a space
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return
    width = np.maximum(8, 1 << np.ceil(np.log2(lengths)).astype(np.int64))
    data = np.concatenate([_LOWER[data], np.zeros(int(width.max()), np.uint8)])
    for size in np.unique(width).tolist():
        own = width == size
        first, length = starts[own], lengths[own]
        letters = np.lib.stride_tricks.sliding_window_view(data, size)[first]
        letters[np.arange(size) >= length[:, None]] = 0
        yield size, first, list(letters.view(">u8").astype(np.uint64).T) if size <= 16 else [letters.view(f"S{size}")[:, 0]]


def _unpacked(size: int, terms: list[np.ndarray]) -> pa.Array:
    """Packed terms as strings."""
    letters = (np.stack(terms, 1).astype(">u8") if size <= 16 else np.ascontiguousarray(terms[0])).view(np.uint8).reshape(-1, size)
    ends = np.cumsum((letters != 0).sum(1), dtype=np.int64)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(letters[letters != 0].tobytes()))


class _Held:
    """Counted terms of a width, waiting to be merged: columns of (row, count, term words)."""

    def __init__(self):
        self.parts: dict[int, list[list[np.ndarray]]] = {}
        self.entries = 0

    def add(self, rows: np.ndarray, starts: np.ndarray, data: np.ndarray) -> None:
        """Count the terms of each row's piece of a block."""
        for size, first, terms in packed_terms(data):
            row = rows[np.searchsorted(starts, first, "right") - 1]
            order = _order(terms, [])
            terms, row = [t[order] for t in terms], row[order]
            runs = np.flatnonzero(_new([*terms, row]))
            self.parts.setdefault(size, []).append([row[runs], np.diff(runs, append=len(row)), *[t[runs] for t in terms]])
            self.entries += len(runs)

    def merged(self, group_of: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
        """(group, term, count, rows that hold it), once for every term of a group; empties the store."""
        for size, parts in self.parts.items():
            row, count, *terms = (np.concatenate(c) for c in zip(*parts, strict=True))
            group = group_of[row]
            order = _order(terms, [group])
            row, count, group, terms = row[order], count[order], group[order], [t[order] for t in terms]
            new = _new([group, *terms])
            runs = np.flatnonzero(new)
            # A long text comes in several pieces: its rows lie side by side and count once.
            yield (group[runs], _unpacked(size, [t[runs] for t in terms]), np.add.reduceat(count, runs),
                   np.add.reduceat((new | _new([row])).astype(np.int64), runs))
        self.parts, self.entries = {}, 0


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): uses of a term in a source and the documents that hold it.

    Terms are runs of letters and characters beyond ASCII, A-Z lower-cased.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[tuple[str, str], int] = {}
        groups: list[int] = []  # of each row
        held = _Held()

        def flush() -> Iterator[pa.RecordBatch]:
            keys = [pa.array(c, pa.string()) for c in zip(*names, strict=True)]
            for group, term, n, rows in held.merged(np.array(groups, np.uint32)):
                for k in range(0, len(n), 1 << 17):
                    own = slice(k, k + (1 << 17))
                    yield pa.RecordBatch.from_arrays([*[key.take(pa.array(group[own])) for key in keys], term[own],
                                                      pa.array(n[own]), pa.array(rows[own])], ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            base = len(groups)
            for key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                groups.append(names.setdefault(key, len(names)))
            last = -1
            for rows, starts, data in blocks(t.as_py() for t in batch.column(2)):
                if held.entries >= HELD and rows[0] != last:  # never between the pieces of a text
                    yield from flush()
                held.add(rows + base, starts, data)
                last = rows[-1]
        if held.entries:
            yield from flush()

    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n, size, types):
    """1 + the whole parts of SCALE that n + 1 uses are of all uses and terms; null without terms."""
    return F.expr(f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * CAST({n} + 1 AS DECIMAL(20, 0)) div nullif(CAST({size} + {types} AS DECIMAL(20, 0)), 0)")


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of every source of a language from every other, summed over one block of terms.

    ``terms`` has the shares of the terms that a source uses, ``sources`` those of an unused term.
    """
    names = sources.column("source").to_pylist()
    place = {name: k for k, name in enumerate(names)}
    unused = sources.column("unused").fill_null(1).to_numpy()
    total = np.zeros((len(names), len(names)), np.int64)
    if terms.num_rows:
        term = terms.column("term").combine_chunks().dictionary_encode()
        of = term.indices.to_numpy()
        row = np.array([place[s] for s in terms.column("source").to_pylist()])
        share = terms.column("share").to_numpy()
        order = np.argsort(of, kind="stable")
        of, row, share = of[order], row[order], share[order]
        width = max(1, (1 << 20) // len(names))
        for a in range(0, len(term.dictionary), width):
            b = min(a + width, len(term.dictionary))
            own = slice(*np.searchsorted(of, (a, b)))
            shares = np.repeat(unused[:, None], b - a, 1)
            shares[row[own], of[own] - a] = share[own]
            for k, one in enumerate(shares):
                apart = one - shares
                total[k] += (apart * apart // shares).sum(1)
    one, two = np.nonzero(~np.eye(len(names), dtype=bool))
    names = pa.array(names, pa.string())
    return pa.table({"lang": pa.repeat(sources.column("lang")[0], len(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(two)), "value": total[one, two]})


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language by the shares of their terms.

    ``docs`` has lang, source and text; nulls count as empty, and every (lang, source) that occurs is
    reported. A language keeps the terms that at least ``least_docs`` of its documents hold. The share of
    a term with ``n`` uses is 1 + floor(1e9 (n + 1) / (all uses + terms)), and a share p diverges from q by
    floor((p - q)^2 / q).

    Returns lang, source, part, item, value and rank (by value, then item). Part 'pair' has a row for
    every other source of the language, with the sum over all terms; part 'term' the ``top`` terms that
    the source uses more than its language does. Repeated rows count as documents of their own. An empty
    table gives no rows.
    """
    alike = Window.partitionBy("lang", "term")
    kept = materialize(count_terms(docs)
                       .withColumn("in_docs", F.sum("docs").over(alike)).where(F.col("in_docs") >= least_docs)
                       .select("lang", "source", "term", "n", F.sum("n").over(alike).alias("lang_n"),
                               (F.min("source").over(alike) == F.col("source")).alias("once")))

    langs = kept.groupBy("lang").agg(F.count_if("once").alias("types"), F.sum("n").alias("lang_size"),
                                     F.ceil(F.count(F.lit(1)) / BLOCK_ENTRIES).alias("blocks"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = (docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
              .join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["size", "types", "lang_size"]).fillna(1, ["blocks"]))
    groups = materialize(groups)

    used = (kept.join(small(groups), ["lang", "source"])
            .withColumn("share", _share("n", "size", "types")).withColumn("lang_share", _share("lang_n", "lang_size", "types")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (used.where("share > lang_share")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr("(share - lang_share) * (share - lang_share) div lang_share").alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))

    entries = used.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "share")
    unused = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source",
                           _share("0", "size", "types").alias("unused"))
    pairs = (entries.groupBy("lang", "block").cogroup(unused.groupBy("lang", "block"))
             .applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(by_value)))
    return pairs.union(terms)
