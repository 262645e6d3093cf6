"""Groups of near-copies among texts: an exact Jaccard join of word shingles by shared parts.

A text is its set of word shingles. A set is dealt into parts by the hashes of its shingles. For sets
of a size band, the similarity bounds the number of shingles that two linked sets don't share, and so
the number of parts in which they differ. There are more parts than that, so linked sets agree in at
least a known number of parts (the pigeonhole principle).

Parts that hold no more than a common passage are shared by many texts. As linked sets agree in
several parts, each set can leave out as many of its most common ones, less one, and still shares a
part with every set that it is linked with. What remains connects texts into families, which are
hardly larger than the groups of near-copies. Whole sets are compared within a family only, so no
link is missed and none is wrong. Texts that are connected already are not compared again: a task
returns fewer links than it has texts.

Parts meet in packed form: each task sends, for every range of part keys, one row with all its keys.
A large family is compared a pair of blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.common import mix, word_hashes
from feedloom.operators.components import connected_components
from feedloom.operators.joins import small, spread_join
from feedloom.storage import materialize

BAND_GROWTH = 1.6
SMALL_GROUP = 8  # texts of a part that are gathered in one row
HELD_PARTS = 1 << 19  # that a task holds before it sends them
NEEDED_ROWS = 2_000_000  # short rows on texts to compare, that are sent to every executor
BLOCK_ROWS = 256  # of a family, up to MANY_BLOCKS blocks; then blocks grow, as every text is copied for each of them
MANY_BLOCKS = 16
MOST_ROWS = 4096  # of any block
MOST_SHINGLES = 1 << 20  # of any block
SENT_ROWS = 512  # of whole sets in a batch
SKETCH_BITS = (1024, 8192)  # least and most of a short sketch


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; a shorter text is one run."""
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = mix(runs * np.uint64(3) + words[k: k + len(runs)])
    return np.unique(runs)


def set_name(items: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    return int(mix(np.array([mix(items + np.uint64(1)).sum() + np.uint64(len(items))], np.uint64)).view(np.int64)[0])


def short_sketch(items: np.ndarray, bits: int) -> np.ndarray:
    """Every shingle flips one bit, so two sketches differ in no more bits than the sets have shingles that are not shared."""
    flips = np.bincount((mix(items + np.uint64(7)) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(flips & 1).view(np.uint64)


class Parts:
    """Sizes of bands and numbers of parts for a similarity of ``percent`` in 100."""

    def __init__(self, percent: int):
        self.percent = percent
        lows = [1]
        while lows[-1] < 1 << 40:
            lows.append(max(lows[-1] + 1, int(lows[-1] * BAND_GROWTH)))
        self.lows = np.array(lows)
        most = 2 * (self.lows[1:] - 1)
        self.apart = most * (100 - percent) // (100 + percent)  # shingles not shared by linked sets of a band
        self.agree = 12 + self.apart * 8 // 100  # parts in which linked sets agree at least

    def _dealt(self, items: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
        """(band, hashes, part of each hash, parts that the set needs) for each band of sets that it may be linked with."""
        band = int(np.searchsorted(self.lows, len(items), "right")) - 1
        # A set of the next band can be linked too, if its smallest size is in reach.
        for b in (band, band + 1) if 100 * len(items) >= self.percent * self.lows[band + 1] else (band,):
            largest = min(int(self.lows[b + 1]) - 1, 100 * len(items) // self.percent)  # set of the band that may be linked
            apart = (len(items) + largest) * (100 - self.percent) // (100 + self.percent)
            if apart == 0:
                continue  # only equal sets are that similar
            hashes = mix(items ^ np.uint64(b))
            # Of the first parts, no more differ than shingles do: a smaller set needs fewer of them.
            yield b, hashes, (hashes % np.uint64(self.apart[b] + self.agree[b])).astype(np.int64), int(apart + self.agree[b])

    def keys(self, items: np.ndarray) -> np.ndarray:
        """Keys of the parts by which a set meets every set it may be linked with."""
        keys = []
        for b, hashes, part, needed in self._dealt(items):
            sums = np.zeros(int(self.apart[b] + self.agree[b]), np.uint64)
            np.bitwise_xor.at(sums, part, mix(hashes + np.uint64(1)))
            sums = sums[:needed]
            key = mix(sums + mix(np.arange(needed, dtype=np.uint64) + np.uint64(b << 32)))
            empty = sums == 0
            # Linked sets share at least two of these keys: with fewer empty parts, two that agree are not empty.
            keys.append(key if empty.sum() >= self.agree[b] - 1 else key[~empty])
        return np.concatenate(keys) if keys else np.zeros(0, np.uint64)

    def spare(self, items: np.ndarray) -> int:
        """How many of its most common keys a set can leave out and still share one with every set it is linked with."""
        spare = [self.agree[b] - 2 - (np.bincount(part, minlength=needed)[:needed] == 0).sum() for b, _, part, needed in self._dealt(items)]
        return max(1, int(min(spare, default=1)))


def _text_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set, spare) of each text; an empty text has neither of the last two."""
    parts = Parts(percent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, spare = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows, [None] * batch.num_rows
            for row, words in word_hashes(batch.column(1).to_pylist()):
                items = shingles(words, width)
                sizes[row], names[row], spare[row] = len(items), set_name(items), parts.spare(items)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(names, pa.int64()), pa.array(spare, pa.int32())],
                                             ["doc_id", "n_shingles", "set", "spare"])

    return texts.mapInArrow(read, "doc_id long, n_shingles long, set long, spare int")


def _shared_parts(texts: DataFrame, width: int, percent: int, ranges: int) -> DataFrame:
    """(part, set) for every part that at least two different sets have.

    The leading bits of a part's key are its range, of which there are at least ``ranges``, and are
    sent once for all its keys; the next 32 bits are sent with each key. Parts that agree in all of
    these count as one, which adds a few candidates.
    """
    keys = Parts(percent)
    schema = "range long, parts binary, sets binary, shared boolean"
    bits = min(31, (ranges - 1).bit_length())

    def packed(parts: np.ndarray, sets: np.ndarray, shared: bool) -> Iterator[tuple]:
        if not len(parts):
            return
        order = np.argsort(parts)
        parts, sets = parts[order], sets[order]
        of = parts >> np.uint64(64 - bits)
        parts = (parts >> np.uint64(32 - bits)).astype(np.uint32)
        cuts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        for a, b in zip(cuts, [*cuts[1:], len(of)], strict=True):
            yield int(of[a]), parts[a:b].tobytes(), sets[a:b].tobytes(), shared

    def packed_sets(own: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        parts = np.concatenate(list(own.values()))
        sets = np.repeat(np.fromiter(own, np.int64, len(own)), [len(p) for p in own.values()])
        order = np.argsort(parts, kind="stable")
        parts, sets = parts[order], sets[order]
        again = np.concatenate([[False], parts[1:] == parts[:-1]]) if len(parts) else np.zeros(0, bool)
        both = again | np.append(again[1:], False) if len(parts) else again
        # A part that repeats here is shared for certain: one row stands for it where parts meet.
        rows = [*packed(parts[~again], sets[~again], False), *packed(parts[both], sets[both], True)]
        for k in range(0, len(rows), 4096):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows[k:k + 4096], strict=True), (pa.int64(), pa.binary(), pa.binary(), pa.bool_()), strict=True)],
                ["range", "parts", "sets", "shared"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: dict[int, np.ndarray] = {}
            held = 0
            for _, words in word_hashes(batch.column(0).to_pylist()):
                items = shingles(words, width)
                name = set_name(items)
                if name not in own:
                    own[name] = keys.keys(items)
                    held += len(own[name])
                if held > HELD_PARTS:
                    yield from packed_sets(own)
                    own, held = {}, 0
            if own:
                yield from packed_sets(own)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, sets = None, [], []

        def named(of: int, keys: bytes) -> np.ndarray:
            return (np.int64(of) << 32) + np.frombuffer(keys, np.uint32)

        def shared_of() -> pa.RecordBatch:
            part, name = np.concatenate(parts), np.concatenate(sets)
            order = np.lexsort((name, part))
            part, name = part[order], name[order]
            new = np.concatenate([[True], (part[1:] != part[:-1]) | (name[1:] != name[:-1])])
            part, name = part[new], name[new]
            same = np.concatenate([part[1:] == part[:-1], [False]])
            same[1:] |= same[:-1].copy()
            return pa.RecordBatch.from_arrays([pa.array(part[same]), pa.array(name[same])], ["part", "set"])

        for batch in batches:
            for of, p, s, shared in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                p, s = named(of, p), np.frombuffer(s, np.int64)
                if shared:
                    yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(s)], ["part", "set"])
                    continue
                if of != held and parts:
                    yield shared_of()
                    parts, sets = [], []
                held = of
                parts.append(p)
                sets.append(s)
        if parts:
            yield shared_of()

    # What is known to be shared goes anywhere, the rest meets by its range.
    place = F.when(F.col("shared"), F.xxhash64("range", "sets")).otherwise(F.col("range"))
    return (texts.select("text").mapInArrow(cut, schema).repartition(place)
            .sortWithinPartitions("range").mapInArrow(meet, "part long, set long"))


def _families(parts: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of the sets that shared parts connect, when each set leaves out its most common parts."""
    # Few parts have many texts, so only their sizes are kept and joined.
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > SMALL_GROUP)
    sized = spread_join(parts, small(materialize(sizes.withColumnRenamed("part", "_part"))), "part", "_part", "left").drop("_part")
    common_first = Window.partitionBy("set").orderBy(F.desc_nulls_last("size"), "part")
    kept = materialize(sized.join(sets.select("set", "spare"), "set").withColumn("_rank", F.row_number().over(common_first))
                       .where("_rank > spare").select("part", "set", "size"))

    few = kept.where("size IS NULL").groupBy("part").agg(F.collect_set("set").alias("all"))
    few = few.where(F.size("all") > 1).select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
    many = kept.where("size IS NOT NULL")
    least = many.groupBy("part").agg(F.min("set").alias("a")).withColumnRenamed("part", "_part")
    many = spread_join(many, small(materialize(least)), "part", "_part").select("a", F.col("set").alias("b"))
    return connected_components(few.union(many))


def linked_sets(names: np.ndarray, items: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which links connect, without a pair that others connect already.

    Sets of one block are not compared if there are two blocks.
    """
    sizes = np.array([len(x) for x in items])
    order = np.argsort(sizes, kind="stable")
    names, items, block, sizes = names[order], [items[k] for k in order], block[order], sizes[order]
    bits = min(max(SKETCH_BITS[0], 1 << int(sizes[-1] - 1).bit_length()), SKETCH_BITS[1])
    sketch = np.stack([short_sketch(x, bits) for x in items])
    within = (block == block[0]).all()
    ends = np.searchsorted(sizes, 100 * sizes // percent, "right")  # larger sets are not similar
    group, links = np.arange(len(items)), []
    for k, end in enumerate(ends.tolist()):
        rest = k + 1 + np.flatnonzero((group[k + 1:end] != group[k]) & (within | (block[k + 1:end] != block[k])))
        differ = np.bitwise_count(sketch[rest] ^ sketch[k]).sum(-1, dtype=np.int64)
        for other in rest[differ * (100 + percent) <= (sizes[rest] + sizes[k]) * (100 - percent)].tolist():
            if group[other] == group[k]:
                continue
            both = np.concatenate([items[k], items[other]])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                links.append((int(names[k]), int(names[other])))
                group[group == group[other]] = group[k]
    return links


def _links(families: DataFrame, texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b) links that connect the near-copies of each family, compared on their whole shingles."""
    members = materialize(spread_join(sets, families, "set", "node").select("set", "doc", "n_shingles", F.col("component").alias("family")))
    rows, total = F.count(F.lit(1)), F.sum("n_shingles")
    blocks = members.groupBy("family").agg(F.greatest(
        F.least(F.ceil(rows / BLOCK_ROWS), F.lit(MANY_BLOCKS)), F.ceil(rows / MOST_ROWS), F.ceil(total / MOST_SHINGLES)).alias("blocks"))
    blocks = blocks.where("blocks > 1").withColumnRenamed("family", "_family")
    needed = (spread_join(members, small(materialize(blocks)), "family", "_family", "left")
              .select("set", "doc", "family", F.coalesce("blocks", F.lit(1)).cast("long").alias("blocks")))

    def items_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = batch.column(0).to_pylist()
            rows, items = [], []

            def found() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([*(c.take(pa.array(rows, pa.int64())) for c in batch.columns[:3]), pa.array(items, pa.binary())],
                                                  ["set", "family", "blocks", "items"])

            for row, words in word_hashes(batch.column(3).to_pylist()):
                own = shingles(words, width)
                if set_name(own) == expected[row]:  # another row may have the same doc_id
                    rows.append(row)
                    items.append(own.tobytes())
                if len(rows) == SENT_ROWS:
                    yield found()
                    rows, items = [], []
            yield found()

    def compare(group: pa.Table) -> pa.Table:
        names, first = np.unique(group.column("set").to_numpy(), return_index=True)  # rows may repeat
        items = group.column("items")
        links = linked_sets(names, [np.frombuffer(items[int(k)].as_buffer(), np.uint64) for k in first],
                            group.column("block").to_numpy()[first], percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    items = (texts.join(small(materialize(needed), NEEDED_ROWS), F.col("doc_id") == F.col("doc")).select("set", "family", "blocks", "text")
             .mapInArrow(items_of, "set long, family long, blocks long, items binary")
             .withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
             .withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("set", "items", "family", "block", F.least("block", "_with").alias("one"), F.greatest("block", "_with").alias("two")))
    return items.groupBy("family", "one", "two").applyInArrow(compare, "a long, b long")


def near_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Near-copies among (doc_id, text) documents.

    Texts are compared whole as sets of ``width``-word shingles, A-Z lower-cased; a text with fewer
    words is one shingle. Two are linked when they share at least ``percent`` in 100 of the shingles
    of both. Returns one row per document: doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links. Null and empty texts and documents without a doc_id are linked with nothing.
    """
    own = materialize(_text_sets(docs.select("doc_id", "text"), width, percent))
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sets = materialize(own.where("set IS NOT NULL AND doc_id IS NOT NULL").groupBy("set", "n_shingles", "spare").agg(F.min("doc_id").alias("doc")))
    parts = materialize(_shared_parts(texts, width, percent, max(2048, own.count() // 2048)).distinct())
    components = connected_components(_links(_families(parts, sets), texts, sets, width, percent))

    of = materialize(spread_join(sets, components, "set", "node").select("set", "doc", "component"))
    least = of.groupBy("component").agg(F.min("doc").alias("component_id")).withColumnRenamed("component", "_c")
    linked = spread_join(of, least, "component", "_c").select("set", "component_id")
    alone = sets.join(linked, "set", "left").select(F.col("set").alias("_set"), F.coalesce("component_id", "doc").alias("component_id"))
    return (spread_join(own, alone, "set", "_set", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
