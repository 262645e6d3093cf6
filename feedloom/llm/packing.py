"""Packing tokenized documents into windows of near-equal fill by multiway differencing.

Documents are tokenized once. Whole windows are cut off long documents; the rests are packed in
groups. In a group, each rest starts as a partial partition with one filled window. The two partial
partitions with the largest imbalance are merged again and again, the fullest windows of one with
the emptiest of the other (Karmarkar and Karp's differencing for many parts), which leaves windows
of near-equal size. If one exceeds the capacity, the group gets one window more.

Groups are packed inside the tasks that read the documents, so nothing is shuffled and no task
holds more than one group of token ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# How the tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The one control string of the vocabulary. In a text it is one token, too.
END_OF_TEXT = "<|endoftext|>"

# Characters tokenized in one call; longer texts are cut where no token can span.
CALL_CHARS = 1 << 20

PACKED = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, token_ids binary"

_encodings: dict = {}


def byte_bpe(path: str | None = None):
    """Encoder of the byte-level vocabulary in a file of ranks; the next id after these stands for ``END_OF_TEXT``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if path not in _encodings:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return _encodings[path]


def token_ids(encoding, text: str | None) -> np.ndarray:
    """Ids of a whole text. Long texts are encoded in parts, cut between a letter and a following space."""
    text = text or ""
    parts, start = [], 0
    while len(text) - start > CALL_CHARS:
        cut = start + CALL_CHARS
        while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalpha()):
            cut += 1
        parts.append(encoding.encode_to_numpy(text[start:cut], allowed_special="all"))
        start = cut
    parts.append(encoding.encode_to_numpy(text[start:], allowed_special="all"))
    return np.concatenate(parts).astype("<u4")


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` windows of near-equal sums; returns the items of each.

    A partial partition is kept as its non-empty windows only: (sum, items), fullest first. All
    others are empty, which is the same as the usual form with every window listed.
    """
    heap = [(-size, item, [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        free = windows - len(b)  # the fullest windows of a that meet empty ones of b
        merged = a[:free] + [(size + a[k][0], (items, a[k][1])) if k < len(a) else (size, items)
                             for k, (size, items) in enumerate(reversed(b), free)]
        merged.sort(key=lambda window: -window[0])
        if len(merged) == windows:  # only differences between windows matter
            least = merged[-1][0]
            merged = [(size - least, items) for size, items in merged]
        heapq.heappush(heap, (-merged[0][0], serial, merged))
        serial += 1
    return [_flat(items) for _, items in heap[0][2]] if heap else []


def _flat(items) -> list[int]:
    out, stack = [], [items]
    while stack:
        x = stack.pop()
        if isinstance(x, tuple):
            stack.extend(x)
        else:
            out.append(x)
    return out


def pack_group(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows, counted up from the least possible number, that keep to the capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = balance(sizes, windows)
        if max((sum(sizes[i] for i in w) for w in dealt), default=0) <= capacity:
            return dealt
        windows += 1


def pack_documents(docs: DataFrame, capacity: int = 1024, piece: int = 256, group_tokens: int = 1 << 18,
                   end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Pack (doc_id, text) into sequences of at most ``capacity`` ids; one row per piece.

    A document's ids are those of its whole text, then ``end_id``; null text counts as empty. Whole
    windows are sequences of their own, the rest of a document is cut into pieces of at most
    ``piece`` ids, which fill the other windows. Returns doc_id, start (the document's ids before
    the piece), doc_tokens, sequence_id, offset (in the sequence, gapless) and token_ids
    (little-endian unsigned 32-bit). Repeated rows are packed as often as they occur. An empty
    table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        out: list[tuple] = []
        rests: list[tuple] = []
        held = made = 0

        def flush() -> pa.RecordBatch:
            nonlocal out, made
            columns = list(zip(*out, strict=True))
            out, made = [], 0
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if k == 5 else pa.int64()) for k, c in enumerate(columns)],
                ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "token_ids"])

        def deal() -> None:
            nonlocal rests, held, sequence, made
            for window in pack_group([len(r[3]) for r in rests], capacity):
                offset = 0
                for k in sorted(window):
                    doc, start, total, ids = rests[k]
                    out.append((doc, start, total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
                made += offset
            rests, held = [], 0

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(encoding, text.as_py()), np.uint32(end_id)).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    out.append((doc, start, len(ids), sequence, 0, ids[start:start + capacity].tobytes()))
                    sequence += 1
                made += whole
                for start in range(whole, len(ids), piece):
                    rests.append((doc, start, len(ids), ids[start:start + piece]))
                held += len(ids) - whole
                if held >= group_tokens:
                    deal()
                if made >= 4 * group_tokens:
                    yield flush()
        if rests:
            deal()
        if out:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)
