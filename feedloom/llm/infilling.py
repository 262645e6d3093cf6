"""Fill-in-the-middle examples: documents cut in three, the middle moved to the end.

Texts are cut as UTF-8 bytes, while cuts are drawn and reported in units and code points. A sparse
exception index joins the two: it records only the characters of several bytes, with their positions
and the bytes they take beyond one. A search in it converts a position; between exceptions, and so in
all ASCII text, bytes and code points advance together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class WideChars:
    """The characters of a UTF-8 text that take several bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)  # their first bytes
        lead = data[self.bytes_at]
        # Bytes beyond one a character, summed over the exceptions before each one and over all.
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self.chars_at = self.bytes_at - self.excess[:-1]
        self.chars = len(data) - int(self.excess[-1])

    def char_of(self, byte: int) -> int:
        """Code points before a character's first byte."""
        return int(byte - self.excess[np.searchsorted(self.bytes_at, byte)])

    def byte_of(self, char: int) -> int:
        """Bytes before a code point."""
        return int(char + self.excess[np.searchsorted(self.chars_at, char)])


def _unit_starts(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of each unit: a run of ASCII letters or one other character."""
    letter = (data | 0x20) - np.uint8(97) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def _position(marks: np.ndarray, n: int, block: int = 1 << 20) -> int:
    """Index of the n-th mark from 0, or the end; long texts are searched block by block."""
    for at in range(0, len(marks), block):
        here = int(np.count_nonzero(marks[at:at + block]))
        if n < here:
            return at + int(np.flatnonzero(marks[at:at + block])[n])
        n -= here
    return len(marks)


def infill(raw: bytes, key: str, by_char: bool = False, moved: int = 90, suffix_first: int = 20) -> tuple:
    """(units, form, code points of prefix and middle, output) of one text; see ``fill_in_middle``."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    draws = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    data = np.frombuffer(raw, np.uint8)
    wide = WideChars(data)
    marks = None if by_char else _unit_starts(data)
    n = wide.chars if by_char else int(np.count_nonzero(marks))
    if not raw or draws[2] % 100 >= moved or any(mark in raw for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, raw
    cuts = sorted(d % (n + 1) for d in draws[:2])
    a, b = (wide.byte_of(c) if by_char else _position(marks, c) for c in cuts)
    one, two = wide.char_of(a), wide.char_of(b)
    prefix, middle, suffix = raw[:a], raw[a:b], raw[b:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", one, two - one, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", one, two - one, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def restore(output: bytes, form: str) -> bytes:
    """The text of an example."""
    if form == "plain":
        return output
    first, _, middle = output.partition(MIDDLE)
    if form == "spm":
        suffix, _, prefix = first[len(SUFFIX):].partition(PREFIX)
    else:
        prefix, _, suffix = first[len(PREFIX):].partition(SUFFIX)
    return b"".join((prefix, middle, suffix))


def fill_in_middle(docs: DataFrame, seed: str = "1", by_char: bool = False, moved: int = 90, suffix_first: int = 20) -> DataFrame:
    """One example for each (doc_id, text) document.

    A text is cut at two places between its units: runs of ASCII letters and single other characters,
    or single characters with ``by_char``. Places and form are drawn from the SHA-256 of
    ``seed:doc_id``, so a rerun gives the same examples. Of 100 texts about ``moved`` are rearranged,
    ``suffix_first`` of 100 of these as '<S>suffix<P>prefix<M>middle' (form 'spm'), the others as
    '<P>prefix<S>suffix<M>middle' ('psm'). The rest stays 'plain', as do empty texts and those that hold
    one of the three marks.

    Returns doc_id, n (units), form, prefix_chars and middle_chars (code points; null if plain) and
    output. Null texts count as empty. Rows without a doc_id draw as if it were empty, and repeated rows
    give equal examples.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                            ("middle_chars", pa.int64()), ("output", pa.string())])
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
                own = doc_id.as_py()
                rows.append((own, *infill(text.as_py() or b"", f"{seed}:{'' if own is None else own}", by_char, moved, suffix_first)))
                size += len(rows[-1][-1])
                if size > 1 << 24:
                    yield _batch(rows, schema)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(examples, FORMS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    *columns, output = zip(*rows, strict=True)
    arrays = [pa.array(c, t) for c, t in zip(columns, schema.types, strict=False)]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(output, pa.binary()).cast(pa.string())], schema=schema)


def restore_texts(examples: DataFrame) -> DataFrame:
    """The examples with ``text``, rebuilt from form and output alone; a column of that name is replaced."""
    rest = examples.drop("text")
    names = [*rest.columns, "text"]
    form, output = names.index("form"), names.index("output")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [restore(o.as_py(), f.as_py()) for f, o in zip(batch.column(form), batch.column(output).cast(pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names)

    return rest.mapInArrow(rebuild, StructType([*rest.schema, StructField("text", StringType())]))
