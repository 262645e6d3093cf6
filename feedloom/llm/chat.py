"""Chat formatting with typed content parts.

A message is a list of parts: text, image, audio or document. A visitor walks through them in order
and flattens each into the chat's text: text as it is, anything else as a placeholder such as
``<|image|>``. For every placeholder it records the attachment, its place and the number of tokens
it expands to in the model's input. The spans of the assistant's texts are the loss mask.

Control strings start with ``<|``. Where a text or a role has ``<``, any number of backslashes and
``|``, one more backslash is put before the bar, so no text can forge a turn, and reading the
output back gives the texts exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

_CHAT = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()), ("position", pa.int64()),
                                        ("tokens", pa.int64())])))])
CHAT = ("conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>, "
        "attachments array<struct<kind:string,uri:string,position:long,tokens:long>>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role(role: str) -> str:
    """A role takes one line: backslashes and line ends are spelled out."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _joined_texts(parts: list[dict]) -> Iterator[dict]:
    """The parts with neighbouring texts joined, so that a control string can't be spread over several."""
    held = None
    for part in parts:
        if (part["kind"] or "text") != "text":
            if held:
                yield held
            held = None
            yield part
        else:
            held = part | {"text": (held["text"] if held else "") + (part["text"] or "")}
    if held:
        yield held


class Flattener:
    """Visits the parts of a chat and builds its text."""

    def __init__(self, patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 768):
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens
        self.parts: list[str] = []
        self.length = 0
        self.attachments: list[dict] = []
        self.spans: list[dict] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    def visit(self, part: dict) -> None:
        visitor: Callable[[dict], None] = getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_other)
        visitor(part)

    def visit_text(self, part: dict) -> None:
        self.add(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self.attach(part, math.ceil((part["width"] or 1) / self.patch) * math.ceil((part["height"] or 1) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 1) * self.page_tokens)

    def visit_other(self, part: dict) -> None:
        raise ValueError(f"unknown kind of content part: {part['kind']}")

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "position": self.length, "tokens": max(1, tokens)})
        self.add(f"<|{part['kind']}|>")

    def turn(self, role: str, parts: list[dict]) -> None:
        self.add(f"{START}{_role(role)}\n")
        begin = self.length
        for part in _joined_texts(parts):
            before = self.length
            self.visit(part)
            if role == "assistant" and (part["kind"] or "text") == "text" and self.length > before:
                if self.spans and self.spans[-1]["end"] == before > begin:
                    self.spans[-1]["end"] = self.length
                else:
                    self.spans.append({"start": before, "end": self.length})
        self.add(f"{END}\n")


def text_parts(text: Column) -> Column:
    """A plain text as a list of one part; null counts as empty."""
    empty = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            *[F.lit(None).cast(t).alias(n) for n, t in empty.items()]))


def format_chats(messages: DataFrame) -> DataFrame:
    """One formatted chat per conversation of (conv_id, turn, role, parts) messages.

    Returns conv_id, formatted, loss_spans (code points of assistant texts in ``formatted``) and
    attachments (kind, uri, position of the placeholder, expanded tokens). Messages are ordered by
    turn, null first; equal turns by role and text, and repeated messages all stay. A null role is
    an empty one. A conversation is one output row, so its messages meet in one task.
    """
    turns = (messages.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), "parts").alias("_m"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("_m")).alias("messages")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(k, 512) for k in range(0, batch.num_rows, 512)):
                out = []
                for row in some.to_pylist():
                    chat = Flattener()
                    for m in row["messages"]:
                        chat.turn(m["role"], m["parts"] or [])
                    out.append({"conv_id": row["conv_id"], "formatted": "".join(chat.parts), "loss_spans": chat.spans,
                                "attachments": chat.attachments})
                if out:
                    yield pa.RecordBatch.from_pylist(out, _CHAT)

    return turns.mapInArrow(build, CHAT)


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted chat; placeholders stay as they are in the text."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition("\n")
        turns.append((_read_role(role), unescape(text[: text.rindex(END)])))
    return turns
