"""Formats conversations as training text.

A message is a list of typed parts. A visitor writes them in order into one
text: text parts as they are, attachments as placeholders, with a record of
what each refers to and how many tokens it will take. Control marks start
with ``<|``; inside texts that pair gets a backslash, which reading back
removes.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
FORMATTED = (
    "conv_id long, turn long, formatted string, loss_start int, loss_end int, "
    "attachments array<struct<kind:string,uri:string,place:int,tokens:int>>"
)


def escape(text: str) -> str:
    """Keep control marks out of a text, reversibly."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class PartWriter:
    """Visits the parts of one message and writes its text.

    Tokens of an attachment: an image has one per square of ``patch`` pixels,
    audio ``per_second`` and a document ``per_page``; unknown sizes count as
    one unit. Parts of unknown kind are written as text, and fields that a part
    lacks are read as null. Texts that follow each other are escaped as one, so
    that no control mark can arise where they meet.
    """

    patch: int = 28
    per_second: float = 12.5
    per_page: int = 800
    text: str = ""
    said: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict | None) -> None:
        if part:
            getattr(self, f"visit_{part.get('kind')}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.said.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        sides = (math.ceil((part.get(side) or self.patch) / self.patch) for side in ("width", "height"))
        self._attach(part, math.prod(sides))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil(float(part.get("seconds") or 1) * self.per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 1) * self.per_page)

    def finish(self) -> str:
        """Text of all parts so far."""
        self.text += escape("".join(self.said))
        self.said.clear()
        return self.text

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "uri": part.get("uri"), "place": len(self.finish()), "tokens": tokens})
        self.text += f"<|{part['kind']}|>"


def text_part(text: Column | str) -> Column:
    """A message of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text") if isinstance(text, str) else text.alias("text"))).cast(
        "array<struct<kind:string,text:string>>")


def format_turns(turns: DataFrame) -> DataFrame:
    """Write every message as one marked turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
    structs with any of ``kind``, ``text``, ``uri``, ``width``, ``height``,
    ``seconds`` and ``pages``. A conversation's text is its turns' texts in
    order of ``turn``. The loss covers ``[loss_start, loss_end)`` of an assistant's
    turn, in code points, and is null elsewhere; an attachment's ``place``
    counts from the start of the turn. Null roles, texts and parts are empty.
    Repeated rows stay, and other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                writer = PartWriter()
                for part in row["parts"] or []:
                    writer.visit(part)
                text = writer.finish()
                head = f"{TURN}{escape(row['role'] or '')}{SAYS}"
                learned = row["role"] == LEARNED_ROLE
                rows.append({
                    "conv_id": row["conv_id"], "turn": row["turn"], "formatted": head + text + END,
                    "loss_start": len(head) if learned else None, "loss_end": len(head + text) if learned else None,
                    "attachments": [a | {"place": a["place"] + len(head)} for a in writer.attachments],
                })
            schema = schema or pa.schema([
                ("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
                ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()), ("place", pa.int32()), ("tokens", pa.int32())]))),
            ])
            yield pa.RecordBatch.from_pylist(rows, schema)

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(write, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = formatted.removeprefix(TURN).removesuffix(END).partition(SAYS)
    return unescape(role), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    ``turns_sha256`` covers role, newline, text and newline of every turn,
    ``loss_sha256`` and ``loss_chars`` the text under the loss. The turns of
    a conversation arrive sorted and are digested one by one, so a task holds
    one batch however long a conversation is. Turns with equal numbers go by
    their text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, now, schema = None, None, pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

        def closed() -> dict:
            turns, whole, chars, loss, size = now
            return dict(zip(schema.names, (open_id, turns, whole.hexdigest(), chars, loss.hexdigest(), size)))

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != open_id:
                    if now:
                        done.append(closed())
                    open_id, now = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(row["formatted"])
                now[0] += 1
                now[1].update(f"{role}\n{text}\n".encode())
                if row["loss_start"] is not None:
                    learned = unescape(row["formatted"][row["loss_start"] : row["loss_end"]])
                    now[2] += len(learned)
                    now[3].update(learned.encode())
                now[4] += len(row["formatted"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if now:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    turns = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
    return turns.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts (``conv_id``, ``turn``, ``role``,
    ``text``) and digest what the formatted text holds."""
    return conversation_digests(format_turns(conversations.select("conv_id", "turn", "role", text_part("text").alias("parts"))))
