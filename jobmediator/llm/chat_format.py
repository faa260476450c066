"""Chat formatting with typed content parts.

A turn holds parts: text, or an attached image, audio clip or document.  A
visitor flattens them in order into one string per conversation.  Attachments
become placeholders; what each refers to, and how many tokens it will expand
into, is recorded beside the string.  Control strings inside texts are escaped,
so that no text can end its turn or begin another, and the string can be read
back into the same turns.
"""

from __future__ import annotations

import re
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

BEGIN, END, ASK, ASKED = "<s>", "</s>", "[INST]", "[/INST]"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

#: An opening bracket, backslashes, and the rest of a control string. One backslash more escapes it.
CONTROL = r"(<|\[)(\\*)(/?s>|/?INST\]|\|(?:image|audio|document)\|>)"
ESCAPED = CONTROL.replace(r"(\\*)", r"\\(\\*)")

#: Edge in pixels of the square that makes an image token, audio tokens per second, tokens per document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 800


def escape(text: str) -> str:
    return re.sub(CONTROL, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(ESCAPED, r"\1\2\3", text)


class PartVisitor:
    """Collects the string, the attachments and the loss mask of a conversation."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.attachments: list[tuple] = []
        self.loss: list[tuple[int, int]] = []

    def put(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def turn(self, role: str, parts: list) -> None:
        ask = role == "user"
        self.put(BEGIN + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n" + ASK * ask)
        for kind, group in groupby(parts, lambda part: part["type"] or "text"):
            if kind == "text":  # a control string may lie across adjacent texts, so they are escaped as one
                group = [{"text": "".join(part["text"] or "" for part in group)}]
            for part in group:
                start = self.length
                getattr(self, f"visit_{kind}", self.visit_unknown)(part)
                if role == "assistant" and kind == "text" and self.length > start:
                    self.loss.append((start, self.length))
        self.put(ASKED * ask + END)

    def visit_text(self, part) -> None:
        self.put(escape(part["text"] or ""))

    def visit_image(self, part) -> None:
        self.attach(part, ceil((part["width"] or 0) / PATCH) * ceil((part["height"] or 0) / PATCH))

    def visit_audio(self, part) -> None:
        self.attach(part, ceil((part["seconds"] or 0) * AUDIO_RATE))

    def visit_document(self, part) -> None:
        self.attach(part, (part["pages"] or 0) * PAGE_TOKENS)

    def visit_unknown(self, part) -> None:
        raise ValueError(f"unknown content part: {part['type']}")

    def attach(self, part, tokens: int) -> None:
        self.attachments.append((part["type"], part["ref"], self.length, tokens))
        self.put(PLACEHOLDERS[part["type"]])


def format_turns(turns: list) -> tuple:
    visitor = PartVisitor()
    for turn in turns:
        visitor.turn(turn["role"] or "", turn["parts"] or [])
    return "".join(visitor.pieces), visitor.loss, visitor.attachments


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted string; attachments stay
    placeholders."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, text = turn.removeprefix(BEGIN).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(text.removeprefix(ASK).removesuffix(ASKED) if role == "user" else text)))
    return turns


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``n_turns``, ``formatted``, ``loss`` (spans
    of the assistant's texts in it) and ``attachments`` (type, reference,
    place, tokens).  Places count code points, ends are exclusive.

    ``turns`` needs ``conv_id``, ``turn``, ``role``, and ``parts`` or
    ``text``.  Turns are ordered by number, NULL last; those of one number by
    role and text.  A NULL text is empty, a NULL role is written as an empty
    one, rows that repeat are turns of their own, and the conversations
    without an id form one.
    """
    empty = [F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", F.array(F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), *empty)))
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.col("parts").cast(f"array<{PART}>").alias("parts"))
    result = (
        "struct<formatted:string,loss:array<struct<start:int,end:int>>,"
        "attachments:array<struct<type:string,ref:string,start:int,tokens:int>>>"
    )
    layout = F.udf(format_turns, result, useArrow=True)
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select("conv_id", F.size("turns").alias("n_turns"), layout("turns").alias("f")).select("conv_id", "n_turns", "f.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what can be read back from each formatted conversation: its
    turns, and the text under the loss mask."""
    read = F.udf(read_turns, "array<struct<role:string,text:string>>", useArrow=True)
    said = F.concat_ws("", F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    masked = F.transform("loss", lambda s: F.regexp_replace(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]), ESCAPED, "$1$2$3"))
    found = format_conversations(turns).withColumns({"read": read("formatted"), "masked": F.concat_ws("", masked)})
    return found.select(
        "conv_id",
        F.size("read").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
