"""Pack conversations into prefix trees for training on shared turns once.

Conversations that begin with the same turns share those turns: a pack holds a
tree of turns, written depth first, each turn once. Every turn carries its
position within its own conversation and the stretches of the pack that it may
attend to: its ancestors. Tokens are code points of the formatted text; a
trainer can map them to any vocabulary.

Template: ``[INST] text [/INST]`` for users, ``text</s>`` for assistants and
``[TURN role] text [/TURN]`` for all others. A control string inside a text or
role gets a backslash after its first character, and one more for every
backslash already there, so that reading removes exactly what writing added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WRITE = re.compile(r"([<\[])(\\*)(?=/?s>|/?INST\]|/?TURN)")
_READ = re.compile(r"([<\[])\\(\\*)(?=/?s>|/?INST\]|/?TURN)")
#: Code points and conversations after which a new pack starts.
PACK_CHARS, PACK_CONVERSATIONS = 65_536, 512

PACKS = pa.schema([
    ("text", pa.string()),
    ("turns", pa.list_(pa.struct([
        ("parent", pa.int32()), ("role", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
        ("text_start", pa.int32()), ("text_end", pa.int32()), ("position", pa.int32()), ("loss", pa.bool_()),
        ("attends", pa.list_(pa.list_(pa.int32())))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])))])
SCHEMA = ("text string, turns array<struct<parent:int,role:string,start:int,end:int,text_start:int,text_end:int,"
          "position:int,loss:boolean,attends:array<array<int>>>>, conversations array<struct<conv_id:long,last_turn:int>>")


def escape(text: str) -> str:
    """Mark control strings in ``text`` so that they cannot be read as the template's own."""
    return _WRITE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _READ.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the escaped text, and what stands after it."""
    before, after = {"user": ("[INST] ", " [/INST]"), "assistant": ("", "</s>")}.get(
        role, (f"[TURN {escape(role)}] ", " [/TURN]"))
    return before, escape(text), after


class Pack:
    """A tree of turns written depth first."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        """Append a conversation; turns shared with the one before it are not written again."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parent = self.path[-1][1] if self.path else -1
            before, body, after = format_turn(role, text)
            start, text_start = self.length, self.length + len(before)
            end = text_start + len(body) + len(after)
            attends, position = [], 0
            if parent >= 0:
                above = self.turns[parent]
                position = above["position"] + above["end"] - above["start"]
                attends = [list(x) for x in above["attends"]]
                if attends and attends[-1][1] == above["start"]:
                    attends[-1][1] = above["end"]
                else:
                    attends.append([above["start"], above["end"]])
            self.parts += [before, body, after]
            self.length = end
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"parent": parent, "role": role, "start": start, "end": end, "text_start": text_start,
                               "text_end": text_start + len(body), "position": position, "loss": role == "assistant",
                               "attends": attends})
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1] if self.path else -1})

    def row(self) -> dict:
        return {"text": "".join(self.parts), "turns": self.turns, "conversations": self.conversations}


def _pack(batches: Iterator[pa.RecordBatch], chars: int, conversations: int) -> Iterator[pa.RecordBatch]:
    pack = Pack()
    for batch in batches:
        for row in range(batch.num_rows):
            turns = [(x["role"], x["text"]) for x in batch["turns"][row].as_py()]
            pack.add(batch["conv_id"][row].as_py(), turns)
            if pack.length >= chars or len(pack.conversations) >= conversations:
                yield pa.RecordBatch.from_pylist([pack.row()], PACKS)
                pack = Pack()
    if pack.conversations:
        yield pa.RecordBatch.from_pylist([pack.row()], PACKS)


def pack_conversations(messages: DataFrame, chars: int = PACK_CHARS, conversations: int = PACK_CONVERSATIONS) -> DataFrame:
    """Return packs of conversations: ``text``, its ``turns`` and its ``conversations``.

    ``messages`` holds ``conv_id, turn, role, text``. Turns are taken in order
    of ``turn``, then role and text; repeated rows are turns of their own; null
    roles and texts are empty; rows without a ``conv_id`` form one conversation.
    Every turn names its parent, its bounds and those of its escaped text in the pack,
    the position of its first token, whether its text counts for the loss, and
    the merged bounds of its ancestors. Conversations are sorted by their turns
    and dealt out by range, so a first turn that very many share is spread over
    many tasks, and each pack writes it once.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    whole = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    path = F.transform("turns", lambda x: F.xxhash64(x["role"], x["text"]))
    spread = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return spread.select("conv_id", "turns").mapInArrow(lambda batches: _pack(batches, chars, conversations), SCHEMA)


def read_packs(packs: DataFrame) -> DataFrame:
    """Conversations read back from packs: ``conv_id, turns (role, text, loss), formatted_chars``.

    ``formatted_chars`` is the length of the conversation's own path through the tree.
    """
    schema = "conv_id long, turns array<struct<role:string,text:string,loss:boolean>>, formatted_chars long"
    fields = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([
        ("role", pa.string()), ("text", pa.string()), ("loss", pa.bool_())]))), ("formatted_chars", pa.int64())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch.to_pylist():
                texts = [{"role": x["role"], "text": unescape(pack["text"][x["text_start"]:x["text_end"]]), "loss": x["loss"]}
                         for x in pack["turns"]]
                out = []
                for conversation in pack["conversations"]:
                    turns, at = [], conversation["last_turn"]
                    chars = pack["turns"][at]["position"] + pack["turns"][at]["end"] - pack["turns"][at]["start"] if at >= 0 else 0
                    while at >= 0:
                        turns.append(texts[at])
                        at = pack["turns"][at]["parent"]
                    out.append({"conv_id": conversation["conv_id"], "turns": turns[::-1], "formatted_chars": chars})
                yield pa.RecordBatch.from_pylist(out, fields)

    return packs.mapInArrow(unpack, schema)
