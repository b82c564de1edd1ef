"""Chat formatting: one training example for each assistant turn.

An example holds the whole conversation up to and including one assistant turn,
and only that turn's text is trained on.  Turns after the last assistant turn form
a closing example with nothing to train on, so that the output holds every turn.
Control strings inside a text get a backslash after their first character and
backslashes are doubled, so no text can imitate a mark and every text can be
restored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Strings that common chat tokenizers read as control tokens.
CONTROL = (TURN_START, TURN_END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]",
           "[/INST]", "<<SYS>>", "<</SYS>>")
EXAMPLE_SCHEMA = ("conv_id {id}, example int, text string, loss_start int, loss_end int, "
                  "last boolean")
BATCH_CHARS = 1 << 22

_CONTROL = re.compile("(?=" + "|".join(map(re.escape, CONTROL)) + ")(.)")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(re.escape(TURN_START) + r"((?:\\.|[^\\\n])*)\n(.*?)" + re.escape(TURN_END) + "\n",
                   re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted example."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def chat_examples(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format conversations (``turn``, ``role``, ``text``) as training examples.

    Turns are ordered by ``turn``; turns with the same number by role and text, and
    repeated rows stay repeated turns.  Null roles and texts are empty.  A conversation
    is one training text and must fit in a task's memory; its examples are made one at
    a time.  ``loss_start`` and ``loss_end`` count code points of ``text``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = (turns.groupBy(F.col(id_col).alias("conv_id"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for i in range(batch.num_rows):
                ident, said = batch.column("conv_id")[i], batch.column("turns")[i].as_py()
                prefix, example = "", 0
                for k, turn in enumerate(said):
                    prefix += f"{TURN_START}{escape(turn['role']).replace(chr(10), chr(92) + chr(10))}\n"
                    start = len(prefix)
                    prefix += escape(turn["text"])
                    end, last = len(prefix), k == len(said) - 1
                    prefix += f"{TURN_END}\n"
                    if turn["role"] != "assistant":
                        if not last:
                            continue
                        start = end = len(prefix)
                    out.append((ident.as_py(), example, prefix, start, end, last))
                    example, size = example + 1, size + len(prefix)
                    if size > BATCH_CHARS:
                        yield _batch(out, ident.type)
                        out, size = [], 0
            if out:
                yield _batch(out, batch.schema.field("conv_id").type)

    def _batch(rows: list[tuple], ident: pa.DataType) -> pa.RecordBatch:
        types = [ident, pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)],
            names=["conv_id", "example", "text", "loss_start", "loss_end", "last"])

    kind = turns.schema[id_col].dataType.simpleString()
    return talks.mapInArrow(expand, EXAMPLE_SCHEMA.format(id=kind))


def read_examples(examples: DataFrame) -> DataFrame:
    """Read formatted examples back.

    Returns ``conv_id``, ``example``, ``chars`` and ``reply`` (the text trained on) of each
    example, and ``turns`` (role and text of all turns) for each conversation's last one.
    """
    kind = examples.schema["conv_id"].dataType.simpleString()
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["text", "loss_start", "loss_end", "last"]).to_pylist()
            parsed = [[{"role": r, "text": t} for r, t in parse_turns(x["text"])] if x["last"] else None
                      for x in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("example"),
                 pa.array([len(x["text"]) for x in rows], pa.int64()),
                 pa.array([unescape(x["text"][x["loss_start"]:x["loss_end"]]) for x in rows], pa.string()),
                 pa.array(parsed, turns)], names=["conv_id", "example", "chars", "reply", "turns"])

    return examples.mapInArrow(read, f"conv_id {kind}, example int, chars long, reply string, "
                                     "turns array<struct<role:string,text:string>>")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its examples hold, for auditing."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))),
                                       lambda x: x["reply"]), "")
    return (read_examples(examples)
            .select("conv_id", "example", "chars", "reply", F.size("turns").alias("n"),
                    F.sha2(F.array_join(said, ""), 256).alias("digest"))
            .groupBy("conv_id")
            .agg(F.max("n").cast("long").alias("n_turns"), F.max("digest").alias("turns_sha256"),
                 replies.alias("replies"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256",
                    F.length("replies").cast("long").alias("loss_chars"),
                    F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars"))
