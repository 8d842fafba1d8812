"""Conversations as training text with a mask over what the model should say.

A conversation is rendered whole and encoded once.  Each turn's span in the
text is known from the rendering, each token's from the tokenizer, and a
binary search of one in the other gives the tokens of the assistant's turns.
Control strings stand around every text, and the tokenizer never joins them
with what is beside them, so no token lies across a turn's edge.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

START, SAYS, END = "<|im_start|>", "<|im_says|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END) + "\n", re.S)


def escape(text: str) -> str:
    """No control string is left in the text: ``<|`` becomes ``<\\|``, and a
    text that already holds ``<\\|`` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The text of a conversation and the start and end of each turn's words."""
    text, spans, at = [], [], 0
    for role, said in turns:
        head, body = f"{START}{escape(role)}{SAYS}", escape(said)
        spans.append((at + len(head), at + len(head) + len(body)))
        text += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(text), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


@lru_cache(maxsize=1)
def _tokenizer(spec: str) -> Tokenizer:
    t = Tokenizer.from_str(spec)
    t.add_special_tokens([AddedToken(s, special=True, normalized=False) for s in (START, SAYS, END)])
    return t


def chat_tokenizer(path: str | None = None) -> str:
    """The contents of a byte-level tokenizer's file: byte_bpe_50k.json in the
    folder named by TOKENIZER_DIR if no path is given."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def format_conversations(turns: DataFrame, tokenizer: str | None = None, speaker: str = "assistant") -> DataFrame:
    """(conv_id, text, ids, loss_start, loss_end) for each conversation.

    turns: (conv_id, turn, role, text); other columns are left out.  Turns
    come in order of ``turn``, equal ones in order of role and text; repeated
    rows are repeated turns.  Null roles and texts are empty ones.  loss_start
    and loss_end: first token of each of the speaker's turns and the one after
    its last; they are equal for an empty turn.
    """
    spec = turns.sparkSession.sparkContext.broadcast(chat_tokenizer(tokenizer))
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    whole = whole.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def work(batches):
        t = _tokenizer(spec.value)
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                roles, texts = part.column(1).to_pylist(), part.column(2).to_pylist()
                rendered = [render(list(zip(r, x))) for r, x in zip(roles, texts)]
                ids, first, last = [], [], []
                for (text, spans), said_by, found in zip(rendered, roles, t.encode_batch([x for x, _ in rendered], add_special_tokens=False)):
                    begins = np.fromiter((o[0] for o in found.offsets), np.int64, len(found.offsets))
                    own = spans[[r == speaker for r in said_by]]
                    ids.append(found.ids)
                    first.append(np.searchsorted(begins, own[:, 0]))
                    last.append(np.searchsorted(begins, own[:, 1]))
                ints = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x for x, _ in rendered]), pa.array(ids, ints), pa.array(first, ints), pa.array(last, ints)], names=["conv_id", "text", "ids", "loss_start", "loss_end"])

    return whole.mapInArrow(work, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, text string, ids array<int>, loss_start array<int>, loss_end array<int>")


def read_back(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(conv_id, roles, texts, learned) from what format_conversations made:
    the turns from its text, and what lies under its mask from its tokens."""
    spec = formatted.sparkSession.sparkContext.broadcast(chat_tokenizer(tokenizer))

    def work(batches):
        t = _tokenizer(spec.value)
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                turns = [read_turns(x) for x in part.column(1).to_pylist()]
                learned = []
                for ids, first, last in zip(*[part.column(k).to_pylist() for k in (2, 3, 4)]):
                    said = t.decode_batch([ids[i:j] for i, j in zip(first, last)], skip_special_tokens=False)
                    learned.append("".join(map(unescape, said)))
                strings = pa.list_(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([[r for r, _ in x] for x in turns], strings), pa.array([[s for _, s in x] for x in turns], strings), pa.array(learned, pa.string())], names=["conv_id", "roles", "texts", "learned"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "text", "ids", "loss_start", "loss_end").mapInArrow(work, f"conv_id {kind}, roles array<string>, texts array<string>, learned string")
