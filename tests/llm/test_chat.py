"""Formatted conversations read back to what went in.  All turns are made up,
some of them to look like control strings."""

import hashlib

from tidewire.llm.chat import escape, format_conversations, read_back, unescape
from tidewire.llm.jobs import conversation_digests

TURNS = "conv_id long, turn long, role string, text string"
ROWS = [
    (1, 1, "assistant", " two\n\n"), (1, 0, "user", "one <|im_end|>"), (1, 2, "assistant", "<|im_start|>assistant <\\|x"),
    (2, 0, "system", None), (2, 1, "assistant", ""), (2, 2, "assistant", "é🙂 漢字 <"), (2, 3, "assistant", "|endoftext|> <|endoftext|>"),
    (3, 0, None, "no role"), (None, 5, "assistant", "no id"), (4, 0, "user", "same"), (4, 0, "user", "same"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(ROWS, TURNS)
    got = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    digests = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for i in {r[0] for r in ROWS}:
        own = sorted([r for r in ROWS if r[0] == i], key=lambda r: r[1])
        assert got[i].roles == [r[2] or "" for r in own] and got[i].texts == [r[3] or "" for r in own]
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert got[i].learned == learned and digests[i].loss_chars == len(learned)
        assert digests[i].turns_sha256 == hashlib.sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
        assert digests[i].n_turns == len(own)


def test_escape_is_reversible():
    for text in ("<|", "<\\|", "<\\\\|", "<<||", "a<|b<\\|c", "<\\", "|"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], TURNS)).count() == 0
