"""Packing tokenized texts into sequences of one length.

A text longer than a sequence is cut into pieces of that length; all other
texts stay whole.  Pieces are dealt at random to groups of bounded size.  In
each group, sequences are filled one by one by minimum bin slack: the longest
piece left goes in first, then a subset-sum over the lengths that are left
finds the fullest combination for the remaining room, and its pieces are
removed.  The sums that can be reached are the bits of one whole number, so
adding a length is a shift.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tidewire.llm.words import in_pieces, one_array
from tidewire.session import checkpoint_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of single words, as little-endian 32-bit bytes.

    For tokenizers that lower-case, never join words over white space and mark
    the end of a word in the vocabulary.  New words of ordinary letters and
    signs are split here by the tokenizer's own pattern and merged in one call
    over the same vocabulary; any other word goes through the whole tokenizer.
    All words are forgotten when there are too many.
    """

    MOST = 400_000
    _plain = regex.compile("[!-;=-~¡-įı-ɏ]+").fullmatch  # no "<", which begins special tokens
    _END = "\0"

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer, form = Tokenizer.from_str(spec), json.loads(spec)
        self.split = regex.compile(form["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # The vocabulary spells each byte as one character: itself if it can be printed.
        spelling = sorted(pre_tokenizers.ByteLevel.alphabet())
        odd = [b for b in range(256) if chr(b) not in spelling]
        byte = {c: ord(c) for c in spelling if ord(c) < 256} | dict(zip([c for c in spelling if ord(c) > 255], odd))
        suffix, special = form["model"]["end_of_word_suffix"], {t["id"] for t in form["added_tokens"]}
        ranks = {}
        for token, i in form["model"]["vocab"].items():
            if i not in special:
                stem = token.removesuffix(suffix)
                ranks[bytes(byte[c] for c in stem) + (b"" if stem == token else b"\0")] = i
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for t, i in ranks.items() if len(t) > 1 and t[-1] == 0]] = True
        self.merge = tiktoken.Encoding("words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def learn(self, words: set[bytes]) -> None:
        """Make sure that all of these words are known."""
        if len(self) + len(words) > self.MOST:
            self.clear()
        plain, parts, until = [], [], []
        for word in words:
            if word in self:
                continue
            text = word.decode("utf-8", "replace")
            if not (text.isascii() and text.isprintable() and "<" not in text or self._plain(text)):
                self[word] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                continue
            text = text.lower()
            if text.isalpha():
                parts.append(text)
            elif text[:-1].isalpha() and not text[-1].isnumeric():
                parts += text[:-1], text[-1]
            else:
                parts += self.split(text)
            plain.append(word)
            until.append(len(parts))
        if plain:
            ids = np.array(self.merge(self._END.join(parts) + self._END), "<u4")
            cuts = (4 * (np.flatnonzero(self.ends[ids])[np.array(until) - 1] + 1)).tolist()
            found, begin = ids.tobytes(), 0
            for word, end in zip(plain, cuts):
                self[word] = found[begin:end]
                begin = end


@lru_cache(maxsize=1)
def _word_ids(spec: str) -> WordIds:
    return WordIds(spec)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens of every text, which ends with
    ``end_id``.  tokenizer: path of the tokenizer's file, word_bpe_49k.json in
    the folder named by TOKENIZER_DIR if not given."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def work(batches):
        ids = _word_ids(spec.value)
        for batch in in_pieces(batches, 1):
            doc, out, tokens = [], [], []
            texts = [t.split() for t in one_array(batch.column(1)).cast(pa.large_binary()).to_pylist()]
            ids.learn(set().union(*texts))
            for i, words in zip(batch.column(0).to_pylist(), texts):
                found = b"".join(map(ids.__getitem__, words)) + end
                for k, at in enumerate(range(0, len(found), 4 * length)):
                    part = found[at : at + 4 * length]
                    doc.append(i)
                    out.append((k, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        tokens.append(np.frombuffer(part, "<i4"))
            k, at, n, crc = np.array(out, np.int64).reshape(-1, 4).T
            columns = [pa.array(doc, pa.int64()), pa.array(k.astype(np.int32)), pa.array(at), pa.array(n), pa.array(crc)]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(np.cumsum([0, *map(len, tokens)], dtype=np.int32), np.concatenate([*tokens, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    return docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")).mapInArrow(work, PIECES + (", ids array<int>" if with_ids else ""))


def fill(lengths: list[int], room: int) -> list[list[int]]:
    """Deal items of the given lengths to bins of the given room: for each bin,
    the places of its items."""
    left = defaultdict(list)
    for i, n in enumerate(lengths):
        left[n].append(i)
    sizes, bins = sorted(left, reverse=True), []
    while sizes:
        chosen, free = [left[sizes[0]].pop()], room - sizes[0]
        reach, steps, within = 1, [], (1 << (free + 1)) - 1
        for n in sizes:
            if n > free:
                continue
            for _ in range(min(len(left[n]), free // n)):
                steps.append((n, reach))
                grown = (reach | reach << n) & within
                if grown == reach:
                    break
                reach = grown
            if reach >> free & 1:
                break
        best = reach.bit_length() - 1
        for n, before in reversed(steps):
            if not before >> best & 1:
                chosen.append(left[n].pop())
                best -= n
        bins.append(chosen)
        sizes = [n for n in sizes if left[n]]
    return bins


def pack(pieces: DataFrame, length: int = 2048, group: int = 5000) -> DataFrame:
    """Pieces with the sequence each is in and its place there.

    Every row comes back with all its columns, ``sequence_id`` and ``offset``.
    Groups of about ``group`` pieces are packed apart; each leaves at most a
    few sequences that are not full.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    groups = pieces.count() // group + 1
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = pieces.select(*columns, F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("_group"))
    schema = pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    arrow = to_arrow_schema(schema)

    def work(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k, items in enumerate(fill(lengths.tolist(), length)):
            sequence[items] = (table["_group"][0].as_py() << 32) + k
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        return pa.table([*[table[c] for c in columns], pa.array(sequence), pa.array(offset)], schema=arrow)

    return dealt.groupBy("_group").applyInArrow(work, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Where every piece of every text goes: (doc_id, piece, start, length,
    ids_crc32, sequence_id, offset), and the piece's token ids if asked for.

    A null or empty text is the end token alone.  Repeated rows are packed as
    often as they come.
    """
    checkpoint_dir(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer, id_col, text_col, length, with_ids=with_ids).checkpoint(), length)
