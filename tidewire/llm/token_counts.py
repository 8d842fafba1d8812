"""How many tokens texts have under a unigram model, without encoding them.

The best segmentation of a word is found by dynamic programming from its
first letter on, so words with the same beginning share the work done for it.
The distinct words of a batch form a trie; each node gets its best score and
token count once, and nodes at which a word ends keep the count for it.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.words import in_pieces, one_array

#: Stands before a word in the vocabulary.
_BEGIN = "▁"


def unigram_scores(vocabulary: bytes) -> dict[str, float]:
    """Log probabilities of the pieces of a SentencePiece vocabulary.

    Its pieces are in order of frequency, so the n-th has a share in proportion
    to 1 / (n + 10); no model is fitted.  Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=vocabulary)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i))]
    total = sum(1 / (i + 10) for i in range(len(pieces)))
    return {p: -math.log((i + 10) * total) for i, p in enumerate(pieces)}


class TokenCounts(dict):
    """Token count of each word seen so far, by the word's bytes.

    A letter outside the vocabulary costs one token for each of its bytes.
    Of segmentations with the same score, the one with fewer tokens counts.
    """

    MOST = 500_000

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10

    def learn(self, words: set[bytes]) -> None:
        """Walk the trie of the new words depth first.  Its nodes are the
        prefixes of the sorted words; the path to the present one holds the
        best score and count of every prefix."""
        if len(self) > self.MOST:
            self.clear()
        scores, longest, before = self.scores, self.longest, ""
        best, count = [0.0], [0]
        for text, word in sorted((_BEGIN + w.decode("utf-8", "replace"), w) for w in words if w not in self):
            shared, most = 0, min(len(text), len(before))
            while shared < most and text[shared] == before[shared]:
                shared += 1
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode())
                top, n = best[end - 1] + size * self.unknown, count[end - 1] + size
                for begin in range(max(0, end - longest), end):
                    score = scores.get(text[begin:end])
                    if score is not None:
                        score += best[begin]
                        if score > top or score == top and count[begin] + 1 < n:
                            top, n = score, count[begin] + 1
                best.append(top)
                count.append(n)
            before = text
            self[word] = count[-1]


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row; null and empty texts have none.

    vocabulary: path of a SentencePiece file, piece_bpe_32k.model in the folder
    named by TOKENIZER_DIR if not given."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        scores = docs.sparkSession.sparkContext.broadcast(unigram_scores(file.read()))

    def work(batches):
        counts = TokenCounts(scores.value)
        for batch in in_pieces(batches, 1, mb=8):
            texts = [t.split() for t in one_array(batch.column(1)).cast(pa.large_binary()).to_pylist()]
            counts.learn(set().union(*texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array([len(t) for t in texts], np.int64)), pa.array(np.array([sum(map(counts.__getitem__, t)) for t in texts], np.int64))], names=["doc_id", "n_words", "n_tokens"])

    plain = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return plain.mapInArrow(work, f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
