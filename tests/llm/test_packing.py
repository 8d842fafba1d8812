"""Token pieces against the tokenizer itself, and how full sequences get."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.made_up import documents, frame
from tidewire.llm.packing import fill, pack_documents


def test_pieces_and_places(spark):
    odd = ["İstanbul ΑΣ σοφος don't I'LL", "x<|endoftext|>y <|startoftext|>", "a b éa ²½ ªº", "1234 a_b-c  ŽŠ ÀÉ", "漢字 текст \x1c\x85"]
    rows = documents(6, 80) + [(500 + i, t, None, None, 0) for i, t in enumerate(odd)] + [(600, "word " * 9000, None, None, 0)]
    got = pack_documents(frame(spark, rows), length=512, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    by_doc, by_sequence = {}, {}
    for r in got:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text, *_ in rows:
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert sum((r.ids for r in pieces), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == [512 * k for k in range(len(pieces))]
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512
    assert len(by_sequence) <= sum(r.length for r in got) / 512 * 1.02 + 1


def test_fill_uses_few_bins():
    rng = random.Random(3)
    for lengths in ([rng.randrange(1, 100) for _ in range(800)], [60] * 10, [50] * 9 + [100], [], [34, 33, 33, 66, 34]):
        bins = fill(lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
    assert len(fill([60] * 10, 100)) == 10 and len(fill([34, 33, 33, 66, 34], 100)) == 2


def test_each_bin_is_as_full_as_can_be():
    """Against all subsets of what is left beside the longest item."""
    rng = random.Random(9)
    for _ in range(60):
        room, lengths = 40, [rng.randrange(1, 41) for _ in range(rng.randrange(1, 11))]
        left = sorted(lengths)
        for items in fill(lengths, room):
            first = left.pop()
            sums = {0}
            for n in left:
                sums |= {s + n for s in sums}
            own = [lengths[i] for i in items]
            assert max(own) == first and sum(own) == first + max(s for s in sums if first + s <= room)
            own.remove(first)
            for n in own:
                left.remove(n)


def test_empty_table(spark):
    assert pack_documents(frame(spark, [])).count() == 0
