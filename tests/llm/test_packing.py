import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from clicktrail.llm import packing
from clicktrail.llm.packing import Packer, default_ranks, pack_documents


def check(rows, docs, size):
    """Every id lies in one piece, and pieces fill their sequences without gaps."""
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        ids = np.array(r.ids, "<i4")
        assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
    for doc_id, text in docs:
        ids = [*tokens.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces.pop(doc_id), key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == ids
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert [r.start for r in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    assert not pieces
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= size
    return sum(r.length for r in rows) / (len(sequences) * size)


def test_whole_table_round_trip(spark, sf001, sample_rows):
    docs = [(r.doc_id, r.text) for r in sample_rows("documents")]
    packed = pack_documents(spark.read.parquet(f"{sf001}/documents.parquet"), default_ranks())
    assert check(packed.collect(), docs, 2048) > 0.97


def test_odd_rows(documents):
    # The special string is made up for the test.
    docs = [(1, None), (2, ""), (3, "a <|endoftext|>  x<|endoftext|>"), (4, "long " * 9000), (5, "ÿ\x00 漢字"), (6, "x" * 5000)]
    packed = pack_documents(documents(*docs).selectExpr("*", "1 AS ids", "2 AS start"), default_ranks(), size=64)
    check(packed.collect(), docs, 64)
    assert pack_documents(documents((1, "a"), (1, "a"), (None, "b")), default_ranks()).count() == 3
    assert packed.limit(0).count() == 0


def test_open_sequences_are_bounded(spark, monkeypatch):
    # Texts of 700 tokens fit no open sequence of 1000, so each would stay open.
    docs = [(i, " the" * 699) for i in range(300)]
    monkeypatch.setattr(packing, "OPEN_TOKENS", 20_000)
    packed = pack_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), default_ranks(), size=1000)
    rows = packed.collect()
    assert check(rows, docs, 1000) > 0.95
    assert len({r.sequence_id for r in rows}) <= 300 * 0.7 + 300 * 700 / 20_000 + 1


def test_placement_has_the_least_sum_of_squares():
    draw = np.random.default_rng(0)
    packer = Packer(32)
    for length in draw.integers(1, 33, 2000):
        before = packer.levels.copy()
        _, level = packer.place(int(length))

        def total(at):
            counts = before.copy()
            counts[at] -= at > 0
            counts[at + length] += at + length < 32
            return (counts**2).sum()

        choices = [at for at in range(33 - length) if at == 0 or before[at]]
        assert total(level) == min(map(total, choices))
