"""Packed sequences hold every token once, and no padding."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from reelhouse.llm import packing


def test_windows_hold_all_tokens_once():
    rng = random.Random(3)
    for lengths in ([1], [700] * 9, [1] * 5000, [1024, 2048, 1025], [],
                    [int(rng.lognormvariate(5, 2)) + 1 for _ in range(3000)]):
        windows = packing.pack(lengths)
        seen = defaultdict(list)
        for size, pieces in windows:
            assert size == sum(p.length for p in pieces) and size & size - 1 == 0 and size <= 1024
            for piece in pieces:
                seen[piece.document].append((piece.start, piece.start + piece.length))
        for document, length in enumerate(lengths):
            ends = [0, *(end for _, end in sorted(seen[document]))]
            assert [start for start, _ in sorted(seen[document])] == ends[:-1]
            assert ends[-1] == length
        short = sum(size < 128 for size, _ in windows)
        assert short <= 10


def test_a_document_that_fits_is_rarely_cut():
    rng = random.Random(4)
    lengths = [rng.randint(20, 1000) for _ in range(4000)]
    n_pieces = sum(len(pieces) for _, pieces in packing.pack(lengths))
    assert n_pieces < 1.3 * len(lengths)


def test_steps_are_balanced():
    rng = random.Random(5)
    windows = packing.pack([rng.randint(1, 3000) for _ in range(5000)])
    steps = packing.deal_steps(windows, 16_384)
    kinds, costs, tokens = defaultdict(set), defaultdict(int), defaultdict(int)
    for step, (size, pieces) in zip(steps.tolist(), windows, strict=True):
        kinds[step].add(size)
        tokens[step] += size
        costs[step] += sum(p.length ** 2 for p in pieces)
    assert all(len(sizes) == 1 for sizes in kinds.values()) and max(tokens.values()) <= 16_384
    long = [step for step, sizes in kinds.items() if sizes == {1024}]
    assert max(costs[s] for s in long) < 1.2 * min(costs[s] for s in long)


def test_pieces_join_to_the_tokens_of_each_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 20_000)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a  b \n\n c", "word " * 3000, "x<|endoftext|> y", "same", "same",
             "é à b　 x", *("some more words " * k for k in range(300))]
    docs = spark.createDataFrame([(i, text, "-") for i, text in enumerate(texts)],
                                 "doc_id long, text string, start string")
    rows = packing.pack_documents(docs.repartition(2), file).collect()
    tokenizer = Tokenizer.from_file(file)
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id, row.context_size, row.step_id].append(row)
        documents[row.doc_id].append(row)
    assert len({sequence for sequence, _, _ in sequences}) == len(sequences)
    for (_, size, _), pieces in sequences.items():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([len(r.ids) // 4 for r in pieces]).tolist()
        assert [r.offset for r in pieces] == [0, *ends[:-1]] and ends[-1] == size
    for doc_id, text in enumerate(texts):
        pieces = sorted(documents[doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == [
            0, *np.cumsum([len(r.ids) // 4 for r in pieces]).tolist()[:-1]]
    assert packing.pack_documents(docs.limit(0), file).count() == 0
