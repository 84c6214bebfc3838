from collections import defaultdict

import numpy as np

from salesmart.llm.packing import first_fit_decreasing, pack
from salesmart.llm.tokens import Encoder, read_vocabulary
from tests.llm.texts import frame, prose


def test_first_fit_matches_a_plain_search():
    sizes = np.random.default_rng(3).integers(1, 101, 400)
    bins, offsets = first_fit_decreasing(sizes, 100)
    free = []
    for i in np.argsort(-sizes, kind="stable"):
        found = next((b for b, room in enumerate(free) if room >= sizes[i]), len(free))
        if found == len(free):
            free.append(100)
        assert (bins[i], offsets[i]) == (found, 100 - free[found])
        free[found] -= sizes[i]


def test_pieces_restore_every_document(spark):
    texts = {i: prose(i, 17 * i) for i in range(25)} | {30: None, 31: "", 32: prose(5, 3000)}
    rows = [(key, text, "x") for key, text in texts.items()]
    pieces = pack(frame(spark, rows, "doc_id long, text string, ids string"), sequence_tokens=64, group_bytes=4000).collect()
    encoder, documents, sequences = Encoder(read_vocabulary()), defaultdict(list), defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length
        documents[piece.doc_id].append((piece.start, ids, piece.doc_tokens))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for key, text in texts.items():
        found = sorted(documents[key])
        ids = [i for _, part, _ in found for i in part]
        assert ids == [*encoder.encode(text or ""), 1] and {n for *_, n in found} == {len(ids)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_repeated_rows_null_keys_and_no_rows(spark):
    assert pack(frame(spark, [(None, "a b"), (None, "a b"), (1, "c")])).count() == 3
    assert pack(frame(spark, [])).count() == 0
