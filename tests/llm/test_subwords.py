"""Encoding against the library on whole texts, positions and the character map."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from reviewlake.llm import subwords

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_and_round_trip(spark):
    rng = random.Random(1)
    bits = ["word", "The", " ", "  ", "\n", "\t", "é", "▁", "\U0001F600", "日本", "<s>", "</s>", "\0", ".", ",", "x" * 30, "1234", " "]
    texts = [None, "", " ", "   ", "▁", *["".join(rng.choice(bits) for _ in range(rng.randrange(1, 30))) for _ in range(500)], "ab " * 50_000]
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = subwords.encode(docs, model_path())
    rows = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows[i].ids == ids
        raw, starts = (text or "").encode(), [0, *rows[i].ends]
        assert not ids or starts[-1] == len(raw)
        for piece, a, b in zip(ids, starts[:-1], starts[1:], strict=True):
            if not library.is_byte(piece):
                assert raw[a:b].decode().replace(" ", "▁") in library.id_to_piece(piece)
    decoded = {r.doc_id: r.text for r in subwords.decode(encoded, model_path()).collect()}
    assert decoded == {i: library.decode(library.encode(t or "")) for i, t in enumerate(texts)}
    assert subwords.encode(docs.limit(0), model_path()).count() == 0


def test_longest_prefix_wins():
    """A character map made by hand for the test: 'a' becomes 'X', 'ab' becomes 'YZ'."""
    units = [0] * 512
    units[0] = 256 << 10
    at = 256 ^ ord("a")
    units[at] = ord("a") | 1 << 8 | (at ^ 8) << 10
    units[8] = 1 << 31 | 0
    child = 8 ^ ord("b")
    units[child] = ord("b") | 1 << 8 | (child ^ 16) << 10
    units[16] = 1 << 31 | 2
    trie = np.array(units, "<u4").tobytes()
    characters = subwords.CharacterMap(len(trie).to_bytes(4, "little") + trie + b"X\0YZ\0")
    text, source = subwords.normalise("éabac".encode(), characters)
    assert text == "éYZXc".encode()
    assert source.tolist() == [0, 1, 2, 2, 4, 5, 6]
