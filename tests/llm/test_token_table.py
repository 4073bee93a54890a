from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from creaseline.llm import token_table
from creaseline.session import fresh_folder
from tests.llm.rows import documents, words


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_table.TOKENIZER), encoding="utf-8") as file:
        return file.read()


def test_word_encoder_equals_the_tokenizer(definition):
    tokenizer, encoder = Tokenizer.from_str(definition), token_table.WordEncoder(definition, room=50)
    rng = random.Random(3)
    alphabet = "abcXYZ019 ,.'!?-\t\n\r\x0b\x0c\x1c\x00<|>éÉßŁñ́̊  中文🙂İΣς½"
    texts = ["", " ", "It's we'RE they'll <|endoftext|>x <|startoftext|> <|endoftext", "W̊ ẘ", "É, é. ñ.,", "ΑΣ, ΑΣ", "'s", "x.'s"]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    texts += [" ".join(words(i, 300)) for i in range(5)]
    for first in range(0, len(texts), 7):
        part = texts[first : first + 7]
        encoded = [ids for some in encoder.encode(pa.array(part), 2, step=3) for ids in some.to_pylist()]
        for text, ids in zip(part, encoded, strict=True):
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [2], repr(text)


def test_round_trip_in_document_order(spark, definition):
    rows = [(i * 7 % 101, " ".join(words(i, i)) + "!", "s") for i in range(101)] + [(500, None, None), (501, "", "s"), (502, "Word, " * 30_000, "s")]
    path = fresh_folder(spark, "test-tokens")
    token_table.write_token_table(documents(spark, rows), path, definition, end_id=2, files=5)
    tokenizer, start, expected = Tokenizer.from_str(definition), 0, {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_table.token_spans(spark, path).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected
    picked = token_table.read_documents(spark, path, [7, 501]).collect()
    assert {r.doc_id: len(r.ids) for r in picked} == {i: expected[i][1] for i in (7, 501)}


def test_empty_table(spark, definition):
    path = fresh_folder(spark, "test-tokens")
    token_table.write_token_table(documents(spark, []), path, definition, end_id=2)
    assert token_table.token_spans(spark, path).count() == 0
