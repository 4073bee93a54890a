import random

import pytest

from creaseline.llm import repeated_strings
from creaseline.llm.repeated_strings import without_repeats


def brute_force(rows, length):
    """What is left of each text, by looking up every string in all earlier documents."""
    earliest = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            earliest[part] = min(earliest.get(part, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if earliest[data[i : i + length]] < doc_id:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return sorted(out)


def outcome(spark, rows, length=50):
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length)
    return sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found.collect())


def made_up_texts(seed, count):
    """Texts that copy stretches from each other, with edits, repeats and few different letters."""
    rng = random.Random(seed)
    texts = ["", "a" * 300, "ab" * 200, "é" * 120, None, "x" * 49, "x" * 50]
    while len(texts) < count:
        parts = []
        for _ in range(rng.randrange(1, 6)):
            source = rng.choice(texts)
            if source and rng.random() < 0.6:
                at = rng.randrange(len(source))
                parts.append(source[at : at + rng.randrange(20, 200)])
            else:
                parts.append("".join(rng.choice("abcdefg hé") for _ in range(rng.randrange(5, 120))))
        text = "".join(parts)
        if rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("seed", "length"), [(1, 50), (2, 50), (3, 24), (4, 91)])
def test_agrees_with_looking_up_every_string(spark, seed, length):
    rows = made_up_texts(seed, 150)
    assert outcome(spark, rows, length) == brute_force(rows, length)


def test_long_texts_are_ranked_in_pieces(spark, monkeypatch):
    rng = random.Random(5)
    long = "".join(rng.choice("abcd ") for _ in range(9000))
    rows = [(0, long), (1, long[3000:] + "tail"), (2, long[100:5000] + long[50:60] + long[6000:])]
    pieces = [list(repeated_strings._pieces(t.encode(), 50)) for _, t in rows]
    assert all(len(p) == 1 for p in pieces)
    expected = brute_force(rows, 50)
    sampled = repeated_strings._sampled(long.encode(), 50)
    assert sampled[1].sum() == len(long) - 49
    assert outcome(spark, rows) == expected
    monkeypatch.setattr(repeated_strings, "PIECE", 1 << 10)
    parts = list(repeated_strings._pieces(long.encode(), 50))
    assert len(parts) == 9
    assert sum(repeated_strings._sampled(p, 50)[1].sum() for _, p in parts) == len(long) - 49


def test_odd_rows(spark):
    text = "a passage of well over fifty bytes that several documents share, word for word"
    rows = [(3, text), (3, text), (3, text + "!"), (None, text), (7, None), (8, "")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, key string, place int")
    found = sorted(((r.doc_id or 99, r.n_bytes, r.n_removed) for r in without_repeats(table).collect()))
    size = len(text)
    assert found == [(3, size, 0), (3, size, 0), (3, size + 1, 0), (7, 0, 0), (8, 0, 0), (99, size, size)]
    assert without_repeats(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        without_repeats(table, 20)
