from __future__ import annotations

import random

import numpy as np
import pytest

from creaseline.llm.token_boundaries import document_lengths


def slow_lengths(ids: list[int], separator: int) -> list[tuple]:
    found, start = [], 0
    for i, token in enumerate(ids):
        if token == separator:
            found.append((len(found), start, i - start, True))
            start = i + 1
    return found + ([(len(found), start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
def test_every_block_size_finds_the_same_documents(spark, tmp_path, dtype):
    rng = random.Random(1)
    files = {"a": [], "b": [2], "c": [5, 6], "d": [2, 2, 7, 2], "e": [512, 2, 131072 % 65536, 9, 2] + [3] * 100}
    files |= {f"r{k}": [rng.choice([2, 3, 512, 40_000]) if rng.random() < 0.3 else 9 for _ in range(500)] for k in range(4)}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, dtype).tobytes())
    expected = {(name, *row) for name, ids in files.items() for row in slow_lengths(ids, 2)}
    for block in (1, 7, 64, 10_000):
        found = document_lengths(spark, str(tmp_path), 2, dtype, block).collect()
        assert len(found) == len(expected)
        assert {(r.file.rsplit("/", 1)[1], r.document, r.start, r.n_tokens, r.closed) for r in found} == expected


@pytest.mark.parametrize("span", [9, 64, 700])
def test_files_read_in_ranges_give_the_same_documents(spark, tmp_path, span):
    rng = random.Random(2)
    files = {name: [rng.choice([2, 3, 512]) if rng.random() < 0.2 else 9 for _ in range(size)] for name, size in (("a b%20é", 400), ("c", 32), ("d", 5), ("e", 0))}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes() + b"\x02")
    found = document_lengths(spark, str(tmp_path), 2, block=50, span=span).collect()
    expected = [(name, *row) for name, ids in files.items() for row in slow_lengths(ids, 2)]
    assert sorted((r.file.rsplit("/", 1)[1], r.document, r.start, r.n_tokens, r.closed) for r in found) == sorted(expected)


def test_a_file_of_more_than_two_gigabytes(spark, tmp_path):
    ends, length = [5, 1 << 25, (1 << 30) + 7], (1 << 30) + 10
    with open(tmp_path / "tokens", "wb") as file:  # zeros that take no disk space, apart from the separators
        file.truncate(2 * length)
        for end in ends:
            file.seek(2 * end)
            file.write(b"\x02\x00")
    found = document_lengths(spark, str(tmp_path), 2).collect()
    starts = [0, *(end + 1 for end in ends)]
    assert sorted((r.document, r.start, r.n_tokens, r.closed) for r in found) == [
        (i, start, end - start, i < 3) for i, (start, end) in enumerate(zip(starts, [*ends, length]))
    ]
