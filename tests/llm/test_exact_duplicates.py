from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from creaseline.llm import exact_duplicates
from tests.llm.rows import documents


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_matches_grouping_by_text(spark, partitions):
    rows = [(i, f"text {i % 50}" + " " * (i % 3), "s") for i in range(200)]
    rows += [(1000 + i, "hot\ttext", "s") for i in range(300)] + [(2000, "h o t t e x t", "s"), (2001, "h o t t e x t", "s")]
    rows += [(3000, None, None), (3001, "", "s"), (3002, " \n\x0b\x0c\r", "s"), (3003, "a\x1cb", "s"), (3004, "ab", "s"), (3005, " ", "s"), (3006, "é" * 100_000, "s")]
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    found = exact_duplicates.exact_duplicates(documents(spark, rows), partitions).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == expected


def test_documents_without_id_and_empty_table(spark):
    found = exact_duplicates.exact_duplicates(documents(spark, [(None, "ab", "s"), (5, "a b", "s"), (6, "ab", "s"), (6, "ab", "s")])).collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(5, 4)}
    assert exact_duplicates.exact_duplicates(documents(spark, [])).count() == 0
