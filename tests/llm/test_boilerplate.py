from __future__ import annotations

from collections import defaultdict

from creaseline.llm import boilerplate
from tests.llm.rows import documents


def test_removes_lines_that_enough_sites_share(spark):
    rows = []
    for i in range(400):
        site = f"site{i % 40}"
        lines = [f"own line {i}", "", "  on all sites\t"]
        lines += [f"on {n} sites" for n in (3, 4, 5, 6, 20) if i % 40 < n]
        rows.append((i, "\n".join(lines), site))
    rows += [(1000, None, "site1"), (1001, "", "site1"), (1002, "on all sites", None), (1003, "on 5 sites\non 4 sites", "site0"), (None, "x\non all sites\nx", "site0")]
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip() and site:
                sites[line.strip()].add(site)
    expected = {}
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not x.strip() or len(sites[x.strip()]) < 5]
        expected[i] = (None if text is None else "\n".join(kept), len(lines) - len(kept))
    found = {r.doc_id: (r.text, r.removed) for r in boilerplate.without_shared_lines(documents(spark, rows)).select("row.doc_id", "text", "removed").collect()}
    assert found == expected
    # A small sketch leaves more lines to the exact count, with the same result.
    rough = boilerplate.without_shared_lines(documents(spark, rows), sketch_bits=4)
    assert {r.doc_id: (r.text, r.removed) for r in rough.select("row.doc_id", "text", "removed").collect()} == expected


def test_empty_table(spark):
    assert boilerplate.without_shared_lines(documents(spark, [])).count() == 0
