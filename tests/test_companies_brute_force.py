"""The company list and bar sectors against a plain-Python reading of the
same pages, on the regular tables and on the copy with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.plans import base
from marketlens.sources.listing import first_table_rows
from marketlens.sources.tables import read_table


def python_companies(pages):
    latest = max(p.snapshot_date for p in pages)
    best = {}
    for p in pages:
        if p.snapshot_date != latest:
            continue
        rows = first_table_rows(p.html)
        if not rows:
            continue
        header = [h.lower().replace(" ", "_") for h in rows[0]]
        for cells in rows[1:]:
            rec = {}
            for name, value in zip(header, cells):
                rec.setdefault(name, value)

            def val(key):
                v = rec.get(key)
                return None if v in (None, "") else v

            symbol = val("symbol")
            if symbol is None:
                continue
            ticker = symbol.replace(".", "-")
            founded = val("founded")
            head = founded[:4] if founded else None
            location = val("headquarters_location")
            location = location.rsplit(", ", 1)[-1] if location is not None else None
            row = (ticker, val("security"), val("gics_sector"), location or None,
                   int(head) if head and len(head) == 4 and head.isdigit() else None, val("date_added"))
            rank = (p.fetched_at, p.page_id)
            if ticker not in best or rank > best[ticker][0]:
                best[ticker] = (rank, row)
    return sorted(r for _, r in best.values())


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_companies_match_python(spark, request, which):
    source = request.getfixturevalue(which)
    pages = read_table(spark, source, "listing_pages").collect()
    got = sorted(tuple(r) for r in base.companies(spark, source).collect())
    assert got == python_companies(pages)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_bar_sectors_match_python(spark, request, which):
    source = request.getfixturevalue(which)
    sectors = {r[0]: r[2] for r in python_companies(read_table(spark, source, "listing_pages").collect())}

    def rule(t):
        if t in sectors and sectors[t] is not None:
            return sectors[t]
        if t.startswith("^"):
            return "Market Indexes"
        if t in ("VOO", "SPY"):
            return "ETF"
        if t.endswith("-USD"):
            return "Crypto"
        return None

    got = {r.ticker: r.sector for r in base.enriched(spark, source).select("ticker", "sector").distinct().collect()}
    assert got == {t: rule(t) for t in got}
    assert base.enriched(spark, source).count() == base.price_table(spark, source).count()
