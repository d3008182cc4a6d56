"""The set-based master refresh equals a literal snapshot-by-snapshot load.

The literal load below walks snapshots in date order and records in landing order,
storing a key the first time it appears, exactly as the builders' rules
say; all five tables, ids included, must match the Spark refresh.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from marketlake import jobs
from marketlake.sources.tables import read_input

BLANK = re.compile(r"^[\s\x1c-\x1f]*$")
LIMITS = {"ticker": 10, "currency": 10, "name": 255, "category": 255, "location": 255}
TEN = ["exchange", "industry", "sector", "sic", "name", "ticker", "isDelisted", "category", "currency", "location"]


def nb(v):
    return None if isinstance(v, str) and BLANK.match(v) else v


def snapshot_by_snapshot(spark, folder):
    markets = sorted((r.asDict() for r in read_input(spark, folder, "market_records").collect()),
                     key=lambda r: (r["snapshot_date"], r["rec_pos"]))
    listings = sorted((r.asDict() for r in read_input(spark, folder, "listings").collect()),
                      key=lambda r: (r["snapshot_date"], r["request_no"], r["page_no"], r["rec_pos"]))
    regions, exchanges, industries, sics, companies = {}, {}, {}, {}, {}
    sic_pairs = set()
    seen_triples = set()
    snapshots = sorted({r["snapshot_date"] for r in markets} | {r["snapshot_date"] for r in listings})
    for snap in snapshots:
        stamp = dt.datetime.combine(snap, dt.time())
        recs = [r for r in markets if r["snapshot_date"] == snap]
        for r in recs:
            name, o, c = nb(r["region"]), nb(r["local_open"]), nb(r["local_close"])
            if None not in (name, o, c) and name not in regions:
                regions[name] = (len(regions) + 1, name, o, c, stamp)
        for r in recs:
            name, pe = nb(r["region"]), nb(r["primary_exchanges"])
            if name is None or pe is None or name not in regions:
                continue
            for part in pe.split(", "):
                if part not in exchanges:
                    exchanges[part] = (len(exchanges) + 1, regions[name][0], part, stamp)
        rows = [r for r in listings if r["snapshot_date"] == snap]
        for r in rows:
            key = (nb(r["industry"]), nb(r["sector"]))
            if None not in key and key not in industries:
                industries[key] = (len(industries) + 1, key[0], key[1], stamp)
        for r in rows:
            t = (nb(r["sic"]), nb(r["sicIndustry"]), nb(r["sicSector"]))
            if None in t or not re.fullmatch(r"[0-9]+", t[0]) or int(t[0]) > 2**31 - 1 or t in seen_triples:
                continue
            seen_triples.add(t)
            code, pair = int(t[0]), (t[1], t[2])
            if pair in sic_pairs or code in sics:
                continue
            sics[code] = (code, t[1], t[2], stamp)
            sic_pairs.add(pair)
        for r in rows:
            f = {k: nb(r[k]) for k in TEN}
            if any(v is None for v in f.values()) or f["exchange"] not in ("NYSE", "NASDAQ"):
                continue
            if f["currency"] != "USD" or f["exchange"] not in exchanges:
                continue
            if (f["industry"], f["sector"]) not in industries:
                continue
            if not re.fullmatch(r"[0-9]+", f["sic"]) or int(f["sic"]) not in sics:
                continue
            if any(len(f[k]) > n for k, n in LIMITS.items()):
                continue
            key = (f["ticker"], f["isDelisted"])
            if key not in companies:
                companies[key] = (
                    len(companies) + 1, exchanges[f["exchange"]][0], industries[(f["industry"], f["sector"])][0],
                    int(f["sic"]), stamp, f["name"], f["ticker"], f["isDelisted"], f["category"], f["currency"],
                    f["location"],
                )
    return {
        "build_regions": sorted(regions.values()),
        "build_exchanges": sorted(exchanges.values()),
        "build_industries": sorted(industries.values()),
        "build_sic_industries": sorted(sics.values()),
        "build_companies": sorted(companies.values()),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_master_equals_snapshot_by_snapshot_load(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = snapshot_by_snapshot(spark, path)
    for name, rows in want.items():
        got = sorted(tuple(r) for r in getattr(jobs, name)(spark, path).collect())
        assert got == rows, name
