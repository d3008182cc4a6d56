"""The set-based warehouse load equals a literal day-by-day load.

The literal load below walks the load days in order and applies each table's
rules row by row in plain Python, seeing only what earlier days stored. It
runs on the smallest landed tables and the odd copy, and every warehouse
table, ids included, must match the Spark load.
"""

from __future__ import annotations

import math

import pytest

from marketlake import jobs
from marketlake.plans import master
from marketlake.sources.tables import read_input

INT_MAX = 2**31 - 1
CAP = 1000


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _distinct(rows, keys):
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in keys)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _num(text):
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    return v


def _round_half_even(v):
    return int(round(v))


def day_by_day(spark, folder):
    store = jobs.master_store(spark, folder)
    delta = _rows(master.company_delta(store))
    listings = _rows(read_input(spark, folder, "listings").select("snapshot_date"))
    bars = _distinct(_rows(read_input(spark, folder, "daily_bars")), ["batch_date", "page_no", "rec_pos"])
    articles = _distinct(_rows(read_input(spark, folder, "articles")), ["batch_date", "window_no", "page_no", "rec_pos"])
    days = sorted({r["snapshot_date"] for r in listings} | {r["batch_date"] for r in bars}
                  | {r["batch_date"] for r in articles})
    time_ids = {d: i + 1 for i, d in enumerate(sorted({r["batch_date"] for r in bars}
                                                      | {r["batch_date"] for r in articles}))}
    dimc, candles, topics, news, fnt, fnc = [], [], {}, [], [], []

    def current(ticker, day):
        versions = [v for v in dimc if v["company_ticket"] == ticker and v["company_time_stamp"].date() <= day]
        if not versions:
            return None
        return max(versions, key=lambda v: (v["company_time_stamp"], v["company_id"]))

    import datetime as dt

    for day in days:
        for r in sorted((r for r in delta if r["batch_date"] == day), key=lambda r: r["master_company_id"]):
            if any(r[c] is None for c in ["company_ticket", "company_currency", "company_exchange_name",
                                          "company_region_name"]):
                continue
            v = {k: r[k] for k in r if k not in ("batch_date", "master_company_id", "load_date")}
            v["company_id"] = len(dimc) + 1
            v["company_time_stamp"] = dt.datetime.combine(day, dt.time())
            dimc.append(v)

        last = {}
        for b in sorted((b for b in bars if b["batch_date"] == day and b["T"] is not None),
                        key=lambda b: (b["page_no"], b["rec_pos"])):
            last[b["T"]] = b
        for b in sorted(last.values(), key=lambda b: (b["page_no"], b["rec_pos"])):
            cur = current(b["T"], day)
            if cur is None:
                continue
            if any(b[c] is None for c in ["v", "vw", "o", "c", "h", "l", "ts", "n"]) or abs(b["n"]) > INT_MAX:
                continue
            candles.append({
                "candle_id": len(candles) + 1, "candle_company_id": cur["company_id"],
                "candle_volume": _round_half_even(b["v"]), "candle_volume_weighted": b["vw"], "candle_open": b["o"],
                "candle_close": b["c"], "candle_high": b["h"], "candle_low": b["l"], "candle_time_stamp": b["ts"],
                "candle_num_of_trades": b["n"], "candle_is_otc": b["otc"], "candles_time_id": time_ids[day],
            })

        todays = [a for a in articles if a["batch_date"] == day]
        k = sum(1 for a in todays if a["window_no"] == 1)
        keep = {1} if k < CAP else ({2, 3} if k == CAP else {1, 2, 3})
        selected = sorted((a for a in todays if a["window_no"] in keep),
                          key=lambda a: (a["window_no"], a["page_no"], a["rec_pos"]))
        for a in selected:
            for t in a["topics"] or []:
                if t["topic"] is not None and t["topic"] not in topics:
                    topics[t["topic"]] = len(topics) + 1
        stored_today = []
        for a in selected:
            if any(a[c] is None for c in ["title", "url", "time_published", "overall_sentiment_score",
                                          "overall_sentiment_label"]):
                continue
            row = {"new_id": len(news) + 1, "new_title": a["title"], "day": day}
            news.append(row)
            stored_today.append((a, row))
        for a, _ in stored_today:
            matches = sorted(n["new_id"] for n in news if n["new_title"] == a["title"] and n["day"] <= day)
            for t in a["topics"] or []:
                if t["topic"] is None:
                    continue
                rel = _num(t["relevance_score"])
                if rel is None:
                    continue
                for m in matches:
                    fnt.append((len(fnt) + 1, m, topics[t["topic"]], rel))
            for e in a["ticker_sentiment"] or []:
                cur = current(e["ticker"], day) if e["ticker"] is not None else None
                if cur is None:
                    continue
                rel, sen = _num(e["relevance_score"]), _num(e["ticker_sentiment_score"])
                if rel is None or sen is None:
                    continue
                for m in matches:
                    fnc.append((len(fnc) + 1, cur["company_id"], m, rel, sen, e["ticker_sentiment_label"]))
    return dimc, candles, topics, news, fnt, fnc


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_warehouse_equals_day_by_day_load(spark, request, folder):
    path = request.getfixturevalue(folder)
    dimc, candles, topics, news, fnt, fnc = day_by_day(spark, path)

    got = sorted(_rows(jobs.build_dim_companies(spark, path)), key=lambda r: r["company_id"])
    assert len(got) == len(dimc)
    for g, w in zip(got, dimc):
        assert {k: g[k] for k in w} == w

    got = sorted(_rows(jobs.build_fact_candles(spark, path)), key=lambda r: r["candle_id"])
    assert len(got) == len(candles)
    for g, w in zip(got, candles):
        assert all(_close(g[k], w[k]) for k in w), (g, w)

    got = {r["topic_name"]: r["topic_id"] for r in _rows(jobs.build_dim_topics(spark, path))}
    assert got == topics

    got = sorted((r["new_id"], r["new_title"]) for r in _rows(jobs.build_dim_news(spark, path)))
    assert got == [(n["new_id"], n["new_title"]) for n in news]

    got = sorted(tuple(r.values()) for r in _rows(jobs.build_fact_news_topics(spark, path)))
    assert len(got) == len(fnt)
    assert all(all(_close(x, y) for x, y in zip(g, w)) for g, w in zip(got, fnt))

    got = sorted(tuple(r.values()) for r in _rows(jobs.build_fact_news_companies(spark, path)))
    assert len(got) == len(fnc)
    assert all(all(_close(x, y) for x, y in zip(g, w)) for g, w in zip(got, fnc))
