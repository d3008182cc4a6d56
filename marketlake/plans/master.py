"""Master-data refresh: regions, exchanges, industries, SIC industries and
companies from market-status and listing snapshots.

Snapshots load in ascending date and a stored row never changes: the first
record of a key wins, later ones add nothing. Instead of looping over
snapshots, each table is built for all pending snapshots at once. A key's
first appearance is an aggregation (``min_by`` over the landing position), a
parent is visible to a child when it was stored on or before the child's
snapshot, and ids are dense in storage order. A load becomes visible as a
whole once its rules hold; a rerun finds its snapshots loaded.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import blank_to_null, changed_on, is_decimal_integer, midnight, split_list
from marketlake.operators.checks import (
    check_columns,
    enforce,
    foreign_key_violations,
    row_violations,
    unique_violations,
)
from marketlake.operators.firsts import first_per_key
from marketlake.operators.keys import assign_ids
from marketlake.store import LOAD_DATE, Load, Store

JOB = "refresh_master"
QUARANTINE_TABLE = "_quarantine_master"
LISTING_ORDER = ["snapshot_date", "request_no", "page_no", "rec_pos"]
LISTING_BUCKETS = ["snapshot_date", "request_no", "page_no"]
COMPANY_FIELDS = [
    "exchange", "industry", "sector", "sic", "name", "ticker", "isDelisted", "category", "currency", "location",
]
US_EXCHANGES = ["NYSE", "NASDAQ"]
US_CURRENCY = "USD"
# Maximum text lengths of the companies table.
COMPANY_LENGTHS = {"ticker": 10, "currency": 10, "name": 255, "category": 255, "location": 255}
COMPANY_COLUMN_LENGTHS = {
    "company_ticket": 10, "company_currency": 10, "company_name": 255, "company_category": 255, "company_location": 255,
}
REGION_REQUIRED = ["region_id", "region_name", "region_local_open", "region_local_close"]
EXCHANGE_REQUIRED = ["exchange_id", "exchange_region_id", "exchange_name"]
COMPANY_REQUIRED = ["company_id", "company_exchange_id", "company_industry_id", "company_sic_id", "company_ticket"]
# Rejection reasons of a listing row, in the order they are tested.
REJECT_REASONS = [
    "incomplete", "exchange", "currency", "unknown_exchange", "unknown_industry", "unknown_sic", "too_long",
]


def clean_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Blank text in ``cols`` becomes null; other columns pass through."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[blank_to_null(c).alias(c) if c in cols and c in string_cols else F.col(c) for c in df.columns])


def clean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Blank to null on ``cols``, then drop rows with a null in any of them."""
    return clean_text(df, cols).na.drop("any", subset=cols)


# ---------------------------------------------------------------- builders


def new_regions(records: DataFrame, stored: DataFrame, start: int) -> DataFrame:
    """Regions first stored by ``records``: first (open, close) per name."""
    rec = clean(
        records.select(
            "snapshot_date", "rec_pos", F.col("region").alias("region_name"),
            F.col("local_open").alias("region_local_open"), F.col("local_close").alias("region_local_close"),
        ),
        ["region_name", "region_local_open", "region_local_close"],
    )
    first = first_per_key(rec, ["region_name"], ["snapshot_date", "rec_pos"])
    fresh = first.join(stored.select("region_name"), "region_name", "left_anti")
    return assign_ids(fresh, "region_id", ["snapshot_date", "rec_pos"], ["snapshot_date"], start).select(
        "region_id", "region_name", "region_local_open", "region_local_close",
        midnight("snapshot_date").alias("region_update_time_stamp"), F.col("snapshot_date").alias(LOAD_DATE),
    )


def exchange_parts(records: DataFrame) -> DataFrame:
    """Each market record's exchange list split into named parts."""
    rec = clean(records.select("snapshot_date", "rec_pos", "region", "primary_exchanges"),
                ["region", "primary_exchanges"])
    return rec.select(
        "snapshot_date", "rec_pos", "region",
        F.posexplode(split_list("primary_exchanges")).alias("part_no", "exchange_name"),
    )


def new_exchanges(records: DataFrame, regions: DataFrame, stored: DataFrame, start: int) -> DataFrame:
    """Exchanges first stored by ``records``, each with the region of its
    first appearance; parts whose region is not yet stored are dropped."""
    # Regions are one row per market region of the feed: a bounded table.
    reg = F.broadcast(regions.select(
        F.col("region_name").alias("region"), "region_id", F.col(LOAD_DATE).alias("_region_date")
    ))
    parts = (
        exchange_parts(records)
        .join(reg, "region")
        .where(F.col("_region_date") <= F.col("snapshot_date"))
    )
    order = ["snapshot_date", "rec_pos", "part_no"]
    first = first_per_key(parts.select("exchange_name", "region_id", *order), ["exchange_name"], order)
    fresh = first.join(stored.select("exchange_name"), "exchange_name", "left_anti")
    return assign_ids(fresh, "exchange_id", order, ["snapshot_date"], start).select(
        "exchange_id", F.col("region_id").alias("exchange_region_id"), "exchange_name",
        midnight("snapshot_date").alias("company_update_time_stamp"), F.col("snapshot_date").alias(LOAD_DATE),
    )


def new_industries(listings: DataFrame, stored: DataFrame, start: int) -> DataFrame:
    """(industry, sector) pairs first stored by ``listings``."""
    rows = clean(
        listings.select(*LISTING_ORDER, F.col("industry").alias("industry_name"),
                        F.col("sector").alias("industry_sector")),
        ["industry_name", "industry_sector"],
    )
    first = first_per_key(rows, ["industry_name", "industry_sector"], LISTING_ORDER)
    fresh = first.join(stored.select("industry_name", "industry_sector"), ["industry_name", "industry_sector"],
                       "left_anti")
    return assign_ids(fresh, "industry_id", LISTING_ORDER, LISTING_BUCKETS, start).select(
        "industry_id", "industry_name", "industry_sector",
        midnight("snapshot_date").alias("industry_update_time_stamp"), F.col("snapshot_date").alias(LOAD_DATE),
    )


def sic_triples(listings: DataFrame) -> DataFrame:
    """Distinct (code, industry, sector) triples with their first position
    and the number of listing rows carrying them."""
    rows = clean(
        listings.select(*LISTING_ORDER, "sic", F.col("sicIndustry").alias("sic_industry"),
                        F.col("sicSector").alias("sic_sector")),
        ["sic", "sic_industry", "sic_sector"],
    ).where(is_decimal_integer("sic"))
    return rows.groupBy("sic", "sic_industry", "sic_sector").agg(
        F.min(F.struct(*LISTING_ORDER)).alias("first"), F.count(F.lit(1)).alias("n_rows")
    ).select(
        F.col("sic").cast("int").alias("sic_id"), "sic", "sic_industry", "sic_sector",
        *[F.col("first." + c).alias(c) for c in LISTING_ORDER], "n_rows",
    )


@dataclass
class SicOutcome:
    stored: DataFrame
    quarantined: DataFrame


def resolve_sic(triples: DataFrame, stored: DataFrame, start_snapshot=None) -> SicOutcome:
    """Decide each triple in first-seen order: skip it when its pair is
    stored, quarantine it when only its code is stored, else store it.

    Sequentially, a triple is stored exactly when no earlier stored triple
    shares its code or its pair. In parallel rounds, every remaining triple
    that is the earliest among the remaining triples of both its code and
    its pair must be stored; triples touching what was stored are then
    settled. Each round settles at least the earliest triple, and rounds
    run over the small table of distinct triples only.
    """
    order = F.struct(*[F.col(c) for c in LISTING_ORDER])
    edges = triples.withColumn("_ord", order)
    if start_snapshot is not None:
        edges = edges.where(F.col("snapshot_date") >= F.lit(start_snapshot))
    taken_all = None
    quarantined_all = None

    def settle(remaining: DataFrame, codes: DataFrame, pairs: DataFrame):
        hit = (
            remaining.join(pairs.select("sic_industry", "sic_sector", F.lit(True).alias("_pair_hit")),
                           ["sic_industry", "sic_sector"], "left")
            .join(codes.select("sic_id", F.lit(True).alias("_code_hit")), "sic_id", "left")
        )
        quarantine = hit.where(F.col("_pair_hit").isNull() & F.col("_code_hit")).drop("_pair_hit", "_code_hit")
        rest = hit.where(F.col("_pair_hit").isNull() & F.col("_code_hit").isNull()).drop("_pair_hit", "_code_hit")
        return rest, quarantine

    prior_codes = stored.select("sic_id").distinct()
    prior_pairs = stored.select("sic_industry", "sic_sector").distinct()
    edges, q0 = settle(edges, prior_codes, prior_pairs)
    edges = edges.checkpoint()
    quarantined_all = q0
    while edges.take(1):
        by_code = Window.partitionBy("sic_id")
        by_pair = Window.partitionBy("sic_industry", "sic_sector")
        ranked = edges.withColumn(
            "_first", (F.col("_ord") == F.min("_ord").over(by_code)) & (F.col("_ord") == F.min("_ord").over(by_pair))
        ).checkpoint()
        taken = ranked.where("_first").drop("_first")
        rest = ranked.where(~F.col("_first")).drop("_first")
        rest, q = settle(rest, taken.select("sic_id"), taken.select("sic_industry", "sic_sector"))
        taken_all = taken if taken_all is None else taken_all.unionByName(taken)
        quarantined_all = quarantined_all.unionByName(q)
        edges = rest.checkpoint()
    if taken_all is None:
        taken_all = edges
    return SicOutcome(taken_all.drop("_ord"), quarantined_all.drop("_ord"))


def company_rows(listings: DataFrame, exchanges: DataFrame, industries: DataFrame, sics: DataFrame) -> DataFrame:
    """Every listing landing position with its company fields, resolved
    parent keys and the first reason it cannot become a company (null when
    it can)."""
    raw = listings.select(*LISTING_ORDER, F.col("ticker").alias("raw_ticker"), *COMPANY_FIELDS)
    rows = clean_text(raw, COMPANY_FIELDS).dropDuplicates(LISTING_ORDER)
    ex = exchanges.select(F.col("exchange_name").alias("_ex_name"), "exchange_id", F.col(LOAD_DATE).alias("_ex_d"))
    ind = industries.select(F.col("industry_name").alias("_ind_name"), F.col("industry_sector").alias("_ind_sec"),
                            "industry_id", F.col(LOAD_DATE).alias("_ind_d"))
    sic = sics.select(F.col("sic_id").alias("_sic_id"), F.col(LOAD_DATE).alias("_sic_d"))
    sic_code = F.when(is_decimal_integer("sic"), F.col("sic").try_cast("int"))
    joined = (
        rows.withColumn("_sic_code", sic_code)
        .join(F.broadcast(ex), (F.col("exchange") == F.col("_ex_name")) & (F.col("_ex_d") <= F.col("snapshot_date")),
              "left")
        .join(ind, (F.col("industry") == F.col("_ind_name")) & (F.col("sector") == F.col("_ind_sec"))
              & (F.col("_ind_d") <= F.col("snapshot_date")), "left")
        .join(sic, (F.col("_sic_code") == F.col("_sic_id")) & (F.col("_sic_d") <= F.col("snapshot_date")), "left")
    )
    incomplete = F.lit(False)
    for c in COMPANY_FIELDS:
        incomplete = incomplete | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in COMPANY_LENGTHS.items():
        too_long = too_long | (F.length(c) > n)
    reason = (
        F.when(incomplete, "incomplete")
        .when(~F.col("exchange").isin(*US_EXCHANGES), "exchange")
        .when(F.col("currency") != US_CURRENCY, "currency")
        .when(F.col("exchange_id").isNull(), "unknown_exchange")
        .when(F.col("industry_id").isNull(), "unknown_industry")
        .when(F.col("_sic_id").isNull(), "unknown_sic")
        .when(too_long, "too_long")
    )
    return joined.select(
        *LISTING_ORDER, "raw_ticker", *COMPANY_FIELDS, "exchange_id", "industry_id",
        F.col("_sic_id").alias("sic_id"), reason.alias("reason"),
    )


def accepted_companies(store: Store, listings: DataFrame) -> DataFrame:
    """Listing positions that can become a company, new or stored before."""
    parents = (store.read(name, schemas.MASTER_TABLES[name]) for name in ("exchanges", "industries", "sicindustries"))
    return company_rows(listings, *parents).where(F.col("reason").isNull())


def new_companies(rows: DataFrame, stored: DataFrame, start: int) -> DataFrame:
    """Companies first stored by the accepted ``rows``: first row per
    (ticker, delisted); renames are ignored, a delisting adds a row."""
    ok = rows.where(F.col("reason").isNull()).select(
        *LISTING_ORDER,
        F.col("ticker").alias("company_ticket"), F.col("isDelisted").alias("company_is_delisted"),
        F.col("exchange_id").alias("company_exchange_id"), F.col("industry_id").alias("company_industry_id"),
        F.col("sic_id").alias("company_sic_id"), F.col("name").alias("company_name"),
        F.col("category").alias("company_category"), F.col("currency").alias("company_currency"),
        F.col("location").alias("company_location"),
    )
    keys = ["company_ticket", "company_is_delisted"]
    first = first_per_key(ok, keys, LISTING_ORDER)
    fresh = first.join(stored.select(*keys), keys, "left_anti")
    return assign_ids(fresh, "company_id", LISTING_ORDER, LISTING_BUCKETS, start).select(
        "company_id", "company_exchange_id", "company_industry_id", "company_sic_id",
        midnight("snapshot_date").alias("company_update_time_stamp"), "company_name", "company_ticket",
        "company_is_delisted", "company_category", "company_currency", "company_location",
        F.col("snapshot_date").alias(LOAD_DATE),
    )


def quarantine_rows(df: DataFrame, table: str, key_cols: list[str], reason: str | F.Column,
                    day_col: str = "snapshot_date") -> DataFrame:
    """Rows set aside for ``table``, with a key text, the reason and the
    whole record as JSON."""
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(
        F.lit(table).alias("table_name"),
        F.to_json(F.struct(*key_cols)).alias("source_key"),
        reason_col.alias("reason"),
        F.to_json(F.struct(*df.columns)).alias("record"),
        F.col(day_col).alias(LOAD_DATE),
    )


# ---------------------------------------------------------------- the job


def pending_snapshots(store: Store, market_records: DataFrame, listings: DataFrame, through=None):
    """First snapshot date not yet loaded, and the last one to load now."""
    days = market_records.select("snapshot_date").union(listings.select("snapshot_date")).distinct()
    return store.pending_range(JOB, days.withColumnRenamed("snapshot_date", LOAD_DATE), through)


def refresh_master(store: Store, market_records: DataFrame, listings: DataFrame, through=None) -> DataFrame:
    """Load every pending snapshot into the five master tables, parents
    before children, and return (table_name, row_count). All rules are
    checked before any stored table changes."""
    start, end = pending_snapshots(store, market_records, listings, through)
    if start is not None:
        window = (F.col("snapshot_date") >= F.lit(start)) & (F.col("snapshot_date") <= F.lit(end))
        _load_snapshots(store.begin(JOB, start, end), market_records, listings, window)
    return master_row_counts(store)


def _load_snapshots(load: Load, market_records: DataFrame, listings: DataFrame, window: Column) -> None:
    markets, lists = market_records.where(window), listings.where(window)

    def add(build, source: DataFrame, table: str, *parents: DataFrame) -> DataFrame:
        """Write the new rows of a table and return the whole table."""
        schema = schemas.MASTER_TABLES[table]
        load.write(build(source, *parents, load.before(table, schema), load.next_id(table)), table, schema)
        return load.read(table, schema)

    regions = add(new_regions, markets, "regions")
    exchanges = add(new_exchanges, markets, "exchanges", regions)
    industries = add(new_industries, lists, "industries")

    until = listings.where(F.col("snapshot_date") <= F.lit(load.last_day))
    outcome = resolve_sic(sic_triples(until), load.before("sicindustries", schemas.SIC_INDUSTRIES), load.first_day)
    sic_new = outcome.stored.select(
        "sic_id", "sic_industry", "sic_sector", midnight("snapshot_date").alias("sicindustry_update_time_stamp"),
        F.col("snapshot_date").alias(LOAD_DATE),
    )
    load.write(sic_new, "sicindustries", schemas.SIC_INDUSTRIES)
    sics = load.read("sicindustries", schemas.SIC_INDUSTRIES)

    rows = company_rows(lists, exchanges, industries, sics).cache()
    companies = add(new_companies, rows, "companies")
    quarantined = quarantine_rows(outcome.quarantined, "sicindustries", ["sic", "sic_industry", "sic_sector"],
                                  "code_already_stored")
    too_long = quarantine_rows(rows.where(F.col("reason") == "too_long"), "companies", LISTING_ORDER, "too_long")
    load.write(quarantined.unionByName(too_long), QUARANTINE_TABLE, schemas.QUARANTINE)
    rows.unpersist()

    enforce([
        row_violations(regions, check_columns(REGION_REQUIRED), "regions"),
        row_violations(exchanges, check_columns(EXCHANGE_REQUIRED), "exchanges"),
        row_violations(companies, check_columns(COMPANY_REQUIRED, COMPANY_COLUMN_LENGTHS), "companies"),
        unique_violations(regions, ["region_name"], "regions"),
        unique_violations(exchanges, ["exchange_name"], "exchanges"),
        foreign_key_violations(exchanges, "exchange_region_id", regions, "region_id", "exchanges"),
        unique_violations(industries, ["industry_name", "industry_sector"], "industries"),
        unique_violations(sics, ["sic_id"], "sicindustries"),
        unique_violations(sics, ["sic_industry", "sic_sector"], "sicindustries"),
        unique_violations(companies, ["company_ticket", "company_is_delisted"], "companies"),
        foreign_key_violations(companies, "company_exchange_id", exchanges, "exchange_id", "companies"),
        foreign_key_violations(companies, "company_industry_id", industries, "industry_id", "companies"),
        foreign_key_violations(companies, "company_sic_id", sics, "sic_id", "companies"),
    ])
    load.count_rows(schemas.MASTER_TABLES)
    load.publish(market_records.select("snapshot_date").union(listings.select("snapshot_date")).where(window))


def master_row_counts(store: Store) -> DataFrame:
    """(table_name, row_count) of the five master tables."""
    parts = [
        store.read(name, schema).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, schema in schemas.MASTER_TABLES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def master_table(store: Store, name: str) -> DataFrame:
    """A stored master table with its public columns."""
    schema = schemas.MASTER_TABLES[name]
    return store.read(name, schema).select(*schemas.public(schema))


def company_delta(store: Store, day: dt.date | None = None) -> DataFrame:
    """Denormalized companies by the day they were first stored, or those of
    one ``day``: each company with its exchange, region, industry and SIC
    names (null when a parent is missing)."""
    if day is None:
        companies = store.read("companies", schemas.COMPANIES)
    else:
        companies = store.read("companies", schemas.COMPANIES, since=day, before=day + dt.timedelta(days=1))
        companies = companies.where(changed_on("company_update_time_stamp", day))
    exchanges = store.read("exchanges", schemas.EXCHANGES).select(
        F.col("exchange_id").alias("company_exchange_id"), "exchange_name", "exchange_region_id")
    regions = store.read("regions", schemas.REGIONS).select(
        F.col("region_id").alias("exchange_region_id"), "region_name")
    industries = store.read("industries", schemas.INDUSTRIES).select(
        F.col("industry_id").alias("company_industry_id"), "industry_name", "industry_sector")
    sics = store.read("sicindustries", schemas.SIC_INDUSTRIES).select(
        F.col("sic_id").alias("company_sic_id"), "sic_industry", "sic_sector")
    joined = (
        companies.join(F.broadcast(exchanges), "company_exchange_id", "left")
        .join(F.broadcast(regions), "exchange_region_id", "left")
        .join(industries, "company_industry_id", "left")
        .join(sics, "company_sic_id", "left")
    )
    day = F.to_date("company_update_time_stamp")
    return joined.select(
        day.alias("batch_date"), F.col("company_id").alias("master_company_id"), "company_name", "company_ticket",
        "company_is_delisted", "company_category", "company_currency", "company_location",
        F.col("exchange_name").alias("company_exchange_name"), F.col("region_name").alias("company_region_name"),
        F.col("industry_name").alias("company_industry_name"),
        F.col("industry_sector").alias("company_industry_sector"),
        F.col("sic_industry").alias("company_sic_industry"), F.col("sic_sector").alias("company_sic_sector"),
        day.alias(LOAD_DATE),
    )


# Expected-result SQL (DuckDB, over the landed tables as views).
_BLANK_RE = r"'^[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]*$'"


def _nb(col: str) -> str:
    return f"CASE WHEN NOT regexp_matches({col}, {_BLANK_RE}) THEN {col} END"


BUILD_REGIONS_SQL = f"""
WITH r AS (SELECT snapshot_date, rec_pos, {_nb('region')} AS region_name, {_nb('local_open')} AS o,
                  {_nb('local_close')} AS c FROM market_records),
k AS (SELECT * FROM r WHERE region_name IS NOT NULL AND o IS NOT NULL AND c IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY snapshot_date, rec_pos) AS rn FROM k)
SELECT CAST(row_number() OVER (ORDER BY snapshot_date, rec_pos) AS BIGINT) AS region_id, region_name,
       o AS region_local_open, c AS region_local_close, CAST(snapshot_date AS TIMESTAMP) AS region_update_time_stamp
FROM f WHERE rn = 1
"""

BUILD_INDUSTRIES_SQL = f"""
WITH r AS (SELECT snapshot_date, request_no, page_no, rec_pos, {_nb('industry')} AS i, {_nb('sector')} AS s
           FROM listings),
k AS (SELECT * FROM r WHERE i IS NOT NULL AND s IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY i, s ORDER BY snapshot_date, request_no, page_no, rec_pos) AS rn
      FROM k)
SELECT CAST(row_number() OVER (ORDER BY snapshot_date, request_no, page_no, rec_pos) AS BIGINT) AS industry_id,
       i AS industry_name, s AS industry_sector, CAST(snapshot_date AS TIMESTAMP) AS industry_update_time_stamp
FROM f WHERE rn = 1
"""

BUILD_EXCHANGES_SQL = f"""
WITH r AS (SELECT snapshot_date, rec_pos, {_nb('region')} AS region_name, {_nb('local_open')} AS o,
                  {_nb('local_close')} AS c, {_nb('primary_exchanges')} AS pe FROM market_records),
reg AS (SELECT region_name, snapshot_date AS stored, region_id FROM ({BUILD_REGIONS_SQL.replace(
    'CAST(snapshot_date AS TIMESTAMP) AS region_update_time_stamp', 'snapshot_date')})
        ),
l AS (SELECT snapshot_date, rec_pos, region_name, string_split(pe, ', ') AS parts FROM r
      WHERE region_name IS NOT NULL AND pe IS NOT NULL),
p AS (SELECT snapshot_date, rec_pos, region_name, parts, unnest(range(1, len(parts) + 1)) AS i FROM l),
j AS (SELECT p.snapshot_date, p.rec_pos, p.i, parts[p.i] AS exchange_name, reg.region_id FROM p
      JOIN reg ON p.region_name = reg.region_name AND reg.stored <= p.snapshot_date),
f AS (SELECT *, row_number() OVER (PARTITION BY exchange_name ORDER BY snapshot_date, rec_pos, i) AS rn FROM j)
SELECT CAST(row_number() OVER (ORDER BY snapshot_date, rec_pos, i) AS BIGINT) AS exchange_id,
       CAST(region_id AS BIGINT) AS exchange_region_id, exchange_name,
       CAST(snapshot_date AS TIMESTAMP) AS company_update_time_stamp
FROM f WHERE rn = 1
"""
