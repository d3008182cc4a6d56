"""Job entry points: each takes a Spark session and the folder holding the
landed tables (``{name}.parquet``) and returns its result as a DataFrame.

Jobs that report on the master data or the warehouse share one store per
input folder within an application: the first such job runs the master
refresh and the warehouse load, later ones find every snapshot and day in
the load log and read the stored tables.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.plans import analysis, approx, master, quality, reports, responses, warehouse
from marketlake.sources import feeds, files
from marketlake.sources.tables import INPUT_COLUMNS, read_input
from marketlake.streaming import jobs as streams
from marketlake.store import Store

_load_lock = threading.Lock()


def _inputs(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, source_dir, n) for n in names]


def _landed_files(spark: SparkSession, source_dir: str, name: str) -> tuple:
    """How many files a landed table has, their bytes and the time of its
    last change, from the file system's own records; no file is opened."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = files.getContentSummary(path)
    return content.getFileCount(), content.getLength(), files.getFileStatus(path).getModificationTime()


def _load_new_files(store: Store, source_dir: str, names: tuple[str, ...], load) -> None:
    """Call ``load`` with the tables ``names`` unless no file has landed
    since it last succeeded."""
    found = [_landed_files(store.spark, source_dir, name) for name in names]
    if store.seen_inputs.get(names) != found:
        load(store, *_inputs(store.spark, source_dir, *names))
        store.seen_inputs[names] = found


def master_store(spark: SparkSession, source_dir: str) -> Store:
    """The application's store for ``source_dir`` with the master refreshed."""
    store = Store.for_source(spark, source_dir)
    with _load_lock:
        _load_new_files(store, source_dir, ("market_records", "listings"), master.refresh_master)
    return store


def warehouse_store(spark: SparkSession, source_dir: str) -> Store:
    """The application's store for ``source_dir`` with every day loaded."""
    store = master_store(spark, source_dir)
    with _load_lock:
        _load_new_files(store, source_dir, ("listings", "daily_bars", "articles"), warehouse.load_warehouse)
    return store


# ------------------------------------------------------------ master data


def refresh_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every market and listing snapshot into the five master tables."""
    return master.master_row_counts(master_store(spark, source_dir))


def build_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.master_table(master_store(spark, source_dir), "regions")


def build_exchanges(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.master_table(master_store(spark, source_dir), "exchanges")


def build_industries(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.master_table(master_store(spark, source_dir), "industries")


def build_sic_industries(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.master_table(master_store(spark, source_dir), "sicindustries")


def build_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.master_table(master_store(spark, source_dir), "companies")


def extract_company_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalized companies by the day they were first stored, also
    written as dated Parquet folders for the warehouse load."""
    store = master_store(spark, source_dir)
    delta = master.company_delta(store)
    return store.replace(delta, "company_delta", schemas.COMPANY_DELTA).select(*schemas.public(schemas.COMPANY_DELTA))


def _newest_snapshot(spark: SparkSession, source_dir: str) -> dt.date | None:
    return read_input(spark, source_dir, "listings").agg(F.max("snapshot_date")).first()[0]


def extract_day_companies(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Companies first stored on the day before ``run_date`` (by default the
    day after the newest listing snapshot), as a dataset named for it."""
    store = master_store(spark, source_dir)
    if run_date is None:
        run_date = (_newest_snapshot(spark, source_dir) or dt.date.today()) + dt.timedelta(days=1)
    companies = master.company_delta(store, run_date - dt.timedelta(days=1)).select(*schemas.DESCRIPTIVE)
    return files.stage(companies, store.path(f"company_extracts/{run_date:%Y_%m_%d}"))


def distinct_company_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_company_names(master_store(spark, source_dir))


def clean_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.clean_listings(read_input(spark, source_dir, "listings"))


def split_exchange_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.split_exchange_lists(read_input(spark, source_dir, "market_records"))


def rejected_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rejected_listings(master_store(spark, source_dir), read_input(spark, source_dir, "listings"))


def sic_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sic_conflicts(read_input(spark, source_dir, "listings"))


def latest_listing_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.latest_listing_snapshot(read_input(spark, source_dir, "listings"))


# ------------------------------------------------------------ warehouse


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every day into the seven warehouse tables."""
    return warehouse.warehouse_row_counts(warehouse_store(spark, source_dir))


def resume_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load up to the median day, stop, then resume over the whole input,
    in a store of its own; the result equals one full load."""
    listings, bars, articles = _inputs(spark, source_dir, "listings", "daily_bars", "articles")
    store = Store.create(spark, "resume").with_master_of(master_store(spark, source_dir))
    days = warehouse.load_days(listings, bars, articles)
    median = days.agg(
        F.date_from_unix_date(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_date(load_date))")).alias("m")
    ).first()["m"]
    warehouse.load_warehouse(store, listings, bars, articles, through=median)
    return warehouse.load_warehouse(store, listings, bars, articles)


def _warehouse_table(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return warehouse.warehouse_table(warehouse_store(spark, source_dir), name)

    job.__name__ = "build_" + name
    job.__doc__ = f"The {name} table after loading every day."
    return job


build_dim_companies = _warehouse_table("dim_companies")
build_dim_time = _warehouse_table("dim_time")
build_dim_topics = _warehouse_table("dim_topics")
build_dim_news = _warehouse_table("dim_news")
build_fact_candles = _warehouse_table("fact_candles")
build_fact_news_topics = _warehouse_table("fact_news_topics")
build_fact_news_companies = _warehouse_table("fact_news_companies")


def current_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.current_companies(warehouse_store(spark, source_dir))


# ------------------------------------------------------------ reports


def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(warehouse_store(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


table_row_counts = _report(reports.table_row_counts)
companies_by_exchange = _report(reports.companies_by_exchange)
companies_by_delisted = _report(reports.companies_by_delisted)
companies_by_country = _report(reports.companies_by_country)
companies_by_sector = _report(reports.companies_by_sector)
companies_by_sic_sector = _report(reports.companies_by_sic_sector)
companies_by_category = _report(reports.companies_by_category)
daily_market_summary = _report(reports.daily_market_summary)
daily_volume = _report(reports.daily_volume)
daily_trades = _report(reports.daily_trades)
avg_volume_by_sector = _report(reports.avg_volume_by_sector)
avg_volume_by_sic_sector = _report(reports.avg_volume_by_sic_sector)
top_companies_by_volume = _report(reports.top_companies_by_volume)
news_by_source = _report(reports.news_by_source)
news_by_hour = _report(reports.news_by_hour)
preview_fact_candles = _report(reports.preview_fact_candles)
repeated_titles = _report(reports.repeated_titles)
articles_per_topic = _report(reports.articles_per_topic)
sentiment_by_ticker_day = _report(reports.sentiment_by_ticker_day)
news_and_volume_by_company_day = _report(reports.news_and_volume_by_company_day)
daily_sentiment_labels = _report(reports.daily_sentiment_labels)
company_version_history = _report(reports.company_version_history)
quarantine_summary = _report(reports.quarantine_summary)


price_indicators = _report(analysis.price_indicators)
sector_daily_performance = _report(analysis.sector_daily_performance)
ticker_risk_profile = _report(analysis.ticker_risk_profile)
weekly_monthly_candles = _report(analysis.weekly_monthly_candles)
momentum_backtest = _report(analysis.momentum_backtest)


def articles_with_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored article with its own topics and companies."""
    return analysis.articles_with_entities(warehouse_store(spark, source_dir), read_input(spark, source_dir, "articles"))


def news_price_reaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price moves after company mentions, per sentiment label."""
    return analysis.news_price_reaction(warehouse_store(spark, source_dir), read_input(spark, source_dir, "articles"))


def linked_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies that articles name together, and how alike they move."""
    return analysis.linked_companies(warehouse_store(spark, source_dir), read_input(spark, source_dir, "articles"))


def company_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renames, moves and delistings of every company, with their dates."""
    return analysis.company_change_history(master_store(spark, source_dir), read_input(spark, source_dir, "listings"))


def unmatched_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unmatched_tickers(warehouse_store(spark, source_dir), read_input(spark, source_dir, "daily_bars"))


def late_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_bars(read_input(spark, source_dir, "daily_bars"))


def typed_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.typed_bars(read_input(spark, source_dir, "daily_bars"))


def distinct_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.distinct_topics(read_input(spark, source_dir, "articles"))


def landing_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["market_records", "listings", "daily_bars", "articles", "feed_responses"]
    return quality.landing_duplicates(dict(zip(names, _inputs(spark, source_dir, *names))))


def feed_quality_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and too long values per landed table, day and column."""
    names = list(quality.CHECKED_COLUMNS)
    return quality.feed_quality_by_day(dict(zip(names, _inputs(spark, source_dir, *names))))


def reconcile_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored, quarantined and skipped records per feed and day."""
    names = list(quality.TARGETS)
    return quality.reconcile_daily_load(warehouse_store(spark, source_dir), dict(zip(names, _inputs(spark, source_dir, *names))))


# ------------------------------------------------------------ feeds and files


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "feed_responses")


def _quarantined_ingest(spark: SparkSession, source_dir: str, decoded, name: str) -> DataFrame:
    """Write the responses a decoder rejected and return its records."""
    store = Store.for_source(spark, source_dir)
    store.replace(responses.rejected_responses(decoded, name), "_quarantine_" + name, schemas.QUARANTINE)
    return decoded.records


def ingest_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _quarantined_ingest(spark, source_dir, feeds.ingest_companies(_responses(spark, source_dir)),
                               "ingest_companies")


def ingest_markets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _quarantined_ingest(spark, source_dir, feeds.ingest_markets(_responses(spark, source_dir)),
                               "ingest_markets")


def ingest_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    return _quarantined_ingest(spark, source_dir, feeds.ingest_candles(_responses(spark, source_dir)),
                               "ingest_candles")


def ingest_news(spark: SparkSession, source_dir: str) -> DataFrame:
    return _quarantined_ingest(spark, source_dir, feeds.ingest_news(_responses(spark, source_dir)), "ingest_news")


def news_request_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.news_request_windows(_responses(spark, source_dir))


def news_select_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.news_select_responses(_responses(spark, source_dir))


def write_raw_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write raw JSON Lines snapshots per feed and day into the store."""
    root = Store.for_source(spark, source_dir).path("raw")
    return files.write_raw_snapshots(_responses(spark, source_dir), root).cache()


def publish_to_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish bars, news and listings to typed Parquet in the store."""
    root = Store.for_source(spark, source_dir).path("lake")
    return files.publish_to_lake(_responses(spark, source_dir), root).cache()


def stage_newest_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the newest bars, news and company extract for the daily load."""
    store, day = master_store(spark, source_dir), _newest_snapshot(spark, source_dir)
    companies = master.company_delta(store, day).select(*schemas.public(schemas.COMPANY_DELTA))
    return files.stage_newest(_responses(spark, source_dir), companies, day, store.path("staged"))


def scan_file_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog of the raw snapshot files written for ``source_dir``."""
    store = Store.for_source(spark, source_dir)
    files.write_raw_snapshots(_responses(spark, source_dir), store.path("raw")).collect()
    return files.scan_file_catalog(spark, store.path("raw"))


def warehouse_from_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the master and warehouse tables from the responses alone, in a
    store of their own; rows per table and load day."""
    store = Store.for_source(spark, f"{source_dir.rstrip('/')}/feed_responses.parquet")
    with _load_lock:
        _load_new_files(store, source_dir, ("feed_responses",), responses.load_responses)
    return responses.rows_by_table_and_day(store)


# ------------------------------------------------------------ streams


def _stream_root(spark: SparkSession, source_dir: str, name: str) -> str:
    """The folder of a stream's tables and checkpoint, from which the next
    call goes on."""
    return Store.for_source(spark, source_dir).path("stream-" + name)


def stream_land_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_land_bars(streams.input_stream(spark, source_dir, "daily_bars"),
                                    _stream_root(spark, source_dir, "bars")).select(*[c for c, _ in INPUT_COLUMNS["daily_bars"]])


def stream_daily_market_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_daily_market_summary(streams.input_stream(spark, source_dir, "daily_bars"),
                                               _stream_root(spark, source_dir, "market-summary"))


def stream_news_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_news_by_hour(streams.input_stream(spark, source_dir, "articles"),
                                       _stream_root(spark, source_dir, "news-hours"))


def stream_ticker_mentions_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_ticker_mentions_hourly(streams.input_stream(spark, source_dir, "articles"),
                                                 _stream_root(spark, source_dir, "mentions"))


def stream_fact_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    store = warehouse_store(spark, source_dir)
    return streams.stream_fact_candles(streams.input_stream(spark, source_dir, "daily_bars"), store,
                                       _stream_root(spark, source_dir, "candles"))


# ------------------------------------------------------------ approximate


def approx_distinct_tickers_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_tickers_per_day(read_input(spark, source_dir, "daily_bars"))


def approx_volume_quantiles_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_volume_quantiles_by_sector(warehouse_store(spark, source_dir))


def approx_top_mentioned_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_mentioned_tickers(read_input(spark, source_dir, "articles"))
