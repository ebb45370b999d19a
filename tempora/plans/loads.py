"""Incremental loads: raw units -> cleaned and transformed layers, once each.

Every load finds the units (batches, or files for the per-file feeds) of its
raw table that the store has not committed, computes them in one pass over
the raw rows of those units only, writes both layers and then commits each
unit in the store's manifest. Rerunning right after finds nothing pending;
rerunning after a stop redoes exactly the uncommitted units, overwriting
whatever a stopped run left behind. The report of a load lists the units it
processed with their row counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import ISO, US_SLASH, YMD, is_quarter_label, parse_date
from tempora.functions.values import sum_or_zero
from tempora.operators.reshape import column_names
from tempora.plans import economic, forecast, industry, market, pandemic, panel, search, weather, web
from tempora.session import kept_rows, work_dir
from tempora.sources.layers import FILES, UNITS_SCHEMA, LayerStore, file_marks
from tempora.sources.tables import BATCHED_FEEDS, read_table


# Parts in which a load writes and commits its wide tables, so that a stop loses
# some of them only, and how many of these are written side by side.
PARTS = 4
UNIT_PARALLELISM = 4


def _counts(df: DataFrame, unit_col: str) -> dict[str, int]:
    return {r[0]: r[1] for r in df.groupBy(unit_col).count().collect()}


def _marks(marks: DataFrame, units: list[str]) -> dict[str, int]:
    return {r.unit: r.mark for r in marks.where(F.col("unit").isin(units)).collect()}


def register(
    store: LayerStore, name: str, layer: str, feed: str, unit_col: str = "batch", committed_as: str | None = None
) -> None:
    """Expose a long-form layer's committed units as a temporary view."""
    df = store.read_committed(layer, feed, unit_col, committed_as)
    if df is not None:
        df.createOrReplaceTempView(name)


# Wide layers come from long ones: each load first writes its long-form
# layers in one job per layer. The wide tables of many units
# are written by one job too, whatever columns each has, so the number of jobs
# grows neither with the units nor with their different lists of columns.


def _series_and_counts(long: DataFrame, unit_col: str, key_col: str, name_col: str) -> tuple[dict, dict]:
    """Row count and sorted (key, name) of the wide columns per unit, in one pass."""
    counts: dict[str, int] = {}
    series: dict[str, set[tuple[str, str]]] = {}
    keys = long.select(unit_col, F.col(key_col).alias("key"), F.col(name_col).alias("name"))
    for unit, key, name, n in keys.groupBy(unit_col, "key", "name").count().collect():
        counts[unit] = counts.get(unit, 0) + n
        if key is not None:
            series.setdefault(unit, set()).add((key, name))
    return counts, {unit: sorted(found) for unit, found in series.items()}


class _WideSpec:
    """One long layer and the wide layer made from it: a column per ``key``, called as ``label`` says.

    ``long`` is the rows, or makes them from the long layer written just before,
    so that raw rows aren't cleaned again for every layer.
    ``cells`` makes the cells of the wide layer where they aren't the rows of the
    long one, and ``columns`` the keys and names of a unit's columns.
    """

    def __init__(self, name: str, long: DataFrame | Callable[[DataFrame], DataFrame], layer: str, date: str, key: str, value: str, label: str | None = None, cells=None, columns=None):
        self.name, self.long, self.layer = name, long, layer
        self.date, self.key, self.label = date, key, label or key
        self.cells = cells or (lambda rows, unit_col: rows.select(unit_col, date, key, value))
        self.columns = columns or self.named
        self.counts: dict[str, int] = {}
        self.series: dict[str, list[tuple[str, str]]] = {}
        self.written: DataFrame | None = None

    def named(self, series: list[tuple[str, str]], unit_col: str) -> list[tuple[str, str]]:
        return list(zip([key for key, _ in series], column_names(series, [unit_col, self.date]), strict=True))


def _load_wide(
    store: LayerStore,
    feed: str,
    unit_col: str,
    todo: list[str],
    specs: list[_WideSpec],
    quarantined: set[str],
    parallelism: int,
    extra_counts: dict[str, dict[str, int]] | None = None,
    marks: dict[str, int] | None = None,
) -> None:
    """Write each spec's long layer, then the wide tables in a few parts, and commit
    the units of each part with their row counts (plus ``extra_counts``) and the
    marks of the files they were made from."""
    extra_counts = extra_counts or {}
    files = {unit: {FILES: mark} for unit, mark in (marks or {}).items()}
    before = None
    for spec in specs:
        long_layer = f"{spec.layer}_long"
        long = spec.long(before) if callable(spec.long) else spec.long
        spec.written = before = store.write_partitioned(long, long_layer, feed, unit_col)
        spec.counts, spec.series = _series_and_counts(spec.written.where(F.col(unit_col).isin(todo)), unit_col, spec.key, spec.label)

    groups: dict[tuple, list[str]] = {}
    for unit in todo:
        columns = () if unit in quarantined else tuple(tuple(spec.series.get(unit, ())) for spec in specs)
        groups.setdefault(columns, []).append(unit)

    def write(units: list[str]) -> list[dict]:
        tables: dict[str, dict[str, int]] = {unit: {} for unit in units}
        for spec in specs:
            columns = {unit: spec.columns(spec.series.get(unit, []), unit_col) for unit in units if unit not in quarantined and spec.counts.get(unit)}
            if columns:
                rows = spec.written.where(F.col(unit_col).isin(list(columns)))
                table = store.write_wide(spec.cells(rows, unit_col), spec.layer, feed, columns)
                for unit in columns:
                    tables[unit][f"{spec.layer}_table"] = table
        counts = {spec.name: spec.counts for spec in specs} | extra_counts
        return [
            {"unit": unit, **{name: 0 if unit in quarantined else found.get(unit, 0) for name, found in counts.items()},
             **tables[unit], **files.get(unit, {}), "quarantined": unit in quarantined}
            for unit in units
        ]

    # Units with equal columns stay together.
    parts = [[unit for units in list(groups.values())[n::PARTS] for unit in units] for n in range(PARTS)]
    store.run_groups(feed, [part for part in parts if part], write, parallelism)


# Economic series.


def economic_layers(cells: DataFrame, labels: DataFrame) -> list[_WideSpec]:
    return [
        _WideSpec("cleaned_rows", economic.aligned_cells(cells), "cleaned", "obs_date", "series_id", "value"),
        _WideSpec("labelled_rows", lambda cleaned: economic.with_labels(cleaned, labels), "transformed", "obs_date", "series_id", "value", "series_name"),
    ]


def series_file_marks(obs: DataFrame) -> DataFrame:
    """Marks of the economic batches, which hold one file per series."""
    return file_marks(obs, "batch", "series_id")


def load_economic(
    spark: SparkSession, raw_root: str, store: LayerStore, parallelism: int = UNIT_PARALLELISM,
    observations: DataFrame | None = None, batches: list[str] | None = None,
) -> DataFrame:
    """Load pending batches of the raw table, or of ``observations`` if they come from elsewhere.

    ``batches`` names the batches to load instead, again if need be.
    """
    feed, store = "econ_observations", store.new_run()
    obs = observations if observations is not None else read_table(spark, raw_root, feed)
    labels = read_table(spark, raw_root, "code_labels")
    todo = store.pending(feed, obs, "batch") if batches is None else batches
    report = partial(store.report, feed, "batch", ["cleaned_rows", "labelled_rows"], True)
    if not todo:
        return report()
    # Taken before the rows are read: a file that comes in between is found as new later.
    marks = _marks(series_file_marks(obs), todo)
    # Read for the conflicts and for the layers.
    cells = economic.series_cells(obs.where(F.col("batch").isin(todo))).persist(StorageLevel.MEMORY_AND_DISK)
    bad_cells = cells.where(F.col("distinct_values") > 1)
    bad = {r[0] for r in bad_cells.select("batch").distinct().collect()}
    if bad:
        store.write_quarantine(bad_cells, feed)
    _load_wide(store, feed, "batch", todo, economic_layers(cells, labels), bad, parallelism, marks=marks)
    cells.unpersist()
    register(store, "economic_cleaned", "cleaned_long", feed)
    register(store, "economic_labelled", "transformed_long", feed)
    return report()


# Market prices.


def market_layers(cells: DataFrame, labels: DataFrame) -> list[_WideSpec]:
    return [
        _WideSpec("daily_rows", market.daily_cells(cells, labels), "cleaned", "quote_date", "ticker", "mid", "ticker_name"),
        _WideSpec("monthly_rows", market.monthly_first, "transformed", "date", "ticker", "mid", "ticker_name"),
    ]


def load_market(
    spark: SparkSession, raw_root: str, store: LayerStore, parallelism: int = UNIT_PARALLELISM
) -> DataFrame:
    feed, store = "price_quotes", store.new_run()
    quotes = read_table(spark, raw_root, feed)
    labels = read_table(spark, raw_root, "code_labels")
    todo = store.pending(feed, quotes, "batch")
    report = partial(store.report, feed, "batch", ["daily_rows", "monthly_rows"], True)
    if not todo:
        return report()
    # Read for the conflicts and for the layers.
    cells = market.quote_cells(quotes.where(F.col("batch").isin(todo))).persist(StorageLevel.MEMORY_AND_DISK)
    bad_cells = cells.where(F.col("distinct_mids") > 1)
    bad = {r[0] for r in bad_cells.select("batch").distinct().collect()}
    if bad:
        store.write_quarantine(bad_cells, feed)
    _load_wide(store, feed, "batch", todo, market_layers(cells, labels), bad, parallelism)
    cells.unpersist()
    register(store, "market_daily", "cleaned_long", feed)
    register(store, "market_monthly", "transformed_long", feed)
    return report()


# Pandemic.


PANDEMIC_TABLES = ("case_reports", "vaccine_reports", "risk_metrics")


def pandemic_files(cases: DataFrame, vaccines: DataFrame) -> DataFrame:
    """``batch`` and ``file`` of the pandemic uploads: one for cases, one for vaccines."""
    return cases.select("batch", F.lit("cases").alias("file")).unionByName(vaccines.select("batch", F.lit("vaccines").alias("file")))


def load_pandemic(spark: SparkSession, raw_root: str, store: LayerStore) -> DataFrame:
    return load_pandemic_rows(*(read_table(spark, raw_root, name, with_position=True) for name in PANDEMIC_TABLES), store)


def load_pandemic_rows(
    cases: DataFrame, vaccines: DataFrame, risk: DataFrame, store: LayerStore, batches: list[str] | None = None
) -> DataFrame:
    """Load the pending batches, or those in ``batches`` instead, again if need be."""
    feed, store = "pandemic", store.new_run()
    files = pandemic_files(cases, vaccines)
    todo = store.pending(feed, files, "batch") if batches is None else batches
    report = partial(store.report, feed, "batch", ["cleaned_rows", "monthly_rows"], False)
    if not todo:
        return report()
    # Taken before the rows are read: a file that comes in between is found as new later.
    marks = _marks(file_marks(files, "batch", "file"), todo)
    with kept_rows() as keep:
        c, v = (keep(pandemic.us_reports(reports.where(F.col("batch").isin(todo)))) for reports in (cases, vaccines))
        bad_dates = pandemic.quarantined_rows(c, v)
        store.write_quarantine(bad_dates, feed)
        daily = keep(pandemic.cleaned_daily(c, v, risk, keep=keep))
        national = pandemic.monthly_national(pandemic.monthly_state(daily))
        store.write_partitioned(daily.select(*pandemic.CLEANED_COLUMNS), "cleaned", feed)
        written = store.write_partitioned(national, "transformed", feed)
        n_daily = _counts(daily, "batch")
        n_month = _counts(written.where(F.col("batch").isin(todo)), "batch")
        store.commit(
            feed,
            [{"unit": b, "cleaned_rows": n_daily.get(b, 0), "monthly_rows": n_month.get(b, 0), FILES: marks[b]} for b in todo],
        )
    register(store, "pandemic_cleaned", "cleaned", feed)
    register(store, "pandemic_monthly", "transformed", feed)
    return report()


# Weather.


def load_weather(
    spark: SparkSession, raw_root: str, store: LayerStore, parallelism: int = UNIT_PARALLELISM
) -> DataFrame:
    tables = (read_table(spark, raw_root, name) for name in ("weather_readings", "weather_stations", "code_labels"))
    return load_weather_rows(*tables, store, parallelism)


def load_weather_rows(
    readings: DataFrame, stations: DataFrame, labels: DataFrame, store: LayerStore, parallelism: int = UNIT_PARALLELISM, again: Iterable[str] = ()
) -> DataFrame:
    """Load the pending batches of ``readings``, and those in ``again`` in any case."""
    feed, store = "weather_readings", store.new_run()
    todo = sorted({*store.pending(feed, readings, "batch"), *again})
    report = partial(store.report, feed, "batch", ["cleaned_rows", "monthly_rows"], False)
    if not todo:
        return report()
    rows = readings.where(F.col("batch").isin(todo))
    cleaned = store.write_partitioned(weather.cleaned(rows, stations, labels), "cleaned", feed)
    n_clean = _counts(cleaned.where(F.col("batch").isin(todo)), "batch")
    spec = _WideSpec(
        "monthly_rows", weather.monthly_stats(rows), "transformed", "date", "indicator", "avg_value",
        cells=lambda rows, _: weather.monthly_stats_cells(rows), columns=lambda series, _: weather.monthly_stats_columns([key for key, _ in series]),
    )
    _load_wide(store, feed, "batch", todo, [spec], set(), parallelism, {"cleaned_rows": n_clean})
    register(store, "weather_cleaned", "cleaned", feed)
    register(store, "weather_monthly", "transformed_long", feed)
    return report()


# Industry sheets.


def load_industry(
    spark: SparkSession, raw_root: str, store: LayerStore, parallelism: int = UNIT_PARALLELISM
) -> DataFrame:
    cells, labels = (read_table(spark, raw_root, name) for name in ("sheet_cells", "code_labels"))
    return load_industry_rows(cells, labels, store, parallelism)


def load_industry_rows(
    cells: DataFrame, labels: DataFrame, store: LayerStore, parallelism: int = UNIT_PARALLELISM, files: dict[str, int] | None = None
) -> DataFrame:
    """Load the pending sheets, or those in ``files`` instead, again if need be, with their marks."""
    feed, store = "sheet_cells", store.new_run()
    todo = store.pending(feed, cells, "file_path") if files is None else sorted(files)
    report = partial(store.report, feed, "file_path", ["cleaned_rows", "transformed_rows"], False)
    if todo:
        rows = cells.where(F.col("file_path").isin(todo))
        # Kept for the second layer, which needs the places of the series in their sheet.
        series = industry.cleaned_series(rows).persist(StorageLevel.MEMORY_AND_DISK)
        specs = [
            _WideSpec("cleaned_rows", series.drop("row_pos"), "cleaned", "date", "series", "value"),
            _WideSpec(
                "transformed_rows", industry.transformed_series(series).drop("row_pos"), "transformed",
                "date", "series", "value",
            ),
        ]
        _load_wide(store, feed, "file_path", todo, specs, set(), parallelism, marks=files)
        series.unpersist()
        register(store, "industry_cleaned", "cleaned_long", feed, "file_path")
        register(store, "industry_transformed", "transformed_long", feed, "file_path")

    # The dictionary is a function of the committed sheets, so it is made from
    # all of them; also when a stopped load left it behind its sheets.
    def dictionary(done: DataFrame) -> DataFrame:
        return industry.upsert_dictionary(cells.join(done.select(F.col("unit").alias("file_path")), "file_path", "left_semi"), labels)

    store.publish_version("industry_dictionary", [feed], dictionary)
    return report()


def current_industry_dictionary(store: LayerStore) -> DataFrame | None:
    return store.current_version("industry_dictionary")


# Forecasts.


def load_forecast(spark: SparkSession, raw_root: str, store: LayerStore) -> DataFrame:
    return load_forecast_rows(*(read_table(spark, raw_root, name) for name in ("forecast_values", "code_labels")), store)


def load_forecast_rows(values: DataFrame, labels: DataFrame, store: LayerStore, files: dict[str, int] | None = None) -> DataFrame:
    """Load the pending forecast files, or those in ``files`` instead, again if need be, with their marks."""
    feed, store = "forecast_values", store.new_run()
    known = values.where(forecast.is_monthly_file() | forecast.is_quarterly_file())
    todo = store.pending(feed, known, "file_path") if files is None else sorted(files)
    report = partial(store.report, feed, "file_path", ["rows"], True)
    if todo:
        rows = known.where(F.col("file_path").isin(todo))
        monthly, quarterly = forecast.monthly(rows), forecast.quarterly(rows)
        bad = {r[0] for r in forecast.quarantined_files(rows).select("file_path").collect()}
        if bad:
            store.write_quarantine(forecast.quarantined_files(rows), feed)
        cleaned = {
            "forecast_monthly": forecast.monthly_cleaned(rows),
            "forecast_quarterly": quarterly.drop("date"),
        }
        written = []
        for name, df in (("forecast_monthly", monthly), ("forecast_quarterly", quarterly)):
            store.write_partitioned(cleaned[name], "cleaned", name, "file_path")
            written.append(store.write_partitioned(df, "transformed", name, "file_path", ["date"]).select("file_path"))
        n_rows = _counts(written[0].unionByName(written[1]), "file_path")
        store.commit(
            feed,
            [{"unit": p, "rows": n_rows.get(p, 0), "quarantined": p in bad, **({FILES: files[p]} if files else {})} for p in todo],
        )
        for name in cleaned:
            register(store, f"{name}_cleaned", "cleaned", name, "file_path", feed)
            register(store, name, "transformed", name, "file_path", feed)
    store.publish_version("forecast_dictionary", [feed], lambda _: forecast.dictionary(labels))
    return report()


# Web analytics.


def load_web(spark: SparkSession, raw_root: str, store: LayerStore, parallelism: int = UNIT_PARALLELISM) -> DataFrame:
    """Load pending batches that hold both exports; the others are reported and stay pending."""
    feed, store = "web_metrics", store.new_run()
    metrics = read_table(spark, raw_root, feed)
    todo = store.pending(feed, metrics, "batch")
    rows = metrics.where(F.col("batch").isin(todo))
    complete = sorted(r.batch for r in web.batch_files(rows).where("complete").select("batch").collect())
    names = ["conversion_rows", "traffic_rows", "panel_rows"]
    if complete:
        whole, segmented = rows.where(F.col("batch").isin(complete)), web.dominant_conversion_domain(metrics)
        conversion = store.write_partitioned(web.conversion_cleaned(whole, segmented), "cleaned", "web_conversion")
        traffic = store.write_partitioned(web.traffic_cleaned(whole), "cleaned", "web_traffic")
        counts = {name: _counts(df.where(F.col("batch").isin(complete)), "batch") for name, df in {"conversion_rows": conversion, "traffic_rows": traffic}.items()}
        wide = _WideSpec("panel_rows", web.panel_of_cleaned(conversion, traffic), "transformed", "date", "measure", "value")
        _load_wide(store, feed, "batch", complete, [wide], set(), parallelism, counts)
        for name in ("web_conversion", "web_traffic"):
            register(store, f"{name}_cleaned", "cleaned", name, committed_as=feed)
        register(store, "web_monthly", "transformed_long", feed)
    skipped = spark.createDataFrame([(b,) for b in todo if b not in complete], "batch string")
    skipped = skipped.select("batch", F.lit(False).alias("complete"), *(F.lit(0).cast("bigint").alias(n) for n in names))
    done = store.report(feed, "batch", names, False)
    return done.select("batch", F.lit(True).alias("complete"), *names).unionByName(skipped)


# Search interest.


def load_search(spark: SparkSession, raw_root: str, store: LayerStore) -> DataFrame:
    """Rebuild the pooled and the monthly layer from all export files, with totals of each as written.

    Both are written as one new version, so readers never see half a rebuild.
    """
    store, feed = store.new_run(), "search_interest"
    before = store.latest(feed).orderBy(F.desc("committed_at")).first()
    parts = {"cleaned": search.cleaned(read_table(spark, raw_root, feed))}
    out, content = None, None
    for layer in ("cleaned", "transformed"):
        path = f"{store.layer_path(layer, feed)}/{store.run_id}"
        parts[layer].write.parquet(path)
        written = store.read_path(path, parts[layer].schema, "parquet")
        parts["transformed"] = search.monthly(written)
        written.createOrReplaceTempView(f"search_{layer}")
        if content is None:
            content = written.agg(F.coalesce(F.sum(F.xxhash64(*written.columns) % (1 << 32)), F.lit(0))).first()[0]
        totals = written.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("category").alias("categories"),
            F.min("date").alias("first_date"), F.max("date").alias("last_date"),
            *(sum_or_zero(m).alias(m) for m in search.MEASURES),
        ).select(F.lit(layer).alias("layer"), "*")
        out = totals if out is None else out.unionByName(totals)
    # Equal exports are no new version, so nothing that builds on them is made again.
    if before is None or before.counts.get("content") != content:
        store.commit(feed, [{"unit": store.run_id, "content": content}])
    return out


# Pending units and date validation over every raw feed.


def raw_units(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every (feed, unit) of the batched raw tables; per-file feeds use the file."""
    parts = [
        read_table(spark, raw_root, feed).select(F.lit(feed).alias("feed"), F.col(col).alias("batch"))
        for feed, col in BATCHED_FEEDS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def pending_units(spark: SparkSession, raw_root: str, written: DataFrame | None = None) -> DataFrame:
    """Raw (feed, batch) pairs absent from ``written``."""
    units = raw_units(spark, raw_root)
    if written is None:
        return units
    return units.join(written.select("feed", "batch"), ["feed", "batch"], "left_anti")


def invalid_dates(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw rows whose date text cannot be read, one row per failing row."""
    checks = [
        ("case_reports", "report_date", parse_date("report_date", YMD)),
        ("vaccine_reports", "report_date", parse_date("report_date", YMD, US_SLASH)),
        ("sheet_cells", "period", parse_date("period", ISO, US_SLASH)),
        (
            "forecast_values",
            "date_label",
            F.when(is_quarter_label("date_label"), F.lit("quarter")).otherwise(
                parse_date("date_label", YMD).cast("string")
            ),
        ),
    ]
    parts = []
    for feed, col, parsed in checks:
        df = read_table(spark, raw_root, feed)
        parts.append(
            df.where(parsed.isNull()).select(
                F.lit(feed).alias("feed"), "batch", F.col(col).alias("date_text")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_invalid_dates(spark: SparkSession, raw_root: str, store: LayerStore) -> DataFrame:
    """Write the rows with unreadable dates to the quarantine table and return them."""
    store = store.new_run()
    store.write_quarantine(invalid_dates(spark, raw_root), "date_text")
    return store.read_quarantine("date_text").select("feed", "batch", "date_text")


# Jobs over a folder of raw tables, each loading into a fresh store in the
# session's shared work folder.


def _store(spark: SparkSession, name: str) -> LayerStore:
    return LayerStore(spark, work_dir(spark, name))


def economic_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return load_economic(spark, root, _store(spark, "economic"))


def market_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return load_market(spark, root, _store(spark, "market"))


def pandemic_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return load_pandemic(spark, root, _store(spark, "pandemic"))


def weather_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return load_weather(spark, root, _store(spark, "weather"))


def industry_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return load_industry(spark, root, _store(spark, "industry"))


def forecast_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return load_forecast(spark, root, _store(spark, "forecast"))


def forecast_dictionary_publish(spark: SparkSession, root: str) -> DataFrame:
    """Load the forecast files into a fresh store, which publishes the dictionary."""
    store = _store(spark, "forecast")
    load_forecast(spark, root, store).count()
    published = store.current_version("forecast_dictionary")
    if published is None:
        return forecast.dictionary(read_table(spark, root, "code_labels")).limit(0)
    return published


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Pending units against an empty written list (a first run)."""
    return pending_units(spark, root, spark.createDataFrame([], UNITS_SCHEMA).withColumnRenamed("unit", "batch"))


def web_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return load_web(spark, root, _store(spark, "web"))


def search_trends_load(spark: SparkSession, root: str) -> DataFrame:
    return load_search(spark, root, _store(spark, "search"))


def date_text_validation(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_invalid_dates(spark, root, _store(spark, "date_text"))


def refresh_all(spark: SparkSession, raw_root: str, store: LayerStore) -> DataFrame:
    """Run every feed's load in dependency order and summarise what was written.

    The per-file and per-batch loads are independent of each other, so they run
    side by side (each one's small per-unit jobs fill the gaps of the others'
    large ones). The monthly panel is published last, whenever units were
    committed since its last version, as ``indicator_panel``.
    """
    quarantine_invalid_dates(spark, raw_root, store).count()
    feeds = [
        ("pandemic", load_pandemic, "batch", "cleaned_rows", "monthly_rows"),
        ("econ_observations", load_economic, "batch", "cleaned_rows", "labelled_rows"),
        ("sheet_cells", load_industry, "file_path", "cleaned_rows", "transformed_rows"),
        ("weather_readings", load_weather, "batch", "cleaned_rows", "monthly_rows"),
        ("price_quotes", load_market, "batch", "daily_rows", "monthly_rows"),
        ("forecast_values", load_forecast, "file_path", "rows", "rows"),
        ("web_metrics", lambda *a: load_web(*a).where("complete"), "batch", "traffic_rows", "panel_rows"),
    ]
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        running = [(feed, pool.submit(load, spark, raw_root, store), unit, a, b) for feed, load, unit, a, b in feeds]
        load_search(spark, raw_root, store)
        reports = [(feed, fut.result(), unit, a, b) for feed, fut, unit, a, b in running]
    # The panel takes what has just been loaded; only feeds whose batches overlap otherwise are computed anew.
    loaded = {
        "pandemic": ("transformed", "pandemic", "batch"), "industry": ("transformed_long", "sheet_cells", "file_path"),
        "price": ("transformed_long", "price_quotes", "batch"), "weather": ("transformed_long", "weather_readings", "batch"),
        "web": ("transformed_long", "web_metrics", "batch"),
    }

    def combined(_: DataFrame) -> DataFrame:
        return panel.monthly_indicator_panel(spark, raw_root, {name: store.read_committed(*place) for name, place in loaded.items()})

    store.publish_version("indicator_panel", [*(f[0] for f in feeds), "search_interest"], combined)
    store.current_version("indicator_panel").createOrReplaceTempView("indicator_panel")
    out = None
    for feed, rep, unit, a, b in reports:
        part = rep.select(
            F.lit(feed).alias("feed"),
            F.col(unit).alias("unit"),
            F.col(a).alias("cleaned_rows"),
            F.col(b).alias("transformed_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def all_feeds_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_all(spark, root, _store(spark, "refresh"))
