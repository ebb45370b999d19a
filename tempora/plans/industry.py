"""Industry sheets: transpose series rows into dated values, prune and score.

A sheet has one row per series (``new_mnemonic``) and one column per period;
here it arrives one row per cell. The cleaned layer is the transposed sheet:
periods empty in every row dropped, unnamed rows dropped, the first row of a
repeated name kept. The transformed layer keeps complete series before the
sheet's latest period and, for sheets that are not pricing sheets, skips the
two series that come first in the sheet. Series can also be scored by the
variance of their unit-normalised values.

Each sheet also updates a shared mnemonic -> label dictionary, later sheets
and later rows winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import ISO, US_SLASH, parse_date
from tempora.functions.values import nan_to_null
from tempora.operators.joins import label_lookup
from tempora.sources.tables import read_table

# A row given this name holds the period dates, not a series.
DATE_ROW_NAME = "Month_Starting_Date"
# Lower-cased path text that marks a pricing sheet.
PRICING_MARK = "pricing and purchasing"
# Series skipped at the top of a non-pricing sheet.
SKIP_SERIES = 2
# Variance buckets and the highest bucket kept by the top-variance filter.
BUCKETS = 100
TOP_BUCKET = 14


def period_date(period: Column | str = "period") -> Column:
    return parse_date(period, ISO, US_SLASH)


def is_pricing(path: Column | str = "file_path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.lower(p).contains(PRICING_MARK)


def non_empty_periods(cells: DataFrame) -> DataFrame:
    """(file, period) pairs with a value in at least one row of the file."""
    return cells.groupBy("file_path", "period").agg(F.count("value").alias("n")).where("n > 0")


def cleaned_series(cells: DataFrame) -> DataFrame:
    """Transposed sheet values, with the kept row's position as ``row_pos``."""
    kept_periods = non_empty_periods(cells).select("file_path", "period")
    rows = cells.join(kept_periods, ["file_path", "period"], "left_semi").where(
        F.col("new_mnemonic").isNotNull() & (F.col("new_mnemonic") != DATE_ROW_NAME)
    )
    first_row = rows.groupBy("file_path", "new_mnemonic").agg(F.min("row_pos").alias("row_pos"))
    return (
        rows.join(first_row, ["file_path", "new_mnemonic", "row_pos"], "left_semi")
        .select(
            "batch",
            "file_path",
            period_date().alias("date"),
            F.col("new_mnemonic").alias("series"),
            "value",
            "row_pos",
        )
        .where(F.col("date").isNotNull())
    )


def complete_before_latest(series: DataFrame) -> DataFrame:
    """Series with a value at every date before the sheet's latest date."""
    latest = series.groupBy("file_path").agg(F.max("date").alias("__latest"))
    before = series.join(latest, "file_path").where(F.col("date") < F.col("__latest")).drop("__latest")
    complete = (
        before.groupBy("file_path", "series")
        .agg(F.bool_and(F.col("value").isNotNull()).alias("ok"))
        .where("ok")
        .select("file_path", "series")
    )
    return before.join(complete, ["file_path", "series"], "left_semi")


def series_positions(rows: DataFrame) -> DataFrame:
    """Each sheet's surviving series numbered from the top of the sheet."""
    w = Window.partitionBy("file_path").orderBy("row_pos", "series")
    return (
        rows.select("file_path", "series", "row_pos")
        .distinct()
        .withColumn("position", F.row_number().over(w))
    )


def transformed_series(series: DataFrame) -> DataFrame:
    """Complete series before the latest date; non-pricing sheets skip two."""
    pruned = complete_before_latest(series)
    keep = series_positions(pruned).where(
        is_pricing() | (F.col("position") > SKIP_SERIES)
    ).select("file_path", "series")
    return pruned.join(keep, ["file_path", "series"], "left_semi")


def normalized_rows(series: DataFrame) -> DataFrame:
    """Each date's values scaled to unit length across a sheet's series.

    Pricing sheets are not scored. A date whose squares sum to 0 gives 0;
    with an infinite value on the date, finite values give 0 and infinite
    ones NULL.
    """
    pruned = complete_before_latest(series).where(~is_pricing())
    w = Window.partitionBy("file_path", "date")
    ss = F.sum(F.col("value") * F.col("value")).over(w)
    norm = F.when(ss == 0, F.lit(0.0)).otherwise(F.col("value") / F.sqrt(ss))
    return pruned.select("file_path", "date", "series", nan_to_null(norm).alias("norm_value"), "row_pos")


def series_variance(normalized: DataFrame) -> DataFrame:
    """Sample variance per sheet and series, ranked from the most variable."""
    var = normalized.groupBy("file_path", "series").agg(
        F.var_samp("norm_value").alias("variance"), F.min("row_pos").alias("row_pos")
    )
    w = Window.partitionBy("file_path").orderBy(F.col("variance").desc_nulls_last(), "row_pos", "series")
    return var.withColumn("rank", F.row_number().over(w))


def variance_buckets(ranked: DataFrame) -> DataFrame:
    """Ranks cut into 100 buckets; 0 holds the most variable series.

    bucket = max(0, floor((100 (rank - 1) + n - 2) / (n - 1)) - 1) for a sheet
    of n series, and 0 when the sheet has one series. This equals exact
    right-closed quantile bins of the ranks.
    """
    n = F.col("__n")
    r = F.col("rank")
    cut = F.greatest(F.lit(0), F.floor((F.lit(BUCKETS) * (r - 1) + n - 2) / (n - 1)).cast("int") - 1)
    return ranked.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("file_path"))).select(
        "file_path", "series", "rank", F.when(n == 1, F.lit(0)).otherwise(cut).alias("bucket")
    )


def top_variance(series: DataFrame) -> DataFrame:
    """Transformed values of the most variable series (bucket 14 or below).

    Pricing sheets are kept whole.
    """
    pruned = complete_before_latest(series)
    buckets = variance_buckets(series_variance(normalized_rows(series)))
    top = buckets.where(F.col("bucket") <= TOP_BUCKET).select("file_path", "series")
    scored = pruned.join(top, ["file_path", "series"], "left_semi")
    return scored.unionByName(pruned.where(is_pricing())).select("file_path", "date", "series", "value")


def series_profile(series: DataFrame) -> DataFrame:
    """Infinite and NULL counts per sheet and series, where either is non-zero."""
    v = F.col("value")
    return (
        series.groupBy("file_path", "series")
        .agg(
            F.count_if(F.abs(v) == float("inf")).alias("n_inf"),
            F.count_if(v.isNull()).alias("n_null"),
        )
        .where((F.col("n_inf") > 0) | (F.col("n_null") > 0))
    )


def sheet_periods(cells: DataFrame) -> DataFrame:
    """Per sheet: first and last readable period, empty periods, series count."""
    per_period = cells.groupBy("file_path", "period").agg(F.count("value").alias("n"))
    periods = per_period.groupBy("file_path").agg(
        F.min(period_date()).alias("first_period"),
        F.max(period_date()).alias("last_period"),
        F.count_if(F.col("n") == 0).alias("empty_periods"),
    )
    names = cells.groupBy("file_path").agg(F.count_distinct("new_mnemonic").alias("series"))
    return periods.join(names, "file_path")


def sheet_rows(cells: DataFrame) -> DataFrame:
    """One row per sheet row: its name and label, taken once per row."""
    return cells.select("batch", "file_path", "row_pos", "new_mnemonic", "short_label").distinct()


def dictionary_events(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Dictionary assignments in the order they apply: old entries first, then
    sheets by batch and path, rows by position."""
    old = label_lookup(labels, "mnemonic").select(
        F.col("code").alias("mnemonic"),
        F.col("label").alias("description"),
        F.lit(0).alias("gen"),
        F.lit(None).cast("string").alias("batch"),
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("int").alias("row_pos"),
    )
    new = (
        sheet_rows(cells)
        .where(F.col("new_mnemonic").isNotNull())
        .select(
            F.col("new_mnemonic").alias("mnemonic"),
            F.col("short_label").alias("description"),
            F.lit(1).alias("gen"),
            "batch",
            "file_path",
            F.col("row_pos").cast("int").alias("row_pos"),
        )
    )
    return old.unionByName(new)


_EVENT_ORDER = ["gen", "batch", "file_path", "row_pos"]


def upsert_dictionary(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """The merged dictionary: the last assignment of each mnemonic wins,
    even when its label is NULL."""
    return dictionary_events(cells, labels).groupBy("mnemonic").agg(
        F.max_by("description", F.struct(*_EVENT_ORDER)).alias("description")
    )


def dictionary_history(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Label changes per mnemonic and the file that set the current label."""
    ev = dictionary_events(cells, labels)
    w = Window.partitionBy("mnemonic").orderBy(*_EVENT_ORDER)
    ev = ev.withColumn("__prev", F.lag(F.struct("description")).over(w)).withColumn(
        "__changed",
        F.col("__prev").isNotNull() & ~F.col("description").eqNullSafe(F.col("__prev.description")),
    )
    return ev.groupBy("mnemonic").agg(
        F.max_by("description", F.struct(*_EVENT_ORDER)).alias("description"),
        F.count_if("__changed").alias("changes"),
        F.max_by(
            F.when(F.col("gen") == 1, F.col("file_path")), F.struct(*_EVENT_ORDER)
        ).alias("set_by"),
    )


def duplicate_series(cells: DataFrame) -> DataFrame:
    """Names given to several rows of a sheet, and whether the row the data
    keeps and the row the dictionary keeps carry different labels."""
    rows = sheet_rows(cells).where(F.col("new_mnemonic").isNotNull())
    return (
        rows.groupBy("file_path", "new_mnemonic")
        .agg(
            F.count_distinct("row_pos").alias("rows"),
            F.min("row_pos").cast("int").alias("kept_row"),
            F.max("row_pos").cast("int").alias("label_row"),
            F.min_by("short_label", "row_pos").alias("__first"),
            F.max_by("short_label", "row_pos").alias("__last"),
        )
        .where(F.col("rows") > 1)
        .select(
            "file_path",
            "new_mnemonic",
            "rows",
            "kept_row",
            "label_row",
            (~F.col("__first").eqNullSafe(F.col("__last"))).alias("labels_differ"),
        )
    )


# Jobs over a folder of raw tables.


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_cells")


def industry_series_cleaned(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_series(_cells(spark, root)).drop("row_pos")


def industry_series_transformed(spark: SparkSession, root: str) -> DataFrame:
    return transformed_series(cleaned_series(_cells(spark, root))).drop("row_pos")


def industry_series_profile(spark: SparkSession, root: str) -> DataFrame:
    return series_profile(cleaned_series(_cells(spark, root)))


def industry_normalized_rows(spark: SparkSession, root: str) -> DataFrame:
    return normalized_rows(cleaned_series(_cells(spark, root))).drop("row_pos")


def industry_series_variance(spark: SparkSession, root: str) -> DataFrame:
    return series_variance(normalized_rows(cleaned_series(_cells(spark, root)))).select(
        "file_path", "series", "variance", "rank"
    )


def industry_variance_buckets(spark: SparkSession, root: str) -> DataFrame:
    return variance_buckets(series_variance(normalized_rows(cleaned_series(_cells(spark, root)))))


def industry_top_variance_series(spark: SparkSession, root: str) -> DataFrame:
    return top_variance(cleaned_series(_cells(spark, root)))


def latest_sheet_period(spark: SparkSession, root: str) -> DataFrame:
    return sheet_periods(_cells(spark, root))


def industry_dictionary_upsert(spark: SparkSession, root: str) -> DataFrame:
    return upsert_dictionary(_cells(spark, root), read_table(spark, root, "code_labels"))


def industry_dictionary_history(spark: SparkSession, root: str) -> DataFrame:
    return dictionary_history(_cells(spark, root), read_table(spark, root, "code_labels"))


def sheet_duplicate_series(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_series(_cells(spark, root))


# The same results stated in SQL over the raw tables, used to test the jobs.

_PDATE = "coalesce(CAST(try_strptime(period, '%Y-%m-%d') AS DATE), CAST(try_strptime(period, '%m/%d/%Y') AS DATE))"

CLEANED_SERIES_SQL = f"""
WITH np AS (SELECT file_path, period FROM sheet_cells GROUP BY ALL HAVING count(value) > 0),
r AS (SELECT c.* FROM sheet_cells c JOIN np USING (file_path, period)
      WHERE new_mnemonic IS NOT NULL AND new_mnemonic <> 'Month_Starting_Date'),
f AS (SELECT file_path, new_mnemonic, min(row_pos) AS row_pos FROM r GROUP BY ALL)
SELECT batch, file_path, {_PDATE} AS date, new_mnemonic AS series, value
FROM r JOIN f USING (file_path, new_mnemonic, row_pos) WHERE {_PDATE} IS NOT NULL
"""

_CLEANED_POS_SQL = CLEANED_SERIES_SQL.replace("new_mnemonic AS series, value", "new_mnemonic AS series, value, row_pos")

_PRUNED_SQL = f"""
WITH c AS ({_CLEANED_POS_SQL}),
l AS (SELECT file_path, max(date) AS latest FROM c GROUP BY ALL),
b AS (SELECT c.* FROM c JOIN l USING (file_path) WHERE c.date < l.latest),
ok AS (SELECT file_path, series FROM b GROUP BY ALL HAVING bool_and(value IS NOT NULL))
SELECT b.* FROM b JOIN ok USING (file_path, series)
"""

TRANSFORMED_SERIES_SQL = f"""
WITH p AS ({_PRUNED_SQL}),
pos AS (SELECT file_path, series,
               row_number() OVER (PARTITION BY file_path ORDER BY row_pos, series) AS position
        FROM (SELECT DISTINCT file_path, series, row_pos FROM p))
SELECT p.batch, p.file_path, p.date, p.series, p.value
FROM p JOIN pos USING (file_path, series)
WHERE lower(p.file_path) LIKE '%pricing and purchasing%' OR pos.position > 2
"""

_NORM_SQL = f"""
WITH p AS (SELECT * FROM ({_PRUNED_SQL}) WHERE lower(file_path) NOT LIKE '%pricing and purchasing%'),
s AS (SELECT *, sum(value * value) OVER (PARTITION BY file_path, date) AS ss FROM p)
SELECT file_path, date, series, row_pos,
       CASE WHEN ss = 0 THEN 0.0
            WHEN isnan(value / sqrt(ss)) THEN NULL ELSE value / sqrt(ss) END AS norm_value
FROM s
"""

NORMALIZED_ROWS_SQL = f"SELECT file_path, date, series, norm_value FROM ({_NORM_SQL})"

_VARIANCE_SQL = f"""
SELECT file_path, series, variance,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY variance DESC NULLS LAST, row_pos, series) AS INT)
         AS rank
FROM (SELECT file_path, series, var_samp(norm_value) AS variance, min(row_pos) AS row_pos
      FROM ({_NORM_SQL}) GROUP BY ALL)
"""

SERIES_VARIANCE_SQL = _VARIANCE_SQL

VARIANCE_BUCKETS_SQL = f"""
SELECT file_path, series, rank,
       CAST(CASE WHEN n = 1 THEN 0
                 ELSE greatest(0, floor((100 * (rank - 1) + n - 2) / (n - 1)) - 1) END AS INT) AS bucket
FROM (SELECT *, count(*) OVER (PARTITION BY file_path) AS n FROM ({_VARIANCE_SQL}))
"""

TOP_VARIANCE_SQL = f"""
WITH p AS ({_PRUNED_SQL}), b AS ({VARIANCE_BUCKETS_SQL})
SELECT p.file_path, p.date, p.series, p.value FROM p JOIN b USING (file_path, series) WHERE b.bucket <= 14
UNION ALL
SELECT file_path, date, series, value FROM p WHERE lower(file_path) LIKE '%pricing and purchasing%'
"""

SERIES_PROFILE_SQL = f"""
SELECT file_path, series, count(*) FILTER (WHERE abs(value) = 'inf'::DOUBLE) AS n_inf,
       count(*) FILTER (WHERE value IS NULL) AS n_null
FROM ({CLEANED_SERIES_SQL}) GROUP BY ALL
HAVING count(*) FILTER (WHERE abs(value) = 'inf'::DOUBLE) > 0 OR count(*) FILTER (WHERE value IS NULL) > 0
"""

SHEET_PERIODS_SQL = f"""
WITH pp AS (SELECT file_path, period, count(value) AS n FROM sheet_cells GROUP BY ALL)
SELECT pp.file_path, min({_PDATE}) AS first_period, max({_PDATE}) AS last_period,
       count(*) FILTER (WHERE n = 0) AS empty_periods, any_value(s.series) AS series
FROM pp JOIN (SELECT file_path, count(DISTINCT new_mnemonic) AS series FROM sheet_cells GROUP BY ALL) s
  USING (file_path)
GROUP BY pp.file_path
"""

_EVENTS_SQL = """
SELECT code AS mnemonic, label AS description, 0 AS gen, NULL::VARCHAR AS batch, NULL::VARCHAR AS file_path,
       NULL::INT AS row_pos
FROM code_labels WHERE namespace = 'mnemonic'
UNION ALL
SELECT DISTINCT new_mnemonic, short_label, 1, batch, file_path, row_pos
FROM sheet_cells WHERE new_mnemonic IS NOT NULL
"""

DICTIONARY_UPSERT_SQL = f"""
SELECT mnemonic, arg_max(description, (gen, batch, file_path, row_pos)) AS description
FROM ({_EVENTS_SQL}) GROUP BY mnemonic
"""

DICTIONARY_HISTORY_SQL = f"""
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY mnemonic ORDER BY gen, batch NULLS FIRST, file_path NULLS FIRST,
                                                           row_pos NULLS FIRST) AS k
  FROM ({_EVENTS_SQL})),
x AS (SELECT e.*, p.description AS prev, p.k AS pk FROM e LEFT JOIN e p ON p.mnemonic = e.mnemonic AND p.k = e.k - 1)
SELECT mnemonic, arg_max(description, k) AS description,
       count(*) FILTER (WHERE pk IS NOT NULL AND description IS DISTINCT FROM prev) AS changes,
       arg_max(CASE WHEN gen = 1 THEN file_path END, k) AS set_by
FROM x GROUP BY mnemonic
"""

DUPLICATE_SERIES_SQL = """
WITH r AS (SELECT DISTINCT file_path, row_pos, new_mnemonic, short_label FROM sheet_cells
           WHERE new_mnemonic IS NOT NULL)
SELECT file_path, new_mnemonic, count(DISTINCT row_pos) AS rows, CAST(min(row_pos) AS INT) AS kept_row,
       CAST(max(row_pos) AS INT) AS label_row,
       arg_min(short_label, row_pos) IS DISTINCT FROM arg_max(short_label, row_pos) AS labels_differ
FROM r GROUP BY ALL HAVING count(DISTINCT row_pos) > 1
"""
