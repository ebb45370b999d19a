"""Pandemic reports: daily state table and monthly national totals.

Per batch, US case reports (cumulative) become daily increments and a
trailing seven-row mean; US vaccine reports give partial vaccinations; both
are aligned on (province, date), restricted to provinces with a population
and joined to the weekly risk metric, which is carried forward.

The classic job runs its ordered steps over the whole batch sorted by
province and date, so increments, means and the fill leak from one province
into the next, a negative increment voids its row, and monthly population is
summed over days. ``corrected_monthly`` runs the same steps per province,
clips negative increments and takes the month's last population.

Every ordered step runs per province and month; the link from one month to the
next, and from one province to the next in the classic job, comes from a summary
with one row for each of them (see ``tempora.operators.windows``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import US_SLASH, YMD, day_calendar, month_start, parse_date
from tempora.functions.values import latest_non_null, nan_to_null, per_hundred, sum_or_zero
from tempora.operators.joins import join_null_safe
from tempora.operators.windows import forward_fill, previous_value, trailing_mean
from tempora.session import computed
from tempora.sources.tables import read_table

US = "US"
RISK_COUNTRY = "UNITED STATES"
RISK_TOTAL_ROW = "z_total"
# Pseudo-provinces removed from the case table after its window steps.
EXCLUDED_PROVINCES = ["Recovered"]
ROLLING_ROWS = 7

# Measures taken as the month's last known value per state.
MONTHLY_LAST = [
    "people_fully_vaccinated",
    "people_partially_vaccinated",
    "total_cases",
    "total_deaths",
    "total_vaccinations",
    "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred",
    "new_cases_7day_avg",
]
# National totals and the two rates averaged over states.
NATIONAL_SUMS = [
    "people_fully_vaccinated",
    "people_partially_vaccinated",
    "population",
    "total_cases",
    "total_deaths",
    "total_vaccinations",
    "new_cases_7day_avg",
]
NATIONAL_MEANS = ["total_vaccinations_per_hundred", "people_vaccinated_per_hundred"]
NATIONAL_COLUMNS = [
    "batch", "date", "people_fully_vaccinated", "people_partially_vaccinated", "population", "total_cases",
    "total_deaths", "total_vaccinations", "total_vaccinations_per_hundred", "people_vaccinated_per_hundred",
    "new_cases_7day_avg",
]
CLEANED_COLUMNS = [
    "batch", "province_state", "date", "total_vaccinations", "people_fully_vaccinated",
    "people_partially_vaccinated", "total_cases", "total_deaths", "new_cases", "new_cases_7day_avg",
    "population", "inverse_risk_metric",
]


def not_in(col: str, values: list[str]) -> Column:
    """``col NOT IN values`` that keeps NULL rows."""
    return ~F.coalesce(F.col(col).isin(values), F.lit(False))


def _position(df: DataFrame, name: str) -> DataFrame:
    if "_src_row" in df.columns:
        return df.withColumn(name, F.struct("_src_file", "_src_row")).drop("_src_file", "_src_row")
    return df.withColumn(name, F.lit(None).cast("struct<_src_file:string,_src_row:bigint>"))


# Inputs.


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exactly repeated rows once, keeping the first upload position."""
    values = [c for c in df.columns if not c.startswith("_src")]
    if "_src_row" not in df.columns:
        return df.distinct()
    first = F.min(F.struct("_src_file", "_src_row")).alias("__first")
    return df.groupBy(*values).agg(first).select(
        *values, F.col("__first._src_file").alias("_src_file"), F.col("__first._src_row").alias("_src_row")
    )


def us_reports(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("country_region") == US)


def parsed_cases(cases: DataFrame) -> DataFrame:
    """US case rows with ``date`` read as year-month-day (NULL when unreadable)."""
    return us_reports(cases).withColumn("date", parse_date("report_date", YMD))


def parsed_vaccines(vaccines: DataFrame) -> DataFrame:
    """US vaccine rows with dates read and partial vaccinations derived."""
    dose1 = nan_to_null("people_at_least_one_dose")
    fully = nan_to_null("people_fully_vaccinated")
    return (
        us_reports(vaccines)
        .withColumn("date", parse_date("report_date", YMD, US_SLASH))
        .withColumn("total_vaccinations", dose1)
        .withColumn("people_fully_vaccinated", fully)
        .withColumn(
            "people_partially_vaccinated",
            F.coalesce(dose1, F.lit(0.0)) - F.coalesce(fully, F.lit(0.0)),
        )
    )


def us_risk(risk: DataFrame) -> DataFrame:
    """US risk rows without the total row and without missing population."""
    return risk.where(
        (F.col("country") == RISK_COUNTRY)
        & not_in("province_state_", [RISK_TOTAL_ROW])
        & F.col("population").isNotNull()
    )


def first_population(risk: DataFrame) -> DataFrame:
    """Population per state from its earliest risk row (ties: smallest)."""
    return us_risk(risk).groupBy(F.col("province_state_").alias("province_state")).agg(
        F.min(F.struct("metric_date", "population")).getField("population").alias("population")
    )


# Ordered steps. No province is ever one task: its series is cut by month.
# Each step reads its rows more than once. A job that can let go of them afterwards
# passes ``keep``, which persists them, so no step is computed twice.


def _as_it_is(rows: DataFrame) -> DataFrame:
    return rows


def _months(df: DataFrame, carry: bool) -> tuple[DataFrame, list[str]]:
    """Add ``__month``, a key that sorts like the series it cuts, and name the series' scope.

    With ``carry`` a batch is one series ordered by province (nulls last) and
    date; otherwise each province is.
    """
    province = F.col("province_state")
    parts = [province.isNull().alias("unknown"), F.coalesce(province, F.lit("")).alias("province")] if carry else []
    df = df.withColumn("__month", F.struct(*parts, month_start("date").alias("month")))
    return df, ["batch"] if carry else ["batch", "province_state"]


def case_increments(
    cases: DataFrame, carry: bool = True, clip: bool = False, keep: Callable[[DataFrame], DataFrame] = _as_it_is
) -> DataFrame:
    """Daily increments and their trailing seven-row mean per batch.

    ``cases`` holds parsed US rows with readable dates. With ``carry`` the
    batch is one series ordered by province (nulls last), date and upload
    line; otherwise each province is its own series. Without ``clip`` a
    negative increment voids its row: the row gets 0 for the mean and is
    removed, and each province's earliest kept date counts 0. With ``clip``
    negative increments become 0, rows stay and each province's first date
    counts 0. Provinces in ``EXCLUDED_PROVINCES`` go after the window steps.
    """
    order = [F.col("date"), F.col("_case_pos")]
    province = ["batch", "province_state"]
    df, scope = _months(cases, carry)
    df = keep(previous_value(df, "confirmed", scope, "__month", order, "__prev", carry=True))
    raw = F.col("confirmed") - F.coalesce(F.col("__prev"), F.lit(0))
    if clip:
        first = df.groupBy(*province).agg(F.min("date").alias("__first"))
        df = join_null_safe(df, first, province, "left").withColumn("__voided", F.lit(False)).withColumn(
            "new_cases", F.when(F.col("date") == F.col("__first"), F.lit(0)).otherwise(F.greatest(raw, F.lit(0)))
        )
    else:
        df = df.withColumn("__voided", F.coalesce(raw < 0, F.lit(False)))
        first = df.groupBy(*province).agg(F.min(F.when(~F.col("__voided"), F.col("date"))).alias("__first"))
        df = join_null_safe(df, first, province, "left").withColumn(
            "new_cases",
            F.when(F.col("__voided"), F.lit(0)).when(F.col("date") == F.col("__first"), F.lit(0)).otherwise(raw),
        )
    df = df.withColumn("new_cases", F.col("new_cases").cast("bigint"))
    df = trailing_mean(df, "new_cases", scope, "__month", order, "new_cases_7day_avg", ROLLING_ROWS, carry=True)
    return df.where(~F.col("__voided") & not_in("province_state", EXCLUDED_PROVINCES)).drop(
        "__voided", "__prev", "__first", "__month"
    )


# The state-day table.


def cleaned_daily(
    cases: DataFrame,
    vaccines: DataFrame,
    risk: DataFrame,
    carry: bool = True,
    clip: bool = False,
    dedupe: bool = False,
    keep: Callable[[DataFrame], DataFrame] = _as_it_is,
) -> DataFrame:
    """The state-day table, with ``_order`` giving the table's row order.

    Rows whose date cannot be read are left out (``quarantined_rows`` lists
    them). ``dedupe`` counts exactly repeated input rows once.
    """
    c = parsed_cases(cases)
    v = parsed_vaccines(vaccines)
    if dedupe:
        c, v, risk = distinct_rows(c), distinct_rows(v), distinct_rows(risk)
    c = _position(c.where(F.col("date").isNotNull()), "_case_pos")
    v = _position(v.where(F.col("date").isNotNull()), "_vacc_pos")

    inc = case_increments(c, carry, clip, keep).select(
        "batch",
        "province_state",
        "date",
        F.col("confirmed").alias("total_cases"),
        F.col("deaths").alias("total_deaths"),
        "new_cases",
        "new_cases_7day_avg",
        "_case_pos",
    )
    vac = v.select(
        "batch",
        "province_state",
        "date",
        "total_vaccinations",
        "people_fully_vaccinated",
        "people_partially_vaccinated",
        "_vacc_pos",
    )
    aligned = join_null_safe(vac, inc, ["batch", "province_state", "date"], "full", coalesce_keys=True)
    aligned = aligned.withColumn("__given", F.col("province_state")).withColumn(
        "province_state", F.upper("province_state")
    )

    pop = first_population(risk).withColumnRenamed("province_state", "__p_state")
    with_pop = aligned.join(pop, F.col("province_state") == F.col("__p_state"), "inner").drop("__p_state")

    risk_rows = _position(us_risk(risk), "_risk_pos").select(
        F.col("province_state_").alias("__r_state"),
        F.col("metric_date").alias("__r_date"),
        F.col("inverse_risk_metric").alias("__irm"),
        "_risk_pos",
    )
    joined = with_pop.join(
        risk_rows,
        (F.col("province_state") == F.col("__r_state")) & (F.col("date") == F.col("__r_date")),
        "left",
    ).drop("__r_state", "__r_date")

    order = [F.col("date"), F.col("__given"), F.col("_vacc_pos"), F.col("_case_pos"), F.col("_risk_pos")]
    joined, scope = _months(joined, carry)
    filled = forward_fill(keep(joined), "__irm", scope, "__month", order, "inverse_risk_metric", carry=True)
    return filled.withColumn("_order", F.struct(*order)).drop(
        "__irm", "__given", "_vacc_pos", "_case_pos", "_risk_pos", "__month"
    )


def quarantined_rows(cases: DataFrame, vaccines: DataFrame) -> DataFrame:
    """US case and vaccine rows whose report date cannot be read."""
    c = parsed_cases(cases).where(F.col("date").isNull()).select(
        F.lit("case_reports").alias("feed"), "batch", "province_state", "report_date"
    )
    v = parsed_vaccines(vaccines).where(F.col("date").isNull()).select(
        F.lit("vaccine_reports").alias("feed"), "batch", "province_state", "report_date"
    )
    return c.unionByName(v)


# Monthly tables.


def monthly_state(daily: DataFrame, last_population: bool = False) -> DataFrame:
    """Per batch, month and state: each measure's last known value, and the
    population summed over the month's days (or its last value)."""
    rows = (
        daily.where(F.col("province_state").isNotNull())
        .withColumn("total_vaccinations_per_hundred", per_hundred("total_vaccinations", "population"))
        .withColumn("people_vaccinated_per_hundred", per_hundred("people_partially_vaccinated", "population"))
    )
    order = [F.col("date"), F.col("_order")]
    population = (
        latest_non_null("population", *order) if last_population else F.sum("population")
    ).alias("population")
    return rows.groupBy("batch", month_start("date").alias("date"), "province_state").agg(
        *[latest_non_null(m, *order).alias(m) for m in MONTHLY_LAST], population
    ).select(
        "batch", "date", "province_state", "people_fully_vaccinated", "people_partially_vaccinated",
        "population", "total_cases", "total_deaths", "total_vaccinations", "total_vaccinations_per_hundred",
        "people_vaccinated_per_hundred", "new_cases_7day_avg",
    )


def monthly_national(state_rows: DataFrame) -> DataFrame:
    """National totals per batch and month, and unweighted mean rates."""
    return (
        state_rows.groupBy("batch", "date")
        .agg(*[sum_or_zero(m).alias(m) for m in NATIONAL_SUMS], *[F.avg(m).alias(m) for m in NATIONAL_MEANS])
        .select(*NATIONAL_COLUMNS)
    )


def corrected_monthly(
    cases: DataFrame, vaccines: DataFrame, risk: DataFrame, keep: Callable[[DataFrame], DataFrame] = _as_it_is
) -> DataFrame:
    """National monthly totals with per-state windows, clipped increments,
    repeated input rows counted once and the month's last population."""
    daily = cleaned_daily(keep(us_reports(cases)), keep(us_reports(vaccines)), risk, carry=False, clip=True, dedupe=True, keep=keep)
    return monthly_national(monthly_state(daily, last_population=True))


# Diagnostics.


def unmatched_states(cases: DataFrame, vaccines: DataFrame, risk: DataFrame) -> DataFrame:
    """Upper-cased US provinces per batch that have no population."""
    def provinces(df: DataFrame) -> DataFrame:
        return df.where((F.col("country_region") == US) & not_in("province_state", EXCLUDED_PROVINCES)).select(
            "batch", F.upper("province_state").alias("province_state")
        )

    names = provinces(cases).unionByName(provinces(vaccines)).distinct()
    populated = us_risk(risk).select(F.col("province_state_").alias("province_state")).distinct()
    return join_null_safe(names, populated.withColumn("__hit", F.lit(True)), ["province_state"], "left").where(
        F.col("__hit").isNull()
    ).select("batch", "province_state")


def risk_duplicates(risk: DataFrame) -> DataFrame:
    """State-days with several risk rows, which multiply joined rows."""
    return (
        us_risk(risk)
        .groupBy(F.col("province_state_").alias("province_state"), "metric_date")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("inverse_risk_metric").alias("metrics"))
        .where(F.col("copies") > 1)
    )


def risk_daily_fill(risk: DataFrame) -> DataFrame:
    """Daily risk metric per US state, carrying the last weekly value forward."""
    rows = risk.where((F.col("country") == RISK_COUNTRY) & not_in("province_state_", [RISK_TOTAL_ROW]))
    per_day = rows.groupBy(F.col("province_state_").alias("province_state"), F.col("metric_date").alias("date")).agg(
        F.max("inverse_risk_metric").alias("irm")
    )
    days = (
        per_day.groupBy("province_state")
        .agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        .select("province_state", F.explode(day_calendar("lo", "hi")).alias("date"))
    )
    w = Window.partitionBy("province_state").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per_day, ["province_state", "date"], "left").select(
        "province_state", "date", F.last("irm", ignorenulls=True).over(w).alias("inverse_risk_metric")
    )


def new_cases_by_province(cases: DataFrame) -> DataFrame:
    """Daily new cases per batch and province, computed per province."""
    rows = (
        cases.withColumn("date", parse_date("report_date", YMD))
        .where(F.col("date").isNotNull() & F.col("province_state").isNotNull())
        .groupBy("batch", "country_region", "province_state", "date")
        .agg(F.max("confirmed").alias("confirmed"))
    )
    w = Window.partitionBy("batch", "country_region", "province_state").orderBy("date")
    new = F.coalesce(F.col("confirmed") - F.lag("confirmed").over(w), F.lit(0))
    return rows.withColumn("new_cases", new.cast("bigint")).withColumn("is_correction", F.col("new_cases") < 0)


def pooled_new_cases(cases: DataFrame) -> DataFrame:
    """Daily new cases over all batches pooled: each day's count comes from
    the latest batch holding it (the largest if repeated there)."""
    key = ["country_region", "province_state", "date"]
    best = (
        cases.withColumn("date", parse_date("report_date", YMD))
        .where(F.col("date").isNotNull() & F.col("province_state").isNotNull())
        .groupBy(*key)
        .agg(F.max(F.struct("batch", "confirmed")).getField("confirmed").alias("confirmed"))
    )
    w = Window.partitionBy("country_region", "province_state").orderBy("date")
    return best.withColumn(
        "new_cases", F.coalesce(F.col("confirmed") - F.lag("confirmed").over(w), F.lit(0)).cast("bigint")
    )


def seven_day_average(new_cases: DataFrame) -> DataFrame:
    """Trailing seven-row mean of new cases (negatives as 0) per province."""
    w = (
        Window.partitionBy("batch", "country_region", "province_state")
        .orderBy("date")
        .rowsBetween(-(ROLLING_ROWS - 1), 0)
    )
    v = F.greatest(F.col("new_cases"), F.lit(0))
    return new_cases.select(
        "batch",
        "country_region",
        "province_state",
        "date",
        F.when(F.count(v).over(w) == ROLLING_ROWS, F.avg(v).over(w)).alias("avg_7"),
    )


def case_date_bounds(cases: DataFrame) -> DataFrame:
    """Readable date range and unreadable-date count per batch and country."""
    d = parse_date("report_date", YMD)
    return cases.groupBy("batch", "country_region").agg(
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_if(d.isNull()).alias("bad_dates"),
        F.count(F.lit(1)).alias("rows"),
    )


def dose_inconsistencies(vaccines: DataFrame) -> DataFrame:
    """Vaccine rows with a missing first-dose count or more fully vaccinated
    people than people with one dose, per batch."""
    dose1 = nan_to_null("people_at_least_one_dose")
    fully = nan_to_null("people_fully_vaccinated")
    return vaccines.groupBy("batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(dose1.isNull()).alias("missing_dose1"),
        F.count_if(dose1.isNotNull() & fully.isNotNull() & (fully > dose1)).alias("full_exceeds"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*vaccines.columns))).alias("repeated"),
    )


def partial_doses(vaccines: DataFrame) -> DataFrame:
    """Partially vaccinated people per US vaccine row with a readable date."""
    return (
        parsed_vaccines(vaccines)
        .where(F.col("date").isNotNull())
        .select(
            "batch", "province_state", "date", "total_vaccinations", "people_fully_vaccinated",
            "people_partially_vaccinated",
        )
    )


# Jobs over a folder of raw tables.


def _inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "case_reports", with_position=True),
        read_table(spark, root, "vaccine_reports", with_position=True),
        read_table(spark, root, "risk_metrics", with_position=True),
    )


def national_months(spark: SparkSession, root: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return monthly_national(monthly_state(_daily(spark, root, keep)))


def _daily(spark: SparkSession, root: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    cases, vaccines, risk = _inputs(spark, root)
    return cleaned_daily(keep(us_reports(cases)), keep(us_reports(vaccines)), risk, keep=keep)


def pandemic_cleaned_daily(spark: SparkSession, root: str) -> DataFrame:
    return computed(spark, "pandemic-daily", lambda keep: _daily(spark, root, keep).select(*CLEANED_COLUMNS))


def pandemic_monthly_state(spark: SparkSession, root: str) -> DataFrame:
    return computed(spark, "pandemic-states", lambda keep: monthly_state(_daily(spark, root, keep)))


def pandemic_monthly_national(spark: SparkSession, root: str) -> DataFrame:
    return computed(spark, "pandemic-national", lambda keep: national_months(spark, root, keep)).orderBy("batch", "date")


def pandemic_corrected_monthly(spark: SparkSession, root: str) -> DataFrame:
    return computed(spark, "pandemic-corrected", lambda keep: corrected_monthly(*_inputs(spark, root), keep))


def unmatched_pandemic_states(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_states(
        read_table(spark, root, "case_reports"),
        read_table(spark, root, "vaccine_reports"),
        read_table(spark, root, "risk_metrics"),
    )


def first_population_per_state(spark: SparkSession, root: str) -> DataFrame:
    return first_population(read_table(spark, root, "risk_metrics"))


def risk_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return risk_duplicates(read_table(spark, root, "risk_metrics"))


def risk_forward_fill_per_state(spark: SparkSession, root: str) -> DataFrame:
    return risk_daily_fill(read_table(spark, root, "risk_metrics"))


def new_cases_per_state(spark: SparkSession, root: str) -> DataFrame:
    return new_cases_by_province(read_table(spark, root, "case_reports"))


def seven_day_average_per_state(spark: SparkSession, root: str) -> DataFrame:
    return seven_day_average(new_cases_per_state(spark, root))


def pandemic_pooled_new_cases(spark: SparkSession, root: str) -> DataFrame:
    return pooled_new_cases(read_table(spark, root, "case_reports"))


def case_date_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return case_date_bounds(read_table(spark, root, "case_reports"))


def vaccine_dose_inconsistencies(spark: SparkSession, root: str) -> DataFrame:
    return dose_inconsistencies(read_table(spark, root, "vaccine_reports"))


def vaccine_partial_doses(spark: SparkSession, root: str) -> DataFrame:
    return partial_doses(read_table(spark, root, "vaccine_reports"))


# The same results stated in SQL over the raw tables, used to test the jobs.
# The ordered steps break ties by upload line, so these statements read the
# row's position in its file as ``_src_row``.

_DOSE1 = ("CASE WHEN CAST(people_at_least_one_dose AS VARCHAR) IN ('nan', '-nan') THEN NULL "
          "ELSE people_at_least_one_dose END")
_FULLY = ("CASE WHEN CAST(people_fully_vaccinated AS VARCHAR) IN ('nan', '-nan') THEN NULL "
          "ELSE people_fully_vaccinated END")
_VDATE = ("coalesce(CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE), "
          "CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE))")
_CDATE = "CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE)"

_US_RISK_SQL = """
SELECT * FROM risk_metrics
WHERE country = 'UNITED STATES' AND province_state_ <> 'z_total' AND population IS NOT NULL
"""

FIRST_POPULATION_SQL = f"""
SELECT province_state_ AS province_state, arg_min(population, (metric_date, population)) AS population
FROM ({_US_RISK_SQL}) GROUP BY 1
"""


def _cleaned_daily_sql(carry: bool, clip: bool, dedupe: bool) -> str:
    seq = "batch" if carry else "batch, province_state"
    order = "province_state ASC NULLS LAST, date, _src_row" if carry else "date, _src_row"
    risk_seq = "batch" if carry else "batch, province_state"
    risk_order = "province_state ASC NULLS LAST, date, given, vpos NULLS FIRST, cpos NULLS FIRST, rpos NULLS FIRST"
    if not carry:
        risk_order = "date, given, vpos NULLS FIRST, cpos NULLS FIRST, rpos NULLS FIRST"
    distinct = "DISTINCT" if dedupe else ""
    pos = "min(_src_row)" if dedupe else "_src_row"
    group = "GROUP BY ALL" if dedupe else ""
    if clip:
        steps = f"""
c3 AS (SELECT *, false AS voided FROM c2),
c4 AS (SELECT *, CASE WHEN date = min(date) OVER (PARTITION BY batch, province_state) THEN 0
                      ELSE greatest(raw, 0) END AS new_cases FROM c3),"""
    else:
        steps = """
c3 AS (SELECT *, coalesce(raw < 0, false) AS voided FROM c2),
c4 AS (SELECT *, CASE WHEN voided THEN 0
                      WHEN date = min(CASE WHEN NOT voided THEN date END) OVER (PARTITION BY batch, province_state)
                      THEN 0 ELSE raw END AS new_cases FROM c3),"""
    risk_src = f"SELECT {distinct} * EXCLUDE (_src_row), {pos} AS _src_row FROM ({_US_RISK_SQL}) {group}"
    return f"""
WITH c AS (
  SELECT batch, province_state, {_CDATE} AS date, confirmed, deaths, {pos} AS _src_row
  FROM case_reports WHERE country_region = 'US' {group.replace('ALL', 'batch, country_region, province_state, report_date, confirmed, deaths')}),
c1 AS (SELECT * FROM c WHERE date IS NOT NULL),
c2 AS (SELECT *, confirmed - coalesce(lag(confirmed) OVER (PARTITION BY {seq} ORDER BY {order}), 0) AS raw FROM c1),
{steps}
c5 AS (SELECT *, CASE WHEN count(*) OVER w7 = 7 THEN avg(new_cases) OVER w7 END AS avg7 FROM c4
       WINDOW w7 AS (PARTITION BY {seq} ORDER BY {order} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
cf AS (SELECT * FROM c5 WHERE NOT voided AND (province_state IS NULL OR province_state <> 'Recovered')),
v AS (
  SELECT batch, province_state, {_VDATE} AS date, {_DOSE1} AS dose1, {_FULLY} AS fully, {pos} AS _src_row
  FROM vaccine_reports WHERE country_region = 'US'
  {group.replace('ALL', 'batch, country_region, province_state, report_date, people_at_least_one_dose, people_fully_vaccinated')}),
v1 AS (SELECT *, coalesce(dose1, 0) - coalesce(fully, 0) AS partial FROM v WHERE date IS NOT NULL),
j AS (
  SELECT coalesce(v1.batch, cf.batch) AS batch, coalesce(v1.province_state, cf.province_state) AS given,
         upper(coalesce(v1.province_state, cf.province_state)) AS province_state,
         coalesce(v1.date, cf.date) AS date, v1.dose1 AS total_vaccinations, v1.fully AS people_fully_vaccinated,
         v1.partial AS people_partially_vaccinated, cf.confirmed AS total_cases, cf.deaths AS total_deaths,
         cf.new_cases, cf.avg7 AS new_cases_7day_avg, v1._src_row AS vpos, cf._src_row AS cpos
  FROM v1 FULL JOIN cf ON v1.batch = cf.batch AND v1.province_state IS NOT DISTINCT FROM cf.province_state
                       AND v1.date = cf.date),
r AS ({risk_src}),
pop AS (SELECT province_state_, arg_min(population, (metric_date, population)) AS population FROM r GROUP BY 1),
jr AS (
  SELECT j.*, pop.population, r.inverse_risk_metric AS irm, r._src_row AS rpos
  FROM j JOIN pop ON pop.province_state_ = j.province_state
  LEFT JOIN r ON r.province_state_ = j.province_state AND r.metric_date = j.date)
SELECT *, last_value(irm IGNORE NULLS) OVER (PARTITION BY {risk_seq} ORDER BY {risk_order}
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inverse_risk_metric
FROM jr
"""


_CLEANED_SQL = _cleaned_daily_sql(carry=True, clip=False, dedupe=False)

CLEANED_DAILY_SQL = f"""
SELECT batch, province_state, date, total_vaccinations, people_fully_vaccinated, people_partially_vaccinated,
       total_cases, total_deaths, new_cases, new_cases_7day_avg, population, inverse_risk_metric
FROM ({_CLEANED_SQL})
"""


def _monthly_state_sql(cleaned_sql: str, last_population: bool) -> str:
    key = "(date, given, vpos, cpos, rpos, {m})"
    aggs = ",\n       ".join(
        f"arg_max({m}, {key.format(m=m)}) FILTER (WHERE {m} IS NOT NULL) AS {m}" for m in MONTHLY_LAST
    )
    population = (
        f"arg_max(population, {key.format(m='population')}) FILTER (WHERE population IS NOT NULL)"
        if last_population
        else "sum(population)"
    )
    return f"""
SELECT batch, CAST(date_trunc('month', date) AS DATE) AS date, province_state, {aggs},
       {population} AS population
FROM (SELECT *, CASE WHEN population = 0 THEN NULL ELSE total_vaccinations / population * 100 END
                  AS total_vaccinations_per_hundred,
             CASE WHEN population = 0 THEN NULL ELSE people_partially_vaccinated / population * 100 END
                  AS people_vaccinated_per_hundred
      FROM ({cleaned_sql}) WHERE province_state IS NOT NULL)
GROUP BY ALL
"""


MONTHLY_STATE_SQL = _monthly_state_sql(_CLEANED_SQL, last_population=False)


def _national_sql(state_sql: str) -> str:
    sums = ", ".join(f"coalesce(sum({m}), 0) AS {m}" for m in NATIONAL_SUMS)
    means = ", ".join(f"avg({m}) AS {m}" for m in NATIONAL_MEANS)
    return f"SELECT batch, date, {sums}, {means} FROM ({state_sql}) GROUP BY batch, date"


MONTHLY_NATIONAL_SQL = _national_sql(MONTHLY_STATE_SQL)

CORRECTED_MONTHLY_SQL = _national_sql(
    _monthly_state_sql(_cleaned_daily_sql(carry=False, clip=True, dedupe=True), last_population=True)
)

UNMATCHED_STATES_SQL = f"""
WITH n AS (
  SELECT DISTINCT batch, upper(province_state) AS province_state FROM (
    SELECT batch, province_state FROM case_reports
    WHERE country_region = 'US' AND (province_state IS NULL OR province_state <> 'Recovered')
    UNION ALL
    SELECT batch, province_state FROM vaccine_reports
    WHERE country_region = 'US' AND (province_state IS NULL OR province_state <> 'Recovered')))
SELECT batch, province_state FROM n
WHERE NOT EXISTS (SELECT 1 FROM ({_US_RISK_SQL}) r WHERE r.province_state_ = n.province_state)
"""

RISK_DUPLICATES_SQL = f"""
SELECT province_state_ AS province_state, metric_date, count(*) AS copies,
       count(DISTINCT inverse_risk_metric) AS metrics
FROM ({_US_RISK_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

RISK_DAILY_FILL_SQL = """
WITH d AS (SELECT province_state_ AS province_state, metric_date AS date, max(inverse_risk_metric) AS irm
           FROM risk_metrics WHERE country = 'UNITED STATES' AND province_state_ <> 'z_total' GROUP BY ALL),
cal AS (SELECT province_state, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
        FROM d GROUP BY 1)
SELECT cal.province_state, cal.date,
       last_value(d.irm IGNORE NULLS) OVER (PARTITION BY cal.province_state ORDER BY cal.date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inverse_risk_metric
FROM cal LEFT JOIN d USING (province_state, date)
"""

NEW_CASES_SQL = f"""
WITH r AS (SELECT batch, country_region, province_state, {_CDATE} AS date, max(confirmed) AS confirmed
           FROM case_reports WHERE {_CDATE} IS NOT NULL AND province_state IS NOT NULL GROUP BY ALL)
SELECT *, CAST(coalesce(confirmed - lag(confirmed) OVER w, 0) AS BIGINT) AS new_cases,
       coalesce(confirmed - lag(confirmed) OVER w, 0) < 0 AS is_correction
FROM r WINDOW w AS (PARTITION BY batch, country_region, province_state ORDER BY date)
"""

SEVEN_DAY_AVERAGE_SQL = f"""
SELECT batch, country_region, province_state, date,
       CASE WHEN count(*) OVER w = 7 THEN avg(greatest(new_cases, 0)) OVER w END AS avg_7
FROM ({NEW_CASES_SQL})
WINDOW w AS (PARTITION BY batch, country_region, province_state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

POOLED_NEW_CASES_SQL = f"""
WITH r AS (SELECT country_region, province_state, {_CDATE} AS date, batch, confirmed
           FROM case_reports WHERE {_CDATE} IS NOT NULL AND province_state IS NOT NULL),
t AS (SELECT *, rank() OVER (PARTITION BY country_region, province_state, date ORDER BY batch DESC NULLS LAST) AS rk
      FROM r),
b AS (SELECT country_region, province_state, date, max(confirmed) AS confirmed FROM t WHERE rk = 1 GROUP BY ALL)
SELECT *, CAST(coalesce(confirmed - lag(confirmed) OVER (PARTITION BY country_region, province_state ORDER BY date), 0)
               AS BIGINT) AS new_cases
FROM b
"""

CASE_DATE_BOUNDS_SQL = f"""
SELECT batch, country_region, min({_CDATE}) AS first_date, max({_CDATE}) AS last_date,
       count(*) FILTER (WHERE {_CDATE} IS NULL) AS bad_dates, count(*) AS rows
FROM case_reports GROUP BY ALL
"""

DOSE_INCONSISTENCIES_SQL = f"""
SELECT batch, count(*) AS rows, count(*) FILTER (WHERE {_DOSE1} IS NULL) AS missing_dose1,
       count(*) FILTER (WHERE {_DOSE1} IS NOT NULL AND {_FULLY} IS NOT NULL AND {_FULLY} > {_DOSE1}) AS full_exceeds,
       count(*) - count(DISTINCT (country_region, province_state, report_date, people_at_least_one_dose,
                                  people_fully_vaccinated)) AS repeated
FROM vaccine_reports GROUP BY batch
"""

PARTIAL_DOSES_SQL = f"""
SELECT batch, province_state, {_VDATE} AS date, {_DOSE1} AS total_vaccinations, {_FULLY} AS people_fully_vaccinated,
       coalesce({_DOSE1}, 0) - coalesce({_FULLY}, 0) AS people_partially_vaccinated
FROM vaccine_reports WHERE country_region = 'US' AND {_VDATE} IS NOT NULL
"""
