"""Census-tract views of the report: placement, rollups, demographics, maps and statistics.

Points are placed in tracts by the grid join of ``operators.spatial``. Any
total over accounts first reduces the report to one row per account, since
an account's measures repeat on each of its report rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT, ReportConfig
from parcelwatch.functions.columns import (
    MICROS_PER_DAY, count_where, elapsed_micros, per_thousand, percent, ts_literal, whole_days,
)
from parcelwatch.operators.aggregates import exact_median
from parcelwatch.operators.clusters import density_clusters
from parcelwatch.operators.spatial import assign_area, pairs_within, shared_side_neighbours
from parcelwatch.operators.stats import (
    correlation_limits, getis_ord, least_squares, pairwise_correlations, rate_with_interval, survival_curve,
)
from parcelwatch.plans import complaints as cmp
from parcelwatch.plans import licenses as lic
from parcelwatch.plans.enforcement import account_enforcement_history
from parcelwatch.plans.landing import service_requests_current
from parcelwatch.plans.outputs import run_key
from parcelwatch.plans.report import ReportInputs, report_by_account
from parcelwatch.session import materialize, output_path
from parcelwatch.sources.tables import CityTables

ROLLUP_MEASURES = ("properties", "licensed_properties", "flagged_properties", "licenses", "complaints",
                   "investigations", "violations")
CORRELATION_VARIABLES = ("properties", "complaints", "investigations", "violations", "mean_investigation_days",
                         "mean_resolution_days", "pct_white", "pct_black", "pct_hispanic",
                         "median_household_income")
PROPERTY_MAP_VARIABLES = ("number_complaints", "perc_311", "mean_time_to_investigation", "time_to_resolution",
                          "overall_num_investigations", "total_violations")
TRACT_MAP_VARIABLES = ("properties", "complaints", "investigations", "violations", "pct_white", "pct_black",
                       "pct_hispanic", "median_household_income", "mean_investigation_days",
                       "mean_resolution_days")


def place_points(rows: DataFrame, tracts: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Adds ``geoid`` to rows with a point (rows without one get null)."""
    with_xy = rows.withColumn("_x", F.col(geometry).getField("x")).withColumn("_y", F.col(geometry).getField("y"))
    return assign_area(with_xy, tracts, x_col="_x", y_col="_y").drop("_x", "_y")


def assign_tract(report: DataFrame, tracts: DataFrame) -> DataFrame:
    """Tract of each distinct (account, location) of the report."""
    points = report.select("opa_account_num", F.col("geometry").getField("x").alias("x"),
                           F.col("geometry").getField("y").alias("y")).distinct()
    return assign_area(points, tracts).select("opa_account_num", "x", "y", "geoid")


def place_accounts(assigned: DataFrame) -> DataFrame:
    """One tract per account: that of its smallest (x, y) location; unplaced accounts dropped."""
    first = assigned.groupBy("opa_account_num").agg(
        F.min_by("geoid", F.struct("x", "y")).alias("geoid"))
    return first.where(F.col("geoid").isNotNull())


def tract_rollup(placed: DataFrame, accounts: DataFrame, tracts: DataFrame) -> DataFrame:
    """Per tract (all tracts, zeros where none): properties by kind and summed account measures."""
    rows = placed.join(accounts, "opa_account_num")
    licenses = F.col("Active") + F.col("Closed") + F.col("Expired") + F.col("Inactive") + F.col("Revoked")
    agg = rows.groupBy("geoid").agg(
        F.count(F.lit(1)).alias("properties"),
        count_where(F.col("kind") == "licensed").alias("licensed_properties"),
        count_where(F.col("kind") == "flagged").alias("flagged_properties"),
        F.sum(licenses).alias("licenses"),
        F.sum("number_complaints").alias("complaints"),
        F.sum("overall_num_investigations").alias("investigations"),
        F.sum("total_violations").alias("violations"),
    )
    zero = {m: F.coalesce(F.col(m), F.lit(0)).cast("bigint") for m in ROLLUP_MEASURES}
    return tracts.select("geoid").join(agg, "geoid", "left").withColumns(zero).select("geoid", *ROLLUP_MEASURES)


ENFORCEMENT_RATE_MEASURES = (("complaint_rows", "complaints"), ("overall_num_investigations", "investigations"),
                              ("total_violations", "violations"))


def tract_enforcement_rates(placed: DataFrame, accounts: DataFrame, cohort_complaints: DataFrame,
                            tracts: DataFrame) -> DataFrame:
    """Per tract (all tracts): enforcement counts per licensed property, with 95% Poisson limits.

    Only licensed accounts count, in the numerators and the denominator, so
    tracts compare like with like. Each rate is the tract's total over its
    licensed properties; its limits treat the total as a Poisson count.
    Rates and limits are null where a tract has no licensed property.
    Complaints are counted by their rows: the report's own measure repeats one
    for each delivered version of its service request.
    """
    complaints = cohort_complaints.groupBy("opa_account_num").agg(F.count(F.lit(1)).alias("complaint_rows"))
    rows = placed.join(accounts.where(F.col("kind") == "licensed"), "opa_account_num").join(
        complaints, "opa_account_num", "left")
    agg = rows.groupBy("geoid").agg(
        F.count(F.lit(1)).alias("licensed_properties"),
        *[F.sum(source).alias(name) for source, name in ENFORCEMENT_RATE_MEASURES])
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
            for c in ["licensed_properties", *[name for _, name in ENFORCEMENT_RATE_MEASURES]]}
    counts = tracts.select("geoid").join(agg, "geoid", "left").withColumns(zero)
    rates = []
    for _, name in ENFORCEMENT_RATE_MEASURES:
        rates += [F.col(name), *rate_with_interval(name, "licensed_properties", f"{name}_per_property")]
    return counts.select("geoid", "licensed_properties", *rates)


def tract_enforcement_trend(placed: DataFrame, accounts: DataFrame, history: DataFrame,
                            cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per tract and calendar year: licensed properties' yearly counts per licensed property, with Poisson limits.

    ``history`` holds one row per account and year (complaint rows,
    investigations and violations, as in the account history). Only
    licensed accounts count, in the numerators and the denominator, which
    is the tract's licensed properties in the report. Tracts with such
    properties have a row for every year from the first that any measure is
    read for to that of the day before the run date, with 0 where nothing happened. A measure
    is null in years that end before its rows begin; the first year
    it has, and the last, hold only the part that was read.
    """
    licensed = placed.join(accounts.where(F.col("kind") == "licensed").select("opa_account_num"), "opa_account_num")
    exposure = licensed.groupBy("geoid").agg(F.count(F.lit(1)).alias("licensed_properties"))
    recent, since = cfg.lookback_start.year, cfg.since_midnight.year
    first_years = {"complaints": recent, "investigations": recent, "violations": since}
    years = F.sequence(F.lit(min(recent, since)), F.lit((cfg.as_of_midnight - dt.timedelta(days=1)).year))
    quiet = exposure.select("geoid", F.explode(years).alias("year"),
                            *[F.lit(0).cast("bigint").alias(n) for n in first_years])
    active = history.join(licensed, "opa_account_num").select("geoid", "year", *first_years)
    yearly = active.unionByName(quiet).groupBy("geoid", "year").agg(
        *[F.when(F.col("year").isNull() | (F.col("year") >= first), F.sum(n)).cast("bigint").alias(n)
          for n, first in first_years.items()])
    rates = []
    for name in first_years:
        rates += [F.col(name), *rate_with_interval(name, "licensed_properties", f"{name}_per_property")]
    return yearly.join(exposure, "geoid").select("geoid", "year", "licensed_properties", *rates)


def tract_demographics(rollup: DataFrame, census: DataFrame) -> DataFrame:
    """The rollup with race and ethnicity shares, income and properties per 1,000 residents."""
    c = census.select("geoid", "total_population", "white_alone", "black_alone", "asian_alone",
                      "hispanic_any_race", "median_household_income")
    pop = F.col("total_population")
    rows = rollup.join(c, "geoid", "left")
    return rows.select(
        "geoid", *ROLLUP_MEASURES, "total_population",
        percent("white_alone", pop).alias("pct_white"),
        percent("black_alone", pop).alias("pct_black"),
        percent("asian_alone", pop).alias("pct_asian"),
        percent("hispanic_any_race", pop).alias("pct_hispanic"),
        F.when(F.col("median_household_income") >= 0, F.col("median_household_income")).alias(
            "median_household_income"),
        per_thousand("properties", pop).alias("properties_per_1000"),
    )


def mean_response_times(placed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per tract: count and mean of the accounts' whole-day mean response times."""
    inv, res = F.col("mean_time_to_investigation"), F.col("time_to_resolution")
    return placed.join(accounts, "opa_account_num").groupBy("geoid").agg(
        F.count(inv).alias("investigation_accounts"),
        F.avg(inv).alias("mean_investigation_days"),
        F.count(res).alias("resolution_accounts"),
        F.avg(res).alias("mean_resolution_days"),
    )


def area_response_times(placed: DataFrame, accounts: DataFrame) -> DataFrame:
    """``mean_response_times`` with the medians beside the means."""
    rows = placed.join(accounts, "opa_account_num")
    inv_median = exact_median(rows, ["geoid"], "mean_time_to_investigation", "median_investigation_days")
    res_median = exact_median(rows, ["geoid"], "time_to_resolution", "median_resolution_days")
    return mean_response_times(placed, accounts).join(inv_median, "geoid", "left").join(res_median, "geoid", "left").select(
        "geoid", "investigation_accounts", "mean_investigation_days", "median_investigation_days",
        "resolution_accounts", "mean_resolution_days", "median_resolution_days")


def tract_table(demographics: DataFrame, response: DataFrame) -> DataFrame:
    return demographics.join(response.drop("investigation_accounts", "resolution_accounts"), "geoid", "left")


def correlation_matrix(demographics: DataFrame, response: DataFrame) -> DataFrame:
    return pairwise_correlations(tract_table(demographics, response), CORRELATION_VARIABLES)


def correlation_confidence(demographics: DataFrame, response: DataFrame) -> DataFrame:
    """The correlation matrix with 95% bootstrap limits, to tell differences between tracts from chance."""
    return correlation_limits(tract_table(demographics, response), "geoid", CORRELATION_VARIABLES)


def site_clusters(universe: DataFrame, radius_m: float = 500.0, min_sites: int = 3) -> DataFrame:
    """Report properties that crowd together, each account at its smallest (x, y) location."""
    x, y = F.col("geometry").getField("x"), F.col("geometry").getField("y")
    sites = universe.where(x.isNotNull() & y.isNotNull()).groupBy("opa_account_num").agg(F.min(F.struct(x.alias("x"), y.alias("y"))).alias("at"))
    return density_clusters(sites.select("opa_account_num", "at.x", "at.y"), "opa_account_num", radius_m, min_sites)


def tract_response_regression(demographics: DataFrame, response: DataFrame, min_tracts: int = 5) -> DataFrame:
    """OLS of tract mean investigation days on black and hispanic shares and income in thousands."""
    rows = tract_table(demographics, response).withColumn(
        "income_thousands", F.col("median_household_income") / F.lit(1000.0))
    return least_squares(rows, "mean_investigation_days", ["pct_black", "pct_hispanic", "income_thousands"],
                         min_tracts)


def _long(df: DataFrame, ids: list[str], variables) -> DataFrame:
    casted = df.select(*ids, *[F.col(v).cast("double").alias(v) for v in variables])
    return casted.unpivot(ids, list(variables), "variable", "value")


def property_map_layer(report: DataFrame, accounts: DataFrame) -> DataFrame:
    """(account, x, y, variable, value) for each distinct report location and map variable."""
    points = report.select("opa_account_num", F.col("geometry").getField("x").alias("x"),
                           F.col("geometry").getField("y").alias("y")).distinct()
    rows = points.join(accounts.select("opa_account_num", *PROPERTY_MAP_VARIABLES), "opa_account_num")
    return _long(rows, ["opa_account_num", "x", "y"], PROPERTY_MAP_VARIABLES)


def tract_map_layer(tracts: DataFrame, demographics: DataFrame, response: DataFrame) -> DataFrame:
    """(geoid, rings, variable, value) for every tract and tract map variable."""
    values = _long(tract_table(demographics, response), ["geoid"], TRACT_MAP_VARIABLES)
    return tracts.select("geoid", "rings").join(values, "geoid", "left").select(
        "geoid", "rings", "variable", "value")


def _all_tracts_with_population(tracts: DataFrame, census: DataFrame, agg: DataFrame) -> DataFrame:
    pop = census.select("geoid", "total_population")
    return tracts.select("geoid").join(agg, "geoid", "left").join(pop, "geoid", "left")


def tract_license_density(license_rows: DataFrame, tracts: DataFrame, census: DataFrame) -> DataFrame:
    """Active relevant licenses and their accounts per tract, and licenses per 1,000 residents."""
    active = license_rows.where((F.col("licensestatus") == "Active") & F.col("geometry").isNotNull())
    placed = place_points(active.select("opa_account_num", "geometry"), tracts)
    agg = placed.where(F.col("geoid").isNotNull()).groupBy("geoid").agg(
        F.count(F.lit(1)).alias("active_licenses"), F.countDistinct("opa_account_num").alias("accounts"))
    rows = _all_tracts_with_population(tracts, census, agg)
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("active_licenses", "accounts")}
    return rows.withColumns(zero).select(
        "geoid", "active_licenses", "accounts", per_thousand("active_licenses", "total_population").alias("per_1000"))


def listed_recent(current: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Requests of the listed services within the look-back that have a location."""
    return current.where(F.col("service_name").isin(*cfg.service_names)
                         & (F.col("requested_datetime") >= ts_literal(cfg.lookback_start))
                         & F.col("geometry").isNotNull())


def service_requests_by_tract(current: DataFrame, tracts: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Current listed recent requests per (tract, service), and how many are open."""
    placed = place_points(listed_recent(current, cfg).select("service_name", "status", "geometry"), tracts)
    return placed.where(F.col("geoid").isNotNull()).groupBy("geoid", "service_name").agg(
        F.count(F.lit(1)).alias("requests"), count_where(F.col("status") == "Open").alias("open_requests"))


def complaints_per_capita_by_tract(complaint_rows: DataFrame, tracts: DataFrame, census: DataFrame,
                                   cfg: ReportConfig = DEFAULT) -> DataFrame:
    """All and indicator complaints per tract, and complaints per 1,000 residents.

    Complaints are first counted per location, so a location with very many
    complaints is one row when it is placed.
    """
    per_point = complaint_rows.where(F.col("geometry").isNotNull()).groupBy("geometry").agg(
        F.count(F.lit(1)).alias("_n"),
        count_where(F.col("complaintcodename").isin(*cfg.indicator_codes)).alias("_ind"))
    placed = place_points(per_point, tracts)
    agg = placed.where(F.col("geoid").isNotNull()).groupBy("geoid").agg(
        F.sum("_n").alias("complaints"), F.sum("_ind").alias("indicator_complaints"))
    rows = _all_tracts_with_population(tracts, census, agg)
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("complaints", "indicator_complaints")}
    return rows.withColumns(zero).select(
        "geoid", "complaints", "indicator_complaints", per_thousand("complaints", "total_population").alias("per_1000"))


def approx_distinct_accounts_by_tract(complaint_rows: DataFrame, tracts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct complained-about accounts per tract."""
    pairs = complaint_rows.where(F.col("opa_account_num").isNotNull() & F.col("geometry").isNotNull()).select(
        "opa_account_num", "geometry").distinct()
    placed = place_points(pairs, tracts)
    return placed.where(F.col("geoid").isNotNull()).groupBy("geoid").agg(
        F.approx_count_distinct("opa_account_num", rsd).alias("accounts"))


def approx_delay_percentiles_by_tract(cohort_rows: DataFrame, tracts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of days to first investigation per tract."""
    inv, filed = F.col("initialinvestigation_date"), F.col("complaintdate")
    rows = cohort_rows.where((inv >= filed) & F.col("geometry").isNotNull()).select(
        "geometry", (elapsed_micros(filed, inv) / F.lit(float(MICROS_PER_DAY))).alias("delay"))
    placed = place_points(rows, tracts)
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    agg = placed.where(F.col("geoid").isNotNull()).groupBy("geoid").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("geoid", "n", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


HOT_SPOT_VARIABLES = ("properties", "complaints", "investigations", "violations", "mean_investigation_days")


def tract_hot_spots(tracts: DataFrame, rollup: DataFrame, response: DataFrame) -> DataFrame:
    """Per tract and variable, whether the tract and its neighbours stand out from the city (Getis-Ord Gi*)."""
    values = _long(rollup.join(response, "geoid", "left"), ["geoid"], HOT_SPOT_VARIABLES)
    return getis_ord(values, shared_side_neighbours(tracts), "geoid", "variable", "value")


def income_quarters(tracts: DataFrame, census: DataFrame) -> DataFrame:
    """(geoid, quarter): tracts in four groups of similar number by median household income, 1 the poorest."""
    known = tracts.select("geoid").join(census.where(F.col("median_household_income") >= 0), "geoid")
    # a city has few tracts, so one task can rank them
    rank = F.row_number().over(Window.orderBy("median_household_income", "geoid"))
    total = F.count(F.lit(1)).over(Window.partitionBy())
    return known.select("geoid", F.ceil(4 * rank / total).cast("int").alias("quarter"))


def investigation_wait_by_income(cohort_rows: DataFrame, tracts: DataFrame, census: DataFrame,
                                 cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Share of complaints still not investigated after each day, per quarter of tracts by income.

    Complaints without an investigation by the run date count as waiting up to
    it, so they are not left out as in mean times. Complaints investigated before their date are.
    """
    filed, seen = F.col("complaintdate"), F.col("initialinvestigation_date")
    as_of = ts_literal(cfg.as_of_midnight)
    done = F.coalesce(seen <= as_of, F.lit(False))
    rows = cohort_rows.where((filed <= as_of) & (seen.isNull() | (seen >= filed)) & F.col("geometry").isNotNull())
    waits = rows.select("geometry", done.alias("investigated"),
                        whole_days(elapsed_micros(filed, F.when(done, seen).otherwise(as_of))).alias("day"))
    placed = place_points(waits, tracts).join(income_quarters(tracts, census), "geoid")
    return survival_curve(placed, "quarter", "day", "investigated")


def service_requests_near_properties(universe: DataFrame, current: DataFrame, cfg: ReportConfig = DEFAULT,
                                     radius_m: float = 100.0) -> DataFrame:
    """Per account and service, the current listed recent requests within ``radius_m`` of any of its locations.

    Requests are counted per point first, so a point with very many of them is
    one row in the join; a point near several locations of an account counts once.
    """
    x, y = F.col("geometry").getField("x"), F.col("geometry").getField("y")
    per_service = listed_recent(current, cfg).groupBy(x.alias("px"), y.alias("py"), "service_name").agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("status") == "Open").alias("open"))
    # one entry per listed service at most
    points = per_service.groupBy("px", "py").agg(F.collect_list(F.struct("service_name", "n", "open")).alias("services"))
    places = universe.select("opa_account_num", x.alias("x"), y.alias("y")).distinct()
    near = pairs_within(places, points, radius_m).dropDuplicates(["opa_account_num", "px", "py"])
    return near.select("opa_account_num", F.inline("services")).groupBy("opa_account_num", "service_name").agg(
        F.sum("n").alias("requests"), F.sum("open").alias("open_requests"))


class AreaInputs:
    """The report, written once as a table, plus its per-account and per-tract views."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT):
        self.tables = CityTables(spark, tables_dir)
        self.cfg = cfg
        inputs = ReportInputs(self.tables, cfg)
        self.cohort = inputs.cohort
        self.cohort_complaints = inputs.cohort_complaints
        self.report = materialize(inputs.report())
        self.accounts = materialize(report_by_account(self.report, self.cohort, cfg))
        self.assigned = materialize(assign_tract(self.report, self.tables.census_tracts))
        self.placed = place_accounts(self.assigned)

    def rollup(self) -> DataFrame:
        return tract_rollup(self.placed, self.accounts, self.tables.census_tracts)

    def demographics(self) -> DataFrame:
        return tract_demographics(self.rollup(), self.tables.tract_census)

    def response(self) -> DataFrame:
        return mean_response_times(self.placed, self.accounts)


# Runnable jobs over a folder of city and census tables.

def assign_tract_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return AreaInputs(spark, tables_dir, cfg).assigned


def tract_rollup_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return AreaInputs(spark, tables_dir, cfg).rollup()


def tract_demographics_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Writes the tract dataset for the dashboard and returns it."""
    path = output_path(spark, "tract_demographics", run_key(tables_dir, cfg))
    AreaInputs(spark, tables_dir, cfg).demographics().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tract_enforcement_rates_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    a = AreaInputs(spark, tables_dir, cfg)
    return tract_enforcement_rates(a.placed, a.accounts, a.cohort_complaints, a.tables.census_tracts)


def tract_enforcement_trend_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    a = AreaInputs(spark, tables_dir, cfg)
    history = account_enforcement_history(a.cohort_complaints, a.tables.case_investigations, a.tables.violations,
                                          a.cohort, cfg)
    return tract_enforcement_trend(a.placed, a.accounts, history, cfg)


def area_response_times_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    a = AreaInputs(spark, tables_dir, cfg)
    return area_response_times(a.placed, a.accounts)


def correlation_matrix_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    a = AreaInputs(spark, tables_dir, cfg)
    return correlation_matrix(a.demographics(), a.response())


def tract_response_regression_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    a = AreaInputs(spark, tables_dir, cfg)
    return tract_response_regression(a.demographics(), a.response())


def property_map_layer_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    a = AreaInputs(spark, tables_dir, cfg)
    return property_map_layer(a.report, a.accounts)


def tract_map_layer_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    a = AreaInputs(spark, tables_dir, cfg)
    return tract_map_layer(a.tables.census_tracts, a.demographics(), a.response())


def tract_license_density_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return tract_license_density(lic.license_extract(t.business_licenses, cfg), t.census_tracts, t.tract_census)


def service_requests_by_tract_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return service_requests_by_tract(service_requests_current(t.public_cases_fc), t.census_tracts, cfg)


def complaints_per_capita_by_tract_query(spark: SparkSession, tables_dir: str,
                                         cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return complaints_per_capita_by_tract(cmp.complaint_extract(t.complaints, cfg), t.census_tracts,
                                          t.tract_census, cfg)


def approx_distinct_accounts_by_tract_query(spark: SparkSession, tables_dir: str,
                                            cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return approx_distinct_accounts_by_tract(cmp.complaint_extract(t.complaints, cfg), t.census_tracts)


def approx_delay_percentiles_by_tract_query(spark: SparkSession, tables_dir: str,
                                            cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return approx_delay_percentiles_by_tract(cmp.ComplaintInputs(t, cfg).cohort_complaints, t.census_tracts)


def correlation_confidence_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    a = AreaInputs(spark, tables_dir, cfg)
    # stored, as the matrix and the samples both read it
    return correlation_confidence(materialize(a.demographics()), materialize(a.response()))


def site_clusters_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT, radius_m: float = 500.0,
                        min_sites: int = 3) -> DataFrame:
    return site_clusters(ReportInputs(CityTables(spark, tables_dir), cfg).universe, radius_m, min_sites)


def tract_hot_spots_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    a = AreaInputs(spark, tables_dir, cfg)
    return tract_hot_spots(a.tables.census_tracts, a.rollup(), a.response())


def investigation_wait_by_income_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return investigation_wait_by_income(cmp.ComplaintInputs(t, cfg).cohort_complaints, t.census_tracts, t.tract_census, cfg)


def service_requests_near_properties_query(spark: SparkSession, tables_dir: str, cfg: ReportConfig = DEFAULT,
                                           radius_m: float = 100.0) -> DataFrame:
    t = CityTables(spark, tables_dir)
    return service_requests_near_properties(ReportInputs(t, cfg).universe, service_requests_current(t.public_cases_fc),
                                            cfg, radius_m)
