"""History jobs: ingest, validate, pivot, weather, features, labels and the backfill.

Every function here takes ``(spark, data_dir, ...)`` and returns a DataFrame.
Jobs that store results write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.functions import calendar, rubric
from gaugecast.functions.numeric import round_half_even
from gaugecast.operators import features as feat
from gaugecast.operators import labels, pivot, timeseries
from gaugecast.plans import live
from gaugecast.plans.inputs import GRID_COLUMNS, LABELLED_COLUMNS, LABELLED_SCHEMA, Inputs
from gaugecast.sources import catalog, readings, weather
from gaugecast.sources.catalog import SENSOR_COLUMNS
from gaugecast.sources.weather import WEATHER_COLUMNS

# ------------------------------------------------------------------ catalog and readings


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's normalised rubric and zone with the wide column of every code it lists."""
    inp = Inputs(spark, data_dir)
    return catalog.station_catalog(inp.sites, inp.codes)


def upsert_readings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the landed readings into the current-state table and return the table."""
    inp = Inputs(spark, data_dir)
    path = store or session.run_folder(spark, "readings")
    readings.merge_into_store(inp.spark, inp.readings, path)
    return readings.read_store(inp.spark, path)


def validate_readings(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Current versions that cannot feed the grid, written to a quarantine table with a reason."""
    inp = Inputs(spark, data_dir)
    path = quarantine or session.run_folder(spark, "quarantine-readings")
    readings.validate(inp.readings, inp.sites).write.mode("overwrite").parquet(path)
    return spark.read.schema(
        "reading_id bigint, revised_at timestamp, site_id bigint, parameter_code string, ts timestamp, reason string"
    ).parquet(path)


def scan_observations(
    spark: SparkSession,
    data_dir: str,
    site_ids: list[int] | None = None,
    start: str = readings.DEFAULT_START,
    end: str = readings.DEFAULT_END,
) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return readings.scan_observations(inp.readings, inp.sites, site_ids, start, end)


def pivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).grid.select(*GRID_COLUMNS)


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot.duplicate_cells(Inputs(spark, data_dir).usable)


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot.grid_coverage(Inputs(spark, data_dir).grid)


def late_arrivals(spark: SparkSession, data_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    return readings.arrival_delays(Inputs(spark, data_dir).readings, threshold_seconds)


# ------------------------------------------------------------------ weather


def decode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.decode_weather(Inputs(spark, data_dir).payloads)


def land_weather(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Decode payloads, quarantine unreadable ones and store the hourly weather table."""
    inp = Inputs(spark, data_dir)
    root = target or session.run_folder(spark, "weather")
    parsed = weather.parse_payloads(inp.payloads)
    weather.quarantine(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    hourly = weather.latest_request_per_hour(weather.explode_hours(parsed), ["site_id", "kind"])
    hourly.write.mode("overwrite").partitionBy("kind").parquet(f"{root}/hourly")
    return spark.read.schema(
        "site_id bigint, ts timestamp, temperature_2m double, surface_pressure double, "
        "precipitation double, cloud_cover double, payload_id bigint, kind string"
    ).parquet(f"{root}/hourly").select("site_id", "kind", "ts", *WEATHER_COLUMNS, "payload_id")


def scan_weather_history(
    spark: SparkSession,
    data_dir: str,
    site_ids: list[int] | None = None,
    start: str = readings.DEFAULT_START,
    end: str = readings.DEFAULT_END,
) -> DataFrame:
    return weather.scan_weather_history(Inputs(spark, data_dir).payloads, site_ids, start, end)


def scan_weather_forecast(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return weather.scan_weather_forecast(inp.payloads, as_of or live.default_as_of(inp))


# ------------------------------------------------------------------ features


def asof_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return inp.with_weather(inp.grid.select("site_id", "ts"), inp.archive_weather)


def exact_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.discharge_lags(Inputs(spark, data_dir).grid)


def discharge_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    lags = feat.discharge_lags(Inputs(spark, data_dir).grid)
    return lags.select(
        "site_id",
        "ts",
        (F.col("discharge_cfs") - F.col("discharge_lag_1h")).alias("discharge_delta_1hr_cfs"),
        ((F.col("discharge_cfs") - F.col("discharge_lag_3h")) / F.lit(3.0)).alias("discharge_delta_3hr_cfs"),
    )


def stability_flag(
    spark: SparkSession, data_dir: str, threshold: float = rubric.STABILITY_THRESHOLD_CFS
) -> DataFrame:
    lags = feat.discharge_lags(Inputs(spark, data_dir).grid)
    delta = F.col("discharge_cfs") - F.col("discharge_lag_1h")
    return lags.select("site_id", "ts", rubric.stability_flag(delta, threshold).alias("discharge_stable_1hr"))


def rolling_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = Inputs(spark, data_dir).grid.select("site_id", "ts", "water_temp_c")
    m = timeseries.with_time_margin(grid, "site_id", "ts", feat.LOOKBACK_US)
    w = timeseries.margin_window("site_id", "ts")
    out = m.select(
        "site_id",
        "ts",
        *[
            timeseries.trailing_mean("water_temp_c", h * timeseries.HOUR_US, w).alias(f"water_temp_roll_{h}hr")
            for h in feat.ROLLING_HOURS
        ],
        "_bucket",
        "_core",
    )
    return timeseries.keep_core(out)


def _grid_with_zone(inp: Inputs) -> DataFrame:
    return inp.grid.select("site_id", "ts").join(inp.site_info.select("site_id", "time_zone"), "site_id")


def season(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).grid.select("site_id", "ts", calendar.season("ts").alias("season"))


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _grid_with_zone(Inputs(spark, data_dir))
    hour = calendar.local_hour("ts", "time_zone")
    return g.select("site_id", "ts", hour.alias("local_hour"), calendar.time_of_day(hour).alias("time_of_day"))


def stocked_week_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _grid_with_zone(Inputs(spark, data_dir))
    return g.select(
        "site_id", "ts", feat.stocked_week(calendar.local_date("ts", "time_zone")).alias("stocked_week_flag")
    )


def stocking_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocking Mondays of every local year of the grid, and the years either side."""
    g = _grid_with_zone(Inputs(spark, data_dir))
    years = g.select(F.year(calendar.local_date("ts", "time_zone")).alias("y")).distinct()
    around = years.select(F.explode(F.array(F.col("y") - 1, F.col("y"), F.col("y") + 1)).alias("year")).distinct()
    return calendar.stocking_weeks(around)


def to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _grid_with_zone(Inputs(spark, data_dir))
    return g.select("site_id", "ts", calendar.display_time("ts", "time_zone").alias("local_time"))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).features.select("site_id", "ts", *feat.FEATURE_COLUMNS)


# ------------------------------------------------------------------ scores and labels


def _grid_with_rubric(inp: Inputs, rubric_name: str | None = None) -> DataFrame:
    info = inp.site_info.select("site_id", "rubric")
    if rubric_name is not None:
        info = info.where(F.col("rubric") == rubric_name)
    return inp.grid.join(info, "site_id")


def score_water_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Inputs(spark, data_dir).grid
    return g.select("site_id", "ts", rubric.score(rubric.WATER_TEMP).alias("score_water_temp"))


def score_tailwater_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _grid_with_rubric(Inputs(spark, data_dir), "tailwater")
    return g.select("site_id", "ts", rubric.score(rubric.TAILWATER_DISCHARGE).alias("score_discharge"))


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    flags = stability_flag(spark, data_dir)
    tail = inp.site_info.where(F.col("rubric") == "tailwater").select("site_id")
    return flags.join(tail, "site_id", "left_semi").select(
        "site_id", "ts", rubric.stability_score(F.col("discharge_stable_1hr")).alias("score_stability")
    )


def score_oxygen(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _grid_with_rubric(Inputs(spark, data_dir), "tailwater")
    return g.select("site_id", "ts", rubric.score(rubric.OXYGEN).alias("score_dissolved_oxygen"))


def score_mainstem_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _grid_with_rubric(Inputs(spark, data_dir), "mainstem")
    return g.select("site_id", "ts", rubric.score(rubric.MAINSTEM_DISCHARGE).alias("score_discharge"))


def score_turbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _grid_with_rubric(Inputs(spark, data_dir), "mainstem")
    return g.select("site_id", "ts", rubric.score(rubric.TURBIDITY).alias("score_turbidity"))


def classify_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition of every half-point composite score of each rubric the catalog names."""
    named = Inputs(spark, data_dir).site_info.where(F.col("rubric").isNotNull()).select("rubric").distinct()
    return labels.score_grid(named)


def _labelled_features(inp: Inputs, rubric_name: str | None = None) -> DataFrame:
    out = inp.labelled_features
    if rubric_name is not None:
        out = out.where(F.col("rubric") == rubric_name)
    return out


def label_tailwater(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _labelled_features(Inputs(spark, data_dir), "tailwater")
    return out.select(
        "site_id", "ts", "score_water_temp", "score_discharge", "score_stability",
        "score_dissolved_oxygen", "composite_score", "condition",
    )


def label_mainstem(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _labelled_features(Inputs(spark, data_dir), "mainstem")
    return out.select(
        "site_id", "ts", "score_water_temp", "score_discharge", "score_turbidity", "composite_score", "condition"
    )


def label_sites(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Label every grid row by its site's rubric; sites with another rubric are reported.

    The report is a table at ``report``, or in a new folder under the shared root.
    """
    inp = Inputs(spark, data_dir)
    skipped_sites(inp).write.mode("overwrite").parquet(report or session.run_folder(spark, "skipped-sites"))
    return _labelled_features(inp).select("site_id", "ts", *labels.LABEL_COLUMNS)


def skipped_sites(inp: Inputs) -> DataFrame:
    """Sites with usable readings whose rubric is unknown or missing, with their raw rubric text."""
    present = inp.usable.select("site_id").distinct()
    return (
        present.join(inp.sites.select("site_id", "rubric"), "site_id")
        .join(inp.site_info.select("site_id", F.col("rubric").alias("_r")), "site_id")
        .where(F.col("_r").isNull())
        .select("site_id", F.col("rubric").alias("raw_rubric"))
    )


# ------------------------------------------------------------------ backfill


def write_labelled(df: DataFrame, path: str, site_ids: list[int] | None = None) -> None:
    """Store labelled rows partitioned by site, replacing those of the sites that ``df`` holds.

    Sites of ``site_ids`` that have no rows any more lose those stored before; all other
    sites stay as they are.
    """
    rows = df.select(*LABELLED_COLUMNS)
    gone: set[int] = set()
    if site_ids and session.path_exists(df.sparkSession, path):
        gone = set(site_ids) & set(stored_sites(df.sparkSession, path))
        gone -= {r["site_id"] for r in rows.where(F.col("site_id").isin(*gone)).select("site_id").distinct().collect()} if gone else set()
    (
        rows.repartition("site_id", F.date_trunc("month", "ts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("site_id")
        .parquet(path)
    )
    session.empty_partitions(rows, path, "site_id", gone)


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LABELLED_SCHEMA).parquet(path).select(*LABELLED_COLUMNS)


def stored_sites(spark: SparkSession, path: str) -> list[int]:
    """The sites that a labelled table has rows of: one number a site."""
    return [r["site_id"] for r in read_labelled(spark, path).select("site_id").distinct().collect()]


def class_balance_of(labelled: DataFrame) -> DataFrame:
    per = labelled.groupBy("site_id", "condition").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("site_id"))
    return per.withColumn("pct", round_half_even(F.col("rows") / total, 3) * F.lit(100.0))


def backfill_conditions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build and store the labelled 15-minute history of every site.

    Writes, under ``target``: quarantined readings and weather payloads, the
    labelled rows partitioned by site, the class balance and the sites skipped
    for their rubric.  Sites stored there before that have no rows now keep theirs.
    Returns the rows written.
    """
    inp = Inputs(spark, data_dir)
    root = target or session.run_folder(spark, "backfill")
    readings.validate(inp.readings, inp.sites).write.mode("overwrite").parquet(f"{root}/quarantine_readings")
    weather.quarantine(weather.parse_payloads(inp.payloads)).write.mode("overwrite").parquet(
        f"{root}/quarantine_weather"
    )
    skipped_sites(inp).write.mode("overwrite").parquet(f"{root}/skipped_sites")
    reused = session.path_exists(inp.spark, f"{root}/labelled")
    write_labelled(inp.labelled, f"{root}/labelled")
    stored = read_labelled(inp.spark, f"{root}/labelled")
    if reused:
        stored = stored.join(inp.usable.select("site_id").distinct(), "site_id", "left_semi").select(*LABELLED_COLUMNS)
    class_balance_of(stored).write.mode("overwrite").parquet(f"{root}/class_balance")
    return stored


def labeled_roundtrip(
    spark: SparkSession, data_dir: str, site_ids: list[int] | None = None, target: str | None = None
) -> DataFrame:
    """Store the chosen sites' labelled rows, replacing only those sites, and read the table back.

    Without ``site_ids`` all sites are chosen, those stored before included.
    """
    inp = Inputs(spark, data_dir)
    path = target or session.run_folder(spark, "labelled")
    rows = inp.labelled
    if site_ids is not None:
        rows = rows.where(F.col("site_id").isin(*site_ids))
    before = stored_sites(inp.spark, path) if site_ids is None and session.path_exists(inp.spark, path) else []
    write_labelled(rows, path, site_ids or before)
    back = read_labelled(inp.spark, path)
    return back if site_ids is None else back.where(F.col("site_id").isin(*site_ids))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance_of(Inputs(spark, data_dir).labelled)


def seasonal_condition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = Inputs(spark, data_dir).labelled
    per = lab.groupBy("site_id", "season", "condition").agg(F.count(F.lit(1)).alias("rows"))
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("site_id", "season")))


def stocked_week_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = Inputs(spark, data_dir).labelled
    per = lab.groupBy("site_id", "stocked_week_flag", "condition").agg(F.count(F.lit(1)).alias("rows"))
    return per.withColumn(
        "share", F.col("rows") / F.sum("rows").over(Window.partitionBy("site_id", "stocked_week_flag"))
    )


def _labelled_with_local_date(inp: Inputs) -> DataFrame:
    return inp.labelled.join(inp.site_info.select("site_id", "time_zone", "rubric"), "site_id").withColumn(
        "local_date", calendar.local_date("ts", "time_zone")
    )


def daily_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = _labelled_with_local_date(Inputs(spark, data_dir))
    return lab.groupBy("site_id", "local_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("condition") == "Good", 1)).alias("good_rows"),
        F.count(F.when(F.col("condition") == "Fair", 1)).alias("fair_rows"),
        F.count(F.when(F.col("condition") == "Poor", 1)).alias("poor_rows"),
        F.avg("composite_score").alias("mean_composite"),
    )


def high_water_limit() -> F.Column:
    return F.when(F.col("rubric") == "tailwater", F.lit(rubric.HIGH_WATER_LIMIT["tailwater"])).when(
        F.col("rubric") == "mainstem", F.lit(rubric.HIGH_WATER_LIMIT["mainstem"])
    )


def high_water_history(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = _labelled_with_local_date(Inputs(spark, data_dir))
    high = F.rint(F.col("discharge_cfs")) > high_water_limit()
    return (
        lab.where(high)
        .groupBy("site_id", "local_date")
        .agg(F.count(F.lit(1)).alias("high_rows"), F.min("ts").alias("first_high_ts"))
    )


def condition_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, every spell of consecutive labelled rows with one condition: start, end, rows.

    Answers how long Good, Fair and Poor spells last, the persistence a
    forecast has to beat.
    """
    lab = Inputs(spark, data_dir).labelled.select("site_id", "ts", "condition")
    return timeseries.runs(lab, "site_id", "ts", "condition").select(
        "site_id", "run_start", "run_end", "condition", "rows"
    )


def sensor_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5/25/50/75/95th percentiles per site and sensor, from mergeable sketches."""
    grid = Inputs(spark, data_dir).grid
    long = grid.unpivot(["site_id"], SENSOR_COLUMNS, "sensor", "value").where(F.col("value").isNotNull())
    qs = F.percentile_approx("value", [0.05, 0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        long.groupBy("site_id", "sensor")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select(
            "site_id", "sensor", "n",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(["p05", "p25", "p50", "p75", "p95"])],
        )
    )


def misaligned_horizon_rows(spark: SparkSession, data_dir: str, offset_rows: int = 4) -> DataFrame:
    """Per site: rows whose label taken ``offset_rows`` rows later is not exactly one hour later."""
    lab = Inputs(spark, data_dir).labelled.select("site_id", "ts")
    indexed = timeseries.with_row_index(lab, "site_id", "ts")
    m = timeseries.with_row_margin(indexed, "site_id", "row_index", offset_rows)
    w = timeseries.chunk_window("site_id", "row_index")
    ahead = timeseries.keep_core_chunk(
        m.select("site_id", "ts", F.lead("ts", offset_rows).over(w).alias("_t"), "_chunk", "_core")
    )
    one_hour = F.unix_micros("_t") - F.unix_micros("ts") == F.lit(timeseries.HOUR_US)
    return (
        ahead.groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("_t").alias("rows_with_target"),
            F.count(F.when(F.col("_t").isNotNull() & ~one_hour, 1)).alias("misaligned_rows"),
        )
        .withColumn("without_target", F.col("rows") - F.col("rows_with_target"))
    )

