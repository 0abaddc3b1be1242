"""Climate analytics over the feeds: monthly and daily statistics, degree
days, frost and dry spells, extremes, wind, pressure and solar energy.

All of them are keyed aggregates over deduplicated readings, observations or
the typed archive. Windows, where used, run over per-day or per-hour
aggregates partitioned by station and year (at most 366 or 8,784 rows), or
go through the bucketed operators of :mod:`meteoframe.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe import DEFAULT_AS_OF, DEFAULT_ZONE, session
from meteoframe.functions.calendar import hour_start, local_date, local_wall_clock
from meteoframe.functions.units import KPH_TO_MPH, celsius_to_fahrenheit, tips_to_inches
from meteoframe.operators.ranking import dense_rank_desc
from meteoframe.operators.sequence import with_previous
from meteoframe.plans.yearly import current_window
from meteoframe.sources import tables
from meteoframe.sources.archive import typed_archive
from meteoframe.sources.payloads import observations, reading_entries, readings


def _ytd(value: str) -> Column:
    w = Window.partitionBy("station_id", "year").orderBy("local_date") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(value).over(w)


def _exact(value: Column) -> Column:
    """A mean or difference without the last digits' noise, to compare with a
    threshold: they depend on the order in which values were added."""
    return F.round(value, 9)


def _rain_inches(col: str) -> Column:
    """0.1 × the sum of non-null gauge tips; 0 when there are none."""
    return tips_to_inches(F.coalesce(F.sum(col), F.lit(0.0)))


def monthly_climate_summary(readings_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    d = local_date("ts", zone)
    return (
        readings_df.groupBy("station_id", F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temperature_c").alias("temp_min_c"),
            F.max("temperature_c").alias("temp_max_c"),
            F.avg("temperature_c").alias("temp_avg_c"),
            _rain_inches("rainfall_in").alias("rainfall_in"),
        )
    )


def monthly_rainfall_rollup(observations_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Totals per (station, month), per station, per month and overall, in one
    grouping-sets aggregate (one shuffle for all four levels)."""
    d = local_date("ts", zone)
    base = observations_df.select("station_id", F.year(d).alias("year"),
                                  F.month(d).alias("month"), "rainfall")
    gid = F.col("_gid")
    level = (
        F.when(gid == 0, "station_month").when(gid == 3, "station").when(gid == 4, "month")
        .otherwise("total")
    )
    return (
        base.groupingSets([["station_id", "year", "month"], ["station_id"], ["year", "month"], []],
                          "station_id", "year", "month")
        .agg(_rain_inches("rainfall").alias("rainfall_in"),
             F.count(F.lit(1)).alias("observations"), F.grouping_id().alias("_gid"))
        .select(level.alias("level"), "station_id", "year", "month", "rainfall_in", "observations")
    )


def _calendar_history(archive: DataFrame, zone: str) -> DataFrame:
    d = local_date("ts", zone)
    return archive.groupBy("station_id", F.month(d).alias("month"), F.dayofmonth(d).alias("day")) \
        .agg(F.avg("temperature").alias("hist_avg_c"), F.max("temperature").alias("record_high"),
             F.min("temperature").alias("record_low"))


def _observed_days(observations_df: DataFrame, zone: str) -> DataFrame:
    """Per station and local date with a non-null temperature."""
    return (
        observations_df.where(F.col("temperature").isNotNull())
        .groupBy("station_id", local_date("ts", zone).alias("local_date"))
        .agg(F.avg("temperature").alias("avg_c"), F.min("temperature").alias("min_c"),
             F.max("temperature").alias("max_c"))
        .withColumn("month", F.month("local_date")).withColumn("day", F.dayofmonth("local_date"))
    )


def temperature_anomaly_daily(observations_df: DataFrame, archive: DataFrame,
                              zone: str = DEFAULT_ZONE) -> DataFrame:
    days = _observed_days(observations_df, zone)
    hist = _calendar_history(archive, zone)
    return days.join(hist, ["station_id", "month", "day"], "left").select(
        "station_id", "local_date", F.col("avg_c").alias("cur_avg_c"),
        F.col("hist_avg_c"), (F.col("avg_c") - F.col("hist_avg_c")).alias("anomaly_c"))


def record_days(observations_df: DataFrame, archive: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Days whose observed high (low) beat the calendar day's all-time record."""
    days = _observed_days(observations_df, zone)
    hist = _calendar_history(archive, zone)
    joined = days.join(hist, ["station_id", "month", "day"])
    kinds = F.array(
        F.when(F.col("max_c") > F.col("record_high"),
               F.struct(F.lit("high").alias("kind"), F.col("max_c").alias("value_c"),
                        F.col("record_high").alias("record_c"))),
        F.when(F.col("min_c") < F.col("record_low"),
               F.struct(F.lit("low").alias("kind"), F.col("min_c").alias("value_c"),
                        F.col("record_low").alias("record_c"))),
    )
    return (
        joined.select("station_id", "local_date", F.explode(kinds).alias("k"))
        .where(F.col("k").isNotNull())
        .select("station_id", "local_date", "k.kind", "k.value_c", "k.record_c")
    )


def growing_degree_days(observations_df: DataFrame, zone: str = DEFAULT_ZONE,
                        base_c: float = 10.0) -> DataFrame:
    days = _observed_days(observations_df, zone)
    gdd = F.greatest(F.lit(0.0), (F.col("max_c") + F.col("min_c")) / 2 - base_c)
    return (
        days.select("station_id", "local_date", F.year("local_date").alias("year"),
                    F.col("min_c").alias("tmin_c"), F.col("max_c").alias("tmax_c"), gdd.alias("gdd"))
        .withColumn("gdd_ytd", _ytd("gdd"))
        .drop("year")
    )


def heating_cooling_degree_days(observations_df: DataFrame, zone: str = DEFAULT_ZONE,
                                base_f: float = 65.0) -> DataFrame:
    days = _observed_days(observations_df, zone)
    mean_f = celsius_to_fahrenheit(F.col("avg_c"))
    return days.select(
        "station_id", "local_date", mean_f.alias("mean_f"),
        F.greatest(F.lit(0.0), F.lit(base_f) - mean_f).alias("hdd"),
        F.greatest(F.lit(0.0), mean_f - F.lit(base_f)).alias("cdd"),
    )


def _hourly_mean(readings_df: DataFrame, field: str, alias: str) -> DataFrame:
    """Per station and UTC hour with a non-null value: the hour's mean."""
    return (
        readings_df.where(F.col(field).isNotNull())
        .groupBy("station_id", hour_start("ts").alias("hour"))
        .agg(F.avg(field).alias(alias))
    )


def chill_hours(readings_df: DataFrame, zone: str = DEFAULT_ZONE, low_c: float = 0.0,
                high_c: float = 7.2) -> DataFrame:
    hours = _hourly_mean(readings_df, "temperature_c", "mean_c")
    return (
        hours.groupBy("station_id", local_date("hour", zone).alias("local_date"))
        .agg(F.count(F.lit(1)).alias("hours"),
             F.count(F.when(_exact(F.col("mean_c")).between(low_c, high_c), 1)).alias("chill_hours"))
    )


def frost_dates(archive: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    days = (
        archive.where(F.col("temperature").isNotNull())
        .groupBy("station_id", local_date("ts", zone).alias("d"))
        .agg(F.min("temperature").alias("min_c"))
    )
    frost = F.col("min_c") <= 0
    spring = F.max(F.when(frost & (F.month("d") < 7), F.col("d")))
    fall = F.min(F.when(frost & (F.month("d") >= 7), F.col("d")))
    return (
        days.groupBy("station_id", F.year("d").alias("year"))
        .agg(spring.alias("last_spring_frost"), fall.alias("first_fall_frost"))
        .withColumn("frost_free_days",
                    (F.datediff("first_fall_frost", "last_spring_frost") - 1).cast("int"))
    )


def longest_dry_spell(observations_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Longest run of consecutive dry local dates per station and year.

    A run is cut by a date without observations and by the turn of the
    year. Consecutive dates share ``date - row_number``; the window runs over
    one station-year of daily rows.
    """
    days = (
        observations_df.groupBy("station_id", local_date("ts", zone).alias("d"))
        .agg(F.count(F.when(F.col("rainfall") > 0, 1)).alias("wet"))
        .where(F.col("wet") == 0)
        .withColumn("year", F.year("d"))
    )
    w = Window.partitionBy("station_id", "year").orderBy("d")
    runs = (
        days.withColumn("run", F.date_sub("d", F.row_number().over(w).cast("int")))
        .groupBy("station_id", "year", "run")
        .agg(F.count(F.lit(1)).alias("n"), F.min("d").alias("s"), F.max("d").alias("e"))
    )
    best = F.max_by(F.struct("n", "s", "e"), F.struct(F.col("n"), F.datediff(F.lit("2100-01-01"), "s")))
    return (
        runs.groupBy("station_id", "year").agg(best.alias("b"))
        .select("station_id", "year", F.col("b.n").cast("int").alias("longest_days"),
                F.col("b.s").alias("spell_start"), F.col("b.e").alias("spell_end"))
    )


def year_over_year_rainfall(archive: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    days = (
        archive.groupBy("station_id", local_date("ts", zone).alias("local_date"))
        .agg(_rain_inches("rainfall").alias("daily_in"))
        .withColumn("year", F.year("local_date"))
    )
    return days.select("station_id", "local_date", "year",
                       F.dayofyear("local_date").alias("day_of_year"), "daily_in",
                       _ytd("daily_in").alias("ytd_in"))


def high_wind_hours(readings_df: DataFrame, threshold_kph: float = 64.37) -> DataFrame:
    return (
        readings_df.groupBy("station_id", hour_start("ts").alias("hour"))
        .agg(F.max("wind_gust_kph_max").alias("max_gust_kph"),
             F.avg("wind_speed_kph").alias("mean_speed_kph"))
        .where(F.col("max_gust_kph") >= threshold_kph)
        .select("station_id", "hour", "max_gust_kph",
                (F.col("max_gust_kph") * KPH_TO_MPH).alias("max_gust_mph"), "mean_speed_kph")
    )


def diurnal_temperature_profile(archive: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    wall = local_wall_clock("ts", zone)
    return (
        archive.where(F.col("temperature").isNotNull())
        .groupBy("station_id", F.month(wall).alias("month"), F.hour(wall).alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("temperature").alias("mean_c"),
             F.min("temperature").alias("min_c"), F.max("temperature").alias("max_c"))
    )


def daily_extreme_times(readings_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily max and min with the earliest instant reaching each."""
    micros = F.unix_micros("ts")
    highest = F.max_by(F.struct("temperature_c", "ts"), F.struct(F.col("temperature_c"), -micros))
    lowest = F.min_by(F.struct("temperature_c", "ts"), F.struct(F.col("temperature_c"), micros))
    return (
        readings_df.where(F.col("temperature_c").isNotNull())
        .groupBy("station_id", local_date("ts", zone).alias("local_date"))
        .agg(highest.alias("hi"), lowest.alias("lo"))
        .select("station_id", "local_date", F.col("hi.temperature_c").alias("max_c"),
                F.col("hi.ts").alias("max_at"), F.col("lo.temperature_c").alias("min_c"),
                F.col("lo.ts").alias("min_at"))
    )


def approx_temperature_percentiles(readings_df: DataFrame, zone: str = DEFAULT_ZONE,
                                   accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentiles from mergeable quantile sketches; rank
    error at most n / ``accuracy``."""
    d = local_date("ts", zone)
    q = F.percentile_approx("temperature_c", [0.1, 0.5, 0.9], accuracy)
    return (
        readings_df.where(F.col("temperature_c").isNotNull())
        .groupBy("station_id", F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("station_id", "year", "month", "readings", F.col("q")[0].alias("p10"),
                F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def approx_distinct_reporting_stations(entries: DataFrame, zone: str = DEFAULT_ZONE,
                                       rsd: float = 0.01) -> DataFrame:
    """Stations reporting each local day, from HyperLogLog++ sketches."""
    return entries.groupBy(local_date("ts", zone).alias("local_date")).agg(
        F.approx_count_distinct("station_id", rsd).alias("stations"))


def daily_metric_summary(readings_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    return readings_df.groupBy("station_id", local_date("ts", zone).alias("local_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature_c").alias("temp_min_c"),
        F.max("temperature_c").alias("temp_max_c"),
        F.avg("temperature_c").alias("temp_avg_c"),
        F.avg("dew_point_c").alias("dew_point_avg_c"),
        F.avg("humidity_percent").alias("humidity_avg"),
        F.avg("pressure_hPa").alias("pressure_avg_hpa"),
        F.avg("sea_level_pressure_hPa").alias("sea_level_pressure_avg_hpa"),
        F.avg("wind_speed_kph").alias("wind_speed_avg_kph"),
        F.max("wind_gust_kph_max").alias("wind_gust_max_kph"),
        F.max("solar_radiation_watts_per_meter_squared").alias("solar_max_wm2"),
        _rain_inches("rainfall_in").alias("rainfall_in"),
    )


def max_rain_intensity_daily(readings_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    hours = readings_df.groupBy("station_id", hour_start("ts").alias("hour")).agg(
        _rain_inches("rainfall_in").alias("total"))
    peak = F.max_by(F.struct("hour", "total"), F.struct(F.col("total"), -F.unix_micros("hour")))
    return (
        hours.groupBy("station_id", local_date("hour", zone).alias("local_date"))
        .agg(peak.alias("p"), F.sum("total").alias("day_in"))
        .select("station_id", "local_date", F.col("p.hour").alias("peak_hour"),
                F.col("p.total").alias("peak_in"), "day_in")
    )


def pressure_tendency(readings_df: DataFrame, rise_hpa: float = 1.6) -> DataFrame:
    """Change against the hour exactly three hours earlier, by an equi-join
    on (station, hour) rather than a window over the station."""
    hours = session.stored(_hourly_mean(readings_df, "pressure_hPa", "pressure_hpa"))
    earlier = hours.select("station_id", (F.col("hour") + F.expr("INTERVAL 3 HOURS")).alias("hour"),
                           F.col("pressure_hpa").alias("earlier"))
    change = F.col("pressure_hpa") - F.col("earlier")
    tendency = (F.when(_exact(change) > rise_hpa, "rising").when(_exact(change) < -rise_hpa, "falling")
                .when(change.isNotNull(), "steady"))
    return hours.join(earlier, ["station_id", "hour"], "left").select(
        "station_id", "hour", "pressure_hpa", change.alias("change_3h_hpa"),
        tendency.alias("tendency"))


def hourly_temperature_change(readings_df: DataFrame) -> DataFrame:
    hours = session.stored(_hourly_mean(readings_df, "temperature_c", "temp_c"))
    paired = with_previous(hours, ["temp_c"], order="hour", unit="month")
    return paired.select(
        "station_id", "hour", "temp_c", F.col("prev_hour"),
        (F.col("temp_c") - F.col("prev_temp_c")).alias("change_c"),
        ((F.unix_seconds("hour") - F.unix_seconds("prev_hour")) / 3600).cast("int")
        .alias("hours_between"),
    )


def wind_rose(readings_df: DataFrame) -> DataFrame:
    """Share of readings per 22.5° sector (centred on north) and speed class."""
    d = F.col("wind_direction_degrees")
    s = F.col("wind_speed_kph")
    sector = F.pmod(F.floor((F.pmod(d, F.lit(360.0)) + 11.25) / 22.5), F.lit(16)).cast("int")
    speed_class = F.when(s < 5, 0).when(s < 20, 1).when(s < 40, 2).otherwise(3)
    counts = (
        readings_df.where(d.isNotNull() & s.isNotNull())
        .groupBy("station_id", sector.alias("sector"), speed_class.alias("speed_class"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    total = F.sum("readings").over(Window.partitionBy("station_id"))
    return counts.withColumn("share", F.col("readings") / total)


def vector_mean_wind_hourly(readings_df: DataFrame) -> DataFrame:
    rad = F.radians("wind_direction_degrees")
    hours = (
        readings_df.where(F.col("wind_direction_degrees").isNotNull())
        .groupBy("station_id", hour_start("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"),
             F.avg("wind_direction_degrees").alias("arithmetic_deg"),
             F.avg(F.sin(rad)).alias("east"), F.avg(F.cos(rad)).alias("north"))
    )
    length = F.sqrt(F.col("east") ** 2 + F.col("north") ** 2)
    direction = F.pmod(F.degrees(F.atan2("east", "north")), F.lit(360.0))
    return hours.select("station_id", "hour", "readings", "arithmetic_deg",
                        F.when(length >= 1e-9, direction).alias("vector_deg"),
                        length.alias("consistency"))


def hottest_days_top10(observations_df: DataFrame, zone: str = DEFAULT_ZONE, n: int = 10) -> DataFrame:
    """A top-n report: the window runs over one station's daily maxima."""
    days = _observed_days(observations_df, zone)
    w = Window.partitionBy("station_id").orderBy(F.col("max_temp_c").desc(), F.col("local_date"))
    return (
        days.select("station_id", "local_date", F.col("max_c").alias("max_temp_c"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("station_id", "rank", "local_date", "max_temp_c")
    )


def station_rainfall_ranking(observations_df: DataFrame, as_of: str = DEFAULT_AS_OF,
                             zone: str = DEFAULT_ZONE) -> DataFrame:
    # Stored once: ranks are joined back on the total, which a second
    # computation could give with another last bit.
    totals = session.stored(
        current_window(observations_df, as_of, zone)
        .groupBy("station_id").agg(_rain_inches("rainfall").alias("total_in"))
    )
    return dense_rank_desc(totals, "total_in")


def solar_energy_daily(readings_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    hours = _hourly_mean(readings_df, "solar_radiation_watts_per_meter_squared", "irradiance")
    return hours.groupBy("station_id", local_date("hour", zone).alias("local_date")).agg(
        F.count(F.lit(1)).alias("hours"), (F.sum("irradiance") / 1000).alias("energy_kwh_m2"))


def hourly_wind_chill(readings_df: DataFrame, max_f: float = 50.0, min_mph: float = 3.0) -> DataFrame:
    """US wind chill (°F) for hours at or below ``max_f`` with wind of at
    least ``min_mph``, from the hour's mean temperature and wind speed."""
    hours = readings_df.groupBy("station_id", hour_start("ts").alias("hour")).agg(
        celsius_to_fahrenheit(F.avg("temperature_c")).alias("t_f"),
        (F.avg("wind_speed_kph") * KPH_TO_MPH).alias("v_mph"))
    v16 = F.pow(F.col("v_mph"), 0.16)
    chill = 35.74 + 0.6215 * F.col("t_f") - 35.75 * v16 + 0.4275 * F.col("t_f") * v16
    return (
        hours.where((_exact(F.col("t_f")) <= max_f) & (_exact(F.col("v_mph")) >= min_mph))
        .select("station_id", "hour", "t_f", "v_mph", chill.alias("wind_chill_f"))
    )


# Jobs over a folder of stored feed tables -------------------------------


def _readings(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return readings(tables.reading_payloads(spark, root))


def _observations(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return observations(tables.observation_payloads(spark, root))


def _archive(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return typed_archive(tables.archive_rows(spark, root))


def monthly_climate_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_climate_summary(_readings(spark, root))


def monthly_rainfall_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_rainfall_rollup(_observations(spark, root))


def temperature_anomaly_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return temperature_anomaly_daily(_observations(spark, root), _archive(spark, root))


def record_days_job(spark: SparkSession, root: str) -> DataFrame:
    return record_days(_observations(spark, root), _archive(spark, root))


def growing_degree_days_job(spark: SparkSession, root: str) -> DataFrame:
    return growing_degree_days(_observations(spark, root))


def heating_cooling_degree_days_job(spark: SparkSession, root: str) -> DataFrame:
    return heating_cooling_degree_days(_observations(spark, root))


def chill_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return chill_hours(_readings(spark, root))


def frost_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return frost_dates(_archive(spark, root))


def longest_dry_spell_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_dry_spell(_observations(spark, root))


def year_over_year_rainfall_job(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year_rainfall(_archive(spark, root))


def high_wind_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return high_wind_hours(_readings(spark, root))


def diurnal_temperature_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return diurnal_temperature_profile(_archive(spark, root))


def daily_extreme_times_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_extreme_times(_readings(spark, root))


def approx_temperature_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_temperature_percentiles(_readings(spark, root))


def approx_distinct_reporting_stations_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return approx_distinct_reporting_stations(reading_entries(tables.reading_payloads(spark, root)))


def daily_metric_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_metric_summary(_readings(spark, root))


def max_rain_intensity_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return max_rain_intensity_daily(_readings(spark, root))


def pressure_tendency_job(spark: SparkSession, root: str) -> DataFrame:
    return pressure_tendency(_readings(spark, root))


def hourly_temperature_change_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_temperature_change(_readings(spark, root))


def wind_rose_job(spark: SparkSession, root: str) -> DataFrame:
    return wind_rose(_readings(spark, root))


def vector_mean_wind_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return vector_mean_wind_hourly(_readings(spark, root))


def hottest_days_top10_job(spark: SparkSession, root: str) -> DataFrame:
    return hottest_days_top10(_observations(spark, root))


def station_rainfall_ranking_job(spark: SparkSession, root: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return station_rainfall_ranking(_observations(spark, root), as_of)


def solar_energy_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return solar_energy_daily(_readings(spark, root))


def hourly_wind_chill_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_wind_chill(_readings(spark, root))

