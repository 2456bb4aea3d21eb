"""Air quality statistics, computed from valid readings only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs.daily import daily_means_table
from airledger.models import site_types
from airledger.network import Network
from airledger.operators import (
    baselines,
    concentrations,
    coverage,
    exposure,
    labelling,
    report,
    similarity,
    sketches,
    trends,
    validity,
)
from airledger.schema import SERIES_KEY
from airledger.session import resolve_output_folder
from airledger.sources.inputs import Source


def hourly_station_means(spark: SparkSession, data: Source) -> DataFrame:
    """Compute hourly means per station and pollutant, comparable across reporting frequencies."""
    hourly = validity.unpivot_readings(
        Network(spark, data).hourly(), "station_code", "hour_ts"
    )
    return hourly.selectExpr(
        *SERIES_KEY, "hour_ts", "weight AS n_readings", "value AS mean_value"
    )


def daily_station_means(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Load the feeds into a daily means table. Incremental loads update the affected days.

    Status item codes are mapped to pollutants at load time and are not remapped if the pollutant
    file changes.
    """
    network = Network(spark, data)
    combined = validity.compact_combined_feed(
        validity.union_feeds(network.measurements, network.log, network.lookup)
    )
    return (
        daily_means_table(spark, resolve_output_folder(spark, out))
        .load(combined)
        .read()
    )


def mean_of_daily_means(spark: SparkSession, data: Source) -> DataFrame:
    """Compute each pollutant's mean over station-days, alongside its pooled mean.

    The pooled mean is biased towards stations that report more often.
    """
    return concentrations.compute_network_means(Network(spark, data).daily())


def seasonal_station_means(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the mean per station, pollutant and season across all years."""
    return concentrations.compute_seasonal_means(Network(spark, data).moments())


def hourly_variability(spark: SparkSession, data: Source) -> DataFrame:
    """Compute each pollutant's variability by hour of day and find its most variable hour."""
    return concentrations.compute_hourly_variability(Network(spark, data).moments())


def quality_band_counts(spark: SparkSession, data: Source) -> DataFrame:
    """Count each pollutant's readings by quality band: Good, Normal, Bad and Very bad."""
    network = Network(spark, data)
    return concentrations.count_by_band(network.readings(), network.lookup)


def station_yearly_report(spark: SparkSession, data: Source) -> DataFrame:
    """Answer the six report questions for each station and year."""
    network = Network(spark, data)
    moments = network.graded_moments(*report.Questions().pollutants)
    return report.build_yearly_reports(moments, network.log)


def concentration_rollup(spark: SparkSession, data: Source) -> DataFrame:
    """Roll up dashboard totals by month, year and all time, per station and network-wide."""
    return concentrations.rollup_daily_totals(Network(spark, data).daily())


def hourly_worst_band(spark: SparkSession, data: Source) -> DataFrame:
    """Find the worst quality band per station and hour, and the pollutant responsible."""
    network = Network(spark, data)
    return concentrations.find_worst_bands(network.moments(), network.lookup)


def rolling_exposure_means(spark: SparkSession, data: Source) -> DataFrame:
    """Compute rolling means (8 hours for O3 and CO, otherwise 24), requiring 75% coverage."""
    return exposure.compute_rolling_means(Network(spark, data).hourly())


def pollution_episodes(spark: SparkSession, data: Source) -> DataFrame:
    """Find episodes of at least three hours in which a station's air quality was Bad or worse."""
    network = Network(spark, data)
    return exposure.find_pollution_episodes(network.hourly(), network.lookup)


def network_pollution_events(spark: SparkSession, data: Source) -> DataFrame:
    """Find periods of Bad air quality at most stations at once, which rules out a local source."""
    network = Network(spark, data)
    return exposure.find_network_events(network.hourly(), network.lookup)


def exceedance_days(spark: SparkSession, data: Source) -> DataFrame:
    """Compute yearly compliance: exceedance days, longest streak and 98th-percentile day."""
    network = Network(spark, data)
    return exposure.compute_exceedances(network.daily(), network.lookup)


def worst_station_days(spark: SparkSession, data: Source) -> DataFrame:
    """Return the ten most polluted station-days per pollutant and month."""
    return exposure.find_worst_days(Network(spark, data).daily())


def year_over_year_change(spark: SparkSession, data: Source) -> DataFrame:
    """Compare each station's monthly means year over year to control for seasonality."""
    return trends.compare_year_over_year(Network(spark, data).daily())


def concentration_trends(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate each station's seasonally adjusted change in concentration per year."""
    return trends.fit_yearly_trends(Network(spark, data).daily())


def weekend_effect(spark: SparkSession, data: Source) -> DataFrame:
    """Compare weekends with weekdays at each station to identify traffic-related pollution."""
    return trends.compare_weekdays_to_weekends(Network(spark, data).daily())


def pollutant_correlations(spark: SparkSession, data: Source) -> DataFrame:
    """Compute pairwise pollutant correlations per station, which can indicate shared sources."""
    return concentrations.compute_pollutant_correlations(Network(spark, data).hourly())


def similar_stations(spark: SparkSession, data: Source) -> DataFrame:
    """Find each station's three most correlated stations by daily PM2.5, for cross-checking."""
    return similarity.find_most_correlated_stations(
        similarity.build_daily_series(Network(spark, data).daily("PM2.5"))
    )


def airshed_groups(spark: SparkSession, data: Source) -> DataFrame:
    """Find airsheds: connected components of stations with highly correlated PM2.5."""
    return similarity.find_airsheds(
        similarity.build_daily_series(Network(spark, data).daily("PM2.5"))
    )


def station_profile_clusters(spark: SparkSession, data: Source) -> DataFrame:
    """Cluster stations into four site types by the shape of their diurnal NO2 profile."""
    profiles = site_types.build_daily_profiles(
        Network(spark, data).moments("NO2"), "NO2"
    )
    return site_types.cluster_profiles(profiles)


def sigma_clipped_baselines(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate the background level per station and pollutant by sigma-clipping peaks."""
    return baselines.compute_clipped_baselines(Network(spark, data).valid())


def monthly_data_capture(spark: SparkSession, data: Source) -> DataFrame:
    """Compute each station's monthly share of hours with a valid value, including empty months."""
    network = Network(spark, data)
    presence = labelling.build_presence_masks(
        network.measurements, network.log, network.lookup
    )
    return coverage.compute_data_capture(presence)


def short_gap_fill(spark: SparkSession, data: Source) -> DataFrame:
    """Fill gaps of up to three hours in the hourly series by linear interpolation."""
    return coverage.fill_short_gaps(Network(spark, data).hourly())


def approx_concentration_percentiles(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate the median, 90th and 98th percentiles of each pollutant, by month and overall."""
    return sketches.estimate_concentration_percentiles(Network(spark, data).valid())
