"""Listing price analysis: breakdowns by location and posting date, distributions and price drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    weekday,
    when,
    year,
)

from tallymill.functions.labels import band
from tallymill.functions.numeric import safe_divide, round_even
from tallymill.functions.predicates import within_bounds
from tallymill.functions.temporal import WEEKDAYS, parse_iso_timestamp
from tallymill.operators.association import correlation
from tallymill.operators.distribution import (
    box_stats,
    density,
    describe,
    histogram,
    pair_density,
)
from tallymill.operators.reshape import fill_missing_combinations, melt
from tallymill.plans.realty.preparation import (
    CITY,
    VALID_AREA_RANGE,
    prepare_listings,
    price_per_meter,
)
from tallymill.sources.catalog import read_table
from tallymill.sources.workspace import checkpoint

CENTRE_RADIUS_METRES = 1000.0
CITY_SEGMENTS = ("centre", "city")
CITY_MEASURES = ("total_area", "last_price", "price_per_meter", "ceiling_height")


def _in_city() -> Column:
    return col("locality_name").eqNullSafe(CITY)


def listing_price_profile(
    spark: SparkSession, data_dir: str, max_localities: int = 10
) -> DataFrame:
    """Return mean price per square metre for the most-listed outlying localities and by kilometre within the city."""
    distance_km = (
        round_even(col("city_centers_nearest") / 1000).try_cast("long").cast("string")
    )
    price_stats = checkpoint(
        prepare_listings(read_table(spark, data_dir, "listings"))
        .groupBy(
            when(_in_city(), "kilometre").otherwise("locality").alias("section"),
            when(_in_city(), distance_km)
            .otherwise(col("locality_name"))
            .alias("label"),
        )
        .agg(
            count("*").alias("n_listings"),
            avg("price_per_meter").alias("mean_price_per_meter"),
        )
        .filter(col("label").isNotNull())
    )
    top_localities = (
        price_stats.filter(col("section") == "locality")
        .orderBy(desc("n_listings"), "label")
        .limit(max_localities)
    )
    return top_localities.unionByName(price_stats.filter(col("section") == "kilometre"))


def listing_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations and linear fits of price on area, rooms and distance for the city, the region and overall."""
    factors = {
        "total_area": "total_area",
        "living_area": "listed_living_area",
        "kitchen_area": "kitchen_area",
        "rooms": "rooms",
        "city_centers_nearest": "city_centers_nearest",
    }
    segments = explode(array(lit("all"), when(_in_city(), "city").otherwise("region")))
    listings = prepare_listings(read_table(spark, data_dir, "listings")).withColumn(
        "segment", segments
    )
    unpivoted = melt(listings, factors, "factor", keep=["segment", "last_price"])
    correlations = correlation(
        unpivoted, "value", "last_price", by=["segment", "factor"]
    )
    return fill_missing_combinations(
        correlations,
        {"segment": ["all", "city", "region"], "factor": factors},
        zeros=["n"],
    )


def listing_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per square metre for each posting year, pivoted by month and by weekday."""
    posted_at = parse_iso_timestamp("first_day_exposition")
    listings = prepare_listings(read_table(spark, data_dir, "listings")).withColumn(
        "posted", posted_at
    )
    period_filters = {
        "whole_year": lit(True),
        **{f"month_{month}": F.month("posted") == month for month in range(1, 13)},
        **{name: weekday("posted") == index for index, name in enumerate(WEEKDAYS)},
    }
    mean_exprs = (
        avg(when(in_period, col("price_per_meter"))).alias(name)
        for name, in_period in period_filters.items()
    )
    by_year = listings.filter(col("posted").isNotNull()).groupBy(
        year("posted").alias("posted_year")
    )
    return by_year.agg(count("*").alias("n_listings"), *mean_exprs)


def _unpivot_city_measures(listings: DataFrame, radius: float) -> DataFrame:
    city_listings = prepare_listings(listings).filter(_in_city())
    city_listings = city_listings.withColumn(
        "segment", band("city_centers_nearest", [radius], CITY_SEGMENTS)
    ).dropna(subset="segment")
    return melt(city_listings, CITY_MEASURES, "measure", keep=["segment"])


def centre_versus_city(
    spark: SparkSession, data_dir: str, radius: float = CENTRE_RADIUS_METRES
) -> DataFrame:
    """Return summary statistics of area, price and ceiling height for the centre and the rest of the city."""
    unpivoted = _unpivot_city_measures(read_table(spark, data_dir, "listings"), radius)
    summaries = describe(unpivoted, "value", by=["segment", "measure"])
    return fill_missing_combinations(
        summaries, {"segment": CITY_SEGMENTS, "measure": CITY_MEASURES}, zeros=["n"]
    )


def centre_versus_city_histograms(
    spark: SparkSession,
    data_dir: str,
    radius: float = CENTRE_RADIUS_METRES,
    bins: int = 20,
) -> DataFrame:
    """Return histograms of the measures summarised by :func:`centre_versus_city`."""
    unpivoted = _unpivot_city_measures(read_table(spark, data_dir, "listings"), radius)
    return histogram(unpivoted, "value", bins, by=["segment", "measure"])


def listing_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the raw listings, including days on market, for choosing outlier thresholds."""
    listings = read_table(spark, data_dir, "listings").withColumns(
        {
            "segment": when(_in_city(), "city").otherwise("region"),
            "price_per_meter": price_per_meter(),
        }
    )
    measures = [
        "total_area",
        "last_price",
        "price_per_meter",
        "rooms",
        "ceiling_height",
        "days_exposition",
    ]
    return box_stats(
        melt(listings, measures, "measure", keep=["segment"]),
        "value",
        by=["segment", "measure"],
    )


def area_density(spark: SparkSession, data_dir: str, n_points: int = 200) -> DataFrame:
    """Return a kernel density estimate of total area for listings within the valid area range."""
    listings = read_table(spark, data_dir, "listings").filter(
        within_bounds({"total_area": VALID_AREA_RANGE})
    )
    return density(listings, "total_area", n_points)


def price_distance_grid(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Return a 2D histogram of listings by distance from the centre and price per square metre."""
    priced = read_table(spark, data_dir, "listings").filter(
        (col("last_price") > 0) & (col("total_area") > 0)
    )
    return pair_density(
        priced, "city_centers_nearest", safe_divide("last_price", "total_area"), bins
    )
