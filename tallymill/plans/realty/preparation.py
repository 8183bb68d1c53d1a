"""Clean and enrich raw listings for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallymill.functions.labels import canonicalize, case_label, nullify
from tallymill.functions.numeric import zero_if_null, safe_divide, round_even
from tallymill.functions.predicates import within_bounds
from tallymill.operators.cleaning import impute_by_ratio, patch_from_lookup
from tallymill.sources.catalog import lookup_table, read_table
from tallymill.sources.sinks import JobOutput

CITY = "Velmora"

# Maps each canonical place name to its alternative spellings.
PLACE_SYNONYMS = {"Orvane": ["village Orvane", "villàge Orvane"]}

# Distance in metres from each outlying locality to the city centre.
CENTRE_DISTANCES = {"Orvane": 15_000.0, "Tessby": 22_000.0, "Halvern": 47_000.0}

# Validation bounds for listings. Prices per square metre are in thousands.
VALID_AREA_RANGE = (0, 550)
VALID_ROOMS_RANGE = (1, 19)
VALID_CEILING_RANGE = (2.5, 4.5)
MAX_PRICE = 200_000_000
MIN_LIVING_PERCENT = 30
MIN_PRICE_PER_METER = 40
MAX_CITY_PRICE_PER_METER = 600
MAX_REGION_PRICE_PER_METER = 200


def price_per_meter() -> Column:
    """Return the asking price per square metre in thousands, rounded to a whole number."""
    return round_even(safe_divide("last_price", "total_area") / 1000)


def impute_living_area(listings: DataFrame) -> DataFrame:
    """Impute missing living areas from the total area and flag them in ``living_filled``."""
    return impute_by_ratio(listings, "living_area", "total_area", flag="living_filled")


def impute_kitchen_area(listings: DataFrame) -> DataFrame:
    """Impute missing kitchen areas from flats with the same room count and flag them in ``kitchen_filled``."""
    rooms = nullify("rooms", valid_range=VALID_ROOMS_RANGE)
    return impute_by_ratio(
        listings, "kitchen_area", "total_area", flag="kitchen_filled", by=rooms
    )


def normalise_place_names(listings: DataFrame) -> DataFrame:
    """Map each place name to its canonical spelling."""
    return listings.withColumn(
        "locality_name", canonicalize("locality_name", PLACE_SYNONYMS)
    )


def repair_locations(listings: DataFrame) -> DataFrame:
    """Normalise place names, look up distances to the centre and fill null park distances with pond distances.

    ``centre_filled`` prefers the listing's value, while ``centre_overwritten`` prefers the lookup value.
    """
    lookup_rows = [
        (index, *entry) for index, entry in enumerate(CENTRE_DISTANCES.items())
    ]
    schema = "entry int, locality_name string, city_centers_nearest double"
    lookup = lookup_table(listings.sparkSession, lookup_rows, schema)
    repaired = normalise_place_names(listings).withColumn(
        "parks_nearest", coalesce("parks_nearest", "ponds_nearest")
    )
    for mode, output_col in (
        ("fill", "centre_filled"),
        ("overwrite", "centre_overwritten"),
    ):
        repaired = patch_from_lookup(
            repaired,
            lookup,
            ["locality_name"],
            "city_centers_nearest",
            mode,
            "entry",
            output_col,
        )
    return repaired


def prepare_listings(listings: DataFrame) -> DataFrame:
    """Add derived columns and filter out outliers. ``listed_living_area`` holds the living area before imputation."""
    floor_rules = [
        (col("floor_no") == 1, "first"),
        (col("floor_no") == col("floors_total"), "last"),
    ]
    imputed = impute_living_area(
        normalise_place_names(listings).withColumn(
            "listed_living_area", col("living_area")
        )
    )
    enriched = imputed.withColumns(
        {
            "price_per_meter": price_per_meter(),
            "living_perc": round_even(safe_divide("living_area", "total_area") * 100),
            "ceiling_height": nullify(
                "ceiling_height", valid_range=VALID_CEILING_RANGE
            ),
            "balcony": zero_if_null("balcony"),
            "floor_category": case_label(floor_rules, default="other"),
        }
    )
    max_price_per_meter = when(
        col("locality_name") == CITY, MAX_CITY_PRICE_PER_METER
    ).otherwise(MAX_REGION_PRICE_PER_METER)
    bounds = {
        "total_area": VALID_AREA_RANGE,
        "last_price": (None, MAX_PRICE),
        "living_perc": (MIN_LIVING_PERCENT, None),
        "price_per_meter": (MIN_PRICE_PER_METER, max_price_per_meter),
    }
    return enriched.filter(within_bounds(bounds))


def listing_area_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing living and kitchen areas from the total area and flag the imputed values."""
    imputed = impute_kitchen_area(
        impute_living_area(read_table(spark, data_dir, "listings"))
    )
    return imputed.select(
        "row_no", "living_area", "kitchen_area", "living_filled", "kitchen_filled"
    )


def listing_location_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's normalised place name and repaired distances to the centre and the nearest park."""
    repaired = repair_locations(read_table(spark, data_dir, "listings"))
    return repaired.select(
        "row_no",
        "locality_name",
        "centre_filled",
        "centre_overwritten",
        "parks_nearest",
    )


def listing_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned listings with derived columns and outliers removed, and report the share of rows retained."""
    output = JobOutput(spark, "listing_preparation", output_dir)
    listings = read_table(spark, data_dir, "listings")
    prepared = output.table(
        "prepared_listings",
        repair_locations(prepare_listings(impute_kitchen_area(listings))),
    )
    counts = listings.agg(
        count("*").alias("n_rows"), lit(prepared.count()).alias("kept")
    )
    output.report(
        "rows_kept", counts.withColumn("share_kept", safe_divide("kept", "n_rows"))
    )
    return prepared.select(
        "row_no",
        "locality_name",
        "last_price",
        "total_area",
        "living_area",
        "price_per_meter",
        "living_perc",
        "ceiling_height",
        "balcony",
        "floor_category",
    )
