"""Test boundaries, ties and missing values in the listing reports against hand-computed expected results."""

from statistics import NormalDist

import pytest

from tallymill.plans import profiling, realty
from tests.support import assert_rows, to_sorted_tuples, write_table

DEFAULT_LISTING = {
    "total_area": 50.0,
    "living_area": 25.0,
    "last_price": 5e6,
    "locality_name": "Velmora",
}


@pytest.fixture
def ads(tmp_path):
    """Return a function that writes listings, overriding the given columns of DEFAULT_LISTING."""

    def write_listings(columns, *rows):
        listings = [
            DEFAULT_LISTING | dict(zip(columns.split(), row), row_no=n)
            for n, row in enumerate(rows)
        ]
        return write_table(tmp_path, "listings", listings)

    return write_listings


def test_imputes_areas_by_mean_ratio_and_kitchen_area_by_room_count(spark, ads):
    rows = [
        (60.0, 30.0, 10.0, 1),
        (80.0, 20.0, 8.0, 0),
        (90.0, 0.0, None, 1),
        (30.0, None, 0.0, 0),
        (0.0, 0.0, 0.0, 1),
    ]
    imputed = realty.listing_area_imputation(
        spark, ads("total_area living_area kitchen_area rooms", *rows)
    )
    complete_rows = [(0, 30.0, 10.0, False, False), (1, 20.0, 8.0, False, False)]
    incomplete_rows = [
        (2, 30.0, 15.0, True, True),
        (3, 10.0, None, True, False),
        (4, None, None, False, False),
    ]
    assert_rows(imputed, complete_rows + incomplete_rows)


def test_location_lookup_requires_exact_match_on_normalized_name(spark, ads):
    rows = [
        ("villàge Orvane", 1.0, 0.0, 5.0),
        ("Tessby", None, None, 5.0),
        ("tessby", None, None, None),
    ]
    data_dir = ads(
        "locality_name city_centers_nearest parks_nearest ponds_nearest", *rows
    )
    expected = [
        (0, "Orvane", 1, 15_000, 0),
        (1, "Tessby", 22_000, 22_000, 5),
        (2, "tessby", None, None, None),
    ]
    assert_rows(realty.listing_location_repair(spark, data_dir), expected)


def test_price_calendar_excludes_invalid_and_malformed_dates(spark, ads):
    raw_dates = [
        "2021-06-14T00:00:00",
        "2021-07-13T00:00:00",
        "2021-02-30T00:00:00",
        "2021-06-14",
        None,
    ]
    data_dir = ads(
        "first_day_exposition last_price", *zip(raw_dates, [5e6, 1e7, 2e7, 2e7, 2e7])
    )
    columns = [
        "posted_year",
        "n_listings",
        "whole_year",
        "month_2",
        "month_6",
        "month_7",
        "monday",
        "tuesday",
        "sunday",
    ]
    calendar = realty.listing_price_calendar(spark, data_dir).select(columns)
    assert_rows(calendar, [(2021, 2, 150, None, 100, 200, 100, 200, None)])


def test_price_profile_rounds_kilometres_half_even_and_breaks_ties_by_name(spark, ads):
    city_rows = [("Velmora", metres) for metres in (500.0, 1500.0, 2500.0, None)]
    data_dir = ads(
        "locality_name city_centers_nearest",
        *city_rows,
        *((name, 1.0) for name in [*"abcdefghijzz", None]),
    )
    by_locality = [("locality", name, 1, 100) for name in "abcdefghi"] + [
        ("locality", "z", 2, 100)
    ]
    by_distance = [("kilometre", "0", 1, 100), ("kilometre", "2", 2, 100)]
    assert_rows(
        realty.listing_price_profile(spark, data_dir), by_distance + by_locality
    )


def test_constant_price_has_regression_line_but_null_correlation(spark, ads):
    rows = [
        ("Velmora", 0, 4e6),
        ("Velmora", 2, 6e6),
        (None, 1, 5e6),
        ("Tessby", 3, 5e6),
    ]
    drivers = realty.listing_price_drivers(
        spark, ads("locality_name rooms last_price", *rows)
    )
    fits = {
        (segment, factor): stats
        for segment, factor, *stats in to_sorted_tuples(drivers)
    }
    assert len(fits) == 15 and fits["city", "rooms"] == pytest.approx([2, 1, 1e6, 4e6])
    assert fits["region", "rooms"] == [2, None, 0, 5e6]
    assert fits["all", "total_area"] == [4, None, None, None] and fits[
        "all", "kitchen_area"
    ] == [0, None, None, None]


def test_centre_one_kilometre_boundary_is_exclusive(spark, ads):
    data_dir = ads(
        "city_centers_nearest ceiling_height",
        (0.0, 2.5),
        (999.0, 4.5),
        (1000.0, 4.6),
        (None, 3.0),
    )
    height_stats = (
        realty.centre_versus_city(spark, data_dir)
        .filter("measure = 'ceiling_height'")
        .drop("measure")
    )
    assert_rows(
        height_stats,
        [("centre", 2, 3.5, 2**0.5, 2.5, 3, 3.5, 4, 4.5), ("city", 0, *[None] * 7)],
    )
    bins = (
        realty.centre_versus_city_histograms(spark, data_dir, bins=2)
        .filter("measure = 'ceiling_height'")
        .drop("measure")
    )
    assert_rows(bins, [("centre", 1, 2.5, 3.5, 1), ("centre", 2, 3.5, 4.5, 1)])


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark, ads):
    data_dir = ads(
        "days_exposition locality_name",
        *((days, None) for days in (6.0, 10.0, 11.0, 12.0, 15.0, None)),
    )
    fences = (
        realty.listing_outlier_fences(spark, data_dir)
        .filter("measure = 'days_exposition'")
        .drop("measure")
    )
    assert_rows(fences, [("region", 5, 10, 11, 12, 10, 15, 1)])


def test_grid_assigns_maximum_to_last_bin_and_constant_to_first_bin(spark, ads):
    data_dir = ads(
        "city_centers_nearest", (0.0,), (99.0,), (100.0,), (5000.0,), (None,)
    )
    assert_rows(
        realty.price_distance_grid(spark, data_dir), [(1, 1, 2), (2, 1, 1), (50, 1, 1)]
    )


def test_area_density_equals_mean_of_gaussian_kernels(spark, ads):
    density = realty.area_density(
        spark, ads("total_area", (40.0,), (60.0,), (0.0,), (550.0,))
    )
    bandwidth = 200**0.5 * 2**-0.2
    grid = [
        40 - 3 * bandwidth + point * (20 + 6 * bandwidth) / 199 for point in range(200)
    ]
    kernels = NormalDist(40, bandwidth), NormalDist(60, bandwidth)
    assert_rows(
        density,
        [
            (point, x, sum(kernel.pdf(x) for kernel in kernels) / 2)
            for point, x in enumerate(grid)
        ],
    )


def test_missingness_implication_requires_nulls_that_always_co_occur(spark, ads):
    data_dir = ads("parks_nearest ponds_nearest", (None, None), (0.0, None), (1.0, 1.0))
    pairs = {
        (col_a, col_b): stats
        for col_a, col_b, *stats in to_sorted_tuples(
            profiling.co_missing_pairs(spark, data_dir)
        )
    }
    assert len(pairs) == 42 and pairs["parks_nearest", "ponds_nearest"] == [
        1,
        1,
        1,
        True,
    ]
    assert pairs["ponds_nearest", "parks_nearest"] == [2, 1, 0.5, False]
    assert pairs["living_area", "parks_nearest"] == [0, 0, None, False]
    missing_stats = profiling.missing_value_report(
        spark, data_dir, ["listings"]
    ).filter("column_name = 'parks_nearest'")
    assert_rows(missing_stats, [("listings", "parks_nearest", 3, 1, 1 / 3)])
