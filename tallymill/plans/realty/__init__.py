"""Real estate jobs for flats in a city and its region: listing data cleaning, price analysis and a price model."""

from tallymill.plans.realty.preparation import (
    listing_area_imputation,
    listing_location_repair,
    listing_preparation,
)
from tallymill.plans.realty.price_model import (
    listing_price_model,
    listing_price_scoring,
    price_grid_search,
)
from tallymill.plans.realty.prices import (
    area_density,
    centre_versus_city,
    centre_versus_city_histograms,
    listing_outlier_fences,
    listing_price_calendar,
    listing_price_drivers,
    listing_price_profile,
    price_distance_grid,
)

__all__ = [
    "area_density",
    "centre_versus_city",
    "centre_versus_city_histograms",
    "listing_area_imputation",
    "listing_location_repair",
    "listing_outlier_fences",
    "listing_preparation",
    "listing_price_calendar",
    "listing_price_drivers",
    "listing_price_model",
    "listing_price_profile",
    "listing_price_scoring",
    "price_distance_grid",
    "price_grid_search",
]
