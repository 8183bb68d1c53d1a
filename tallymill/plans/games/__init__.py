"""Video game market analysis: platforms, regions, reviews and sales."""

from tallymill.plans.games.catalogue import game_market_report, ordinal_category_codes
from tallymill.plans.games.market import (
    game_sales_spread,
    platform_lifespans,
    platform_sales_by_year,
    regional_top_shares,
)
from tallymill.plans.games.reviews import review_sales_correlation, user_score_tests

__all__ = [
    "game_market_report",
    "game_sales_spread",
    "ordinal_category_codes",
    "platform_lifespans",
    "platform_sales_by_year",
    "regional_top_shares",
    "review_sales_correlation",
    "user_score_tests",
]
