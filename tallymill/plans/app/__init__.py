"""Product analytics for an app with a music feed and a messenger."""

from tallymill.plans.app.activity import daily_slices_load, user_daily_activity
from tallymill.plans.app.alerts import alert_replay, metric_alert_check
from tallymill.plans.app.audience import (
    approx_audience_reach,
    audience_history,
    cohort_activity,
)
from tallymill.plans.app.listening import city_weekday_pivot, listening_habits_report
from tallymill.plans.app.reports import (
    app_summary_report,
    feed_daily_report,
    messenger_daily_kpis,
    top_posts_export,
)

__all__ = [
    "alert_replay",
    "app_summary_report",
    "approx_audience_reach",
    "audience_history",
    "city_weekday_pivot",
    "cohort_activity",
    "daily_slices_load",
    "feed_daily_report",
    "listening_habits_report",
    "messenger_daily_kpis",
    "metric_alert_check",
    "top_posts_export",
    "user_daily_activity",
]
