"""Structured Streaming jobs that incrementally update tables from events and comments.

Each job processes all available files and then stops. Rerunning with the same ``output_dir`` resumes from the
checkpoint, so the same code handles backfills and scheduled runs at any frequency. The checkpoint and tables in
that directory must stay in sync; use a new directory to reprocess from scratch.
"""

from tallymill.streaming.first_seen import stream_user_first_seen
from tallymill.streaming.intervals import stream_interval_metrics, stream_metric_alerts
from tallymill.streaming.live import stream_live_metrics
from tallymill.streaming.moderation import stream_comment_moderation
from tallymill.streaming.slices import stream_daily_slices

__all__ = [
    "stream_comment_moderation",
    "stream_daily_slices",
    "stream_interval_metrics",
    "stream_live_metrics",
    "stream_metric_alerts",
    "stream_user_first_seen",
]
