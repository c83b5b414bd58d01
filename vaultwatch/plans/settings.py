"""Parameters of the deployed reports, dashboards and alert rules.

The defaults describe one deployment: its report day, the dashboard's target and
period, and the alert rule's schedule.  Every plan takes a ``settings`` argument so
another deployment passes its own values.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

UTC = dt.timezone.utc


@dataclasses.dataclass(frozen=True)
class Settings:
    # Catalog reports: the calendar day whose scheduled jobs get summaries.
    report_day: dt.date = dt.date(2026, 3, 30)
    # Collection time stamped on a one-off snapshot: the end of the report day.
    snapshot_ts: dt.datetime = dt.datetime(2026, 3, 31, 0, 0, tzinfo=UTC)
    # Dashboard target and period.
    scrape_job: str = "prod"
    instance: str = "bexp-0000.corp.example:9625"
    period_end: dt.datetime = dt.datetime(2026, 3, 30, 12, 0, tzinfo=UTC)
    period: dt.timedelta = dt.timedelta(hours=3)
    step: dt.timedelta = dt.timedelta(seconds=30)
    lookback: dt.timedelta = dt.timedelta(minutes=5)
    # How far behind the newest sample others may still arrive: half a day of late deliveries.
    lateness: dt.timedelta = dt.timedelta(hours=12)
    # New files that one micro-batch of a stream takes, so that a backlog is worked off in parts.
    files_per_trigger: int = 1000
    # Names picked in the multi-value job-name variable.
    chosen_names: tuple[str, ...] = ("web-0000000-fs", "log-0000007-sys", "DNS-0000021-PGSQL")
    # Status regex of the failed-jobs panel queries.
    failed_pattern: str = "B|E|I|e|f"
    # Alert rule: evaluated every 5 minutes over the period, held 5 minutes.
    alert_first: dt.datetime = dt.datetime(2026, 3, 30, 6, 0, tzinfo=UTC)
    alert_last: dt.datetime = dt.datetime(2026, 3, 30, 12, 0, tzinfo=UTC)
    alert_every: dt.timedelta = dt.timedelta(minutes=5)
    alert_short: dt.timedelta = dt.timedelta(minutes=5)
    alert_long: dt.timedelta = dt.timedelta(hours=12)
    alert_hold: dt.timedelta = dt.timedelta(minutes=5)
    # Catalog replay window.
    replay_first: dt.datetime = dt.datetime(2026, 3, 30, 11, 0)
    replay_last: dt.datetime = dt.datetime(2026, 3, 30, 12, 0)
    # Stale-backup report: ages measured at the end of the report day.
    stale_after: dt.timedelta = dt.timedelta(hours=48)
    # Jobs must stay restorable to any moment from here on.
    restorable_since: dt.datetime = dt.datetime(2026, 3, 16)
    # Nightly window that backup jobs are planned into.
    backup_window_start: dt.datetime = dt.datetime(2026, 3, 31, 20)
    backup_window: dt.timedelta = dt.timedelta(hours=10)
    # Longest time between two reads of a target that is no outage.
    longest_gap: dt.timedelta = dt.timedelta(seconds=45)
    # Prefix of exported metric names.
    metric_prefix: str = "backup_"

    @property
    def period_start(self) -> dt.datetime:
        return self.period_end - self.period


DEFAULT = Settings()
