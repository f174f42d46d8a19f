"""Source data and reporting period for the built-in queries."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import SparkSession

from orderlens.period import Period
from orderlens.plans.marketplace import Marketplace

# Pinned so that an outlier purchase timestamp in a later export cannot shift the dates of the published reports.
PUBLISHED_PERIOD = Period(
    history_start=date(2016, 9, 1),
    last_day=date(2018, 10, 17),
    first_snapshot=date(2016, 12, 31),
)

# To override the reporting period for a session, set this config key to the JSON form of ``Period.to_dict``.
PERIOD_SETTING = "spark.orderlens.period"


def load_marketplace(spark: SparkSession, data_dir: str) -> Marketplace:
    """Load the marketplace from ``data_dir`` for the session's period, defaulting to the published period."""
    period_json = spark.conf.get(PERIOD_SETTING, None)
    period = (
        Period.from_dict(json.loads(period_json)) if period_json else PUBLISHED_PERIOD
    )
    return Marketplace.from_parquet(spark, data_dir, period)
