"""gaugecast: river-condition scoring and forecasting on Spark.

Raw gauge readings from any number of monitoring sites are merged into a
current-state table, pivoted to a wide 15-minute grid, joined as-of to hourly
weather, given gap-aware lag, rolling and calendar features, labelled by point
rubrics, expanded to 48 hourly horizons for training, and turned into published
hourly forecasts with badges, summaries and alerts.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column`` builder
keyed by ``site_id``; the jobs in :mod:`gaugecast.plans` compose them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "ml"]
