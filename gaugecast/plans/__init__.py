"""Jobs of the pipeline, each a function of ``(spark, data_dir, ...)``.

Some jobs have a reference statement in SQL beside them (``<job>.sql``),
written independently of the Spark code over the landed tables as views.
"""

from __future__ import annotations

from importlib import resources

REFERENCE_SQL = [
    "pivot_readings",
    "duplicate_cells",
    "late_arrivals",
    "station_catalog",
    "exact_time_lag",
    "rolling_temp",
    "label_sites",
    "encode_condition",
    "horizon_dataset",
    "accuracy",
    "time_split",
    "balanced_weights",
    "confusion_matrix",
    "accuracy_by_horizon",
    "macro_f1",
    "class_balance",
    "validate_readings",
    "season",
    "time_of_day",
]


def reference_sql(name: str) -> str:
    """The SQL text that states what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
