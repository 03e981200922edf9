"""Column expressions shared across operators."""

from clickscope.functions.hashing import seeded_hash, uniform01
from clickscope.functions.timecols import (
    DAY_MS,
    HOUR_MS,
    floor_div,
    ms_to_date,
    ms_to_hour,
    ms_to_monday,
    ms_to_weekday,
    ms_to_timestamp,
)

__all__ = [
    "seeded_hash",
    "uniform01",
    "DAY_MS",
    "HOUR_MS",
    "floor_div",
    "ms_to_date",
    "ms_to_hour",
    "ms_to_monday",
    "ms_to_weekday",
    "ms_to_timestamp",
]
