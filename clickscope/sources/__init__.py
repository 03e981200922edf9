"""Readers for the shop's tables and writers for job outputs."""

from clickscope.sources.events import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    REQUIRED_EVENT_COLUMNS,
    read_category_tree,
    read_events,
    read_item_properties,
)

__all__ = [
    "EVENT_COLUMNS",
    "EVENT_SCHEMA",
    "REQUIRED_EVENT_COLUMNS",
    "read_category_tree",
    "read_events",
    "read_item_properties",
]
