"""Raw sources and the table store."""

from jobmediator.sources.raw import (
    EVENT_EXPORT_HEADERS,
    STATION_TRAFFIC_HEADERS,
    read_event_export_csv,
    read_offer_pages_json,
    read_offers_flat_json,
    read_source,
    read_station_traffic_csv,
    table_path,
)
from jobmediator.sources.store import TEXT_CODEC, checkpoint_root, materialize, new_run_dir, read_table, write_table

__all__ = [
    "TEXT_CODEC",
    "EVENT_EXPORT_HEADERS",
    "STATION_TRAFFIC_HEADERS",
    "checkpoint_root",
    "materialize",
    "new_run_dir",
    "read_event_export_csv",
    "read_offer_pages_json",
    "read_offers_flat_json",
    "read_source",
    "read_station_traffic_csv",
    "read_table",
    "table_path",
    "write_table",
]
