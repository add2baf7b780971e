"""Explicit schemas for all input tables. Schema inference is never used.

Timestamps are timezone-naive UTC, and ``run_date`` is the local date of a daily run.
"""

from __future__ import annotations

from collections.abc import Mapping

LOCAL_TIME_ZONE = "America/Bogota"
# Delivery channels for links.
DIGEST, ALERT = "digest", "alert"
LOT_KEY = ("run_date", "link")

# Fields of a scraped listing. All are strings, regardless of their content.
RAW_FIELDS = (
    "link",
    "title",
    "precio",
    "habitaciones",
    "banos",
    "area",
    "estrato",
    "administracion",
    "antiguedad",
    "ubicacion",
    "parqueaderos",
    "piso",
    "ascensor",
    "exterior",
    "vista",
)

_RESPONSE_COLUMNS = {
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "html": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "crawls": {
        "crawl_id": "bigint",
        "run_date": "date",
        "started_at": "timestamp_ntz",
        "start_url": "string",
    },
    "result_pages": {
        "fetch_id": "bigint",
        "crawl_id": "bigint",
        "page_no": "int",
        **_RESPONSE_COLUMNS,
    },
    "detail_pages": {
        "fetch_id": "bigint",
        "crawl_id": "bigint",
        "url": "string",
        **_RESPONSE_COLUMNS,
    },
    "zone_pages": {
        "fetch_id": "bigint",
        "run_date": "date",
        "url": "string",
        **_RESPONSE_COLUMNS,
    },
    "raw_listings": {
        "row_id": "bigint",
        "run_date": "date",
        "portal": "int",
        "scraped_at": "timestamp_ntz",
        **dict.fromkeys(RAW_FIELDS, "string"),
    },
    "listings": {
        "run_date": "date",
        "link": "string",
        "title": "string",
        "precio": "bigint",
        "habitaciones": "int",
        "banos": "int",
        "area_m2": "double",
        "estrato": "int",
        "administracion": "bigint",
        "parqueaderos": "int",
        "antiguedad": "string",
        "ubicacion": "string",
        "ascensor": "string",
        "exterior": "string",
        "vista": "string",
        "piso": "int",
        "valor_m2": "double",
    },
    "analysis_settings": {
        "setting_id": "bigint",
        "max_price": "bigint",
        "localities": "string",
        "min_discount": "double",
        "min_score": "int",
    },
    "sent_links": {
        "seq": "bigint",
        "channel": "string",
        "link": "string",
        "sent_on": "date",
    },
    "subscribers": {"list_pos": "bigint", "chat_id": "bigint"},
    "send_log": {
        "attempt_id": "bigint",
        "run_date": "date",
        "chat_id": "bigint",
        "message_no": "int",
        "attempted_at": "timestamp_ntz",
        "http_status": "int",
        "error_text": "string",
    },
    "bot_updates": {
        "receipt_id": "bigint",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
    "state_files": {
        "file_id": "bigint",
        "store_id": "bigint",
        "file_kind": "string",
        "saved_at": "timestamp_ntz",
        "json_text": "string",
    },
}

# Schema of the seller signal table, which is passed to a job by path. ``place`` is the sort order.
PHRASE_COLUMNS = {"place": "bigint", "phrase": "string", "weight": "int"}

# Listings can also come from external exports, in which only these columns are required.
REQUIRED_COLUMNS = {
    "raw_listings": ("link", "precio", "habitaciones", "banos", "area"),
    "listings": ("link", "title", "precio", "area_m2", "valor_m2"),
}
# State tables that do not exist before the first run. They are treated as empty when missing.
OPTIONAL_TABLES = ("sent_links", "subscribers", "send_log")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
