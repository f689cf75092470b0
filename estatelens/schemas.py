"""Explicit schemas of every dataset the library reads or writes.

Nothing is inferred: each table is read with its declared ``StructType`` so
that a drifting file fails loudly instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "array<string>": ArrayType(StringType()),
}


def _struct(spec: str) -> StructType:
    """Build a StructType from ``"name type, name type"`` text (flat columns only)."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _SIMPLE[kind]))
    return StructType(fields)


# The columns a sighting and a stored listing share, in table order.
LISTING_CORE_DDL = (
    "fingerprint string, external_source string, external_id string, external_url string, "
    "title string, description string, property_type string, deal_type string, status string, "
    "bedrooms int, bathrooms int, square_meters int, year_built int, room_count int, floor int, "
    "total_floors int, lot_size double, country string, state string, county string, city string, "
    "neighborhood string, address string, zip_code string, latitude double, longitude double, "
    "price_ron double, price_eur double, currency string, utilities_cost int, maintenance_cost int, "
    "construction_type string, thermal_insulation string, cadastral_number string, heating_type string, "
    "comfort_level string, partitioning string, orientation string, energy_certificate string, "
    "furnished string, has_balcony boolean, has_terrace boolean, has_garden boolean, has_garage boolean, "
    "has_basement boolean, has_attic boolean, has_air_conditioning boolean, has_elevator boolean, "
    "kitchen_equipped boolean, balcony_count int, parking_spaces int, available_date date, "
    "listing_date date, last_updated date"
)

HISTORY_ENTRY = StructType(
    [
        StructField("date", TimestampType()),
        StructField("ron", DoubleType()),
        StructField("eur", DoubleType()),
    ]
)
PRICE_HISTORY = ArrayType(HISTORY_ENTRY)

# The eleven price-tracking columns, with the type they have in the store.
TRACKING_DDL = (
    "price_history string, previous_price_ron double, previous_price_eur double, "
    "price_change_ron double, price_change_eur double, price_change_percentage double, "
    "highest_price_ron double, lowest_price_ron double, price_last_changed timestamp, "
    "price_change_count int, price_drop_alert boolean"
)

SIGHTINGS = _struct(
    LISTING_CORE_DDL
    + ", job_id string, observed_at timestamp, seq bigint, photo_count int, agency string"
)

LISTING_STORE = _struct(
    "id bigint, owner_id int, "
    + LISTING_CORE_DDL
    + ", created_at timestamp, updated_at timestamp, job_id string, "
    + TRACKING_DDL
)

CAPTURED_PAGES = _struct(
    "url string, request_url string, http_status int, redirect_urls array<string>, html string, "
    "fetched_at timestamp, seq bigint, job_id string"
)

SITEMAP_DOCS = _struct("url string, xml string, fetched_at timestamp")

FETCH_LOG = _struct(
    "job_id string, ts timestamp, seq bigint, url string, route string, http_status int, "
    "latency_s double, error_type string"
)

GEOCACHE = _struct("cache_key string, latitude double, longitude double")

GEOCODER_REPLIES = _struct("cache_key string, fetched_at timestamp, body string")

SCRAPE_JOBS = _struct(
    "job_id string, scraper_name string, started_at timestamp, ended_at timestamp, total_listings bigint"
)

TASK_RUNS = _struct(
    "task_ref string, status string, started_at timestamp, stopped_at timestamp, "
    "stopped_reason string, cpu string, memory string"
)

LOG_LINES = _struct("stream string, ts timestamp, seq bigint, message string")

PRICE_CHANGES = _struct(
    "seq bigint, fingerprint string, old_price_ron double, new_price_ron double, old_price_eur double, "
    "new_price_eur double, price_change_ron double, price_change_eur double, change_percentage double, "
    "changed_at timestamp, job_id string"
)

FIELD_CHANGES = StructType(
    [
        StructField("seq", LongType()),
        StructField("fingerprint", StringType()),
        StructField(
            "changes",
            MapType(
                StringType(),
                StructType([StructField("old", StringType()), StructField("new", StringType())]),
            ),
        ),
        StructField("change_count", IntegerType()),
        StructField("changed_at", TimestampType()),
        StructField("job_id", StringType()),
    ]
)

RUN_METRICS = _struct(
    "job_id string, spider_name string, run_date timestamp, requests bigint, responses bigint, "
    "total_errors bigint, items_scraped bigint, elapsed_seconds double, items_per_second double, "
    "success_rate double, avg_response_ms double, active_percentage double, metrics_json string"
)

TABLES = {
    "sightings": SIGHTINGS,
    "listing_store": LISTING_STORE,
    "captured_pages": CAPTURED_PAGES,
    "sitemap_docs": SITEMAP_DOCS,
    "fetch_log": FETCH_LOG,
    "geocache": GEOCACHE,
    "geocoder_replies": GEOCODER_REPLIES,
    "scrape_jobs": SCRAPE_JOBS,
    "task_runs": TASK_RUNS,
    "log_lines": LOG_LINES,
}
