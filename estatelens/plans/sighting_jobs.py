"""Jobs over the raw sightings: validation, normalisation, keys, market statistics and step reports.

``CRAWL_AS_OF`` is the first instant after the crawl window; recent-window
reports measure from it so they are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import asking_prices, keys, market, normalize, time_on_market as market_time, validate, windows
from estatelens.sources.store import saved
from estatelens.sources.tables import read_listing_store, read_sightings

CRAWL_AS_OF = "2026-09-29 00:00:00"

_ONE_PER_SEQ = "(SELECT DISTINCT ON (seq) * FROM sightings)"

VALIDATE_REQUIRED_SQL = f"""
SELECT seq,
  CASE WHEN external_source IS NULL THEN 'missing_external_source'
       WHEN external_url IS NULL THEN 'missing_external_url'
       WHEN fingerprint IS NULL THEN 'missing_fingerprint' END AS reject_reason,
  external_source IS NOT NULL AND external_url IS NOT NULL AND fingerprint IS NOT NULL AS accepted
FROM {_ONE_PER_SEQ}
"""

APPLY_DEFAULTS_SQL = f"""
SELECT seq, coalesce(nullif(property_type, ''), 'apartment') AS property_type,
  coalesce(nullif(deal_type, ''), 'rent') AS deal_type, coalesce(nullif(status, ''), 'ad_active') AS status,
  coalesce(nullif(country, ''), 'Romania') AS country
FROM {_ONE_PER_SEQ}
"""

CHECK_CONSTRAINTS_SQL = f"""
SELECT seq, list_filter([
    CASE WHEN price_ron < 0 THEN 'price_ron' END,
    CASE WHEN square_meters <= 0 THEN 'square_meters' END,
    CASE WHEN latitude NOT BETWEEN -90 AND 90 THEN 'latitude' END,
    CASE WHEN longitude NOT BETWEEN -180 AND 180 THEN 'longitude' END,
    CASE WHEN deal_type NOT IN ('rent', 'buy') THEN 'deal_type' END,
    CASE WHEN status NOT IN ('ad_active', 'non_active', 'rented', 'blocked', 'pending_viewing') THEN 'status' END
  ], lambda x: x IS NOT NULL) AS violations
FROM {_ONE_PER_SEQ}
"""

COERCE_COLUMNS_SQL = f"""
SELECT seq,
  CASE WHEN regexp_full_match(comfort_level, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(comfort_level AS DOUBLE)) AS INTEGER) END AS comfort_int,
  coalesce(lower(thermal_insulation) IN ('true', 'yes', '1', 'oui', 'ja'), false) AS insulated
FROM {_ONE_PER_SEQ}
"""

CONVERT_CURRENCY_SQL = f"""
SELECT seq, coalesce(price_ron, round(price_eur * 4.98, 2)) AS price_ron_filled,
  coalesce(price_eur, round(price_ron / 4.98, 2)) AS price_eur_filled,
  coalesce(price_ron, price_eur * 5) AS report_price
FROM {_ONE_PER_SEQ}
"""

ESTIMATE_BEDROOMS_SQL = f"""
SELECT seq,
  CAST(CASE WHEN room_count IS NULL OR room_count = 0 THEN NULL ELSE greatest(1, room_count - 1) END AS INTEGER)
    AS classic,
  CAST(CASE WHEN room_count IS NULL THEN NULL WHEN room_count <= 1 THEN 0 ELSE room_count - 1 END AS INTEGER)
    AS studio_aware
FROM {_ONE_PER_SEQ}
"""

ADD_FINGERPRINT_SQL = f"""
SELECT seq,
  left(external_source || '_' || CASE WHEN regexp_extract(external_id, '([0-9]+)$', 1) <> ''
       THEN regexp_extract(external_id, '([0-9]+)$', 1) ELSE right(external_id, 10) END, 64) AS fingerprint_std,
  sha256(external_source || '_' || external_id) AS sha
FROM {_ONE_PER_SEQ}
"""

CLASSIFY_DEAL_TYPES_SQL = f"""
SELECT seq,
  CASE WHEN lower(external_url) SIMILAR TO '.*(inchiri|închiri|chirie|rent).*' THEN 'rent'
       WHEN lower(external_url) SIMILAR TO '.*(vanzare|vânzare|vand|vând|cumpar|cumpăr|sale|buy).*' THEN 'buy'
       ELSE 'rent' END AS deal
FROM {_ONE_PER_SEQ}
"""

FILTER_AGE_PRICE_SQL = f"""
SELECT seq FROM {_ONE_PER_SEQ}
WHERE NOT coalesce(listing_date < DATE '2026-09-29' - INTERVAL 90 DAY, false)
  AND NOT coalesce(price_ron < 0, false)
"""

SPLIT_NEW_KNOWN_SQL = """
SELECT s.fingerprint, l.fingerprint IS NOT NULL AS known
FROM (SELECT DISTINCT fingerprint FROM sightings WHERE fingerprint IS NOT NULL) s
LEFT JOIN listing_store l ON s.fingerprint = l.fingerprint
"""

RECONCILE_FINGERPRINTS_SQL = f"""
SELECT external_source, external_id,
  list_sort(list(DISTINCT fingerprint) FILTER (WHERE fingerprint IS NOT NULL AND fingerprint <> '')) AS fingerprints,
  count(*) AS sightings
FROM {_ONE_PER_SEQ}
WHERE external_source IS NOT NULL AND external_id IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT fingerprint) FILTER (WHERE fingerprint IS NOT NULL AND fingerprint <> '') >= 2
"""

APPROX_DISTINCT_LISTINGS_SQL = """
SELECT city, count(DISTINCT fingerprint) AS distinct_listings
FROM sightings GROUP BY city
"""

COUNT_PRICE_DECREASES_SQL = f"""
WITH s AS (
  SELECT external_id, observed_at, seq, coalesce(price_ron, price_eur * 5) AS p FROM {_ONE_PER_SEQ}
  WHERE observed_at > TIMESTAMPTZ '2026-09-29 00:00:00+00' - INTERVAL 2 MONTH AND external_id IS NOT NULL
)
SELECT count(*) AS decreases FROM (
  SELECT p, lag(p) OVER (PARTITION BY external_id ORDER BY observed_at, seq) AS prev FROM s
) WHERE p < prev
"""

TOP_STEP_DROPS_SQL = f"""
WITH s AS (
  SELECT external_url, observed_at, seq, price_ron, title, address FROM {_ONE_PER_SEQ}
  WHERE observed_at > TIMESTAMPTZ '2026-09-29 00:00:00+00' - INTERVAL 2 MONTH AND external_url IS NOT NULL
), st AS (
  SELECT *, lag(price_ron) OVER (PARTITION BY external_url ORDER BY observed_at, seq) AS prev FROM s
), g AS (
  SELECT external_url, max(title) AS title, max(address) AS address,
    max(prev) FILTER (WHERE price_ron < prev) AS old_price, min(price_ron) FILTER (WHERE price_ron < prev) AS new_price
  FROM st GROUP BY external_url
)
SELECT external_url, title, address, old_price, new_price, old_price - new_price AS drop_amount,
  round((old_price - new_price) / nullif(old_price, 0) * 100, 2) AS drop_percentage
FROM g WHERE old_price IS NOT NULL
ORDER BY drop_percentage DESC NULLS LAST, external_url
LIMIT 100
"""

FIRST_VS_LATEST_DROPS_SQL = f"""
WITH s AS (
  SELECT external_id, observed_at, seq, title, city, coalesce(price_ron, price_eur * 5) AS p FROM {_ONE_PER_SEQ}
  WHERE observed_at > TIMESTAMPTZ '2026-09-29 00:00:00+00' - INTERVAL 2 MONTH AND external_id IS NOT NULL
), g AS (
  SELECT external_id,
    arg_max({{'p': p, 'at': observed_at, 'title': title, 'city': city}}, (epoch_us(observed_at), seq)) AS l,
    arg_min({{'p': p, 'at': observed_at}}, (epoch_us(observed_at), seq)) AS e
  FROM s GROUP BY external_id
)
SELECT external_id, l.title AS title, l.city AS city, e.p AS old_price, l.p AS new_price,
  e.p - l.p AS drop_amount, round((e.p - l.p) / e.p * 100, 2) AS drop_percentage,
  e.at AS first_seen, l.at AS last_seen
FROM g WHERE e.at < l.at AND e.p > l.p
ORDER BY drop_amount DESC, external_id
LIMIT 100
"""


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the first missing required field of each sighting; empty strings pass."""
    return validate.validate_required(_one_per_seq(spark, tables_dir))


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default type, deal, status and country when null or empty; other values are kept."""
    return validate.apply_defaults(_one_per_seq(spark, tables_dir))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constraints each sighting breaks, in a fixed order; empty when none."""
    return validate.check_constraints(_one_per_seq(spark, tables_dir))


def validate_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required fields, defaults and constraints on every sighting: seq, reason, violations, accepted.

    The whole rows are kept in two parts: ``accepted=true`` with defaults applied, and ``accepted=false``, the quarantine.
    """
    checked = validate.validate_sightings(_one_per_seq(spark, tables_dir))
    return saved(checked, "validated_sightings", tables_dir, "accepted").select("seq", "reject_reason", "violations", "accepted")


def coerce_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comfort level to an integer and thermal insulation to a flag."""
    return normalize.coerce_columns(_one_per_seq(spark, tables_dir))


def convert_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the missing currency at ``rate``; report price in RON equivalent at ``report_rate``."""
    return normalize.convert_currency(_one_per_seq(spark, tables_dir))


def estimate_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bedroom estimate from the room count, by the classic rule and the studio-aware rule."""
    return normalize.estimate_bedrooms(_one_per_seq(spark, tables_dir))


def add_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default numeric-suffix listing key, equal for every spider's rows of one listing."""
    return normalize.add_fingerprint(_one_per_seq(spark, tables_dir))


def classify_deal_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale or rent of each sighting, read from the words of its listing URL."""
    return normalize.classify_deal_types(_one_per_seq(spark, tables_dir))


def standardize_property_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text property type of each sighting mapped to one of the standard classes."""
    return normalize.standardize_property_types(_one_per_seq(spark, tables_dir))


def filter_age_price(spark: SparkSession, tables_dir: str, as_of: str = CRAWL_AS_OF) -> DataFrame:
    """Drop sightings listed before ``as_of`` minus the age limit or priced outside the range."""
    return validate.filter_age_price(_one_per_seq(spark, tables_dir), as_of).select("seq")


def split_new_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-null sighted fingerprint, flagged ``known`` when the store has it."""
    return keys.split_new_known(read_sightings(spark, tables_dir), read_listing_store(spark, tables_dir))


def reconcile_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portal listings that carry two or more distinct fingerprints, with their sighting count."""
    return keys.reconcile_fingerprints(read_sightings(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile RON asking price per city and deal type."""
    return market.approx_price_quantiles(read_sightings(spark, tables_dir))


def approx_distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null fingerprints per city (null city is a group)."""
    return market.approx_distinct_listings(read_sightings(spark, tables_dir))


def count_price_decreases(spark: SparkSession, tables_dir: str, as_of: str = CRAWL_AS_OF) -> DataFrame:
    """Steps within the window where a listing's RON-equivalent price fell (a null is not skipped)."""
    return windows.count_price_decreases(read_sightings(spark, tables_dir), as_of)


def top_step_drops(spark: SparkSession, tables_dir: str, as_of: str = CRAWL_AS_OF) -> DataFrame:
    """Per URL with a falling RON step: highest earlier price against lowest later price; top k by percent."""
    return windows.top_step_drops(read_sightings(spark, tables_dir), as_of)


def first_vs_latest_drops(spark: SparkSession, tables_dir: str, as_of: str = CRAWL_AS_OF) -> DataFrame:
    """Per id, the latest sighting against the earliest strictly older one; falls only, top k by amount."""
    return windows.first_vs_latest_drops(read_sightings(spark, tables_dir), as_of)


def _one_per_seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings with copies (rows equal in ``seq``) removed."""
    return read_sightings(spark, tables_dir).dropDuplicates(["seq"])


# Every listing in every week, as the definition has it; the job itself keeps only weeks with a new price.
ASKING_PRICE_INDEX_SQL = """
WITH seen AS (
  SELECT external_source AS s, external_id AS i, observed_at, seq, city, deal_type, price_ron, price_eur
  FROM sightings WHERE external_source IS NOT NULL
),
listing AS (
  SELECT s, i, bool_or(coalesce(price_ron > 0, false)) AS in_ron,
         arg_max(lower(trim(city)), (observed_at, seq)) FILTER (WHERE trim(city) <> '') AS city,
         arg_max(deal_type, (observed_at, seq)) FILTER (WHERE trim(deal_type) <> '') AS deal_type
  FROM seen GROUP BY s, i
),
prices AS (
  SELECT s, i, observed_at, seq, CASE WHEN in_ron THEN price_ron ELSE price_eur END AS price FROM seen JOIN listing USING (s, i)
),
weeks AS (
  SELECT unnest(generate_series(min(date_trunc('week', observed_at)), max(date_trunc('week', observed_at)), INTERVAL 7 DAY)) AS week FROM sightings
),
weekly AS (
  SELECT s, i, week, arg_max(price, (observed_at, seq)) AS price
  FROM prices JOIN weeks ON observed_at < week + INTERVAL 7 DAY WHERE price > 0 GROUP BY s, i, week
),
moves AS (SELECT *, ln(price / lag(price) OVER (PARTITION BY s, i ORDER BY week)) AS move FROM weekly),
changes AS (
  SELECT city, deal_type, week, count(*) AS listings, coalesce(avg(move), 0) AS log_change
  FROM moves JOIN listing USING (s, i) GROUP BY city, deal_type, week
)
SELECT city, deal_type, week::DATE AS week_start, listings, exp(log_change) AS change,
       100 * exp(sum(log_change) OVER (PARTITION BY city, deal_type ORDER BY week)) AS index_value
FROM changes
"""


def asking_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly index of asking prices per city and deal type, from price moves of the same listings only."""
    return asking_prices.asking_price_index(read_sightings(spark, tables_dir))


TIME_ON_MARKET_SQL = """
WITH seen AS (
  SELECT external_source AS s, external_id AS i, (epoch_us(observed_at), seq) AS o, observed_at, city, deal_type,
         status IN ('ad_active', 'pending_viewing') AS offered, status IN ('rented', 'non_active') AS gone
  FROM sightings WHERE external_source IS NOT NULL AND external_id IS NOT NULL
),
offers AS (
  SELECT s, i, min(observed_at) FILTER (WHERE offered) AS start, max(observed_at) FILTER (WHERE offered) AS last_offer,
         max(o) FILTER (WHERE offered) AS last_o,
         arg_max(lower(trim(city)), o) FILTER (WHERE trim(city) <> '') AS city,
         arg_max(deal_type, o) FILTER (WHERE trim(deal_type) <> '') AS deal_type
  FROM seen GROUP BY s, i
),
ends AS (SELECT s, i, min(observed_at) AS gone_at FROM seen JOIN offers USING (s, i) WHERE gone AND o > last_o GROUP BY s, i),
spells AS (
  SELECT city, deal_type, gone_at IS NOT NULL AS ended,
         CAST((epoch_us(coalesce(gone_at, last_offer)) - epoch_us(start)) // 86400000000 AS INTEGER) AS days
  FROM offers LEFT JOIN ends USING (s, i) WHERE start IS NOT NULL
),
per_day AS (
  SELECT d.city, d.deal_type, d.days, count(*) AS at_risk, count(*) FILTER (WHERE l.ended AND l.days = d.days) AS ended
  FROM (SELECT DISTINCT city, deal_type, days FROM spells WHERE ended) d
  JOIN spells l ON l.city IS NOT DISTINCT FROM d.city AND l.deal_type IS NOT DISTINCT FROM d.deal_type AND l.days >= d.days
  GROUP BY d.city, d.deal_type, d.days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY city, deal_type ORDER BY days) AS still_listed FROM per_day
"""


def time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days listings stay on offer per city and deal type, and which share is still listed after them."""
    return market_time.time_on_market(read_sightings(spark, tables_dir))
