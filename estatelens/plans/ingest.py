"""End-to-end jobs: captured pages to validated sightings, listing refresh, and the daily run ingest.

Writes go under the session's checkpoint folder (``state_dir``) as versioned
Parquet: a rerun of the same step writes a new version of its own output, and
readers take the newest complete one. So every job can be restarted after a
stop without duplicating rows or disturbing readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions.text import last_path_segment, strip_unicode
from estatelens.operators import extract as ex
from estatelens.operators import listings as lst
from estatelens.operators import normalize as norm
from estatelens.operators import page_items as items
from estatelens.operators import merge_history
from estatelens.operators import runs, tracking, validate
from estatelens.operators import status as st
from estatelens.operators.discover import url_external_id
from estatelens.operators.pipeline import Stage, funnel, run_pipeline, stage_counts
from estatelens.session import even_tasks
from estatelens.sources import store
from estatelens.sources.buckets import BucketedTable
from estatelens.sources.pages import with_profile
from estatelens.sources.tables import read_listing_store, read_sightings, read_table

SOURCE = "casalist"

# What is known of a page without reading its HTML.
PAGE_COLUMNS = ["url", "fetched_at", "job_id", "profile", "external_id", "response_status", "type_hint"]


def _slug_type(url: Column) -> Column:
    """Property-type hint from the URL slug: the words before '-de-'."""
    slug = last_path_segment(url)
    return F.regexp_replace(F.regexp_extract(slug, r"^(.*?)-de-", 1), "-", " ")


def sightings_from_pages(pages: DataFrame, jobs: DataFrame, source: str = SOURCE) -> DataFrame:
    """Captured pages to typed sightings, each with the ``stage`` and ``reason`` that stopped it, if any.

    Stages: ``gate`` (bad status, challenge, too short), ``parse`` (HTML that can't be read to its end), ``required``
    fields, and table ``constraints`` after defaults.  A page that the first two stop has no values of a listing.
    ``violations`` lists all constraints that a sighting breaks.
    """
    known = items.native_status_columns(with_profile(pages, jobs)).withColumns(
        {"external_id": last_path_segment(F.col("url")), "type_hint": _slug_type(F.col("url"))}
    )
    return run_pipeline(
        known,
        [
            Stage("gate", st.gate_reason()),
            Stage("parse", F.col("parse_error"), _read_pages),
            Stage("required", validate.reject_reason(), lambda read: _typed(read, source)),
            Stage("constraints", F.get(F.col("violations"), 0), _with_violations),
        ],
    ).withColumn("accepted", F.col("stage").isNull())


def _with_violations(sightings: DataFrame) -> DataFrame:
    columns = sightings.select(*schemas.SIGHTINGS.fieldNames())
    return validate.with_defaults(sightings).withColumn("violations", validate.broken_constraints(columns))


def _read_pages(pages: DataFrame) -> DataFrame:
    """Every page item of the pages that passed the gate; the HTML of the others isn't read."""
    html = F.when(F.col("stage").isNull(), F.col("html"))
    pages = pages.withColumn("html", html)
    pages = pages.withColumns({"ld": ex.json_ld(F.col("html")), "embedded": ex.embedded_price(F.col("html"))})
    read = ex.extract_fields(pages, items.PAGE_ITEM_FIELDS, keep=[*PAGE_COLUMNS, "ld", "embedded", "stage", "reason"])
    whole = F.col("parse_error").isNull()
    return read.withColumns({c: F.when(whole, F.col(c)) for c in ["ld", "embedded"]})


def _typed(parsed: DataFrame, source: str) -> DataFrame:
    """Parsed page items as sightings."""
    # Build the shared intermediate values once per page in their own projection.
    fields = parsed.withColumns(
        {
            "_spec": items.spec_map(),
            "_items": ex.clean_values(F.col("features")),
            "_type_hint": F.nullif(F.col("type_hint"), F.lit("")),
            "_type_text": norm.type_text(F.nullif(F.col("type_hint"), F.lit(""))),
            "_price": items.resolve_price(),
        }
    )

    dates_text = F.get(F.col("dates_text"), 0)
    parts: dict[str, Column] = {
        **items.spec_columns(F.col("_spec")),
        **{f"_l_{k}": v for k, v in items.labelled_columns(F.col("_items")).items()},
        **items.amenity_columns(F.col("_items")),
        **items.location_columns(),
        "_status": items.status_columns()["status"],
        "_amount": F.col("_price.amount"),
        "currency": F.col("_price.currency"),
        "_updated": _update_date(),
        "external_source": F.lit(source),
        "external_id": F.coalesce(url_external_id(F.col("url")), F.col("external_id")),
        "external_url": F.col("url"),
        "fingerprint": norm.numeric_suffix_key(F.lit(source), F.col("external_id")),
        "title": items.page_title(),
        "description": items.page_description(),
        "property_type": norm.class_of_type_text(F.col("_type_text"), F.col("_type_hint")),
        "deal_type": ex.url_deal_type(F.col("url")),
        "listing_date": ex.parse_numeric_date(F.regexp_extract(dates_text, r"Publicat:\s*([0-9.]+)", 1)),
        "available_date": F.when(
            F.lower(dates_text).contains("disponibil: imediat"), F.to_date("fetched_at")
        ).otherwise(ex.parse_numeric_date(F.regexp_extract(dates_text, r"Disponibil:\s*([0-9.]+)", 1))),
        "photo_count": F.nullif(F.size("photos"), F.lit(0)).cast("int"),
        "agency": F.nullif(strip_unicode(F.get(F.col("agency"), 0)), F.lit("")),
        "observed_at": F.col("fetched_at"),
    }
    # One projection over the parsed pages: no joins, no second parse.
    staged = fields.select("seq", "job_id", *[v.alias(f"_p_{k}") for k, v in parts.items()], "profile", "stage", "reason")
    return staged.select(*_sighting_columns(), "profile", "stage", "reason")


def _update_date() -> Column:
    """The 'Actualizat la' date of a page (day, Romanian month name, year)."""
    text = F.get(F.col("update_text"), 0)
    pattern = ex.DAY_MONTH_YEAR
    found = F.coalesce(text.rlike(pattern), F.lit(False))
    day = F.regexp_extract(text, pattern, 1).try_cast("int")
    month = ex.month_number(F.lower(F.regexp_extract(text, pattern, 2)))
    year = F.regexp_extract(text, pattern, 3).try_cast("int")
    return F.when(found, F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"))


def _sighting_columns() -> list[Column]:
    """Every sightings column from the staged page parts (spec table first, then labelled features)."""

    def p(column: str) -> Column:
        return F.col(f"_p_{column}")

    derived = {
        "price_ron": F.when(p("currency") != "EUR", p("_amount")),
        "price_eur": F.when(p("currency") == "EUR", p("_amount")),
        "status": p("_status"),
        "country": F.lit("Romania"),
        "last_updated": p("_updated"),
        "bedrooms": norm.bedrooms_studio_aware(F.coalesce(p("room_count"), p("_l_room_count"))),
        "seq": F.col("seq"),
        "job_id": F.col("job_id"),
    }
    for column in ["square_meters", "room_count", "floor", "year_built", "bathrooms", "comfort_level", "partitioning"]:
        derived[column] = F.coalesce(p(column), p(f"_l_{column}"))
    for column in ["balcony_count", "parking_spaces"]:
        derived[column] = F.coalesce(p(f"_l_{column}"), p(column))
    staged = {
        "external_source", "external_id", "external_url", "fingerprint", "title", "description", "property_type",
        "deal_type", "currency", "listing_date", "available_date", "photo_count", "agency", "observed_at",
        "address", "city", "county", "state", "neighborhood", "zip_code", "latitude", "longitude",
        "lot_size", "total_floors", "utilities_cost", "construction_type", "thermal_insulation",
        "orientation", "energy_certificate", "heating_type", "furnished",
        *items.AMENITIES,
    }
    out = []
    for field in schemas.SIGHTINGS.fields:
        if field.name in derived:
            expr = derived[field.name]
        elif field.name in staged:
            expr = p(field.name)
        else:
            expr = F.lit(None)
        out.append(expr.cast(field.dataType).alias(field.name))
    return out


def store_sightings(traced: DataFrame, work: str, part: str) -> DataFrame:
    """Keep what a run of the ingest stages gave and return it as stored.

    Accepted sightings are added to ``observations``, stopped pages with their stage and reason to ``quarantine``, and the
    counts per run and stage to ``stage_counts``.  Each ``part`` (one input, such as a run) has its own versions there.
    """
    # Written once: the page parse is the dear part, and three tables come from it.
    traced = traced.sparkSession.read.schema(traced.schema).parquet(store.write_next(traced, f"{work}/traced/{part}"))
    accepted = traced.where("accepted").select(*schemas.SIGHTINGS.fieldNames())
    store.write_next(accepted, f"{work}/observations/{part}")
    store.write_next(traced.where("not accepted").drop("accepted"), f"{work}/quarantine/{part}")
    store.write_next(stage_counts(traced, "job_id"), f"{work}/stage_counts/{part}")
    return traced


def pages_to_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings read from every captured page, with the stage and reason that stopped a page; the accepted ones are stored."""
    pages, jobs = read_table(spark, tables_dir, "captured_pages"), read_table(spark, tables_dir, "scrape_jobs")
    work = store.state_dir(spark, "pages_to_sightings", tables_dir)
    return store_sightings(sightings_from_pages(pages, jobs), work, "all")


def trace_page_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured page, the ingest stage that stopped it and why, beside the values that its constraints judge."""
    columns = ["seq", "fingerprint", "price_ron", "square_meters", "latitude", "longitude", "stage", "reason"]
    return pages_to_sightings(spark, tables_dir).select(*columns)


def ingest_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run, how captured pages fare through the ingest stages: stopped at which stage, or accepted."""
    pages, jobs = read_table(spark, tables_dir, "captured_pages"), read_table(spark, tables_dir, "scrape_jobs")
    return funnel(sightings_from_pages(pages, jobs))


def refresh(listings: DataFrame, sightings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The merged listing snapshot and both change logs for a set of sightings. Listings without a sighting stay as they are."""
    listings = lst.evolve_schema(listings)
    return (
        lst.merge_batch(listings, listings, sightings, sightings),
        tracking.price_change_log(sightings),
        tracking.field_change_log(sightings),
    )


def accepted_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sightings that pass validation, with defaults applied; only these may change a listing."""
    accepted, _ = validate.split_validated(validate.validate_sightings(read_sightings(spark, tables_dir)))
    return accepted.select(*schemas.SIGHTINGS.fieldNames())


def refresh_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all sightings into the stored listings and write the snapshot and both change logs.

    Outputs are new versions under the job's state folder; the written snapshot is returned.
    """
    work = store.state_dir(spark, "refresh_listings", tables_dir)
    with even_tasks(spark, read_sightings(spark, tables_dir).count()):
        # Written once: the merge and both logs read the sightings several times.
        path = store.write_next(accepted_sightings(spark, tables_dir), f"{work}/accepted")
        sightings = spark.read.schema(schemas.SIGHTINGS).parquet(path)
        snapshot, price_log, field_log = refresh(read_listing_store(spark, tables_dir), sightings)
        store.write_next(price_log, f"{work}/price_changes")
        store.write_next(field_log, f"{work}/field_changes")
        path = store.write_next(snapshot, f"{work}/listings")
    return spark.read.schema(schemas.LISTING_STORE).parquet(path)


def merge_into(table: BucketedTable, base: str, sightings: DataFrame, batch: DataFrame) -> None:
    """Merge a further ``batch`` of sightings into the stored listings; only the buckets of its listings are read and written.

    ``base`` is the table's version from before any sighting, ``sightings`` all sightings so far, the batch included.
    """
    touched = table.touched(batch.select("fingerprint"))
    if touched:
        so_far = sightings.where(table.bucket().isin(touched))
        table.replace(lst.merge_batch(table.read(touched), table.read(touched, base), so_far, batch), touched)


def upsert_listings(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Merge sightings batch after batch (by arrival order) into the stored listings.

    Each batch works on the buckets of the listings it touches and merges those listings again from all their
    sightings so far, so a sighting that arrives late changes what it would have changed on time.
    """
    work = store.state_dir(spark, "upsert_listings", tables_dir)
    with even_tasks(spark, read_sightings(spark, tables_dir).count()):
        # Written once: every batch reads the sightings so far.
        path = store.write_next(accepted_sightings(spark, tables_dir), f"{work}/accepted")
        sightings = spark.read.schema(schemas.SIGHTINGS).parquet(path)
        table = BucketedTable(spark, f"{work}/listings", schemas.LISTING_STORE)
        base = table.replace(lst.evolve_schema(read_listing_store(spark, tables_dir)))
        bounds = sightings.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        lo, hi = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
        step = max(1, (hi - lo) // batches + 1)
        for i in range(batches):
            so_far = sightings.filter(F.col("seq") < lo + (i + 1) * step)
            merge_into(table, base, so_far, so_far.filter(F.col("seq") >= lo + i * step))
    return table.read()


def listing_merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing and crawl run, the run (by rank) in which each tracked column last changed."""
    return merge_history.last_changes(
        read_listing_store(spark, tables_dir), accepted_sightings(spark, tables_dir), read_table(spark, tables_dir, "scrape_jobs")
    )


def latest_run(jobs: DataFrame) -> str | None:
    row = jobs.orderBy(F.col("started_at").desc(), F.col("job_id").desc()).select("job_id").first()
    return None if row is None else row["job_id"]


def crawl_run_ingest(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    """Daily entry point for one crawl run (the latest by default).

    1. its pages become validated sightings, appended to the observation log
       under ``job_id=<run>`` (accepted) and the quarantine (rejected);
    2. the listings it saw are merged again, from the stored table and all their
       accepted sightings logged so far; the buckets of other listings stay untouched;
    3. the run's price changes, its job-ledger row and its run-metrics row are written.
    Each step writes a new version of its own run's output, so the job can be rerun.
    Returns the run's ledger and metrics as one row.
    """
    jobs = read_table(spark, tables_dir, "scrape_jobs")
    job_id = job_id or latest_run(jobs)
    work = store.state_dir(spark, "crawl_run_ingest", tables_dir)
    run_jobs = jobs.filter(F.col("job_id") == job_id)
    pages = read_table(spark, tables_dir, "captured_pages").filter(F.col("job_id") == job_id)
    validated = store_sightings(sightings_from_pages(pages, jobs), work, f"job_id={job_id}")
    logged = [store.latest_version(spark, f"{work}/observations/{run}") for run in store.list_children(spark, f"{work}/observations")]
    observations = spark.read.schema(schemas.SIGHTINGS).parquet(*[path for path in logged if path])
    run_sightings = observations.filter(F.col("job_id") == job_id)
    table = BucketedTable(spark, f"{work}/listing_table", schemas.LISTING_STORE)
    # The stored table as it was before the first run that this job took in.
    *_, base = [None, *store.versions(spark, f"{table.path}/manifest")]
    base = base or table.replace(lst.evolve_schema(read_listing_store(spark, tables_dir)))
    with even_tasks(spark, observations.count()):
        merge_into(table, base, observations, run_sightings)
    seen = observations.join(run_sightings.select("fingerprint").distinct(), "fingerprint", "left_semi")
    price_log = tracking.price_change_log(seen).filter(F.col("job_id") == job_id)
    price_log = spark.read.schema(price_log.schema).parquet(store.write_next(price_log, f"{work}/price_changes/job_id={job_id}"))
    fetches = read_table(spark, tables_dir, "fetch_log").filter(F.col("job_id") == job_id)
    ledger = runs.job_ledger(run_jobs, validated, price_log)
    metrics = runs.run_metrics(run_jobs, fetches, run_sightings)
    store.write_next(ledger, f"{work}/job_ledger/job_id={job_id}")
    store.write_next(metrics, f"{work}/run_metrics/job_id={job_id}")
    return ledger.join(metrics.drop("spider_name", "run_date"), "job_id")
