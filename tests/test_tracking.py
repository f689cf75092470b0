"""Price tracking against a plain sequential model, and the hand-worked edge cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.operators import tracking
from estatelens.operators.listings import upsert_listings
from estatelens.operators.reports import trend_label
from estatelens.operators.sequence import Prior, with_prior

T0 = datetime(2026, 6, 1)
ROW_FIELDS = ["fingerprint", "observed_at", "seq", "price_ron", "price_eur", "job_id"]


def sightings_frame(spark, rows):
    """Rows of (fingerprint, observed_at, seq, price_ron, price_eur) as a full sightings frame."""
    small = spark.createDataFrame(
        [(*r, "job") for r in rows],
        "fingerprint string, observed_at timestamp, seq bigint, price_ron double, price_eur double, job_id string",
    )
    missing = [f for f in schemas.SIGHTINGS.fields if f.name not in ROW_FIELDS]
    return small.select(*ROW_FIELDS, *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]).select(
        *schemas.SIGHTINGS.fieldNames()
    )


def is_set(v):
    return v is not None and v != 0


def sequential_model(rows):
    """The tracking rules applied one sighting at a time, as a listing store would."""
    out = {}
    for fp in sorted({r[0] for r in rows if r[0] is not None}):
        seen = sorted({r[2]: r for r in rows if r[0] == fp}.values(), key=lambda r: (r[1], r[2]))
        first = seen[0]
        st = dict(count=0, pct=None, prev_ron=None, prev_eur=None, chg_ron=None, chg_eur=None,
                  high=first[3], low=first[3], last=None, alert=False, history=[])
        old_ron = first[3]
        old_eur = first[4]
        for _, at, _, ron, eur in seen[1:]:
            if is_set(old_ron) and is_set(ron) and ron != old_ron:
                pct = (ron - old_ron) / old_ron * 100
                st.update(count=st["count"] + 1, pct=pct, prev_ron=old_ron, prev_eur=old_eur, chg_ron=ron - old_ron,
                          last=at, alert=pct <= -5)
                st["high"] = ron if st["high"] is None else max(st["high"], ron)
                st["low"] = ron if st["low"] is None else min(st["low"], ron)
                st["history"].append((at, old_ron or None, old_eur or None))
            elif is_set(old_eur) and is_set(eur) and eur != old_eur:
                pct = (eur - old_eur) / old_eur * 100
                st.update(count=st["count"] + 1, pct=pct, prev_eur=old_eur, chg_eur=eur - old_eur, last=at,
                          alert=pct <= -5)
                st["history"].append((at, old_ron or None, old_eur or None))
            if ron is not None:
                old_ron = ron
            if eur is not None:
                old_eur = eur
        out[fp] = st
    return out


def r2(v):
    return None if v is None else round(v, 2)


def random_rows(seed: int, keys: int = 60):
    rng = random.Random(seed)
    rows, seq = [], 0
    for k in range(keys):
        fp = "hot" if k == 0 else f"fp{k}"
        n = 400 if k == 0 else rng.randint(1, 12)
        for _ in range(n):
            seq += 1
            at = T0 + timedelta(hours=rng.randint(0, 24 * 40))
            ron = rng.choice([None, 0.0, 1000.0, 900.0, 950.0, 1100.0, 1000.0 + rng.randint(-200, 200)])
            eur = rng.choice([None, 0.0, 200.0, 180.0, 220.0])
            rows.append((fp, at, seq, ron, eur))
            if rng.random() < 0.05:
                rows.append((fp, at, seq, ron, eur))  # a copy of the same sighting
    rows.append((None, T0, seq + 1, 5.0, 1.0))
    return rows


@pytest.mark.parametrize("chunk_seconds", [3600, 86_400, 10**9])
def test_track_prices_matches_sequential_model(spark, chunk_seconds):
    rows = random_rows(7)
    got = {r["fingerprint"]: r for r in tracking.track_prices(sightings_frame(spark, rows), chunk_seconds).collect()}
    want = sequential_model(rows)
    assert set(got) == set(want)
    for fp, st in want.items():
        g = got[fp]
        assert g["price_change_count"] == st["count"], fp
        assert g["price_change_percentage"] == r2(st["pct"]), fp
        assert g["previous_price_ron"] == r2(st["prev_ron"]), fp
        assert g["previous_price_eur"] == r2(st["prev_eur"]), fp
        assert g["price_change_ron"] == r2(st["chg_ron"]), fp
        assert g["price_change_eur"] == r2(st["chg_eur"]), fp
        assert g["highest_price_ron"] == r2(st["high"]), fp
        assert g["lowest_price_ron"] == r2(st["low"]), fp
        assert g["price_last_changed"] == st["last"], fp
        assert g["price_drop_alert"] == st["alert"], fp
        assert [(h["date"], h["ron"], h["eur"]) for h in g["price_history"]] == st["history"], fp


# (sightings as (ron, eur) pairs) -> (count, percent, alert, trend, highest, lowest)
EDGE_CASES = [
    ([(1000, 200), (900, 180)], (1, -10.0, True, "PRICE_DROP", 1000, 900)),
    ([(1000, 200), (900, 180), (1100, 220)], (2, 22.22, False, "MAJOR_INCREASE", 1100, 900)),
    ([(1000, 200), (900, 180), (1100, 220), (1000, 200)], (3, -9.09, True, "PRICE_DROP", 1100, 900)),
    ([(1000, None), (950, None)], (1, -5.0, True, "MINOR_DROP", 1000, 950)),
    ([(1000, None), (950.04, None)], (1, -5.0, False, "MINOR_DROP", 1000, 950.04)),
    ([(1000, None), (None, None), (900, None)], (1, -10.0, True, "PRICE_DROP", 1000, 900)),
    ([(1000, None), (0, None), (900, None)], (0, None, False, "STABLE", 1000, 1000)),
    ([(None, None), (1000, None), (900, None)], (1, -10.0, True, "PRICE_DROP", 900, 900)),
    ([(1000, None), (900, None), (900, None)], (1, -10.0, True, "PRICE_DROP", 1000, 900)),
    ([(None, 200), (None, 170)], (1, -15.0, True, "MAJOR_DROP", None, None)),
    ([(1000, 200), (900, 180), (900, 189)], (2, 5.0, False, "MINOR_INCREASE", 1000, 900)),
    ([(10, None), (200, None)], (1, 1900.0, False, "MAJOR_INCREASE", 200, 10)),
]


def test_edge_cases(spark):
    rows = []
    for i, (prices, _) in enumerate(EDGE_CASES):
        for j, (ron, eur) in enumerate(prices):
            rows.append((f"case{i}", T0 + timedelta(days=j), i * 100 + j, ron and float(ron), eur and float(eur)))
            if ron == 0:
                rows[-1] = (f"case{i}", T0 + timedelta(days=j), i * 100 + j, 0.0, None)
    result = tracking.track_prices(sightings_frame(spark, rows)).withColumn(
        "trend", trend_label(F.col("price_change_percentage"))
    )
    got = {r["fingerprint"]: r for r in result.collect()}
    for i, (_, (count, pct, alert, trend, high, low)) in enumerate(EDGE_CASES):
        g = got[f"case{i}"]
        assert (g["price_change_count"], g["price_change_percentage"], g["price_drop_alert"], g["trend"]) == (
            count, pct, alert, trend), i
        assert (g["highest_price_ron"], g["lowest_price_ron"]) == (high, low), i
    third = got["case2"]
    assert [h["ron"] for h in third["price_history"]] == [1000.0, 900.0, 1100.0]
    assert got["case0"]["price_change_eur"] is None


def test_change_log_skips_first_and_logs_moves_to_and_from_zero(spark):
    rows = [("a", T0 + timedelta(days=d), d, p, None) for d, p in enumerate([1000.0, 0.0, 900.0])]
    log = tracking.price_change_log(sightings_frame(spark, rows)).orderBy("seq").collect()
    assert [r["seq"] for r in log] == [1, 2]
    assert all(r["price_change_ron"] is None for r in log)


def test_field_change_log_ignores_new_nulls(spark):
    rows = [("a", T0, 1, 1000.0, None), ("a", T0 + timedelta(days=1), 2, None, 200.0)]
    log = tracking.field_change_log(sightings_frame(spark, rows)).collect()
    assert len(log) == 1
    entry = log[0]["changes"]["price_eur"]
    assert entry["old"] is None and entry["new"] == "200.0"
    assert log[0]["change_count"] == 1


def test_price_deltas_previous_row_not_last_known(spark):
    rows = [("a", T0 + timedelta(days=d), d, p, None) for d, p in enumerate([1000.0, None, 900.0])]
    got = {r["seq"]: r for r in tracking.price_deltas(sightings_frame(spark, rows)).collect()}
    assert got[2]["old_price"] is None and got[2]["change"] == 0.0 and not got[2]["notify"]


def _store_row(spark, fingerprint, price):
    values = {f.name: None for f in schemas.LISTING_STORE.fields}
    values.update(
        id=1, fingerprint=fingerprint, external_source="s", external_id="1", external_url="u", property_type="apartment",
        deal_type="rent", status="ad_active", country="Romania", created_at=T0 - timedelta(days=30), job_id="old",
        price_ron=price, highest_price_ron=price, lowest_price_ron=price, price_change_count=0, price_history="[]",
        price_drop_alert=False, city="Iasi", title="A",
    )
    return spark.createDataFrame([tuple(values[f.name] for f in schemas.LISTING_STORE.fields)], schemas.LISTING_STORE)


def test_upsert_in_batches_equals_one_merge(spark):
    rows = [("a", T0 + timedelta(days=d), d, p, None) for d, p in enumerate([1000.0, 900.0, 1200.0, 1100.0])]
    rows += [("b", T0 + timedelta(days=d), 10 + d, p, None) for d, p in enumerate([500.0, 450.0])]
    store = _store_row(spark, "a", 1000.0)
    all_at_once = upsert_listings(store, sightings_frame(spark, rows))
    first = upsert_listings(store, sightings_frame(spark, rows[:2]))
    first = spark.createDataFrame(first.collect(), schemas.LISTING_STORE)
    in_two = upsert_listings(first, sightings_frame(spark, rows[2:]))
    cols = ["fingerprint", "price_ron", "price_change_count", "price_change_percentage", "highest_price_ron",
            "lowest_price_ron", "previous_price_ron", "price_drop_alert", "price_history", "city", "title"]
    a = sorted(tuple(r) for r in all_at_once.select(cols).collect())
    b = sorted(tuple(r) for r in in_two.select(cols).collect())
    assert a == b
    merged = {r["fingerprint"]: r for r in all_at_once.collect()}
    assert merged["a"]["price_change_count"] == 3
    assert merged["a"]["city"] == "Iasi" and merged["a"]["title"] == "A"
    assert merged["b"]["id"] is None and merged["b"]["currency"] == "RON"
    assert merged["b"]["updated_at"] == T0 + timedelta(days=1)


def test_upsert_ignores_whole_copies_of_sightings(spark):
    rows = [("a", T0 + timedelta(days=d), d, p, None) for d, p in enumerate([1000.0, 900.0, 1200.0])]
    rows += [("c", T0, 20, 700.0, None)]
    # A sighting with a null seq still counts as one of the new sightings.
    rows += [("d", T0, None, 300.0, None), ("d", T0 + timedelta(days=1), 31, 300.0, None)]
    store = _store_row(spark, "a", 1000.0)
    once = upsert_listings(store, sightings_frame(spark, rows))
    twice = upsert_listings(store, sightings_frame(spark, rows + rows[1:4] + rows[4:5]))
    merged = {r["fingerprint"]: r for r in twice.collect()}
    assert {r["fingerprint"]: r for r in once.collect()} == merged
    # A new listing seen once, even with a copy of that sighting, has not been updated yet.
    assert merged["c"]["updated_at"] is None
    assert merged["d"]["updated_at"] == T0 + timedelta(days=1)
    assert merged["a"]["price_change_count"] == 2


def prior_model(rows):
    """Per row (by seq): the last non-null earlier RON price and the previous row's EUR price."""
    out = {}
    by_key = {}
    for r in {r[2]: r for r in rows}.values():
        by_key.setdefault(r[0], []).append(r)
    for seen in by_key.values():
        seen.sort(key=lambda r: (r[1], r[2]))
        last_ron, prev_eur = None, None
        for i, (_, _, seq, ron, eur) in enumerate(seen):
            out[seq] = (last_ron, prev_eur if i else None, i == 0)
            if ron is not None:
                last_ron = ron
            prev_eur = eur
    return out


@pytest.mark.parametrize("chunk_seconds", [1, 7, 3600, 86_400])
def test_with_prior_equals_the_sequential_model_for_any_chunk(spark, chunk_seconds):
    rows = random_rows(11)
    # A burst: the hot key seen many times within one minute, and a null key.
    rows += [("hot", T0 + timedelta(days=3, seconds=s), 5000 + s, float(900 + s), None) for s in range(50)]
    rows += [(None, T0 + timedelta(hours=h), 6000 + h, 10.0 * h, None) for h in range(5)]
    got = with_prior(
        sightings_frame(spark, rows),
        ["fingerprint"],
        {"old_ron": Prior("price_ron"), "prev_eur": Prior("price_eur", skip_nulls=False)},
        first_flag="first",
        chunk_seconds=chunk_seconds,
    ).collect()
    want = prior_model(rows)
    assert len(got) == len(want)
    for r in got:
        assert (r["old_ron"], r["prev_eur"], r["first"]) == want[r["seq"]], r["seq"]


def test_a_listing_seen_every_few_seconds(spark):
    rows = [("dense", T0 + timedelta(seconds=10 * i), i, float(i % 97), None) for i in range(6000)]
    rows += [("sparse", T0 + timedelta(minutes=i), 10_000 + i, 5.0, None) for i in range(40)]
    frame = sightings_frame(spark, rows)
    got = with_prior(frame, ["fingerprint"], {"old_ron": Prior("price_ron"), "prev_eur": Prior("price_eur", False)},
                     first_flag="first").collect()
    want = prior_model(rows)
    assert len(got) == len(want)
    assert all((r["old_ron"], r["prev_eur"], r["first"]) == want[r["seq"]] for r in got)
