"""Reading and patching JSON columns, against Python's own JSON reader."""

from __future__ import annotations

import json

from estatelens.operators import geo
from estatelens.sources.tables import read_table
from tests.test_plans import plan_text

# Replies made up for the test: odd members, a status that is no object, and texts that are no object at all.
BODIES = [
    '{"id": 12345678901234567890123, "lat": 45.123456789012345678, "list": [1, {"x": null}], "status": {"code": 200, "note": "é\\u0001"}}',
    '{"z": 1}', '{"status": 7}', '{"status": {"reviewed": false}}', "{}", "[1]", "{broken", "null", "", None,
]


def patched(body: str | None):
    try:
        doc = json.loads(body or "")
    except ValueError:
        return body
    if not isinstance(doc, dict):
        return body
    status = doc.get("status")
    return doc | {"status": (status if isinstance(status, dict) else {}) | {"reviewed": True}}


def test_patched_bodies(spark, sf_dir):
    made_up = spark.createDataFrame([(str(i), None, b) for i, b in enumerate(BODIES)], "cache_key string, fetched_at timestamp, body string")
    for replies in [made_up, read_table(spark, sf_dir, "geocoder_replies")]:
        out = geo.patch_json_fields(replies)
        assert "EvalPython" not in plan_text(out)
        got = [r.body_out for r in out.collect()]
        want = [patched(r.body) for r in replies.select("body").collect()]
        assert [json.loads(g) if isinstance(w, dict) else g for g, w in zip(got, want)] == want


def test_selected_paths(spark):
    body = '{"results": [{"geometry": {"lat": 1.5}}, {"x": 1}, {"geometry": {"lat": "2"}}], "status": {"code": 402}}'
    replies = spark.createDataFrame([("a", None, body), ("b", None, "{broken")], "cache_key string, fetched_at timestamp, body string")
    got = {r.cache_key: (r.all_lat, r.first_lat, r.status_code) for r in geo.select_json_paths(replies).collect()}
    assert got == {"a": (["1.5", '"2"'], 1.5, 402), "b": ([], None, -1)}
