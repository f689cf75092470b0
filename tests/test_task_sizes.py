"""Merging listings in tasks that stay small, however many sightings there are."""

from __future__ import annotations

import pytest

from estatelens.operators.listings import merge_batch
from estatelens.session import ROWS_A_PARTITION, even_tasks
from estatelens.sources.tables import read_listing_store, read_sightings

PARTITIONS, BROADCAST = "spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold"


def test_sightings_of_a_listing_are_merged_before_they_meet_in_a_task(spark, sf_dir, capsys):
    """No join brings whole sightings together by listing ahead of the partial merge."""
    listings, sightings = read_listing_store(spark, sf_dir), read_sightings(spark, sf_dir)
    before = spark.conf.get(BROADCAST)
    spark.conf.set(BROADCAST, "-1")
    try:
        merge_batch(listings, listings, sightings, sightings.where("seq % 2 = 0")).explain()
    finally:
        spark.conf.set(BROADCAST, before)
    lines = capsys.readouterr().out.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    # Spark cuts long lists of aggregates, so the merge is known by its first one.
    merges = [i for i, line in enumerate(lines) if "Aggregate(key=[fingerprint" in line and "partial_max_by(title" in line]
    assert merges
    for at in merges:
        end = next((i for i in range(at + 1, len(lines)) if depth[i] <= depth[at]), len(lines))
        assert not [line for line in lines[at:end] if "Join" in line or "Exchange" in line]


def test_more_rows_make_more_tasks(spark):
    before = spark.conf.get(PARTITIONS)
    with pytest.raises(ValueError), even_tasks(spark, 70 * ROWS_A_PARTITION):
        assert spark.conf.get(PARTITIONS) == "70"
        raise ValueError
    assert spark.conf.get(PARTITIONS) == before
    with even_tasks(spark, 10):
        assert spark.conf.get(PARTITIONS) == before
