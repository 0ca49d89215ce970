"""Stored rows survive failed reads, and odd messages, keys and late rows are handled."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from buzzboard.functions import json as J
from buzzboard.operators import boards as B
from buzzboard.operators.reports import stored_bounds
from buzzboard.operators.sketches import approx_top
from buzzboard.plans import feed_jobs as FJ
from buzzboard.plans.history_jobs import replace_dates
from buzzboard.settings import Lane
from buzzboard.sources.tables import board_schema, read_existing
from buzzboard.streaming import views as V
from buzzboard.streaming.jobs import read_admitted, run_capped_stream
from tests.helpers import at, feed_rows, post, split_feed, write_folder


@pytest.mark.parametrize("value, one", [
    ('{"id":1}', True), (' [1, 2] ', True), ('"text"', True), ('{"id":1} xyz', False),
    ('{"id":1}{"id":2}', False), ('{"id":1},{"id":2}', False), ('{"id":1}] xyz', False),
    ('{"id":1,"id":2}', True), ("", False), ("  ", False), (None, False)])
def test_a_message_is_exactly_one_document(spark, value, one):
    row = spark.createDataFrame([(value,)], "value string").select(
        J.parse("value").isNotNull().alias("found")).first()
    assert row["found"] is one


def test_a_message_cannot_close_its_own_list(spark, scratch):
    # Messages made up for the test, each a post followed by what looks like an end.
    values = ['{"id":1},"end of message"', '{"id":2},"end of message"] junk', '{"id":3},0',
              '{"id":4},0] junk', '{"id":5},-1,', '{"id":6}']
    folder = write_folder(spark, scratch, feed_rows(values))
    assert [r["post_id"] for r in FJ.decode_feed(spark, folder).orderBy("seq").collect()] == [
        None, None, None, None, None, 6]
    assert {r["reason"] for r in FJ.quarantine_bad_messages(spark, folder).collect()} == {"not_json"}
    assert [r["value"] for r in FJ.publish_posts_json(spark, folder).collect()] == ['{"id":6}']


def test_a_damaged_day_raises_and_is_left_alone(spark, scratch):
    table = os.path.join(scratch, "damaged")
    rows = lambda unit, n: spark.createDataFrame([(unit, n)], "unit bigint, n int")
    V.replace_units(spark, {table: rows(86_400, 1)}, [86_400])
    part, = glob.glob(f"{table}/day=*/*.parquet")
    with open(part, "wb") as file:
        file.write(b"not parquet")
    for crc in glob.glob(f"{table}/day=*/.*.crc"):
        os.remove(crc)
    with pytest.raises(Exception):
        V.replace_units(spark, {table: rows(86_410, 2)}, [86_410])
    assert open(part, "rb").read() == b"not parquet"
    assert read_existing(spark, table + "-none") is None


def test_a_backfill_clears_a_day_without_new_rows(spark, scratch):
    table = os.path.join(scratch, "emptied")
    schema = "board string, date timestamp, label string, total bigint"
    old = spark.createDataFrame([("hashtags", at(10), "a", 1)], schema)
    replace_dates(spark, old, B.HASHTAGS, table, None, None)
    replace_dates(spark, old.limit(0), B.HASHTAGS, table, at(0), at(3600))
    left = spark.read.schema(board_schema("hashtag", "total_hashtag")).parquet(table)
    assert left.count() == 0


def test_bounds_of_a_key_stored_twice_on_a_date(spark):
    rows = [(f"k{i}", at(10), 5 + i) for i in range(10)] + [("k9", at(10), 20)]
    found = stored_bounds(B.HASHTAGS, spark.createDataFrame(
        rows, "hashtag string, date timestamp, total_hashtag bigint"), at(20))
    by_key = {r["hashtag"]: (r["low_bound"], r["high_bound"]) for r in found.collect()}
    assert by_key["k9"] == (34, 34)
    assert by_key["k0"] == (5, 5)


def test_many_tied_keys_keep_the_first_by_name(spark):
    keys = spark.range(4000).select(F.format_string("h%05d", "id").alias("hashtag"))
    assert [r["hashtag"] for r in approx_top(keys, "hashtag").collect()] == [
        f"h{i:05d}" for i in range(10)]


def test_a_row_that_comes_days_late_is_admitted(spark, scratch):
    times = [at(1), at(200_000), at(400_000), at(2)]
    folder = write_folder(spark, scratch, feed_rows([post("x")] * 4, ts=times))
    parts = split_feed(spark, folder, os.path.join(scratch, "late-parts"), 4)
    feed = spark.readStream.schema(spark.read.parquet(parts).schema).option(
        "maxFilesPerTrigger", 1).parquet(parts)
    out = os.path.join(scratch, "late-out")
    run_capped_stream(spark, feed, Lane("small", 600, 2, 10), out, False).awaitTermination()
    assert sorted(r["seq"] for r in read_admitted(spark, out).collect()) == [1, 2, 3, 4]
