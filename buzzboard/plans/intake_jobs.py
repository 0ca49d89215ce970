"""Intake jobs: the fast and slow lanes' caps over the stored feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from buzzboard.operators import intake as I
from buzzboard.settings import FAST_LANE, LANES, SLOW_LANE, Lane
from buzzboard.sources import sinks
from buzzboard.sources.tables import read_feed, table_path
from buzzboard.plans.duckdb_sql import capped_feed_cte, sql_bucket_end


def cap_fast_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20,000 messages per 600-second window, by ``(ts, seq)``."""
    return I.cap_lane(read_feed(spark, data_dir), FAST_LANE)


def cap_slow_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 90,000 messages per 3,600-second window, by ``(ts, seq)``."""
    return I.cap_lane(read_feed(spark, data_dir), SLOW_LANE)


def write_lane_intake(admitted: DataFrame, out_path: str) -> None:
    """Write a lane's admitted rows, partitioned by their intake window."""
    sinks.replace_partitions(admitted, out_path, ["window_end"])


def cap_drop_counts(spark: SparkSession, data_dir: str,
                    lanes: tuple[Lane, ...] = LANES) -> DataFrame:
    """Per lane and window: messages offered, admitted and dropped."""
    feed = read_feed(spark, data_dir).select("ts")
    out = None
    for lane in lanes:
        part = I.cap_counts(feed, lane)
        out = part if out is None else out.unionByName(part)
    return out


def lane_lag_report(spark: SparkSession, data_dir: str,
                    lanes: tuple[Lane, ...] = LANES) -> DataFrame:
    """Per lane and window: how many admitted messages the running lane has yet to store."""
    feed = read_feed(spark, data_dir)
    commits = spark.read.parquet(table_path(data_dir, "lane_commits"))
    parts = [I.lane_lag(feed, commits, lane) for lane in lanes]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) of the jobs above, used by the tests.
FAST_LANE_INTAKE_SQL = f"""WITH {capped_feed_cte('admitted', 600, 20_000)}
SELECT seq, shard, pos, ts, msg_key, value, window_end FROM admitted"""

SLOW_LANE_INTAKE_SQL = f"""WITH {capped_feed_cte('admitted', 3_600, 90_000)}
SELECT seq, shard, pos, ts, msg_key, value, window_end FROM admitted"""

INTAKE_DROP_COUNTS_SQL = f"""
SELECT lane, window_end, offered, least(offered, cap) AS admitted,
       offered - least(offered, cap) AS dropped
FROM (SELECT 'fast' AS lane, {sql_bucket_end('ts', 600)} AS window_end, count(*) AS offered,
             20000 AS cap FROM feed_messages GROUP BY 2
      UNION ALL
      SELECT 'slow', {sql_bucket_end('ts', 3600)}, count(*), 90000 FROM feed_messages GROUP BY 2)"""

LANE_LAG_SQL = f"""
WITH {capped_feed_cte('fast_rows', 600, 20_000)},{capped_feed_cte('slow_rows', 3_600, 90_000)},
admitted_rows AS (SELECT 'fast' AS lane, * FROM fast_rows
                  UNION ALL SELECT 'slow', * FROM slow_rows),
stored_rows AS (
  SELECT a.lane, a.window_end, count(*) AS n FROM admitted_rows a
  WHERE EXISTS (SELECT 1 FROM lane_commits c WHERE c.lane = a.lane AND c.shard = a.shard
                AND c.from_pos <= a.pos AND a.pos < c.until_pos)
  GROUP BY 1, 2)
SELECT d.lane, d.window_end, d.offered, d.admitted, coalesce(s.n, 0) AS stored,
       d.admitted - coalesce(s.n, 0) AS missing
FROM ({INTAKE_DROP_COUNTS_SQL}) d LEFT JOIN stored_rows s USING (lane, window_end)"""
