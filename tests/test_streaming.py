"""Test streaming jobs with late data, restarts and replayed batches. All test data is synthetic."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plumbline.plans import chats, scans
from plumbline.sources.schemas import POST_VECTORS, SENSOR_READINGS, SOCIAL_POSTS
from plumbline.streaming.chats import ChatFeatureStream
from plumbline.streaming.sales import DailySalesStream
from plumbline.streaming.scans import ScanTriageStream
from tests.support import assert_same_rows, collect_sorted_rows, write_table

START_TIME = datetime(2023, 3, 12)


class StreamingJobHarness:
    """Write input files for a streaming job, restarting the job on each ``deliver`` call."""

    def __init__(self, spark, base_dir, job_class, **options):
        self.restart = lambda: job_class(spark, str(base_dir / "store"), **options)
        self.inbox, self.files = base_dir / "inbox", 0

    def deliver(self, *batches, crash_first=False):
        job = self.restart()
        for rows in batches:
            self.files += 1
            write_table(self.inbox, job.table, rows, str(self.files))
            os.utime(self.inbox / f"{self.files}.parquet", (self.files, self.files))
        if crash_first:
            self._crash_after_writing(self.restart())
        job.catch_up(job.arrivals(str(self.inbox), files_per_batch=1))
        return job

    def _crash_after_writing(self, job):
        def process_then_fail(batch_df, batch_id):
            type(job).process(job, batch_df, batch_id)
            raise OSError("lost before the batch was committed")

        job.process = process_then_fail
        with pytest.raises(StreamingQueryException, match="lost before"):
            job.catch_up(job.arrivals(str(self.inbox), files_per_batch=1))


def read_parquet_rows(directory, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()
    ]


def make_sensor_reading(reading_id, offset_hours, value, machine_id=1):
    event_time = (
        None if offset_hours is None else START_TIME + timedelta(hours=offset_hours)
    )
    return reading_id, machine_id, event_time, value, 1.0, 2.0, 3.0, 0


def test_late_sales_update_daily_aggregates(spark, tmp_path):
    old_date = date(2020, 1, 1)
    new_date = date(2023, 1, 1)
    harness = StreamingJobHarness(spark, tmp_path, DailySalesStream)
    harness.deliver([(1, old_date, 5.0), (1, None, 9.0)], [(1, new_date, float("nan"))])
    job = harness.deliver(
        [(1, old_date, 5.0), (1, old_date, -2.0), (1, old_date, None)]
    )
    assert collect_sorted_rows(job.result()) == [
        (1, old_date, 8.0, 4, 1),
        (1, new_date, None, 1, 1),
    ]
    assert collect_sorted_rows(job.rejected()) == [(1, None, 9.0)]


def test_streaming_customer_features_match_batch(spark, awkward_tables, tmp_path):
    contacts = read_parquet_rows(awkward_tables, "chat_logs")
    harness = StreamingJobHarness(spark, tmp_path, ChatFeatureStream)
    harness.deliver(contacts[:90])
    job = harness.deliver(contacts[90:])
    expected = collect_sorted_rows(chats.chat_customer_features(spark, awkward_tables))
    assert_same_rows(collect_sorted_rows(job.result()), expected)
    assert sum(dict(job.rejection_counts().collect()).values()) == len(contacts) - sum(
        row[1] for row in expected
    )


def test_triage_deduplicates_redelivered_scans(spark, awkward_tables, tmp_path):
    rows = read_parquet_rows(awkward_tables, "xray_scans")
    harness = StreamingJobHarness(
        spark, tmp_path, ScanTriageStream, tables=awkward_tables
    )
    harness.deliver(rows[:50])
    job = harness.deliver(rows[30:], crash_first=True)
    report_df = scans.scan_triage_report(spark, awkward_tables).filter("network = 'A'")
    assert collect_sorted_rows(
        job.worklist("review"), "scan_id"
    ) == collect_sorted_rows(report_df.filter("tier = 'review'"), "scan_id")
    tier_counts_df = job.result().groupBy("tier").sum("n_scans")
    assert dict(tier_counts_df.collect()) == dict(
        report_df.groupBy("tier").count().collect()
    )
