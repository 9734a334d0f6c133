"""Test helpers for running streaming jobs batch by batch and injecting failures."""

from functools import partial
from itertools import batched

from pyspark.errors import StreamingQueryException

from shoptrail.sinks.batch_tables import AppendTable
from shoptrail.sources.streams import stream_folder
from shoptrail.streaming.audience import OrderMatches, union_clicks_and_orders
from shoptrail.streaming.base import AdJob
from tests.odd_shop import odd_tables
from tests.support import make_ad_records, write_stream_file, create_dataframe

MIDNIGHT_MS = 1556582400000  # 2019-04-30 00:00:00


class Feed:
    """File-based streaming sources for ad clicks and user actions, with one file per micro-batch."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.state = str(root / "state")

    def add(self, table, records):
        write_stream_file(self.root / table, table, list(records))

    def add_lines(self, *batches):
        for batch_index, lines in enumerate(batches):
            self.add(
                "ad_click_log",
                make_ad_records(
                    (line, MIDNIGHT_MS + batch_index * 5000) for line in lines
                ),
            )

    def stream(self, table):
        return stream_folder(
            self.spark, str(self.root / table), table, files_per_batch=1
        )

    def source_for(self, job):
        if isinstance(job, OrderMatches):
            return union_clicks_and_orders(
                self.stream("ad_click_log"), self.stream("user_visit_action")
            )
        return self.stream(
            "ad_click_log" if isinstance(job, AdJob) else "user_visit_action"
        )

    def run(self, job):
        return job.catch_up(self.source_for(job))

    def run_roughly(
        self,
        job_class,
        *initial_tables,
        in_arrival_order=False,
        stop_in_quarantine=False,
        **job_kwargs
    ):
        """Run a job on the edge-case data in three batches, failing and restarting after each write of the second."""
        for table in ("ad_click_log", "user_visit_action"):
            records = odd_tables()[table]
            if in_arrival_order and table == "ad_click_log":
                records = sorted(records, key=lambda record: record["received_at"])
            for batch in batched(records, len(records) // 3 + 1):
                self.add(table, batch)
        for restart_count in range(10):
            job = job_class(self.spark, self.state, **job_kwargs)
            for name, table in vars(job).items():
                if (
                    isinstance(table, AppendTable)
                    and (name == "quarantine") == stop_in_quarantine
                ):
                    table._save = partial(save_then_stop, table)
            if initial_tables:
                job.open(
                    *(
                        create_dataframe(self.spark, table, odd_tables()[table])
                        for table in initial_tables
                    )
                )
            try:
                self.run(job)
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
            else:
                assert restart_count
                return job
        raise AssertionError("the job makes no progress")


def save_then_stop(table, stored, first, last, level):
    AppendTable._save(table, stored, first, last, level)
    if first == 1:
        raise RuntimeError("stopped by the test")
