"""Test harness for running streaming jobs."""

import itertools
import os
import time

import pyarrow.parquet as pq

from tests.support import make_arrow_table, ts_at, add_sequence_numbers
from tillstream.streaming.job import RunMode, StreamJob


def view(seconds, user=1, item=1):
    return user, item, 1, "pv", ts_at(seconds)


def make_log_line(seconds, url):
    return (f"192.0.2.1 - - {ts_at(seconds):%d/%m/%Y:%H:%M:%S} +0000 GET {url}",)


class JobHarness:
    """Manage one job's input, output and checkpoint directories and write input files in order."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self._clock = itertools.count(int(time.time()) - 1000)

    def source(self, feed):
        source_dir = self.root / "in" / feed.name
        source_dir.mkdir(parents=True, exist_ok=True)
        return str(source_dir)

    def deliver_table(self, feed, table):
        self._deliver(feed, "parquet", lambda path, _: pq.write_table(table, path))

    def deliver(self, feed, rows):
        def write(path, mtime):
            pq.write_table(
                make_arrow_table(
                    feed.schema, add_sequence_numbers(feed, rows, mtime * 1000)
                ),
                path,
            )

        self._deliver(feed, "parquet", write)

    def deliver_lines(self, feed, lines, into=None):
        def write(path, _):
            with open(path, "w", encoding="utf-8") as file:
                file.writelines(f"{line}\n" for line in lines)

        self._deliver(feed, "csv", write, into)

    def job(self, mode=RunMode.CATCH_UP, kind=StreamJob, **options):
        return kind(
            self.spark, f"{self.root}/out", f"{self.root}/checkpoint", mode, **options
        )

    def output(self, name):
        return self.spark.read.parquet(f"{self.root}/out/{name}")

    def _deliver(self, feed, suffix, write, into=None):
        mtime = next(self._clock)
        path = f"{self.source(into or feed)}/{feed.name}-{mtime}.{suffix}"
        # Write to a temporary path, then rename, so a running job never sees a partial file.
        write(temp_path := f"{self.root}/in/{mtime}", mtime)
        os.utime(temp_path, (mtime, mtime))
        os.rename(temp_path, path)
