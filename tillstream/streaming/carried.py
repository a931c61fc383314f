"""State carried between micro-batches, stored in the job's checkpoint directory."""

import json
from bisect import bisect_left
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, unix_micros

from tillstream.functions.times import from_micros
from tillstream.operators.event_time import with_max_event_time
from tillstream.sources import storage
from tillstream.streaming.job import StreamJob


class CarryOverValue:
    """A small JSON value stored per batch, so that a retried batch starts from the same value."""

    def __init__(self, job: StreamJob, name: str):
        self._spark = job.spark
        self._folder = f"{job.checkpoint_dir}/values/{name}"

    def before(self, batch_id: int) -> Any:
        """Return the latest value recorded before this batch, or None if there is none."""
        for previous_id in reversed(range(batch_id)):
            if storage.exists(self._spark, path := f"{self._folder}/{previous_id}"):
                return json.loads(storage.read_metadata(self._spark, path))
        return None

    def record(self, batch_id: int, value: Any) -> None:
        storage.write_note(self._spark, f"{self._folder}/{batch_id}", json.dumps(value))


class CarryOverRows:
    """A small buffer of a batch's trailing rows, which need the next batch to be evaluated."""

    def __init__(self, job: StreamJob, name: str, schema: str):
        self._log = job.state(name, schema)

    def before(self, batch_id: int) -> DataFrame:
        """Return the latest rows recorded before this batch."""
        return self._log.batches(self._last_before(batch_id))

    def record(self, batch_id: int, df: DataFrame) -> None:
        self._log.append(df, batch_id)
        # Retain the previous batch's rows, since a retry of this batch starts from them.
        self._log.drop_own_batches(before=min([*self._last_before(batch_id), batch_id]))

    def _last_before(self, batch_id: int) -> list[int]:
        return list(islice(filter(self._log.has, reversed(range(batch_id))), 1))


class EventTimeTracker:
    """Tracks the maximum ``ts`` seen in a feed, for jobs that report per-row lateness."""

    def __init__(self, job: StreamJob):
        self._micros = CarryOverValue(job, "clock")

    def advance(self, df: DataFrame, batch_id: int) -> tuple[Column, Column]:
        """Update the maximum event time and return its values before and after this batch.

        The maximum is null until the first row arrives.
        """
        previous_max = from_micros(self._micros.before(batch_id))
        new_max_micros = df.agg(
            unix_micros(greatest(F.max("ts"), previous_max))
        ).first()[0]
        self._micros.record(batch_id, new_max_micros)
        return previous_max, from_micros(new_max_micros)

    def batches_from(self, start_micros: int | None, batch_id: int) -> range:
        """Return the batch IDs, up to this one, that may hold rows at or after ``start_micros``."""

        def has_reached_start(candidate_id: int) -> bool:
            max_micros = self._micros.before(candidate_id + 1)
            return None not in (max_micros, start_micros) and max_micros >= start_micros

        return range(
            bisect_left(range(batch_id), True, key=has_reached_start), batch_id + 1
        )

    def stamp(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Advance the tracker and add ``clock``, the maximum event time at each row's arrival."""
        previous_max, _ = self.advance(df, batch_id)
        return with_max_event_time(df, since=previous_max)
