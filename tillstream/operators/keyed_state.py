"""Stateful stream processing with a small state per integer key in Spark's state store."""

import json
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Applies one update to a key's state in place and returns the rows to emit.
StepFunction = Callable[[dict, dict], Iterable[dict]]

# Adjacent keys share a state row, because Spark's per-group overhead far exceeds the per-key cost.
_KEYS_PER_GROUP = 4096


def process_keyed_state(
    updates: DataFrame, key: str, step_fn: StepFunction, schema: str
) -> DataFrame:
    """Apply ``step_fn`` to each key's updates in ``batch_id`` order and stream its output rows.

    Updates should be pre-aggregated to one per key and batch, so that a hot key costs no more than
    any other. A batch reads and writes only the key groups it touches. Updates and results are
    dictionaries of plain values with null fields omitted. Empty states are removed.

    If ``updates`` has a watermark, defined on a ``ts`` column that is left null, a key's state can
    set an event-time timer with a ``wake_at`` entry. When it fires, ``step_fn`` receives an update
    containing only the key and the ``watermark``. Both times are in epoch microseconds.
    """
    has_watermark = "ts" in updates.columns

    def update_group(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        key_states = dict(json.loads(state.get[0])) if state.exists else {}
        parsed_updates = (
            json.loads(update) for pdf in pdfs for update in pdf["update"].dropna()
        )
        results = []
        for update in sorted(parsed_updates, key=lambda update: update["batch_id"]):
            results += step_fn(key_states.setdefault(update[key], {}), update)

        if has_watermark:
            watermark_ms = state.getCurrentWatermarkMs()
            for key_value, key_state in key_states.items():
                if (
                    watermark_ms
                    and key_state.get("wake_at", float("inf")) <= 1000 * watermark_ms
                ):
                    results += step_fn(
                        key_state, {key: key_value, "watermark": 1000 * watermark_ms}
                    )
            if timers := [
                key_state["wake_at"]
                for key_state in key_states.values()
                if "wake_at" in key_state
            ]:
                state.setTimeoutTimestamp(
                    max((min(timers) - 1) // 1000, watermark_ms, 1)
                )

        if non_empty_states := [entry for entry in key_states.items() if entry[1]]:
            state.update((json.dumps(non_empty_states),))
        elif state.exists:
            state.remove()
        if results:
            yield pd.DataFrame({"results": [json.dumps(results)]})

    timeout = (
        GroupStateTimeout.EventTimeTimeout
        if has_watermark
        else GroupStateTimeout.NoTimeout
    )
    group_id = call_function("div", col(key), lit(_KEYS_PER_GROUP)).alias("group")
    update_json = to_json(
        struct(*updates.drop("ts").columns), {"ignoreNullFields": "true"}
    )
    return (
        updates.select(
            group_id, update_json.alias("update"), *(["ts"] if has_watermark else [])
        )
        .groupBy("group")
        .applyInPandasWithState(
            update_group, "results string", "keys string", "append", timeout
        )
        .select(inline(from_json("results", f"array<struct<{schema}>>")))
    )
