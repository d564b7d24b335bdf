"""Clicks that a counter job rejected only for the way their time is written, counted after all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.time import repaired_datetime
from loglens.operators import clicks as clk
from loglens.operators.counters import CounterStore
from loglens.sources.messages import MESSAGE_KEY, distinct_messages
from loglens.streaming.runner import BatchOutputs

RECOVERED_SCHEMA = "topic STRING, partition INT, offset BIGINT, course_key STRING, search_key STRING"


class ClickRecovery:
    """Moves messages from a click job's quarantine into its counters.

    Each run stores what it recovered in the folder ``recovered``, which takes it out of
    the quarantine, and then counts it as a batch of its own. A run that was lost between
    the two steps is completed by the next one, and no message is ever counted twice.
    """

    def __init__(self, store: CounterStore, rejects: BatchOutputs, recovered: str, run_id: str = "recovered"):
        self.store, self.rejects, self.run_id = store, rejects, run_id
        self.recovered = BatchOutputs(store.spark, recovered, RECOVERED_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Messages that are still rejected, with the reason."""
        done = self.recovered.read().select(*MESSAGE_KEY)
        return self.rejects.read().drop("batch_id").join(done, MESSAGE_KEY, "left_anti")

    def _count(self, batch_id: int) -> DataFrame:
        counts = clk.key_counts(self.recovered.read_batch(batch_id))
        self.store.write_batch(counts.withColumnRenamed("click_count", "delta"), self.run_id, batch_id)
        return counts

    def run(self, messages: DataFrame) -> DataFrame:
        """Recover what can be; ``counter, row_key, counted, recovered, click_count`` for totals that grew."""
        earlier = self.recovered.batch_ids()
        for batch_id in earlier[-1:]:
            self._count(batch_id)
        batch_id = earlier[-1] + 1 if earlier else 0
        waiting = self.quarantine().where(F.col("reject_reason") == clk.INVALID_TIME).select(*MESSAGE_KEY)
        repaired = clk.counter_keys(clk.parse_clicks(messages, "A", read_time=repaired_datetime)).where("reject_reason IS NULL")
        self.recovered.write(distinct_messages(repaired.drop("reject_reason").join(waiting, MESSAGE_KEY, "left_semi")), batch_id)
        gained = self._count(batch_id).withColumnRenamed("click_count", "recovered")
        return self.store.totals().join(gained, ["counter", "row_key"]).select(
            "counter", "row_key", (F.col("click_count") - F.col("recovered")).alias("counted"), "recovered", "click_count"
        )
