"""Maintain each user's recent action history for attention scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisit.functions.sequences import action_code
from revisit.operators.histories import (
    MERCHANT_HISTORY,
    collect_histories,
    get_latest_actions,
    pad_lists,
)
from revisit.schema import HISTORY_LENGTH
from revisit.sources.store import (
    VersionedStore,
    AffectedKeys,
    deduplicate_against_stored,
)
from revisit.sources.workspace import materialized
from revisit.streaming.feed import FeedJob, Flow

# Maps each stored array column to the entry column it is collected from.
_HISTORY_COLUMNS = {
    "log_seqs": "log_seq",
    "hist_merchant_id": "seller_id",
    "hist_action_type": "action_code",
}


def _to_history_entries(actions_df: DataFrame) -> DataFrame:
    return actions_df.withColumn("action_code", action_code("action_type")).select(
        "user_id", *_HISTORY_COLUMNS.values()
    )


class LatestHistories(FeedJob):
    """Maintain each user's latest merchants and actions, seeded from the batch log.

    Histories store each entry's ``log_seq``, which makes updates idempotent: a redelivered action is
    either still in the history and deduplicated, or older than every entry and truncated again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        user_log: DataFrame,
        length: int = HISTORY_LENGTH,
    ):
        super().__init__(spark, folder)
        self._store = VersionedStore(spark, folder, {"histories": "user_id"})
        self._log = user_log
        self._length = length
        if self._store.is_empty():
            self._upsert(
                get_latest_actions(_to_history_entries(user_log), ["log_seq"], length)
            )

    def flows(self, feed_df: DataFrame) -> list[Flow]:
        return [Flow("histories", _to_history_entries(feed_df), self._extend)]

    def result(self) -> DataFrame:
        histories_df = self._store.current("histories", ["user_id"])
        last_seq_expr = "element_at(log_seqs, -1) AS last_log_seq"
        return pad_lists(
            histories_df.selectExpr(
                "user_id", "kept_rows", last_seq_expr, *MERCHANT_HISTORY
            ),
            MERCHANT_HISTORY,
            self._length,
        )

    def _extend(self, entries_df: DataFrame) -> None:
        with materialized(
            deduplicate_against_stored(entries_df, "log_seq", self._log)
        ) as new_df:
            stored_df = self._store.current(
                "histories", ["user_id"], AffectedKeys.by(new_df, "user_id")
            ).selectExpr(
                "user_id",
                f"inline(arrays_zip({', '.join(_HISTORY_COLUMNS)})) AS ({', '.join(_HISTORY_COLUMNS.values())})",
            )
            # Each user now has at most twice the history length in rows, so no skew handling is needed.
            combined_df = stored_df.unionByName(
                get_latest_actions(new_df, ["log_seq"], self._length).drop("entry_no")
            )
            deduplicated_df = combined_df.repartition("user_id").distinct()
            self._upsert(
                get_latest_actions(
                    deduplicated_df, ["log_seq"], self._length, may_be_hot=False
                )
            )

    def _upsert(self, latest_df: DataFrame) -> None:
        self._store.commit(
            {"histories": collect_histories(latest_df, _HISTORY_COLUMNS)}
        )
        self._store.compact("histories", ["user_id"])
