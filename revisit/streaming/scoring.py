"""Score live purchases using precomputed features and a saved tree ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisit.models.trees.ensemble import Ensemble
from revisit.models.trees.scoring import with_scores
from revisit.operators.cleaning import clean_log
from revisit.operators.matrix import FeatureTables
from revisit.schema import PAIR_KEYS, PURCHASE, TREE_INPUTS
from revisit.sources.files import join
from revisit.sources.store import AppendTable, VersionedStore, AffectedKeys
from revisit.sources.workspace import materialized
from revisit.streaming.feed import FeedJob, Flow

_SCORES_SCHEMA = "log_seq bigint, user_id bigint, merchant_id bigint, event_time timestamp_ntz, prob double"
# Join keys for each stored feature table.
_FEATURE_JOIN_KEYS = {
    "user_info": ["user_id"],
    "users": ["user_id"],
    "pairs": list(PAIR_KEYS),
    "merchants": ["merchant_id"],
    "non_candidates": ["merchant_id"],
}


class PurchaseScores(FeedJob):
    """Predict the repeat-buyer probability for each live purchase and append it to the ``scores`` table.

    Features are computed from the batch tables once, when ``folder`` is first used. The feed does
    not update them, so a score does not depend on when the purchase is processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        user_log: DataFrame,
        user_info: DataFrame,
        aux_labels: DataFrame,
        tree_model: DataFrame,
    ):
        super().__init__(spark, folder)
        self._ensemble = Ensemble.from_table(tree_model, TREE_INPUTS)
        self._scores = AppendTable(spark, join(folder, "scores"), "log_seq")
        self._features = VersionedStore(
            spark,
            join(folder, "features"),
            {name: keys[0] for name, keys in _FEATURE_JOIN_KEYS.items()},
        )
        if self._features.is_empty():
            features = FeatureTables.build(clean_log(user_log), aux_labels)
            tables = {
                name: getattr(features, name)
                for name in _FEATURE_JOIN_KEYS
                if name != "user_info"
            }
            self._features.commit({**tables, "user_info": user_info})

    def flows(self, feed_df: DataFrame) -> list[Flow]:
        purchases_df = (
            clean_log(feed_df)
            .filter(f"action_type = {PURCHASE}")
            .select("log_seq", *PAIR_KEYS, "event_time")
        )
        return [Flow("scores", purchases_df, self._score)]

    def result(self) -> DataFrame:
        return self._scores.read(_SCORES_SCHEMA)

    def _score(self, batch_df: DataFrame) -> None:
        with materialized(self._scores.missing(batch_df)) as purchases_df:
            affected_keys = {
                key: AffectedKeys.by(purchases_df, key) for key in PAIR_KEYS
            }
            tables = {}
            for name, keys in _FEATURE_JOIN_KEYS.items():
                tables[name] = affected_keys[keys[0]].matching(
                    self._features.rows(name, affected_keys[keys[0]]), keys
                )
            user_info = tables.pop("user_info")
            features_df = FeatureTables(**tables).matrix(purchases_df, user_info)
            self._scores.append(
                with_scores(features_df, self._ensemble).select(
                    *purchases_df.columns, "prob"
                )
            )
