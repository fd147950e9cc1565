"""Build the feature matrix by joining user, merchant and pair behaviour features to candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.functions.text import quoted
from revisit.operators.activity import (
    MERCHANT,
    PAIR,
    USER,
    build_activity_profile,
    filter_before_cutoffs,
    build_shopper_profiles,
    build_user_and_pair_profiles,
)
from revisit.operators.candidates import with_profile
from revisit.operators.indicators import OneHotEncoding, one_hot_encode
from revisit.operators.skew import (
    Salts,
    compute_salts,
    estimate_join_partitions,
    lookup,
)
from revisit.schema import (
    AGE_RANGES,
    BEHAVIOUR_FEATURES,
    GENDERS,
    NOT_A_CANDIDATE,
    PAIR_KEYS,
)

PROFILE_ENCODINGS = (
    OneHotEncoding("age_range", "age", AGE_RANGES),
    OneHotEncoding("gender", "g", GENDERS),
)


def count_non_candidates(aux_labels: DataFrame) -> DataFrame:
    """Compute ``m10``, the number of rows per merchant that ``aux_labels`` marks as non-candidates."""
    return (
        aux_labels.filter(f"label = {NOT_A_CANDIDATE}")
        .groupBy("merchant_id")
        .agg(F.expr("count(*) AS m10"))
    )


@dataclass(frozen=True)
class FeatureTables:
    """User, merchant and pair behaviour features, ready to be joined to candidates.

    Hot join keys are salted. If ``salts`` is omitted, it is computed from the candidates.
    """

    users: DataFrame
    pairs: DataFrame
    merchants: DataFrame
    non_candidates: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def build(
        cls,
        log: DataFrame,
        aux_labels: DataFrame,
        candidates: DataFrame | None = None,
        cutoffs: Sequence[date] | None = None,
    ) -> FeatureTables:
        """Build feature tables from the full cleaned log or, with ``cutoffs``, from days strictly before each cutoff.

        If ``candidates`` is given, pair features are computed only for those pairs.
        """
        user_grain = USER
        pair_grain = PAIR
        merchant_grain = MERCHANT
        scope = ()
        if cutoffs is not None:
            user_grain, pair_grain, merchant_grain = (
                replace(grain, cutoffs=tuple(cutoffs))
                for grain in (USER, PAIR, MERCHANT)
            )
            log = filter_before_cutoffs(log, cutoffs)
            scope = ("cutoff",)
        if candidates is None:
            users, pairs = build_shopper_profiles(log, user_grain, pair_grain)
        else:
            users, pairs = build_user_and_pair_profiles(
                log, user_grain, pair_grain, candidates
            )
        return cls(
            users,
            pairs,
            build_activity_profile(log, merchant_grain),
            count_non_candidates(aux_labels),
            scope,
        )

    def behaviour(self, candidates: DataFrame, salts: Salts | None = None) -> DataFrame:
        """Join the 32 behaviour features on ``user_id`` and ``merchant_id``, filling missing values with 0."""
        return self._behaviour(
            candidates,
            salts or compute_salts(candidates, PAIR_KEYS),
            estimate_join_partitions(candidates),
        )

    def _behaviour(
        self, candidates: DataFrame, salts: Salts, num_partitions: int | None
    ) -> DataFrame:
        # Each join shuffles the columns added by earlier joins, so join the narrowest table first.
        joined = lookup(candidates, self.non_candidates, ["merchant_id"], salts=salts)
        joined = lookup(
            joined,
            self.pairs,
            [*self.scope, *PAIR_KEYS],
            salts=salts,
            partitions=num_partitions,
        )
        joined = lookup(
            joined,
            self.users,
            [*self.scope, "user_id"],
            salts=salts,
            partitions=num_partitions,
        )
        # The merchant table can usually be broadcast, which preserves partitioning and avoids the widest shuffle.
        joined = lookup(
            joined, self.merchants, [*self.scope, "merchant_id"], salts=salts
        )
        feature_exprs = (
            f"coalesce({feature}, 0) AS {feature}" for feature in BEHAVIOUR_FEATURES
        )
        return joined.selectExpr(*map(quoted, candidates.columns), *feature_exprs)

    def matrix(
        self, candidates: DataFrame, user_info: DataFrame, salts: Salts | None = None
    ) -> DataFrame:
        """Add all 44 features: behaviour features plus one-hot columns for every documented age range and gender."""
        salts = salts or compute_salts(candidates, PAIR_KEYS)
        enriched = with_profile(candidates, user_info, salts).drop("has_profile")
        return one_hot_encode(
            self._behaviour(enriched, salts, estimate_join_partitions(candidates)),
            PROFILE_ENCODINGS,
        )


def _explode_cutoffs(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    return df.select(F.explode(F.lit(sorted(set(cutoffs)))).alias("cutoff"), "*")


def with_features_at_cutoff(
    candidates: DataFrame,
    log: DataFrame,
    user_info: DataFrame,
    aux_labels: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Add point-in-time features from days strictly before each row's ``cutoff``, which must be in ``cutoffs``."""
    return FeatureTables.build(log, aux_labels, candidates, cutoffs).matrix(
        candidates, user_info
    )


def build_features_at_cutoffs(
    candidates: DataFrame,
    log: DataFrame,
    user_info: DataFrame,
    aux_labels: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Build the feature matrix for each ``cutoff``, using only actions dated strictly before it."""
    return with_features_at_cutoff(
        _explode_cutoffs(candidates, cutoffs), log, user_info, aux_labels, cutoffs
    )
