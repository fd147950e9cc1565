"""Per-user action histories. Each user's rows are limited to the history length before being collected into arrays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.functions.sequences import action_code, pad_or_truncate
from revisit.functions.text import quoted
from revisit.operators.encoding import MERCHANTS, USERS, encode
from revisit.operators.skew import Salts, compute_salts, top_n_per_key, lookup
from revisit.schema import HISTORY_LENGTH, PADDING, PAIR_KEYS, PURCHASE
from revisit.sources.arrow_tables import arrow_reaches, write_batches
from revisit.sources.tables import write_table

MERCHANT_HISTORY = ("hist_merchant_id", "hist_action_type")
# A candidate represents a future purchase, so it uses the shifted purchase action code.
CANDIDATE_ACTION = PURCHASE + 1


def get_earliest_actions(log: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each user's first ``length`` rows in file order, numbered from 1 in ``entry_no``."""
    return top_n_per_key(log, "user_id", ["log_seq"], length, "entry_no")


def get_latest_actions(
    log: DataFrame,
    order: Sequence[str],
    length: int = HISTORY_LENGTH,
    may_be_hot: bool = True,
) -> DataFrame:
    """Return each user's last ``length`` rows by ``order``. ``entry_no`` ascends in that order and ends at -1."""
    latest = top_n_per_key(
        log,
        "user_id",
        [F.desc(column) for column in order],
        length,
        "entry_no",
        may_be_hot,
    )
    return latest.withColumn("entry_no", F.expr("-entry_no"))


def collect_histories(entries: DataFrame, lists: Mapping[str, str]) -> DataFrame:
    """Collect entries into one row per user, with ``kept_rows`` and aligned, unpadded arrays sorted by ``entry_no``.

    ``entries`` comes from :func:`get_earliest_actions` or :func:`get_latest_actions`, which limit the
    rows per user. ``lists`` maps each output array column to its source column; nulls keep their positions.
    """
    fields = ", ".join(
        ["entry_no", *(f"{column} AS {name}" for name, column in lists.items())]
    )
    collected = entries.groupBy("user_id").agg(
        F.expr(f"sort_array(collect_list(struct({fields}))) AS entries")
    )
    return collected.selectExpr(
        "user_id",
        "size(entries) AS kept_rows",
        *(f"entries.{name} AS {name}" for name in lists),
    )


def pad_lists(
    rows: DataFrame, lists: Sequence[str], length: int = HISTORY_LENGTH
) -> DataFrame:
    """Pad or truncate array columns to exactly ``length``. Apply this last to avoid shuffling the padding."""
    return rows.withColumns({name: pad_or_truncate(name, length) for name in lists})


def _pad_batch(
    batch: pa.RecordBatch, lists: Sequence[str], length: int
) -> pa.RecordBatch:
    for name in lists:
        entries = batch[name].flatten()
        is_entry = (
            np.arange(length)
            < batch[name].value_lengths().fill_null(0).to_numpy()[:, None]
        ).ravel()
        values = np.full(len(is_entry), PADDING, entries.type.to_pandas_dtype())
        is_null = np.zeros_like(is_entry)
        values[is_entry], is_null[is_entry] = (
            entries.fill_null(PADDING),
            entries.is_null(),
        )
        padded = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * length, pa.array(values, mask=is_null)
        )
        batch = batch.set_column(batch.schema.get_field_index(name), name, padded)
    return batch


def write_padded(
    rows: DataFrame, lists: Sequence[str], path: str, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Pad array columns as in :func:`pad_lists`, write the rows to a new table, and read it back.

    Spark processes array elements one at a time, and most of them are padding. If Arrow can access ``path``,
    the tasks pad and encode whole batches instead.
    """
    if not arrow_reaches(rows.sparkSession, path):
        return write_table(pad_lists(rows, lists, length), path)
    truncated = rows.withColumns({name: F.slice(name, 1, length) for name in lists})
    return write_batches(
        truncated, path, partial(_pad_batch, lists=lists, length=length)
    )


def build_merchant_histories(
    log: DataFrame,
    vocabularies: DataFrame,
    length: int = HISTORY_LENGTH,
    unknown_code: int | None = None,
) -> DataFrame:
    """Build unpadded arrays of merchant codes and shifted action codes from each user's first rows in a cleaned log.

    Null codes are filled with ``unknown_code``, if given. This is much cheaper than replacing array elements later.
    """
    actions = log.select(
        "log_seq", *PAIR_KEYS, action_code("action_type").alias("action_code")
    )
    entries = encode(
        get_earliest_actions(actions, length),
        vocabularies,
        [MERCHANTS],
        compute_salts(actions, ["merchant_id"]),
    )
    code_columns = ["merchant_code", "action_code"]
    filled = (
        entries if unknown_code is None else entries.fillna(unknown_code, code_columns)
    )
    return collect_histories(filled, dict(zip(MERCHANT_HISTORY, code_columns)))


def with_codes(
    candidates: DataFrame, vocabularies: DataFrame, salts: Salts
) -> DataFrame:
    """Add ``user_code``, ``merchant_code`` and ``action_type`` to candidates, using the same encoding as histories.

    The user vocabulary grows with the log, so it is never broadcast. It is joined last
    so that :func:`with_histories` can reuse the shuffle.
    """
    encoded = encode(candidates, vocabularies, [MERCHANTS], salts)
    encoded = encode(encoded, vocabularies, [USERS], salts, may_broadcast=False)
    encoded = encoded.select(
        *map(quoted, candidates.columns), USERS.code_column, MERCHANTS.code_column
    )
    return encoded.withColumn("action_type", F.lit(CANDIDATE_ACTION))


def with_histories(
    candidates: DataFrame, histories: DataFrame, salts: Salts
) -> DataFrame:
    """Join each user's history from :func:`build_merchant_histories`. Apply this last, as it makes rows much wider."""
    return lookup(
        candidates,
        histories.select("user_id", *MERCHANT_HISTORY),
        ["user_id"],
        salts=salts,
    )


def evaluate_history_lengths(
    log: DataFrame, candidates: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """For each length, report truncated users, lost rows, padding share and candidates whose merchant is cut off."""
    actions = log.select("log_seq", *PAIR_KEYS)
    pair_counts = actions.groupBy(*PAIR_KEYS).agg(F.expr("count(*) AS actions"))
    user_counts = pair_counts.groupBy("user_id").agg(F.expr("sum(actions) AS actions"))
    first_entries = (
        get_earliest_actions(actions, max(lengths))
        .groupBy(*PAIR_KEYS)
        .agg(F.expr("min(entry_no) AS first_entry"))
    )
    logged_candidates = (
        candidates.groupBy(*PAIR_KEYS)
        .agg(F.expr("count(*) AS copies"))
        .join(pair_counts, list(PAIR_KEYS))
        .join(first_entries, list(PAIR_KEYS), "left")
    )
    users_and_candidates = user_counts.select("actions").unionByName(
        logged_candidates.select("copies", "first_entry"), allowMissingColumns=True
    )
    metrics_sql = ", ".join(f"""struct(
            {length} AS max_length,
            count(actions) AS user_count,
            count_if(actions > {length}) AS cut_users,
            coalesce(sum(actions - {length}) FILTER (WHERE actions > {length}), 0) AS lost_rows,
            try_divide(sum(greatest({length} - actions, 0)), count(actions) * {length}) AS padding_share,
            coalesce(sum(copies) FILTER (WHERE first_entry IS NULL OR first_entry > {length}), 0) AS blind_candidates
        )""" for length in lengths)
    return users_and_candidates.selectExpr(f"array({metrics_sql}) AS costs").selectExpr(
        "inline(costs)"
    )
