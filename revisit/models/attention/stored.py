"""Batch inference with a pretrained network stored in the ``merchant_vectors`` and ``network_layers`` tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.functions.sequences import action_code
from revisit.models.arrays import matrix, flatten_list_column, sigmoid
from revisit.models.attention.network import Embedded, Pooling, Prediction
from revisit.operators.histories import (
    CANDIDATE_ACTION,
    collect_histories,
    get_earliest_actions,
)
from revisit.operators.skew import Salts, compute_salts, lookup
from revisit.schema import ACTION_TYPES, HISTORY_LENGTH, PADDING, PAIR_KEYS, InputError
from revisit.session import ship_package, run_concurrently

ACTION_TABLE = "action_embedding"
ATTENTION_LAYERS = ("att_hidden", "att_out")
HEAD_LAYERS = ("dense_1", "dense_2", "dense_out")
# Layers are serialised with every task, so their size is checked first. Merchant embeddings are joined instead.
MAX_LAYER_WEIGHTS = 4_000_000
_INFERENCE_BATCH_SIZE = 256


def _read_layers(network_layers: DataFrame) -> dict[str, np.ndarray]:
    layer_names = (ACTION_TABLE, *ATTENTION_LAYERS, *HEAD_LAYERS)
    layers_df = network_layers.filter(f"layer_name IN {layer_names}").select(
        "layer_name", "kernel", "bias"
    )
    weight_count = layers_df.selectExpr(
        "coalesce(sum(size(flatten(kernel)) + size(bias)), 0)"
    ).first()[0]
    if weight_count > MAX_LAYER_WEIGHTS:
        raise InputError(
            f"the stored layers have {weight_count} weights; at most {MAX_LAYER_WEIGHTS} are supported"
        )
    stored_layers = {name: (kernel, bias) for name, kernel, bias in layers_df.collect()}
    layers = {}
    for name in layer_names:
        if name not in stored_layers:
            raise InputError(f"the stored network lacks the layer {name}")
        kernel, bias = stored_layers[name]
        if any(len(row) != len(bias) for row in kernel):
            raise InputError(
                f"the kernel of layer {name} does not fit its bias of {len(bias)} outputs"
            )
        layers[name] = np.array([*kernel, bias], dtype=float)
    return layers


def _validate_layer_shapes(
    layers: dict[str, np.ndarray], layer_names: Sequence[str], width: int
) -> None:
    for name in layer_names:
        if len(layers[name]) - 1 != width:
            raise InputError(
                f"layer {name} takes {len(layers[name]) - 1} inputs, but is given {width}"
            )
        width = layers[name].shape[1]
    if width != 1:
        raise InputError(f"layer {layer_names[-1]} must have one output, not {width}")


@dataclass(frozen=True)
class _Weights:
    """Validated layer weights and action embeddings. Padding and unknown actions map to the zero vector."""

    merchant_width: int
    actions: np.ndarray
    attention: list[np.ndarray]
    head: list[np.ndarray]

    def embed(self, pairs: pa.RecordBatch) -> Embedded:
        action_codes, lengths = flatten_list_column(pairs["actions"])
        purchase_embeddings = self.actions[np.full(len(pairs), CANDIDATE_ACTION)]
        queries = np.hstack(
            [matrix(pairs["embedding"], self.merchant_width), purchase_embeddings]
        )
        keys = np.hstack(
            [
                matrix(pairs["vectors"].flatten(), self.merchant_width),
                self.actions[action_codes],
            ]
        )
        return Embedded(
            queries.T,
            queries.T,
            np.ascontiguousarray(keys.T),
            flatten_list_column(pairs["copies"])[0],
            lengths,
        )

    def pool(self, batch: Embedded) -> np.ndarray:
        return Pooling(batch, self.attention).pooled

    def score(self, batch: Embedded) -> np.ndarray:
        return sigmoid(Prediction(batch, self.attention, self.head).log_odds)[None]


class PretrainedNetwork:
    """A pretrained network whose inputs are a candidate merchant and the user's earliest actions."""

    def __init__(self, merchant_vectors: DataFrame, network_layers: DataFrame):
        """Load the layers and validate their shapes against each other and the merchant embeddings."""
        layers = _read_layers(network_layers)
        actions = layers[ACTION_TABLE][:-1]
        if len(actions) != len(ACTION_TYPES) + 1:
            raise InputError(
                f"layer {ACTION_TABLE} must have {len(ACTION_TYPES) + 1} rows, not {len(actions)}"
            )
        actions[PADDING] = 0
        min_width, width = merchant_vectors.selectExpr(
            "min(size(embedding))", "max(size(embedding))"
        ).first()
        if min_width != width:
            raise InputError(
                f"merchant vectors differ in width, from {min_width} to {width}"
            )
        if width is None:
            width = (len(layers[HEAD_LAYERS[0]]) - 1) // 2 - actions.shape[1]
        self._key_width = width + actions.shape[1]
        _validate_layer_shapes(layers, ATTENTION_LAYERS, 4 * self._key_width)
        _validate_layer_shapes(layers, HEAD_LAYERS, 2 * self._key_width)
        attention, head = (
            [layers[name] for name in names]
            for names in (ATTENTION_LAYERS, HEAD_LAYERS)
        )
        self._weights = _Weights(width, actions, attention, head)
        self._vectors = merchant_vectors.select("merchant_id", "embedding")

    def entry_vectors(self, log: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
        """Return one row per history entry of a cleaned log, with its merchant and action embeddings concatenated."""
        entries = self._with_vectors(
            _get_history_entries(log, length), compute_salts(log, ["merchant_id"])
        )
        action_vector = F.get(F.lit(self._weights.actions.tolist()), "action_code")
        embedding = F.concat("embedding", action_vector).alias("embedding")
        return entries.select(
            "user_id", "entry_no", "merchant_id", "has_vector", embedding
        )

    def pool(
        self, candidates: DataFrame, log: DataFrame, length: int = HISTORY_LENGTH
    ) -> DataFrame:
        """Add ``history_length`` and the attention-weighted sum of the history, as columns ``p1``, ``p2``, etc."""
        output_columns = [f"p{i}" for i in range(1, self._key_width + 1)]
        return self._per_pair(
            candidates, log, length, self._weights.pool, output_columns
        )

    def score(
        self, candidates: DataFrame, log: DataFrame, length: int = HISTORY_LENGTH
    ) -> DataFrame:
        """Add the network's predicted probability as ``prob``."""
        return self._per_pair(
            candidates, log, length, self._weights.score, ["prob"]
        ).drop("history_length")

    def _with_vectors(self, df: DataFrame, salts: Salts) -> DataFrame:
        return lookup(df, self._vectors, ["merchant_id"], salts=salts).withColumns(
            {
                "has_vector": F.expr("embedding IS NOT NULL"),
                "embedding": F.expr(
                    f"coalesce(embedding, array_repeat(0D, {self._weights.merchant_width}))"
                ),
            }
        )

    def _per_pair(
        self,
        candidates: DataFrame,
        log: DataFrame,
        length: int,
        forward: Callable[[Embedded], np.ndarray],
        output_columns: Sequence[str],
    ) -> DataFrame:
        """Run ``forward`` once per distinct pair on its deduplicated history, and join the output to ``candidates``."""
        ship_package(candidates.sparkSession)
        log_salts, candidate_salts = run_concurrently(
            log.sparkSession,
            lambda: compute_salts(log, ["merchant_id"]),
            lambda: compute_salts(candidates, PAIR_KEYS),
        )
        distinct_entries = (
            _get_history_entries(log, length)
            .groupBy(*PAIR_KEYS, "action_code")
            .agg(F.expr("min(entry_no) AS entry_no"), F.expr("int(count(*)) AS copies"))
        )
        list_columns = {
            "vectors": "embedding",
            "actions": "action_code",
            "copies": "copies",
        }
        histories = collect_histories(
            self._with_vectors(distinct_entries, log_salts), list_columns
        ).selectExpr(
            "user_id",
            *list_columns,
            "aggregate(copies, 0, (total, each) -> total + each) AS history_length",
        )
        pairs = self._with_vectors(
            candidates.select(*PAIR_KEYS).distinct(), candidate_salts
        )
        pairs = lookup(pairs, histories, ["user_id"], salts=candidate_salts)
        weights = self._weights
        passthrough = [*PAIR_KEYS, "history_length"]

        def run_inference(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _INFERENCE_BATCH_SIZE):
                    minibatch = batch.slice(start, _INFERENCE_BATCH_SIZE)
                    yield pa.record_batch(
                        [
                            *minibatch.select(passthrough).columns,
                            *forward(weights.embed(minibatch)),
                        ],
                        [*passthrough, *output_columns],
                    )

        schema = pairs.selectExpr(
            *passthrough, *(f"0D AS {name}" for name in output_columns)
        ).schema
        results = pairs.fillna({"history_length": 0}).mapInArrow(run_inference, schema)
        return lookup(candidates, results, PAIR_KEYS, salts=candidate_salts)


def _get_history_entries(log: DataFrame, length: int) -> DataFrame:
    code = F.coalesce(action_code("action_type"), F.lit(PADDING)).alias("action_code")
    return get_earliest_actions(log.select("log_seq", *PAIR_KEYS, code), length)
