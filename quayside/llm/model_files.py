"""Save and load trained models as JSON, for later use on unlabelled corpora.

Any file system that Spark can access is supported. Writes are atomic and never overwrite a file.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from quayside import storage
from quayside.llm.language.identify import LanguageModel
from quayside.llm.language.network import ByteNetwork
from quayside.llm.pii.field import RandomField
from quayside.llm.pii.skip_chain import NUM_EDGE_TYPES, NUM_FEATURES, LABELS
from quayside.llm.pii.tagging import Tagger


def save_model(spark: SparkSession, model: LanguageModel | Tagger, path: str) -> None:
    storage.create_text(
        spark, path, json.dumps(asdict(model), default=np.ndarray.tolist)
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    payload = json.loads(storage.read_text(spark, path))
    network = (
        ByteNetwork(**_deserialize_weights(payload["network"]))
        if payload["network"]
        else None
    )
    return LanguageModel(
        tuple(payload["languages"]), network, tuple(payload["scripts"])
    )


def load_tagger(spark: SparkSession, path: str) -> Tagger:
    """Load a tagger. Raise ``ValueError`` on a label, feature or edge type count mismatch."""
    field = RandomField(
        **_deserialize_weights(json.loads(storage.read_text(spark, path))["field"])
    )
    dimensions = (*field.node_weights.shape, field.edge_weights.shape[-1])
    if dimensions != (len(LABELS), NUM_FEATURES, NUM_EDGE_TYPES):
        raise ValueError(
            f"{path} was trained with other features, and must be trained again"
        )
    return Tagger(field)


def _deserialize_weights(payload: dict[str, list]) -> dict[str, np.ndarray]:
    return {name: np.array(values, np.float32) for name, values in payload.items()}
