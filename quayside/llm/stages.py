"""Run pipeline stages, persisting each output as Parquet so that an interrupted run can resume.

Each stage attempt writes to a new subdirectory, which is recorded in a manifest on completion.
Nothing is ever overwritten, and partial output from a failed attempt is never read.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside import storage

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageManifest:
    """The input path, output path, row count, duration and output schema of a completed stage."""

    source: str
    path: str
    rows: int
    seconds: float
    schema: dict


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    tables_path: str,
    output_dir: str,
) -> DataFrame:
    """Run ``stages`` in order on ``docs``, read from ``tables_path``, and return the final output.

    A stage is skipped if its manifest ``<name>.json`` exists in ``output_dir``, so use a new
    directory when the tables or settings change. Raises ``ValueError`` if a manifest records a
    different source.
    """
    spark = docs.sparkSession
    source = storage.qualify_path(spark, tables_path)
    for name, stage in stages:
        if not storage.exists(spark, _manifest_path(output_dir, name)):
            start_time = time.monotonic()
            path = storage.qualify_path(
                spark, storage.join(output_dir, f"{name}-{uuid.uuid4().hex}")
            )
            result = stage(spark, docs, tables_path)
            result.write.parquet(path)
            schema = result.schema.jsonValue()
            num_rows = _read_stage_output(spark, path, schema).count()
            seconds = time.monotonic() - start_time
            manifest_dict = asdict(
                StageManifest(source, path, num_rows, round(seconds, 1), schema)
            )
            storage.create_text(
                spark, _manifest_path(output_dir, name), json.dumps(manifest_dict)
            )
        manifest = read_manifest(spark, output_dir, name)
        if manifest.source != source:
            raise ValueError(
                f"{name} in {output_dir} was made from {manifest.source}, not {source}"
            )
        log.info("%s: %d rows in %s", name, manifest.rows, manifest.path)
        docs = _read_stage_output(spark, manifest.path, manifest.schema)
        source = manifest.path
    return docs


def read_manifest(spark: SparkSession, output_dir: str, name: str) -> StageManifest:
    return StageManifest(
        **json.loads(storage.read_text(spark, _manifest_path(output_dir, name)))
    )


def _manifest_path(output_dir: str, name: str) -> str:
    return storage.join(output_dir, f"{name}.json")


def _read_stage_output(spark: SparkSession, path: str, schema: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(schema)).parquet(
        storage.literal_path(path)
    )
