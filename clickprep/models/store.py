"""Persist fitted models by name and export them for use outside Spark."""

import json
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from clickprep.models.evaluation import EvaluationMetrics
from clickprep.models.linear import ClickModel
from clickprep.operators.encoding import FeatureLayout
from clickprep.schemas import DOUBLE, LONG, TEXT, columns
from clickprep.session import resolve_hadoop_path
from clickprep.sources.warehouse import TableLayout, AtomicTable

_MODEL_TABLE_LAYOUT = TableLayout(
    columns(
        name=TEXT,
        training_version=TEXT,
        encoders=TEXT,
        layout_digest=TEXT,
        penalty=DOUBLE,
        intercept=DOUBLE,
        weights=ArrayType(DOUBLE),
        train_rows=LONG,
        test_rows=LONG,
        test_positives=LONG,
        baseline_log_loss=DOUBLE,
        log_loss=DOUBLE,
        mean_probability=DOUBLE,
        auc=DOUBLE,
    ),
    partition_by=("training_version", "name"),
)


class ModelStore(AtomicTable):
    """A table with one row per model, so that a model and its metrics are saved atomically.

    Names are scoped by training set version, so models from different versions never collide.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        super().__init__(spark, name, _MODEL_TABLE_LAYOUT)

    def names(self, training_version: str) -> set[str]:
        return {
            name for version, name in self.partitions() if version == training_version
        }

    def save(
        self,
        models: Mapping[str, tuple[ClickModel, EvaluationMetrics]],
        training_version: str,
    ) -> None:
        """Upsert each model and its metrics by name and training version."""
        rows = [
            {
                "name": name,
                "training_version": training_version,
                **asdict(model),
                **asdict(metrics),
            }
            for name, (model, metrics) in models.items()
        ]
        arrow_table = pa.Table.from_pylist(rows).select(
            _MODEL_TABLE_LAYOUT.schema.names
        )
        self.replace(
            self.spark.createDataFrame(arrow_table, _MODEL_TABLE_LAYOUT.schema)
        )

    def load(self, name: str, training_version: str) -> ClickModel:
        partition_filter = (col("name") == name) & (
            col("training_version") == training_version
        )
        row = self.read().filter(partition_filter).first()
        if row is None:
            raise KeyError(
                f"{self.name} holds no model {name!r} of version {training_version!r}"
            )
        metadata = row.penalty, row.encoders, row.layout_digest
        return ClickModel(tuple(row.weights), row.intercept, *metadata)


def export_model(
    spark: SparkSession,
    model: ClickModel,
    layout: FeatureLayout,
    path: str,
    replace: bool = False,
) -> None:
    """Write the weights and feature layout as one JSON file on any Hadoop-compatible file system.

    The file is written to a temporary path and then renamed, so readers never see a partial write.
    Fails if the file already exists, unless ``replace`` is set.
    """
    model.require_layout(layout)
    model_json = json.dumps({"layout": layout.describe(), **asdict(model)}, indent=1)
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, target_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop.Path(target_path.getParent(), f".{uuid.uuid4().hex}.unfinished")
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    try:
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(bytearray(model_json.encode()))
        file_context = hadoop.FileContext.getFileContext(
            target_path.toUri(), file_system.getConf()
        )
        file_context.rename(temp_path, target_path, rename_options)
    finally:
        file_system.delete(temp_path, False)
