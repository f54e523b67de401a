"""Base classes that turn dataclasses into ``pyspark.ml`` stages.

``DataclassEstimator`` is an ``Estimator`` and ``DataclassTransformer`` is a ``Model``, so both can
be used in a ``Pipeline``. A transformer is saved and loaded like any other Spark model, alone or
inside a ``PipelineModel``.
"""

import dataclasses
import json
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from tabwright.execution import create_small_df

# The ``array<double>`` column that encoders write and models read.
FEATURES_COL = "features"


class DataclassEstimator(Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


class DataclassTransformer(Model, MLWritable, MLReadable):
    """A transformer that stores its state in dataclass fields: JSON values, models or DataFrames."""

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _TransformerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TransformerReader(cls)


def save_model(model: MLWritable, path: str, replace: bool = False) -> None:
    """Save a transformer, ``PipelineModel`` or MLlib model, overwriting only if ``replace``."""
    writer = model.write()
    (writer.overwrite() if replace else writer).save(path)


def load_model(spark: SparkSession, path: str) -> Any:
    """Load the model at ``path``, resolving its class from the saved metadata."""
    return DefaultParamsReader.loadParamsInstance(path, spark)


class _TransformerWriter(MLWriter):
    def __init__(self, stage: DataclassTransformer) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        values, model_fields, table_fields = {}, [], []
        for field in dataclasses.fields(self.stage):
            value = getattr(self.stage, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{field.name}")
                table_fields.append(field.name)
            elif isinstance(value, MLWritable):
                value.save(f"{path}/{field.name}")
                model_fields.append(field.name)
            else:
                values[field.name] = value
        class_name = f"{type(self.stage).__module__}.{type(self.stage).__name__}"
        state = {"values": values, "models": model_fields, "tables": table_fields}
        metadata = json.dumps({"class": class_name, "uid": self.stage.uid, **state})
        create_small_df(self.sparkSession, [[metadata]], "value string").write.text(
            f"{path}/metadata"
        )


class _TransformerReader(MLReader):
    def __init__(self, kind: type[DataclassTransformer]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> DataclassTransformer:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        models = {
            name: load_model(spark, f"{path}/{name}") for name in metadata["models"]
        }
        tables = {
            name: spark.read.parquet(f"{path}/{name}") for name in metadata["tables"]
        }
        stage = self.kind(**metadata["values"], **models, **tables)
        stage.uid = metadata["uid"]
        return stage
