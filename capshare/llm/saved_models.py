"""Save and load fitted models, so later deliveries are scored or encoded exactly like the first.

A model is a named tuple of arrays and scalars. It is stored as a single Parquet row with one column per field, in
NumPy's format, so it can be saved anywhere Spark can write and loading it executes no code.
"""

from __future__ import annotations

from io import BytesIO
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from capshare.sources.files import Location
from capshare.sources.tables import InputError

Model = TypeVar("Model", bound=NamedTuple)


def save_model(spark: SparkSession, model: NamedTuple, folder: str) -> None:
    """Append a model to ``folder``. Earlier versions are retained, and ``load_model`` returns the latest."""
    model_df = spark.createDataFrame(
        pa.table({name: [_to_bytes(value)] for name, value in model._asdict().items()})
    )
    model_df.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.parquet(
        folder, mode="append"
    )


def load_model(
    spark: SparkSession, model_class: type[Model], folder: str
) -> Model | None:
    """Load the latest model from ``folder``, or return None if no save has completed there."""
    if not any(name.endswith(".parquet") for name in Location(spark, folder).names()):
        return None
    models_df = spark.read.parquet(folder)
    if models_df.columns != [*model_class._fields, "saved_at"]:
        raise InputError(f"{folder} holds something other than {model_class.__name__}")
    arrays = (
        np.load(BytesIO(field), allow_pickle=False)
        for field in models_df.orderBy(F.desc("saved_at")).first()[:-1]
    )
    return model_class(*(array if array.ndim else array.item() for array in arrays))


def _to_bytes(value: np.typing.ArrayLike) -> bytes:
    np.save(buffer := BytesIO(), value, allow_pickle=False)
    return buffer.getvalue()
