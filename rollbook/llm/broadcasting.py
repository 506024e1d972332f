"""UDFs that broadcast a small model, such as a trie or a vocabulary, and apply it to every row."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rollbook.llm.memory import limit_arrow_batches, release_memory

MAX_MODEL_BYTES = 256 * 2**20


def create_broadcast_udf(
    spark: SparkSession, function: Callable, result_type: str
) -> Callable[..., Column]:
    """Wrap a scalar Python function in a UDF that runs on Arrow batches.

    The function is broadcast along with everything it references, and is rejected if its
    serialized size exceeds `MAX_MODEL_BYTES`. Values are converted to Python objects one row at a
    time, so a task needs little memory beyond its current batch.
    """
    payload = cloudpickle.dumps(function)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(f"A model of {len(payload)} bytes is too large to broadcast.")
    broadcast_payload = spark.sparkContext.broadcast(payload)
    limit_arrow_batches(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply_model(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        model = pickle.loads(broadcast_payload.value)
        for batch in batches:
            rows = zip(*batch) if isinstance(batch, tuple) else zip(batch)
            yield pa.array(
                [model(*(value.as_py() for value in row)) for row in rows], arrow_type
            )
        del model
        release_memory()

    return apply_model
