"""``mapInArrow`` wrappers for steps with no native Spark expression, such as unzipping."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tillhouse)


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[Mapping]],
    input_cols: Sequence[str],
    output_ddl: str,
    *,
    drop: Sequence[str] = (),
    batch_rows: int = 64,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and emit one row per mapping it yields.

    The result has the columns of ``df``, except ``drop``, followed by those in ``output_ddl``.
    Data is transferred in Arrow batches, and a task buffers at most ``batch_rows`` results.
    """
    passthrough_schema = df.drop(*drop).schema
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_args = enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols))
            )
            results = (
                (index, result)
                for index, values in indexed_args
                for result in func(*values)
            )
            for chunk in batched(results, batch_rows):
                row_indices, values = zip(*chunk)
                passthrough = batch.select(passthrough_cols).take(pa.array(row_indices))
                output_batch = pa.RecordBatch.from_pylist(values, arrow_schema)
                yield pa.record_batch(
                    passthrough.columns + output_batch.columns,
                    passthrough_cols + output_schema.names,
                )

    return df.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + output_schema.fields)
    )


def flat_map_batches(
    df: DataFrame,
    func: Callable[..., Iterable[pa.RecordBatch]],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Like ``flat_map``, but ``func`` yields Arrow batches and ``input_cols`` are dropped."""
    schema = StructType(
        df.drop(*input_cols).schema.fields + StructType.fromDDL(output_ddl).fields
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(input_cols)
            for index in range(len(batch)):
                for output_batch in func(
                    *(batch[name][index].as_py() for name in input_cols)
                ):
                    repeated_rows = passthrough.take(
                        pa.repeat(index, len(output_batch))
                    )
                    yield pa.record_batch(
                        repeated_rows.columns + output_batch.columns, schema.names
                    )

    return df.mapInArrow(process_partition, schema)
