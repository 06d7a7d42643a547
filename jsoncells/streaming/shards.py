"""Sharded state for high-cardinality keys with little state per key.

Spark calls Python once for each state entry that a micro-batch touches, and the call overhead far exceeds
the work for one key. Keys are therefore hashed into shards, and each shard is one state entry, updated as
a table. A micro-batch loads only the shards that it touches, but loads each in full, so use enough shards
to limit each to a few thousand rows.
"""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming.state import GroupState

from jsoncells.sources import filesystem


def with_shard(
    df: DataFrame, key_col: str, n_shards: int, checkpoint_location: str
) -> DataFrame:
    """Add a ``shard`` column by hashing ``key_col``.

    State cannot be resharded, so the shard count from the first run is reused on restart.
    """
    if n_shards < 1:
        raise ValueError(f"at least one shard is needed, got {n_shards}")
    saved_counts = filesystem.list_names(
        df.sparkSession, f"{checkpoint_location}/shards"
    )
    if saved_counts:
        n_shards = int(saved_counts[0])
    else:
        filesystem.make_folder(
            df.sparkSession, f"{checkpoint_location}/shards/{n_shards:d}"
        )
    return df.withColumn("shard", F.pmod(F.xxhash64(key_col), F.lit(n_shards)))


def update_state(
    df: DataFrame,
    key_cols: Sequence[str],
    update_fn: Callable[[pa.Table, pa.Table], tuple[pa.Table, pa.Table]],
    output_schema: str,
) -> DataFrame:
    """Group by ``key_cols`` and maintain an Arrow table of the remaining columns as each group's state.

    ``update_fn`` receives the current state and the group's rows from the micro-batch. It returns the
    new state and the rows to emit, which must match ``output_schema``.
    """
    state_schema = pa.schema(
        {
            field.name: to_arrow_type(field.dataType)
            for field in df.drop(*key_cols).schema
        }
    )

    def update_group(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_rows = pa.concat_tables(
            pa.table(
                [pdf[name].to_numpy() for name in state_schema.names],
                schema=state_schema,
            )
            for pdf in pdfs
        )
        current_state = (
            pa.ipc.open_stream(state.get[0]).read_all()
            if state.exists
            else new_rows.slice(0, 0)
        )
        new_state, changes = update_fn(current_state, new_rows)
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, state_schema) as writer:
            writer.write_table(new_state)
        state.update((buffer.getvalue().to_pybytes(),))
        if len(changes):
            yield changes.to_pandas(use_threads=False)

    return df.groupBy(*key_cols).applyInPandasWithState(
        update_group, output_schema, "kept binary", "append", "NoTimeout"
    )
