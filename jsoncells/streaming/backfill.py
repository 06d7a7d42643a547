"""Backfill a streaming job's outputs by replaying stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jsoncells.sources import filesystem
from jsoncells.streaming.runtime import stream_rows
from jsoncells.workspace import Workspace


def backfill(
    start_job: Callable[..., StreamingQuery], *tables: DataFrame, num_batches: int = 3
) -> None:
    """Replay each table as a file stream in ``num_batches`` batches, running the job to completion on each.

    ``start_job`` receives one stream per table. The job is restarted for every batch and resumes from its
    own checkpoint, just as it does when a scheduler starts it.
    """
    workspace = Workspace(tables[0].sparkSession)
    spark = workspace.spark
    streams = []
    for table_index, table in enumerate(tables):
        batched_df = table.selectExpr(
            "*", f"pmod(xxhash64(*), {num_batches:d}) AS part"
        )
        batched_df.write.partitionBy("part").parquet(
            workspace.path(f"waiting/{table_index}")
        )
        filesystem.make_folder(spark, workspace.path(f"arrived/{table_index}"))
        streams.append(
            stream_rows(spark, workspace.path(f"arrived/{table_index}"), table.schema)
        )
    for batch_index in range(num_batches):
        for table_index in range(len(tables)):
            if filesystem.exists(
                spark, workspace.path(f"waiting/{table_index}/part={batch_index}")
            ):
                workspace.move(
                    f"waiting/{table_index}/part={batch_index}",
                    f"arrived/{table_index}/{batch_index}",
                )
        start_job(*streams).awaitTermination()
