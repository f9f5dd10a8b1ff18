"""Run a streaming query over the files that have arrived since its last run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillsight.session import create_literal_df, scratch_scope
from tillsight.sources import Warehouse
from tillsight.sources.batches import has_batch

# Between batches, a partition that the next batch may read is compacted once it has more folders than this.
MAX_FOLDERS = 16


def process_available_files(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    result_table: str,
    opened: Sequence[str],
) -> None:
    """Pass all unprocessed files to ``batch_handler``, then stop.

    ``result_table`` is the table a batch writes last, and ``opened`` lists the tables it reads. The checkpoint is
    stored alongside them, so the next run resumes from it, even after a failure. With no files yet, the result is empty.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        if not has_batch(warehouse.table(result_table), batch_no):
            with scratch_scope():
                batch_handler(batch, batch_no)
            for table_name in opened:
                warehouse.compact(table_name, MAX_FOLDERS)

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{warehouse.root}/_streams/{result_table}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.table(result_table).exists:
        process_batch(create_literal_df(warehouse.spark, [], stream.schema), -1)
