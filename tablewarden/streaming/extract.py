"""Id-based incremental extract over a file stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablewarden.extract.control import ControlTable, get_watermark
from tablewarden.extract.publish import publish_csv
from tablewarden.extract.strategies import IdIncrement
from tablewarden.functions.columns import row_fingerprint
from tablewarden.operators.cleanse import cleanse
from tablewarden.sources.csv import read_csv
from tablewarden.sources.datasets import current_paths
from tablewarden.sources.files import Stage
from tablewarden.sources.tables import small_table
from tablewarden.streaming.arrivals import deduplicate_within_arrow_batches
from tablewarden.streaming.base import StreamJob


class IncrementalExtract(StreamJob):
    """Deduplicates, cleanses and exports rows with an id above ``start_mark``, as one CSV dataset per batch.

    The checkpoint tracks processed files, so rows are filtered by the initial watermark rather than the current
    one. Unlike the daily extract, this also captures low ids that are committed late. Duplicates can arrive at
    any time, so a 16-byte fingerprint of every exported row is kept in the state store indefinitely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        schema: StructType | str,
        key: str,
        start_mark: int = 0,
    ):
        super().__init__(spark, path)
        self.table, self.schema = table, schema
        self.strategy = IdIncrement(key)
        self.control = ControlTable.beside(self.folder)
        self.start_mark = self._first_start_mark(start_mark)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        new_rows = df.filter(self.strategy.key(df) > self.start_mark)
        hash_cols = dict(zip(("_high", "_low"), row_fingerprint(df)))
        deduplicated = deduplicate_within_arrow_batches(
            new_rows.withColumns(hash_cols), list(hash_cols)
        ).dropDuplicates(list(hash_cols))
        return cleanse(deduplicated.drop(*hash_cols)).writeStream.foreachBatch(
            self._publish
        )

    def result(self) -> DataFrame:
        paths = [
            path
            for name in self.folder.names()
            for path in current_paths(self.folder, name)
        ]
        return read_csv(self.spark, paths, self.schema)

    def _first_start_mark(self, watermark: int) -> int:
        """Return the initial watermark, persisting it on the first run so that restarts select the same rows."""
        watermark_path = "_start/mark.txt"
        if self.folder.exists(watermark_path):
            return int(self.spark.read.text(self.folder / watermark_path).first().value)
        with Stage(self.folder) as stage:
            stage.write_text("mark", str(watermark))
            stage.publish("mark", watermark_path)
        return watermark

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        """Publish a batch as CSV, and only then advance the watermark. A replayed batch overwrites its own dataset."""
        name = f"{self.table}_{batch_id:012d}.csv"
        last_id = publish_csv(
            batch, self.folder, name, last_id=F.max(self.strategy.key(batch))
        )["last_id"]
        if last_id is not None and last_id > get_watermark(
            self.control.marks(), self.table
        ):
            watermark_update = small_table(
                self.spark, [(self.table, last_id)], "table_name string, last_id bigint"
            )
            self.control.upsert_marks(watermark_update)
