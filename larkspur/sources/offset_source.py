"""A user-defined, offset-based, partitioned stream source over a Parquet table.

Offsets are values of an increasing arrival column (such as ``seq``). Each
micro-batch covers the offsets after the last committed one up to the newest
present. The Parquet footers' statistics tell which row groups hold offsets in
that range; row groups outside it are not read at all. Each input partition
reads one row group, once, in batches, and keeps the rows of the offset range. Paths may
be local or name a shared file system (``hdfs://``, ``s3://``, ``gs://``), of which
only the footers and those row groups are fetched. A restart resumes after the
last committed offset, which Spark keeps in the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "offset_table"


def open_path(path: str):
    """The file system that ``path`` names, and the path within it."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


class RowGroup(InputPartition):
    """One row group of a Parquet file, and the offset range (low, high] to keep."""

    def __init__(self, path: str, row_group: int, low: int, high: int):
        self.path = path
        self.row_group = row_group
        self.low = low
        self.high = high


class OffsetTableStreamReader(DataSourceStreamReader):
    def __init__(self, schema, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.column = options.get("offset_column", "seq")

    def _row_groups(self):
        """(file, row group, min offset, max offset) for every row group, from the footers."""
        import pyarrow.dataset as ds
        files, path = open_path(self.path)
        out = []
        for fragment in ds.dataset(path, format="parquet", filesystem=files).get_fragments():
            meta = fragment.metadata
            idx = meta.schema.names.index(self.column)
            for g in range(meta.num_row_groups):
                stats = meta.row_group(g).column(idx).statistics
                known = stats is not None and stats.has_min_max
                out.append((fragment.path, g, *((stats.min, stats.max) if known else (None, None))))
        return out

    def _bounds(self):
        known = [(lo, hi) for _, _, lo, hi in self._row_groups() if lo is not None]
        if not known:
            return None, None
        return min(lo for lo, _ in known), max(hi for _, hi in known)

    def initialOffset(self) -> dict:
        lo, _ = self._bounds()
        return {"offset": (lo - 1) if lo is not None else -1}

    def latestOffset(self) -> dict:
        _, hi = self._bounds()
        return {"offset": hi if hi is not None else -1}

    def partitions(self, start: dict, end: dict):
        low, high = int(start["offset"]), int(end["offset"])
        if high <= low:
            return []
        return [RowGroup(path, g, low, high) for path, g, lo, hi in self._row_groups()
                if lo is None or lo <= high and hi > low]

    def read(self, partition: RowGroup):
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        names = [f.name for f in self.schema.fields]
        with open_path(self.path)[0].open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(row_groups=[partition.row_group], columns=names):
                c = batch.column(self.column)
                yield batch.filter(pc.and_(pc.greater(c, partition.low), pc.less_equal(c, partition.high)))

    def commit(self, end: dict) -> None:
        """Offsets up to ``end`` are committed in the query checkpoint; nothing to release."""


class OffsetTableSource(DataSource):
    """Options: ``path`` (Parquet file or folder), ``schema`` (DDL) and ``offset_column``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return self.options["schema"]

    def streamReader(self, schema):
        return OffsetTableStreamReader(schema, self.options)


def register(spark: SparkSession) -> str:
    """Register the source with the session; returns its format name."""
    from larkspur.session import ship_package
    ship_package(spark)
    spark.dataSource.register(OffsetTableSource)
    return SOURCE_NAME
