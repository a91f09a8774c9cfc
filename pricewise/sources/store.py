"""A folder of versioned Parquet tables with atomic replacement and appends.

Layout: ``<root>/<table>/g=<generation>/s=<segment>/`` where every segment is
one Spark write.  A segment counts only once its ``_SUCCESS`` marker exists,
which Spark's committer writes after all files are in place; so readers see a
write completely or not at all.  The current generation of a table is the
highest one whose first segment is committed:

* ``replace`` writes generation g + 1 (segment 0) -- readers switch from the
  old table to the new one in a single step, never seeing a mix;
* ``append`` adds a segment to the current generation.

Tables that were never written fall back to the seed folder (the read-only
tables the store starts from).  Listing goes through Hadoop's FileSystem so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import os
import re
import time

from pyspark.sql import DataFrame, SparkSession

from pricewise.sources.tables import SCHEMAS, read_table

_GEN = re.compile(r"^g=(\d+)$")
_SEG = re.compile(r"^s=(?:([0-9a-f]+)\.)?(\d+)(?:-(\d+))?$")


def _writer_name(writer: str | None) -> str:
    """A short name for a writer; its segments never stand for those of another."""
    return "" if writer is None else hashlib.md5(writer.encode()).hexdigest()[:12]



class TableStore:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.seed_dir = seed_dir

    # -- file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _committed(self, path: str) -> bool:
        fs, p = self._fs_path(os.path.join(path, "_SUCCESS"))
        return bool(fs.exists(p))

    # -- versions ------------------------------------------------------------
    def generation(self, name: str) -> int | None:
        gens = sorted((int(m.group(1)) for c in self._children(os.path.join(self.root, name))
                       if (m := _GEN.match(c))), reverse=True)
        for g in gens:
            if self._committed(os.path.join(self.root, name, f"g={g}", "s=0")):
                return g
        return None

    def _segments(self, name: str, gen: int) -> list[tuple[str, int, str]]:
        """Committed segments of a generation as (writer, number, path); of several attempts at one
        segment of a writer the latest committed one counts."""
        base = os.path.join(self.root, name, f"g={gen}")
        best: dict[tuple[str, int], tuple[int, str]] = {}
        for c in self._children(base):
            m = _SEG.match(c)
            if not m or not self._committed(os.path.join(base, c)):
                continue
            seg, attempt = (m.group(1) or "", int(m.group(2))), int(m.group(3) or 0)
            if seg not in best or attempt > best[seg][0]:
                best[seg] = (attempt, os.path.join(base, c))
        return [(*seg, best[seg][1]) for seg in sorted(best)]

    def read(self, name: str, before_segment: int | None = None, writer: str | None = None) -> DataFrame:
        """Current state of ``name``; with ``before_segment``, without the writer's own segments from that number on."""
        gen = self.generation(name)
        if gen is None:
            if self.seed_dir is None:
                raise FileNotFoundError(f"table {name} has no version and no seed")
            return read_table(self.spark, self.seed_dir, name)
        own = _writer_name(writer)
        paths = [p for by, seg, p in self._segments(name, gen) if before_segment is None or by != own or seg < before_segment]
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(*paths)

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Write ``df`` as the next generation of ``name``, in folders by ``partition_by``; returns the new generation."""
        gen = (self.generation(name) or 0) + 1
        while self._children(os.path.join(self.root, name, f"g={gen}")):
            gen += 1
        df.write.mode("errorifexists").parquet(os.path.join(self.root, name, f"g={gen}", "s=0"), partitionBy=partition_by)
        return gen

    def ensure(self, name: str, empty_schema: str | None = None) -> int:
        """Make sure ``name`` has a generation (copying the seed table, or empty); returns it."""
        gen = self.generation(name)
        if gen is not None:
            return gen
        if self.seed_dir is not None and os.path.basename(name) in SCHEMAS:
            return self.replace(name, read_table(self.spark, self.seed_dir, name))
        schema = empty_schema or SCHEMAS[name]
        return self.replace(name, self.spark.createDataFrame([], schema))

    def append(self, name: str, df: DataFrame, segment: int | None = None, writer: str | None = None) -> None:
        """Add ``df`` as a segment of the current generation.

        Without ``segment`` a new segment number is taken.  With ``segment`` (e.g.
        a streaming batch id + 1) the rows are written as a new attempt of that
        segment of ``writer`` (e.g. the stream's checkpoint folder), and only the latest committed attempt is read, so replaying the
        same batch after a failure leaves one copy of its rows.  Nothing is deleted.
        """
        if self.generation(name) is None:
            if segment is None:
                seed = self.read(name) if self.seed_dir is not None and name in SCHEMAS else None
                self.replace(name, seed.unionByName(df) if seed is not None else df)
                return
            self.ensure(name, df.schema)
        base = os.path.join(self.root, name, f"g={self.generation(name)}")
        if segment is None:
            segment = max((int(m.group(2)) for c in self._children(base) if (m := _SEG.match(c))), default=0) + 1
            df.write.mode("errorifexists").parquet(os.path.join(base, f"s={segment}"))
        else:
            attempt = time.time_ns()
            df.write.mode("errorifexists").parquet(os.path.join(base, f"s={_writer_name(writer)}.{segment}-{attempt}" if writer else f"s={segment}-{attempt}"))
