"""A folder of warehouse tables, each written as numbered Parquet versions.

A load never overwrites the table it reads: it writes version n + 1 next to
version n, and readers take the highest complete version (Spark writes a
``_SUCCESS`` marker last).  A failed or interrupted load therefore leaves the
previous version in force, and a retried one simply writes its version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[int]:
        path = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(path):
            return []
        out = []
        for st in self._fs.listStatus(path):
            leaf = st.getPath().getName()
            if leaf.startswith("v") and leaf[1:].isdigit():
                if self._fs.exists(self._Path(f"{self.root}/{name}/{leaf}/_SUCCESS")):
                    out.append(int(leaf[1:]))
        return sorted(out)

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def read(self, name: str) -> DataFrame | None:
        versions = self._versions(name)
        if not versions:
            return None
        return self.spark.read.parquet(self.path(name, versions[-1]))

    def write(self, name: str, df: DataFrame) -> str:
        versions = self._versions(name)
        target = self.path(name, (versions[-1] + 1) if versions else 1)
        df.write.mode("overwrite").parquet(target)
        return target
