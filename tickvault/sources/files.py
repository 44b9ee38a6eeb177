"""Small file-system steps on any Hadoop file system (local, HDFS, object stores).

Spark writes data; these helpers only move finished files into place, test
for them and publish small text documents.  They run on the driver and touch
metadata, never row data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(root).getFileSystem(self._conf)

    def p(self, path: str):
        return self._path(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.p(path)))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self.p(path))

    def move(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst`` (creating the parent folder)."""
        parent = self.p(dst).getParent()
        if parent is not None:
            self.fs.mkdirs(parent)
        if not self.fs.rename(self.p(src), self.p(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def copy(self, src: str, dst: str) -> None:
        parent = self.p(dst).getParent()
        if parent is not None:
            self.fs.mkdirs(parent)
        util = self._jvm.org.apache.hadoop.fs.FileUtil
        if not util.copy(self.fs, self.p(src), self.fs, self.p(dst), False, self._conf):
            raise OSError(f"could not copy {src} to {dst}")

    def list_files(self, folder: str, suffix: str = "") -> list[str]:
        if not self.exists(folder):
            return []
        out = []
        for st in self.fs.listStatus(self.p(folder)):
            name = st.getPath().getName()
            if st.isFile() and name.endswith(suffix) and not name.startswith((".", "_")):
                out.append(st.getPath().toString())
        return sorted(out)

    def glob(self, pattern: str) -> list[str]:
        found = self.fs.globStatus(self.p(pattern))
        return [] if found is None else sorted(st.getPath().toString() for st in found)

    def write_text(self, path: str, text: str) -> None:
        """Write a small document to a temporary name, then rename it into place."""
        tmp = f"{path}.tmp"
        stream = self.fs.create(self.p(tmp), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if self.exists(path):
            raise FileExistsError(path)
        self.move(tmp, path)

    def delete_own(self, path: str) -> None:
        """Remove a folder this run created (staging); never an input path."""
        self.fs.delete(self.p(path), True)
