"""Small file-system steps the warehouse needs around Spark's own writers.

They go through Hadoop's ``FileSystem`` in the JVM, so the same code works on a local disk, HDFS
or an object store connector: existence checks, directory renames for publishing staged output,
marker files, listings and removal of folders this library created itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._resolve(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._resolve(path)
        fs.mkdirs(p)

    def rename(self, src: str, dst: str) -> None:
        fs, s = self._resolve(src)
        _, d = self._resolve(dst)
        if fs.exists(d):  # a rename onto a folder would nest the source inside it
            raise FileExistsError(f"{dst} exists; {src} was not moved")
        fs.mkdirs(d.getParent())
        if not fs.rename(s, d):
            raise OSError(f"could not rename {src} to {dst}")

    def delete(self, path: str) -> None:
        """Remove a folder this library wrote in the same run."""
        fs, p = self._resolve(path)
        fs.delete(p, True)

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def has_files(self, path: str) -> bool:
        """True when the folder holds at least one visible data file, at any depth."""
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return False
        it = fs.listFiles(p, True)
        while it.hasNext():
            name = it.next().getPath().getName()
            if not name.startswith((".", "_")):
                return True
        return False

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._resolve(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._resolve(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_files(self, path: str) -> list[str]:
        """Names of the visible data files directly in a folder."""
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p)
                      if s.isFile() and not s.getPath().getName().startswith((".", "_")))

    def set_mtime(self, path: str, millis: int) -> None:
        fs, p = self._resolve(path)
        fs.setTimes(p, millis, -1)

    def fingerprint(self, path: str) -> tuple[int, int, int]:
        """(files, bytes, latest modification time) of a file or folder, to notice changes."""
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return (0, 0, 0)
        summary = fs.getContentSummary(p)
        latest = 0
        it = fs.listFiles(p, True)
        while it.hasNext():
            latest = max(latest, it.next().getModificationTime())
        return (int(summary.getFileCount()), int(summary.getLength()), int(latest))
