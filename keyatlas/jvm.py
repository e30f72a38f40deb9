"""Wrappers for features that PySpark exposes only through the JVM: Hadoop file systems and input sizes."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

# A failed Spark job can raise either exception, depending on the cause.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class HadoopPath:
    """A path on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def holds(self, relative_path: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{relative_path}"))

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def files(self) -> list[str]:
        """Recursively list file paths relative to this directory, or return an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        files = []
        for status in self._files.listStatus(self._path):
            path = status.getPath()
            if status.isDirectory():
                files += [
                    f"{path.getName()}/{file}"
                    for file in HadoopPath(self._spark, path.toString()).files()
                ]
            else:
                files.append(path.getName())
        return files

    def copy_to(self, path: str) -> "HadoopPath":
        target = HadoopPath(self._spark, path)
        self._hadoop.FileUtil.copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            self._files.getConf(),
        )
        return target

    def move_to(self, path: str) -> None:
        """Atomically rename this file, overwriting the target if it exists."""
        target = self._hadoop.Path(path)
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._files.mkdirs(target.getParent())
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._path, target, options)

    def delete(self) -> None:
        self._files.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the files and other relations that ``df`` reads, without triggering a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value (e.g. ``64m``) in bytes, using its default if the session has not set it."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
