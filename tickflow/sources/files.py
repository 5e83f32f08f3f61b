"""JSON-lines tick files dropped into a folder.

Each file becomes rows of ``(file, line_no, value)``: the path relative to
the folder, the 1-based line number and the line's text without its final
newline. Files are read whole (one task per file), so line numbers are exact
without any ordering across the cluster; the feed writes one file per hour
and writer, which keeps each file far below a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def _relative_path(folder: str):
    """Column: ``_metadata.file_path`` relative to ``folder``."""
    path = F.col("_metadata.file_path")
    bare = folder.split("://", 1)[-1] if "://" in folder else folder.removeprefix("file:")
    marker = "/" + bare.strip("/") + "/"
    pos = F.locate(marker, path)
    return F.when(pos > 0, F.substring(path, pos + len(marker), 1 << 20)).otherwise(path)


def split_lines(files: DataFrame, folder: str) -> DataFrame:
    """Whole-file text rows to one row per line, numbered from 1."""
    text = F.col("value")
    # A file that ends in a newline has no line after it. It is cut off before
    # the text is split, so that no row has to carry all lines of its file.
    body = F.when(text.endswith("\n"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    lines = files.select(_relative_path(folder).alias("file"), F.when(text != "", F.split(body, "\n", -1)).alias("_lines"))
    return lines.select("file", F.posexplode("_lines")).select(
        "file",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.col("col").alias("value"),
    )


def read_tick_files(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = 1,
    glob: str = "*.jsonl",
) -> DataFrame:
    """Every line of every ``glob`` file below ``folder``, with file and line number.

    As a stream, new files are picked up as they appear, by default one
    file per micro-batch; the query's checkpoint remembers which files were
    read, so a restart skips them.
    """
    options = {"wholetext": "true", "recursiveFileLookup": "true", "pathGlobFilter": glob}
    if streaming:
        # Files that waited long are read too, however much newer others are.
        reader = spark.readStream.format("text").options(maxFileAge="36500d", **options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        files = reader.load(folder)
    else:
        files = spark.read.format("text").options(**options).load(folder)
    return split_lines(files, folder)


def write_tick_files(lines: DataFrame, folder: str) -> None:
    """Write rows of (file, line_no, value) as the files that they name, below ``folder``.

    A stream takes files by their time of modification. Those are set to
    follow the names; a store that keeps no such times is refused, since it
    would feed the files in any order.
    """
    spark = lines.sparkSession
    parts = f"{folder}-parts"
    in_order = lines.select(F.col("file").alias("name"), "line_no", "value").repartition("name").sortWithinPartitions("name", "line_no")
    in_order.select("name", "value").write.partitionBy("name").text(parts)

    # Only the paths are read, not what the files hold.
    written = spark.read.format("binaryFile").schema(f"{BINARY_FILE}, name string").load(parts)
    paths = written.select("name", F.col("_metadata.file_path").alias("path")).orderBy("name")
    jvm = spark.sparkContext._jvm
    hadoop_path, conf = jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    store = hadoop_path(folder).getFileSystem(conf)
    made = set()
    for second, row in enumerate(paths.toLocalIterator(), 1):
        target = hadoop_path(f"{folder}/{row['name']}")
        parent = row["name"].rpartition("/")[0]
        if parent not in made:
            store.mkdirs(target.getParent())
            made.add(parent)
        if not store.rename(hadoop_path(jvm.java.net.URI(row["path"])), target):
            raise RuntimeError(f"could not write {folder}/{row['name']}")
        store.setTimes(target, second * 1000, -1)
        if store.getFileStatus(target).getModificationTime() != second * 1000:
            raise RuntimeError(f"the store of {folder} keeps no modification times, so files can't be fed in order")
