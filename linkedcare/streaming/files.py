"""Files written and read by tasks: copies to object keys (bronze promotion, landing), and folders of many small files."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Worker functions here need only pyarrow and the standard library; ship them by value so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _writer(root: str):
    def write(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            keys = batch.column("key").to_pylist()
            blobs = batch.column("content").to_pylist()
            sizes = []
            for key, blob in zip(keys, blobs):
                path = f"{base.rstrip('/')}/{key}"
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(path) as out:
                    out.write(blob or b"")
                sizes.append(len(blob or b""))
            yield pa.RecordBatch.from_pydict({"key": keys, "bytes": sizes},
                                             schema=pa.schema([("key", pa.string()), ("bytes", pa.int64())]))
    return write


def copy_to_store(df: DataFrame, key: str, content: str, root: str) -> DataFrame:
    """Write each row's ``content`` to ``<root>/<key>`` in parallel; returns (key, bytes) per file written.

    Rows are spread by key so large batches of files copy in parallel; rewriting
    a key replaces the file, so a retried task is harmless.
    """
    rows = df.select(df[key].alias("key"), df[content].alias("content")).repartition("key")
    return rows.mapInArrow(_writer(root), "key string, bytes long")


def _lister(recursive: bool):
    """Entries of the folders it gets; files among its input stay as they are. Names that start with . or _ are left out."""
    def entries(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        schema = pa.schema([("uri", pa.string()), ("path", pa.string()), ("is_folder", pa.bool_())])
        for batch in batches:
            for row in batch.to_pylist():
                if not row["is_folder"]:
                    yield pa.RecordBatch.from_pylist([row], schema=schema)
                    continue
                fs, base = pafs.FileSystem.from_uri(row["uri"])
                top = row["path"] or base
                found = [{"uri": row["uri"], "path": i.path, "is_folder": i.type == pafs.FileType.Directory}
                         for i in fs.get_file_info(pafs.FileSelector(top, recursive=recursive))
                         if not any(part[:1] in (".", "_") for part in i.path[len(top):].strip("/").split("/"))]
                if recursive:
                    found = [f for f in found if not f["is_folder"]]
                for at in range(0, len(found), 10_000):
                    yield pa.RecordBatch.from_pylist(found[at:at + 10_000], schema=schema)
    return entries


def _reader(batches):
    import pyarrow as pa
    import pyarrow.fs as pafs

    for batch in batches:
        names, contents, size = [], [], 0
        for uri, path in zip(batch.column("uri").to_pylist(), batch.column("path").to_pylist()):
            if not names:
                fs, _ = pafs.FileSystem.from_uri(uri)
            with fs.open_input_stream(path) as file:
                contents.append(file.read())
            names.append(path.rsplit("/", 1)[-1])
            size += len(contents[-1])
            if size > 16 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(contents, pa.binary())], names=["name", "content"])
                names, contents, size = [], [], 0
        if names:
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(contents, pa.binary())], names=["name", "content"])


def read_small_files(spark: SparkSession, root: str) -> DataFrame:
    """(name, content) of every file in the folder ``root`` and the folders within it.

    The folders within ``root`` are listed in parallel and the files then dealt over the tasks, so no process holds
    more than the names of one such folder. In a store that only Spark can open, Spark's own reader lists them all.
    """
    import pyarrow as pa
    import pyarrow.fs as pafs

    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    uri = uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri
    try:
        pafs.FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    fields = "uri string, path string, is_folder boolean"
    top = spark.createDataFrame([(uri, None, True)], fields).coalesce(1).mapInArrow(_lister(False), fields)
    slots = spark.sparkContext.defaultParallelism
    files = top.repartition(4 * slots, "path").mapInArrow(_lister(True), fields)
    return files.repartition(8 * slots, "path").mapInArrow(_reader, "name string, content binary")
