"""Rows from a named member of each ZIP archive, read on executors.

Archives can be large (a national postcode directory is over a gigabyte), so
no archive is loaded as one cell: each task opens its archives through the
cluster file system and streams the member line by line in bounded batches.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from pyspark.sql import DataFrame

_BATCH_LINES = 10_000

# Worker functions here need only pyarrow and the standard library; ship them by value so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArchiveError(ValueError):
    """A bad archive, or a member that is missing or empty."""


def _reader(encoding: str):
    def read(batches):
        import io
        import zipfile

        import pyarrow as pa
        import pyarrow.fs as pafs

        schema = pa.schema([("path", pa.string()), ("member", pa.string()), ("line_no", pa.int64()),
                            ("line", pa.string())])

        def flush(path, member, nos, lines):
            return pa.RecordBatch.from_pydict({"path": [path] * len(nos), "member": [member] * len(nos),
                                               "line_no": nos, "line": lines}, schema=schema)

        for batch in batches:
            for path, member in zip(batch.column("path").to_pylist(), batch.column("member").to_pylist()):
                fs, inner = pafs.FileSystem.from_uri(path)
                try:
                    with fs.open_input_file(inner) as raw, zipfile.ZipFile(raw) as archive:
                        if member not in archive.namelist():
                            raise ArchiveError(f"{path}: no member {member!r}")
                        with archive.open(member) as fh:
                            text = io.TextIOWrapper(fh, encoding=encoding, newline="")
                            nos, lines, n = [], [], 0
                            for n, line in enumerate(text, start=1):
                                nos.append(n)
                                lines.append(line.rstrip("\r\n"))
                                if len(nos) >= _BATCH_LINES:
                                    yield flush(path, member, nos, lines)
                                    nos, lines = [], []
                            if n == 0:
                                raise ArchiveError(f"{path}: member {member!r} is empty")
                            if nos:
                                yield flush(path, member, nos, lines)
                except zipfile.BadZipFile as exc:
                    raise ArchiveError(f"{path}: not a ZIP archive") from exc
    return read


def read_zip_members(archives: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Lines of one member per archive: input ``path, member``; output ``path, member, line_no, line``.

    Archives are spread over tasks by path, so several archives are read in
    parallel. A missing or empty member, or a bad archive, fails the job.
    """
    spread = archives.select("path", "member").repartition("path")
    return spread.mapInArrow(_reader(encoding), "path string, member string, line_no long, line string")


def _record_reader(columns: list[str], encoding: str):
    def read(batches):
        import csv
        import io
        import zipfile
        import zlib

        import pyarrow as pa

        schema = pa.schema([("archive_id", pa.int64()), ("record_no", pa.int64()), ("problem", pa.string()), *((c, pa.string()) for c in columns)])

        def problem(archive, member):
            """Why the member can't be used; reads it through once, so that nothing is given out of a damaged one."""
            if member not in archive.namelist():
                return "no such member"
            with archive.open(member) as stream:
                size = sum(map(len, iter(lambda: stream.read(1 << 20), b"")))
            return None if size else "empty member"

        for batch in batches:
            for archive_id, member, content in zip(*(batch.column(c).to_pylist() for c in ("archive_id", "member", "content"))):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content or b""))
                    reason = problem(archive, member)
                except (zipfile.BadZipFile, zlib.error, EOFError):
                    reason = "damaged archive"
                rows = []
                if reason:
                    rows.append({"archive_id": archive_id, "problem": reason})
                else:
                    with archive.open(member) as stream:
                        for n, record in enumerate(csv.DictReader(io.TextIOWrapper(stream, encoding=encoding, errors="replace", newline="")), start=1):
                            rows.append({"archive_id": archive_id, "record_no": n, **{c: record.get(c) for c in columns}})
                            if len(rows) == _BATCH_LINES:
                                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                                rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return read


def read_archived_records(archives: DataFrame, columns: list[str], encoding: str = "utf-8") -> DataFrame:
    """Records of one CSV member per archive, by header name: archive_id, record_no (from 1), problem and ``columns``.

    ``archives`` has ``archive_id``, the full name of the ``member`` (case counts, as in the archive) and
    ``content``. A damaged or cut-off archive, and a missing or empty member, give one row with the ``problem``
    and no record. Columns that a file lacks are null. Members are unpacked piece by piece.
    """
    fields = ", ".join(["archive_id long", "record_no long", "problem string", *(f"`{c}` string" for c in columns)])
    rows = archives.select(archives["archive_id"].cast("long"), "member", "content").repartition("archive_id")
    return rows.mapInArrow(_record_reader(columns, encoding), fields)
