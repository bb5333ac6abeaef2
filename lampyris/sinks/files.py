"""Files with names of the caller's choice, which Spark's own writers do not give."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame


def write_files(rows: DataFrame, folder: str, format: str, name: str = "file_name", order: tuple[str, ...] = (), **options: str) -> None:
    """Write the rows that share a value of column ``name`` as one file of that name under ``folder``.

    A name may hold folders. The rows of a file are sorted by ``order``, whose columns are not written.
    Tasks write to a staging folder beside the files; once all have finished, each file is moved
    to its name, where it replaces an earlier one in one step. Other files are left alone.
    """
    context = rows.sparkSession.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    staging = hadoop.Path(f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}")
    grouped = rows.repartition(name).sortWithinPartitions(name, *order).drop(*order)
    grouped.write.partitionBy(name).format(format).options(**options).save(staging.toString())

    files = staging.getFileSystem(context._jsc.hadoopConfiguration())
    moves = hadoop.FileContext.getFileContext(files.getUri(), context._jsc.hadoopConfiguration())
    replace = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    for status in files.globStatus(hadoop.Path(staging, f"{name}=*/part-*")):
        written = status.getPath()
        target = hadoop.Path(f"{folder.rstrip('/')}/{unquote(written.getParent().getName().removeprefix(name + '='))}")
        files.mkdirs(target.getParent())
        moves.rename(written, target, replace)
    files.delete(staging, True)
