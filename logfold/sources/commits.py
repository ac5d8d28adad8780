"""Numbered commits: small JSON files in one folder, of which only one writer can add each
number. A writer that read commit n and adds commit n + 1 so knows that nothing came between.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def latest_commit(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """The highest number in the folder and its content; -1 and nothing if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return -1, {}
    names = [status.getPath().getName() for status in files.listStatus(path)]
    number = max((int(name[:-5]) for name in names if name.endswith(".json") and name[0] != "."), default=-1)
    if number < 0:
        return -1, {}
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:010d}.json"))
    try:
        return number, json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def add_commit(spark: SparkSession, folder: str, number: int, content: dict) -> bool:
    """Add a commit, complete at once; False if another writer has added that number."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    draft, final = hadoop.Path(folder, f".{uuid.uuid4().hex}"), hadoop.Path(folder, f"{number:010d}.json")
    conf = spark._jsc.hadoopConfiguration()
    files = final.getFileSystem(conf)
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    never_replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(draft, final, never_replace)
    except Py4JJavaError:
        files.delete(draft, False)
        if not files.exists(final):
            raise
        return False
    return True
