"""Helpers that the training-data operators share."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import checkpoint_dir
from shopfloor.sources.tables import read_table

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
PORTION_BYTES = 4 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def vocabulary_path(name: str) -> str:
    """The path itself, or the file of that name in the folder TOKENIZER_DIR."""
    if os.sep in name:
        return name
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(name: str) -> str:
    """Text of a vocabulary file, read once and sent to the tasks (a few MB at most)."""
    with open(vocabulary_path(name), encoding="utf-8") as f:
        return f.read()


def once_per_worker(memo: dict, build):
    """What ``build()`` returns, kept in ``memo``. A Python worker unpickles a broadcast
    value once for all its tasks, so a broadcast ``memo`` keeps it between them."""
    if "built" not in memo:
        memo["built"] = build()
    return memo["built"]


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the shared folder that ``spark.checkpoint.dir`` names. Only
    a local session without that setting gets a local temporary folder."""
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shopfloor-")
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stored(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """Write the rows to the shared folder and read them back: the work behind them runs
    once, and a lost executor costs only what reads the files again."""
    path = shared_folder(df.sparkSession)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones in every run: those whose hashed key is
    below the share of ``rows`` in the table. Small tables come whole."""
    total = df.count() if total is None else total
    if total <= rows:
        return df
    return df.filter(share_of(key) < rows / total)


def split_words(text: Column) -> Column:
    """The text's words in order."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def share_of(key: str, seed: int = 7) -> Column:
    """A number from 0 to 1 drawn from the key by hashing."""
    return F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def portions(batch: pa.RecordBatch, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, upto - at)
        at = upto
