"""Write a corpus as packed token files in document order, and read them back."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.bitpack import Reader, Writer, width_of
from eddy.llm.tokens import text_encoder
from eddy.session import new_run_dir, stored

# Ids that a file holds at most, so that a task packs it in bounded memory.
FILE_IDS = 1 << 25


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location that all executors reach, and the path inside it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:")
                                  else f"file://{path}")


def write_token_files(docs: DataFrame, tokenizer: Broadcast, end_id: int,
                      folder: str | None = None, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode whole texts (null: empty), end each with ``end_id``, and write the files.

    Documents are dealt to tasks by ranges of doc_id (null ids first; many rows with
    one id are spread by their text), and each task writes its range in order. Returns
    one row per file: task, file, path, documents, ids, first (ids in all earlier
    files) and doc_ids. Files are named anew by every attempt of a task and count only
    when they are in this table, so a repeated attempt does no harm. ``folder`` is a
    location all executors reach, by default a new one below the shared folder.
    """
    folder = (folder or new_run_dir(docs.sparkSession, "token-files")).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer.value)
        width = width_of(max(encoder.size, end_id + 1))
        names = ["file", "path", "documents", "ids", "doc_ids"]
        files = 0

        def close(writer: Writer, doc_ids: list) -> pa.RecordBatch:
            path = f"{folder}/tokens-{uuid.uuid4().hex}.bin"
            store, inside = located(path)
            store.create_dir(inside.rpartition("/")[0], recursive=True)
            with store.open_output_stream(inside) as out:
                ids = writer.write(out)
            return pa.RecordBatch.from_arrays(
                [pa.array([files], pa.int32()), pa.array([path]),
                 pa.array([len(doc_ids)], pa.int64()), pa.array([ids], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64()))], names)

        writer, doc_ids, held = Writer(width), [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encoder.ids(text, end_id)
                writer.add(ids)
                doc_ids.append(doc_id)
                held += len(ids)
                if held >= file_ids:
                    yield close(writer, doc_ids)
                    files += 1
                    writer, doc_ids, held = Writer(width), [], 0
        if doc_ids:
            yield close(writer, doc_ids)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    written = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "file int, path string, documents long, ids long, doc_ids array<long>")
    written = stored(written.select(F.spark_partition_id().alias("task"), "*"), "token-manifest")
    # One short row per file: their running total is small enough for one task.
    before = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    first = written.select("task", "file", F.coalesce(F.sum("ids").over(before), F.lit(0))
                           .alias("first"))
    return written.join(first, ["task", "file"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the files of ``write_token_files`` back, one row per document.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32, the
    unsigned crc32 of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first, doc_ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, inside = located(path)
                with store.open_input_file(inside) as file:
                    tokens = Reader(file)
                    sums = [zlib.crc32(tokens.ids(i).astype("<u4")) for i in range(len(doc_ids))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(tokens.starts[:-1] + first),
                     pa.array(tokens.starts[1:] - tokens.starts[:-1]), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # The list is short, but each row stands for a large file: one task for each.
    return files.select("path", "first", "doc_ids").repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
