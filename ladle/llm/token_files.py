"""Documents in flat token files, found by their separators alone.

A token file holds ids of equal width one after another, each document followed by an
end-of-document id, and no index. Blocks of a file are searched on their own, in any
task. A document may begin in one block and end in another: a prefix scan over
the blocks' short summaries tells each where its first document began and
how many documents came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladle.llm.common import keep, located, read, spread
from ladle.llm.tokens import default_vocabulary, encoder, load_ranks, slices
from ladle.session import run_folder

END_OF_DOCUMENT = 50256
BLOCK_TOKENS = 1 << 20
#: Bytes of an id: two hold every id of a vocabulary of up to 65,536 tokens.
ID_BYTES = 2


def write_token_files(documents: DataFrame, folder: str, vocabulary: str,
                      end: int = END_OF_DOCUMENT, id_bytes: int = ID_BYTES) -> None:
    """Write the ids of every whole text to flat files in ``folder``; null texts are empty."""
    shared = documents.sparkSession.sparkContext.broadcast(load_ranks(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(shared.value)
        for batch in slices(batches, 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids(text or "").astype(f"<u{id_bytes}").tobytes()
                           for text in batch[0].to_pylist()], pa.binary())],
                ["ids"])

    # The text writer puts raw bytes and a separator of any bytes to every store Spark can reach.
    separator = int(end).to_bytes(id_bytes, "little").decode("latin-1")
    (documents.select(F.col("text").cast("string")).mapInArrow(encode, "ids binary")
     .select(F.col("ids").cast("string")).write
     .option("lineSep", separator).option("encoding", "ISO-8859-1").text(folder))


_BLOCK = pa.schema([
    ("file", pa.string()), ("first", pa.int64()), ("size", pa.int64()), ("n_ends", pa.int64()),
    ("last_end", pa.int64()),
    ("ends", pa.list_(pa.struct([("position", pa.int64()), ("tokens", pa.int64())])))])


def scan_blocks(files: DataFrame, end: int = END_OF_DOCUMENT,
                block_tokens: int = BLOCK_TOKENS, id_bytes: int = ID_BYTES) -> DataFrame:
    """Search blocks of ``files`` (path, length in bytes) for ``end``.

    ``ends`` holds each separator's position in the file and the tokens before
    it since the separator before, or since the block's start.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = located(row["path"])
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(
                        id_bytes * block_tokens, id_bytes * row["first"]), f"<u{id_bytes}")
                at = np.flatnonzero(ids == end)
                tokens = np.diff(at, prepend=-1) - 1
                ends = pa.ListArray.from_arrays([0, len(at)], pa.StructArray.from_arrays(
                    [pa.array(at + row["first"]), pa.array(tokens)], ["position", "tokens"]))
                last = row["first"] + int(at[-1]) + 1 if len(at) else None
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], field.type) for v, field in zip(
                        (row["path"], row["first"], len(ids), len(at), last), _BLOCK)] + [ends],
                    schema=_BLOCK)

    blocks = files.where(F.col("length") >= id_bytes).select(
        "path", F.explode(F.sequence(F.lit(0), F.floor(F.col("length") / id_bytes) - 1,
                                     F.lit(block_tokens))).alias("first"))
    return spread(blocks, "path", "first").mapInArrow(search, from_arrow_schema(_BLOCK))


def document_tokens(files: DataFrame, end: int = END_OF_DOCUMENT,
                    block_tokens: int = BLOCK_TOKENS, id_bytes: int = ID_BYTES) -> DataFrame:
    """(file, document, start, n_tokens) for every document of the token ``files``.

    ``document`` counts from 0 in each file; the separator is not part of a
    document, and adjoining separators enclose an empty one. Tokens after the last
    separator form a last document. An empty file has none.
    """
    blocks = keep(scan_blocks(files, end, block_tokens, id_bytes))
    before = (Window.partitionBy("file").orderBy("first")
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = blocks.select(
        "file", "first", F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last_end").over(before), F.lit(0)).alias("open_since"))
    ended = (blocks.select("file", "first", "ends").join(scanned, ["file", "first"])
             .select("file", "first", "earlier", "open_since", F.posexplode("ends").alias("k", "end"))
             .withColumn("n_tokens", F.col("end.tokens") + F.when(
                 F.col("k") == 0, F.col("first") - F.col("open_since")).otherwise(0))
             .select("file", (F.col("earlier") + F.col("k")).alias("document"),
                     (F.col("end.position") - F.col("n_tokens")).alias("start"), "n_tokens"))
    rest = (blocks.groupBy("file").agg(
        F.sum("n_ends").alias("document"), F.coalesce(F.max("last_end"), F.lit(0)).alias("start"),
        F.sum("size").alias("size"))
        .select("file", "document", "start", (F.col("size") - F.col("start")).alias("n_tokens"))
        .where("n_tokens > 0"))
    return ended.unionByName(rest)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length) of the files in ``folder``, without their content."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files, then count each one's tokens from the files."""
    folder = run_folder(spark, "token_files")
    write_token_files(read(spark, data_dir, "documents"), folder, default_vocabulary())
    return document_tokens(token_files(spark, folder))
