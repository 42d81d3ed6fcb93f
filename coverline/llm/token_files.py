"""Read and write a tokenized corpus as a folder of seekable Zstandard files, sorted by document id.

Each task attempt writes uniquely named files, and Spark commits a Parquet manifest of the files
from successful attempts. Readers rely on the manifest, so a lost executor or a speculative task can
only leave orphaned files. The folder can be any path or URI accessible to both Spark and PyArrow.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverline.llm import ragged
from coverline.llm.byte_pairs import TextEncoder, text_encoder
from coverline.llm.running import Batches, map_batches
from coverline.llm.seekable import TokenFileReader, TokenFileWriter
from coverline.llm.words import split_batches, to_valid_utf8
from coverline.session import get_shuffle_partitions

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DIGEST_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_MAX_DOCUMENTS_PER_FILE = 1 << 19
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int = 0,
    frame_bytes: int = 1 << 17,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Tokenize ``doc_id, text`` rows, append ``eos_token_id`` to each, and write a new ``folder``.

    A null or empty text produces only the EOS token. Documents are never split, so a long document
    produces an oversized frame. Rows with duplicate ids are all written, sorted by text. Rows with
    a null id are dropped because they cannot be looked up. Empty input produces an empty manifest.
    The write fails if the folder already contains a manifest.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def write_partition(batches: Batches) -> Batches:
        encoder = text_encoder(broadcast_tokenizer.value)
        id_bytes = 2 if max(encoder.id_count - 1, eos_token_id) < 1 << 16 else 4
        filesystem, root = FileSystem.from_uri(folder)
        filesystem.create_dir(root)
        encoded_docs = _encode_batches(batches, encoder, eos_token_id)
        for file_index, first_doc in enumerate(encoded_docs):
            file_name = f"{TaskContext.get().partitionId():07}-{file_index:05}-{uuid.uuid4().hex}.zst"
            n_documents = n_tokens = 0
            with filesystem.open_output_stream(
                f"{root}/{file_name}", compression=None
            ) as stream:
                writer = TokenFileWriter(stream, id_bytes, frame_bytes)
                for doc_id, ids in chain([first_doc], encoded_docs):
                    writer.add(doc_id, ids)
                    n_documents, n_tokens = n_documents + 1, n_tokens + len(ids)
                    if (
                        n_tokens >= tokens_per_file
                        or n_documents >= _MAX_DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            entry = {
                "file": file_name,
                "first_doc_id": first_doc[0],
                "last_doc_id": doc_id,
            }
            counts = {"n_documents": n_documents, "n_tokens": n_tokens}
            yield pa.RecordBatch.from_pylist([entry | counts])

    sorted_documents = (
        documents.select(F.col("doc_id").cast("long"), to_valid_utf8())
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # File names sort in document order. With one small row per file, an unpartitioned window is cheap.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest = map_batches(
        sorted_documents, write_partition, _MANIFEST_SCHEMA
    ).withColumn("start", start_offset)
    manifest.write.parquet(_manifest_path(folder))


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: list[int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids_crc32`` for all documents, or only those in ``doc_ids``.

    ``with_ids`` adds the token ids as ``ids``. ``start`` is the document's token offset in the
    corpus, and ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit integers. Only files
    and frames that contain a requested document are read. Unknown document ids are ignored, and a
    frame checksum mismatch fails the job.
    """
    manifest = spark.read.parquet(_manifest_path(folder))
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def read_partition(batches: Batches) -> Batches:
        filesystem, root = FileSystem.from_uri(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            first = entry["first_doc_id"]
            last = entry["last_doc_id"]
            if requested_ids is None or requested_ids.searchsorted(
                first
            ) < requested_ids.searchsorted(last, "right"):
                with filesystem.open_input_file(f"{root}/{entry['file']}") as stream:
                    yield from _documents(
                        TokenFileReader(stream), entry["start"], requested_ids, with_ids
                    )

    schema = f"{_DIGEST_SCHEMA}, ids array<int>" if with_ids else _DIGEST_SCHEMA
    return map_batches(
        manifest.repartition(get_shuffle_partitions(spark), "file"),
        read_partition,
        schema,
    )


def _encode_batches(
    batches: Batches, encoder: TextEncoder, eos_token_id: int
) -> Iterator[tuple]:
    for batch in split_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
        doc_boundaries = offsets[1:-1] + np.arange(1, len(batch))
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(ids_with_eos, doc_boundaries),
            strict=True,
        )


def _documents(
    reader: TokenFileReader,
    file_start: int,
    requested_ids: np.ndarray | None,
    with_ids: bool,
) -> Batches:
    doc_ids = reader.documents["doc_id"]
    positions = (
        np.arange(len(doc_ids))
        if requested_ids is None
        else np.flatnonzero(np.isin(doc_ids, requested_ids))
    )
    batch_starts = np.flatnonzero(
        ragged.run_start_mask(reader.starts[positions] // _TOKENS_PER_BATCH)
    )
    for batch_positions in np.split(positions, batch_starts)[1:]:
        token_arrays = [ids.astype("<i4") for ids in reader.read(batch_positions)]
        lengths = reader.documents["n_tokens"][batch_positions].astype(np.int64)
        columns = {
            "doc_id": doc_ids[batch_positions],
            "start": file_start + reader.starts[batch_positions],
            "n_tokens": lengths,
            "ids_crc32": pa.array(map(zlib.crc32, token_arrays), pa.int64()),
        }
        if with_ids:
            columns["ids"] = ragged.to_list_array(
                np.concatenate(token_arrays), ragged.lengths_to_offsets(lengths)
            )
        yield pa.record_batch(columns)


def _manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest"
