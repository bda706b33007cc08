"""Store token ids in compressed shard files with random access to individual documents.

Short documents compress poorly on their own, so all documents share one zstandard dictionary. A store directory has:

- ``shards/*.zst``: a skippable frame with the dictionary's SHA-256, then one frame per document by ascending id;
- ``index``: a Parquet table with each document's file, byte offset, byte length and token count;
- ``_manifest.json``: the dictionary and its hash, the token id dtype, and the token count of each shard.

Each task attempt writes a unique file, and only files listed in the index are read. The manifest is written last.
"""

import base64
import hashlib
import json
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, pmod, xxhash64

from starcast.llm.corpus import iter_text_chunks, select_texts
from starcast.llm.tokenizing import ID_TYPE, TextEncoder
from starcast.operators.joins import join_dimension
from starcast.runtime import create_local_df, broadcast_state, task_slots
from starcast.sources.files import Location
from starcast.sources.outputs import MANIFEST_FILE

SHORT_TEXT_BYTES = 8192
COMPRESSION_LEVEL = 2
SKIPPABLE_FRAME_MAGIC = 0x184D2A50
INDEX_SCHEMA = "doc_id bigint, shard bigint, file string, byte_offset bigint, n_bytes bigint, token_offset bigint, n_tokens bigint"


class TokenStore:
    """Reader for a completed token store. Raises if the dictionary or a shard header mismatches the recorded hash."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        if not (self.folder / MANIFEST_FILE).exists():
            raise FileNotFoundError(f"{folder} is no complete token store.")
        self.manifest = json.loads((self.folder / MANIFEST_FILE).read_text())
        self.dictionary = base64.b64decode(self.manifest["dictionary"])
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(f"The dictionary of {folder} is damaged.")

    def index(self) -> DataFrame:
        """Return the ``INDEX_SCHEMA`` columns plus ``start``, the global token offset in ``doc_id`` order."""
        shard_tokens = self.manifest["shard_tokens"]
        rows = zip(
            (shard for shard, _ in shard_tokens),
            accumulate((size for _, size in shard_tokens), initial=0),
        )
        shard_offsets_df = create_local_df(
            self.spark, rows, "shard bigint, start bigint"
        )
        index_df = join_dimension(
            _read_index(self.spark, self.folder), shard_offsets_df, "shard", "inner"
        )
        return index_df.withColumn("start", col("start") + col("token_offset"))

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or for the given ``index`` rows.

        ``ids`` is a binary column of little-endian unsigned 32-bit integers.
        """
        uri = self.folder.uri()
        dictionary = self.dictionary
        id_type = self.manifest["id_type"]

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = _resolve_file_system(uri)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            header = _build_shard_header(dictionary)
            for file, group in chain.from_iterable(
                groupby(batch.to_pylist(), itemgetter("file")) for batch in batches
            ):
                documents = []
                with fs.open_input_file(f"{root}/{file}") as shard:
                    if shard.read_at(len(header), 0) != header:
                        raise ValueError(f"{file} was written with another dictionary.")
                    for entry in group:
                        frame = shard.read_at(entry["n_bytes"], entry["byte_offset"])
                        ids = np.frombuffer(
                            decompressor.decompress(frame), id_type
                        ).astype(ID_TYPE)
                        documents.append(
                            (entry["doc_id"], entry["start"], len(ids), ids.tobytes())
                        )
                yield pa.record_batch(
                    list(zip(*documents)), ["doc_id", "start", "n_tokens", "ids"]
                )

        entries_df = self.index() if entries is None else entries
        return entries_df.mapInArrow(
            read_frames, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    dictionary_bytes: int = 112_640,
    dictionary_documents: int = 2000,
    text_bytes_per_shard: int = 256 << 20,
) -> TokenStore:
    """Tokenize each text without truncation and write a new store. Null or empty texts yield only the end token id.

    The compression dictionary is trained on the ids of at most ``dictionary_documents`` short documents and affects
    only file size. Ids are stored as uint16 if the vocabulary fits, and as uint32 otherwise.
    """
    spark = docs.sparkSession
    texts_df = select_texts(docs)
    root = Location(spark, folder)
    encoder_bc = broadcast_state(spark, encoder)
    uri = root.uri()
    id_type = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    is_short = octet_length("text") <= SHORT_TEXT_BYTES
    n_short, n_bytes = texts_df.agg(
        count_if(is_short), F.sum(octet_length("text"))
    ).first()
    is_sampled = pmod(xxhash64("doc_id"), lit(max(n_short, 1))) < dictionary_documents
    sample_df = (
        texts_df.where(is_sampled & is_short)
        .orderBy("doc_id")
        .limit(dictionary_documents)
    )
    dictionary = _train_dictionary(sample_df, encoder_bc, id_type, dictionary_bytes)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(uri)
        shard_id = TaskContext.get().partitionId()
        token_offset = 0
        file = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.zst"
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        fs.create_dir(f"{path}/shards")
        with fs.open_output_stream(
            f"{path}/{file}", compression=None, buffer_size=1 << 20
        ) as shard:
            shard.write(_build_shard_header(dictionary))
            for chunk in iter_text_chunks(batches):
                entries = []
                for doc_id, ids in zip(
                    chunk["doc_id"].to_pylist(), encoder_bc.value.encode(chunk["text"])
                ):
                    frame = compressor.compress(ids.astype(id_type).tobytes())
                    entries.append(
                        (
                            doc_id,
                            shard_id,
                            file,
                            shard.tell(),
                            len(frame),
                            token_offset,
                            len(ids),
                        )
                    )
                    shard.write(frame)
                    token_offset += len(ids)
                yield pa.record_batch(list(zip(*entries)), INDEX_SCHEMA.split()[::2])

    n_shards = max(task_slots(spark), (n_bytes or 0) // text_bytes_per_shard)
    sorted_df = texts_df.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    sorted_df.mapInArrow(write_shard, INDEX_SCHEMA).write.parquet(str(root / "index"))
    manifest = {
        "id_type": id_type,
        "end_id": encoder.end_id,
        "tokenizer_sha256": hashlib.sha256(encoder.definition.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "shard_tokens": sorted(
            _read_index(spark, root).groupBy("shard").sum("n_tokens").collect()
        ),
        "dictionary": base64.b64encode(dictionary).decode(),
    }
    (root / MANIFEST_FILE).publish_text(json.dumps(manifest))
    return TokenStore(spark, folder)


def _train_dictionary(
    sample_df: DataFrame, encoder_bc: Broadcast, id_type: str, max_bytes: int
) -> bytes:
    """Train a zstandard dictionary on the sample's token ids. Falls back to their raw bytes if there are too few."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            id_arrays = encoder_bc.value.encode(chunk["text"])
            yield pa.record_batch(
                {"ids": [ids.astype(id_type).tobytes() for ids in id_arrays]}
            )

    serialized = (
        sample_df.mapInArrow(serialize, "ids binary").toArrow()["ids"].to_pylist()
    )
    try:
        return zstandard.train_dictionary(max_bytes, serialized, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(serialized)[:max_bytes]


def _read_index(spark: SparkSession, root: Location) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(str(root / "index"))


def _build_shard_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", SKIPPABLE_FRAME_MAGIC, len(digest)) + digest


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
