"""Token ids as flat binary files.

A dataset is a folder with three files per partition and a manifest:

* ``*.ids``: token ids, unsigned little-endian integers of 2 or 4 bytes,
* ``*.offsets``: where each document begins in it, 64-bit, one more than documents,
* ``*.docs``: doc_ids, 64-bit (the least integer stands for null),
* ``manifest``: Parquet, one row per partition with its number of documents and
  ids, and ``base``, the ids of all partitions before it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.words import hash_words, text_bytes, word_places

NO_ID = -(1 << 63)
#: Words whose ids a worker remembers; beyond that it starts anew. A word takes
#: some 40 bytes.
REMEMBERED = 2_500_000
READ_IDS = 4 << 20
#: Text that is split into words at a time; a longer document stays whole.
SLICE_BYTES = 2 << 20


class _Encoder:
    """Encodes texts word by word and remembers the ids of each word.

    White space always separates tokens for tokenizers that drop it, so the ids
    of a text are those of its words in a row. Words are known by 64-bit hashes.
    """

    def __init__(self, model: str, end_id: int):
        # Spark runs a task for each core, so the tokenizer's own threads only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end_id = Tokenizer.from_str(model), end_id
        self._forget()

    def _forget(self) -> None:
        self.words = np.empty(0, np.uint64)
        # Where the ids of each known word begin, and how many there are; the end id comes first.
        self.starts, self.lengths, self.ids = np.empty(0, np.int64), np.empty(0, np.int32), np.array([self.end_id], np.min_scalar_type(max(256, self.end_id)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has, with the end id."""
        if len(self.words) > REMEMBERED:
            self._forget()
        data, edges = text_bytes(texts)
        starts, stops = word_places(data, edges)
        words, first, place = np.unique(hash_words(None, data, starts, stops).ravel(), return_index=True, return_inverse=True)
        at = np.searchsorted(self.words, words)
        new = np.flatnonzero(np.append(self.words, 0)[at] != words) if len(self.words) else np.arange(len(words))
        if len(new):
            self._learn(words[new], at[new], [data[a:b].tobytes().decode() for a, b in zip(starts[first[new]], stops[first[new]], strict=True)])
            at = np.searchsorted(self.words, words)
        # An end id after the words of each text.
        ends = np.searchsorted(starts, edges[1:])
        begin, lengths = np.insert(self.starts[at][place], ends, 0), np.insert(self.lengths[at][place], ends, 1)
        total = np.cumsum(lengths)
        ids = self.ids[np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + lengths, lengths)]
        return ids, np.diff(total[ends + np.arange(len(ends))], prepend=0)

    def _learn(self, words: np.ndarray, at: np.ndarray, texts: list[str]) -> None:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int32, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum())
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.words, self.starts, self.lengths = (
            np.insert(old, at, more) for old, more in ((self.words, words), (self.starts, starts), (self.lengths, lengths))
        )
        # Two bytes for each id, as long as all fit.
        self.ids = np.concatenate([self.ids, ids.astype(np.min_scalar_type(max(256, int(ids.max(initial=0)))))])


@lru_cache(maxsize=1)
def _encoder(model: str, end_id: int) -> _Encoder:
    """One for all tasks of a Python worker, which then know each other's words."""
    return _Encoder(model, end_id)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
    return (batch.slice(first, rows) for first in range(0, batch.num_rows, rows))


_MANIFEST = "part int, name string, n_documents long, n_ids long"


def write(documents: DataFrame, folder: str, model_file: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write the ids by ascending doc_id.

    Null ids come first, null and empty texts are just the end id, and repeated
    ids keep all their rows. ``model_file`` is a file of the tokenizers library
    whose model drops white space. A task that is run again writes new files; the
    manifest names those that count.
    """
    with open(model_file, encoding="utf-8") as file:
        model = file.read()
    id_type = np.dtype("<u2" if max(Tokenizer.from_str(model).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(model, end_id), TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        n_documents = n_ids = 0
        with (
            store.open_output_stream(f"{path}/{name}.ids") as ids_file,
            store.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
            store.open_output_stream(f"{path}/{name}.docs") as docs_file,
        ):
            offsets_file.write(np.zeros(1, "<i8").tobytes())
            for batch in chain.from_iterable(map(_slices, batches)):
                ids, counts = encoder.encode(batch["text"])
                ids_file.write(ids.astype(id_type).tobytes())
                offsets_file.write((n_ids + np.cumsum(counts)).astype("<i8").tobytes())
                docs_file.write(batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                n_documents, n_ids = n_documents + len(counts), n_ids + len(ids)
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "n_documents": n_documents, "n_ids": n_ids}], _arrow_manifest())

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write_part, _MANIFEST).write.parquet(f"{folder}/parts")
    written = documents.sparkSession.read.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = written.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    based.withColumn("id_bytes", F.lit(id_type.itemsize)).write.parquet(f"{folder}/manifest")


def _arrow_manifest() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())])


def _open(folder: str, name: str) -> pa.NativeFile:
    """Map a local file into memory; open others for reads of ranges."""
    store, path = fs.FileSystem.from_uri(folder)
    return pa.memory_map(f"{path}/{name}") if store.type_name == "local" else store.open_input_file(f"{path}/{name}")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32, the checksum of its ids as 32-bit integers."""

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            width = part["id_bytes"]
            with _open(folder, f"{part['name']}.offsets") as file:
                offsets = np.frombuffer(file.read(), "<i8")
            with _open(folder, f"{part['name']}.docs") as file:
                documents = np.frombuffer(file.read(), "<i8")
            with _open(folder, f"{part['name']}.ids") as file:
                first = 0
                while first < len(documents):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS, side="right")) - 1)
                    start, stop = int(offsets[first]), int(offsets[last])
                    ids = np.frombuffer(file.read_at((stop - start) * width, start * width), f"<u{width}").astype("<u4")
                    cuts = offsets[first : last + 1] - start
                    sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                    own = documents[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(own, pa.int64(), mask=own == NO_ID),
                            pa.array(offsets[first:last] + part["base"]),
                            pa.array(np.diff(cuts)),
                            pa.array(sums, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    first = last

    manifest = spark.read.parquet(f"{folder}/manifest")
    spread = manifest.repartition(max(1, manifest.count()), "part")
    return spread.mapInArrow(read_parts, "doc_id long, start long, n_tokens long, ids_crc32 long")
