"""Documents as token ids in flat binary files, with offsets that a reader can map into memory.

A data set is a folder of parts, in ascending ``doc_id`` order or in the order of the rows given. Each part has

* ``*.ids``: the token ids of all its documents, one after another, as little-endian
  unsigned integers: 16 bits where the vocabulary fits, else 32;
* ``*.offsets``: little-endian 64-bit positions of the documents in the part, and the end;
* ``*.docs``: the little-endian 64-bit ``doc_id`` of each document;

and ``manifest``, a Parquet table with a row for each part: its files, counts, and
``base``, the number of ids in all parts before it. A document's global position is
its part's base plus its offset. A task that is run again writes files with new
names; only those in the manifest belong to the data set.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonefare.llm.words import Slice, Words, ragged, slices, split_words

CACHED_PIECES = 2_000_000  # of a worker; more are encoded again, with the same ids
NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id
_END = np.uint64(2**64 - 1)


_PLAIN = np.zeros(256, dtype=bool)  # ASCII letters and digits
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, dtype=bool)  # other visible ASCII
_MARK[33:127] = ~_PLAIN[33:127]


class WordEncoder:
    """Encodes texts piece by piece and remembers the ids of each piece.

    Right for tokenizers whose tokens span neither white space nor a change between ASCII
    letters or digits and other ASCII characters, but for contractions and special tokens.
    Pieces are cut there; they get the same ids alone as within their text. Nothing is cut after an
    apostrophe, and only at white space where a special token is near.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self.tokenizer, self.end_id = tokenizer, end_id
        self.special = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        normal = tokenizer.normalizer
        self.fold_case = normal is not None and normal.normalize_str("AZ") == "az"
        self._forget()

    def _forget(self) -> None:
        """Known pieces by sorted key, and where their ids stand in the pool; the last one is a text's end."""
        self.keys = np.array([_END], dtype=np.uint64)
        self.first, self.count = np.zeros(1, dtype=np.int64), np.ones(1, dtype=np.int64)
        self.pool = np.array([self.end_id], dtype=np.uint32)

    def _pieces(self, part: Slice) -> Words:
        data = part.data
        text = data.tobytes()
        if any(token in text for token in self.special):
            return split_words(part, fold_case=False)
        cuts = np.zeros(len(data), dtype=bool)
        plain, mark = _PLAIN[data], _MARK[data]
        cuts[1:] = (plain[:-1] & mark[1:]) | (mark[:-1] & plain[1:] & (data[:-1] != ord("'")))
        return split_words(part, fold_case=self.fold_case, cuts=cuts)

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice, with the end id after each text, and how many each text has."""
        words = self._pieces(part)
        keys, sample, which = np.unique(words.key, return_index=True, return_inverse=True)
        if len(self.keys) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(self.keys[at] != keys)
        if len(new):
            data = part.data.tobytes()
            spans = zip(words.start[sample[new]].tolist(), words.end[sample[new]].tolist(), strict=True)
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(
                [data[start:end].decode() for start, end in spans], add_special_tokens=False)]
            count = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            self.first = np.insert(self.first, at[new], len(self.pool) + np.cumsum(count) - count)
            self.count = np.insert(self.count, at[new], count)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.pool = np.r_[self.pool, np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(count.sum()))]
            at = np.searchsorted(self.keys, keys)
        rows = len(part.offsets) - 1
        entry = np.insert(at[which], np.cumsum(np.bincount(words.row, minlength=rows)), len(self.keys) - 1)
        count = self.count[entry]
        ends = np.cumsum(count)[entry == len(self.keys) - 1]
        return self.pool[ragged(self.first[entry], count)], np.diff(ends, prepend=0)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, keep_order: bool = False) -> str:
    """Encode ``text`` of all ``docs`` and write the data set; returns the manifest's path.

    ``folder`` is a path or URI that all executors reach; it gets new files only.
    A null or empty text has the end id alone. Rows with equal ``doc_id`` all
    appear, next to each other; a null ``doc_id`` comes first. With ``keep_order``, each partition of ``docs``
    becomes a part as it is, which keeps an order that a mix of sources has given them.
    """
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab_size()
    kind = "<u2" if max(vocabulary - 1, end_id) < 1 << 16 else "<u4"
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not keep_order:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = f"{folder.rstrip('/')}/manifest"
    shared = docs.sparkSession.sparkContext.broadcast(_SharedEncoder(tokenizer_file, end_id))
    parts = ordered.mapInArrow(
        lambda batches: _write_part(batches, folder, shared.value.encoder, kind),
        "part int, path string, kind string, documents long, ids long",
    )
    parts.write.parquet(manifest + "-parts")
    spark = docs.sparkSession
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    spark.read.parquet(manifest + "-parts").withColumn(
        "base", F.coalesce(F.sum("ids").over(before), F.lit(0))
    ).write.parquet(manifest)
    return manifest


def read_token_files(spark: SparkSession, manifest: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` of its ids as 32-bit integers."""
    parts = spark.read.parquet(manifest)
    return parts.repartition(F.col("part")).mapInArrow(
        _read_parts, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def open_part(path: str, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and doc_ids of a part, mapped into memory where the file system allows."""
    store, at = fs.FileSystem.from_uri(path)
    found = []
    for suffix, dtype in ((".ids", kind), (".offsets", "<i8"), (".docs", "<i8")):
        if isinstance(store, fs.LocalFileSystem):
            with pa.memory_map(at + suffix) as file:
                found.append(np.frombuffer(file.read_buffer(), dtype=dtype))
        else:
            with store.open_input_file(at + suffix) as file:
                found.append(np.frombuffer(file.read_buffer(), dtype=dtype))
    return tuple(found)


class _SharedEncoder:
    """One encoder for all tasks of a worker that write a data set, made by the first of them.

    It is broadcast without the encoder. A worker drops what was broadcast with its next task for something else,
    so the vocabulary and the known pieces take no memory from later jobs.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self.tokenizer_file, self.end_id = tokenizer_file, end_id

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(Tokenizer.from_file(self.tokenizer_file), self.end_id)


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, encoder: WordEncoder, kind: str) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    number = TaskContext.get().partitionId()
    store, at = fs.FileSystem.from_uri(folder)
    store.create_dir(at, recursive=True)
    name = f"part-{number:06d}-{uuid.uuid4().hex}"
    lengths, doc_ids = [], []
    with store.open_output_stream(f"{at}/{name}.ids") as out:
        for batch in batches:
            doc_ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
            for part in slices(batch.column(1)):
                ids, length = encoder.encode(part)
                out.write(ids.astype(kind).tobytes())
                lengths.append(length)
    if not lengths:
        return
    offsets = np.r_[0, np.cumsum(np.concatenate(lengths))].astype("<i8")
    for suffix, values in ((".offsets", offsets), (".docs", np.concatenate(doc_ids).astype("<i8"))):
        with store.open_output_stream(f"{at}/{name}{suffix}") as out:
            out.write(values.tobytes())
    yield pa.RecordBatch.from_pylist([{
        "part": number, "path": f"{folder.rstrip('/')}/{name}", "kind": kind,
        "documents": len(offsets) - 1, "ids": int(offsets[-1]),
    }], schema=pa.schema([("part", pa.int32()), ("path", pa.string()), ("kind", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, offsets, doc_ids = open_part(row["path"], row["kind"])
            for low in range(0, len(doc_ids), 10_000):
                at = offsets[low : low + 10_001]
                sums = [
                    zlib.crc32(ids[start:end].astype("<u4").tobytes())
                    for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)
                ]
                names = doc_ids[low : low + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.int64(), mask=names == NO_ID),
                        pa.array(at[:-1] + row["base"], pa.int64()),
                        pa.array(np.diff(at), pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )
