"""The Spark format ``token_records``: length-delimited binary records of token ids.

Each record is framed as in the TFRecord format: the length as an unsigned
64-bit number, its masked CRC-32C, the data, and the data's masked CRC-32C.
The data holds the bytes that each token id takes (2 where they suffice, else
4), the row's id and its token ids. Beside every file lies an index of record offsets, with
which a reader can take the records in shuffled order.

Spark plans reads and writes in Python processes beside its driver that import
this module, so it imports neither pandas nor a tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition

from parcelworks.llm.crc32c import crc32c, masked
from parcelworks.llm.record_files import WrittenFile, new_file, open_folder, publish, published

BYTES_AT_ONCE = 8 << 20
NO_ID = -(1 << 63)


def frames(data: list[bytes]) -> Iterator[bytes]:
    """Each value with its length and the masked checksums of both."""
    sizes = [len(d).to_bytes(8, "little") for d in data]
    for size, head, value, tail in zip(sizes, masked(crc32c(sizes)).tolist(), data, masked(crc32c(data)).tolist()):
        yield b"".join((size, head.to_bytes(4, "little"), value, tail.to_bytes(4, "little")))


def record_data(key: int, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + key.to_bytes(8, "little", signed=True) + ids.astype(f"<u{width}").tobytes()


class RecordWriter(DataSourceArrowWriter):
    """Writes the rows of each partition to a file, with an index file beside it."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        system, folder = open_folder(self.path)
        system.create_dir(folder)
        partition, name = new_file(".records")
        offsets, at, total = [], 0, 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for start in range(0, len(batch), 1000):
                    rows = batch.slice(start, 1000)
                    keys = [NO_ID if k is None else k for k in rows.column("id").to_pylist()]
                    ids = [np.frombuffer(v or b"", "<u4") for v in rows.column("ids").to_pylist()]
                    total += sum(map(len, ids))
                    data = [record_data(k, v) for k, v in zip(keys, ids)]
                    for frame in frames(data):
                        offsets.append(at)
                        at += len(frame)
                        out.write(frame)
        with system.open_output_stream(f"{folder}/{name}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        return WrittenFile(name, partition, len(offsets), total)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        publish(self.path, messages)

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Files of a failed write stay unlisted, so no reader sees them."""


class RecordPartition(InputPartition):
    def __init__(self, name: str, start: int):
        self.name, self.start = name, start


class RecordReader(DataSourceReader):
    """Reads one listed file for each partition and checks every record."""

    def __init__(self, path: str, shuffle: int | None):
        self.path, self.shuffle = path, shuffle

    def partitions(self) -> list[RecordPartition]:
        files = published(self.path)
        if files is None:
            raise FileNotFoundError(f"no token records in {self.path}")
        starts = np.cumsum([0, *(f["size"] for f in files)]).tolist()
        return [RecordPartition(f["name"], start) for f, start in zip(files, starts)] or [RecordPartition("", 0)]

    def read(self, partition: RecordPartition) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        system, folder = open_folder(self.path)
        with system.open_input_stream(f"{folder}/{partition.name}.index") as f:
            offsets = np.frombuffer(f.read(), "<u8")
        with system.open_input_file(f"{folder}/{partition.name}") as f:
            ends = np.append(offsets[1:], f.size()).astype(np.int64)
            order = np.arange(len(offsets))
            if self.shuffle is not None:
                np.random.default_rng([self.shuffle, partition.start]).shuffle(order)
            start, held, size = partition.start, [], 0
            for i in order.tolist():
                if self.shuffle is not None:
                    f.seek(int(offsets[i]))
                held.append(f.read(int(ends[i]) - int(offsets[i])))
                size += len(held[-1])
                if size >= BYTES_AT_ONCE:
                    yield (batch := self.batch(held, start))
                    start += int(batch.column("n_tokens").to_numpy().sum())
                    held, size = [], 0
            if held:
                yield self.batch(held, start)

    def batch(self, records: list[bytes], start: int) -> pa.RecordBatch:
        data = [r[12:-4] for r in records]
        heads = masked(crc32c([r[:8] for r in records])).tolist()
        for record, value, head, tail in zip(records, data, heads, masked(crc32c(data)).tolist()):
            if (int.from_bytes(record[:8], "little") != len(value) or int.from_bytes(record[8:12], "little") != head
                    or int.from_bytes(record[-4:], "little") != tail):
                raise ValueError(f"damaged record in {self.path}")
        keys = [int.from_bytes(v[1:9], "little", signed=True) for v in data]
        ids = [np.frombuffer(v, f"<u{v[0]}", offset=9).astype("<u4") for v in data]
        counts = np.array([len(v) for v in ids], np.int64)
        starts = None if self.shuffle is not None else start + np.cumsum(counts) - counts
        return pa.record_batch({
            "id": pa.array([None if k == NO_ID else k for k in keys], pa.int64()),
            "start": pa.nulls(len(ids), pa.int64()) if starts is None else pa.array(starts),
            "n_tokens": pa.array(counts), "ids": pa.array([v.tobytes() for v in ids], pa.binary())})


class TokenRecords(DataSource):
    """The format ``token_records``. For reading, the option ``shuffle`` gives the seed of a random order."""

    @classmethod
    def name(cls) -> str:
        return "token_records"

    def schema(self) -> str:
        return "id long, start long, n_tokens long, ids binary"

    def reader(self, schema) -> RecordReader:
        shuffle = self.options.get("shuffle")
        return RecordReader(self.options["path"], None if shuffle is None else int(shuffle))

    def writer(self, schema, overwrite: bool) -> RecordWriter:
        return RecordWriter(self.options["path"])
