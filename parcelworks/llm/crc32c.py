"""CRC-32C of many byte strings at once, and the masked form that record files store."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

POLYNOMIAL = 0x82F63B78
CHUNK = 1024


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Effect on the register of two more bytes, and of ``CHUNK`` zero bytes on each of its own four bytes."""
    pairs = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        pairs = np.where(pairs & 1, (pairs >> 1) ^ np.uint32(POLYNOMIAL), pairs >> 1).astype(np.uint32)
    zeros = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).astype(np.uint32)
    for _ in range(CHUNK // 2):
        zeros = pairs[zeros & 0xFFFF] ^ (zeros >> 16)
    return pairs, zeros


def crc32c(values: list[bytes]) -> np.ndarray:
    """CRC-32C of each value, as unsigned 32-bit numbers.

    Leading zero bytes leave an empty register unchanged, so every value is
    padded in front to whole chunks, all chunks go through the table together,
    and each value's chunks are then folded in order.
    """
    pairs, zeros = _tables()
    counts = [max(1, -(-len(v) // CHUNK)) for v in values]
    flat = np.zeros(sum(counts) * CHUNK, np.uint8)
    end = 0
    for value, n in zip(values, counts):
        end += n * CHUNK
        flat[end - len(value):end] = np.frombuffer(value, np.uint8)
    ends = np.cumsum(counts) * CHUNK
    lengths = np.array([len(v) for v in values], np.int64)
    long = lengths >= 4
    # A start value of all ones is the same as an empty register and the first four bytes inverted.
    for i in range(4):
        flat[(ends - lengths)[long] + i] ^= 0xFF
    columns = np.ascontiguousarray(flat.view("<u2").reshape(-1, CHUNK // 2).T)
    register = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        register = pairs[(register ^ column) & 0xFFFF] ^ (register >> 16)
    out, at = np.zeros(len(values), np.uint32), 0
    chunks = register.tolist()
    z0, z1, z2, z3 = (row.tolist() for row in zeros)
    for k, n in enumerate(counts):
        crc = 0
        for chunk in chunks[at:at + n]:
            crc = z0[crc & 255] ^ z1[crc >> 8 & 255] ^ z2[crc >> 16 & 255] ^ z3[crc >> 24] ^ chunk
        out[k] = crc
        at += n
    for k in np.flatnonzero(~long):
        crc = 0xFFFFFFFF
        for byte in values[k]:
            crc ^= byte
            for _ in range(8):
                crc = (crc >> 1) ^ (POLYNOMIAL if crc & 1 else 0)
        out[k] = crc
    return out ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    """Rotate and shift a checksum, so that data which holds checksums can itself be checked."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
