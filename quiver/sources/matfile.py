"""Reading one numeric variable from a MATLAB Level 5 MAT file held in memory.

This is the per-file helper that executors call inside the MAT decoding job;
it knows the file layout and nothing about Spark. A Level 5 file is a
128-byte header followed by data elements. Each element has an 8-byte tag
(type, byte count) or, for at most 4 bytes of data, a 4-byte "small" tag
packed with its data. Elements are padded to 8 bytes, except compressed
(zlib) elements, which hold further elements once inflated. A matrix element
holds sub-elements: array flags (class and complex bit), dimensions, name,
real part and, for complex data, an imaginary part. The real part may be
stored in a narrower type than its class (int16 data in a double matrix).

Files that cannot give samples raise :class:`MatDecodeError` with a reason:
``empty``, ``not_level5`` (such as v7.3 HDF5 files), ``truncated`` (an
element runs past the end of the file, or a compressed element does not
inflate), ``complex`` (the first numeric matrix is complex) or
``no_numeric_variable``.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

# Data element types of the Level 5 format and their numpy codes.
MI_INT8, MI_UINT8, MI_INT16, MI_UINT16, MI_INT32, MI_UINT32 = 1, 2, 3, 4, 5, 6
MI_SINGLE, MI_DOUBLE, MI_INT64, MI_UINT64 = 7, 9, 12, 13
MI_MATRIX, MI_COMPRESSED = 14, 15
MI_UTF8, MI_UTF16, MI_UTF32 = 16, 17, 18

NUMPY_CODES = {
    MI_INT8: "i1",
    MI_UINT8: "u1",
    MI_INT16: "i2",
    MI_UINT16: "u2",
    MI_INT32: "i4",
    MI_UINT32: "u4",
    MI_SINGLE: "f4",
    MI_DOUBLE: "f8",
    MI_INT64: "i8",
    MI_UINT64: "u8",
    MI_UTF8: "u1",
}

# Array classes: 6 is double; 6 to 15 are the numeric classes.
MX_CHAR = 4
MX_DOUBLE = 6
NUMERIC_CLASSES = range(6, 16)
COMPLEX_FLAG = 0x0800

HEADER_BYTES = 128
LEVEL5_VERSION = 0x0100


class MatDecodeError(Exception):
    """A file that gives no samples, with the reason as ``args[0]``."""

    @property
    def reason(self) -> str:
        return self.args[0]


@dataclass
class MatVariable:
    name: str
    dims: tuple[int, ...]
    values: np.ndarray  # float64, column-major element order
    count: int = 0  # number of elements

    def ordered(self, order: str = "column") -> np.ndarray:
        """Elements in column-major (stored) or row-major order."""
        if order == "column" or len(self.dims) < 2 or self.values.size == 0:
            return self.values
        rows = self.dims[0]
        cols = self.values.size // rows if rows else 0
        return self.values.reshape(cols, rows).T.ravel()


def _elements(buf: memoryview, endian: str, start: int, end: int):
    """Yield ``(type, data)`` for the elements between ``start`` and ``end``."""
    pos = start
    while pos < end:
        if end - pos < 8:
            raise MatDecodeError("truncated")
        first, count = struct.unpack_from(endian + "II", buf, pos)
        if first >> 16:
            # Small element: byte count in the upper half, data in the tag.
            size, kind = first >> 16, first & 0xFFFF
            if size > 4:
                raise MatDecodeError("truncated")
            yield kind, buf[pos + 4 : pos + 4 + size]
            pos += 8
            continue
        if pos + 8 + count > end:
            raise MatDecodeError("truncated")
        yield first, buf[pos + 8 : pos + 8 + count]
        pos += 8 + count
        if first != MI_COMPRESSED:
            pos += (-count) % 8


def _inflate(data: memoryview) -> memoryview:
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(data)
    except zlib.error as exc:
        raise MatDecodeError("truncated") from exc
    if not inflater.eof:
        raise MatDecodeError("truncated")
    return memoryview(raw)


def _matrices(buf: memoryview, endian: str):
    """Every top-level matrix element's data, inflating compressed elements.

    The whole file is walked before anything is returned, so a truncated
    file is reported as such whichever variable it breaks in.
    """
    found = []
    for kind, data in _elements(buf, endian, HEADER_BYTES, len(buf)):
        if kind == MI_COMPRESSED:
            raw = _inflate(data)
            for inner_kind, inner in _elements(raw, endian, 0, len(raw)):
                if inner_kind == MI_MATRIX:
                    found.append(inner)
        elif kind == MI_MATRIX:
            found.append(data)
    return found


def _dtype(kind: int, data: memoryview, endian: str) -> np.dtype:
    code = NUMPY_CODES.get(kind)
    if code is None:
        raise MatDecodeError("no_numeric_variable")
    dtype = np.dtype(code).newbyteorder(endian)
    if len(data) % dtype.itemsize:
        raise MatDecodeError("truncated")
    return dtype


def _read_matrix(data: memoryview, endian: str):
    """``(class, is_complex, dims, name, real_part_element)`` of one matrix element."""
    parts = list(_elements(data, endian, 0, len(data)))
    if len(parts) < 3:
        raise MatDecodeError("truncated")
    (_, flags), (_, dims_data), (_, name_data) = parts[0], parts[1], parts[2]
    if len(flags) < 4:
        raise MatDecodeError("truncated")
    word = struct.unpack_from(endian + "I", flags, 0)[0]
    dims = tuple(int(d) for d in np.frombuffer(dims_data, dtype=np.dtype("i4").newbyteorder(endian)))
    name = bytes(name_data).decode("utf-8", "replace")
    real = parts[3] if len(parts) > 3 else None
    return word & 0xFF, bool(word & COMPLEX_FLAG), dims, name, real


def read_variable(content: bytes | memoryview, variable: str | None = None, values: bool = True) -> MatVariable:
    """Decode one real numeric matrix from a Level 5 file.

    By default the first real double-class matrix is taken (char and other
    non-numeric variables are skipped); ``variable`` picks one by name.
    Stored integer types are widened to double. With ``values=False`` the
    file is fully checked but the elements are not converted; ``values`` of
    the result is then an empty array and ``count`` still holds their number.
    """
    buf = memoryview(content)
    if len(buf) == 0:
        raise MatDecodeError("empty")
    if len(buf) < HEADER_BYTES:
        raise MatDecodeError("not_level5")
    indicator = bytes(buf[126:128])
    if indicator == b"IM":
        endian = "<"
    elif indicator == b"MI":
        endian = ">"
    else:
        raise MatDecodeError("not_level5")
    if struct.unpack_from(endian + "H", buf, 124)[0] != LEVEL5_VERSION:
        raise MatDecodeError("not_level5")

    seen_numeric = False
    for data in _matrices(buf, endian):
        cls, is_complex, dims, name, real = _read_matrix(data, endian)
        if cls not in NUMERIC_CLASSES:
            continue
        if variable is not None and name != variable:
            continue
        if is_complex and not seen_numeric:
            raise MatDecodeError("complex")
        seen_numeric = True
        if is_complex or (variable is None and cls != MX_DOUBLE):
            continue
        if not all(dims):
            raise MatDecodeError("no_elements")
        if real is None:
            raise MatDecodeError("truncated")
        dtype = _dtype(real[0], real[1], endian)
        count = len(real[1]) // dtype.itemsize
        if count != int(np.prod(dims, dtype=np.int64)):
            raise MatDecodeError("truncated")
        data = np.frombuffer(real[1], dtype=dtype).astype(np.float64) if values else np.empty(0)
        return MatVariable(name=name, dims=dims, values=data, count=count)
    raise MatDecodeError("no_numeric_variable")


def write_level5(
    matrices: list[tuple[str, np.ndarray]],
    endian: str = "<",
    compress: bool = False,
    storage: str = "f8",
) -> bytes:
    """Encode double matrices as a Level 5 file (the inverse of :func:`read_variable`).

    Used to export samples as MAT files and to build test inputs; ``storage``
    may be a narrower numpy code (such as ``"i2"``) for the stored values.
    """
    kinds = {v: k for k, v in NUMPY_CODES.items() if k != MI_UTF8}
    text = b"MATLAB 5.0 MAT-file, written by quiver"
    header = text.ljust(116, b" ") + b"\0" * 8
    header += struct.pack(endian + "H", LEVEL5_VERSION) + (b"IM" if endian == "<" else b"MI")

    def element(kind: int, payload: bytes) -> bytes:
        return struct.pack(endian + "II", kind, len(payload)) + payload + b"\0" * ((-len(payload)) % 8)

    out = [header]
    for name, array in matrices:
        arr = np.asarray(array, dtype=np.float64)
        if arr.ndim == 1:
            arr = arr.reshape(-1, 1)
        dims = np.array(arr.shape, dtype=np.dtype("i4").newbyteorder(endian))
        flags = struct.pack(endian + "II", MX_DOUBLE, 0)
        stored = np.asarray(arr.ravel(order="F"), dtype=np.dtype(storage).newbyteorder(endian))
        body = (
            element(MI_UINT32, flags)
            + element(MI_INT32, dims.tobytes())
            + element(MI_INT8, name.encode())
            + element(kinds[np.dtype(storage).str[1:]], stored.tobytes())
        )
        matrix = element(MI_MATRIX, body)
        if compress:
            packed = zlib.compress(matrix)
            matrix = struct.pack(endian + "II", MI_COMPRESSED, len(packed)) + packed
        out.append(matrix)
    return b"".join(out)
