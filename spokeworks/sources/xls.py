"""Parse cell values from an Excel 97-2003 workbook, following the [MS-CFB] and [MS-XLS] specifications.

Formatting is ignored, and formula cells return their cached results.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from decimal import Decimal
from io import BytesIO

SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")
LAST_REGULAR_SECTOR = 0xFFFFFFFA
BIFF8 = 0x0600

# BIFF record types needed to read cell values.
FORMULA = 0x0006
EOF = 0x000A
FILEPASS = 0x002F
CONTINUE = 0x003C
BOUNDSHEET = 0x0085
MULRK = 0x00BD
SST = 0x00FC
LABELSST = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
BOOLERR = 0x0205
STRING = 0x0207
RK = 0x027E
BOF = 0x0809

Cell = tuple[int, int, int, str]


def decode_xls(content: bytes) -> list[Cell]:
    """Return the non-empty cells as (sheet, row, column, text). Raises ``ValueError`` for an unreadable file."""
    if not content.startswith(SIGNATURE):
        raise ValueError("not an .xls workbook" if content else "empty file")
    try:
        stream = _workbook_stream(content)
        sheet_offsets, shared_strings = [], []
        for record_type, record in _records(stream, 0):
            if record_type == FILEPASS:
                raise ValueError("encrypted workbook")
            if record_type == BOUNDSHEET:
                sheet_offsets.append(record.take("<I")[0])
            elif record_type == SST:
                shared_strings = [record.text() for _ in range(record.take("<II")[1])]
        cells = {
            (sheet, row, column): text
            for sheet, offset in enumerate(sheet_offsets)
            for row, column, text in _sheet_cells(stream, offset, shared_strings)
        }
    except (struct.error, IndexError, UnicodeDecodeError) as error:
        raise ValueError("damaged or cut-off workbook") from error
    return [(*position, text) for position, text in cells.items() if text]


def _workbook_stream(content: bytes) -> bytes:
    """Extract the ``Workbook`` stream from its compound file container."""
    (
        sector_shift,
        directory_start,
        mini_cutoff,
        mini_fat_start,
        difat_sector,
        num_difat_sectors,
    ) = struct.unpack_from("<30xH16xI4xII4xII", content)
    size = 1 << sector_shift
    body = content[size:]
    difat = list(_unpack_integers(content[76:512]))
    for _ in range(min(num_difat_sectors, len(body) // size)):
        *fat_sectors, difat_sector = _unpack_integers(
            body[difat_sector * size : (difat_sector + 1) * size]
        )
        difat += fat_sectors
    fat = _unpack_integers(
        b"".join(
            body[n * size : (n + 1) * size] for n in difat if n <= LAST_REGULAR_SECTOR
        )
    )
    entries = list(
        struct.iter_unpack(
            "<64sH50xII4x", _read_sector_chain(body, size, fat, directory_start)
        )
    )
    for name, name_size, start, length in entries:
        if name[:name_size].decode("utf-16-le", "replace").lower() == "workbook\0":
            if length < mini_cutoff:
                mini_fat = _unpack_integers(
                    _read_sector_chain(body, size, fat, mini_fat_start)
                )
                body, size, fat = (
                    _read_sector_chain(body, size, fat, entries[0][2]),
                    64,
                    mini_fat,
                )
            return struct.unpack_from(
                f"{length}s", _read_sector_chain(body, size, fat, start)
            )[0]
    raise ValueError("no Excel 97-2003 workbook in the file")


def _unpack_integers(data: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(data) // 4}I", data)


def _read_sector_chain(
    body: bytes, size: int, table: Sequence[int], sector: int
) -> bytes:
    chunks = {}
    while sector <= LAST_REGULAR_SECTOR:
        if sector in chunks:
            raise ValueError("damaged workbook: its sectors form a loop")
        chunks[sector] = body[sector * size : (sector + 1) * size]
        sector = table[sector]
    return b"".join(chunks.values())


class _Record:
    """A cursor over a BIFF record and its CONTINUE records."""

    def __init__(self, chunks: list[bytes]):
        self._piece = BytesIO(chunks[0])
        self._later = chunks[:0:-1]
        self.size = len(chunks[0])

    def take(self, layout: str) -> tuple:
        size = struct.calcsize(layout)
        data = self._piece.read(size)
        while len(data) < size:
            self._piece = BytesIO(self._later.pop())
            data += self._piece.read(size - len(data))
        return struct.unpack(layout, data)

    def text(self) -> str:
        """Read a string. Each CONTINUE record has its own flag for one-byte or two-byte characters."""
        length, flags = self.take("<HB")
        formatting_size = 4 * self.take("<H")[0] if flags & 8 else 0
        formatting_size += self.take("<I")[0] if flags & 4 else 0
        utf16_bytes = b""
        while True:
            remaining = 2 * length - len(utf16_bytes)
            data = self._piece.read(remaining if flags & 1 else remaining // 2)
            utf16_bytes += (
                data if flags & 1 else data.decode("latin-1").encode("utf-16-le")
            )
            if len(utf16_bytes) == 2 * length:
                self.take(f"{formatting_size}x")
                return utf16_bytes.decode("utf-16-le", "replace")
            (flags,) = self.take("B")


def _records(stream: bytes, offset: int) -> Iterator[tuple[int, _Record]]:
    """Yield the records of the substream starting at ``offset``, skipping embedded charts."""
    if struct.unpack_from("<H2xH", stream, offset) != (BOF, BIFF8):
        raise ValueError("not an Excel 97-2003 workbook")
    depth = 0
    while True:
        record_type = struct.unpack_from("<H", stream, offset)[0]
        chunks = []
        while (
            not chunks
            or int.from_bytes(stream[offset : offset + 2], "little") == CONTINUE
        ):
            end = offset + 4 + struct.unpack_from("<H", stream, offset + 2)[0]
            chunks.append(stream[offset + 4 : end])
            offset = end
        depth += (record_type == BOF) - (record_type == EOF)
        if depth == 0:
            return
        if depth == 1:
            yield record_type, _Record(chunks)


def _sheet_cells(
    stream: bytes, offset: int, shared_strings: list[str]
) -> Iterator[tuple[int, int, str]]:
    formula_position = None
    for record_type, record in _records(stream, offset):
        if record_type == STRING and formula_position:
            yield *formula_position, record.text()
        if record_type not in (LABELSST, LABEL, NUMBER, RK, MULRK, BOOLERR, FORMULA):
            continue
        row, column = record.take("<HH")
        if record_type == LABELSST:
            yield row, column, shared_strings[record.take("<2xI")[0]]
        elif record_type == LABEL:
            record.take("2x")
            yield row, column, record.text()
        elif record_type in (RK, MULRK):
            for column_offset in range((record.size - 4) // 6):
                yield row, column + column_offset, _format_number(
                    _decode_rk_number(record.take("<2xi")[0])
                )
        elif record_type == BOOLERR:
            value, is_error = record.take("2x??")
            yield row, column, "" if is_error else str(value).lower()
        else:
            (value,) = record.take("2x8s")
            formula_position = (row, column)
            if record_type == NUMBER or value[6:] != b"\xff\xff":
                yield row, column, _format_number(struct.unpack("<d", value)[0])
            elif value[0] == 1:
                yield row, column, str(bool(value[2])).lower()


def _decode_rk_number(bits: int) -> float:
    """Decode an RK number: a 30-bit integer or truncated double, with flags for the type and for division by 100."""
    number = (
        bits >> 2
        if bits & 2
        else struct.unpack("<d", struct.pack("<4xi", bits & ~3))[0]
    )
    return number / 100 if bits & 1 else number


def _format_number(number: float) -> str:
    """Format a number as its shortest decimal string without an exponent, e.g. 980 or 850.5."""
    return format(Decimal(repr(number + 0)).normalize(), "f")
