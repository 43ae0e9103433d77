"""Minimal Excel 97-2003 (BIFF8) writer for generating test workbooks."""

from __future__ import annotations

import struct

END_OF_CHAIN = 0xFFFFFFFE
FREE = 0xFFFFFFFF
TABLE_SECTOR = 0xFFFFFFFD


def record(record_type: int, data: bytes = b"") -> bytes:
    return struct.pack("<HH", record_type, len(data)) + data


def section(substream_type: int, body: bytes) -> bytes:
    return (
        record(0x0809, struct.pack("<HH12x", 0x0600, substream_type))
        + body
        + record(0x000A)
    )


def workbook(*sheets: list[list] | bytes, record_size: int = 8224) -> bytes:
    """Build an XLS file. Each sheet is either rows of strings, numbers and None, or pre-encoded cell records."""
    string_indexes: dict[str, int] = {}

    def encode_cell(row: int, column: int, value: str | float | None) -> bytes:
        cell_header = struct.pack("<HHH", row, column, 0)
        if isinstance(value, str):
            return record(
                0x00FD,
                cell_header
                + struct.pack(
                    "<I", string_indexes.setdefault(value, len(string_indexes))
                ),
            )
        return (
            record(0x0201, cell_header)
            if value is None
            else record(0x0203, cell_header + struct.pack("<d", value))
        )

    def encode_rows(rows: list[list]) -> bytes:
        return b"".join(
            encode_cell(r, c, value)
            for r, row in enumerate(rows)
            for c, value in enumerate(row)
        )

    sheet_streams = [
        section(0x0010, sheet if isinstance(sheet, bytes) else encode_rows(sheet))
        for sheet in sheets
    ]

    def encode_globals(first_offset: int) -> bytes:
        offsets = [
            first_offset + sum(map(len, sheet_streams[:index]))
            for index in range(len(sheet_streams))
        ]
        sheet_directory = b"".join(
            record(0x0085, struct.pack("<IHBBc", offset, 0, 1, 0, b"S"))
            for offset in offsets
        )
        return section(
            0x0005, sheet_directory + _shared_strings(list(string_indexes), record_size)
        )

    return compound_file(
        encode_globals(len(encode_globals(0))) + b"".join(sheet_streams)
    )


def _shared_strings(strings: list[str], record_size: int) -> bytes:
    """Encode shared strings as SST and CONTINUE records, using the narrowest encoding that fits each chunk."""
    payloads = [bytearray(struct.pack("<II", len(strings), len(strings)))]
    for text in strings:
        encoded = text.encode("utf-16-le")
        if len(payloads[-1]) + 5 > record_size:
            payloads.append(bytearray())
        payloads[-1] += struct.pack("<H", len(encoded) // 2)
        while True:
            available_bytes = (record_size - len(payloads[-1]) - 1) // 2 * 2
            chunk = encoded[:available_bytes]
            encoded = encoded[available_bytes:]
            payloads[-1] += (
                b"\x01" + chunk if any(chunk[1::2]) else b"\x00" + chunk[::2]
            )
            if not encoded:
                break
            payloads.append(bytearray())
    return b"".join(
        record(0x003C if index else 0x00FC, bytes(payload))
        for index, payload in enumerate(payloads)
    )


def compound_file(stream: bytes) -> bytes:
    """Wrap a stream in an OLE2 compound file, with sectors ordered as stream data, mini FAT, directory and FAT."""

    def build_sector_chain(length: int) -> list[int]:
        return [*range(1, length), END_OF_CHAIN]

    def encode_sector_table(entries: list[int], size: int) -> bytes:
        return struct.pack(f"<{len(entries)}I", *entries).ljust(size, b"\xff")

    def encode_directory_entry(
        name: str, object_type: int, child_id: int, start_sector: int, size: int
    ) -> bytes:
        encoded_name = f"{name}\0".encode("utf-16-le")
        return struct.pack(
            "<64sHBBIII36xIQ",
            encoded_name,
            len(encoded_name),
            object_type,
            1,
            FREE,
            FREE,
            child_id,
            start_sector,
            size,
        )

    num_sectors = -(-len(stream) // 512)
    use_mini_stream = len(stream) < 4096
    num_fat_sectors = -(-(num_sectors + 2) // 127)
    root_entry = encode_directory_entry(
        "Root Entry",
        5,
        1,
        0 if use_mini_stream else END_OF_CHAIN,
        num_sectors * 512 if use_mini_stream else 0,
    )
    header = bytes.fromhex("D0CF11E0A1B11AE1") + struct.pack(
        "<16x5H10x8I",
        0x3E,
        3,
        0xFFFE,
        9,
        6,
        num_fat_sectors,
        num_sectors + 1,
        0,
        4096,
        num_sectors,
        1,
        END_OF_CHAIN,
        0,
    )
    return (
        header
        + encode_sector_table(
            [num_sectors + 2 + index for index in range(num_fat_sectors)], 436
        )
        + stream.ljust(num_sectors * 512, b"\0")
        + encode_sector_table(
            build_sector_chain(-(-len(stream) // 64)) if use_mini_stream else [], 512
        )
        + (
            root_entry + encode_directory_entry("Workbook", 2, FREE, 0, len(stream))
        ).ljust(512, b"\0")
        + encode_sector_table(
            build_sector_chain(num_sectors)
            + [END_OF_CHAIN] * 2
            + [TABLE_SECTOR] * num_fat_sectors,
            512 * num_fat_sectors,
        )
    )
