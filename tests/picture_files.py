"""Reference PNG and baseline JPEG implementations, written to spec to validate the library."""

import struct
import zlib

import numpy as np

_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 6: 4}


def _swap_red_and_blue(pixels: np.ndarray) -> np.ndarray:
    return (
        pixels if pixels.shape[2] == 1 else pixels[..., [2, 1, 0, 3][: pixels.shape[2]]]
    )


def encode_png(pixels, palette: bool = False) -> bytes:
    """Encode grayscale, BGR or BGRA pixels as PNG, using the Up filter on every scanline."""
    pixels = _swap_red_and_blue(np.asarray(pixels, np.uint8))
    height, width, channels = pixels.shape
    colour_type = {1: 0, 3: 2, 4: 6}[channels]
    chunks = {}
    if palette:
        colours, pixels = np.unique(pixels.reshape(-1, 3), axis=0, return_inverse=True)
        colour_type = 3
        chunks = {b"PLTE": colours.tobytes()}
    scanlines = np.diff(
        pixels.reshape(height, -1).astype(int), axis=0, prepend=0
    ).astype(np.uint8)
    header = struct.pack(">IIBB3x", width, height, 8, colour_type)
    filtered = b"".join(b"\2" + scanline.tobytes() for scanline in scanlines)
    return _build_png_file({b"IHDR": header, **chunks}, filtered)


def encode_gray_line(levels: list[int], bit_depth: int) -> bytes:
    """Encode gray levels as a single-scanline PNG. The packed levels must fill whole bytes."""
    bits = "".join(f"{level:0{bit_depth}b}" for level in levels)
    scanline = int(bits, 2).to_bytes(len(bits) // 8)
    return _build_png_file(
        {b"IHDR": struct.pack(">IIBB3x", len(levels), 1, bit_depth, 0)},
        b"\0" + scanline,
    )


def _build_png_file(chunks: dict[bytes, bytes], scanlines: bytes) -> bytes:
    chunks = chunks | {b"IDAT": zlib.compress(scanlines), b"IEND": b""}
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        len(body).to_bytes(4)
        + chunk_type
        + body
        + zlib.crc32(chunk_type + body).to_bytes(4)
        for chunk_type, body in chunks.items()
    )


def decode_png(content: bytes) -> np.ndarray:
    chunks, offset = {}, 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        body = content[offset + 8 : offset + 8 + length]
        offset = offset + 12 + length
        assert content[offset - 4 : offset] == zlib.crc32(chunk_type + body).to_bytes(4)
        chunks[chunk_type] = chunks.get(chunk_type, b"") + body
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = _PNG_CHANNELS[colour_type]
    scanlines = [[0] * (width + 1) * channels]
    data = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(height, -1)
    for filter_type, *residuals in data.tolist():
        scanline = [0] * channels
        for x, residual in enumerate(residuals):
            left, above, upper_left = (
                scanline[x],
                scanlines[-1][x + channels],
                scanlines[-1][x],
            )
            paeth = min(
                left,
                above,
                upper_left,
                key=lambda v: abs(left + above - upper_left - v),
            )
            scanline.append(
                (residual + (0, left, above, (left + above) // 2, paeth)[filter_type])
                % 256
            )
        scanlines.append(scanline)
    pixels = np.array(scanlines, np.uint8)[1:, channels:].reshape(
        height, width, channels
    )
    if colour_type == 3:
        pixels = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[..., 0]]
    return _swap_red_and_blue(pixels)


def decode_jpeg(content: bytes) -> np.ndarray:
    """Decode a baseline JPEG in floating point. Subsampling and restart markers are unsupported."""
    quant_tables, huffman_tables, offset = {}, {}, 2
    while True:
        marker, length = struct.unpack_from(">HH", content, offset)
        body, offset = content[offset + 4 : offset + 2 + length], offset + 2 + length
        if marker == 0xFFC0:
            height, width = struct.unpack_from(">HH", body, 1)
            quant_ids = body[8::3]
        while marker == 0xFFDB and body:
            quant_tables[body[0]], body = list(body[1:65]), body[65:]
        while marker == 0xFFC4 and body:
            code_lengths = [size for size in range(1, 17) for _ in range(body[size])]
            starts = np.cumsum([0] + [2 ** (16 - size) for size in code_lengths])
            codewords = [
                f"{start:016b}"[:size] for start, size in zip(starts, code_lengths)
            ]
            huffman_tables[body[0]], body = (
                dict(zip(codewords, body[17:])),
                body[17 + len(code_lengths) :],
            )
        if marker == 0xFFDA:
            break
    bits = iter(
        "".join(f"{byte:08b}" for byte in content[offset:].replace(b"\xff\0", b"\xff"))
    )

    def read_coefficient(table):
        codeword = next(bits)
        while codeword not in table:
            codeword += next(bits)
        zero_run, size = divmod(table[codeword], 16)
        value = int("0" + "".join(next(bits) for _ in range(size)), 2)
        return zero_run, value if 2 * value >= 2**size else value - 2**size + 1

    zigzag = sorted(np.ndindex(8, 8), key=lambda p: (sum(p), p[(sum(p) + 1) % 2]))
    dct_basis = np.cos(np.outer(2 * np.arange(8) + 1, np.arange(8)) * np.pi / 16) / 2
    dct_basis[:, 0] /= np.sqrt(2)
    planes = np.zeros((height + 7, width + 7, len(quant_ids)))
    dc_values = [0] * len(quant_ids)
    for y in range(0, height, 8):
        for x in range(0, width, 8):
            for plane, (quant_id, huffman_ids) in enumerate(zip(quant_ids, body[2::2])):
                dc_values[plane] += read_coefficient(huffman_tables[huffman_ids // 16])[
                    1
                ]
                coeffs = [dc_values[plane]]
                while len(coeffs) < 64 and (
                    run := read_coefficient(huffman_tables[16 + huffman_ids % 16])
                ) != (0, 0):
                    coeffs += [0] * run[0] + [run[1]]
                block = np.zeros((8, 8))
                for position, value, scale in zip(
                    zigzag, coeffs, quant_tables[quant_id]
                ):
                    block[position] = value * scale
                planes[y : y + 8, x : x + 8, plane] = dct_basis @ block @ dct_basis.T
    planes = planes[:height, :width].round().clip(-128, 127)
    if planes.shape[2] == 3:
        planes = planes @ np.array(
            [[1, 1, 1], [1.772, -0.344136, 0], [0, -0.714136, 1.402]]
        )
    return (planes + 128).round().clip(0, 255).astype(np.uint8)


def decode(content: bytes | None) -> tuple[str, np.ndarray | None]:
    """Return the image format and decoded pixels, or ``("unreadable", None)``."""
    if content and content.startswith(b"\x89PNG") and content[-8:-4] == b"IEND":
        return "png", decode_png(content)
    if content and content.startswith(b"\xff\xd8") and content.endswith(b"\xff\xd9"):
        return "jpeg", decode_jpeg(content)
    return "unreadable", None
