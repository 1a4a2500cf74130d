"""Encode and parse WARC 1.1 records in archives with one gzip member per record."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

READ_BYTES = 1 << 16

# Maximum header size, and how far to rewind to recover members consumed while reading a corrupt one.
_HEADER_BYTES = _LOOK_BACK_BYTES = 16 << 20
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FRAMING_ERROR = "Content-Length does not frame the block"


class Record(NamedTuple):
    """A record parsed from one gzip member. Field names are lowercase; ``error`` describes any validation failure."""

    offset: int
    fields: dict[str, str]
    error: str | None
    payload: bytes | None = None
    payload_bytes: int | None = None


def format_sha1_digest(content_digest: bytes) -> str:
    return "sha1:" + base64.b32encode(content_digest).decode()


def encode_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record with its length and block digest, omitting null fields and percent-encoding control characters."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                _CONTROL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
                for line in lines
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=6, mtime=0
    )


def read_records(chunks: Iterable[bytes], max_payload_bytes: int) -> Iterator[Record]:
    """Read an archive sequentially from chunks of any size, without seeking.

    Every record is measured and verified during decompression, but payloads over ``max_payload_bytes`` are discarded.
    A corrupt byte range yields one error record, and reading resumes at the next intact member.
    """
    stream = _RewindableStream(chunks)
    is_recovering = False
    while stream.has_more():
        offset = stream.mark()
        reader = _MemberReader(_decompress_member(stream))
        try:
            record = _parse_record(offset, reader, max_payload_bytes)
            reader.skip_rest()
        except zlib.error as error:
            if not is_recovering:
                yield Record(offset, {}, f"damaged gzip member: {error}")
            is_recovering = True
            stream.find_after_mark(_GZIP_MAGIC)
        else:
            is_recovering = False
            if record:
                yield record


class _RewindableStream:
    """A stream of compressed bytes that can be rewound as far as the last mark."""

    def __init__(self, chunks: Iterable[bytes]):
        self._source = (
            chunk[pos : pos + READ_BYTES]
            for chunk in chunks
            for pos in range(0, len(chunk), READ_BYTES)
        )
        self._put_back: deque[bytes] = deque()
        self._since_mark: deque[bytes] = deque(maxlen=_LOOK_BACK_BYTES // READ_BYTES)
        self._offset = 0

    def read(self) -> bytes:
        chunk = self._put_back.popleft() if self._put_back else next(self._source, b"")
        self._since_mark.append(chunk)
        self._offset += len(chunk)
        return chunk

    def put_back(self, chunk: bytes) -> None:
        if chunk:
            self._put_back.appendleft(chunk)
            self._offset -= len(chunk)

    def has_more(self) -> bool:
        self.put_back(self.read())
        return bool(self._put_back)

    def mark(self) -> int:
        self._since_mark.clear()
        return self._offset

    def find_after_mark(self, pattern: bytes) -> None:
        """Move to the first occurrence of ``pattern`` that starts after the mark, or to the end if there is none."""
        first, *rest = self._since_mark
        for chunk in (*reversed(rest), first[1:]):
            self.put_back(chunk)
        buffer = b""
        while next_chunk := self.read():
            buffer = buffer[1 - len(pattern) :] + next_chunk
            if pattern in buffer:
                return self.put_back(buffer[buffer.index(pattern) :])


def _decompress_member(stream: _RewindableStream) -> Iterator[bytes]:
    """Decompress the next gzip member, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or stream.read()
        if part := decompressor.decompress(compressed, 16 * READ_BYTES):
            yield part
        elif not (compressed or decompressor.eof):
            raise zlib.error("the archive ends inside it")
    stream.put_back(decompressor.unused_data)


class _MemberReader:
    """A sequential reader over the decompressed bytes of one gzip member."""

    def __init__(self, parts: Iterator[bytes]):
        self._parts, self._held = parts, b""

    def headers(self, limit: int) -> bytes:
        """Read up to and including the next blank line, but no more than ``limit`` bytes."""
        while (
            _BLANK_LINE not in self._held
            and len(self._held) < limit
            and (part := next(self._parts, b""))
        ):
            self._held += part
        end = self._held.find(_BLANK_LINE, 0, limit)
        return b"".join(self.take(end + len(_BLANK_LINE) if end >= 0 else limit))

    def take(self, size: int) -> Iterator[bytes]:
        """Yield the next ``size`` bytes in chunks, stopping early if the member ends."""
        while size and (part := self._held or next(self._parts, b"")):
            part, self._held = part[:size], part[size:]
            size -= len(part)
            yield part

    def skip_rest(self) -> None:
        deque(self._parts, maxlen=0)


class _DigestVerifier:
    """Verify bytes against a base32 or hex digest label such as "sha1:...". A missing label counts as valid."""

    def __init__(self, label: str | None, start: bytes = b""):
        self._label = label
        algorithm = (label or "").partition(":")[0].lower().replace("-", "")
        self._hash = (
            hashlib.new(algorithm, start) if algorithm in _DIGEST_ALGORITHMS else None
        )

    def update(self, content: bytes) -> None:
        if self._hash:
            self._hash.update(content)

    def is_right(self) -> bool:
        if not self._hash:
            return self._label is None
        digest = self._hash.digest()
        expected = self._label.partition(":")[2].upper().rstrip("=")
        return expected in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        )


def _parse_record(
    offset: int, reader: _MemberReader, max_payload_bytes: int
) -> Record | None:
    """Parse the record in a gzip member, or return None if the member is empty."""
    if not (header := reader.headers(_HEADER_BYTES)):
        return None
    if not (header.startswith(b"WARC/") and header.endswith(_BLANK_LINE)):
        return Record(offset, {}, "not a WARC record")
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\r\n")[1:-2]
    )
    fields = {name.strip().lower(): value.strip(" \t") for name, _, value in lines}
    if not _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
        return Record(offset, fields, _FRAMING_ERROR)

    content_length = int(fields["content-length"])
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header = reader.headers(min(content_length, _HEADER_BYTES)) if is_http else b""
    block_verifier = _DigestVerifier(fields.get("warc-block-digest"), http_header)
    payload_verifier = _DigestVerifier(fields.get("warc-payload-digest"))
    payload_size = content_length - len(http_header)
    parts = []
    for part in reader.take(payload_size):
        block_verifier.update(part)
        payload_verifier.update(part)
        if payload_size <= max_payload_bytes:
            parts.append(part)
    if b"".join(reader.take(len(_BLANK_LINE) + 1)) != _BLANK_LINE:
        return Record(offset, fields, _FRAMING_ERROR)

    # A revisit's payload digest belongs to the referenced record, so only its block digest is checked.
    error = None if block_verifier.is_right() else "wrong block digest"
    if fields.get("warc-type") == "revisit":
        return Record(offset, fields, error)
    error = error or (None if payload_verifier.is_right() else "wrong payload digest")
    return Record(
        offset,
        fields,
        error,
        b"".join(parts) if payload_size <= max_payload_bytes else None,
        payload_size,
    )
