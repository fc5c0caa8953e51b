"""Derived records of a web archive: metadata and plain text of each response.

Each response record yields a ``metadata`` record with its source headers and
digests, and a ``conversion`` record with its text.  Both refer to the response
by its record id.  Their own ids follow from it, so a task that runs again
writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklane.llm import html_blocks, storage

COLUMNS = "record_type string, record_id string, refers_to string, target_uri string, digest string, content string, record string"
_END = b"\r\n\r\n"
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_CHUNK = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r\n")
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def headers(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and fields of a header, in order and with repeats; names in lower case, folded lines joined."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).splitlines() or [b""]
    pairs = (line.partition(b":") for line in lines if b":" in line)
    return first.decode("utf-8", "replace"), [
        (k.strip().decode("latin-1").lower(), v.strip().decode("utf-8", "replace")) for k, _, v in pairs
    ]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _belongs(claimed: str, *bodies: bytes) -> bool:
    """Whether a digest, in hex or base 32, is that of one of the bodies; of an unknown algorithm, any is."""
    name, _, value = claimed.partition(":")
    name, value = name.strip().lower().replace("-", ""), value.strip().rstrip("=").lower()
    if name not in _ALGORITHMS:
        return True
    found = [hashlib.new(name, body).digest() for body in bodies]
    return any(value in (x.hex(), base64.b32encode(x).decode().rstrip("=").lower()) for x in found)


def _join_chunks(body: bytes) -> bytes:
    """A chunked body in one piece; one that is not chunked after all stays as it is."""
    parts, at = [], 0
    while at < len(body):
        found = _CHUNK.match(body, at)
        if found is None:
            return body
        size = int(found[1], 16)
        if not size:
            break
        at = found.end() + size
        parts.append(body[found.end() : at])
        if body[at:] == b"\r\n":
            break
    return b"".join(parts)


def _inflate(body: bytes, window: int) -> bytes | None:
    """All compressed parts of a body, one after another; of a part that is cut short, what is there."""
    out = []
    while body:
        part = zlib.decompressobj(window)
        try:
            out.append(part.decompress(body))
        except zlib.error:
            return b"".join(out) if out else None
        body = part.unused_data
    return b"".join(out)


def _unpack(body: bytes, encoding: str) -> bytes | None:
    """The body without its content encoding; None if it cannot be read.

    Archives often keep the header but store the plain body, so what is no
    compressed data stays as it is if it is text.
    """
    names = {n.strip().lower() for n in encoding.split(",")} - {"", "identity"}
    if not names or not body:
        return body
    if names <= {"gzip", "x-gzip", "deflate"}:
        found = _inflate(body, 47)  # 47: the largest window, gzip or zlib header
        if found is None and "deflate" in names:
            found = _inflate(body, -15)  # some servers leave the header out
        return body if found is None else found
    try:
        return body if "\0" not in body.decode() else None
    except UnicodeDecodeError:
        return None


def _text(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type.encode()) or _CHARSET.search(body[:2048])
    try:
        page = body.decode(named[1].decode() if named else "utf-8", "replace")
    except (LookupError, UnicodeError):  # no such charset, or one that is not for texts
        page = body.decode("utf-8", "replace")
    page = page.encode("utf-8", "replace").decode()  # no half characters
    if "html" in content_type.lower() or not content_type:
        return "\n".join(b.text for b in html_blocks.blocks(page))
    return page if content_type.lower().startswith("text/") else ""


def _record(kind: str, source: dict[str, str], origin: str, content_type: str, content: str) -> dict[str, str]:
    source_id = source.get("warc-record-id", "")
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {kind}')}>"
    block = content.encode()
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "WARC-Refers-To": source_id,
        "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return {
        "record_type": kind, "record_id": name, "refers_to": source_id or None,
        "target_uri": fields["WARC-Target-URI"] or None, "digest": fields["WARC-Block-Digest"], "content": content,
        "record": f"WARC/1.1\r\n{head}\r\n{content}",
    }


def derive_record(record: bytes) -> list[dict[str, str]]:
    """Metadata and conversion record of one response; none for records of other types.

    A response that is cut short, or whose payload does not match its digest,
    is still converted; its metadata record says so.  One in an encoding that
    cannot be read, such as Brotli, has an empty conversion and says so, too.  The metadata record lists
    all fields of the HTTP header and the archive's own, the given digests
    among them.  A response without an id of its own is known by its digest.
    """
    head, _, block = record.partition(_END)
    version, archived = headers(head)
    source = dict(archived)
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response":
        return []
    size = source.get("content-length", "")
    faults = []
    if size.isdigit():
        faults += ["truncated"] if len(block) < int(size) else []
        block = block[: int(size)]
    http, _, body = block.partition(_END)
    status, answered = headers(http)
    fields = dict(answered)
    whole = _join_chunks(body) if "chunked" in fields.get("transfer-encoding", "").lower() else body
    if not _belongs(source.get("warc-payload-digest", ""), body, whole):
        faults.append("digest-mismatch")
    plain = _unpack(whole, fields.get("content-encoding", ""))
    if plain is None:
        faults.append("unreadable-encoding")
    lines = [("source-status", status), ("source-payload-digest", digest(body)), ("source-length", str(len(body)))]
    lines += [(f"source-{k}", v) for k, v in answered]
    lines += [(f"source-{k}", v) for k, v in archived if k.startswith("warc-")]
    lines += [("fault", ", ".join(faults))] if faults else []
    origin = source.get("warc-record-id") or digest(record)
    text = _text(plain or b"", fields.get("content-type", ""))
    return [
        _record("metadata", source, origin, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in lines)),
        _record("conversion", source, origin, "text/plain; charset=utf-8", text),
    ]


def derive(records: DataFrame, key: str, record: str = "record") -> DataFrame:
    """Derived records of a table of archive records, one row each, with the source row's ``key``.

    A missing or empty record yields nothing.
    """
    storage.ship(records.sparkSession)
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                keys, rows = [], []
                for name, source in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    found = derive_record(source or b"")
                    keys += [name] * len(found)
                    rows += found
                columns = [pa.array(keys, pa.int64()), *(pa.array([r[n] for r in rows], pa.string()) for n in names)]
                yield pa.RecordBatch.from_arrays(columns, names=[key, *names])

    return records.select(F.col(key).cast("long"), F.col(record).cast("binary")).mapInArrow(run, f"{key} long, {COLUMNS}")


def write_archive(derived: DataFrame, path: str) -> None:
    """Write derived records as archive files: records stand one after another, each closed by two line ends."""
    derived.select("record").write.option("lineSep", "\r\n\r\n").text(path)
