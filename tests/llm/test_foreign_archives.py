"""Archives of other writers, made up for the test."""

import base64
import gzip
import hashlib

import pytest

from moodlens.llm import warc


def packed(version: str, fields: dict, block: bytes) -> bytes:
    head = "".join(f"{k}:{v}\r\n" for k, v in (fields | {"content-length": len(block)}).items())
    return gzip.compress(f"WARC/{version}\r\n{head}\r\n".encode() + block + b"\r\n\r\n")


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


HTTP = {"Content-Type": " application/http; msgtype=response"}
CHUNKED = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nhello\r\n0\r\n\r\n"


@pytest.mark.parametrize("version", ["1.0", "1.1"])
def test_every_record_is_read_for_any_split(spark, tmp_path, version):
    records = [packed(version, {"WARC-Type": " warcinfo", "WARC-Record-ID": " <urn:uuid:0>", "Content-Type": "application/warc-fields"}, b"software: x\r\n")]
    want = {("<urn:uuid:0>", "warcinfo", None, None, 13, sha1(b"software: x\r\n"), b"software: x\r\n")}
    for k in range(1, 40):
        body = f"page {k} ".encode() * k * 50
        fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{k}>", "warc-target-uri": f"http://a.example/{k}:80", "X-Folded": "a\r\n  b"} | HTTP
        records.append(packed(version, fields, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body))
        want.add((f"<urn:uuid:{k}>", "response", f"http://a.example/{k}:80", None, len(body), sha1(body), body))
    # the digest of a chunked body may be that of the joined chunks
    records.append(packed(version, {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:c>", "WARC-Payload-Digest": f"sha1:{sha1(b'hello')}"} | HTTP, CHUNKED))
    want.add(("<urn:uuid:c>", "response", None, None, 15, sha1(b"hello"), b"5\r\nhello\r\n0\r\n\r\n"))
    records.append(packed(version, {"WARC-Type": "revisit", "WARC-Record-ID": "<urn:uuid:r>", "WARC-Refers-To": "<urn:uuid:3>"} | HTTP, b"HTTP/1.1 304 Not Modified\r\n\r\n"))
    want.add(("<urn:uuid:r>", "revisit", None, "<urn:uuid:3>", None, None, None))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    archives = warc.archives_at(spark, str(tmp_path / "*.warc.gz"))
    for split in (500, 4000, 1 << 20):
        got = warc.read_archives(archives, split_bytes=split).collect()
        assert len(got) == len(want) and {r["page_id"] for r in got} == {None}
        assert {(r["record_id"], r["record_type"], r["url"], r["refers_to_id"], r["payload_bytes"], r["payload_digest"],
                 None if r["payload"] is None else bytes(r["payload"])) for r in got} == want


def test_damaged_and_other_files_raise(tmp_path):
    wrong = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Payload-Digest": f"sha1:{sha1(b'a')}"}
    for content, message in ((packed("1.0", wrong, b"b"), "damaged payload"), (b"WARC/1.0\r\n", "not an archive"), (gzip.compress(b"text"), "not an archive")):
        (tmp_path / "x").write_bytes(content)
        with open(tmp_path / "x", "rb") as file, pytest.raises(ValueError, match=message):
            list(warc.records_in(file, 0, 1 << 20))
