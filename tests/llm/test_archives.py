"""Archives read back against the pages that went in. All pages are made up."""

import base64
import collections
import hashlib
import random

import pytest
import zstandard

from leadlytics.llm import warc

PAGES = "page_id long, url string, html string, digest int, size string, copy int"


def rows(spark):
    """Copies, a page id and a whole row that repeat, nulls, blanks and line breaks in addresses, a very long page, clashing names."""
    words = random.Random(4).choices(["alpha", "beta", "gamma", "delta"], k=400_000)
    pages = [(i, f"https://example.org/{i}?q=a%20b", f"<p>{' '.join(words[i:i + 300])}</p>") for i in range(200)]
    pages += [(i, "https://example.org/copy", "<p>the same page</p>") for i in range(300, 340)]
    pages += [(400, "https://example.org/twice", "<p>é twice ü</p>")] * 2 + [(400, "https://example.org/other", "<p>é twice ü</p>")]
    pages += [(401, None, None), (402, "two words\r\nInjected: yes", ""), (None, "https://example.org/", "no id"), (403, "", " ".join(words))]
    return spark.createDataFrame([(*page, 1, "x", 2) for page in pages], PAGES), pages


def sorted_rows(items):
    return sorted(items, key=str)


@pytest.mark.parametrize("min_bytes", [0, 18])
def test_archives_give_back_every_page(spark, scratch, min_bytes):
    table, pages = rows(spark)
    warc.write_archives(table, f"{scratch}/archives", min_bytes=min_bytes)
    holders, left = {}, collections.Counter()
    for page_id, url, html in pages:
        key = (page_id is not None, page_id or 0, url or "", page_id)
        holders[html or ""] = max(holders.get(html or "", key), key)
    expected = []
    for page_id, url, html in pages:
        data = (html or "").encode()
        first = holders[html or ""]
        is_first = (page_id, url or "") == (first[3], first[2]) and not left[html]
        left[html] += is_first
        response = is_first or len(data) < min_bytes
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, url, "response" if response else "revisit", len(data), digest, None if response else first[3],
                         data if response else None))
    found = [(*row[:6], None if row[6] is None else bytes(row[6])) for row in warc.read_archives(spark, f"{scratch}/archives").collect()]
    assert sorted_rows(found) == sorted_rows(expected)


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/archives")
    assert warc.read_archives(spark, f"{scratch}/archives").count() == 0


def test_a_file_is_plain_zstandard_with_its_dictionary_in_front():
    records = [f"<html><nav>home about contact</nav><p>page {i} of many</p></html>".encode() * 3 for i in range(500)]
    file = b"".join(frame + warc.FRAME_END.encode() for frame in warc.pack(iter(records)))
    assert file.startswith(warc.DICTIONARY_FRAME) and list(warc.unpack(file)) == records
    alone = sum(len(zstandard.compress(record)) for record in records)
    assert len(file) < alone
    with pytest.raises(ValueError, match="cut off"):
        list(warc.unpack(file[:-12]))


def test_damaged_payloads_are_noticed():
    record = warc.record(1, 0, "https://example.org/", hashlib.sha1(b"page").hexdigest(), 4, b"page", None, "2024-01-01T00:00:00Z")
    assert warc.read_record(record)[1] == b"page"
    with pytest.raises(ValueError, match="damaged"):
        warc.read_record(record.replace(b"\r\n\r\npage", b"\r\n\r\npane"))
