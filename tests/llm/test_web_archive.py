import base64
import hashlib
import io
import zipfile

from tickwatch.llm import web_archive
from tickwatch.llm.web_archive import read_packages, write_packages, zip_members


def test_zip_directory_is_read_with_and_without_zip64():
    for wide in (False, True):
        data = io.BytesIO(b"")
        with zipfile.ZipFile(data, "w", zipfile.ZIP_STORED) as package:
            for i in range(70_000 if wide else 3):  # over 65,535 members need ZIP64
                package.writestr(f"m{i}", f"content {i}")
            with package.open("large", "w", force_zip64=True) as member:
                member.write(b"x" * 1000)
            package.comment = b"a comment"
        members = zip_members(data, len(data.getvalue()))
        for name, content in (("m0", b"content 0"), ("m2", b"content 2"), ("large", b"x" * 1000)):
            at = members[name]
            assert data.getvalue()[at.start:at.start + at.size] == content


def test_pages_come_back_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "PACKAGE_BYTES", 300)
    rows = [(1, "http://a/", "<p>é</p>"), (2, "http://b/ x\n", "<p>é</p>"), (3, None, None), (4, "", ""),
            (5, "http://c/", "\r\n\r\nWARC/1.1\r\n" * 500), (6, "http://d/", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = write_packages(pages, f"file://{tmp_path}/out")
    found = {r.page_id: r for r in read_packages(packages).collect()}
    assert len(found) == 6
    refers = {1: 6, 2: 6, 3: 4}
    for page, _, html in rows:
        payload, r = (html or "").encode(), found[page]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("revisit", refers[page]) if page in refers else ("response", None))
        assert r.payload is None if page in refers else bytes(r.payload) == payload
    empty = write_packages(pages.limit(0), f"file://{tmp_path}/none")
    assert read_packages(empty).count() == 0
