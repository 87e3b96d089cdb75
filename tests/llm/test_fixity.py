"""Tests for WARC I/O and fixity audits, using synthetic pages and deliberately corrupted files."""

import gzip
import tracemalloc
from datetime import datetime
from hashlib import sha256
from io import BytesIO
from random import Random

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import make_df, random_text
from worthline.llm import fixity
from worthline.llm.fixity import audit, audit_folders, build_trees
from worthline.llm.warc import read_warc, write_warc
from worthline.llm.warc_format import compress_record, iter_segments

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5)


def make_warc_record(record_id, text=None):
    block = (text or random_text(Random(record_id), 60)).encode()
    return compress_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, 0
    )


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def test_pages_round_trip_with_correct_offsets(spark, tmp_path):
    warc_like_html = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\né</p>"
    rows = [(1, "https://a.example/", warc_like_html)] * 2 + [
        (None, None, None),
        (2, "a b\r\nX: y", ""),
    ]
    rows += [(3, "https://b.example/", random_text(Random(1), 300_000))]
    pages = make_df(
        spark, [(*row, 0) for row in rows], f"{PAGES_SCHEMA}, file int"
    ).coalesce(1)
    archive_dir = tmp_path / "an archive %41"
    files = write_warc(pages, str(archive_dir), CAPTURED_AT, file_bytes=500).collect()
    assert len(files) > 1 and sum(file.n_records for file in files) == len(rows)

    records = read_warc(spark, str(archive_dir)).orderBy("file", "offset").collect()
    assert [bytes(r.block).decode() for r in records] == [
        html or "" for _, _, html in rows
    ]
    assert [r.target_uri for r in records[2:4]] == ["about:blank", "a%20b%0D%0AX:%20y"]
    for record in records:
        raw_bytes = (archive_dir / record.file).read_bytes()[
            record.offset : record.offset + record.length
        ]
        assert sha256(raw_bytes).digest() == record.sha256
        assert gzip.decompress(raw_bytes).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages, str(archive_dir), CAPTURED_AT)


@pytest.mark.parametrize("compressed", [True, False])
def test_corruption_is_isolated_to_the_affected_record(compressed):
    records = [
        (
            make_warc_record(name)
            if compressed
            else gzip.decompress(make_warc_record(name))
        )
        for name in "abc"
    ]
    for offset in range(len(records[1])):
        data = records[0] + flip_bit(records[1], offset) + records[2]
        segments = list(iter_segments(BytesIO(data), len(data), compressed))
        assert [segment.length for segment in segments] == list(map(len, records))
        assert segments[1].sha256 != sha256(records[1]).digest() and segments[2].headers


@pytest.mark.parametrize("compressed", [True, False])
def test_split_reads_of_corrupt_file_match_full_read(compressed):
    a, b, c = (
        (
            make_warc_record(name)
            if compressed
            else gzip.decompress(make_warc_record(name))
        )
        for name in "abc"
    )
    data = b"junk" + a + flip_bit(b, 300) + c + a[:-40] + bytes(2_000) + b + c + a[:70]
    expected = list(iter_segments(BytesIO(data), len(data), compressed))
    for split_size in (1, 7, len(a), len(a) + 4, 1_500):
        byte_ranges = [
            (start, min(start + split_size, len(data)))
            for start in range(0, len(data), split_size)
        ]
        splits = (
            iter_segments(BytesIO(data), len(data), compressed, *byte_range)
            for byte_range in byte_ranges
        )
        assert [segment for split in splits for segment in split] == expected


@pytest.mark.parametrize("compressed", [True, False])
def test_parses_very_long_headers(compressed):
    member = compress_record({"WARC-Target-URI": "u" * 70_000}, b"page", 1)
    data = member if compressed else gzip.decompress(member)
    [segment] = iter_segments(BytesIO(data), len(data), compressed)
    assert (len(segment.headers["warc-target-uri"]), segment.block) == (70_000, b"page")


def test_reads_single_member_gzip_with_bounded_memory():
    data = gzip.compress(
        gzip.decompress(make_warc_record("a", "page " * 20_000)) * 500, 1
    )
    tracemalloc.start()
    sizes = [
        (segment.part, len(segment.block))
        for segment in iter_segments(BytesIO(data), len(data), True)
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [(part, 100_000) for part in range(500)] and peak < 2_000_000


def test_splits_large_files_with_nested_records(spark, tmp_path):
    a, b, c = (make_warc_record(name) for name in "abc")
    inner_records = gzip.decompress(a + b)
    # A block that ends in a fake header whose Content-Length spans the next two records.
    fake_header_block = (
        f"{'x' * 900}WARC/1.1\r\nContent-Length: {len(inner_records)}\r\n\r\n"
    )
    files = {
        "small.warc.gz": a,
        "junk.warc.gz": bytes(2_500),
        "joined.warc.gz": gzip.compress(inner_records * 9, 0) + c,
        "damaged.warc.gz": a + flip_bit(b, 300) + bytes(2_000) + c + a + b[:-9],
        "nested.warc.gz": a + compress_record({}, b + c + a, 0) + c + b,
        "claimed.warc": gzip.decompress(make_warc_record("claim", fake_header_block))
        + inner_records
        + gzip.decompress(c + a),
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)

    unsplit_rows = sorted(read_warc(spark, str(tmp_path)).collect())
    assert sum(row.length for row in unsplit_rows if not row.part) == sum(
        map(len, files.values())
    )
    assert (
        sorted(read_warc(spark, str(tmp_path), split_bytes=800).collect())
        == unsplit_rows
    )


def test_audit_locates_every_type_of_corruption(spark, tmp_path):
    a, b, c = (make_warc_record(name) for name in "abc")
    tampered = make_warc_record("b", random_text(Random("b"), 60).upper())
    intact = a + b + c
    replicas_by_file = {
        "intact": (intact, intact, intact),
        "flipped": (intact, intact, a + flip_bit(b, 300) + c),
        "forged": (intact, a + tampered + c, intact),
        "disputed": (a + b, a + tampered, a),
        "shortened": (a + b[:-9] + c, intact, intact),
        "absent": (a, a, None),
        "emptied": (a, a, b""),
        "void": (b"",) * 3,
        "inherited": (a + flip_bit(b, 300) + c,) * 3,
    }
    for name, versions in replicas_by_file.items():
        for replica, data in zip("xyz", versions):
            (tmp_path / replica / "day").mkdir(parents=True, exist_ok=True)
            if data is not None:
                (tmp_path / replica / "day" / f"{name}.warc.gz").write_bytes(data)

    report = audit_folders(
        spark, {name: str(tmp_path / name) for name in "xyz"}
    ).collect()
    findings = {
        (r.file[4:-8], r.offset, r.replica, r.finding, r.lacking) for r in report
    }
    b_offset, c_offset = len(a), len(a + b)
    assert len(findings) == len(report)
    assert findings == {
        ("intact", None, None, "identical", None),
        ("flipped", b_offset, "z", "corrupt", "x,y"),
        *(("flipped", b_offset, replica, "sound", "z") for replica in "xy"),
        ("forged", b_offset, "y", "outvoted", "x,z"),
        *(("forged", b_offset, replica, "sound", "y") for replica in "xz"),
        ("disputed", b_offset, "x", "disputed", "y,z"),
        ("disputed", b_offset, "y", "disputed", "x,z"),
        ("shortened", b_offset, "x", "corrupt", "y,z"),
        *(("shortened", b_offset, replica, "sound", "x") for replica in "yz"),
        ("emptied", 0, "z", "empty", "x,y"),
        *(("void", 0, replica, "empty", "") for replica in "xyz"),
        *(("inherited", b_offset, replica, "corrupt", "") for replica in "xyz"),
        ("shortened", c_offset - 9, "x", "shifted", ""),
        *(("shortened", c_offset, replica, "shifted", "") for replica in "yz"),
        *(
            (file, 0, replica, "sound", "z")
            for file in ("absent", "emptied")
            for replica in "xy"
        ),
    }


def test_merkle_tree_traversal_matches_brute_force(spark, tmp_path):
    rng = Random(2)
    intact = b"".join(make_warc_record(str(number)) for number in range(400))
    digests_by_location = {}
    for file in ("a.warc.gz", "b.warc.gz", "c.warc.gz"):
        original = flip_bit(intact, rng.randrange(len(intact)))
        for replica in "xyz":
            data = original[: rng.choice([None, None, -2_000])]
            for _ in range(rng.randrange(4)):
                data = flip_bit(data, rng.randrange(len(data)))
            (tmp_path / replica).mkdir(exist_ok=True)
            (tmp_path / replica / file).write_bytes(data)
            for segment in iter_segments(BytesIO(data), len(data), True):
                digests = digests_by_location.setdefault((file, segment.offset), {})
                digests[replica] = segment.headers and segment.sha256

    expected = [
        (*location, replica)
        for location, digests in digests_by_location.items()
        for replica in digests
        if not digests[replica] or list(digests.values()) != [digests[replica]] * 3
    ]
    report = audit_folders(spark, {name: str(tmp_path / name) for name in "xyz"})
    assert sorted(report.select("file", "offset", "replica").collect()) == sorted(
        expected
    )


def test_compares_only_mismatched_subtrees(spark, monkeypatch):
    node_counts = []
    original_compare = fixity._compared

    def spy_compare(nodes, n_replicas):
        node_counts.append(nodes.count())
        return original_compare(nodes, n_replicas)

    monkeypatch.setattr(fixity, "_compared", spy_compare)
    records = spark.range(2 * 8_000).selectExpr(
        "if(id % 2 = 0, 'x', 'y') AS replica",
        "'one.warc' AS file",
        "id div 2 * 100 AS offset",
        "100 AS length",
        "unhex(sha2(string(if(id = 9001, -1, id div 2)), 256)) AS sha256",
        *(
            "true AS readable",
            "'' AS record_id",
            "'' AS target_uri",
            "0 AS node",
            "0 AS parent",
        ),
    )
    edge_cases = records.filter("offset = 0").withColumn(
        "file", expr("if(replica = 'x', file, NULL)")
    )
    report = audit(
        build_trees(records.union(edge_cases), "xy", range_bytes=1_000, fanout=10)
    ).collect()
    assert [(row.offset, row.finding) for row in report] == [(450_000, "disputed")] * 2
    assert node_counts == [2, 16, 20, 20, 20]


def test_empty_archives_produce_empty_report(spark, tmp_path):
    replica_dirs = {name: str(tmp_path / name) for name in "xy"}
    for replica_dir in replica_dirs.values():
        assert (
            write_warc(
                make_df(spark, [], PAGES_SCHEMA), replica_dir, CAPTURED_AT
            ).collect()
            == []
        )
    assert audit_folders(spark, replica_dirs).collect() == []
