"""Fixity audit tests using synthetic archives and simulated corruption."""

import gzip
import io
import random
from collections.abc import Sequence
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from martwright.llm.fixity import (
    audit_fixity,
    build_trees,
    read_trees,
    find_mismatched_records,
    write_trees,
)
from martwright.llm.warc import list_records, open_uri, read_replicas, scan_replicas
from martwright.sources.tables import literal_table
from tests.support import to_multiset, get_final_plan

FILES_SCHEMA = "replica string, archive string, content binary"


def record(record_number: int, body: bytes = b"hello") -> bytes:
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:{record_number}>\r\nwarc-target-uri: http://example.org/{record_number}\r\n"
    return f"{header}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def build_trees_from_files(spark, files: list[tuple], replicas: Sequence[str] = "abc"):
    return build_trees(
        list_records(literal_table(spark, files, FILES_SCHEMA)), replicas
    )


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_corrupting_any_record_byte_leaves_adjacent_records_readable(spark, store):
    records = [
        store(data)
        for data in (
            record(0, b"\xff" + record(9) + b"\x1f\x8b\x08"),
            record(1),
            record(2, b""),
        )
    ]
    offsets = [0, len(records[0]), len(records[0] + records[1])]
    middle_variants = [
        records[1],
        *(flip_bit(records[1], offset) for offset in range(len(records[1]))),
    ]
    files = enumerate(records[0] + variant + records[2] for variant in middle_variants)
    records_df = list_records(literal_table(spark, files, "n int, content binary"))
    assert to_multiset(
        records_df.select("n", "offset", "length", "digest")
    ) == to_multiset(
        (n, offset, len(data), sha256(data).hexdigest())
        for n, variant in enumerate(middle_variants)
        for offset, data in zip(offsets, (records[0], variant, records[2]), strict=True)
    )
    intact_df = records_df.filter("n = 0").select("record_id", "target_uri")
    assert to_multiset(intact_df) == to_multiset(
        (f"<urn:{n}>", f"http://example.org/{n}") for n in range(3)
    )


def test_audits_stored_files_against_replica_majority(spark, tmp_path):
    uncompressed = [record(n) for n in range(3)]
    compressed = [gzip.compress(record(n)) for n in range(3, 6)]
    intact = {
        "x.warc": b"".join(uncompressed),
        "2025/y.warc.gz": b"".join(compressed),
        "z.warc": record(6),
    }
    replicas = {
        "a": {**intact, "notes.txt": b"no archive", "z.warc": record(6) + record(7)},
        "b": {
            **intact,
            "x.warc": intact["x.warc"][:-1],
            "2025/y.warc.gz": flip_bit(b"".join(compressed), 30),
        },
        "c": {name: content for name, content in intact.items() if name != "z.warc"},
    }
    for replica, files in replicas.items():
        for name, content in files.items():
            (tmp_path / f"site {replica}" / name).parent.mkdir(
                parents=True, exist_ok=True
            )
            (tmp_path / f"site {replica}" / name).write_bytes(content)
    replica_dirs = {replica: f"{tmp_path}/site {replica}/" for replica in replicas}
    records_df = scan_replicas(spark, replica_dirs)
    assert to_multiset(records_df) == to_multiset(
        list_records(read_replicas(spark, replica_dirs))
    )
    findings_df = audit_fixity(build_trees(records_df, list(replicas)))
    assert to_multiset(
        findings_df.select(
            "replica", "archive", "offset", "finding", "record_id", "repair_from"
        )
    ) == to_multiset(
        [
            ("a", "z.warc", len(record(6)), "unexpected", "<urn:7>", "b"),
            ("b", "x.warc", 2 * len(record(0)), "altered", "<urn:2>", "a"),
            ("b", "2025/y.warc.gz", 0, "altered", "<urn:3>", "a"),
            ("c", "z.warc", 0, "missing", "<urn:6>", "a"),
        ]
    )


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_reads_files_and_large_records_in_bounded_chunks(spark, tmp_path, store):
    class SizeLimitedReader(io.BytesIO):
        def read(self, n_bytes=-1):
            if not 0 <= n_bytes <= 150_000:
                raise MemoryError(f"Asked for {n_bytes} bytes at once.")
            return super().read(n_bytes)

    def open_with_read_limit(uri: str) -> pa.NativeFile:
        return pa.PythonFile(SizeLimitedReader(open_uri(uri).read()), "r")

    parts = [
        store(record(n, random.Random(n).randbytes(1_000_000 if n == 7 else n % 300)))
        for n in range(5000)
    ]
    # Insert zero padding so the following records start at offsets around a search chunk boundary.
    for n in range(12):
        parts.insert(20 + 2 * n, bytes(65_527 + n))
    (tmp_path / "100% full.warc").write_bytes(b"".join(parts))
    records_df = scan_replicas(
        spark, {"a": str(tmp_path)}, open_with_read_limit, window_bytes=1 << 17
    )
    offsets = accumulate(map(len, parts), initial=0)
    expected = [
        (offset, len(part), sha256(part).hexdigest())
        for offset, part in zip(offsets, parts)
    ]
    assert to_multiset(records_df.select("offset", "length", "digest")) == to_multiset(
        expected
    )


def test_tree_traversal_prunes_to_range_of_corrupted_record(spark):
    content = b"".join(record(n, b"." * 20_000) for n in range(300))
    files = [(replica, name, content) for replica in "abc" for name in "xy"]
    trees = build_trees_from_files(
        spark, [*files[1:], ("a", "x", flip_bit(content, 5_000_000))]
    )
    roots = dict(trees.roots.collect())
    assert roots["a"] != roots["b"] == roots["c"]
    mismatched_df = find_mismatched_records(trees)
    assert to_multiset(
        mismatched_df.select("archive", "range").distinct()
    ) == to_multiset([("x", 5_000_000 >> 16)])
    assert "EqualTo(shelf," in get_final_plan(mismatched_df)
    (finding,) = audit_fixity(trees).collect()
    assert finding.offset <= 5_000_000 < finding.offset + finding.length


def test_audits_single_replica_against_earlier_snapshot(spark, tmp_path):
    snapshots = {"may": record(1) + record(2), "june": record(1) + record(2, b"hallo")}
    for month, content in snapshots.items():
        write_trees(
            build_trees_from_files(
                spark, [(month, "x", content), (month, "y", record(3))], [month]
            ),
            f"{tmp_path}/{month}",
        )
    findings_df = audit_fixity(
        read_trees(spark, [f"{tmp_path}/{month}" for month in snapshots]), trusted="may"
    )
    assert to_multiset(
        findings_df.select("replica", "finding", "record_id")
    ) == to_multiset([("june", "altered", "<urn:2>")])
    with pytest.raises(ValueError, match="distinct names"):
        read_trees(spark, [f"{tmp_path}/may"] * 2)
    with pytest.raises(Exception, match="already exists"):
        write_trees(read_trees(spark, [f"{tmp_path}/june"]), f"{tmp_path}/may")


def test_swapped_records_are_disputed_between_two_replicas_unless_one_is_trusted(spark):
    trees = build_trees_from_files(
        spark,
        [("a", "x", record(1) + record(2)), ("b", "x", record(2) + record(1))],
        "ab",
    )
    assert to_multiset(audit_fixity(trees).select("replica", "finding")) == {
        ("a", "disputed"): 2,
        ("b", "disputed"): 2,
    }
    assert to_multiset(
        audit_fixity(trees, trusted="b").select("replica", "finding")
    ) == {("a", "altered"): 2}
    with pytest.raises(ValueError, match="trusted replica"):
        audit_fixity(trees, trusted="c")


def test_nulls_duplicates_and_extra_columns_produce_no_findings(spark):
    files = [
        (r, name, content)
        for r in "abc"
        for name, content in [(None, record(1)), ("y", None), ("z", b"junk")]
    ]
    files_df = literal_table(
        spark, [*files, files[0], ("a", "y", b""), (None, "x", record(2))], FILES_SCHEMA
    )
    records_df = list_records(
        files_df.withColumns(
            {name: lit("mine") for name in ("offset", "digest", "shelf", "range")}
        )
    )
    trees = build_trees(records_df, "abc")
    assert trees.roots.select("digest").distinct().count() == 1
    assert audit_fixity(trees).collect() == []


def test_reports_missing_records_for_empty_replicas(spark):
    assert audit_fixity(build_trees_from_files(spark, [])).collect() == []
    findings_df = audit_fixity(
        build_trees_from_files(
            spark, [("a", "x", record(1)), *[("b", "x", record(1))] * 2]
        )
    )
    assert to_multiset(
        findings_df.select("replica", "finding", "record_id")
    ) == to_multiset([("c", "missing", "<urn:1>")])
