"""End-to-end tests for the corpus CLI. The archives and their corruption are synthetic."""

from martwright.llm.cli import main
from tests.llm.corpora import collect_by_doc_id, write_corpus
from tests.llm.test_fixity import record


def test_report_is_written_and_never_overwritten(spark, tmp_path, capsys):
    command = [
        "license_report",
        "--data",
        write_corpus(tmp_path, ["MIT License", None]),
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(command) == 0
    assert main(command) == 2 and "already exists" in capsys.readouterr().err
    assert collect_by_doc_id(spark.read.parquet(f"{tmp_path}/out"), "labels") == [
        ("mit",),
        ("",),
    ]


def test_audit_exit_code_distinguishes_corruption_from_errors(spark, tmp_path, capsys):
    for month, body in {"may": b"hello", "june": b"hello", "july": b"hallo"}.items():
        (tmp_path / "crawl.warc").write_bytes(record(1) + record(2, body))
        assert (
            main(
                [
                    "hash_archives",
                    str(tmp_path),
                    "--replica",
                    month,
                    "--output",
                    f"{tmp_path}/{month}",
                ]
            )
            == 0
        )

    def run_audit(month: str) -> int:
        tree_paths = [f"{tmp_path}/may", f"{tmp_path}/{month}"]
        return main(
            [
                "audit_archives",
                *tree_paths,
                "--trusted",
                "may",
                "--output",
                f"{tmp_path}/findings-{month}",
            ]
        )

    assert [run_audit(month) for month in ("june", "july", "august")] == [0, 1, 2]
    assert capsys.readouterr().out == "july: 1 altered\n"
