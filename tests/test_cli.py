import pytest

from perfdelta.cli import available_jobs, build_parser, main
from tests.support import (
    make_commit_chain,
    make_suite_tables,
    result,
    collect_sorted_values,
    write_catalog,
)


@pytest.fixture
def source(tmp_path):
    results = [
        result(1, 10, measure_type="cycles"),
        result(2, 15, measure_type="cycles"),
        result(1, 1),
        result(2, 3),
    ]
    return write_catalog(
        tmp_path / "source",
        commits=make_commit_chain(2),
        results=results,
        **make_suite_tables(1)
    )


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for name in available_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, source, target):
    main(
        [
            "regression_report",
            "--source",
            source,
            "--measure-type",
            "cycles",
            "--output",
            target,
        ]
    )
    assert collect_sorted_values(spark.read.parquet(target), "rel_diff") == [50]


def test_views_can_be_queried(spark, source, capsys):
    main(
        ["sql", "--source", source, "--query", "SELECT abs_diff FROM regression_report"]
    )
    assert "2 us" in capsys.readouterr().out
