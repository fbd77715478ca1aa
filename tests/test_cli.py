from datetime import date

import pytest

from storekeep import cli
from storekeep.plans.registry import JOBS
from storekeep.sources.versioned import VersionedTable


@pytest.mark.parametrize("arguments", [["replicate_database", "--source", "front"]])
def test_rejects_missing_required_argument(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_saves_and_prints_result(spark, tiny_dir, out_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *args, **kwargs: spark)
    cli.main(["lock_hotspots", tiny_dir, "--top", "1", "--save", out_dir])
    assert "table_rank" in capsys.readouterr().out
    assert {
        row.table_rank for row in VersionedTable(spark, out_dir).read().collect()
    } == {1}
