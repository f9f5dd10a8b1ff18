import pytest
from tillsight.cli import main
from tillsight.jobs import JOBS


def test_every_job_supports_help_flag(capsys):
    for argv in (["--help"], *([job_name, "--help"] for job_name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            main(argv)
    assert "--widget-name" in capsys.readouterr().out
