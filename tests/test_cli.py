"""The command line lists and runs jobs."""

from playmart.__main__ import main, registry


def test_unknown_job_is_an_error(capsys):
    import pytest

    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])


def test_failed_rules_give_a_failure_status(spark, monkeypatch):
    import playmart.__main__ as cli

    monkeypatch.setattr(cli, "build_session", lambda master=None: spark)
    for passed, status in ((True, 0), (False, 1)):
        monkeypatch.setattr(cli, "registry", lambda p=passed: {"gate": lambda s, source: s.createDataFrame([(p,)], "passed boolean")})
        assert main(["gate", "/data"]) == status
