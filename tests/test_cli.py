"""Tests for the command-line interface."""

from datetime import date, timedelta

import pytest

from stubline.catalog import all_jobs
from stubline.cli import main
from stubline.policy import TODAY_VARIABLE
from tests import made_up as codes
from tests.made_up import request
from tests.support import rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert [name for name in all_jobs() if name not in stdout] == []


def test_options_are_passed_to_job(spark, database, capsys):
    source = database(patron=[(1, None, None, date(2000, 6, 1))])
    main(["rule_customer_under_18", source, "--as-of", "2020-01-01", "--min-age", "21"])
    assert "2021-06-01" in capsys.readouterr().out


def test_as_of_date_defaults_to_today(spark, database, capsys, monkeypatch):
    monkeypatch.delenv(TODAY_VARIABLE)
    adult_dob, minor_dob = (
        date.today() - timedelta(days=round(18 * 365.25) + offset) for offset in (5, -5)
    )
    main(
        [
            "rule_customer_under_18",
            database(patron=[(1, "", "", adult_dob), (2, "", "", minor_dob)]),
        ]
    )
    stdout = capsys.readouterr().out
    assert str(minor_dob) in stdout and str(adult_dob) not in stdout


@pytest.mark.parametrize(
    ("rule", "kind"),
    [
        ("gender_attendance", "event"),
        ("musician_security_literal", "performance"),
        ("vip_under_21", "order"),
        ("seller_under_18", "seller"),
    ],
)
def test_constraint_gate_supports_every_rule(spark, database, capsys, rule, kind):
    request_row = request(
        1, kind, 7, event_name="Show", performer_name="Act", stage_name="Main"
    )
    source = database(
        live_event=[(1, "Show")],
        performer=[(1, None, "Act")],
        load_request=[request_row],
    )
    main(["constraint_gate", source, "--rule", rule])
    assert "|7|stored|1|0|true|" in capsys.readouterr().out.replace(" ", "")


def test_report_reads_load_output_from_working_copy(spark, database, out, tmp_path):
    source = database(
        load_request=[
            request(1, "performer", performer_type_name="Singer", performer_name="New")
        ]
    )
    report_path = str(tmp_path / "report")
    main(["load_performers", source, "--out-dir", out])
    main(
        ["performer_music_count", source, "--working-copy", out, "--save", report_path]
    )
    assert rows(spark.read.parquet(report_path)) == [(1, codes.SINGER, "New", 0)]


def test_using_working_copy_as_out_dir_does_not_duplicate_rows(
    spark, database, out, capsys
):
    source = database(
        load_request=[request(1, "performer", performer_type_name="Singer")]
    )
    main(["load_performers", source, "--out-dir", out])
    main(["run_all_loads", source, "--working-copy", out, "--out-dir", f"{out}/"])
    assert "|performer|1|0|1|" in capsys.readouterr().out.replace(" ", "")


def test_missing_working_copy_exits_with_error(spark, database, out, capsys):
    with pytest.raises(SystemExit):
        main(["table_sizes", database(), "--working-copy", out])
    assert "no working copy" in capsys.readouterr().err
