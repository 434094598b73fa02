from datetime import datetime

from leadflow import cli
from leadflow.plans import crm
from leadflow.sources.providers import Provider
from tests.support import collect_sorted_tuples

ECHO = Provider(str)

parse = cli.build_parser().parse_args


def test_options_are_derived_from_job_signature():
    assert parse(
        ["campaign_touches", "d", "--start", "2030-01-02T03:04"]
    ).start == datetime(2030, 1, 2, 3, 4)
    assert (
        parse(["batch_lookup", "d", "--provider", f"{__name__}:ECHO"]).provider is ECHO
    )
    assert (
        parse(
            ["stream_qualify", "d", "--files-per-batch", "5", "--threshold", "80"]
        ).files_per_batch
        == 5
    )


def test_every_job_has_a_one_line_summary():
    assert "crm_contacts" in cli.build_parser().format_help()
    assert all(
        job.__doc__.splitlines()[0].endswith(".")
        for job in cli.discover_jobs().values()
    )


def test_exports_selected_tiers_to_single_file(spark, small_dir, tmp_path):
    export_path = tmp_path / "contacts.csv"
    result_path = str(tmp_path / "result")
    options = [
        "--tiers",
        "A",
        "--single-file",
        "--no-phones",
        "--output-path",
        str(export_path),
        "--save",
        result_path,
    ]
    cli.run(spark, parse(["crm_contacts", small_dir, *options]))
    assert export_path.read_text().startswith("EMAIL;PRENOM;NOM\n")
    expected = crm.crm_contacts(spark, small_dir, tiers=["A"])
    assert collect_sorted_tuples(
        spark.read.parquet(result_path), "EMAIL"
    ) == collect_sorted_tuples(expected, "EMAIL")


def test_runs_streaming_job_and_prints_result(spark, small_dir, tmp_path, capsys):
    cli.run(
        spark,
        parse(["stream_intake_volume", small_dir, "--progress-dir", str(tmp_path)]),
    )
    assert "hour_start" in capsys.readouterr().out
    assert (tmp_path / "intake_volume" / "checkpoint").is_dir()
