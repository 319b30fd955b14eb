"""The command-line runner lists and runs jobs."""

from civicflow import cli


def test_lists_every_registered_style_job():
    names = cli.jobs()
    for expected in ["case_inspection_monthly", "refresh_productivity", "stream_case_intake_monthly", "census_block_groups"]:
        assert expected in names


def test_run_writes_output(spark, small_dir, tmp_path):
    out = str(tmp_path / "hearings")
    assert cli.main(["run", "hearing_cases", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert cli.main(["run", "open_permit_reviews", "--tables", small_dir, "--out", out, "--as-of", "2024-11-02 12:00:00"]) == 0
    assert {r.run_date.isoformat() for r in spark.read.parquet(out).select("run_date").distinct().collect()} == {"2024-11-02"}


def test_job_parameters(spark, small_dir, tmp_path):
    out = str(tmp_path / "turnaround")
    parcels = [r.prclid for r in spark.read.parquet(f"{small_dir}/bldgappl.parquet").where(
        "prclid IS NOT NULL AND upper(substr(apname, 1, 4)) = 'PEXP' AND issdttm IS NOT NULL").limit(3).collect()]
    assert cli.main(["run", "review_turnaround", "--tables", small_dir, "--out", out,
                     "--param", "parcel_ids=" + ",".join(parcels), "--param", "mode=exact"]) == 0
    assert spark.read.parquet(out).count() > 0
    assert cli.main(["run", "chronic_addresses", "--tables", small_dir, "--out", out, "--param", "k=5"]) == 0
    assert spark.read.parquet(out).count() == 5
