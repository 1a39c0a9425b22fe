"""The command line runs catalogued jobs with typed parameters."""

from clickstar.__main__ import main
from clickstar.jobs import catalogue


def test_catalogue_holds_the_jobs():
    jobs = catalogue()
    for name in ["fact_views_build", "star_load_batch", "stream_star_load", "device_sessions", "tap_raw",
                 "approx_heavy_hitter_products", "stream_device_sessions", "star_schema"]:
        assert name in jobs
    assert "relay_rejects" not in jobs


def test_run_writes_the_result(spark, small, scratch):
    main(["run", "top_products_per_day", small, scratch + "/top", "--param", "k=2"])
    got = spark.read.parquet(scratch + "/top")
    assert got.agg({"rank": "max"}).first()[0] <= 2
    assert got.count() > 0


def test_commands_start_viewer_relay_and_archive(spark, small, scratch, capfd):
    source = ["--files", small, "--trigger", "available-now"]
    main(["tap", "raw", "--checkpoint", scratch + "/tap", "--keep", scratch + "/seen", *source])
    # A whole payload stands on one line of the console.
    assert any(len(line) > 400 for line in capfd.readouterr().out.splitlines())
    main(["relay", "--checkpoint", scratch + "/relay", "--to-files", scratch + "/sent", "--rejects", scratch + "/bad", *source])
    main(["archive", scratch + "/archive", *source])
    count = lambda folder: spark.read.parquet(f"{scratch}/{folder}").count()
    assert count("seen") == count("sent") + count("bad") == count("archive/topic_records.parquet") > 0
