"""Reports run over a published lake read from storage give the same rows as
over the lake computed in the same plan."""

import datetime as dt

from repolake.plans import datasets, report
from repolake.sources import lake as lake_io
from repolake.sources.tables import Sources
from tests.conftest import data_dir
from tests.oracle import rows_of


def test_reports_over_written_lake(spark, tmp_path):
    src = Sources.read(spark, data_dir("sf0.001"))
    computed = datasets.build_lake_rows(src, dt.date(2023, 6, 1))
    root = str(tmp_path / "lake")
    lake_io.write_lake(spark, datasets.build_sample(src, dt.date(2023, 6, 1)), root)
    written = lake_io.read_lake(spark, root)
    for name in ["top_packages", "files_by_type", "top_filenames_per_month", "import_style_by_month",
                 "monthly_lake_summary", "phrase_files"]:
        assert rows_of(report.run_report(written, name)) == rows_of(report.run_report(computed, name)), name


def test_cli_writes_report(spark, tmp_path):
    src = Sources.read(spark, data_dir("sf0.001"))
    root = str(tmp_path / "lake")
    lake_io.write_lake(spark, datasets.build_sample(src, dt.date(2023, 6, 1)), root)
    out = str(tmp_path / "out")
    assert report.main(["--lake", root, "--report", "top_packages", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_sources_from_catalog(spark):
    src = Sources.read(spark, data_dir("sf0.001"))
    for name in ["repo_languages", "repo_commits", "repo_files", "blob_contents"]:
        getattr(src, name).createOrReplaceTempView(f"cat_{name}")
    cat = Sources.from_catalog(spark, {n: f"cat_{n}" for n in
                                       ["repo_languages", "repo_commits", "repo_files", "blob_contents"]})
    assert rows_of(datasets.build_lake_rows(cat, dt.date(2023, 6, 1))) == \
        rows_of(datasets.build_lake_rows(src, dt.date(2023, 6, 1)))


def test_cli_date_filters(spark, tmp_path):
    src = Sources.read(spark, data_dir("sf0.001"))
    root = str(tmp_path / "lake")
    lake_io.write_lake(spark, datasets.build_sample(src, dt.date(2023, 6, 1)), root)
    out = str(tmp_path / "out")
    assert report.main(["--lake", root, "--report", "files_per_repo", "--year", "2022",
                        "--month", "3", "--day", "1", "--out", out]) == 0
    expected = lake_io.read_lake_day(spark, root, 2022, 3, 1).count()
    assert spark.read.parquet(out).agg({"n_files": "sum"}).first()[0] == (expected or None)
