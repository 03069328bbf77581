"""Run one streaming job as a long-lived application.

    spark-submit --py-files repolake.zip repolake/streaming/app.py repo_dates \
        --commits /landing/commits --sources /data/raw --table /shared/stream/repo_dates \
        --checkpoint /shared/stream/_ckpt/repo_dates --every "1 minute"

Jobs: ``repo_dates`` (newest commit time per Python repository),
``file_table`` (the file table kept current by repository), ``day_counts``
(commit rows per day), ``dedup`` (each commit once), ``late`` (commits older
than the watermark), ``package_counts`` (import lines per package over a
lake folder).  Without ``--every`` the job processes what is present and stops.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from repolake.plans import datasets
from repolake.sources.tables import Sources
from repolake.streaming import commits as sc
from repolake.streaming import files as sf

JOBS = ("repo_dates", "file_table", "day_counts", "dedup", "late", "package_counts")

# State grows with the data (every repository, every commit hash for
# deduplication), so it lives in RocksDB on executor disk rather than in the
# JVM heap, and only the changes are checkpointed each batch.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a repolake streaming job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--commits", help="folder where commit Parquet files arrive")
    parser.add_argument("--lake", help="lake version folder whose files are streamed (package_counts)")
    parser.add_argument("--sources", help="folder with the static raw tables")
    parser.add_argument("--table", required=True, help="output table or folder")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--every", help="micro-batch interval, e.g. '1 minute'")
    parser.add_argument("--as-of", default=_dt.datetime.now(_dt.timezone.utc).date().isoformat())
    parser.add_argument("--late-delay-days", type=int, default=7)
    args = parser.parse_args(argv)

    from repolake.session import build_session
    spark = build_session(f"repolake-stream-{args.job}", extra=STATE_CONF)
    as_of = _dt.date.fromisoformat(args.as_of)
    if args.job == "package_counts":
        query = sf.start_package_counts(sf.read_lake_stream(spark, args.lake), args.table,
                                        args.checkpoint, every=args.every)
    else:
        stream = sc.read_commit_stream(spark, args.commits)
        if args.job in ("repo_dates", "file_table"):
            src = Sources.read(spark, args.sources)
            repos = datasets.python_repos(src.repo_languages)
        if args.job == "repo_dates":
            query = sc.start_repo_last_updated(stream, repos, args.table, args.checkpoint, every=args.every)
        elif args.job == "file_table":
            updater = sf.FileTableUpdater(spark, args.table, src.repo_files, src.blob_contents, as_of)
            query = sf.start_file_contents_upsert(stream, repos, updater, args.checkpoint, every=args.every)
        elif args.job == "day_counts":
            query = sc.start_commit_day_counts(stream, args.table, args.checkpoint, every=args.every)
        elif args.job == "dedup":
            query = sc.start_dedup_commits(stream, args.table, args.checkpoint, every=args.every)
        else:
            horizon = int((_dt.datetime.combine(as_of, _dt.time()) + _dt.timedelta(days=1)).replace(
                tzinfo=_dt.timezone.utc).timestamp())
            splitter = sc.LateCommitSplitter(spark, args.table, args.late_delay_days * 86400, horizon)
            query = sc.start_late_commits(stream, splitter, args.checkpoint, every=args.every)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
