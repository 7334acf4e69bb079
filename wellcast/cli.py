"""Command line for the batch jobs.

    python -m wellcast.cli nightly  --source DIR --out DIR --day 2024-06-15
    python -m wellcast.cli backfill --source DIR --out DIR --first 2023-01-01 --last 2024-12-31
    python -m wellcast.cli full-run --source DIR --out DIR --day 2024-06-15
    python -m wellcast.cli ingest-readings --source DIR --out DIR
    python -m wellcast.cli ingest-rainfall --source DIR --out DIR
    python -m wellcast.cli ingest-readings --source DIR --out DIR --files FOLDER_OF_CSV
    python -m wellcast.cli region-changes --source DIR --out DIR
    python -m wellcast.cli well-changes --source DIR --out DIR
    python -m wellcast.cli restate --source DIR --out DIR
    python -m wellcast.cli status --out DIR

``--source`` holds the stored tables (``<table>.parquet``), ``--out`` is the
warehouse folder the jobs write. Spark settings come from the usual
``spark-submit`` configuration; the session adds the settings the jobs rely
on (see :mod:`wellcast.session`).
"""

from __future__ import annotations

import argparse

from wellcast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wellcast")
    parser.add_argument("job", choices=[
        "nightly", "backfill", "full-run", "ingest-readings", "ingest-rainfall", "region-changes", "well-changes", "rebuild",
        "restate", "status",
    ])
    parser.add_argument("--source")
    parser.add_argument("--out", required=True)
    parser.add_argument("--day")
    parser.add_argument("--first")
    parser.add_argument("--last")
    parser.add_argument("--files", help="folder of uploaded CSV files, instead of the stored upload lines")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"wellcast-{args.job}")
    from wellcast.plans import changes, daily, ingest, maintenance, orchestration, rebuild
    from wellcast.plans.warehouse import dimension
    from wellcast.sources.tables import read_table

    if args.job != "status" and not args.source:
        parser.error("--source is required for this job")
    if args.job == "status":
        orchestration.run_history(spark, args.out).orderBy("started_at").show(truncate=False)
    elif args.job == "nightly":
        rows = daily.daily_summary_job(spark, args.source, args.out, args.day).count()
        print(f"feature rows written for {args.day}: {rows}")
    elif args.job == "backfill":
        rows = daily.backfill_daily_summary(spark, args.source, args.out, args.first, args.last).count()
        print(f"feature rows written for {args.first}..{args.last}: {rows}")
    elif args.job == "full-run":
        for r in orchestration.full_run(spark, args.source, args.out, args.day).collect():
            print(f"{r.ordinal} {r.stage:<14} {r.status:<8} {r.started_at} {r.finished_at}")
    elif args.job in ("ingest-readings", "ingest-rainfall"):
        lines, known, kind, from_lines = {
            "ingest-readings": ("reading_uploads", "wells", ingest.READINGS, ingest.ingest_readings),
            "ingest-rainfall": ("rainfall_uploads", "regions", ingest.RAINFALL, ingest.ingest_rainfall),
        }[args.job]
        known = dimension(spark, args.source, args.out, known)
        if args.files:
            result = ingest.ingest_folder(spark, args.files, kind, known, args.out)
        else:
            result = from_lines(read_table(spark, args.source, lines), known, args.out)
        result.groupBy("status").count().show()
    elif args.job == "region-changes":
        print(f"regions: {changes.region_changes_job(spark, args.source, args.out).count()}")
    elif args.job == "well-changes":
        print(f"wells: {changes.well_changes_job(spark, args.source, args.out).count()}")
    elif args.job == "rebuild":
        print(f"region-days: {rebuild.ingest_rebuild_job(spark, args.source, args.out).count()}")
    elif args.job == "restate":
        days = maintenance.restatement_job(spark, args.source, args.out)
        print(f"days rewritten: {len(days)}")
    spark.stop()


if __name__ == "__main__":
    main()
