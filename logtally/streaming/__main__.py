"""Command line for the streaming jobs: ``python -m logtally.streaming JOB --source DIR ...``.

``--once`` processes the files that have arrived and stops; without it the query runs until
interrupted, triggering every ``--every`` seconds. Restarting with the same ``--checkpoint``
resumes where the last run stopped.

Jobs and their outputs:

* ``hits_by_province`` (needs ``--rules``): running hits per province in ``--result``, malformed
  lines in ``--quarantine``.
* ``hourly_hits`` (needs ``--rules``): hits per province and event hour in ``--result``.
* ``closed_hourly_hits`` (needs ``--rules``): each closed hour appended once to ``--out``.
* ``access_ingest``: typed access rows in ``--out``, malformed lines in ``--quarantine``.
* ``client_sessions``: visits of every client in ``--result``.
* ``deduplicated_ingest``: like ``access_ingest``, each delivery once.
* ``teacher_popularity``, ``pair_counts``, ``word_count``: running counts in ``--result``.
* ``course_ingest``: typed course rows in ``--out``, malformed rows in ``--quarantine``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logtally.streaming import access, courses, words
from logtally.streaming.runner import await_all


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logtally.streaming", description=__doc__.splitlines()[0])
    parser.add_argument(
        "job",
        choices=[
            "hits_by_province", "hourly_hits", "closed_hourly_hits", "access_ingest",
            "client_sessions", "deduplicated_ingest",
            "teacher_popularity", "pair_counts", "course_ingest", "word_count",
        ],
    )
    parser.add_argument("--source", required=True, help="folder receiving Parquet files")
    parser.add_argument("--checkpoint", required=True, help="folder owned by this job for its progress")
    parser.add_argument("--rules", help="range-rule table (Parquet)")
    parser.add_argument("--result", help="keyed result table folder")
    parser.add_argument("--out", help="append-only output folder")
    parser.add_argument("--quarantine", help="folder for malformed rows")
    parser.add_argument("--lateness", help="closed_hourly_hits, client_sessions: how late rows may arrive and still count")
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"logtally-stream-{args.job}").getOrCreate()
    common = {"files_per_batch": args.files_per_batch, "once": args.once}
    late = {"lateness": args.lateness} if args.lateness else {}
    src, ck = args.source, args.checkpoint
    if args.job == "hits_by_province":
        queries = access.start_hits_by_province(spark, src, args.rules, args.result, ck, args.quarantine, **common)
    elif args.job == "hourly_hits":
        queries = access.start_hourly_hits(spark, src, args.rules, args.result, ck, **common)
    elif args.job == "closed_hourly_hits":
        queries = access.start_closed_hourly_hits(spark, src, args.rules, args.out, ck, **late, **common)
    elif args.job == "access_ingest":
        queries = access.start_access_ingest(spark, src, args.out, args.quarantine, ck, **common)
    elif args.job == "client_sessions":
        queries = access.start_client_sessions(spark, src, args.result, ck, **late, **common)
    elif args.job == "deduplicated_ingest":
        queries = access.start_deduplicated_ingest(spark, src, args.out, args.quarantine, ck, **common)
    elif args.job == "teacher_popularity":
        queries = courses.start_teacher_popularity(spark, src, args.result, ck, **common)
    elif args.job == "pair_counts":
        queries = courses.start_pair_counts(spark, src, args.result, ck, **common)
    elif args.job == "course_ingest":
        queries = courses.start_course_ingest(spark, src, args.out, args.quarantine, ck, **common)
    else:
        queries = words.start_word_count(spark, src, args.result, ck, **common)
    await_all(queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
