"""Command-line runner: ``spark-submit tillroll/cli.py JOB DATA_DIR OUTPUT``.

Runs one job over the tables in ``DATA_DIR`` and writes its result to
``OUTPUT`` as Parquet (or CSV/JSON with ``--format``).  ``--list`` prints the
job names.  Jobs that keep their own tables (ingestion, merges, streams) put
them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tillroll.plans import (
    analytics,
    erasure,
    estimates,
    identities,
    ingest,
    nightly_load,
    operator_jobs,
    prices,
    quality,
    recommend,
    reports,
    sales_cube,
    upserts,
)
from tillroll.session import build_session
from tillroll.streaming import jobs as streams


def _collect_jobs() -> dict:
    jobs = {}
    for module in (reports, ingest, quality, analytics, prices, identities, recommend, sales_cube, estimates, upserts,
                   nightly_load, erasure, streams):
        for name in dir(module):
            if name.startswith("run_"):
                jobs[name[len("run_"):]] = getattr(module, name)
    for name in ("project_columns", "rename_columns", "derive_column", "filter_equals", "filter_date_range",
                 "join_inner", "join_left_outer", "join_anti", "join_cross_filter", "join_broadcast_star",
                 "agg_sum_count", "agg_composite_key", "agg_collect_group", "agg_count_distinct",
                 "agg_multi_stats", "window_top_per_group", "sort_by_key", "limit_rows", "top_k_by_price",
                 "distinct_rows", "math_arithmetic", "case_when_threshold", "string_regex_match",
                 "string_split_fields", "cast_string_to_number", "date_parse", "struct_build",
                 "array_build_concat", "array_explode", "struct_get_field", "array_sum_size_union",
                 "classify_branded_devices"):
        jobs[name] = getattr(operator_jobs, name)
    return jobs


JOBS = _collect_jobs()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--state", help="folder in which merges, refreshes and streams go on from their last run")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir or not args.output:
        parser.error("give a known JOB, a DATA_DIR and an OUTPUT")
    state = {} if args.state is None else {"root": args.state}
    if state and "root" not in inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} keeps no state")
    spark = build_session()
    result = JOBS[args.job](spark, args.data_dir, **state)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
