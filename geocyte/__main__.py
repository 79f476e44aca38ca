"""Command line: ``python -m geocyte <job> ...`` runs a job and writes its outputs.

Examples::

    python -m geocyte photo-reports --places P --photos A B --out OUT [--n 50] [--k 10]
    python -m geocyte researchers --experiments E --measurements M --out OUT
    python -m geocyte kmeans --tables T --set s3_k4 --measurements M --out OUT
    python -m geocyte kmeans-trimmed --tables T --model MODEL --measurements M --out OUT
    python -m geocyte query NAME --tables T --out OUT

Text inputs are delimited exports; ``--tables`` is a folder of Parquet tables.
"""

from __future__ import annotations

import argparse

from geocyte.plans import cytometry_jobs, photo_jobs, runs
from geocyte.session import get_spark
from geocyte.sources import text as tio
from geocyte.streaming import jobs as stream_jobs


def _jobs() -> dict:
    out = {}
    for module in (photo_jobs, cytometry_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    out.update(stream_jobs.STREAM_JOBS)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geocyte")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("photo-reports")
    p.add_argument("--places", nargs="+", required=True)
    p.add_argument("--photos", nargs="+", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--n", type=int, default=50)
    p.add_argument("--k", type=int, default=10)
    r = sub.add_parser("researchers")
    r.add_argument("--experiments", nargs="+", required=True)
    r.add_argument("--measurements", nargs="+", required=True)
    r.add_argument("--out", required=True)
    k = sub.add_parser("kmeans")
    k.add_argument("--tables", required=True, help="folder with start_centres.parquet")
    k.add_argument("--set", default="s3_k4")
    k.add_argument("--measurements", nargs="+", required=True)
    k.add_argument("--out", required=True)
    k.add_argument("--iterations", type=int, default=10)
    t = sub.add_parser("kmeans-trimmed")
    t.add_argument("--tables", required=True, help="folder with start_centres.parquet")
    t.add_argument("--set", default="s3_k4")
    t.add_argument("--model", nargs="+", required=True)
    t.add_argument("--measurements", nargs="+", required=True)
    t.add_argument("--out", required=True)
    t.add_argument("--as-coded", action="store_true")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = get_spark()
    if args.command == "photo-reports":
        runs.run_photo_reports(spark, tio.read_places(spark, args.places), tio.read_photos(spark, args.photos),
                               args.out, args.n, args.k)
    elif args.command == "researchers":
        runs.run_rank_researchers(spark, args.experiments, args.measurements, args.out)
    elif args.command == "kmeans":
        markers, start = runs.standard_start(spark, args.tables, args.set)
        runs.run_kmeans(spark, tio.read_measurements(spark, args.measurements), start, markers, args.out,
                        max_iter=args.iterations)
    elif args.command == "kmeans-trimmed":
        _, start = runs.standard_start(spark, args.tables, args.set)
        runs.run_kmeans_trimmed(spark, tio.read_measurements(spark, args.measurements), args.model, start,
                                args.out, first_cluster_by_feature=args.as_coded)
    else:
        _jobs()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
