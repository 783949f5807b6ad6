"""Command line: ``python -m layerline`` (or ``spark-submit -m``-style launchers).

    python -m layerline run --export DIR --rules FILE --root DIR [--exporter-headers]
        CSV export -> bronze -> silver -> gold under ROOT, each layer validated against
        the rules table; prints the quality report and the per-step report. With
        --exporter-headers the CSV carries the exporter's own column headers.

    python -m layerline job NAME DATA_DIR [--output DIR]
        Runs one job of the library over a folder of input tables and prints its result
        (or writes it as Parquet to DIR).
"""

from __future__ import annotations

import argparse
import sys

from layerline.plans import exam_jobs, feed_jobs, registry_jobs
from layerline.streaming import feed as feed_streams


def _jobs() -> dict:
    """Every job of the library: a documented function of ``(spark, data_dir)`` (other
    parameters defaulted) returning a DataFrame."""
    found = {}
    for module in (exam_jobs, feed_jobs, registry_jobs, feed_streams):
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if name.startswith("_") or code is None or getattr(fn, "__module__", "") != module.__name__:
                continue
            defaults = len(fn.__defaults__ or ())
            if (
                code.co_varnames[:2] == ("spark", "data_dir")
                and code.co_argcount - defaults <= 2
                and fn.__annotations__.get("return") in ("DataFrame", "pyspark.sql.DataFrame")
                and fn.__doc__
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="layerline")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="layered run of a CSV export")
    run.add_argument("--export", required=True)
    run.add_argument("--rules", required=True)
    run.add_argument("--root", required=True)
    run.add_argument("--exporter-headers", action="store_true",
                     help="the CSV files carry the exporter's own headers")
    job = sub.add_parser("job", help="one job over a folder of input tables")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("data_dir")
    job.add_argument("--output")
    args = parser.parse_args(argv)

    from layerline.session import build_session

    spark = build_session()
    if args.command == "run":
        from layerline.plans import pipeline
        from layerline.plans.exams import EXAM_SCHEMA, from_export_headers
        from layerline.sources.files import read_csv, read_csv_text

        if args.exporter_headers:
            source = from_export_headers(read_csv_text(spark, args.export))
        else:
            source = read_csv(spark, args.export, EXAM_SCHEMA)
        tables = pipeline.LayerTables.under(spark, args.root)
        rules = pipeline.rules_by_layer(spark.read.parquet(args.rules))
        result = pipeline.run_layers(spark, source, tables, rules)
        result.quality.show(truncate=False)
        pipeline.run_report(spark, result.steps).show(truncate=False)
        for layer, checks in result.validations.items():
            checks.show(truncate=False)
    else:
        out = _jobs()[args.name](spark, args.data_dir)
        if args.output:
            out.write.mode("errorifexists").parquet(args.output)
        else:
            out.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
