"""The command line: load exports, train, inspect pages, follow a landing folder, or run any job."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stepfree import storage
from stepfree.learning.model import LinearModel
from stepfree.operators import saved_pages, severity
from stepfree.operators.inspection import InspectionOptions, Inspector
from stepfree.plans import (
    evaluation,
    exclusion,
    features,
    inspection,
    markup,
    preparation,
    remediation,
    sites,
    study,
    summaries,
    training,
)
from stepfree.plans.training import TrainingOptions, TrainingOutputs
from stepfree.session import build_session, local_session
from stepfree.sources import csv_files, files, pages, report_folders, sinks, tables
from stepfree.streaming import exports, findings, open_violations, page_risk

DEFAULT_OUTPUT = "stepfree-output"

# How many rows or reports are echoed. All of them are in the output folder.
PREVIEW_ROWS = 20

# Options that only some jobs take.
JOB_OPTIONS = {
    "clean_table": "start from this published clean table",
    "group_sheet": "CSV sheet of user groups",
    "survey_sheet": "CSV sheet of population estimates",
}

FINDING_STREAMS = {
    "clean": findings.start_cleaning,
    "daily-totals": findings.start_daily_totals,
    "top-types": findings.start_top_types,
    "open-violations": open_violations.start_merging,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stepfree").setLevel(logging.INFO)
    args.command(local_session(args.local) if args.local else build_session(), args)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job that needs no more than a data folder, by name."""
    modules = (
        preparation,
        summaries,
        exclusion,
        remediation,
        markup,
        features,
        training,
        evaluation,
        inspection,
        sites,
    )
    return {job.__name__: job for module in modules for job in module.JOBS}


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_jobs()[args.job]
    accepted = inspect.signature(job).parameters
    options = {name: value for name in JOB_OPTIONS if (value := getattr(args, name))}
    if unknown := options.keys() - accepted:
        raise SystemExit(f"{args.job} does not take {', '.join(sorted(unknown))}")
    if "output_dir" in accepted:
        result = job(spark, args.data, output_dir=args.output, **options)
    else:
        result = sinks.write_table(
            job(spark, args.data, **options), f"{args.output}/{args.job}"
        )
    result.show(PREVIEW_ROWS, truncate=60)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    records = preparation.ingest_export_folder(
        spark, args.exports, args.output, args.encoding
    )
    print(f"Kept {records.count()} records")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    places = {
        field.name: TrainingOutputs.under(
            getattr(args, f"{field.name}_in") or args.output
        )
        for field in dataclasses.fields(TrainingOutputs)
    }
    outputs = TrainingOutputs(
        **{name: getattr(place, name) for name, place in places.items()}
    )
    options = _build_options(TrainingOptions, args)
    violations = _read_findings(
        spark, args.findings, [*options.text_columns, options.html_column]
    )
    html_files = None
    if args.saved_pages:
        html_files = saved_pages.read_referenced_files(
            violations, args.saved_pages, options.html_column
        )
    training.train_and_evaluate(violations, outputs, options, html_files)
    print(spark.read.text(outputs.summary, wholetext=True).first()[0])


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    study.publish_study(spark, args.exports, args.data, args.output, args.encoding)
    print(
        spark.read.text(
            f"{args.output}/{study.STATEMENTS_FILE}", wholetext=True
        ).first()[0]
    )


def _locate(spark: SparkSession, args: argparse.Namespace) -> None:
    violations = _read_findings(spark, args.findings)
    preparation.locate_findings(violations, args.saved_pages, args.output).show(
        PREVIEW_ROWS
    )


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    severe = spark.createDataFrame([], "violation_name string")
    if args.severity_list:
        lists = files.read_text_files(spark, args.severity_list)
        severe = severe.union(severity.listed_types(lists))
    if args.severity_findings:
        severe = severe.union(
            severity.recorded_types(_read_findings(spark, args.severity_findings))
        )
    model = LinearModel.load(
        spark, args.model or TrainingOutputs.under(args.output).model
    )
    inspector = Inspector(model, severe, _build_options(InspectionOptions, args))
    reports = inspection.publish_reports(
        inspector, _read_pages(spark, args), args.output, args.format
    )
    if args.export:
        report_folders.export_reports(reports, args.export, args.format)
    path = args.report_out
    if not path and args.format == "html" and reports.limit(2).count() == 1:
        path = f"{args.output}/{report_folders.REPORT_NAME}.html"
    if path:
        report_folders.export_report(reports, path, args.format)
        print(f"Wrote {path}")
    elif args.format != "html":
        print(
            *[row.report for row in reports.select("report").take(PREVIEW_ROWS)],
            sep="\n\n",
        )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    target = f"{args.output}/{args.stream}"
    if args.stream == "exports":
        query = exports.start_ingest(
            files.stream_files(spark, args.landing), target, args.every
        )
    elif args.stream == "page-risk":
        if not args.data:
            raise SystemExit("page-risk needs --data")
        fetches = tables.stream_table(spark, args.landing, "page_fetches")
        inspector = inspection.listed_severity_inspector(spark, args.data)
        query = page_risk.start_page_risk(fetches, inspector, target, args.every)
    else:
        violations = tables.stream_table(spark, args.landing, "violations")
        query = FINDING_STREAMS[args.stream](violations, target, args.every)
    query.awaitTermination()


def _read_findings(
    spark: SparkSession, location: str, wanted: Sequence[str] = ()
) -> DataFrame:
    """Findings from Parquet or CSV, with any ``wanted`` text columns beyond the usual ones."""
    usual = tables.SCHEMAS["violations"]
    extra = sorted(set(wanted) - set(StructType.fromDDL(usual).names))
    schema = ", ".join([usual, *[f"`{name}` string" for name in extra]])
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(location)
    parsed = csv_files.parse_csv(
        csv_files.read_csv_files(spark, location), schema, share_out=True
    )
    return storage.materialize(parsed, "findings")


def _read_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.url:
        return pages.pages_from_urls(
            spark.createDataFrame(args.url, "string").toDF("url")
        )
    if args.url_list:
        return pages.pages_from_urls(spark.read.text(args.url_list).toDF("url"))
    if args.file:
        return pages.pages_from_files(files.read_files(spark, args.file))
    if args.data:
        return tables.read_rebalanced_fetches(spark, args.data)
    return pages.pages_from_texts(spark, args.text)


def _build_options(kind: type, args: argparse.Namespace):
    """An options dataclass with the values given on the command line."""
    given = {
        field.name: getattr(args, field.name, None)
        for field in dataclasses.fields(kind)
    }
    return kind(**{name: value for name, value in given.items() if value is not None})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stepfree", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(handler: Callable, summary: str, **settings) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        sub = commands.add_parser(name, help=summary, description=summary, **settings)
        sub.add_argument(
            "--output", default=DEFAULT_OUTPUT, help="folder for results (%(default)s)"
        )
        sub.add_argument(
            "--local", metavar="CORES", help="run on this machine, tuned for it"
        )
        sub.set_defaults(command=handler)
        return sub

    listing = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in get_jobs().items()
    )
    run = command(
        _run,
        "run a job on a data folder",
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument(
        "job", choices=get_jobs(), metavar="job", help="one of the jobs below"
    )
    run.add_argument("data", help="folder with the tables as NAME.parquet")
    for name, meaning in JOB_OPTIONS.items():
        run.add_argument(f"--{name.replace('_', '-')}", help=meaning)

    ingest = command(_ingest, "load scanner CSV exports into a violations table")
    whole = command(_study, "turn scanner CSV exports into the study's result files")
    for sub in ingest, whole:
        sub.add_argument("exports", help="a CSV file, or a folder of them")
        sub.add_argument(
            "--encoding", default=csv_files.EXPORT_ENCODING, help="(%(default)s)"
        )
    whole.add_argument(
        "data", help="folder with the tables of groups, population and assumptions"
    )

    locate = command(
        _locate, "find the line of each finding's markup in its saved page"
    )
    locate.add_argument(
        "findings", help="a .parquet table, a CSV export or a folder of exports"
    )
    locate.add_argument(
        "--saved-pages", default=".", help="where relative paths of pages start"
    )

    _add_training_arguments(
        command(_train, "train and evaluate the violation-type classifier")
    )
    _add_inspection_arguments(command(_inspect, "write a report on each page"))

    follow = command(
        _follow, "keep a table current from the files that land in a folder"
    )
    follow.add_argument("stream", choices=["exports", "page-risk", *FINDING_STREAMS])
    follow.add_argument(
        "landing", help="folder of CSV exports, or of Parquet fetches or findings"
    )
    follow.add_argument(
        "--data", help="folder with the model and severity lists, for page-risk"
    )
    follow.add_argument(
        "--every", help="go on running, with a batch every '1 minute' or the like"
    )
    return parser


def _add_training_arguments(train: argparse.ArgumentParser) -> None:
    train.add_argument(
        "findings", help="a .parquet table, a CSV export or a folder of exports"
    )
    train.add_argument(
        "--text-columns", nargs="+", help="columns that make up a row's text"
    )
    train.add_argument(
        "--saved-pages", help="add each row's page; relative paths start here"
    )
    train.add_argument(
        "--html-column", help="column with the path of a row's saved page"
    )
    train.add_argument(
        "--min-class-size", type=int, help="leave out labels with fewer rows"
    )
    train.add_argument("--test-share", type=float, help="share of the rows to hold out")
    train.add_argument("--seed", type=int, help="seed of the hold-out")
    train.add_argument("--by-site", action="store_true", help="hold out whole sites")
    for field in dataclasses.fields(TrainingOutputs):
        flag = f"--{field.name.replace('_', '-')}-in"
        train.add_argument(
            flag, metavar="FOLDER", help="instead of in the output folder"
        )


def _add_inspection_arguments(sub: argparse.ArgumentParser) -> None:
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", nargs="+", help="addresses to download")
    source.add_argument("--url-list", help="text files with an address per line")
    source.add_argument("--file", help="a saved page, or a folder tree of them")
    source.add_argument("--text", nargs="+", help="markup, given as it is")
    source.add_argument("--data", help="folder with a page_fetches table")
    sub.add_argument(
        "--model", help="model folder, if not the one that training left in the output"
    )
    sub.add_argument("--severity-list", help="JSON lists of high-severity types")
    sub.add_argument(
        "--severity-findings", help="findings that tell which types are severe"
    )
    sub.add_argument("--top-k", type=int, help="types per page")
    sub.add_argument(
        "--max-chars", type=int, help="characters of a page that the model sees"
    )
    sub.add_argument("--snippets", type=int, help="snippets per type")
    sub.add_argument("--snippet-length", type=int, help="characters per snippet")
    sub.add_argument("--format", choices=report_folders.EXTENSIONS, default="text")
    sub.add_argument(
        "--export", metavar="FOLDER", help="also write each report as a file"
    )
    sub.add_argument(
        "--report-out", metavar="FILE", help="write a single page's report here"
    )
