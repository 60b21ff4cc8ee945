"""Command-line interface with one subcommand per job. The exit status is 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import yaml
from pyspark.sql import DataFrame, SparkSession

from linkgauge.config import DECISION_THRESHOLD, RiskConfig
from linkgauge.errors import InputError, QualityError
from linkgauge.execution import create_local_dataframe
from linkgauge.ml.classifiers import BUILDERS
from linkgauge.ml.model import ModelStore
from linkgauge.operators.deliveries import CADENCE_DAYS, ZONE_PATTERN
from linkgauge.operators.thresholds import POLICIES
from linkgauge.plans.audit import audit_run
from linkgauge.plans.backtest import backtest
from linkgauge.plans.features import load_readings
from linkgauge.plans.full_run import STAGES, load_and_train, run_stages
from linkgauge.plans.incremental import Warehouse, load_folder
from linkgauge.plans.label_tables import NodeLabels
from linkgauge.plans.master_refresh import current_run_tag, refresh_master
from linkgauge.plans.monitoring import (
    calibrate_predictions,
    write_capacity_plan,
    write_feature_skew,
)
from linkgauge.plans.prediction_checks import (
    check_prediction_folder,
    compare_predictions,
)
from linkgauge.plans.release import (
    fit_candidate,
    hold_out_latest,
    release_at_threshold,
    release_by_policy,
)
from linkgauge.plans.scoring import rescore_test_rows, score_table, score_with_release
from linkgauge.plans.staging import (
    StagingArea,
    validate_input_folder,
    convert_lookups,
    lines_table,
    stage_input_folder,
    write_data_dictionary,
)
from linkgauge.plans.transform import SiteLists, transform_traffic
from linkgauge.plans.upkeep import (
    check_deliveries,
    reconcile_warehouse,
    write_load_preview,
)
from linkgauge.schema import SOURCE_FILE
from linkgauge.session import build_session
from linkgauge.sources import filesystem
from linkgauge.sources.landing import scan_folder
from linkgauge.sources.tables import BatchTable
from linkgauge.streaming import jobs
from linkgauge.streaming.arrivals import read_inbox_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _publish_site_master(spark: SparkSession, args: Arguments) -> None:
    """Publish the monthly site master and identifier map."""
    published = refresh_master(
        spark, args.tag, args.master, args.sheets, args.output, args.recovered
    )
    if published.master and not published.identifier_map:
        raise InputError(
            "the master was published, but no identifier map could be built"
        )


def _convert_lookups(spark: SparkSession, args: Arguments) -> None:
    """Convert a folder of lookup tables to Parquet."""
    convert_lookups(scan_folder(spark, args.input), args.output)


def _check_headers(spark: SparkSession, args: Arguments) -> None:
    """Validate report headers and write the results. Fail if a report is unreadable or lacks a required column."""
    validate_input_folder(spark, args.input, args.output)


def _stage_reports(spark: SparkSession, args: Arguments) -> None:
    """Ingest a folder of reports into a staging table."""
    stage_input_folder(spark, args.input, args.output)


def _transform_traffic(spark: SparkSession, args: Arguments) -> None:
    """Build the enriched and model-ready tables from staged traffic and the site lists."""
    paths = {
        name: path
        for name in ("master", "critical", "recovered")
        if (path := getattr(args, name))
    }
    transform_traffic(
        spark,
        args.input,
        args.output,
        args.traffic,
        replace(SiteLists.in_folder(args.input), **paths),
    )


def _load_reports(spark: SparkSession, args: Arguments) -> None:
    """Load new and modified reports from a drop folder. If any are quarantined, load the rest and then fail."""
    site_lists = SiteLists(args.master, args.critical, args.recovered)
    load_folder(
        spark,
        args.input,
        args.output,
        site_lists,
        args.reset,
        args.all,
        args.latest_only,
        args.min_kept,
    )
    if args.min_kept and (
        n_quarantined := Warehouse(spark, args.output).held_reports().count()
    ):
        raise QualityError(
            [
                f"{n_quarantined} corrections lose too many lines; see {args.output}/held_reports"
            ]
        )


def _check_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Report missed or incomplete deliveries and links that stopped reporting.

    Fail if a zone is overdue or its latest delivery is incomplete.
    """
    check_deliveries(spark, args.output, args.zone_pattern, args.cadence_days)


def _preview_load(spark: SparkSession, args: Arguments) -> None:
    """Show how many rows the pending reports would add and remove, without loading them."""
    write_load_preview(spark, args.input, args.output).groupBy("effect").sum().show(
        truncate=False
    )


def _reconcile_tables(spark: SparkSession, args: Arguments) -> None:
    """Reconcile every report across the staging, enriched and model-ready tables, and fail on any mismatch."""
    reconcile_warehouse(spark, args.output)


def _repair_tables(spark: SparkSession, args: Arguments) -> None:
    """Rebuild reports that fail reconciliation from their staged rows."""
    Warehouse(spark, args.output).repair(
        SiteLists(args.master, args.critical, args.recovered).directory(spark)
    )


def _withdraw_reports(spark: SparkSession, args: Arguments) -> None:
    """Remove reports that were delivered by mistake from the traffic tables."""
    reports_df = create_local_dataframe(
        spark, [(name,) for name in args.reports], f"{SOURCE_FILE} string"
    )
    if (
        Warehouse(spark, args.output)
        .withdraw(reports_df)
        .filter("n_replaced_folders > 0")
        .isEmpty()
    ):
        raise InputError(f"{args.output} holds none of these reports")


def _update_sites(spark: SparkSession, args: Arguments) -> None:
    """Update the enriched and model-ready tables from the current site master."""
    Warehouse(spark, args.output).update_sites(
        SiteLists(args.master, args.critical, args.recovered).directory(spark)
    )


def _compact_tables(spark: SparkSession, args: Arguments) -> None:
    """Compact the small batch folders that loads and streams have appended to the output tables."""
    Warehouse(spark, args.output).compact()
    NodeLabels(
        spark, f"{args.output}/labels", _read_config_or_default(spark, args)
    ).table.compact()
    BatchTable(spark, f"{args.output}/streamed_scores").compact()


def _list_obsolete_folders(spark: SparkSession, args: Arguments) -> None:
    """Print the traffic folders superseded by reruns and corrections, one per line. Nothing is deleted."""
    for path in Warehouse(spark, args.output).obsolete_paths():
        print(path)


def _build_data_dictionary(spark: SparkSession, args: Arguments) -> None:
    """Write a data dictionary covering every column found in the staged reports."""
    write_data_dictionary(spark, args.input, args.output)


def _run_risk_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Run the training, profiling and validation stages, or a single selected stage."""
    result = run_stages(
        spark,
        read_config(spark, args.config),
        list(STAGES) if args.mode == "all" else [args.mode],
    )
    result.stages.show(truncate=False)
    if not result.succeeded:
        raise QualityError(
            f"stage {row.stage} failed"
            for row in result.stages.collect()
            if not row.succeeded
        )


def _load_and_train(spark: SparkSession, args: Arguments) -> None:
    """Load the configured sources, train on the stored table and export the test scores."""
    load_and_train(spark, read_config(spark, args.config))


def _backtest(spark: SparkSession, args: Arguments) -> None:
    """Backtest monthly retraining and report each month's metrics."""
    config = read_config(spark, args.config)
    backtest(load_readings(spark, config.input_path, config), config)


def _audit_run(spark: SparkSession, args: Arguments) -> None:
    """Validate a run's artefacts, trace missing values through preprocessing, or both."""
    audit_run(
        spark,
        read_config(spark, args.config),
        args.only != "missing-values",
        args.only != "artifacts",
    )


def _check_predictions(spark: SparkSession, args: Arguments) -> None:
    """Validate every prediction file and every subfolder of part files in a folder."""
    check_prediction_folder(spark, args.input, args.output)


def _compare_predictions(spark: SparkSession, args: Arguments) -> None:
    """Check that all models in a Parquet prediction table scored the same readings against the same labels."""
    compare_predictions(
        spark.read.parquet(args.input), load_readings(spark, args.readings), args.output
    )


def _publish_release(spark: SparkSession, args: Arguments) -> None:
    """Validate and publish the run's saved model with a fixed threshold, or one a policy selects on holdout data."""
    config = read_config(spark, args.config)
    features = hold_out_latest(spark, config) if args.fit or args.policy else None
    if args.fit:
        fit_candidate(features, config, args.fit)
    if args.policy:
        release_by_policy(features, config, args.policy)
    else:
        release_at_threshold(
            spark,
            config,
            config.decision_threshold if args.threshold is None else args.threshold,
        )


def _score_release(spark: SparkSession, args: Arguments) -> None:
    """Score a Parquet or CSV table of readings with the model and threshold of a release."""
    score_with_release(spark, args.input, args.releases, args.output, args.number)


def _calibrate(spark: SparkSession, args: Arguments) -> None:
    """Fit each model's calibration on the validation rows of a Parquet prediction table and apply it to all rows."""
    calibrate_predictions(spark.read.parquet(args.input), args.output)


def _forecast_capacity(spark: SparkSession, args: Arguments) -> None:
    """Write the capacity plan for every link."""
    write_capacity_plan(spark, read_config(spark, args.config))


def _check_feature_skew(spark: SparkSession, args: Arguments) -> None:
    """Report monthly feature skew between a table of readings and the run's training set."""
    write_feature_skew(spark, read_config(spark, args.config), args.input)


def _rescore(spark: SparkSession, args: Arguments) -> None:
    """Regenerate a run's prediction files from its saved model."""
    rescore_test_rows(spark, read_config(spark, args.config))


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a Parquet or CSV table of readings with a saved model."""
    score_table(spark, args.input, args.models, args.output, args.threshold)


def _stream_stage(spark: SparkSession, args: Arguments) -> None:
    """Stage reports as they land in a drop folder."""
    jobs.stage_drop_folder(
        spark, args.input, StagingArea(spark, args.output), args.interval
    ).awaitTermination()


def _stream_load(spark: SparkSession, args: Arguments) -> None:
    """Stream new and corrected reports from a drop folder through to the model-ready table."""
    warehouse = Warehouse(spark, args.output)
    site_lists = SiteLists(args.master, args.critical, args.recovered)
    jobs.load_drop_folder(
        spark, args.input, warehouse, site_lists, args.free, args.interval
    ).awaitTermination()


def _stream_enrich(spark: SparkSession, args: Arguments) -> None:
    """Enrich rows streamed from a folder of Parquet files, using the latest site master for each micro-batch."""
    load_site_directory = partial(
        SiteLists(args.master, args.critical, args.recovered).directory, spark
    )
    sink = lines_table(spark, f"{args.output}/enriched")
    jobs.enrich_arriving_lines(
        _inbox(spark, args), load_site_directory, sink, args.interval
    ).awaitTermination()


def _stream_labels(spark: SparkSession, args: Arguments) -> None:
    """Update node labels with readings streamed from a folder of Parquet files."""
    labels = NodeLabels(
        spark, f"{args.output}/labels", _read_config_or_default(spark, args)
    )
    jobs.label_arriving_readings(
        _inbox(spark, args), labels, args.interval
    ).awaitTermination()


def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Apply a saved model to readings streamed from a folder of Parquet files."""
    model = ModelStore(spark, args.models).load()
    sink = BatchTable(spark, f"{args.output}/streamed_scores")
    key_cols = [model.roles.row_id, model.roles.entity, model.roles.time]
    query = jobs.score_arriving_readings(
        _inbox(spark, args), model, sink, key_cols, args.threshold, args.interval
    )
    query.awaitTermination()


def _inbox(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_inbox_stream(
        spark, args.input, spark.read.parquet(args.like).schema, args.files_per_batch
    )


def _read_config_or_default(spark: SparkSession, args: Arguments) -> RiskConfig:
    return read_config(spark, args.config) if args.config else RiskConfig()


def read_config(spark: SparkSession, path: str) -> RiskConfig:
    """Read a YAML or JSON configuration file from any file system that Spark can access."""
    return RiskConfig.from_mapping(yaml.safe_load(filesystem.read_text(spark, path)))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, metavar="PATH"
            )
        return subparser

    refresh_cmd = add_command(
        "refresh-master",
        _publish_site_master,
        ["master", "sheets", "output"],
        ["recovered"],
    )
    refresh_cmd.add_argument(
        "--tag",
        default=current_run_tag(),
        help="the month as YYYYMM (default: this one)",
    )
    add_command("convert-lookups", _convert_lookups, ["input", "output"])
    add_command("check-headers", _check_headers, ["input", "output"])
    add_command("stage", _stage_reports, ["input", "output"])
    add_command(
        "transform",
        _transform_traffic,
        ["input", "output"],
        ["traffic", "master", "critical", "recovered"],
    )
    load_cmd = add_command(
        "load", _load_reports, ["input", "output", "master", "critical"], ["recovered"]
    )
    load_cmd.add_argument(
        "--reset", action="store_true", help="forget which files were loaded"
    )
    load_cmd.add_argument(
        "--all", action="store_true", help="load every file, whatever the ledger says"
    )
    load_cmd.add_argument(
        "--latest-only", action="store_true", help="load only the newest pending file"
    )
    load_cmd.add_argument(
        "--min-kept",
        type=float,
        default=0.0,
        help="hold back corrections with a smaller share of lines",
    )
    deliveries_cmd = add_command("check-deliveries", _check_deliveries, ["output"])
    deliveries_cmd.add_argument(
        "--zone-pattern",
        default=ZONE_PATTERN,
        help="matches the zone in a report's file name",
    )
    deliveries_cmd.add_argument(
        "--cadence-days",
        type=int,
        default=CADENCE_DAYS,
        help="how often a zone reports",
    )
    add_command("preview", _preview_load, ["input", "output"])
    add_command("reconcile", _reconcile_tables, ["output"])
    add_command(
        "repair", _repair_tables, ["output", "master", "critical"], ["recovered"]
    )
    add_command("withdraw", _withdraw_reports, ["output"]).add_argument(
        "reports", nargs="+", metavar="FILE_NAME"
    )
    add_command(
        "update-sites", _update_sites, ["output", "master", "critical"], ["recovered"]
    )
    add_command("compact", _compact_tables, ["output"], ["config"])
    add_command("obsolete", _list_obsolete_folders, ["output"])
    add_command("dictionary", _build_data_dictionary, ["input", "output"])
    add_command("run", _run_risk_pipeline, ["config"]).add_argument(
        "--mode", choices=[*STAGES, "all"], default="all"
    )
    add_command("load-and-train", _load_and_train, ["config"])
    add_command("backtest", _backtest, ["config"])
    add_command("audit", _audit_run, ["config"]).add_argument(
        "--only", choices=["artifacts", "missing-values"]
    )
    add_command("check-predictions", _check_predictions, ["input", "output"])
    add_command(
        "compare-predictions", _compare_predictions, ["input", "readings", "output"]
    )
    add_command("rescore", _rescore, ["config"])
    release_cmd = add_command("release", _publish_release, ["config"])
    release_cmd.add_argument(
        "--fit",
        choices=list(BUILDERS),
        help="first fit this model without the held-out rows",
    )
    threshold_group = release_cmd.add_mutually_exclusive_group()
    threshold_group.add_argument(
        "--threshold", type=float, help="default: the configuration's"
    )
    threshold_group.add_argument("--policy", choices=POLICIES)
    score_release_cmd = add_command(
        "score-release", _score_release, ["input", "releases", "output"]
    )
    score_release_cmd.add_argument(
        "--number", type=int, help="default: the current release"
    )
    add_command("calibrate", _calibrate, ["input", "output"])
    add_command("forecast", _forecast_capacity, ["config"])
    add_command("skew", _check_feature_skew, ["config", "input"])

    stream_stage = add_command("stream-stage", _stream_stage, ["input", "output"])
    stream_load = add_command(
        "stream-load",
        _stream_load,
        ["input", "output", "master", "critical"],
        ["recovered"],
    )
    stream_load.add_argument(
        "--free",
        action="store_true",
        help="remove superseded rows that this stream wrote itself",
    )
    stream_enrich = add_command(
        "stream-enrich",
        _stream_enrich,
        ["input", "output", "master", "critical"],
        ["recovered"],
    )
    stream_labels = add_command(
        "stream-labels", _stream_labels, ["input", "output"], ["config"]
    )
    stream_scores = add_command(
        "stream-scores", _stream_scores, ["input", "output", "models"]
    )
    for cmd in (stream_enrich, stream_labels, stream_scores):
        cmd.add_argument(
            "--like",
            required=True,
            metavar="PATH",
            help="a Parquet table with the arrivals' schema",
        )
        cmd.add_argument("--files-per-batch", type=int)
    for cmd in (stream_stage, stream_load, stream_enrich, stream_labels, stream_scores):
        cmd.add_argument(
            "--interval",
            help="keep running, e.g. '1 minute' (default: stop when caught up)",
        )
    for score_cmd in (
        add_command("score", _score, ["input", "models", "output"]),
        stream_scores,
    ):
        score_cmd.add_argument("--threshold", type=float, default=DECISION_THRESHOLD)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("linkgauge").setLevel(logging.INFO)
    try:
        args.job(spark or build_session(), args)
    except (ValueError, QualityError) as exc:
        log.error("%s", exc)
        return 1
    return 0
