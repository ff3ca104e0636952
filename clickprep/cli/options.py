"""Shared CLI options and the run context that builds job inputs from them."""

import argparse
import json
from collections.abc import Collection
from dataclasses import dataclass, fields
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from clickprep.functions.hashing import DEFAULT_SEED
from clickprep.hours import DEFAULT_ZONE, Hour, pad_hours
from clickprep.models.examples import WeightedExamples
from clickprep.models.linear import ClickModel
from clickprep.models.store import ModelStore
from clickprep.operators.encoding import CLIENT_LAYOUT, STANDARD_LAYOUT
from clickprep.operators.enrichment import DimensionLookups
from clickprep.operators.labeling import LabelRules
from clickprep.plans import dimensions, modeling
from clickprep.plans.bucketed_views import BucketedViews
from clickprep.plans.training import (
    LABELED_TABLE,
    TRAINING_TABLE,
    VOCABULARY_TABLE,
    Recipe,
    TrainingStore,
    load_layout,
)
from clickprep.sources.batch_tables import PART_COLUMNS, open_table
from clickprep.sources.inputs import ParquetFolder, Source, RoutingSource
from clickprep.sources.jdbc import JdbcDatabase

# An option group maps each flag to its ``add_argument`` keyword arguments.
Options = dict[str, dict]

COMMON_OPTIONS: Options = {
    "--database": dict(
        default="clickprep", help="warehouse database, created if absent"
    ),
    "--zone": dict(default=DEFAULT_ZONE, help="time zone of days and hours"),
    "--now": dict(type=datetime.fromisoformat, help="run time, if not the present"),
    "--seed": dict(type=int, default=DEFAULT_SEED, help="fixes every random draw"),
}
INPUT_OPTIONS: Options = {
    "--inputs": dict(help="folder that holds each input table as <name>.parquet"),
    "--jdbc": dict(
        type=Path, help="JSON file with url, properties, tables and slice_by instead"
    ),
    "--sources": dict(
        type=Path,
        help="JSON list of several systems instead, each with the tables that it holds",
    ),
}
LOG_OPTIONS: Options = {
    **INPUT_OPTIONS,
    "--log-table": dict(help="warehouse table to take raw events from"),
}
TARGET_OPTIONS: Options = {
    "--into-jdbc": dict(
        type=Path, help="JSON file with url and properties of a database to fill"
    )
}
VIEWS_OPTIONS: Options = {
    "--views-table": dict(help="keep the views here, bucketed for labeling again")
}
DATE_RANGE_OPTIONS: Options = {
    "--first-day": dict(type=int, required=True, metavar="YYYYMMDD"),
    "--last-day": dict(type=int, required=True, metavar="YYYYMMDD"),
}
START_HOUR_OPTIONS: Options = {
    "--start-hour": dict(type=int, default=0, help="first hour of every day")
}
LABELED_TABLE_OPTIONS: Options = {
    "--labeled-table": dict(default=LABELED_TABLE, help="table of labeled views")
}
LABEL_RULE_OPTIONS: Options = {
    "--min-clicks": dict(
        type=int, default=LabelRules.min_clicks, help="per active slot and hour"
    ),
    "--look-ahead": dict(
        type=int, default=LabelRules.look_ahead, help="hours to wait for clicks"
    ),
    "--budget": dict(type=int, default=LabelRules.budget, help="joined rows per hour"),
    "--sample-size": dict(
        type=int, default=LabelRules.sample_size, help="stored rows per hour"
    ),
    "--one-row-per-view": dict(action="store_true", help="however many clicks it has"),
    "--click-must-follow": dict(
        action="store_true", help="ignore clicks before the view"
    ),
    "--unquote-browser": dict(
        action="store_true", help="store browser codes without quotes"
    ),
}
TRAINING_SET_OPTIONS: Options = {
    **START_HOUR_OPTIONS,
    "--version": dict(default=Recipe.version, help="version of the training sets"),
    "--targeting": dict(default=Recipe.targeting, help="targeting type to learn from"),
    "--min-environment-rows": dict(
        type=int,
        default=Recipe.min_environment_rows,
        help="per platform, browser and system",
    ),
    "--client-blocks": dict(action="store_true", help="also encode browser and system"),
    "--even-minute-bins": dict(action="store_true", help="keep the rows of minute 59"),
    "--encoders": dict(help="name of stored encoders that define the one-hot blocks"),
}
OUTPUT_OPTIONS: Options = {
    "--output": dict(required=True, help="new Parquet folder for the result")
}
MODEL_OPTIONS: Options = {
    "--model": dict(default=modeling.BEST_MODEL_NAME, help="name in the model store")
}

MODEL_TABLE = "models"


@dataclass(frozen=True)
class Run:
    """Builds the sources, configs and stores that jobs need from the parsed CLI arguments."""

    spark: SparkSession
    args: argparse.Namespace

    def table(self, name: str) -> str:
        return name if "." in name else f"{self.args.database}.{name}"

    def now(self) -> datetime:
        zone = ZoneInfo(self.args.zone)
        now = self.args.now or datetime.now(zone).replace(microsecond=0)
        return now if now.tzinfo else now.replace(tzinfo=zone)

    def load_hour(self) -> str:
        return Hour.containing(self.now(), self.args.zone).key

    def days(self) -> tuple[int, int]:
        return self.args.first_day, self.args.last_day

    def source(self) -> Source:
        if self.args.sources:
            configs = json.loads(self.args.sources.read_text())
            sources_by_table = {
                name: self._system(**config)
                for config in configs
                for name in config.pop("holds")
            }
            return RoutingSource(self.spark, sources_by_table)
        if self.args.jdbc:
            return self._system(**json.loads(self.args.jdbc.read_text()))
        if not self.args.inputs:
            raise SystemExit("give --inputs, --jdbc or --sources")
        return self._system(self.args.inputs)

    def _system(self, folder: str | None = None, **database) -> Source:
        return (
            ParquetFolder(self.spark, folder)
            if folder
            else JdbcDatabase(self.spark, **database)
        )

    def warehouse(self) -> JdbcDatabase | None:
        """Return the target JDBC database, or None when writing to Spark tables."""
        if not self.args.into_jdbc:
            return None
        if any(getattr(self.args, name, None) for name in ("log_table", "views_table")):
            raise SystemExit(
                "--into-jdbc goes with neither --log-table nor --views-table"
            )
        return JdbcDatabase(self.spark, **json.loads(self.args.into_jdbc.read_text()))

    def views(self) -> BucketedViews | None:
        name = self.args.views_table
        return BucketedViews(self.spark, self.table(name)) if name else None

    def log(
        self, hours: Collection[Hour] | None = None, look_ahead: int = 0
    ) -> DataFrame:
        """Read the raw log. JDBC sources fetch only ``hours`` plus the look-ahead clicks."""
        if not self.args.log_table:
            click_hours = pad_hours(hours or (), after=look_ahead, zone=self.args.zone)
            return self.source().read_events(hours, click_hours, self.args.zone)
        name = self.table(self.args.log_table)
        log_df = self.spark.table(name)
        is_streaming_table = set(PART_COLUMNS) <= set(log_df.columns)
        return open_table(self.spark, name).read() if is_streaming_table else log_df

    def rules(self) -> LabelRules:
        return LabelRules(
            **{
                field.name: getattr(self.args, field.name)
                for field in fields(LabelRules)
            }
        )

    def recipe(self) -> Recipe:
        names = [field.name for field in fields(Recipe) if field.name != "layout"]
        layout = CLIENT_LAYOUT if self.args.client_blocks else STANDARD_LAYOUT
        if self.args.encoders:
            layout = load_layout(
                self.spark, self.table(VOCABULARY_TABLE), self.args.encoders, layout
            )
        return Recipe(
            layout=layout, **{name: getattr(self.args, name) for name in names}
        )

    def labeled_table(self) -> str:
        return self.table(self.args.labeled_table)

    def labeled(self) -> DataFrame:
        return self.spark.table(self.labeled_table())

    def dimensions(self) -> DimensionLookups:
        return dimensions.load_snapshot_dimensions(self.spark, self.args.database)

    def training_sets(self) -> TrainingStore:
        return TrainingStore(self.spark, self.table(TRAINING_TABLE), create=False)

    def examples(self) -> WeightedExamples:
        store = self.training_sets()
        config = self.recipe()
        store.require_layout(config)
        df = store.load(config.version)
        if "first_day" in self.args:
            df = df.filter(df["stats_dttm"].between(*self.days()))
        return WeightedExamples.of(df, config.layout)

    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.table(MODEL_TABLE))

    def model(self) -> ClickModel:
        return self.models().load(self.args.model, self.args.version)
