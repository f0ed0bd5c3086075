"""The warehouse: raw, staging and mart layers under one folder, registered in the catalog."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.json_values import allow_duplicate_keys
from tracklake.models import albums, dimension, fact, mart
from tracklake.models.staging import (
    STAGING_MODELS,
    STG_ARTISTS,
    STG_AUDIO_FEATURES,
    STG_TRACKS,
    StagingModel,
)
from tracklake.operators.frames import literal_rows, union_by_name
from tracklake.plans.incremental import (
    DIMENSION_AUDIT_COLUMN,
    FACT_AUDIT_COLUMN,
    dimension_table,
    merge_artists,
    with_audit_timestamp,
)
from tracklake.plans.latest import LatestRecords
from tracklake.plans.retention import RawArchive
from tracklake.quality import rules
from tracklake.quality.suite import RULES
from tracklake.records import ARTISTS, ENTITIES
from tracklake.session import run_in_parallel
from tracklake.sources.catalog import TableComments, Database
from tracklake.sources.landing import LandingZone
from tracklake.sources.raw import RawLayer
from tracklake.sources.tables import PartitionedSnapshotTable, SnapshotTable

DIMENSION = "dim_artists"
FACT = "fct_audio_features"
MART = "mart_audio_trends"
ALBUMS = "dim_albums"


@dataclass(frozen=True)
class Model:
    """A model's layer, materialisation, upstream models and SQL expression for each row's date."""

    layer: str
    stored_as: str
    parents: Sequence[str] = ()
    day: str = "run_date"


MODELS = {
    **{f"raw_{entity.name}": Model("raw", "table") for entity in ENTITIES},
    **{
        view.name: Model("staging", "view", [f"raw_{view.entity.name}"])
        for view in STAGING_MODELS
    },
    DIMENSION: Model("marts", "incremental", [STG_ARTISTS.name], "valid_from"),
    FACT: Model(
        "marts", "table", [STG_TRACKS.name, STG_AUDIO_FEATURES.name, DIMENSION]
    ),
    MART: Model("marts", "table", [FACT], "cast(NULL AS date)"),
}


@dataclass(frozen=True)
class Layers:
    """The names of the three catalog databases, used exactly as given."""

    raw: str = "raw"
    staging: str = "staging"
    marts: str = "marts"


class Warehouse:
    """A warehouse with all state under ``root``, from which its catalog entries can be rebuilt."""

    def __init__(self, spark: SparkSession, root: str, layers: Layers = Layers()):
        self.spark = spark
        self.root = root
        self._databases = {
            layer: Database(spark, name, partial(self._comments, layer))
            for layer, name in asdict(layers).items()
        }
        self.landing = LandingZone(spark, f"{root}/landing")
        self.raw = RawLayer(spark, f"{root}/raw", self._databases["raw"])
        self.archive = RawArchive(self.raw, f"{root}/archive")
        self._tables = {
            DIMENSION: dimension_table(spark, f"{root}/marts/{DIMENSION}"),
            FACT: PartitionedSnapshotTable(spark, f"{root}/marts/{FACT}"),
            MART: SnapshotTable(spark, f"{root}/marts/{MART}"),
            ALBUMS: SnapshotTable(spark, f"{root}/marts/{ALBUMS}"),
        }
        self._own_descriptions = SnapshotTable(spark, f"{root}/descriptions")
        # Materialised copies of the views, so builds and tests need not parse the full history.
        self._staged = {
            model.name: LatestRecords(
                SnapshotTable(spark, f"{root}/staging/{model.name}"), model
            )
            for model in STAGING_MODELS
        }

    def table(self, model: str) -> PartitionedSnapshotTable | SnapshotTable:
        return self._tables[model]

    def qualify(self, model: str) -> str:
        """Return the model's qualified SQL name."""
        return self._databases[MODELS[model].layer].qualify(model.removeprefix("raw_"))

    def build_staging(self) -> None:
        """Create the staging views. They store no data, so later loads appear without a rebuild."""

        def create_view(model: StagingModel) -> None:
            query = model.view_sql(self._databases["raw"].qualify(model.entity.name))
            self._databases["staging"].define_view(
                model.name, list(model.columns), query
            )

        allow_duplicate_keys(self.spark)
        self.raw.create()
        self._databases["staging"].create()
        run_in_parallel(self.spark, create_view, STAGING_MODELS)

    def build_marts(self, rebuild_history: bool = False) -> dict[str, DataFrame]:
        """Update the dimension, rebuild the fact table and the mart, and return all six models.

        By default, staged artists are merged into the dimension. With ``rebuild_history``, it is
        recomputed from all daily snapshots, which also picks up late-arriving days.
        """
        models = run_in_parallel(
            self.spark, lambda name: self._staged[name].follow(self.raw), self._staged
        )
        if rebuild_history:
            all_raw_artists = union_by_name(
                [self.raw.read(ARTISTS), self.archive.read(ARTISTS)]
            )
            history = dimension.build_history(STG_ARTISTS.daily(all_raw_artists))
            artists = self.table(DIMENSION).replace(
                with_audit_timestamp(history, DIMENSION_AUDIT_COLUMN)
            )
        else:
            incoming = dimension.build_snapshot(models[STG_ARTISTS.name])
            artists = merge_artists(self.table(DIMENSION), incoming)
        models[DIMENSION] = self._publish(DIMENSION, artists)

        tracks = models[STG_TRACKS.name]
        features = models[STG_AUDIO_FEATURES.name]
        fact_df = fact.build(tracks, features, artists.filter("valid_to IS NULL"))
        models[FACT] = self._publish(
            FACT,
            self.table(FACT).replace(with_audit_timestamp(fact_df, FACT_AUDIT_COLUMN)),
        )
        latest_date = max(filter(None, self.table(FACT).locations()), default=None)
        trends = mart.build(self.table(FACT).read(lambda day: day == latest_date))
        models[MART] = self._publish(MART, self.table(MART).replace(trends))
        return models

    def build_albums(self, responses: DataFrame) -> DataFrame:
        """Rebuild the album dimension. It runs separately as it also reads captured responses."""
        albums_df = albums.build(
            self._staged[STG_TRACKS.name].follow(self.raw), responses
        )
        return self._publish(ALBUMS, self.table(ALBUMS).replace(albums_df))

    def test(self, suite: Sequence[rules.Rule] = RULES) -> DataFrame:
        """Return a data quality report for the current models without writing anything."""
        staged = {
            name: records.peek(self.raw) for name, records in self._staged.items()
        }
        marts = {name: self.table(name).read() for name in (DIMENSION, FACT, MART)}
        return rules.report(staged | marts, suite)

    def attach(self) -> None:
        """Register stored models in this session's catalog for SQL queries, without rebuilding."""
        self.build_staging()
        for name, table in self._tables.items():
            if table.exists():
                self._publish(name, table.read())

    def document(self, descriptions: Mapping[str, str] | None = None) -> None:
        """Persist any custom ``descriptions`` and republish all descriptions to the catalog.

        A key is ``model``, ``model.column``, or ``*.column`` to match that column in every model.
        Model data is not modified.
        """
        if descriptions:
            records = (
                {"subject": key, "text": text} for key, text in descriptions.items()
            )
            descriptions_df = literal_rows(
                self.spark, records, "subject string, text string"
            )
            self._own_descriptions.upsert(descriptions_df, ["subject"])
            self._descriptions |= descriptions
        for name, model in MODELS.items():
            if model.stored_as != "view":
                self._databases[model.layer].withdraw(
                    name.removeprefix("raw_"), self.root
                )
        self.attach()

    def inventory(self) -> DataFrame:
        """Return the row count and latest date of each built model, read through the catalog."""
        return union_by_name(
            self.spark.table(self.qualify(name)).selectExpr(
                f"'{model.layer}' AS layer",
                f"'{name}' AS model",
                f"'{model.stored_as}' AS stored_as",
                "count(*) AS row_count",
                f"max({model.day}) AS last_date",
            )
            for name, model in MODELS.items()
            if model.parents
        )

    def _publish(self, model: str, df: DataFrame) -> DataFrame:
        self._databases["marts"].publish(model, self.table(model), df.schema)
        return df

    @cached_property
    def _descriptions(self) -> dict[str, str]:
        defaults_file = resources.files("tracklake.models").joinpath(
            "descriptions.json"
        )
        overrides = (
            self._own_descriptions.read().collect()
            if self._own_descriptions.exists()
            else []
        )
        return json.loads(defaults_file.read_text(encoding="utf-8")) | dict(overrides)

    def _comments(self, layer: str, table: str) -> TableComments:
        model = f"raw_{table}" if layer == "raw" else table
        column_comments = {
            subject.removeprefix(prefix): text
            for prefix in ("*.", f"{model}.")
            for subject, text in self._descriptions.items()
            if subject.startswith(prefix)
        }
        return TableComments(self._descriptions[model], column_comments)
