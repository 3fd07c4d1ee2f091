"""Pipeline stages that exchange data only through persisted editions (versioned outputs)."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from yearbook.errors import MissingInputError, YearbookError
from yearbook.operators.ingest import Decoder
from yearbook.operators.selection import filter_series
from yearbook.sinks.sql_script import ScriptFormat
from yearbook.sources.catalog import Catalog
from yearbook.sources.landing import scan_response_files
from yearbook.sources.tables import load_payloads, table_fingerprint
from yearbook.standards import PanelConfig
from yearbook.storage.editions import (
    EditionWriter,
    Edition,
    get_current_edition,
    new_edition,
)
from yearbook.storage.trees import tree_fingerprint

logger = logging.getLogger(__name__)

FETCH_TABLES = ("payloads", "indicator_catalog")
PUBLISH_TABLES = ("column_descriptions",)


@dataclass(frozen=True)
class Stage:
    """A pipeline step that reads the input `tables` and the output of the upstream stages in `after`.

    `write` receives the edition writer, the run, and the upstream editions, of which at least one
    must exist if `after` is set. `shows` names the table to return when the stage is run on its own.
    """

    name: str
    folder: str
    write: Callable[[EditionWriter, Run, Mapping[str, Edition]], None]
    shows: str
    tables: Sequence[str] = ()
    after: Sequence[Stage] = ()
    writes_script: bool = False


@dataclass(frozen=True)
class Run:
    """A pipeline run: ordered stages, their input and output directories, and the panel configuration.

    If `entities` is set, only those entities are processed. If `drop_folder` is set, responses are read from
    that directory, one response body per file, instead of from the `payloads` table.
    """

    spark: SparkSession
    stages: Sequence[Stage]
    recipe: PanelConfig
    data_dir: str
    output_dir: str
    entities: Sequence[str] = ()
    drop_folder: str | None = None
    script: ScriptFormat = ScriptFormat()
    _fingerprints: dict[str, str] = field(default_factory=dict, init=False)

    @cached_property
    def decoder(self) -> Decoder:
        """The decoder for this run's responses and catalog, shared by all fetch stages."""
        if self.drop_folder:
            payloads = scan_response_files(self.spark, self.drop_folder)
        else:
            payloads = load_payloads(self.spark, self.data_dir)
        return Decoder(
            filter_series(payloads, self.entities or None),
            Catalog.load(self.spark, self.data_dir),
        )

    def all_stages(self, resume: bool) -> dict[str, Edition]:
        """Run every stage and return the editions by stage name.

        Each edition records its lineage. With `resume`, a stage is skipped if its inputs and
        configuration are unchanged since its current edition was written.
        """
        return {stage.name: self._run(stage, resume) for stage in self.stages}

    def one_stage(self, name: str) -> DataFrame:
        """Run one stage, even if it is up to date, and return its main table."""
        for stage in self.stages:
            if stage.name == name:
                return self._run(stage, resume=False).read(stage.shows)
        raise YearbookError(
            f"Unknown stage {name!r}; choose from {', '.join(stage.name for stage in self.stages)}."
        )

    def _run(self, stage: Stage, resume: bool) -> Edition:
        upstream_editions = self._earlier_editions(stage)
        lineage = [
            repr((self.recipe, sorted(self.entities))),
            *([repr(self.script)] if stage.writes_script else []),
            *map(self._fingerprint, stage.tables),
            *[edition.name for edition in upstream_editions.values()],
        ]
        current_edition = self._edition_of(stage) if resume else None
        if current_edition and current_edition.notes.get("made_from") == lineage:
            logger.info("Stage %s is already done", stage.name)
            return current_edition
        with new_edition(
            self.spark, f"{self.output_dir}/{stage.folder}", made_from=lineage
        ) as edition:
            stage.write(edition, self, upstream_editions)
        return edition

    def _fingerprint(self, table: str) -> str:
        if table not in self._fingerprints:
            if table == "payloads" and self.drop_folder:
                self._fingerprints[table] = tree_fingerprint(
                    self.spark, self.drop_folder
                )
            else:
                self._fingerprints[table] = table_fingerprint(
                    self.spark, self.data_dir, table
                )
        return self._fingerprints[table]

    def _earlier_editions(self, stage: Stage) -> dict[str, Edition]:
        editions = {
            upstream.name: self._edition_of(upstream) for upstream in stage.after
        }
        if editions and not any(editions.values()):
            raise MissingInputError(
                f"Stage {stage.name} has nothing to read in {self.output_dir}. Run stage {' or '.join(editions)} first."
            )
        return {name: edition for name, edition in editions.items() if edition}

    def _edition_of(self, stage: Stage) -> Edition | None:
        return get_current_edition(self.spark, f"{self.output_dir}/{stage.folder}")
