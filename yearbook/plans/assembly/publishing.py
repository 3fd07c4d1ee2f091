"""Assembly and publishing of wide sources, shared by all panel-building jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from yearbook.limits import MAX_PLAIN_COLUMNS
from yearbook.operators.assembly import assemble_panel, assemble_sparse_panel
from yearbook.operators.profile import sparse_entity_summaries
from yearbook.operators.sparse import SparsePanel
from yearbook.sinks.bundle import SUMMARIES_TABLE, publish_panel
from yearbook.sinks.sparse_bundle import publish_sparse_panel
from yearbook.sinks.sql_script import ScriptFormat
from yearbook.standards import PanelConfig
from yearbook.storage.editions import EditionWriter


def assemble_and_publish(
    edition: EditionWriter,
    sources: Mapping[str, DataFrame | SparsePanel],
    config: PanelConfig,
    descriptions: DataFrame | None,
    script_format: ScriptFormat,
    summaries: bool = False,
    unique_keys: bool = False,
) -> None:
    """Merge the sources and publish all columns. Very wide inputs are converted to sparse rows during the scan."""
    dense_sources = {
        dataset: source
        for dataset, source in sources.items()
        if isinstance(source, DataFrame)
    }
    if (
        len(dense_sources) == len(sources)
        and sum(len(df.columns) for df in dense_sources.values()) <= MAX_PLAIN_COLUMNS
    ):
        publish_panel(
            edition,
            assemble_panel(dense_sources, config, unique_keys),
            descriptions,
            script_format,
            summaries,
        )
        return
    sparse_sources = {
        **sources,
        **{
            dataset: SparsePanel.from_table(df) for dataset, df in dense_sources.items()
        },
    }
    published_panel = publish_sparse_panel(
        edition,
        assemble_sparse_panel(sparse_sources, config),
        descriptions,
        script_format,
    )
    if summaries:
        edition.write(SUMMARIES_TABLE, sparse_entity_summaries(published_panel), "json")
