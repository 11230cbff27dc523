"""Run all configured source connectors and record their results in the run log."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillhouse.operators.frames import with_labels, empty_dataframe, union_batches
from tillhouse.run import Run
from tillhouse.schemas.declare import TIMESTAMP, Field, Table
from tillhouse.session import map_concurrently

log = logging.getLogger(__name__)

RUN_LOG = Table(
    "acquisition_log",
    (
        Field("connector_type"),
        Field("source_name"),
        Field("extraction_date", TIMESTAMP),
        Field("batch_id"),
        Field("input_count", "bigint"),
        Field("status"),
        Field("record_count", "bigint"),
    ),
)

type Connector = Callable[[], DataFrame]


def run_connectors(
    run: Run, connectors: Mapping[tuple[str, str], Connector]
) -> DataFrame:
    """Run the connectors, keyed by type and name, and return this run's log entries.

    Each connector saves its records and returns source metadata. Corrupt inputs are reported only
    in that metadata. If a connector raises, the others still finish and are logged before the
    error propagates. Retrying the run skips connectors that are already logged.
    """
    run_log = run.table(RUN_LOG)

    def run_connector(key: tuple[str, str]) -> DataFrame:
        connector_type, source_name = key
        entry_id = f"{run.batch_id}-{connector_type}-{source_name}"
        if run_log.holds(entry_id):
            log.info("Source %s is already logged for this run.", source_name)
        else:
            run_log.append(
                with_labels(connectors[key](), connector_type=connector_type), entry_id
            )
        return run_log.read(entry_id)

    entry_dfs = map_concurrently(run.spark, run_connector, connectors)
    return union_batches([empty_dataframe(run.spark, RUN_LOG.ddl), *entry_dfs])
