"""Export a full dataset as a snapshot with a single timestamp."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame

from tillhouse.formats import get_format_options
from tillhouse.session import map_concurrently
from tillhouse.sinks.files import write_if_absent


def write_snapshot(
    dataset: Mapping[str, DataFrame],
    output_dir: str,
    source: str,
    timestamp: datetime,
    formats: Iterable[str] = ("csv",),
    compression: str = "none",
) -> dict[tuple[str, str], str]:
    """Write each entity in each format as ``SOURCE_ENTITY_yyyyMMdd_HHmmss.FORMAT``.

    Returns the paths keyed by entity and format. Formats are validated before anything is written.
    ``compression`` is the codec for the part files of CSV and JSON outputs.
    """
    paths = {
        (
            entity,
            file_format,
        ): f"{output_dir}/{source}_{entity}_{timestamp:%Y%m%d_%H%M%S}.{file_format}"
        for entity, file_format in product(dataset, formats)
    }
    for _, file_format in paths:
        get_format_options(file_format)

    def export_entity(output_key: tuple[str, str]) -> None:
        entity, file_format = output_key
        write_if_absent(
            dataset[entity], paths[output_key], file_format, compression=compression
        )

    map_concurrently(next(iter(dataset.values())).sparkSession, export_entity, paths)
    return paths
