"""Mirror unvalidated extracts into star schema tables, for querying raw data in SQL."""

import hashlib
from functools import partial

from tillhouse.functions.times import DateRange, date_id, month_id, time_of_day
from tillhouse.run import Run
from tillhouse.schemas import warehouse as star
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Dataset
from tillhouse.warehouse.calendar import load_calendar
from tillhouse.warehouse.catalog import Catalog

_DIMENSIONS = {
    "customers": star.DIM_CUSTOMER,
    "products": star.DIM_PRODUCT,
    "locations": star.DIM_LOCATION,
}
_FACTS = {
    "transactions": star.FACT_TRANSACTION,
    "transaction_items": star.FACT_TRANSACTION_ITEM,
}


def mirror_extracts(run: Run, dataset: Dataset, calendar: DateRange) -> Catalog:
    """Write each entity's distinct rows with their source ids, and register the tables.

    The mirror uses its own directory and databases, so it cannot be mistaken for the warehouse.
    """
    run = run.within(f"mirror/batch-{run.batch_id}")
    time_columns = {
        "date_id": date_id("created_at"),
        "transaction_time": time_of_day("created_at"),
        "month": month_id("created_at"),
    }

    def load_entity(entity: str) -> None:
        if entity in _DIMENSIONS:
            run.table(_DIMENSIONS[entity]).replace(dataset[entity], run.batch_id)
        else:
            df = (
                dataset[entity]
                .distinct()
                .withColumns(time_columns)
                .hint("rebalance", "month")
            )
            run.table(_FACTS[entity]).append(df, run.batch_id)

    run_concurrently(
        run.spark,
        lambda: load_calendar(run, calendar),
        *(partial(load_entity, entity) for entity in dataset),
    )
    database = f"mirror_{hashlib.sha256(run.root.encode()).hexdigest()[:12]}"
    catalog = Catalog(run, star=database, staging=f"{database}_staging")
    catalog.declare()
    return catalog
