"""Load uploaded CSV files into their staging tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.operators.uploads import (
    UPLOAD_KINDS,
    rejected_records,
    split_records,
    staged_records,
)
from kickcast.parallelism import run_concurrently
from kickcast.scratch import materialize_measured
from kickcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_uploads(files: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the four staging tables, quarantine bad records, and return row counts by table."""
    valid_count_exprs = {
        name: F.count_if(
            (F.col("file_name") == kind.file_name) & F.col("problem").isNull()
        )
        for name, kind in UPLOAD_KINDS.items()
    }
    records, counts = materialize_measured(split_records(files), **valid_count_exprs)
    run_concurrently(
        warehouse.spark,
        *[
            partial(warehouse.table(name).replace, staged_records(records, name))
            for name in counts
        ],
        partial(warehouse.quarantine("uploads").replace, rejected_records(records)),
    )
    for name, row_count in counts.items():
        log.info("Loaded %d rows into %s", row_count, name)
    return counts
