"""Output locations for models, run records and tables, which must outlive the shared scratch directory."""

from __future__ import annotations

import datetime
import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

OUTPUT_DIR_KEY = "spark.shelfcast.outputDir"


def resolve_output_dir(
    spark: SparkSession, label: str, output_dir: str | None = None
) -> str:
    """Return `output_dir` if given, otherwise a new path under `spark.shelfcast.outputDir` (default: the warehouse)."""
    if output_dir:
        return output_dir
    root = (
        spark.conf.get(OUTPUT_DIR_KEY, None)
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shelfcast"
    )
    generated_dir = f"{root}/{label}-{datetime.datetime.now(datetime.UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    log.warning(
        "No output folder was given. Results are kept in %s; pass that folder to continue from them",
        generated_dir,
    )
    return generated_dir
