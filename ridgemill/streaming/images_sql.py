"""DuckDB SQL equivalents of the image streaming jobs' final results."""

from ridgemill.plans.intake_sql import SIDECARS_CTE
from ridgemill.plans.upserts_sql import UPSERT_IMAGE_CELLS

STREAM_LOAD_IMAGES = (
    f"WITH {SIDECARS_CTE} SELECT * EXCLUDE (sidecar_path) FROM complete"
)

STREAM_IMAGE_UPSERTS = UPSERT_IMAGE_CELLS
