import pytest

from ridgemill import settings


@pytest.fixture
def without_broadcasts(configure) -> None:
    """Force every join to use its fallback for tables that are too large to broadcast."""
    configure(settings.BROADCAST_BYTES.key, 64)
    configure(settings.SMALL_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def sample_docs(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")
