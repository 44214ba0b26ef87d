"""Configuration of the health-records landing deployment: the key columns of
each dataset, its quality rules and the file dialects its sources use."""

from tidemark.config.health_records import (
    DATASET_KEYS,
    DATASET_RULES,
    DATASET_SKIP_ROWS,
    dataset_specs,
)

__all__ = ["DATASET_KEYS", "DATASET_RULES", "DATASET_SKIP_ROWS", "dataset_specs"]
