"""Names for the loads of a stream's batches."""

from __future__ import annotations

import json

from logfold.sources.warehouse import Warehouse


def batch_load_id(warehouse: Warehouse, name: str, checkpoint: str, batch_id: int) -> str:
    """The same for each attempt at a batch, and another one for every other batch.

    Batch numbers start at 0 in each checkpoint, so the id also holds the one that Spark
    gave the streaming query and keeps in its checkpoint."""
    stored = warehouse.spark.read.text(f"{checkpoint}/metadata", wholetext=True).first()[0]
    return f"{name}-{json.loads(stored)['id']}-{batch_id:08d}"
