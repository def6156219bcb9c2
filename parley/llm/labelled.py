"""A bounded sample of labelled documents to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents a model is trained on at most.
SAMPLE = 3000

#: Rows whose id has this remainder are never trained on, so that accuracy can be measured on them.
HELD_OUT = "crc32(cast({id} as string)) % 5 = 0"


def sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> DataFrame:
    """(id, text, label) of up to `limit` documents, chosen evenly by a hash of their ids.

    `docs` has id and text, `labels` id and label. Null labels are left out.
    """
    chosen = labels.where("id is not null and label is not null").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(limit)
    return docs.join(F.broadcast(chosen), "id").select("id", "text", "label")
