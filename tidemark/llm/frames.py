"""Small helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.store import checkpoint_root

_SLOT_BITS = 26


def held_out(doc_id: str, folds: int, remainder: int) -> Column:
    """Whether the CRC-32 of an ID's decimal text leaves ``remainder`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == remainder, F.lit(False))


def map_columns(df: DataFrame, keep: list[str], new: dict[str, str], compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``keep`` and the columns that ``compute`` makes of each Arrow batch of ``df``.

    ``new`` maps their names to Spark types; a kept column of the same name is replaced.
    """
    taken = {name.lower() for name in new}
    keep = [c for c in keep if c.lower() not in taken]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(n, T._parse_datatype_string(t)) for n, t in new.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + compute(batch), names=schema.names)

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder of the shared checkpoint directory and read it back.

    Later stages then depend on files that all executors see, not on shuffle
    data that goes with a lost executor.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slot_bitmap(keys: DataFrame, key: Column) -> Broadcast:
    """A bit for each of 2**26 slots that the 64-bit hashes in ``key`` fall into: 8 MB, however many they are."""
    slot = F.shiftrightunsigned(key, 64 - _SLOT_BITS) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((1 << (_SLOT_BITS - 15), 1 << 12), np.uint8)
    for part, held in zip(*parts.toArrow().to_pydict().values(), strict=True):
        bits[part - 1] = np.frombuffer(held, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.ravel())


def in_slots(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash falls into a slot of the bitmap: true for all that made it, and for few others."""
    slots = (hashes.view(np.uint64) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    return (bitmap[slots >> 3] >> (slots & 7) & 1).astype(bool)


def texts_of(documents: DataFrame, ids: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``documents`` without most that ``ids`` doesn't name, so that a join need not move their texts."""
    bitmap, columns = slot_bitmap(ids, F.xxhash64(doc_id)), documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = in_slots(bitmap.value, batch.column("_hash").to_numpy())
            yield batch.filter(pa.array(named)).select(columns)

    return documents.withColumn("_hash", F.xxhash64(doc_id)).mapInArrow(run, documents.schema)
