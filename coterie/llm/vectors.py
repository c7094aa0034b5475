"""Serialize embeddings to binary, which Spark shuffles and compares much faster than arrays."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.llm.arrays import RaggedArray, utf8_bytes
from coterie.llm.frames import configure_workers, with_struct_fields


def pack_vectors(df: DataFrame) -> DataFrame:
    """Replace ``embedding`` with its dimension (``width``), its packed bytes (``vector``) and their hash (``digest``).

    ``vector`` and ``digest`` are null if the embedding is null, empty, all zeros or has a null or non-finite component.
    Components are stored as float32 when that is lossless, and as float64 otherwise.
    """
    configure_workers(df.sparkSession)
    pack_udf = F.arrow_udf(_pack_embeddings, "width INT, vector BINARY, digest BINARY")
    return with_struct_fields(
        df, pack_udf(F.col("embedding").cast("array<double>"))
    ).drop("embedding")


def unpack_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Decode a non-empty batch of ``(width, vector)`` rows of equal width into a float64 matrix."""
    width = batch["width"][0].as_py()
    byte_lengths = utf8_bytes(batch["vector"]).sizes
    matrix = np.empty((len(batch), width))
    for dtype in np.dtype(np.float32), np.dtype(np.float64):
        has_dtype = byte_lengths == width * dtype.itemsize
        matrix[has_dtype] = (
            utf8_bytes(batch["vector"].filter(has_dtype))
            .values.view(dtype)
            .reshape(-1, width)
        )
    return matrix


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast to float32 if every value is exactly representable; otherwise return the input unchanged."""
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    return downcast if (downcast == values).all() else values


def _pack_embeddings(embeddings):
    ragged = RaggedArray.of_lists(embeddings)
    widths = ragged.sizes
    vectors = [None] * len(embeddings)
    for width in np.unique(widths[widths > 0]):
        row_indices = np.flatnonzero(widths == width)
        matrix = ragged.values[ragged.offsets[row_indices, None] + np.arange(width)]
        with np.errstate(over="ignore"):
            downcast = matrix.astype(np.float32)
        is_lossless = (downcast == matrix).all(axis=1)
        for i in np.flatnonzero(np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)):
            vectors[row_indices[i]] = (downcast if is_lossless[i] else matrix)[
                i
            ].tobytes()
    # Seed the hash with the width to distinguish two float32 components from one float64 with the same bytes.
    digests = [
        vector and xxhash.xxh3_128_digest(vector, int(width))
        for vector, width in zip(vectors, widths)
    ]
    columns = (
        pa.array(widths, pa.int32()),
        pa.array(vectors, pa.binary()),
        pa.array(digests, pa.binary()),
    )
    return pa.StructArray.from_arrays(columns, ["width", "vector", "digest"])
