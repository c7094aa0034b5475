"""IVF-style partitioning of a vector space into regions for approximate nearest-neighbour search."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.llm.arrays import RaggedArray
from coterie.llm.frames import Columns, top_n_per_group, map_batches, make_struct_udf
from coterie.llm.vectors import normalize_vectors, unpack_vectors

# Training sample size: vectors per centroid, and a cap on the total number of vector components.
SAMPLE_PER_REGION = 32
SAMPLE_COMPONENTS = 1 << 22
MAX_REGIONS = 1024
N_REFINEMENTS = 8

# Number of sample queries answered by brute force to calibrate how many candidates a query must scan.
N_PROBES = 256


@dataclass(frozen=True)
class Regions:
    """Assigns each vector to the nearest unit centroid in ``centres``, or to region 0 if its dimension differs."""

    centres: np.ndarray

    @classmethod
    def fit(cls, vectors_df: DataFrame, width: int, n_regions: int) -> Self:
        """Fit spherical k-means on a bounded sample of the distinct packed vectors of dimension ``width``."""
        n_regions = min(
            n_regions, MAX_REGIONS, SAMPLE_COMPONENTS // (SAMPLE_PER_REGION * width)
        )
        if n_regions < 2:
            return cls(np.zeros((1, width)))
        sample = normalize_vectors(
            _sample(vectors_df, width, SAMPLE_PER_REGION * n_regions)
        )
        centroids = sample[:n_regions]
        for _ in range(N_REFINEMENTS):
            # Give the previous centroid a small weight so that an empty cluster keeps its position.
            sums = centroids / np.pi
            for chunk in np.array_split(sample, SAMPLE_PER_REGION):
                np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
            centroids = normalize_vectors(sums)
        return cls(centroids)

    def home(self, spark: SparkSession) -> Column:
        """Return the region assigned to each row's packed vector."""
        return self.nearest(spark, np.ones(len(self.centres)), reach=1)[0]

    def nearest(
        self, spark: SparkSession, region_sizes: np.ndarray, reach: int
    ) -> Column:
        """Select the regions nearest to each row's packed vector until their total size is at least ``reach``."""
        broadcast_regions = spark.sparkContext.broadcast(self)

        def select_regions(vectors: pa.Array, widths: pa.Array) -> Columns:
            batch = pa.record_batch({"width": widths, "vector": vectors})
            width_matches = widths.to_numpy() == broadcast_regions.value.width
            selected = np.zeros((len(batch), len(region_sizes)), bool)
            selected[:, 0] = True
            if width_matches.any():
                selected[width_matches] = (
                    broadcast_regions.value.passed(
                        unpack_vectors(batch.filter(width_matches)), region_sizes
                    )
                    < reach
                )
            return {
                "regions": RaggedArray.of_sizes(
                    np.nonzero(selected)[1], selected.sum(axis=1)
                ).to_lists()
            }

        return make_struct_udf(spark, select_regions, "regions ARRAY<BIGINT>")(
            "vector", "width"
        )["regions"]

    def needed_reach(
        self,
        nodes_df: DataFrame,
        queries_df: DataFrame,
        region_sizes: np.ndarray,
        k: int,
        target_recall: float,
    ) -> int:
        """Estimate the ``reach`` at which a sample of queries achieves ``target_recall`` of its exact top ``k`` nodes."""
        if len(region_sizes) == 1 or not len(
            query_sample := _sample(queries_df, self.width, N_PROBES)
        ):
            return int(region_sizes.sum()) + 1
        broadcast_sample = nodes_df.sparkSession.sparkContext.broadcast(
            (normalize_vectors(query_sample), self.passed(query_sample, region_sizes))
        )

        def find_batch_top_k(batch: pa.RecordBatch):
            unit_queries, n_scanned = broadcast_sample.value
            scores = unit_queries @ unpack_vectors(batch).T
            top_k = np.argpartition(-scores, min(k, len(batch)) - 1)[:, :k]
            query_ids = np.indices(top_k.shape)[0].ravel()
            top_k = top_k.ravel()
            yield {
                "scout": query_ids,
                "score": scores[query_ids, top_k],
                "passed": n_scanned[query_ids, batch["region"].to_numpy()[top_k]],
            }

        same_width_df = nodes_df.where(f"width = {self.width}").select(
            "width", "region", "vector"
        )
        candidates_df = map_batches(
            same_width_df, find_batch_top_k, "scout BIGINT, score DOUBLE, passed BIGINT"
        )
        nearest_df = top_n_per_group(candidates_df, "scout", "score DESC, passed", k)
        return max(
            k, 1 + int(nearest_df.agg(F.percentile("passed", target_recall)).first()[0])
        )

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def passed(self, vectors: np.ndarray, region_sizes: np.ndarray) -> np.ndarray:
        """Return, for each vector and region, the total size of all regions closer to that vector."""
        order = np.argsort(-normalize_vectors(vectors) @ self.centres.T, kind="stable")
        cumulative_sizes = np.empty(order.shape, np.int64)
        np.put_along_axis(
            cumulative_sizes,
            order,
            region_sizes[order].cumsum(axis=1) - region_sizes[order],
            axis=1,
        )
        return cumulative_sizes


def _sample(vectors_df: DataFrame, width: int, n_vectors: int) -> np.ndarray:
    """Sample the vectors with the smallest digests, so the result does not depend on row order."""
    sample_df = (
        vectors_df.where(f"width = {width}")
        .select("digest", "width", "vector")
        .orderBy("digest")
        .limit(n_vectors)
    )
    batches = sample_df.toArrow().combine_chunks().to_batches()
    return (
        unpack_vectors(batches[0]) if any(map(len, batches)) else np.zeros((0, width))
    )
