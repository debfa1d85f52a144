"""PCA whitening of embeddings, processing each distinct vector only once.

Crawled corpora contain duplicate documents and hence duplicate embeddings, so vectors are deduplicated first. The
fit weights each distinct vector either by its count or uniformly; the latter stops boilerplate from dominating the
leading components. Each distinct vector is then whitened once, and the result is joined back to the input rows.

The covariance is a sum of matrix products over centred vectors, so a large common offset causes no precision loss.
Only one value per dimension or pair of dimensions is collected to the driver.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from evalframe.functions import ColumnOrName
from evalframe.llm import vectors
from evalframe.llm.planning import salted_join, unused_column_names
from evalframe.llm.ragged import Ragged
from evalframe.sources.folders import read_text, write_text
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store

_WHITENER_FILE = "whitener.json"


class Moments(NamedTuple):
    """Moments of vectors with total weight ``n``. Integer ``sums`` are exact. The covariance is divided by ``n``."""

    n: int
    sums: list[int] | list[float]
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitener:
    """A fitted model. The columns of ``components`` are unit covariance eigenvectors, by descending eigenvalue."""

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(cls, moments: Moments, n_components: int | None = None) -> "Whitener":
        """Fit PCA, dropping components whose variance is rounding noise. Each one's dominant entry is made positive."""
        eigenvalues, components = np.linalg.eigh(moments.covariance)
        tolerance = len(eigenvalues) * np.finfo(np.float64).eps
        noise_floor = (
            tolerance * eigenvalues.max(initial=0)
            + (tolerance * np.linalg.norm(moments.mean)) ** 2
        )
        top_indices = np.flatnonzero(eigenvalues > noise_floor)[::-1][:n_components]
        signs = [np.sign(max(components[:, i], key=abs)) for i in top_indices]
        return cls(
            moments, eigenvalues[top_indices], components[:, top_indices] * signs
        )

    @classmethod
    def load(cls, store: Store) -> "Whitener":
        """Load the latest model from a store, bit-identical to the one saved."""
        saved = json.loads(
            read_text(store.spark, f"{store.latest().path}/{_WHITENER_FILE}")
        )
        n_dims = len(saved["mean"])
        n_components = len(saved["eigenvalues"])
        covariance = np.reshape(saved["covariance"], (n_dims, n_dims))
        stats = Moments(saved["n"], saved["sums"], np.array(saved["mean"]), covariance)
        return cls(
            stats,
            np.array(saved["eigenvalues"]),
            np.reshape(saved["components"], (n_dims, n_components)),
        )

    def save(self, store: Store) -> None:
        """Commit the model as JSON. Queries and new rows must be whitened with the same model to be comparable."""
        fields = {
            **self.moments._asdict(),
            "eigenvalues": self.eigenvalues,
            "components": self.components,
        }
        with store.commit("whitener") as commit:
            write_text(
                store.spark,
                f"{commit.path}/{_WHITENER_FILE}",
                json.dumps(fields, default=np.ndarray.tolist),
            )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.moments.covariance)

    def project(self, vector_col: str = "embedding") -> Column:
        """Whiten a column of finite vectors, which need not come from the training data."""
        mean = self.moments.mean
        projection = self.components / np.sqrt(self.eigenvalues)

        @F.arrow_udf("array<double>")
        def whiten(embeddings: pa.Array) -> pa.Array:
            projected = (vectors.to_matrix(embeddings, len(mean)) - mean) @ projection
            return Ragged.of_lengths(
                projected.ravel(), np.full(len(projected), projection.shape[1])
            ).to_lists()

        return whiten(vector_col)


class Whitening:
    """Fits a ``whitener`` on a DataFrame's ``embedding`` column and applies it to the same rows.

    If ``count_copies`` is set, the fit counts every row; otherwise it counts each distinct vector once. At most
    ``n_components`` components are kept and zero-variance directions are dropped, so an empty table or one of identical
    vectors has no components. Repeated eigenvalues get an arbitrary orthonormal basis, shared by all rows.

    Vectors that are null or have a null, NaN or infinite entry are dropped. Shorter vectors are zero-padded.
    Duplicates are identified by ``embedding`` alone, so fully duplicated rows count like any other copy.
    """

    def __init__(
        self, df: DataFrame, n_components: int | None = None, count_copies: bool = True
    ) -> None:
        if n_components is not None and n_components < 1:
            raise ValueError("n_components must be positive")
        self._rows = df.filter(vectors.is_finite("embedding"))
        self._weight = F.col("copies") if count_copies else F.lit(1)
        distinct = materialise(
            self._rows.groupBy("embedding").agg(F.count("*").alias("copies"))
        )
        self.whitener = Whitener.fit(
            moments(distinct, "embedding", self._weight), n_components
        )
        whitened = self.whitener.project().alias("whitened")
        self._whitened = materialise(
            distinct.select(_vector_digest().alias("digest"), "copies", whitened)
        )

    def rows(self, *columns: ColumnOrName) -> DataFrame:
        """Return the valid input rows with the given columns (default: all) and ``whitened`` added or replaced."""
        columns = columns or ("*",)
        [join_key] = unused_column_names(self._rows.select(*columns), "digest")
        keyed = self._rows.select(*columns, _vector_digest().alias(join_key)).drop(
            "whitened"
        )
        return salted_join(
            keyed, self._whitened.withColumnRenamed("digest", join_key), join_key
        ).drop(join_key)

    def identity_error(self) -> float:
        """Return the whitened covariance's maximum absolute deviation from the identity, using the fit's weights."""
        covariance = moments(self._whitened, "whitened", self._weight).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def moments(df: DataFrame, vector_col: str, weight: Column) -> Moments:
    """Compute the weighted moments of finite vectors in two passes: the sums, then the centred scatter matrix."""
    weighted = df.select(F.col(vector_col).alias("vector"), weight.alias("weight"))
    n, sums = _weighted_sums(weighted)
    n_dims = len(sums)
    mean = np.array([total / n for total in sums])

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((n_dims, n_dims))
        for batch in batches:
            centred = vectors.to_matrix(batch["vector"], n_dims) - mean
            scatter += (centred.T * batch["weight"].to_numpy()) @ centred
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "product": scatter.flat[flat_indices]}
        )

    products = weighted.mapInArrow(compute_scatter, "cell bigint, product double")
    totals = products.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    upper = np.zeros((n_dims, n_dims))
    upper.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy() / n
    return Moments(n, sums, mean, upper + np.triu(upper, 1).T)


def _weighted_sums(weighted: DataFrame) -> tuple[int, list]:
    is_integral = isinstance(
        weighted.schema["vector"].dataType.elementType, IntegralType
    )
    python_type, sql_type = (
        (int, "decimal(19, 0)") if is_integral else (float, "double")
    )
    # Prepend 1 to each vector so the same aggregation also computes the total weight.
    entries = weighted.select(
        "weight", F.posexplode(F.array_prepend("vector", 1)).alias("place", "entry")
    )
    totals = (
        entries.groupBy("place")
        .agg(F.sum(F.col("entry").cast(sql_type) * F.col("weight")))
        .collect()
    )
    n, *sums = [python_type(total) for _, total in sorted(totals)] or [0]
    return int(n), sums


def _vector_digest() -> Column:
    """Hash the embedding to a 128-bit join key, to avoid shuffling the full vector again."""
    return F.array(*[F.xxhash64(F.lit(seed), "embedding") for seed in range(2)])
