"""Face-embedding checks and distances, as Spark higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import as_column

# Length of the face embeddings the recognition model produces.
EMBEDDING_DIM = 128


def valid_embedding(col: Column | str, dim: int = EMBEDDING_DIM) -> Column:
    """True when the embedding is non-NULL, has ``dim`` values and holds no NULL."""
    c = as_column(col)
    return (
        c.isNotNull()
        & (F.size(c) == dim)
        & ~F.exists(c, lambda x: x.isNull())
    )


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance of two equal-length float arrays, computed in double."""
    diff2 = F.zip_with(
        as_column(a),
        as_column(b),
        lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")),
    )
    return F.sqrt(F.aggregate(diff2, F.lit(0.0).cast("double"), lambda acc, v: acc + v))
