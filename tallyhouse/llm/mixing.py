"""Mix sources to target weights by Poisson resampling of their documents."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, struct

from tallyhouse.functions.expressions import case, literal, named_columns
from tallyhouse.llm.steps import (
    broadcast_if_small,
    number_duplicates,
    prepare_workers,
    read_corpus,
    repeat_rows,
    sort_by_hash,
    store,
)

# A document's contribution to its source's size: its UTF-8 length plus one byte for the end-of-document marker.
DOCUMENT_BYTES = "coalesce(octet_length(string(text)), 0) + 1"

_SOURCE_KEY = "xxhash64(string(source))"


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = DOCUMENT_BYTES,
) -> DataFrame:
    """Return each ``source`` with its ``size``, target ``share`` of the mixture and required mean sampling ``rate``.

    The mixture is ``epochs`` times the size of the corpus. Shares are ``weights`` normalized over the sources present
    in the data; unlisted sources get zero. Without weights, shares are proportional to ``size ** (1 / temperature)``,
    which upsamples small sources. Null is treated as a separate source, keyed by ``None`` in ``weights``. A source
    of size 0 gets a zero share.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    if weights is None:
        weight_expr = f"pow(size, {literal(1 / temperature)})"
    else:
        weight_expr = case(
            (
                (f"source <=> {literal(name)}", literal(float(w)))
                for name, w in weights.items()
            ),
            "0D",
        )
    sizes = docs.groupBy(*named_columns(source="string(source)")).agg(
        *named_columns(size=f"coalesce(sum(bigint({size})), 0)")
    )
    sources = store(sizes.selectExpr("*", f"if(size > 0, {weight_expr}, 0D) AS weight"))
    total_size, total_weight = sources.selectExpr(
        "double(sum(size))", "sum(weight)"
    ).first()
    share_expr = f"coalesce(try_divide(weight, {literal(total_weight)}), 0D)"
    rate_expr = f"coalesce(try_divide({share_expr} * {literal(total_size)} * {literal(float(epochs))}, size), 0D)"
    return sources.select(
        "source", "size", *named_columns(share=share_expr, rate=rate_expr)
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, annotate: bool = True
) -> DataFrame:
    """Resample and shuffle documents, drawing copy counts from a Poisson distribution with the source's ``rate``.

    Counts and order are derived from hashes of the seed, id, source and text, so they are deterministic across
    clusters and retries. The output is sorted by ``shuffle_key``. With ``annotate``, that key and the ``copy`` index
    are added, overwriting existing columns with those names. All other columns pass through unchanged.

    Documents with a null id, source or text, and empty or very long ones, are sampled normally. Duplicate rows are
    sampled independently. Sources without a rate are dropped. Empty input gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    annotation_cols = ["copy", "shuffle_key"] if annotate else []
    doc_hash_expr = f"xxhash64({seed}L, bigint(doc_id), string(source), string(text))"
    rows = number_duplicates(
        docs.drop(*annotation_cols).select(
            struct("*").alias("row"),
            "doc_id",
            *named_columns(source_key=_SOURCE_KEY, identity=doc_hash_expr),
        )
    )
    source_rates = store(
        rates.groupBy(*named_columns(source_key=_SOURCE_KEY)).agg(
            *named_columns(rate="double(max(rate))")
        )
    )
    max_rate = source_rates.agg(F.max("rate")).first()[0] or 0

    uniform = expr(f"shiftrightunsigned(xxhash64(identity, repeat), 11) / {2**53}D")
    copies = arrow_udf(_sample_poisson_counts, "bigint").asNondeterministic()(
        uniform, "rate"
    )
    sampled = rows.join(
        broadcast_if_small(source_rates.filter("rate > 0")), "source_key"
    ).withColumn("copies", copies)
    replicated = repeat_rows(sampled, max_rate).selectExpr(
        "row", "copy", "xxhash64(identity, repeat, copy) AS shuffle_key"
    )
    return sort_by_hash(replicated, "shuffle_key").select("row.*", *annotation_cols)


def poisson_quantiles(uniform: np.ndarray, mean: float) -> np.ndarray:
    """Invert the Poisson CDF: for each value in [0, 1), return the smallest count whose CDF exceeds it.

    Probabilities are computed in log space over a window around the mean to avoid underflow for large means. The
    probability mass outside that window is below the resolution of a 53-bit uniform sample.
    """
    half_width = 10 * math.sqrt(mean) + 20
    counts = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
    )
    log_weights = np.concatenate([[0], np.cumsum(math.log(mean) - np.log(counts[1:]))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], uniform, side="right")]


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle the corpus so that each source has its target share of the bytes.

    By default, a source's share is proportional to the square root of its size.
    """
    docs = read_corpus(spark, data_dir)
    return mix_sources(
        docs, compute_sampling_rates(docs, weights, temperature, epochs), seed
    )


def _sample_poisson_counts(uniform: pa.Array, means: pa.Array) -> pa.Array:
    uniform = uniform.to_numpy()
    means = means.to_numpy()
    counts = np.empty(len(means), np.int64)
    order = np.argsort(means)
    for indices in np.split(order, np.flatnonzero(np.diff(means[order])) + 1):
        counts[indices] = poisson_quantiles(uniform[indices], means[indices[0]])
    return pa.array(counts)
