"""Composable, order-sensitive fingerprints of sequences.

A fingerprint is an affine map ``x -> scale * x + shift`` modulo a prime, packed into 32 bytes. Composition
is associative but not commutative, so the fingerprint of a concatenation is the product of its parts'
fingerprints, regardless of how it is split. Any 32 random bytes can represent a single item.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.storage.scratch import save

_HALF_BYTES = 16

# Fingerprint of the empty sequence (the identity map).
EMPTY_FINGERPRINT = (1).to_bytes(_HALF_BYTES) + bytes(_HALF_BYTES)


@dataclass(frozen=True)
class FingerprintConfig:
    """The modulus (``prime``) and the maximum number of factors a task multiplies sequentially (``page``)."""

    prime: int = 2**127 - 1
    page: int = 1024

    def __post_init__(self) -> None:
        if self.page < 2 or not 1 < self.prime < 256**_HALF_BYTES:
            raise ValueError(
                "a page must hold two items, and the prime must fit 128 bits"
            )

    def product(self, left: bytes, right: bytes) -> bytes:
        """Combine the fingerprints of two sequences into the fingerprint of their concatenation."""
        scale = int.from_bytes(left[:_HALF_BYTES])
        shift = int.from_bytes(left[_HALF_BYTES:])
        factor = int.from_bytes(right[:_HALF_BYTES])
        offset = int.from_bytes(right[_HALF_BYTES:])
        return (scale * factor % self.prime).to_bytes(_HALF_BYTES) + (
            (shift * factor + offset) % self.prime
        ).to_bytes(_HALF_BYTES)


def extend_fingerprint(prefix_col: str, config: FingerprintConfig) -> dict[str, Column]:
    """Return expressions for ``before`` and ``product``, left-multiplied by the fingerprint in ``prefix_col``."""

    @F.arrow_udf("BINARY")
    def multiply(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(config.product, left.to_pylist(), right.to_pylist()), pa.binary()
        )

    return {
        name: multiply(F.coalesce(prefix_col, F.lit(EMPTY_FINGERPRINT)), name)
        for name in ("before", "product")
    }


def with_running_products(
    df: DataFrame, group_cols: Sequence[str], max_steps: int, config: FingerprintConfig
) -> DataFrame:
    """Replace ``factor`` with its inclusive (``product``) and exclusive (``before``) running products per group.

    ``step`` numbers each group's rows from 1 to at most ``max_steps``. Each page is scanned independently,
    then combined with the running product of the preceding pages, which is computed recursively.
    """
    keep_cols = df.drop("factor").columns

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = EMPTY_FINGERPRINT
        for batch in filter(len, batches):
            prefixes, products = [], []
            for step, factor in zip(
                batch["step"].to_pylist(), batch["factor"].to_pylist()
            ):
                prefixes.append(EMPTY_FINGERPRINT if step % config.page == 1 else acc)
                products.append(acc := config.product(prefixes[-1], factor))
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, prefixes, products],
                [*keep_cols, "before", "product"],
            )

    page = F.expr(f"(step - 1) div {config.page}")
    schema = df.selectExpr(
        *keep_cols, "factor AS before", "factor AS product"
    ).schema.toNullable()
    scanned_df = save(
        df.repartition(*group_cols, page)
        .sortWithinPartitions(*group_cols, "step")
        .mapInArrow(scan_partition, schema)
    )
    if max_steps <= config.page:
        return scanned_df
    full_pages_df = scanned_df.filter(f"step % {config.page} = 0").selectExpr(
        *group_cols, f"step div {config.page} AS step", "product AS factor"
    )
    page_products_df = with_running_products(
        full_pages_df, group_cols, max_steps // config.page, config
    )
    page_prefixes_df = page_products_df.selectExpr(
        *group_cols, "step AS page", "product AS start"
    )
    joined_df = scanned_df.withColumn("page", page).join(
        page_prefixes_df, [*group_cols, "page"], "left"
    )
    return save(
        joined_df.withColumns(extend_fingerprint("start", config)).select(
            *scanned_df.columns
        )
    )
