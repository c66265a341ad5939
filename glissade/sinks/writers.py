"""Writers of the published products.

Every writer partitions its output by product name and lets many tasks write
into one product folder.  Ordered text products (CSV, EVL) are range
partitioned on (product, time) so that the part files of a product, read in
name order, are in time order; no product is funnelled through one task.
Reruns replace only the products they touch (dynamic partition overwrite).
Ranges are as many as the session's shuffle partitions, which adaptive execution
joins up when the data is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT = "product"


def write_parquet_products(df: DataFrame, out: str, product: F.Column, order: str = "time") -> None:
    """Parquet products partitioned by ``product``, rows sorted by ``order`` within each file."""
    x = df.withColumn(PRODUCT, product)
    x = x.sortWithinPartitions(PRODUCT, order)
    x.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PRODUCT).parquet(out)


def write_ordered_csv(
    df: DataFrame,
    out: str,
    product: F.Column | dict[str, F.Column],
    columns: list[str],
    order: str | list[str] = "time",
) -> None:
    """CSV products with a header, in ``order`` within each product across its part files.

    ``product`` is a product's name, or its folder levels by name.
    """
    order = [order] if isinstance(order, str) else list(order)
    levels = product if isinstance(product, dict) else {PRODUCT: product}
    x = df.withColumns(levels)
    x = x.repartitionByRange(*levels, *order).sortWithinPartitions(*levels, *order)
    (
        x.select(*levels, *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(*levels)
        .csv(out)
    )


def write_ordered_text(df: DataFrame, out: str) -> None:
    """Text products from (product, section, time, line) rows, ordered by (section, time)."""
    x = df.repartitionByRange(PRODUCT, "section", "time").sortWithinPartitions(PRODUCT, "section", "time")
    x = x.select(PRODUCT, "line").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    x.partitionBy(PRODUCT).text(out)
