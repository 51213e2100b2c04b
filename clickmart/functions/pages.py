"""Page predicates and the per-user event order used by purchase attribution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order confirmation page marks a purchase; product pages start with this prefix.
PURCHASE_PATH = "/confirmation"
PRODUCT_PREFIX = "/product_"


def purchase_condition(path: Column | str = "page_url_path", marker: str = PURCHASE_PATH) -> Column:
    """Filter condition for purchases: the path is exactly the confirmation page.

    A plain equality, so that Parquet scans can apply it; a null path yields null, which a filter
    drops.
    """
    value = F.col(path) if isinstance(path, str) else path
    return value == F.lit(marker)


def product_condition(path: Column | str = "page_url_path", prefix: str = PRODUCT_PREFIX) -> Column:
    """Filter condition for product views: the path starts with the prefix (case-sensitive, so
    '/products' is not one). A plain prefix test, which Parquet scans can apply."""
    value = F.col(path) if isinstance(path, str) else path
    return value.startswith(prefix)


def is_purchase(path: Column | str = "page_url_path", marker: str = PURCHASE_PATH) -> Column:
    """True when the page path is exactly the confirmation page; null paths are not purchases."""
    return F.coalesce(purchase_condition(path, marker), F.lit(False))


def is_product_view(
    path: Column | str = "page_url_path", prefix: str = PRODUCT_PREFIX
) -> Column:
    """True when the path starts with the product prefix; null paths are not product views."""
    return F.coalesce(product_condition(path, prefix), F.lit(False))


def event_order_key(
    timestamp: Column | str = "event_timestamp",
    purchase: Column | str = "is_purchase",
    event_id: Column | str = "event_id",
) -> Column:
    """A comparable struct giving a user's event order.

    Events are ordered by the raw timestamp text (code point order, nulls last), then a non-purchase
    before a purchase, then event_id (nulls last). Struct comparison in Spark follows field order, so
    the null flags come first to put nulls last.
    """
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    flag = F.col(purchase) if isinstance(purchase, str) else purchase
    eid = F.col(event_id) if isinstance(event_id, str) else event_id
    return F.struct(
        ts.isNull().alias("ts_missing"),
        F.coalesce(ts, F.lit("")).alias("ts"),
        flag.cast("int").alias("purchase"),
        eid.isNull().alias("id_missing"),
        F.coalesce(eid, F.lit("")).alias("id"),
    )
