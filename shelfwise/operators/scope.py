"""Select current catalog rows and the retailers that take part in a run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import maybe_broadcast


def scope_catalog(catalog: DataFrame, retailer_id=None, dataset_id=None) -> DataFrame:
    """Restrict to one retailer (an id or a list of ids) and optionally one dataset.

    Literal filters reach the Parquet scan as pushed filters.
    """
    out = catalog
    if retailer_id is not None:
        ids = list(retailer_id) if isinstance(retailer_id, Iterable) else [retailer_id]
        out = out.filter(F.col("retailer_id").isin(*ids))
    if dataset_id is not None:
        out = out.filter(F.col("dataset_id") == F.lit(dataset_id))
    return out


def cutoff_lists(expirations: DataFrame) -> DataFrame:
    """One row per dataset with the list of its non-NULL cutoffs (repeats kept)."""
    return (expirations.filter(F.col("cutoff_time").isNotNull())
            .groupBy("dataset_id").agg(F.collect_list("cutoff_time").alias("_cutoffs")))


def live_info_counts(datasets: DataFrame) -> DataFrame:
    """One row per dataset with its number of unarchived info rows."""
    return (datasets.filter(F.col("archive_time").isNull())
            .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_live")))


def current_catalog(catalog: DataFrame, expirations: DataFrame, datasets: DataFrame) -> DataFrame:
    """Catalog rows at or after their dataset's cutoff, in unarchived datasets.

    Every version at or after the cutoff stays (this is not newest-per-product).
    A dataset without a cutoff or info row vanishes.  Each catalog row meets
    one row per dataset from each configuration table (its cutoff list and
    its live info count), so both sides are single-table aggregates whose
    size is bounded by their table and which are broadcast when that bound
    allows; the row then repeats once per passing cutoff and live info row,
    and gains `cutoff_time`.
    """
    joined = (catalog.join(maybe_broadcast(cutoff_lists(expirations)), "dataset_id", "inner")
              .join(maybe_broadcast(live_info_counts(datasets)), "dataset_id", "inner"))
    passing = F.filter(F.col("_cutoffs"), lambda c: c <= F.col("update_time"))
    repeated = F.flatten(F.transform(passing, lambda c: F.array_repeat(c, F.col("_live").cast("int"))))
    return joined.select(*catalog.columns, F.explode(repeated).alias("cutoff_time"))


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Account rows with archived exactly false (NULL is not false)."""
    return accounts.filter(F.col("archived") == F.lit(False))


def active_retailers(accounts: DataFrame) -> DataFrame:
    """Distinct (retailer_id, retailer_name) of unarchived accounts."""
    return active_accounts(accounts).select("retailer_id", "retailer_name").distinct()


def anchor_retailer_names(accounts: DataFrame) -> DataFrame:
    """One name per retailer: the smallest unarchived name, NULL only if no other."""
    return (active_accounts(accounts).groupBy("retailer_id")
            .agg(F.min("retailer_name").alias("retailer_name")))


def active_catalog(current: DataFrame, retailers: DataFrame) -> DataFrame:
    """Current rows once per active name of their retailer (rows may multiply)."""
    return current.join(maybe_broadcast(retailers), "retailer_id", "inner")


def with_active_retailer(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows whose retailer has at least one active account row (no multiplying)."""
    ids = active_accounts(accounts).select("retailer_id").distinct()
    return df.join(maybe_broadcast(ids), "retailer_id", "left_semi")


def attach_retailer_name(df: DataFrame, retailers: DataFrame) -> DataFrame:
    """Add `retailer_name`; rows of retailers missing from `retailers` drop out.

    With `anchor_retailer_names` as `retailers` each row keeps one name; with
    `active_retailers` a retailer with two active names repeats its rows.
    """
    return df.join(maybe_broadcast(retailers.select("retailer_id", "retailer_name")),
                   "retailer_id", "inner")
