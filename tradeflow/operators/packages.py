"""Questions that relate export items to package lines by declaration.

Items and package lines relate many-to-many through the declaration number:
every item of a declaration pairs with every package line of it, and the
daily weight-per-package ratio is defined over those pairs (weight counts
once per package line, packages once per item). Materialising the pairs
would multiply a declaration with hundreds of items by its package lines, so
both sides are first reduced per declaration and the ratio is rebuilt from
the reduced rows:

    sum over pairs of item_weight  = sum over declarations of W * p
    sum over pairs of package_count = sum over declarations of N * i

with W, i the item weight total and row count of a declaration's items on a
day, and N, p the package count total and row count of its package lines.
The join then sees one row per declaration (and item day) on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.calendar import as_date
from tradeflow.functions.numeric import nan_to_null


def item_side(facts: DataFrame) -> DataFrame:
    """Items reduced per declaration and day: weight total ``w`` and rows ``i``."""
    return facts.groupBy("declaration_id", "accepted_on").agg(F.sum("item_weight").alias("w"), F.count(F.lit(1)).alias("i"))


def package_side(packages: DataFrame) -> DataFrame:
    """Package lines reduced per declaration: exact count total ``n`` and rows ``p``."""
    return packages.groupBy("declaration_id").agg(
        F.sum(F.col("package_count").cast("decimal(19,0)")).cast("decimal(38,0)").alias("n"), F.count(F.lit(1)).alias("p")
    )


def daily_package_weight(facts: DataFrame, packages: DataFrame) -> DataFrame:
    """Per item acceptance day with pairs: item weight over package count
    across all item-package pairs of equal declaration; null when the
    package total is 0. Package dates are ignored."""
    return daily_ratio_from_sides(item_side(facts), package_side(packages))


def daily_ratio_from_sides(items: DataFrame, packs: DataFrame) -> DataFrame:
    """The daily ratio from the per-declaration reductions of both sides."""
    pairs = items.join(packs, "declaration_id", "inner")
    per_day = pairs.groupBy("accepted_on").agg(
        F.sum(F.col("w") * F.col("p")).alias("weight"), F.sum(F.col("n") * F.col("i").cast("decimal(19,0)")).alias("count")
    )
    return per_day.select(
        "accepted_on",
        F.when(F.col("count") != 0, F.col("weight") / F.col("count").cast("double")).alias("average_weight_per_bulto"),
    )


def item_totals(facts: DataFrame) -> DataFrame:
    """Per declaration and day: gross weight and number of its items."""
    return item_side(facts).withColumnsRenamed({"w": "gross_weight", "i": "items"})


def package_totals(packages: DataFrame) -> DataFrame:
    """Per declaration and day: exact package count and number of its package lines."""
    return packages.groupBy("declaration_id", "accepted_on").agg(
        F.sum(F.col("package_count").cast("decimal(19,0)")).cast("decimal(38,0)").alias("package_count"),
        F.count(F.lit(1)).alias("package_lines"),
    )


def daily_weight_from_totals(items: DataFrame, packs: DataFrame) -> DataFrame:
    """The ratios of :func:`daily_package_weight`, from :func:`item_totals` and :func:`package_totals`.

    When both are stored in buckets by declaration, nothing moves before the
    join has been made and added up by day.
    """
    per_declaration = packs.groupBy("declaration_id").agg(
        F.sum("package_count").cast("decimal(38,0)").alias("n"), F.sum("package_lines").alias("p")
    )
    return daily_ratio_from_sides(items.withColumnsRenamed({"gross_weight": "w", "items": "i"}), per_declaration)


def average_package_weight(daily: DataFrame, start, end) -> DataFrame:
    """Exactly one row: the unweighted mean of the non-null daily ratios from
    ``start`` to ``end``; null when there is none (empty or reversed range).
    A mean of daily ratios, not a ratio of range totals."""
    start, end = as_date(start), as_date(end)
    in_range = daily.where(F.col("accepted_on").between(F.lit(start), F.lit(end)))
    return in_range.agg(nan_to_null(F.avg("average_weight_per_bulto")).alias("average_weight_per_bulto"))


def monthly_package_weight(daily: DataFrame) -> DataFrame:
    """Per calendar month with paired days: the mean of its non-null daily
    ratios, null when all are null."""
    day = F.col("accepted_on")
    return daily.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.avg("average_weight_per_bulto").alias("average_weight_per_bulto")
    )


def declaration_fanout(facts: DataFrame, packages: DataFrame) -> DataFrame:
    """Per declaration with both items and package lines: item rows, package
    rows and the pairs the item-package join makes for it."""
    items = facts.groupBy("declaration_id").agg(F.count(F.lit(1)).alias("items"))
    lines = packages.groupBy("declaration_id").agg(F.count(F.lit(1)).alias("package_lines"))
    return items.join(lines, "declaration_id", "inner").select(
        "declaration_id", "items", "package_lines", (F.col("items") * F.col("package_lines")).alias("pairs")
    )


def orphan_package_lines(facts: DataFrame, packages: DataFrame) -> DataFrame:
    """Package rows whose declaration has no item; repeats kept."""
    declared = facts.select("declaration_id").distinct()
    return packages.join(declared, "declaration_id", "left_anti").select(
        "declaration_id", "accepted_on", "package_count"
    )


def declarations_without_packages(facts: DataFrame, packages: DataFrame) -> DataFrame:
    """Declarations with items but no package line: item rows and first day."""
    packaged = packages.select("declaration_id").distinct()
    items = facts.groupBy("declaration_id").agg(
        F.count(F.lit(1)).alias("items"), F.min("accepted_on").alias("first_day")
    )
    return items.join(packaged, "declaration_id", "left_anti")


def package_date_mismatches(facts: DataFrame, packages: DataFrame) -> DataFrame:
    """Per declaration with items and packages, package days that none of the
    declaration's items carries, with the package rows on that day."""
    item_days = facts.select("declaration_id", F.col("accepted_on").alias("package_day")).distinct()
    declared = item_days.select("declaration_id").distinct()
    pkg_days = (
        packages.join(declared, "declaration_id", "left_semi")
        .groupBy("declaration_id", F.col("accepted_on").alias("package_day"))
        .agg(F.count(F.lit(1)).alias("package_lines"))
    )
    return pkg_days.join(item_days, ["declaration_id", "package_day"], "left_anti")
