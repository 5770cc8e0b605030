"""Procedure price analysis: catalog checks, peer comparisons and price ceilings inferred from claims.

The catalog is joined without a broadcast hint. Spark broadcasts it automatically, but only while its files
are small enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.money import exceeds_limit, safe_divide
from claimtide.operators.joins import lookup_join
from claimtide.operators.ordering import SLICE_ROWS, with_running_totals
from claimtide.runtime.scratch import materialize

# An amount is an outlier if it lies more than this many standard deviations above the mean.
OUTLIER_DEVIATIONS = 3

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def find_overpriced_claims(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return claims billed above their procedure's maximum price, with the ratio of amount to that price."""
    amount = F.col("billed_amount")
    max_price = F.col("max_price")
    with_prices = silver.join(
        catalog.select("procedure_code", max_price), "procedure_code"
    )
    return with_prices.filter(amount > max_price).select(
        "claim_id",
        "provider_id",
        "procedure_code",
        amount,
        max_price,
        F.when(max_price > 0, safe_divide(amount, max_price)).alias("price_multiple"),
    )


def overbilling_exposure(
    silver: DataFrame, catalog: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Rank providers by the amount billed above catalog prices, with the cumulative share of the total excess.

    The cumulative share shows how many providers must be investigated to cover most of the recoverable amount.
    """
    excess = F.col("billed_amount") - F.col("max_price").try_cast(schemas.TOTAL)
    provider_totals = materialize(
        find_overpriced_claims(silver, catalog)
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("overpriced_claims"),
            F.sum(excess).cast(schemas.TOTAL).alias("excess_billed"),
        )
    )
    # Rank globally using a constant group key; the group is sliced like any other large group.
    with_keys = provider_totals.withColumns(
        {"everyone": F.lit(0), "descending": -F.col("excess_billed")}
    )
    sums = {"rank_no": F.lit(1), "so_far": F.col("excess_billed")}
    return with_running_totals(
        with_keys, ["everyone"], ["descending", "provider_id"], sums, slice_rows
    ).select(
        "rank_no",
        *provider_totals.columns,
        safe_divide(
            F.col("so_far"), provider_totals.agg(F.sum("excess_billed")).scalar()
        ).alias("cumulative_share"),
    )


def price_alerts(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return distinct raw submissions above their procedure's maximum price, including superseded ones."""
    submissions = bronze.dropna(subset=["claim_id", "provider_id"]).withColumns(
        {
            "provider_id": F.trim("provider_id"),
            "procedure_code": F.trim("procedure_code"),
        }
    )
    with_prices = submissions.join(
        catalog.select("procedure_code", "max_price"), "procedure_code"
    )
    overpriced = with_prices.filter(
        exceeds_limit(F.col("billed_amount"), F.col("max_price"))
    )
    return overpriced.select(schemas.PRICE_ALERT.names).distinct()


def compute_procedure_mix(silver: DataFrame) -> DataFrame:
    """Compute each procedure's share of a provider's claims, its mean amount, and the mean at all other providers."""
    claim_count = F.col("claims_count")
    billed = F.col("billed")
    pair_totals = materialize(
        silver.filter(
            F.col("billed_amount").isNotNull() & (F.col("procedure_code") != "")
        )
        .groupBy("provider_id", "procedure_code")
        .agg(F.count("*").alias("claims_count"), F.sum("billed_amount").alias("billed"))
    )
    # Join the totals to avoid skewed windows: a common procedure has a row for nearly every provider.
    provider_totals = pair_totals.groupBy("provider_id").agg(
        F.sum(claim_count).alias("provider_claims")
    )
    procedure_totals = pair_totals.groupBy("procedure_code").agg(
        F.sum(claim_count).alias("all_claims"), F.sum(billed).alias("all_billed")
    )
    return lookup_join(
        lookup_join(pair_totals, procedure_totals, "procedure_code"),
        provider_totals,
        "provider_id",
    ).select(
        "provider_id",
        "procedure_code",
        claim_count,
        safe_divide(claim_count, F.col("provider_claims")).alias("claim_share"),
        safe_divide(billed, claim_count).alias("mean_billed"),
        safe_divide(
            F.col("all_billed") - billed, F.col("all_claims") - claim_count
        ).alias("peer_mean_billed"),
    )


def compute_price_ceilings(
    silver: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute each procedure's price ceiling by sigma clipping: repeatedly drop all outliers until none remain.

    Each iteration keeps the amounts up to some cutoff, so running sums over the distinct amounts give the mean
    and standard deviation of every reachable state in a single scan of the claims. A cutoff is stable if it is
    not an outlier among the amounts up to and including itself. Adding larger amounts never turns an amount into
    an outlier, so trimming cannot skip a stable cutoff and converges to the largest one.
    """
    cents = F.col("cents")
    claim_count = F.col("claims").cast("decimal(15,0)")
    amount_counts = (
        silver.dropna(subset=["procedure_code", "billed_amount"])
        .groupBy(
            "procedure_code",
            (F.col("billed_amount") * 100).cast("decimal(10,0)").alias("cents"),
        )
        .agg(F.count("*").alias("claims"))
    )
    sums = {
        "rank": F.lit(1),
        "n": F.col("claims"),
        "total": claim_count * cents,
        "squares": claim_count * cents * cents,
    }
    cutoffs = with_running_totals(
        amount_counts, ["procedure_code"], ["cents"], sums, slice_rows
    )
    cutoff = F.col("cut")
    cutoffs = cutoffs.select(
        "procedure_code",
        F.struct("rank", "cents", "n", "total", "squares").alias("cut"),
    )
    cutoffs = materialize(
        cutoffs.withColumn("is_stable", ~_is_outlier(cutoff["cents"], cutoff))
    )

    procedures = materialize(
        cutoffs.groupBy("procedure_code").agg(
            F.max(cutoff).alias("start"),
            F.max(F.when(F.col("is_stable"), cutoff)).alias("end"),
        )
    )
    return _count_trim_iterations(
        procedures, cutoffs.filter("not is_stable"), slice_rows
    ).select(
        "procedure_code",
        F.col("start.n").alias("claims_count"),
        F.col("end.n").alias("kept_count"),
        F.col("state.trims").alias("rounds"),
        safe_divide(F.col("end.total"), F.col("end.n") * 100).alias("kept_mean"),
        (F.col("end.cents") / 100).cast(schemas.AMOUNT).alias("price_ceiling"),
    )


def _count_trim_iterations(
    procedures: DataFrame, unstable_cutoffs: DataFrame, page_size: int
) -> DataFrame:
    """Add ``state.trims`` by folding over dropped amounts, largest first, in pages of ``page_size`` per procedure."""

    def update_state(state: Column, cutoff: Column) -> Column:
        # The first amount not dropped by the previous iteration is the new maximum and needs another iteration.
        already_dropped = (state["trims"] > 0) & _is_outlier(
            cutoff["cents"], state["kept"]
        )
        next_state = F.struct((state["trims"] + 1).alias("trims"), cutoff.alias("kept"))
        return F.when(already_dropped, state).otherwise(next_state)

    reverse_rank = F.col("start.rank") - F.col("cut.rank")
    dropped = unstable_cutoffs.join(procedures, "procedure_code").filter(
        F.col("cut.rank") > F.col("end.rank")
    )
    max_dropped = (
        procedures.agg(F.max(F.col("start.rank") - F.col("end.rank"))).first()[0] or 0
    )
    result = procedures.withColumn(
        "state", F.struct(F.lit(0).alias("trims"), F.col("start").alias("kept"))
    )
    for offset in range(0, max_dropped, page_size):
        page = (
            dropped.filter(reverse_rank.between(offset, offset + page_size - 1))
            .groupBy("procedure_code")
            .agg(F.sort_array(F.collect_list("cut"), asc=False).alias("page"))
        )
        previous = materialize(result) if offset else result
        state = F.coalesce(
            F.aggregate("page", F.col("state"), update_state), F.col("state")
        )
        result = (
            previous.join(page, "procedure_code", "left")
            .withColumn("state", state)
            .drop("page")
        )
    return result


def _is_outlier(cents: Column, stats: Column) -> Column:
    """Return whether an amount is an outlier given ``stats``: count ``n``, sum ``total`` and sum of ``squares``.

    Let ``diff_sum`` and ``sq_diff_sum`` be the sum and sum of squares of its differences from the group's amounts.
    It is more than k standard deviations above the mean if and only if ``diff_sum > 0`` and
    ``(k**2 + 1) * diff_sum**2 > k**2 * n * sq_diff_sum``. This avoids a square root, so ties, which are common in
    small groups, are evaluated exactly. Only products that overflow 38 digits are compared as doubles.
    """
    n = stats["n"].cast(_INTEGER_DECIMAL_TYPE)
    total = stats["total"].cast(_INTEGER_DECIMAL_TYPE)
    diff_sum = n * cents - total
    sq_diff_sum = (diff_sum - total) * cents + stats["squares"]

    def exceeds_threshold(dtype: str) -> Column:
        lhs = F.try_multiply(
            diff_sum.cast(dtype), (diff_sum * (OUTLIER_DEVIATIONS**2 + 1)).cast(dtype)
        )
        return lhs > F.try_multiply(
            sq_diff_sum.cast(dtype), (n * OUTLIER_DEVIATIONS**2).cast(dtype)
        )

    return (diff_sum > 0) & F.coalesce(
        exceeds_threshold(_INTEGER_DECIMAL_TYPE), exceeds_threshold("double")
    )
