"""Reports on how customers and items behave, over clean lines and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcycle.functions.keys import customer_key
from cartcycle.functions.status import marketing_status, remaining_days
from cartcycle.functions.timeparts import day_diff, utc_date
from cartcycle.operators.cleaning import CUSTOMER_KEY, line_amount, valid_lines
from cartcycle.operators.features import daily_order_points, mart_customers
from cartcycle.operators.modeling import repeat_buyers
from cartcycle.schemas import RAW_COLUMNS


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in every later month.

    Lines shrink to one row per customer and month within each task, so the
    window over a customer's months is bounded by the calendar.
    """
    month = F.trunc(utc_date(F.col("invoice_date")), "month")
    visits = lines.where(F.col("invoice_date").isNotNull()).select(CUSTOMER_KEY, month.alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy(CUSTOMER_KEY))
    active = (
        visits.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Everyone is active in their first month.
    first = F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))
    return active.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month"))).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def bought_with(lines: DataFrame, companions: int = 10, block_items: int = 500) -> DataFrame:
    """The items most often bought on the same invoice as each item, most shared baskets first.

    Baskets hold distinct items, so repeated lines cost nothing. Each pair of
    items is counted in one direction only and turned round after counting. A
    basket of more than ``block_items`` is cut into blocks, and every two blocks
    are paired by themselves, so a huge basket spreads over many tasks.
    """
    baskets = lines.where(F.col("stock_code").isNotNull()).select("invoice_no", "stock_code").distinct()
    held = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets"))
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(block_items)).cast("int").alias("blocks")
    block = F.pmod(F.xxhash64("stock_code"), F.col("blocks")).cast("int")
    cut = baskets.join(baskets.groupBy("invoice_no").agg(blocks), "invoice_no").withColumn("block", block)
    cut = cut.withColumn("with_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "invoice_no", "stock_code", "block", F.least("block", "with_block").alias("low"), F.greatest("block", "with_block").alias("high")
    )
    other = cut.withColumnsRenamed({"stock_code": "companion", "block": "other_block"})
    # Two items of one block meet in every pair of blocks that has it; only the block paired with itself counts.
    once = (F.col("block") == F.col("other_block")) == (F.col("low") == F.col("high"))
    pairs = (
        cut.join(other, ["invoice_no", "low", "high"])
        .where((F.col("stock_code") < F.col("companion")) & once)
        .groupBy("stock_code", "companion")
        .agg(F.count(F.lit(1)).alias("shared_baskets"))
    )
    a, b, n = F.col("stock_code"), F.col("companion"), F.col("shared_baskets")
    both_ways = pairs.select(
        F.inline(
            F.array(
                F.struct(a.alias("stock_code"), b.alias("companion"), n.alias("shared_baskets")),
                F.struct(b.alias("stock_code"), a.alias("companion"), n.alias("shared_baskets")),
            )
        )
    )
    order = Window.partitionBy("stock_code").orderBy(F.desc("shared_baskets"), "companion")
    top = both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= companions)
    return top.join(held, "stock_code").select(
        "stock_code", "companion", "rank", "shared_baskets", (n / F.col("baskets")).alias("share")
    )


def churn_risk(mart: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country, the repeat buyers away for more than twice their mean purchase gap."""
    late = F.col("recency") > F.lit(2) * F.col("avg_purchase_interval")
    return (
        repeat_buyers(mart)
        .join(countries, "customer_id")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("repeat_buyers"), F.count_if(late).alias("at_risk"))
        .withColumn("risk_share", F.col("at_risk") / F.col("repeat_buyers"))
    )


def rfm_scores(mart: DataFrame, scores: int = 5, slices: int = 200) -> DataFrame:
    """Scores from 1 to 5 on recency, frequency and spend: 1 + floor(5 * share of customers doing worse).

    Values are counted first, and equal values share a score. The counts are
    added up in order within slices of the value range, then over the slices, so
    no task orders all values. Where the slices are cut affects speed alone.
    """
    measures = {
        "r_score": -F.col("recency").cast("double"),
        "f_score": F.col("frequency").cast("double"),
        "m_score": F.round("monetary", 2),
    }
    long = mart.select(
        "customer_id",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])),
    )
    counts = long.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    steps = F.array(*[F.lit(i / slices) for i in range(1, slices)])
    cuts = long.groupBy("measure").agg(F.percentile_approx("value", steps).alias("cuts"))  # one row a measure
    value = F.col("value")
    sliced = counts.join(F.broadcast(cuts), "measure").select(
        "measure", "value", "n", F.size(F.filter("cuts", lambda c: c < value)).alias("slice")
    )
    in_order = Window.partitionBy("measure").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_totals = (
        sliced.groupBy("measure", "slice")
        .agg(F.sum("n").alias("in_slice"))
        .select(
            "measure",
            "slice",
            F.coalesce(F.sum("in_slice").over(in_order), F.lit(0)).alias("before"),
            F.sum("in_slice").over(Window.partitionBy("measure")).alias("customers"),
        )
    )
    within = Window.partitionBy("measure", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    scored = sliced.join(slice_totals, ["measure", "slice"]).select(
        "measure", "value", (F.lit(1) + F.floor(F.lit(scores) * worse / F.col("customers"))).cast("int").alias("score")
    )
    return (
        long.join(scored, ["measure", "value"])
        .groupBy("customer_id")
        .agg(*[F.max(F.when(F.col("measure") == m, F.col("score"))).alias(m) for m in measures])
    )


def item_offers(lines: DataFrame, offers: int = 10) -> DataFrame:
    """The items that sell best together with what each customer buys, and that they have not bought yet.

    An item counts as often as it shares a basket with one of theirs, by
    ``bought_with``, which lists few companions an item, so a customer's
    candidates are bounded by their own items.
    """
    owned = lines.where(F.col("stock_code").isNotNull()).select(CUSTOMER_KEY, "stock_code").distinct()
    scored = (
        owned.join(bought_with(lines).select("stock_code", "companion", "shared_baskets"), "stock_code")
        .groupBy(CUSTOMER_KEY, F.col("companion").alias("stock_code"))
        .agg(F.sum("shared_baskets").alias("score"))
        .join(owned, [CUSTOMER_KEY, "stock_code"], "left_anti")
    )
    order = Window.partitionBy(CUSTOMER_KEY).orderBy(F.desc("score"), "stock_code")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= offers)
    return ranked.withColumnRenamed(CUSTOMER_KEY, "customer_id").join(mart_customers(lines), "customer_id", "left_semi").select(
        "customer_id", "rank", "stock_code", "score"
    )


def match_returns(raw: DataFrame) -> DataFrame:
    """Each distinct cancelled line with the customer's latest sale of the item before it.

    Sales shrink to one a customer, item and time before they meet the returns.
    Lines that name no customer, item or time match nothing and stay out of the order.
    """
    own_key = [CUSTOMER_KEY, "stock_code", "invoice_date"]
    cancelled = line_amount(raw.select(*RAW_COLUMNS).where(F.col("invoice_no").startswith("C")).dropDuplicates())
    cancelled = cancelled.withColumn(CUSTOMER_KEY, customer_key(F.col("customer_id"))).select(*own_key, F.struct("invoice_no", "quantity", "total_amount").alias("line"))
    traceable = F.col(CUSTOMER_KEY).isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull()
    sales = valid_lines(raw).where(traceable).groupBy(*own_key).agg(F.max("invoice_no").alias("sale_invoice_no"))
    sales = sales.select(*own_key, F.struct("sale_invoice_no", F.col("invoice_date").alias("sale_date")).alias("sale"))
    both = cancelled.where(traceable).unionByName(sales, allowMissingColumns=True)
    until_then = Window.partitionBy(CUSTOMER_KEY, "stock_code").orderBy("invoice_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = both.withColumn("sale", F.last("sale", ignorenulls=True).over(until_then)).where(F.col("line").isNotNull())
    found = matched.unionByName(cancelled.where(~traceable), allowMissingColumns=True)
    return found.select(
        "line.invoice_no", "stock_code", F.col(CUSTOMER_KEY).alias("customer_id"), "line.quantity", "line.total_amount", "invoice_date",
        "sale.sale_invoice_no", "sale.sale_date", day_diff(F.col("invoice_date"), F.col("sale.sale_date")).alias("days_kept"),
    )


def status_moves(lines: DataFrame) -> DataFrame:
    """How many repeat buyers move between the marketing statuses from one month's start to the next.

    A customer's mean gap at any time follows from their first day, last day and
    number of order points, so a row per customer and month stands in for a mart
    of every month.
    """
    month = F.trunc(utc_date(F.col("invoice_date")), "month")
    dated = lines.where(F.col("invoice_date").isNotNull())
    active = daily_order_points(dated.select(CUSTOMER_KEY, "invoice_no", "invoice_date").distinct())
    day = F.date_from_unix_date("day")
    months = active.groupBy(CUSTOMER_KEY, F.add_months(F.trunc(day, "month"), 1).alias("snapshot")).agg(
        F.sum("points").alias("points"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    last = dated.agg(F.add_months(F.max(month), 1)).scalar()
    every = months.groupBy(CUSTOMER_KEY).agg(F.min("snapshot").alias("since")).select(
        CUSTOMER_KEY, F.explode(F.sequence("since", last, F.expr("INTERVAL 1 MONTH"))).alias("snapshot")
    )
    so_far = Window.partitionBy(CUSTOMER_KEY).orderBy("snapshot")
    state = every.join(months, [CUSTOMER_KEY, "snapshot"], "left").select(
        CUSTOMER_KEY, "snapshot", F.sum("points").over(so_far).alias("points"), F.min("first_day").over(so_far).alias("first_day"), F.max("last_day").over(so_far).alias("last_day")
    )
    gap = (F.col("last_day") - F.col("first_day")) / (F.col("points") - 1)
    status = marketing_status(remaining_days(gap, F.unix_date("snapshot") - F.col("last_day")))
    counted = state.where("last_day > first_day").select(CUSTOMER_KEY, "snapshot", status.alias("to_status"))
    moves = counted.withColumn("from_status", F.lag("to_status").over(so_far))
    return moves.groupBy("snapshot", "from_status", "to_status").agg(F.count(F.lit(1)).alias("customers"))
