"""Cleaning of raw invoice lines.

Every rule is row-wise, so the filters run before the de-duplication: the result
is the same, and Catalyst pushes the comparisons into the Parquet scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcycle.functions.keys import customer_key
from cartcycle.schemas import RAW_COLUMNS

CUSTOMER_KEY = "customer_key"


def is_sale() -> Column:
    """Not a cancellation: an invoice number that exists and does not start with upper-case C."""
    return F.col("invoice_no").isNotNull() & ~F.col("invoice_no").startswith("C")


def is_positive() -> Column:
    """Quantity and unit price above 0; a NaN or NULL price fails."""
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0) & ~F.isnan(F.col("unit_price"))


def has_customer() -> Column:
    return customer_key(F.col("customer_id")).isNotNull()


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and NaN equals NaN."""
    return raw.dropDuplicates()


def drop_cancellations(lines: DataFrame) -> DataFrame:
    return lines.where(is_sale())


def drop_nonpositive(lines: DataFrame) -> DataFrame:
    return lines.where(is_positive())


def drop_missing_customer(lines: DataFrame) -> DataFrame:
    return lines.where(has_customer())


def line_amount(lines: DataFrame) -> DataFrame:
    return lines.withColumn("total_amount", (F.col("quantity") * F.col("unit_price")).cast("double"))


def customer_keys(raw: DataFrame) -> DataFrame:
    """Each distinct customer-number text (NULL once) with its integer key."""
    return (
        raw.select("customer_id")
        .distinct()
        .withColumn(CUSTOMER_KEY, customer_key(F.col("customer_id")))
    )


# Key of the one anonymous customer. Real keys spell digits, so they are never negative.
ANONYMOUS_KEY = -1


def line_key(keep_anonymous: bool = False) -> Column:
    """The key of a line's customer; with ``keep_anonymous`` text that spells no key gives ``ANONYMOUS_KEY``."""
    key = customer_key(F.col("customer_id"))
    return F.coalesce(key, F.lit(ANONYMOUS_KEY).cast("bigint")) if keep_anonymous else key


def valid_lines(raw: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """Raw rows passing every cleaning rule, repeats kept, with ``customer_key`` added.

    With ``keep_anonymous`` a line whose customer text is present but spells no
    key stays and gets ``ANONYMOUS_KEY``: all such lines form one customer, and
    joins on the key stay plain equi-joins.
    """
    who = F.col("customer_id").isNotNull() if keep_anonymous else has_customer()
    return raw.select(*RAW_COLUMNS).where(is_sale() & is_positive() & who).withColumn(CUSTOMER_KEY, line_key(keep_anonymous))


def distinct_lines(valid: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """Each of the ``valid`` lines once, with ``customer_key`` and ``total_amount``.

    The key follows from the customer text, so it is added afterwards: it takes
    no room while copies are looked for and exchanged.
    """
    return line_amount(valid.select(*RAW_COLUMNS).dropDuplicates().withColumn(CUSTOMER_KEY, line_key(keep_anonymous)))


def clean_lines(raw: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """Distinct valid lines with ``customer_key`` and ``total_amount``."""
    return distinct_lines(valid_lines(raw, keep_anonymous), keep_anonymous)


def clean_transactions(raw: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """The clean lines in the raw table's nine columns plus ``total_amount``."""
    return clean_lines(raw, keep_anonymous).select(*RAW_COLUMNS, "total_amount")


def cleaning_summary(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines surviving each cleaning step in turn, and the customers reaching the mart.

    One pass over the distinct rows counts the three filter stages; the raw and
    customer counts are scalar subqueries of the same one-row result.
    """
    sale = is_sale()
    positive = sale & is_positive()
    keyed = positive & has_customer()
    distinct = raw.select(*RAW_COLUMNS).dropDuplicates()
    stages = distinct.agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(sale).alias("after_cancellations"),
        F.count_if(positive).alias("after_nonpositive"),
        F.count_if(keyed).alias("clean_lines"),
    )
    return stages.select(
        raw.agg(F.count(F.lit(1))).scalar().alias("raw_lines"),
        "distinct_lines",
        "after_cancellations",
        "after_nonpositive",
        "clean_lines",
        customers.agg(F.count(F.lit(1))).scalar().alias("mart_customers"),
    )
