"""Codecs between the transaction file, the JSON event and the raw table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from cartcycle.functions.keys import strip_blanks
from cartcycle.functions.timeparts import format_feed_time, parse_feed_time
from cartcycle.schemas import EVENT_COLUMNS, EVENT_SCHEMA

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _empty_to_null(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def csv_quantity(text: Column) -> Column:
    """Integer text (sign and digits, blanks around allowed) within int range, else NULL."""
    t = strip_blanks(text)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def csv_unit_price(text: Column) -> Column:
    """Decimal text, optionally signed or with an exponent, or ``NaN``; else NULL."""
    t = strip_blanks(text)
    return F.when(t.rlike(_DECIMAL_TEXT) | (t == F.lit("NaN")), t.try_cast("double"))


def csv_row_to_event() -> list[Column]:
    """The eight event columns from the eight text columns of a transaction-file row."""
    customer = strip_blanks(F.col("customerid"))
    return [
        _empty_to_null(F.col("invoiceno")).alias("invoice_no"),
        _empty_to_null(F.col("stockcode")).alias("stock_code"),
        _empty_to_null(F.col("description")).alias("description"),
        csv_quantity(F.col("quantity")).alias("quantity"),
        _empty_to_null(F.col("invoicedate")).alias("invoice_date"),
        csv_unit_price(F.col("unitprice")).alias("unit_price"),
        _empty_to_null(customer).alias("customer_id"),
        _empty_to_null(F.col("country")).alias("country"),
    ]


def is_sendable() -> Column:
    """A file row can be published when its quantity and unit price both read as numbers."""
    return csv_quantity(F.col("quantity")).isNotNull() & csv_unit_price(F.col("unitprice")).isNotNull()


def event_json(columns: list[str] | None = None) -> Column:
    """One JSON object per event; NULL fields stay as JSON null, NaN is written bare.

    ``to_json`` quotes non-finite doubles; the price token is unquoted again.
    Quotes inside text values are escaped, so the unescaped key pattern can only
    match the price field itself.
    """
    cols = columns or EVENT_COLUMNS
    text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, r'([{,])"unit_price":"(NaN|-?Infinity)"', '$1"unit_price":$2')


def raw_row_to_event() -> list[Column]:
    """The event of a raw-table row: the date goes back to ``yyyy-MM-dd H:mm`` text in UTC."""
    return [
        F.col(c) if c != "invoice_date" else format_feed_time(F.col("invoice_date")).alias("invoice_date")
        for c in EVENT_COLUMNS
    ]


def decode_payload(value: Column) -> Column:
    """The message value as UTF-8 text."""
    return value.cast("string")


# A JSON string, and a value that the parser read as a number with a fraction or exponent.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FRACTION = r"^-?[0-9]+(\.[0-9]+(E-?[0-9]+)?|E-?[0-9]+)$"


def _own_numbers(json_text: Column) -> Column:
    """The message's own keys and numbers: without text values, and without what lies in nested objects and arrays."""
    keys = F.regexp_replace(json_text, rf"({_STRING}\s*:)|{_STRING}", "$1")
    inside = F.regexp_replace(keys, r"^\s*\{", "")
    nested = F.length(inside) - F.length(F.translate(inside, "{[", ""))
    # Each step takes out the innermost ones.
    return F.aggregate(F.sequence(F.lit(0), nested), inside, lambda text, _: F.regexp_replace(text, r"[{\[][^{}\[\]]*[}\]]", ""))


def _as_written(json_text: Column, field: str, value: Column) -> Column:
    """A number in a text field as the message spells it; the parser turns 10000383.0 into 1.0000383E7.

    Most such values were text in the message, which a search for an unquoted
    number tells at once. Only the others are looked up among the message's own keys.
    """
    number = rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    found = F.regexp_extract(_own_numbers(json_text), number, 1)
    respelled = value.rlike(_FRACTION) & json_text.rlike(number)
    return F.when(respelled, F.when(found.try_cast("double") == value.try_cast("double"), found).otherwise(value)).otherwise(value)


def _kind(json_text: Column, field: str) -> Column:
    """The JSON kind of an event field's value. It parses the message again, so ask only where in doubt."""
    value = F.from_json(json_text, f"{field} variant", {"allowNonNumericNumbers": "true"})[field]
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def _is_no_text(json_text: Column, field: str, value: Column) -> Column:
    """Whether a text field holds an object, array or boolean, which reads like the text of one."""
    in_doubt = value.rlike(r"^(\{|\[|true$|false$)")
    return F.coalesce(F.when(in_doubt, _kind(json_text, field).isin("OBJECT", "ARRAY", "BOOLEAN")), F.lit(False))


def _events(json_text: Column) -> Column:
    """The text read as the elements of an array of events, so that a second object or trailing text shows."""
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    return F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), ArrayType(EVENT_SCHEMA), options)


def parse_event(json_text: Column) -> Column:
    """Parse JSON text against the event schema; anything but one JSON object gives a struct of NULLs.

    The text is read as the only element of an array, so a second object or
    trailing text makes it unreadable. Numbers in text fields keep the spelling
    of the message: the parser would turn 10000383.0 into 1.0000383E7. Objects,
    arrays and booleans in text fields give NULL.
    """
    def typed(event: Column, field: StructField) -> Column:
        value = event[field.name]
        if not isinstance(field.dataType, StringType):
            return value
        return F.when(~_is_no_text(json_text, field.name, value), _as_written(json_text, field.name, value))

    def one(parsed: Column) -> Column:
        event = F.when(F.size(parsed) == 1, parsed[0])
        return F.struct(*[typed(event, f).alias(f.name) for f in EVENT_SCHEMA])

    # Bound as an array element, the parsed message is read once, not at every mention.
    return F.transform(F.array(_events(json_text)), one)[0]


def event_to_raw_columns(event: str = "event") -> list[Column]:
    """The nine raw-table columns from a parsed event struct column."""
    date = parse_feed_time(F.col(f"{event}.invoice_date"))
    out = []
    for c in EVENT_COLUMNS:
        if c == "invoice_date":
            out.append(date.alias("invoice_date"))
        else:
            out.append(F.col(f"{event}.{c}").alias(c))
    out.append(date.alias("invoice_ts"))
    return out


_TEXT_FIELDS = ["invoice_no", "stock_code", "description", "invoice_date", "customer_id", "country"]


def problem_reason(json_text: Column) -> Column:
    """'not_json', 'bad_type', 'bad_date' or NULL for one message text.

    The first that applies wins. A message is not JSON unless it is one JSON
    object. A type is bad when a present, non-null event key holds a value its
    field cannot take: a non-integer or out-of-range quantity, a non-number
    price (a quoted 'NaN' included), an object, array or boolean in a text
    field. A date is bad when it is present and does not match the feed
    pattern.
    """
    # Quantity and price read as text tell a value of the wrong type from none.
    given = F.from_json(
        F.concat(F.lit("["), json_text, F.lit("]")),
        "array<struct<quantity: string, unit_price: string>>",
        {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"},
    )

    def reason(parsed: Column) -> Column:
        typed, loose = F.get(parsed["events"], F.lit(0)), F.get(parsed["given"], F.lit(0))
        not_json = F.coalesce(F.size(parsed["given"]) != 1, F.lit(True)) | loose.isNull()
        price = typed["unit_price"]
        finite = F.abs(price) < F.lit(float("inf"))  # NaN is above infinity; only such words can be quoted
        quoted_price = F.coalesce(F.when(~finite, _kind(json_text, "unit_price") == F.lit("STRING")), F.lit(False))
        bad_type = (
            (loose["quantity"].isNotNull() & typed["quantity"].isNull())
            | (loose["unit_price"].isNotNull() & (price.isNull() | quoted_price))
            | F.greatest(*[_is_no_text(json_text, f, typed[f]) for f in _TEXT_FIELDS])
        )
        date_text = typed["invoice_date"]
        bad_date = date_text.isNotNull() & parse_feed_time(date_text).isNull()
        return F.when(not_json, F.lit("not_json")).when(bad_type, F.lit("bad_type")).when(bad_date, F.lit("bad_date"))

    # Bound as an array element, the parsed message is read once, not at every mention.
    return F.transform(F.array(F.struct(_events(json_text).alias("events"), given.alias("given"))), reason)[0]


def with_problem_reason(messages: DataFrame, text: str = "json_str") -> DataFrame:
    """Add ``reason`` (see ``problem_reason``) for the message text column."""
    return messages.withColumn("reason", problem_reason(F.col(text)))
