"""Column expressions for order-book snapshots and bid-ask spreads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prices are read as text and cast afterwards: a quoted number declared as a double reads as null.
def _body_schema(*level_fields: str) -> T.StructType:
    level = T.StructType([T.StructField(name, T.StringType()) for name in level_fields])
    return T.StructType([
        T.StructField("success", T.BooleanType()),
        T.StructField("payload", T.StructType([
            T.StructField("bids", T.ArrayType(level)),
            T.StructField("asks", T.ArrayType(level)),
        ])),
    ])


BODY_SCHEMA = _body_schema("price")
FULL_BODY_SCHEMA = _body_schema("price", "amount")

# A decimal number; a cast alone would also read "NaN" or "12d".
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Text form of a record's poll time: ISO-8601 with microseconds, in UTC.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Prices and amounts compared exactly; wide enough for sums and products below.
EXACT = T.DecimalType(24, 10)


def parse_body(body: Column | str, amounts: bool = False) -> Column:
    """The snapshot's bid and ask levels; malformed JSON gives null fields.

    Amounts are read only on request: most reports need no more than prices.
    """
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, FULL_BODY_SCHEMA if amounts else BODY_SCHEMA, {"mode": "PERMISSIVE"})


def exact_number(text: Column) -> Column:
    """Decimal text as an exact decimal; null for anything else."""
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast(EXACT))


def exact_levels(levels: Column) -> Column:
    """A side's levels as ``(price, amount)`` decimals, without those that are not numbers."""
    typed = F.transform(levels, lambda level: F.struct(
        exact_number(level["price"]).alias("price"), exact_number(level["amount"]).alias("amount")))
    return F.filter(typed, lambda level: level["price"].isNotNull() & level["amount"].isNotNull())


def side_depth(levels: Column, twice_mid: Column, band_pct: float) -> Column:
    """``(volume, levels)`` of the levels within ``band_pct`` percent of the mid price.

    Compares ``|2 * price - 2 * mid| * 100 <= band_pct * 2 * mid`` on decimals, so a level on the
    limit counts.
    """
    width = F.lit(str(band_pct)).cast(T.DecimalType(7, 4)) * twice_mid

    def add(total: Column, level: Column) -> Column:
        inside = F.abs(level["price"] * F.lit(2) - twice_mid) * F.lit(100) <= width
        more = F.struct((total["volume"] + level["amount"].cast("double")).alias("volume"),
                        (total["levels"] + F.lit(1).cast("long")).alias("levels"))
        return F.when(inside, more).otherwise(total)

    nothing = F.struct(F.lit(0.0).alias("volume"), F.lit(0).cast("long").alias("levels"))
    return F.aggregate(exact_levels(levels), nothing, add)


def market_order(levels: Column, order_value: float, buy: bool) -> Column:
    """``(filled_value, filled_amount, best_price)`` of an order that walks down one side.

    A buy takes asks from the lowest price up, a sale bids from the highest price down; the last
    level is taken in part.
    """
    sign = F.lit(1 if buy else -1)
    ranked = F.array_sort(F.transform(
        F.filter(exact_levels(levels), lambda level: (level["price"] > 0) & (level["amount"] > 0)),
        lambda level: F.struct((level["price"] * sign).cast("double").alias("rank"),
                               level["price"].cast("double").alias("price"),
                               level["amount"].cast("double").alias("amount"))))
    wanted = F.lit(float(order_value))

    def take(order: Column, level: Column) -> Column:
        left = wanted - order["filled_value"]
        whole = level["price"] * level["amount"] < left
        return F.struct(
            F.when(whole, order["filled_value"] + level["price"] * level["amount"])
            .otherwise(wanted).alias("filled_value"),
            (order["filled_amount"] + F.when(whole, level["amount"]).otherwise(left / level["price"]))
            .alias("filled_amount"),
            F.coalesce(order["best_price"], level["price"]).alias("best_price"))

    nothing = F.struct(F.lit(0.0).alias("filled_value"), F.lit(0.0).alias("filled_amount"),
                       F.lit(None).cast("double").alias("best_price"))
    return F.aggregate(ranked, nothing, take)


def top_price(levels: Column) -> Column:
    """Price of element 0 of a side, as the feed orders it, read as a double (null if absent)."""
    price = F.get(levels, 0)["price"]
    return F.when(price.rlike(NUMBER), price.try_cast(T.DoubleType()))


def spread_pct(bid: Column, ask: Column) -> Column:
    """``(ask - bid) * 100 / ask``: percent of the ask, unrounded; null for a zero ask."""
    return F.try_divide((ask - bid) * F.lit(100.0), ask)


def iso_micros(ts: Column | str) -> Column:
    """Poll time as ``yyyy-MM-dd'T'HH:mm:ss.SSSSSS`` (session time zone, UTC in these jobs)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, ISO_MICROS)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Clock-aligned bucket start: ``ts`` floored to a multiple of ``seconds`` since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) * seconds)
