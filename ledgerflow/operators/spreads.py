"""Order-book polls to spread records, alerts, batches and feed statistics.

A poll is a ``(book, poll_ts)``; when it landed several times its earliest landing counts.
Bodies (up to tens of KB) are parsed where they are scanned and reduced to a few numbers before
any shuffle, so only small rows move between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import book as B
from ledgerflow.operators.series import cumulative, with_previous

DEFAULT_BOOKS = ("btc_mxn", "usd_mxn")
RECORD_COLUMNS = ("orderbook_timestamp", "book", "bid", "ask", "spread")

RECORD_SCHEMA = T.StructType([
    T.StructField("orderbook_timestamp", T.StringType()),
    T.StructField("book", T.StringType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
])


def poll_facts(polls: DataFrame, measures: dict | None = None) -> DataFrame:
    """Per landed row: the poll key, landing time, status and the parsed top of book.

    Columns: ``book, poll_ts, landed_at, http_status, body_ok, n_bids, n_asks, bid, ask``, and one
    per entry of ``measures``: a function of the full bid and ask lists, worked out here so that
    the lists themselves are never shuffled.
    """
    measures = measures or {}
    parsed = polls.select("book", "poll_ts", "landed_at", "http_status",
                          B.parse_body("body", amounts=bool(measures)).alias("_b"), F.col("body").isNotNull().alias("_has"))
    bids, asks = F.col("_b.payload.bids"), F.col("_b.payload.asks")
    return parsed.select(
        "book", "poll_ts", "landed_at", "http_status",
        (F.col("_has") & bids.isNotNull() & asks.isNotNull()).alias("body_ok"),
        F.size(bids).alias("n_bids"), F.size(asks).alias("n_asks"),
        B.top_price(bids).alias("bid"), B.top_price(asks).alias("ask"),
        *[measure(bids, asks).alias(name) for name, measure in measures.items()])


def first_landings(facts: DataFrame) -> DataFrame:
    """One row per poll: its earliest landing (copies are identical rows)."""
    order = Window.partitionBy("book", "poll_ts").orderBy("landed_at")
    return (facts.withColumn("_landing", F.row_number().over(order))
            .where(F.col("_landing") == 1).drop("_landing"))


def is_usable_poll(df: DataFrame) -> F.Column:
    """Status 200, both sides non-empty, numeric element-0 prices and a non-zero ask."""
    return ((F.col("http_status") == 200) & F.col("body_ok") & (F.col("n_bids") > 0)
            & (F.col("n_asks") > 0) & F.col("bid").isNotNull() & F.col("ask").isNotNull()
            & (F.col("ask") != 0))


def spread_records(polls: DataFrame, books=DEFAULT_BOOKS, keep_time: bool = True,
                   measures: dict | None = None) -> DataFrame:
    """One spread record per usable poll of a monitored book (``books=None``: of every book).

    Columns: ``orderbook_timestamp, book, bid, ask, spread`` (+ ``poll_ts`` with ``keep_time``),
    then the ``measures`` of :func:`poll_facts`.
    """
    facts = poll_facts(polls if books is None else polls.where(F.col("book").isin(*books)), measures)
    polls1 = first_landings(facts)
    recs = polls1.where(is_usable_poll(polls1)).select(
        B.iso_micros("poll_ts").alias("orderbook_timestamp"), "book", "bid", "ask",
        B.spread_pct(F.col("bid"), F.col("ask")).alias("spread"), "poll_ts", *(measures or {}))
    recs = recs.where(F.col("spread").isNotNull())
    return recs if keep_time else recs.drop("poll_ts")


def _levels(levels: DataFrame) -> DataFrame:
    return levels.select(F.col("threshold_pct").cast(T.DoubleType()).alias("threshold"))


def spread_alerts(records: DataFrame, levels: DataFrame) -> DataFrame:
    """One row per record and threshold it strictly exceeds: the record plus ``threshold``.

    Thresholds are configuration, few in practice; any number of them works.
    """
    joined = records.join(_levels(levels), F.col("spread") > F.col("threshold"), "inner")
    extra = ["poll_ts"] if "poll_ts" in records.columns else []
    return joined.select(*RECORD_COLUMNS, "threshold", *extra)


def batch_start(ts) -> F.Column:
    """Start of the clock-aligned 10-minute batch of ``ts``."""
    return B.floor_time(ts, 600)


BATCH_LABEL = "yyyyMMdd'T'HHmm"


def batch_summary(records: DataFrame) -> DataFrame:
    """Per book and batch: ``n_records, first_ts, last_ts``."""
    with_batch = records.withColumn("batch_start", batch_start("poll_ts"))
    return with_batch.groupBy("book", "batch_start").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("poll_ts").alias("first_ts"),
        F.max("poll_ts").alias("last_ts"))


def poll_health(polls: DataFrame) -> DataFrame:
    """Hourly feed health per book; the five outcome counts add up to ``n_polls``."""
    p = first_landings(poll_facts(polls))
    http_err = F.col("http_status") != 200
    bad_body = ~http_err & ~F.col("body_ok")
    one_sided = ~http_err & F.col("body_ok") & ((F.col("n_bids") == 0) | (F.col("n_asks") == 0))
    rest = ~http_err & F.col("body_ok") & (F.col("n_bids") > 0) & (F.col("n_asks") > 0)
    bad_price = rest & (F.col("bid").isNull() | F.col("ask").isNull() | (F.col("ask") == 0))
    usable = rest & ~bad_price
    return (p.groupBy("book", B.floor_time("poll_ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_polls"), F.count_if(http_err).alias("n_http_error"),
        F.count_if(bad_body).alias("n_bad_body"), F.count_if(one_sided).alias("n_one_sided"),
        F.count_if(bad_price).alias("n_bad_price"), F.count_if(usable).alias("n_usable")))


def poll_arrival_lag(polls: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per book and day: landed rows, distinct polls, re-landings, worst and late first landings."""
    per_poll = polls.groupBy("book", "poll_ts").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("landed_at").alias("_first"))
    lag = (F.unix_micros("_first") - F.unix_micros("poll_ts")) / F.lit(1_000_000.0)
    per_poll = per_poll.withColumn("_lag", lag)
    return (per_poll.groupBy("book", F.to_date("poll_ts").alias("day")).agg(
        F.sum("_rows").cast(T.LongType()).alias("n_rows"), F.count(F.lit(1)).alias("n_polls"),
        F.max("_lag").cast(T.DoubleType()).alias("max_lag_s"),
        F.count_if(F.col("_lag") > late_seconds).alias("n_late"))
        .withColumn("n_relanded", F.col("n_rows") - F.col("n_polls"))
        .select("book", "day", "n_rows", "n_polls", "n_relanded", "max_lag_s", "n_late"))


def spread_daily_stats(records: DataFrame) -> DataFrame:
    """Per book and UTC day: count, min, max and mean spread, mean bid and ask."""
    return records.groupBy("book", F.to_date("poll_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"), F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"), F.avg("spread").alias("avg_spread"),
        F.avg("bid").alias("avg_bid"), F.avg("ask").alias("avg_ask"))


def spread_quantiles(records: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p90, p99 of the spread per book and day (rank error ``n / accuracy``)."""
    q = F.percentile_approx("spread", [0.5, 0.9, 0.99], accuracy)
    return (records.groupBy("book", F.to_date("poll_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_records"), q.alias("_q"))
            .select("book", "day", "n_records", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def mid_price_ohlc(records: DataFrame, seconds: int = 600) -> DataFrame:
    """Open, high, low, close of ``(bid + ask) / 2`` per book in clock-aligned windows."""
    mid = (F.col("bid") + F.col("ask")) / F.lit(2.0)
    rows = records.select("book", "poll_ts", mid.alias("mid"),
                          B.floor_time("poll_ts", seconds).alias("window_start"))
    return rows.groupBy("book", "window_start").agg(
        F.min_by("mid", "poll_ts").alias("open"), F.max("mid").alias("high"),
        F.min("mid").alias("low"), F.max_by("mid", "poll_ts").alias("close"),
        F.count(F.lit(1)).alias("n_records")).select(
        "book", "window_start", "open", "high", "low", "close", "n_records")


def crossed_book_ticks(records: DataFrame) -> DataFrame:
    """Records of crossed or locked books (best bid not below best ask)."""
    return records.where(F.col("bid") >= F.col("ask")).select(*RECORD_COLUMNS)


def tick_gaps(records: DataFrame, max_gap_s: float = 5.0) -> DataFrame:
    """Consecutive records of a book more than ``max_gap_s`` apart."""
    prev = with_previous(records.select("book", "poll_ts"), ["book"], "poll_ts", [])
    gap = (F.unix_micros("poll_ts") - F.unix_micros("prev_poll_ts")) / F.lit(1_000_000.0)
    return (prev.withColumn("gap_s", gap).where(F.col("gap_s") > max_gap_s)
            .select("book", F.col("prev_poll_ts").alias("gap_start"),
                    F.col("poll_ts").alias("gap_end"), "gap_s"))


def alert_episodes(records: DataFrame, levels: DataFrame, max_gap_s: float = 5.0) -> DataFrame:
    """Maximal runs of consecutive alerting records per book and threshold.

    A run continues while each record exceeds the threshold and follows the previous record of
    the book within ``max_gap_s``. Each alerting record finds its episode's start as a running
    maximum of start times (bucketed per key), then episodes are aggregated.
    """
    prev = with_previous(records.select("book", "poll_ts", "spread"), ["book"], "poll_ts",
                         ["spread"])
    alerting = prev.join(_levels(levels).distinct(), F.col("spread") > F.col("threshold"), "inner")
    gap = (F.unix_micros("poll_ts") - F.unix_micros("prev_poll_ts")) / F.lit(1_000_000.0)
    continues = (F.col("prev_spread") > F.col("threshold")) & (gap <= max_gap_s)
    starts = alerting.withColumn(
        "_start", F.when(F.coalesce(continues, F.lit(False)), F.lit(None)).otherwise(F.col("poll_ts")))
    runs = cumulative(starts, ["book", "threshold"], "poll_ts",
                      maxes={"episode_start": F.col("_start")}, bucket_seconds=86_400)
    return runs.groupBy("book", "threshold", "episode_start").agg(
        F.max("poll_ts").alias("episode_end"), F.count(F.lit(1)).alias("n_records"),
        F.max("spread").alias("max_spread"))


def alert_daily_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per book, threshold and day of the record's timestamp text."""
    day = F.to_date(F.substring("orderbook_timestamp", 1, 10))
    return alerts.groupBy("book", "threshold", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_alerts"))


def order_book_depth(polls: DataFrame, books=DEFAULT_BOOKS, band_pct: float = 1.0) -> DataFrame:
    """Bid and ask volume within ``band_pct`` percent of the mid price, per spread record."""
    def twice_mid(bids, asks):
        return B.exact_number(F.get(bids, 0)["price"]) + B.exact_number(F.get(asks, 0)["price"])

    records = spread_records(polls, books, measures={
        "_bids": lambda bids, asks: B.side_depth(bids, twice_mid(bids, asks), band_pct),
        "_asks": lambda bids, asks: B.side_depth(asks, twice_mid(bids, asks), band_pct)})
    return records.select(
        "orderbook_timestamp", "book", ((F.col("bid") + F.col("ask")) / F.lit(2.0)).alias("mid"),
        F.col("_bids.volume").alias("bid_volume"), F.col("_asks.volume").alias("ask_volume"),
        F.col("_bids.levels").alias("bid_levels"), F.col("_asks.levels").alias("ask_levels"))


def market_order_cost(polls: DataFrame, books=DEFAULT_BOOKS, order_value: float = 100_000.0) -> DataFrame:
    """What a market order of ``order_value`` would have got on each side of every record."""
    records = spread_records(polls, books, measures={
        "_buy": lambda bids, asks: B.market_order(asks, order_value, buy=True),
        "_sell": lambda bids, asks: B.market_order(bids, order_value, buy=False)})
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"_{side}").alias("order"))
                      for side in ("buy", "sell")])
    return records.select("orderbook_timestamp", "book", F.inline(sides)).select(
        "orderbook_timestamp", "book", "side", "order.filled_value", "order.filled_amount",
        "order.best_price",
        F.try_divide("order.filled_value", "order.filled_amount").alias("avg_price"))


def monitor_runs(polls: DataFrame, books=DEFAULT_BOOKS, max_gap_s: float = 5.0) -> DataFrame:
    """The monitor's runs (ticks at most ``max_gap_s`` apart) and what each holds per book.

    A tick is a poll time of any book. Downtime lies between runs; failed polls lie inside them.
    """
    def seconds(later, earlier):
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

    ticks = with_previous(polls.select("poll_ts").distinct(), [], "poll_ts", [])
    starts = F.when(seconds("poll_ts", "prev_poll_ts") <= max_gap_s, F.lit(None)).otherwise(F.col("poll_ts"))
    ticks = cumulative(ticks.withColumn("_start", starts), [], "poll_ts",
                       maxes={"run_start": F.col("_start")}, bucket_seconds=86_400).select("poll_ts", "run_start")
    runs = ticks.groupBy("run_start").agg(F.max("poll_ts").alias("run_end"), F.count("*").alias("n_ticks"))

    firsts = first_landings(poll_facts(polls.where(F.col("book").isin(*books))))
    usable = F.coalesce(is_usable_poll(firsts), F.lit(False))
    marked = firsts.select("book", "poll_ts", F.when(usable, F.col("poll_ts")).alias("_record"))
    records = with_previous(marked.where("_record IS NOT NULL").select("book", "poll_ts"), ["book"], "poll_ts", [])
    polled = marked.join(records, ["book", "poll_ts"], "left").join(ticks, "poll_ts")
    within = F.when(F.col("prev_poll_ts") >= F.col("run_start"), seconds("poll_ts", "prev_poll_ts"))
    per_book = polled.groupBy("run_start", "book").agg(
        F.count("*").alias("n_polls"), F.count("_record").alias("n_records"),
        F.max(within).alias("longest_gap_s"))
    every = runs.withColumn("book", F.explode(F.array(*[F.lit(b) for b in books])))
    none = F.lit(0).cast("long")
    return every.join(per_book, ["run_start", "book"], "left").select(
        "run_start", "book", "run_end", "n_ticks", F.coalesce("n_polls", none).alias("n_polls"),
        F.coalesce("n_records", none).alias("n_records"), "longest_gap_s")
