"""Spread records, alerts, batches and feed statistics on built polls."""

from __future__ import annotations

import datetime as dt
import glob
import json

from ledgerflow.operators import spreads as S

POLL_SCHEMA = "poll_ts timestamp, book string, http_status int, body string, landed_at timestamp"


# Order-book bodies and polls here are made up for these tests, broken ones on purpose.


def _body(bids, asks) -> str:
    side = lambda prices: [{"book": "btc_mxn", "price": p, "amount": "1"} for p in prices]
    return json.dumps({"success": True, "payload": {"bids": side(bids), "asks": side(asks)}})


def _poll(sec, bids, asks, status=200, book="btc_mxn", landed_after=1, body=None):
    ts = dt.datetime(2024, 3, 1, 0, 0, 0) + dt.timedelta(seconds=sec)
    return (ts, book, status, body if body is not None else _body(bids, asks),
            ts + dt.timedelta(seconds=landed_after))


def test_records_use_element_zero_and_skip_unusable_polls(spark):
    polls = [
        _poll(0, ["98", "99"], ["100"]),              # element 0, not the best bid
        _poll(1, ["101"], ["100"]),                   # crossed book: negative spread
        _poll(2, ["99"], ["0"]),                      # zero ask
        _poll(3, [], ["100"]),                        # one-sided
        _poll(4, ["99"], ["100"], status=500),        # failed request
        _poll(5, None, None, body='{"payload":'),     # truncated JSON
        _poll(6, ["x"], ["100"]),                     # price not a number
        _poll(7, ["99"], ["100"], book="eth_mxn"),    # book not monitored
    ]
    recs = S.spread_records(spark.createDataFrame(polls, POLL_SCHEMA))
    got = sorted((r.orderbook_timestamp, r.bid, r.ask, r.spread) for r in recs.collect())
    assert got == [("2024-03-01T00:00:00.000000", 98.0, 100.0, 2.0),
                   ("2024-03-01T00:00:01.000000", 101.0, 100.0, -1.0)]


def test_earliest_landing_counts(spark):
    first = _poll(0, ["90"], ["100"], landed_after=5)
    late_copy = _poll(0, ["99"], ["100"], landed_after=600)
    recs = S.spread_records(spark.createDataFrame([late_copy, first], POLL_SCHEMA)).collect()
    assert [(r.bid, r.ask) for r in recs] == [(90.0, 100.0)]


def test_alerts_are_strict_and_one_per_threshold(spark):
    polls = [_poll(0, ["99"], ["100"]), _poll(1, ["99.95"], ["100"])]
    levels = spark.createDataFrame([(1, 0.1), (2, 0.5), (3, 1.0)], "level_id long, threshold_pct double")
    alerts = S.spread_alerts(S.spread_records(spark.createDataFrame(polls, POLL_SCHEMA)), levels)
    assert sorted(r.threshold for r in alerts.collect()) == [0.1, 0.5]


def test_poll_health_counts_add_up(spark):
    polls = [_poll(0, ["99"], ["100"]), _poll(1, [], ["100"]), _poll(2, ["99"], ["0"]),
             _poll(3, None, None, body="oops"), _poll(4, ["1"], ["2"], status=429)]
    row = S.poll_health(spark.createDataFrame(polls, POLL_SCHEMA)).first()
    assert (row.n_polls, row.n_http_error, row.n_bad_body, row.n_one_sided, row.n_bad_price,
            row.n_usable) == (5, 1, 1, 1, 1, 1)


def test_episodes_and_gaps(spark):
    spreads = [0.2, 0.3, 0.05, 0.4, 0.4]
    secs = [0, 1, 2, 3, 20]
    polls = [_poll(s, ["%.4f" % (100 - sp)], ["100"]) for s, sp in zip(secs, spreads)]
    recs = S.spread_records(spark.createDataFrame(polls, POLL_SCHEMA))
    levels = spark.createDataFrame([(1, 0.1)], "level_id long, threshold_pct double")
    eps = sorted((r.episode_start.second, r.episode_end.second, r.n_records)
                 for r in S.alert_episodes(recs, levels).collect())
    assert eps == [(0, 1, 2), (3, 3, 1), (20, 20, 1)]
    gaps = [(r.gap_start.second, r.gap_end.second, r.gap_s) for r in S.tick_gaps(recs).collect()]
    assert gaps == [(3, 20, 17.0)]
