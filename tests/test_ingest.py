"""Feed messages to Bronze and Silver."""

import json

import pytest
from tickforge.operators import ingest


def test_message_cases(spark):
    # Made-up feed messages covering each edge of the trade rule.
    cases = {
        1: ('{"stream":"btcusdt@trade","data":{"e":"trade","E":1741860725125,"s":"BTCUSDT",'
            '"t":1,"p":"81234.5","q":"0.37","T":1,"m":false,"M":true}}', "trade"),
        2: ('{"e":"trade","E":1735689601000,"s":"ETHUSDT","t":2,"p":"abc","q":"1,5","m":true}', "trade"),
        3: ('{"e":"aggTrade","E":1}', "other"),
        4: ('{"e":"TRADE","E":1}', "other"),
        5: ('{"E":1}', "other"),
        6: ('{"data":null,"e":"trade"}', "malformed"),
        7: ('[{"e":"trade"}]', "malformed"),
        8: ('{"e":"trade"', "malformed"),
        9: ("ping", "malformed"),
        10: ('﻿{"e":"trade"}', "malformed"),
        11: ('{"data":"{\\"e\\":\\"trade\\"}"}', "malformed"),
        12: ('{"e":5}', "other"),
    }
    feed = spark.createDataFrame([(0, k, None, v) for k, (v, _) in cases.items()],
                                 "broker_partition int, broker_offset long, ingest_ts timestamp, value string")
    got = {r.broker_offset: (r.outcome, r.event_type) for r in ingest.triage(feed).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[1] for k, v in cases.items()}
    assert got[3][1] == "aggTrade" and got[12][1] is None
    silver = {r.trade_id: r for r in ingest.feed_to_silver(feed).collect()}
    assert silver[1].price == 81234.5 and silver[1].m is False and silver[1].symbol == "BTCUSDT"
    assert silver[2].price is None and silver[2].volume is None and silver[2].m is True


def test_intake_of_unusual_messages(spark):
    # Made-up messages: text after the object, repeated keys, long integers, odd numbers, nested data.
    texts = ['{"e":"trade","t":1} trailing', '{"e":"trade","t":2}{"e":"trade","t":3}', '{"e":"trade","t":4,"x":1,"x":2}',
             '{"data":{"e":"trade","t":5,"n":12345678901234567890123456789012345678901234567890}}',
             '{"e":"trade","t":6,"p":"1.5d","q":"NaN"}', '{"e":"trade","t":7,"p":"0x1p3","q":" 2e1 "}',
             '{"data":{"e":"trade","t":8,"data":{"e":"other"}}}', '{"e":"trade","t":9},1', '']
    feed = spark.createDataFrame([(0, i, None, t) for i, t in enumerate(texts)],
                                 "broker_partition int, broker_offset long, ingest_ts timestamp, value string")
    outcomes = [r.outcome for r in ingest.triage(feed).orderBy("broker_offset").collect()]
    assert outcomes == ["malformed"] * 2 + ["trade"] * 5 + ["malformed"] * 2
    published = ingest.keep_trades(feed)
    payloads = {r.broker_offset: r.payload for r in published.collect()}
    assert json.loads(payloads[3])["n"] == 12345678901234567890123456789012345678901234567890
    silver = {r.trade_id: (r.price, r.volume) for r in ingest.parse_trades(published).collect()}
    assert silver == {4: (None, None), 5: (None, None), 6: (None, None), 7: (None, 20.0), 8: (None, None)}


def test_tables_read_before_their_first_write(spark, tmp_path):
    from tickforge.plans import bars, market, tables
    assert tables.latest_table_version(spark, str(tmp_path)).first()[0] == 0
    for plan in (tables.table_snapshot, tables.table_history, market.latest_bars, bars.ohlcv_minute_bars):
        assert plan(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("wrapped", [True, False])
def test_published_numbers_keep_every_digit(spark, wrapped):
    # Made-up trades with numbers that a double cannot hold.
    payloads = ['{"e":"trade","x":0.12345678901234567890123}', '{ "e" : "trade", "x":1e400 , "y":[{"data":-2.50E-3}]}',
                '{"e":"trade","x":12345678901234567890123456789012345678901234567890}', '{"e":"trade","s":"\\u00e9 \\"data\\":1e5,"}']
    texts = [f'{{"stream" : "a\\"b", "data": {p} , "z":null}}' if wrapped else p for p in payloads]
    feed = spark.createDataFrame([(0, i, None, t) for i, t in enumerate(texts)],
                                 "broker_partition int, broker_offset long, ingest_ts timestamp, value string")
    assert [r.payload for r in ingest.keep_trades(feed).orderBy("broker_offset").collect()] == payloads


def test_the_last_of_repeated_payloads_is_published(spark):
    # Made-up messages with two payloads, with and without long numbers.
    texts = ['{"data":{"e":"kline"},"data":{"e":"trade","t":1}}', '{"data":{"e":"trade","t":2},"data":{"e":"kline"}}',
             '{"data":{"e":"kline"},"data":{"e":"trade","t":3,"x":0.12345678901234567}}']
    feed = spark.createDataFrame([(0, i, None, t) for i, t in enumerate(texts)],
                                 "broker_partition int, broker_offset long, ingest_ts timestamp, value string")
    published = {r.broker_offset: json.loads(r.payload)["t"] for r in ingest.keep_trades(feed).collect()}
    assert published == {0: 1, 2: 3}
