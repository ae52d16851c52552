"""Small hand-made inputs shared by the unit tests.

All numbers, names and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from dialtone.sources.tables import CELLS, CONTACT_LINES, MESSAGES, REQUESTS

# Made-up call messages: corrections, a replay, a redelivery, an extra key,
# a year-boundary call, an impossible date and three rejects.
WIRE_LINES = [
    (1, '{"call1":"13800000001","call2":"13800000002","calltime":"20180101000000","duration":"0000"}'),
    (2, '{"call1":"13800000001","call2":"13800000002","calltime":"20180131235959","duration":"0123"}'),
    (3, '{"call1":"13800000001","call2":"01000000003","calltime":"20180201000000","duration":"2999"}'),
    (4, '{"call1":"13800000002","call2":"13800000001","calltime":"20180101000000","duration":"0060"}'),
    (5, '{"call1":"13800000001","call2":"13800000002","calltime":"20180131235959","duration":"0045"}'),
    (6, '{"call1":"13800000002","call2":"13800000001","calltime":"20180101000000","duration":"0060"}'),
    (7, '{"call1":"01000000003","call2":"13800000001","calltime":"20181231235959","duration":"0007","x":1}'),
    (8, '{"call1":"13800000001","call2":"13800000002","calltime":"20190101000000","duration":"0300"}'),
    (9, '{"call1":"13800000001","call2":"13800000002","calltime":"20180230000000","duration":"abcd"}'),
    (10, '{"call1":"13800000001","calltime":"20180301000000","duration":"0001"}'),
    (11, '{"call1":'),
    (12, '{"call1":"13800000001","call2":"13800000002","calltime":"2018","duration":"0001"}'),
]

EXPECTED_CALLS = {
    ("13800000001", "13800000002", "20180101000000"): (1, 0),
    ("13800000001", "01000000003", "20180201000000"): (3, 2999),
    ("13800000001", "13800000002", "20180131235959"): (5, 45),
    ("13800000002", "13800000001", "20180101000000"): (6, 60),
    ("01000000003", "13800000001", "20181231235959"): (7, 7),
    ("13800000001", "13800000002", "20190101000000"): (8, 300),
    ("13800000001", "13800000002", "20180230000000"): (9, None),
}

EXPECTED_MONTHLY = {
    ("01000000003", "201812"): 1,
    ("13800000001", "201801"): 2,
    ("13800000001", "201802"): 2,
    ("13800000001", "201901"): 1,
    ("13800000002", "201801"): 1,
}

EXPECTED_PAIRS = {
    ("01000000003", "13800000001"): 1,
    ("13800000001", "01000000003"): 1,
    ("13800000001", "13800000002"): 4,
    ("13800000002", "13800000001"): 1,
}

BASE_TS = dt.datetime(2018, 6, 1, 12, 0, 0)


def messages_df(spark, lines=WIRE_LINES, copies=(2,)):
    """Message log rows for ``lines``; the seqs in ``copies`` are delivered twice."""
    rows = []
    for seq, value in lines:
        row = (seq, seq % 3, seq, BASE_TS + dt.timedelta(minutes=seq), value)
        rows.append(row)
        if seq in copies:
            rows.append(row)
    return spark.createDataFrame(rows, MESSAGES)


# Made-up directory lines (the third line has no name, the fourth an empty one).
CONTACT_ROWS = [
    (1, "13800000001\t张三"),
    (2, '13800000002\t"Bo"\textra'),
    (3, "13800000009"),
    (4, "13800000008\t"),
    (5, "01000000003\tCam"),
    (6, "\tNoNumber"),
    (7, "13800000001\tZhang San\r"),
    (8, ""),
]


def contacts_df(spark, rows=CONTACT_ROWS):
    return spark.createDataFrame(rows, CONTACT_LINES)


# Made-up lookup requests: a span across a year end, one from a mid-month
# day, a reversed span and reversed days inside one month.
REQUEST_ROWS = [
    (1, "13301234567", "20181010120000", "201901"),
    (2, "13800000001", "20180115", "20180201"),
    (3, "13800000001", "201803", "201801"),
    (4, "13800000002", "20180131", "20180101"),
    (5, None, "201801", "201802"),
    (6, "13800000001", "2018-03", "201804"),
    (7, "13800000001", "201801", "201813"),
]

EXPECTED_RANGES = [
    (1, "13301234567", "201810", 0),
    (1, "13301234567", "201811", 1),
    (1, "13301234567", "201812", 4),
    (1, "13301234567", "201901", 3),
    (2, "13800000001", "201801", 5),
    (2, "13800000001", "201802", 4),
    (4, "13800000002", "201801", 2),
]


def requests_df(spark, rows=REQUEST_ROWS):
    return spark.createDataFrame(rows, REQUESTS)


def cells_df(spark, rows):
    return spark.createDataFrame(rows, CELLS)
