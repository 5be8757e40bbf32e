"""Tests for decoding and capturing broker messages. All bodies, including malformed ones, are synthetic."""

from tests.support import FileStreamSource, assert_rows, to_records, utc
from triagelake.operators.messages import decode_messages
from triagelake.sources.broker import to_messages
from triagelake.sources.datasets import MESSAGE_COLUMNS
from triagelake.streaming.capture import (
    REJECTED_MESSAGES_TABLE,
    capture_messages,
    quarantine_messages,
)

ENQUEUED_AT = utc("2026-07-08 10:00")
VALID_BODY = '{"event_id": "a", "arrival_time": "2026-07-08T10:00:00Z"}'

REJECTION_REASON_BY_BODY = {
    **dict.fromkeys([None, "", "   "], "empty_body"),
    **dict.fromkeys(
        [
            "\n",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY[:20],
        ],
        "not_an_object",
    ),
    **dict.fromkeys(
        [
            VALID_BODY + VALID_BODY,
            f"{VALID_BODY},{VALID_BODY}",
            VALID_BODY + " x",
            VALID_BODY + "]}",
            VALID_BODY + ",{}]}",
        ],
        "not_an_object",
    ),
    **dict.fromkeys(
        ["{'event_id': 'a'}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": "\t"}'],
        "not_an_object",
    ),
    **{
        f'{{"attendance_type": {value}}}': "wrong_type"
        for value in (
            '"2"',
            '""',
            "1.5",
            "2.0",
            "2e0",
            "2147483648",
            "1" + "0" * 50,
            "true",
            "[2]",
            "{}",
        )
    },
    '{"attendance_type": {"a": 1, "a": 2}}': "wrong_type",
    **dict.fromkeys(
        [
            "{}",
            f"\n {VALID_BODY}\r\n",
            '{"attendance_type": null}',
            '{"attendance_type": -2147483648}',
        ]
    ),
    **dict.fromkeys(
        [
            '{"malformed": "x", "items": 1}',
            '{"attendance_type": "x", "attendance_type": 1}',
        ]
    ),
    **dict.fromkeys(
        [
            f'{{"n": {"9" * 1200}}}',
            f'{{"{"n" * 60_000}": 1}}',
            f'{{"n": {"[" * 2000}{"]" * 2000}}}',
        ]
    ),
    **dict.fromkeys(
        ['{"n": [NaN]}', '{"n": 1.5} x', '[{"n": 1.5}]', '{"n": ' + "[" * 100_000],
        "not_an_object",
    ),
}


def test_decode_accepts_only_single_valid_json_object(frame):
    decoded_df = decode_messages(
        frame([(body,) for body in REJECTION_REASON_BY_BODY], "body string")
    )
    assert (
        dict(to_records(decoded_df.select("body", "reason")))
        == REJECTION_REASON_BY_BODY
    )


def test_decode_matches_exact_field_names_and_preserves_text(frame):
    expected_by_body = {
        '{"attendance_type": 3, "extra": {"event_id": "no"}, "event_id": " \\u00e9\\n\\"q\\" "}': (
            ' é\n"q" ',
            3,
        ),
        '{"event_id": "first", "event_id": "last", "EVENT_ID": "other"}': (
            "last",
            None,
        ),
        '{"event_id": "first", "event_id": null, "attendance_type": 1, "attendance_type": null}': (
            None,
            None,
        ),
        '{"event_id": 17}': ("17", None),
        '{"event_id": { "a" : [1, true, null] }}': ('{"a":[1,true,null]}', None),
        '{"event_id": ""}': ("", None),
        '{"event_id": 1e999, "attendance_type": -0}': ("1e999", 0),
        '{"event_id": 0.1000000000000000000001, "attendance_type": 2}': (
            "0.1000000000000000000001",
            2,
        ),
    }
    decoded_df = decode_messages(
        frame([(body,) for body in expected_by_body], "body string")
    )
    assert_rows(
        decoded_df.select("body", "event_id", "attendance_type"),
        [(body, *row) for body, row in expected_by_body.items()],
    )


def test_capture_resumes_without_data_loss_or_duplicates(spark, lakehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path / "broker", MESSAGE_COLUMNS)
    for bodies in (
        {1: VALID_BODY, 2: "{", 3: "{}"},
        {4: VALID_BODY, 5: '{"event_id": "b", "arrival_time": "soon"}'},
    ):
        source.deliver(
            [(message_id, 0, ENQUEUED_AT, body) for message_id, body in bodies.items()]
        )
        capture_messages(source.stream, lakehouse)
        quarantined_df = quarantine_messages(source.stream, lakehouse)

    captured_df = spark.table("bronze.ae_events_stream").filter(
        "ingested_at IS NOT NULL"
    )
    assert_rows(
        captured_df.select("message_id", "event_id"),
        [(1, "a"), (3, None), (4, "a"), (5, "b")],
    )
    assert_rows(
        lakehouse.audit.table(REJECTED_MESSAGES_TABLE),
        [(2, ENQUEUED_AT, "not_an_object", "{", 0)],
    )
    expected_reasons = [
        (2, "not_an_object"),
        (3, "no_event_id"),
        (5, "bad_arrival_time"),
    ]
    assert_rows(quarantined_df.select("message_id", "reason"), expected_reasons)


def test_message_ids_are_unique_across_broker_partitions(frame):
    rows = [(0, 5, ENQUEUED_AT, "é".encode()), (1, 5, ENQUEUED_AT, None)]
    messages_df = to_messages(
        frame(rows, "partition int, offset bigint, timestamp timestamp, value binary")
    )
    assert messages_df.dtypes == list(MESSAGE_COLUMNS.items())
    assert_rows(
        messages_df, [(5, 0, ENQUEUED_AT, "é"), (2**48 + 5, 1, ENQUEUED_AT, None)]
    )
