import json
import re

from stationcast.operators import snapshots
from stationcast.plans import ingestion, ingestion_sql
from tests.support import (
    at,
    collect_dicts,
    make_station_record,
    collect_single_row,
    payload,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    create_snapshots_df,
)


def make_record_without(*keys, **overrides):
    return {
        key: value
        for key, value in make_station_record(**overrides).items()
        if key not in keys
    }


# Synthetic records, most of them deliberately invalid, paired with the expected error.
RECORD_CASES = [
    (make_station_record(), None),
    (make_station_record(free_bikes=0, empty_slots=32767), None),
    (make_station_record(latitude=0, longitude=999.0), None),
    (make_station_record(latitude=1e-7, longitude=10**25), None),
    (make_station_record(name=" ", id=" "), None),
    (make_station_record(extra={"id": 5}), None),
    (3, "not_an_object"),
    (None, "not_an_object"),
    ([make_station_record()], "not_an_object"),
    (json.dumps(make_station_record()), "not_an_object"),
    ({}, "missing_field:id"),
    (make_record_without("id", ID="a"), "missing_field:id"),
    (make_record_without("empty_slots", "name"), "missing_field:name"),
    (
        make_record_without("empty_slots", timestamp="soon", id=7),
        "missing_field:empty_slots",
    ),
    (make_station_record(timestamp=None), "bad_timestamp"),
    (make_station_record(timestamp=1772353800), "bad_timestamp"),
    (make_station_record(timestamp="2026", id=7), "bad_timestamp"),
    (make_station_record(id=7, free_bikes="8"), "bad_type:id"),
    (make_station_record(name={"en": "Mill Lane"}), "bad_type:name"),
    (make_station_record(latitude="51.5"), "bad_type:latitude"),
    (make_station_record(longitude=False), "bad_type:longitude"),
    (make_station_record(free_bikes="8", name=None), "bad_type:free_bikes"),
    (make_station_record(free_bikes=8.0), "bad_type:free_bikes"),
    (make_station_record(free_bikes=8.5), "bad_type:free_bikes"),
    (make_station_record(free_bikes=2**63), "bad_type:free_bikes"),
    (make_station_record(empty_slots=True), "bad_type:empty_slots"),
    (make_station_record(id=""), "validation_failed"),
    (make_station_record(name=""), "validation_failed"),
    (make_station_record(id=None), "validation_failed"),
    (make_station_record(latitude=None), "validation_failed"),
    (make_station_record(free_bikes=None), "validation_failed"),
    (make_station_record(free_bikes=-1), "validation_failed"),
    (make_station_record(empty_slots=32768), "validation_failed"),
    (make_station_record(empty_slots=2**63 - 1), "validation_failed"),
]

# Synthetic payloads that are deliberately malformed.
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "<html>gone</html>",
    payload(make_station_record())[:-5],
    payload(make_station_record()) + " trailing words",
    payload(make_station_record()) + "]",
    payload(make_station_record()) + "," + payload(make_station_record()),
    f"[{payload(make_station_record())}]",
    json.dumps(payload(make_station_record())),
    '{"network": {"stations": null}}',
    '{"network": {"stations": {"count": 0}}}',
    '{"network": {"stations": "[]"}}',
    '{"Network": {"stations": []}}',
    "{'network': {'stations': []}}",
]


def route_payloads(spark, *payloads):
    return snapshots.route_snapshots(create_snapshots_df(spark, *payloads))


def test_valid_record_is_mapped_to_typed_columns(spark):
    text = json.dumps(
        {
            "network": {
                "stations": [make_station_record(name='Café "Nord" 北', id=" A ")]
            }
        },
        indent=2,
    )
    assert collect_single_row(
        snapshots.get_mapped_records(route_payloads(spark, text))
    ) == {
        "snapshot_id": 1,
        "record_index": 0,
        "station_id": " A ",
        "station_name": 'Café "Nord" 北',
        "latitude": 51.5,
        "longitude": -0.25,
        "observed_at": at(8, 30),
        "free_bikes": 8,
        "empty_slots": 12,
    }


def test_rejected_records_preserve_content_and_report_first_error(spark):
    routed_df = route_payloads(spark, payload(*(case for case, _ in RECORD_CASES)))

    rejects = collect_sorted_rows(
        snapshots.get_rejected_records(routed_df),
        "record_index",
        "station_data",
        "error",
    )
    assert [(index, json.loads(text), error) for index, text, error in rejects] == [
        (index, case, error)
        for index, (case, error) in enumerate(RECORD_CASES)
        if error
    ]
    assert collect_sorted_rows(
        snapshots.get_mapped_records(routed_df), "record_index"
    ) == [
        (index,)
        for index, (_, error) in enumerate(RECORD_CASES)
        if error in (None, "validation_failed")
    ]
    assert collect_sorted_rows(
        snapshots.get_snapshot_arrivals(routed_df), "arrival_index"
    ) == [(index,) for index, (_, error) in enumerate(RECORD_CASES) if error is None]


def test_malformed_payload_is_quarantined_in_full(spark):
    assert collect_sorted_rows(
        snapshots.get_rejected_records(route_payloads(spark, *BAD_PAYLOADS))
    ) == [
        (snapshot_id, -1, "bad_snapshot", text)
        for snapshot_id, text in enumerate(BAD_PAYLOADS, start=1)
    ]


def test_duplicate_json_key_keeps_last_value_regardless_of_session_config(spark):
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    text = payload(make_station_record()).replace(
        '"free_bikes"', '"extra": {"a": 1, "a": 2}, "free_bikes": 1, "free_bikes"'
    )
    assert collect_sorted_rows(
        snapshots.get_snapshot_arrivals(route_payloads(default_session, text)),
        "free_bikes",
    ) == [(8,)]


def test_payload_with_forged_end_marker_is_rejected(spark):
    # Synthetic payload crafted to imitate the end-of-document marker.
    forged_payload = payload(make_station_record()) + ',"end of document"] junk'
    assert collect_sorted_rows(
        snapshots.get_rejected_records(route_payloads(spark, forged_payload)), "error"
    ) == [("bad_snapshot",)]


def test_rejected_records_preserve_numeric_literals(spark):
    def parse_with_raw_numbers(text):
        return json.loads(text, parse_int=str.encode, parse_float=str.encode)

    valid_json = json.dumps(
        make_station_record(name='No. 1.50, "2.0" \\', extra=[1.5, {"n": -7}])
    )
    literals = ["8.0", "1e999", "1" * 41, "-0.0", "8E0", "0.1" + "2" * 40, "8.5"]
    records = [
        valid_json.replace('"free_bikes": 8', f'"free_bikes": {literal}')
        for literal in literals
    ]
    payloads = [
        payload(make_station_record(), "record").replace('"record"', text)
        for text in records
    ]
    rejects = collect_sorted_rows(
        snapshots.get_rejected_records(route_payloads(spark, *payloads)),
        "snapshot_id",
        "record_index",
        "station_data",
    )
    assert [(index, parse_with_raw_numbers(text)) for _, index, text in rejects] == [
        (1, parse_with_raw_numbers(text)) for text in records
    ]


def test_unpaired_surrogates_are_replaced_without_failing(spark):
    # Synthetic input that deliberately mixes unpaired surrogates with similar-looking valid text.
    replacement = "\N{REPLACEMENT CHARACTER}"
    valid_text = "\U0001f6b2 \\\U0001f6b2 \\ud800 é" * 20_000
    routed_df = route_payloads(
        spark,
        payload(
            make_station_record(
                name=f"\udc00{valid_text}\\\ud800", extra={"\ud800": 1, "\ud801": 2}
            )
        ),
    )
    assert collect_sorted_rows(
        snapshots.get_snapshot_arrivals(routed_df), "station_name"
    ) == [(f"{replacement}{valid_text}\\{replacement}",)]


def test_counts_cover_every_snapshot_and_include_duplicates(spark):
    counts_df = snapshots.snapshot_counts(
        route_payloads(
            spark,
            payload(make_station_record(), make_station_record(), None),
            payload(),
            "{",
        )
    )
    assert collect_sorted_rows(counts_df) == [
        (1, True, 3, 2, 2, 1),
        (2, True, 0, 0, 0, 0),
        (3, False, 0, 0, 0, 0),
    ]


def test_timestamps_are_parsed_regardless_of_other_fields(spark):
    routed_df = route_payloads(
        spark,
        payload(
            {"timestamp": "2026-03-01"}, {"timestamp": "soon"}, {"timestamp": 5}, 5
        ),
    )
    assert collect_sorted_rows(snapshots.get_parsed_timestamps(routed_df)) == [
        (1, 0, "2026-03-01", at(0)),
        (1, 1, "soon", None),
    ]


def test_payloads_and_timestamps_are_parsed_once(spark, tiny_dir):
    plan = get_physical_plan(ingestion.map_records(spark, tiny_dir))
    # The second parse is conditional: it only runs for payloads with numbers that VARIANT would alter.
    assert plan.count("parseJson") == 2
    assert re.search(
        r"CASE WHEN RLIKE\(payload.* THEN try_variant_get\(static_invoke\(\w+\.parseJson",
        plan,
    )
    assert plan.count("RLIKE(raw_text") == 1


def test_sample_feed_quarantine_matches_sql(spark, data_dir):
    def index_by_record_key(rows):
        return {
            (row["snapshot_id"], row["record_index"]): (
                row["error"],
                (
                    row["station_data"]
                    if row["error"] == "bad_snapshot"
                    else json.loads(row["station_data"])
                ),
            )
            for row in rows
        }

    expected = run_sql(data_dir, ingestion_sql.REJECTS_AS_WRITTEN).to_pylist()
    actual = collect_dicts(ingestion.quarantine_records(spark, data_dir))
    assert len(actual) == len(expected) > 0
    assert index_by_record_key(actual) == index_by_record_key(expected)
