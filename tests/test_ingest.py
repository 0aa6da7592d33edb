"""Compare raw document ingestion with Python's XML, JSON and CSV parsers. The malformed documents are synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta, timezone
from xml.etree import ElementTree

import pandas as pd
import pytest
from panelcast.plans.ingest.planning import download_request_plan
from panelcast.plans.ingest.uploads import price_csv_load, weather_csv_load
from panelcast.sources.csv_files import (
    explode_csv_records,
    parse_csv_files,
    read_csv_files,
)
from panelcast.sources.tables import MEASUREMENTS
from tests import awkward
from tests.awkward import write_table
from tests.helpers import assert_same_rows, read, read_csv, to_pandas

BOM = "\ufeff"
PARSE_ERRORS = (
    ElementTree.ParseError,
    ValueError,
    TypeError,
    KeyError,
    IndexError,
    AttributeError,
)


def period(*amounts, start="2024-03-01T23:00Z", resolution="PT60M"):
    points = "".join(
        f"<Point><position>{position}</position><price.amount>{amount}</price.amount></Point>"
        for position, amount in enumerate(amounts, start=1)
    )
    interval = f"<timeInterval><start>{start}</start></timeInterval>" if start else ""
    return f"<TimeSeries><Period>{interval}<resolution>{resolution}</resolution>{points}</Period></TimeSeries>"


def make_xml_document(*periods):
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<Prices xmlns="urn:example:prices">{"".join(periods)}</Prices>'


DOCUMENTS = [
    (None, make_xml_document(period("NaN", 45.5, " NaN ", -1), period(1, 2, 3, 4, 5))),
    (
        None,
        make_xml_document(
            period(7, 8, 9, start=" 2024-03-02T04:30:00+01:00 ", resolution=" PT15M ")
        ),
    ),
    (
        None,
        make_xml_document(
            period(1, 2, start="2024-03-05T00:00Z", resolution="P1D"),
            "<TimeSeries/>",
            period(start=None),
        ),
    ),
    (
        None,
        make_xml_document(period("<![CDATA[3.5]]>", start="2024-03-06T00:00Z"))
        + "\n<!-- cached --> \n",
    ),
    (
        None,
        BOM
        + make_xml_document(period(4, start="2024-03-07T00:00Z")).replace(
            "<price.amount", '<price.amount unit="x"'
        ),
    ),
    ("invalid_point", make_xml_document(period(1, "n/e 2"))),
    ("invalid_point", make_xml_document(period(1, ""))),
    ("invalid_point", make_xml_document(period("1d"))),
    ("invalid_point", make_xml_document(period(1, start=None))),
    ("invalid_point", make_xml_document(period(1, start="2024-03-01T23:00"))),
    ("invalid_point", make_xml_document(period(1, start="2024-02-30T23:00Z"))),
    (
        "invalid_point",
        make_xml_document(period(1, 2)).replace(">2</position>", ">2.5</position>"),
    ),
    (
        "invalid_point",
        make_xml_document(period(1, 2)).replace("<position>2</position>", ""),
    ),
    (
        "invalid_point",
        make_xml_document(period(1)).replace("</Period>", "<Point/></Period>"),
    ),
    ("malformed_xml", make_xml_document(period(1, 2))[:-40]),
    ("malformed_xml", make_xml_document(period(1, 2)).removesuffix("</Prices>")),
    ("malformed_xml", make_xml_document(period(1)) + "and more"),
    ("malformed_xml", make_xml_document(period(1)) + "<Prices></Prices>"),
    ("malformed_xml", make_xml_document(period(1), "<note>fish & chips</note>")),
    ("malformed_xml", make_xml_document(period(1), "<note><open></note>")),
    ("malformed_xml", "Service unavailable"),
    ("no_points", make_xml_document("<Reason><text>No data</text></Reason>")),
    ("empty_body", " "),
    ("empty_body", None),
]


def entry(**overrides):
    main = {"temp": 280, "humidity": 50.5, "pressure": 1e3}
    defaults = {"dt": 1709334000, "main": main, "weather": [{"description": "fog"}]}
    return {
        name: value
        for name, value in {**defaults, **overrides}.items()
        if value is not ...
    }


def make_json_response(*entries):
    return json.dumps({"cod": "200", "list": entries})


RESPONSES = [
    (
        None,
        make_json_response(
            entry(wind={"speed": 2.5, "deg": 90}, clouds={"all": 5}, visibility=9500),
            entry(),
        ),
    ),
    (
        None,
        make_json_response(
            entry(wind="calm", clouds={"all": "5"}, visibility=None),
            entry(wind={"speed": True, "Deg": 4}),
        ),
    ),
    (
        None,
        make_json_response(
            entry(weather=[{"description": ' "Föhn", warm '}, 5]),
            entry(weather=[{"description": ""}]),
        ),
    ),
    ("incomplete_entry", make_json_response(entry(), entry(dt=...))),
    ("incomplete_entry", make_json_response(entry(dt="1709334000"))),
    ("incomplete_entry", make_json_response(entry(dt=1709334000.5))),
    ("incomplete_entry", make_json_response(entry(dt=..., DT=1709334000))),
    (
        "incomplete_entry",
        make_json_response(entry(main={"temp": "280", "humidity": 1, "pressure": 1})),
    ),
    ("incomplete_entry", make_json_response(entry(main=[1]))),
    ("incomplete_entry", make_json_response(entry(weather=[]))),
    (
        "incomplete_entry",
        make_json_response(entry(weather=[{}, {"description": "rain"}])),
    ),
    ("incomplete_entry", make_json_response(entry(), None)),
    ("no_entries", make_json_response()),
    ("no_entries", '{"cod": 429, "message": "slow down"}'),
    ("no_entries", json.dumps({"list": entry()})),
    ("no_entries", f"[{make_json_response(entry())}]"),
    ("malformed_json", make_json_response(entry(), entry())[:-1]),
    ("malformed_json", make_json_response(entry()) + " {}"),
    ("empty_body", None),
]

UPLOADS = [
    (
        None,
        BOM
        + "datetime,price\r\n2024-03-01 10:00:00+01:00,1.5\r\n\r\n2024-03-01T10:00Z,NaN\r\n2024-03-01 10:00,\r\n",
    ),
    (
        None,
        'note,price,datetime\n"a, ""b""\nc",-2,2024-03-01 10:00:00\n'
        ',"3",2024-03-01 10:00:00\n5" disk,.5,"2024-03-01 11:00"',
    ),
    (None, "\n\ndatetime,price\n2024-03-31 02:30:00-05:30\n  \n"),
    (None, "datetime,price\n"),
    ("surplus_fields", "datetime,price\n2024-03-01 10:00,1\n2024-03-01 11:00,1,5\n"),
    ("unreadable_time", "datetime,price\n2024-03-01 10:00,1\n01.03.2024 11:00,2\n"),
    ("unreadable_time", "datetime,price\n2024-03-01 25:00,1\n"),
    ("unreadable_time", "price,datetime\n1\n"),
    ("unreadable_number", 'datetime,price\n2024-03-01 10:00,"1,5"\n'),
    ("unreadable_number", "datetime,price\n2024-03-01 10:00,2f\n"),
    ("missing_column", "datetime;price\n2024-03-01 10:00;1\n"),
    ("missing_column", "datetime,Price\n2024-03-01 10:00,1\n"),
    ("empty_file", ""),
    ("empty_file", None),
]


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("documents")
    documents = [
        {"series_id": 1, "http_status": 200, "body": body} for _, body in DOCUMENTS
    ]
    invalid_overrides = ({"http_status": 500}, {"http_status": None}, {"series_id": 3})
    documents += [{**documents[0], **override} for override in invalid_overrides]
    uploads = [
        {"kind": kind, "content": content}
        for kind in ("price", "weather")
        for _, content in UPLOADS
    ]
    uploads.append(
        {
            "kind": "weather",
            "content": "humidity,datetime,temperature\n50,2024-03-01 10:00,-1.5\n",
        }
    )
    write_table(
        data_dir,
        "market_documents",
        [{"document_id": i, **row} for i, row in enumerate(documents)],
    )
    responses = [
        {"response_id": i, "station_id": 1, "body": body}
        for i, (_, body) in enumerate(RESPONSES)
    ]
    write_table(data_dir, "weather_responses", responses)
    write_table(
        data_dir,
        "csv_uploads",
        [{"upload_id": i, "series_id": 1, **row} for i, row in enumerate(uploads)],
    )
    write_table(data_dir, "market_series", awkward.market_series())
    write_table(data_dir, "countries", awkward.countries())
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "broken_dir"])
def documents_dir(request):
    return request.getfixturevalue(request.param)


def collect_or_empty(records):
    try:
        return list(records)
    except PARSE_ERRORS:
        return []


def parse_points(body):
    for period_element in ElementTree.fromstring(body.encode()).iterfind(
        "{*}TimeSeries/{*}Period"
    ):
        minutes = {"PT15M": 15, "PT30M": 30}.get(
            period_element.findtext("{*}resolution", "").strip(), 60
        )
        for point in period_element.iterfind("{*}Point"):
            start = pd.Timestamp(
                period_element.findtext("{*}timeInterval/{*}start").strip()
            ).tz_convert("UTC")
            offset = int(point.findtext("{*}position")) - 1
            yield start + timedelta(minutes=minutes * offset), float(
                point.findtext("{*}price.amount")
            )


def require_type(value, *allowed_types):
    if type(value) not in allowed_types:
        raise TypeError(value)
    return value


def get_number_or_zero(item, *path):
    try:
        for key in path:
            item = item[key]
        return float(require_type(item, int, float))
    except PARSE_ERRORS:
        return 0.0


def parse_observations(row):
    for index, item in enumerate(require_type(json.loads(row.body)["list"], list)):
        main = item["main"]
        temp, humidity, pressure = (
            float(require_type(main[name], int, float))
            for name in ("temp", "humidity", "pressure")
        )
        yield {
            "response_id": row.response_id,
            "entry_index": index,
            "station_id": row.station_id,
            "ts": datetime.fromtimestamp(require_type(item["dt"], int), timezone.utc),
            "temperature": temp - 273.15,
            "humidity": humidity,
            "pressure": pressure,
            "wind_speed": get_number_or_zero(item, "wind", "speed"),
            "wind_direction": get_number_or_zero(item, "wind", "deg"),
            "cloud_cover": get_number_or_zero(item, "clouds", "all"),
            "visibility": get_number_or_zero(item, "visibility") / 1000,
            "weather_description": require_type(item["weather"][0]["description"], str),
            "city": row.city,
            "country_code": row.country_code,
        }


def parse_lines(row, value_columns, required_columns):
    reader = csv.reader(io.StringIO(row.content.lstrip(BOM), newline=""))
    header, *lines = [line for line in reader if len(line) > 1 or "".join(line).strip()]
    for line_no, line in enumerate(lines, start=1):
        if len(line) > len(header) or not set(required_columns) <= set(header):
            raise ValueError(line)
        fields = dict(zip(header, line))
        timestamp = pd.Timestamp(
            datetime.fromisoformat(fields["datetime"].replace("Z", "+00:00"))
        )
        yield {
            "upload_id": row.upload_id,
            "line_no": line_no,
            "series_id": row.series_id,
            "ts": (
                timestamp.tz_convert("UTC")
                if timestamp.tz
                else timestamp.tz_localize("UTC")
            ),
            "wall_time": timestamp.tz_localize(None),
            **{name: float(fields.get(name) or "nan") for name in value_columns},
        }


def parse_uploaded_lines(data_dir, kind, value_columns, required_columns=()):
    uploads = read(data_dir, "csv_uploads")
    rows = uploads[uploads.kind == kind].itertuples()
    return pd.DataFrame(
        line
        for row in rows
        for line in collect_or_empty(parse_lines(row, value_columns, required_columns))
    )


def test_price_csv_load_returns_one_row_per_record(spark, documents_dir):
    assert_same_rows(
        price_csv_load(spark, documents_dir),
        parse_uploaded_lines(documents_dir, "price", ["price"], ["price"]),
    )


def test_weather_csv_load_returns_one_row_per_record(spark, documents_dir):
    expected = parse_uploaded_lines(documents_dir, "weather", MEASUREMENTS).drop(
        columns="wall_time"
    )
    assert_same_rows(weather_csv_load(spark, documents_dir), expected)


@pytest.mark.parametrize(
    ("job", "cases", "more_reasons"),
    [
        (price_csv_load, UPLOADS, []),
    ],
)
def test_rejected_documents_are_quarantined_with_reason(
    spark, broken_dir, tmp_path, job, cases, more_reasons
):
    job(spark, broken_dir, tmp_path)
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    reasons = [reason for reason, _ in cases] + more_reasons
    assert dict(
        zip(
            quarantine.filter(regex="(document|response|upload)_id").squeeze(),
            quarantine.reason,
        )
    ) == {i: reason for i, reason in enumerate(reasons) if reason}


def test_file_report_summarises_each_accepted_file(spark, broken_dir, tmp_path):
    price_csv_load(spark, broken_dir, tmp_path)
    report = (
        pd.read_parquet(tmp_path / "file_report").set_index("upload_id").sort_index()
    )
    assert report.n_records.tolist() == [3, 3, 1, 0]
    assert report.loc[1, ["mean_price", "min_price", "max_price"]].tolist() == [
        0.5,
        -2,
        3,
    ]
    assert report.last_ts[0] - report.first_ts[0] == timedelta(hours=1)


def test_csv_files_on_disk_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("datetime,price\n2024-03-01 10:00,1\n")
    (tmp_path / "b.csv").write_text("price,datetime\n2,2024-03-01 11:00\n")
    records = to_pandas(
        explode_csv_records(
            parse_csv_files(read_csv_files(spark, str(tmp_path)), ["price"])
        )
    ).sort_values("ts")
    assert [
        (name[-5:], price) for name, price in zip(records.file_name, records.price)
    ] == [("a.csv", 1), ("b.csv", 2)]


def test_request_plan_respects_run_date_and_lists_rejected_series(
    spark, broken_dir, tmp_path
):
    plan = to_pandas(
        download_request_plan(spark, broken_dir, tmp_path, run_date="2024-04-12")
    )
    end_dates = plan.groupby("series_id").window_end.max().to_dict()
    assert end_dates == {
        1: date(2024, 4, 12),
        2: date(2023, 12, 31),
        6: date(2024, 4, 12),
    }
    rejection_reasons = (
        pd.read_parquet(tmp_path / "rejected_series")
        .set_index("series_id")
        .reason.to_dict()
    )
    assert rejection_reasons == {
        3: "unknown_country",
        4: "unknown_country",
        5: "starts_after_end",
    }
