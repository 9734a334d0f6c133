import pytest

from shoptrail.params import InvalidParameters, Period, ReportParams, parse_page_path


@pytest.mark.parametrize("blank", [None, "", "   "])
def test_period_with_blank_bounds_is_unbounded(blank):
    assert not Period(blank, blank).is_bounded


def test_date_only_end_bound_is_exclusive():
    assert Period(end="1970-01-02").last_second == 86399
    assert Period(end="1970-01-02 00:00:00").last_second == 86400
    assert Period(start="1970-01-02").first_second == 86400


@pytest.mark.parametrize(
    "bound",
    [
        "2024-02-30",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "2024-01-05T10:00:00",
        "\t",
        2024,
    ],
)
def test_rejects_invalid_period_bound(bound):
    with pytest.raises(InvalidParameters):
        Period(bound)


@pytest.mark.parametrize("path", [None, "", "1,,2", "1, 2", "01,2", "1,two", [1, 2]])
def test_rejects_malformed_page_path(path):
    with pytest.raises(InvalidParameters):
        parse_page_path(path)


@pytest.mark.parametrize("text", [None, "", "[]", '{"startDate": "2024', "{}"])
def test_rejects_invalid_json_params(text):
    with pytest.raises(InvalidParameters):
        ReportParams.from_json(text)


def test_params_round_trip_through_json():
    params = ReportParams.from_json(
        '{"startDate": "2024-01-05", "targetPageFlow": "1,2,1", "note": "weekly"}'
    )
    assert (
        params
        == ReportParams(Period("2024-01-05"), (1, 2, 1))
        == ReportParams.from_json(params.to_json())
    )
