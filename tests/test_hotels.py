"""Tests for hotel selection and competitor listings."""

import pytest

from roomtide.errors import EmptyRunError
from roomtide.operators.hotels import (
    get_active_hotels,
    parse_competitor_listings,
    resolve_requests,
    fan_out_to_hotels,
)
from roomtide.plans.asof import AsOfPlan
from roomtide.plans.scope import filter_sources_by_hotel, select_hotels
from roomtide.settings import PanelSettings, parse_hotel_list
from roomtide.sources.schemas import COLUMNS
from roomtide.sources.tables import Sources
from tests.builders import make_hotel, make_sources
from tests.compare import assert_same_rows

# Synthetic settings JSON, some deliberately malformed, mapped to the expected competitor IDs.
SETTINGS = {
    '{"competitors": [{"hotel_id": "a", "name": "b"}, {"hotel_id": "a"}]}': ["a"],
    '{"competitors": [{"hotel_id": "", "name": "b"}, {"hotel_id": null, "name": "c"}]}': [
        "b",
        "c",
    ],
    '{"competitors": [{"hotel_id": 0, "name": 7}, {"hotel_id": -3}, {"name": "0"}]}': [
        "-3",
        "0",
        "7",
    ],
    '{"competitors": [{"hotel_id": 1.5, "name": "b"}, {"hotel_id": 2.0}, {"hotel_id": true}]}': [
        "b"
    ],
    '{"competitors": [{"hotel_id": 12345678901234567890}]}': ["12345678901234567890"],
    '{"competitors": [{"hotel_id": ["a"]}, {"hotel_id": {"name": "a"}}, {"Name": "a"}, {}]}': [],
    '{"competitors": ["a", 1, null, [{"name": "a"}], "{\\"name\\": \\"a\\"}", {"name": " b"}]}': [
        " b"
    ],
    '{"floor": NaN, "floor": 1, "competitors": [{"name": "\\u9727"}]}': ["霧"],
    '{"competitors":[{"hotel_id":"a"},{"hotel_id":"b","x":1,"x":2}]}': ["a", "b"],
    '{"competitors": [{"name": "a", "name": "_b"}, {"name": "\\n"}]}': ["\n", "_b"],
    '{"competitors":[{"hotel_id":"a"}]},"x":1': [],
    '{"competitors":[{"hotel_id":"a"}]},{"is_end":true}]': [],
    '{"competitors":[{"hotel_id":"a"}]},{}': [],
    '{"competitors": [{"name": "a"}]': [],
    '{"competitors": [{"name": "a"}]} and more': [],
    '{"competitors": [{"name": "a"}]}}': [],
    "{'competitors': [{'name': 'a'}]}": [],
    '[{"competitors": [{"name": "a"}]}]': [],
    '{"competitors": {"name": "a"}}': [],
    '{"Competitors": [{"name": "a"}]}': [],
    "null": [],
    " ": [],
    None: [],
}


def test_parses_competitors_only_from_well_formed_settings(spark, tmp_path):
    hotels = [
        make_hotel(str(index)) | {"hotel_settings": text}
        for index, text in enumerate(SETTINGS)
    ]
    listings_df = parse_competitor_listings(
        get_active_hotels(make_sources(spark, tmp_path, hotels=hotels)["hotels"])
    )
    rows = listings_df.collect()
    for index, (text, expected) in enumerate(SETTINGS.items()):
        assert (
            sorted(r.competitor_id for r in rows if r.hotel_id == str(index))
            == expected
        ), text


def test_chunked_fan_out_of_skewed_competitor_matches_plain_join(spark):
    listings_df = spark.range(50).selectExpr(
        "string(id) AS hotel_id", "if(id < 48, 'tower', 'hut') competitor_id"
    )
    stay_dates_df = spark.sql(
        "SELECT explode(array('tower', 'hut', 'x')) competitor_id, DATE '2025-07-01' stay_date"
    )
    assert_same_rows(
        fan_out_to_hotels(stay_dates_df, listings_df, 5),
        stay_dates_df.join(listings_df, "competitor_id"),
    )


def test_competitor_ids_remain_distinct_when_tokens_collide(spark, tmp_path):
    tokens = {
        "--Le Café--": "le_caf",
        "le_caf": "le_caf",
        "霧": "unknown",
        "A__1": "a_1",
    }
    sources = make_sources(spark, tmp_path, hotels=[make_hotel("inn", tokens)])
    assert {
        r.competitor_id: r.token for r in AsOfPlan(sources).listings.collect()
    } == tokens


@pytest.mark.parametrize(
    ("text", "ids"),
    [(None, ()), (" all ", ()), ("*", ()), ("b , a,,b", ("a", "b")), (",", ())],
)
def test_parses_hotel_list(text, ids):
    assert parse_hotel_list(text) == ids


@pytest.fixture
def mixed_statuses(spark, tmp_path):
    statuses = {
        "a": "active",
        "b": "ACTIVE",
        "c": "active ",
        "d": None,
        "e": "active\n",
    }
    return make_sources(
        spark,
        tmp_path,
        hotels=[make_hotel(hotel_id, status=s) for hotel_id, s in statuses.items()],
    )


def test_requests_fall_back_to_all_hotels_only_when_no_active_hotel_matches(
    mixed_statuses,
):
    requests = ["a, c,a", " All", "c", "A", None]
    resolved_df = resolve_requests(
        get_active_hotels(mixed_statuses["hotels"]), requests
    )
    fallback_by_request = {2: False, 3: True, 4: True, 5: False}
    expected = [(1, "a", False)] + [
        (request_no, hotel_id, fallback)
        for request_no, fallback in fallback_by_request.items()
        for hotel_id in "ab"
    ]
    assert sorted(map(tuple, resolved_df.collect())) == sorted(expected)


def test_strict_mode_raises_instead_of_falling_back(mixed_statuses):
    assert (
        get_active_hotels(select_hotels(mixed_statuses, ["c"])["hotels"]).count() == 2
    )
    with pytest.raises(EmptyRunError):
        select_hotels(mixed_statuses, ["c"], strict=True)


def test_requests_fail_without_an_active_hotel(spark, tmp_path):
    sources = make_sources(spark, tmp_path, hotels=[make_hotel(status="trial")])
    with pytest.raises(EmptyRunError):
        resolve_requests(get_active_hotels(sources["hotels"]), [""])


def test_hotel_panel_is_independent_of_scope(spark, odd_tables):
    sources = Sources.from_folder(spark, odd_tables)
    scoped_df = AsOfPlan(
        sources, PanelSettings(hotels=("inn", "closed", "unknown"))
    ).panel
    assert_same_rows(scoped_df, AsOfPlan(sources).panel.filter("hotel_id = 'inn'"))


def test_join_filter_matches_pushdown_filter_row_counts(spark, odd_tables):
    sources = Sources.from_folder(spark, odd_tables)
    ids_df = spark.sql("VALUES ('inn'), (''), ('inn')")
    via_pushdown = filter_sources_by_hotel(sources, ids_df)
    via_join = filter_sources_by_hotel(sources, ids_df, max_pushed_ids=1)
    for table in COLUMNS:
        assert (
            0
            < via_pushdown[table].count()
            == via_join[table].count()
            < sources[table].count()
        )
