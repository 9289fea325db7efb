"""Demand report tests with hand-computed results. The default trip is 2 miles, 10 minutes, $14.00, Friday at 06:00."""

from datetime import date, datetime, timedelta

from tests.compare import approx_rows
from tests.samples import trip

DEFAULT_SPEED_KMH = 2 * 1.60934 * 6
# ID 1 is duplicated, ID 3 has a null zone name and borough, and one row has a null ID.
LOOKUP = [
    {"locationid": 1, "zone": "elm", "borough": "South"},
    {"locationid": 1, "zone": "Elm", "borough": "North"},
    {"locationid": 2, "zone": "Oak", "borough": "South"},
    {"locationid": 3},
    {"zone": "Nowhere", "borough": "East"},
]


def make_route_trip(pickup_zone, dropoff_zone, **overrides):
    return trip(pulocationid=pickup_zone, dolocationid=dropoff_zone, **overrides)


def test_hourly_load_excludes_null_vendors_from_count_but_not_other_metrics(report):
    null_fields = {"vendorid": None, "passenger_count": None, "pulocationid": None}
    trips = [
        trip(),
        trip(minutes=20, total_amount=6.0, **null_fields),
        trip("2023-05-01 22:30", **null_fields),
        trip(minutes=0),
    ]
    assert report("hourly_load_all_hours", zone_trips=trips) == approx_rows(
        [
            (date(2023, 5, 1), 22, "Late", 0, 0, None, 10.0, 2.0, 14.0, 14.0, 0.0),
            (
                date(2024, 1, 12),
                6,
                "Morning",
                1,
                1,
                1.0,
                15.0,
                2.0,
                10.0,
                20.0,
                100 / 3,
            ),
        ]
    )


def test_weekday_load_averages_over_all_weekday_occurrences_and_picks_earliest_peak(
    report,
):
    monday_trips = [
        trip("2024-01-08 09:00"),
        trip("2024-01-01 09:00", total_amount=6.0),
        trip("2023-01-02 09:00"),
    ]
    trips = [*monday_trips, trip("2024-01-06 23:00")]
    assert report("weekday_hour_load", zone_trips=trips) == approx_rows(
        [
            ("Mon", 9, 0, 2, 2 / 53, date(2024, 1, 1), 1, 10.0),
            ("Sat", 23, 1, 1, 1 / 52, date(2024, 1, 6), 1, 14.0),
        ]
    )


def test_year_comparison_includes_time_bands_present_in_only_one_year(report):
    coord_trips = [trip("2015-01-05 07:00", 20, total_amount=8.0)] * 2 + [
        trip("2015-02-05 00:00"),
        trip(),
    ]
    assert report(
        "year_comparison",
        coord_trips=coord_trips,
        zone_trips=[trip(), trip("2024-03-01 17:00")],
    ) == approx_rows(
        [
            (
                1,
                "Morning",
                2,
                1,
                0.5,
                8.0,
                14.0,
                DEFAULT_SPEED_KMH / 2,
                DEFAULT_SPEED_KMH,
            ),
            (2, "Night", 1, 0, 0.0, 14.0, None, DEFAULT_SPEED_KMH, None),
            (3, "Evening", 0, 1, None, None, 14.0, None, DEFAULT_SPEED_KMH),
        ]
    )


def test_demand_surges_ignore_high_ratios_at_low_volume(report):
    monday_counts = [4, 4, 13, 4, 4]
    tuesday_counts = [1, 1, 5, 1, 1]
    trips = [
        trip(datetime(2024, 1, 1, 9) + timedelta(weeks=week, days=weekday, hours=i % 2))
        for weekday, counts in enumerate((monday_counts, tuesday_counts))
        for week, count in enumerate(counts)
        for i in range(count)
    ]
    assert report("demand_surges", zone_trips=trips) == [
        (date(2024, 1, 15), "Mon", 13, 4.0, 3.25, 9)
    ]


def test_cab_balance_counts_pickup_and_dropoff_in_their_own_time_bands(report):
    trips = [
        make_route_trip(1, 9, pickup="2024-01-12 11:55"),
        make_route_trip(2, 1),
        make_route_trip(1, None),
    ]
    assert report("zone_cab_balance", zone_trips=trips, zone_lookup=LOOKUP) == [
        (1, "Elm", "Morning", 1, 1, 0),
        (2, "Oak", "Morning", 1, 0, -1),
        (9, None, "Afternoon", 0, 1, 1),
    ]


def test_top_zones_break_ties_by_lowest_id_and_exclude_unknown_zones(report):
    trips = [make_route_trip(zone, 1) for zone in (3, 3, 2, 1, 9, None)]
    assert report("top_zones_per_hour", zone_trips=trips, zone_lookup=LOOKUP) == [
        (0, 6, 1, 3, None, 2, 50.0),
        (0, 6, 2, 1, "Elm", 1, 25.0),
        (0, 6, 3, 2, "Oak", 1, 25.0),
    ]


def test_route_matrix_keeps_unknown_zones_and_drops_null_zones(report):
    trips = [
        make_route_trip(1, 2),
        make_route_trip(1, 2, minutes=30),
        make_route_trip(1, 9),
        make_route_trip(1, 9),
        make_route_trip(1, None),
        make_route_trip(2, 2),
    ]
    assert report("route_matrix", zone_trips=trips, zone_lookup=LOOKUP) == approx_rows(
        [
            (1, 2, "Elm", "Oak", 2, 50.0, 20.0, DEFAULT_SPEED_KMH / 2, 28.0),
            (1, 9, "Elm", None, 2, 50.0, 10.0, DEFAULT_SPEED_KMH, 28.0),
            (2, 2, "Oak", "Oak", 1, 100.0, 10.0, DEFAULT_SPEED_KMH, 14.0),
        ]
    )


def test_borough_net_flow_subtracts_reverse_trips(report):
    trips = [
        make_route_trip(1, 2),
        make_route_trip(1, 2),
        make_route_trip(2, 1),
        make_route_trip(3, None),
        make_route_trip(9, 1),
    ]
    assert report("borough_flows", zone_trips=trips, zone_lookup=LOOKUP) == [
        ("Morning", "North", "South", 2, 28.0, 1),
        ("Morning", "South", "North", 1, 14.0, -1),
        ("Morning", "Unknown", "North", 1, 14.0, 1),
        ("Morning", "Unknown", "Unknown", 1, 14.0, 0),
    ]


def test_zone_lookup_changes_use_first_csv_line_per_id(report):
    lines = ["id,borough,zone", "1,,Elm", "1,,Ash", "3,,Fir", "4,,Yew", "x,,Box"]
    new_lookup_lines = [
        {"line_no": line_no, "raw_line": line} for line_no, line in enumerate(lines, 1)
    ]
    assert report(
        "zone_lookup_changes",
        zone_trips=[make_route_trip(2, 1)] * 2,
        zone_lookup=LOOKUP,
        lookup_csv_lines=new_lookup_lines,
    ) == [
        (2, "gone", "Oak", None, 2),
        (3, "renamed", None, "Fir", 0),
        (4, "new", None, "Yew", 0),
    ]
