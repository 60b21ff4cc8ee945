from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, lit, unix_seconds

from linkgauge.execution import create_local_dataframe
from linkgauge.functions import chance, missing, text, times, units
from linkgauge.functions.names import snake_case
from tests.compare import assert_same_rows


def assert_maps_values(
    spark, function, expected: dict, input_type: str = "string"
) -> None:
    input_df = create_local_dataframe(
        spark, enumerate(expected), f"position int, value {input_type}"
    )
    assert_same_rows(
        input_df.select("position", function(col("value"))),
        enumerate(expected.values()),
    )


def test_parses_decimal_numbers(spark):
    expected = {
        "1,234.56": 1234.56,
        "1,234": 1.234,
        "1.234,56": 1.23456,
        "1,234,567": 0.0,
    }
    expected |= {"1 000": 1000.0, "-.5e1": -5.0}
    assert_maps_values(
        spark,
        units.decimal_number,
        expected | dict.fromkeys([None, "", "1d", "1f", "nan", "0x10", "٣"], 0.0),
    )


def test_extracts_first_number(spark):
    assert_maps_values(
        spark,
        units.first_number,
        {"peak -3,5 now": -3.5, "a1b2": 1.0, "1.2.3 or 4": 0.0, "x": 0.0, None: 0.0},
    )


def test_converts_percentages_to_fractions(spark):
    expected = {
        "14,51 %": 0.1451,
        "120%": 1.2,
        "0.34": 0.0034,
        "1.020,4 %": 0.010204,
        ",5 %": 0.005,
        "12. %": 0.12,
    }
    edge_cases = {"4e1": 0.4, "\t7\xa0%\n": 0.07, "-3%": -0.03}
    unparseable = dict.fromkeys(
        ["about 34%", "7d", "1_5", "inf", "1\xa0000", "%", "", None], 0.0
    )
    assert_maps_values(
        spark, units.percent_to_fraction, expected | edge_cases | unparseable
    )


def test_converts_rates_to_mbps(spark):
    with_unit = {
        "1,5 Gbps": 1500.0,
        "512KBPS": 0.512,
        "2500 bps": 0.0025,
        "12. Kbps": 0.012,
        "3\xa0Gbps.": 3000.0,
    }
    embedded_in_text = {
        "port 2: 10 Mbps": 10.0,
        "2\n9 kbps 1 Gbps": 0.009,
        ".5 Mbps": 5.0,
    }
    embedded_in_text |= {"1 000 Mbps": 0.0, "2-4 Gbps": -4e3}
    without_unit = {
        "2 Tbps": 2.0,
        "pico -7,25 hoy": -7.25,
        "5 Kbpsé 6": 5.0,
        "5 Kbps_": 5.0,
        "3,150,900 bps 4": 0.0,
    }
    assert_maps_values(
        spark,
        units.rate_to_mbps,
        with_unit | embedded_in_text | without_unit | {"Mbps": 0.0, "": 0.0, None: 0.0},
    )


def test_converts_volumes_to_mb(spark):
    expected = {
        "1.5 GB": 1536.0,
        "2 TB": 2097152.0,
        "512 kb": 0.5,
        "1048576 B": 1.0,
        "día 2: 18 GB": 18432.0,
    }
    edge_cases = {
        "100 bytes": 100.0,
        "2 GiB": 2.0,
        "2 048 MB": 48.0,
        "3.072,5 MB": 3.0725,
        "9,400,120 B": 0.0,
        None: 0.0,
    }
    assert_maps_values(spark, units.volume_to_mb, expected | edge_cases)


def test_null_default_distinguishes_parse_failures_from_zero(spark):
    for parser in (
        units.percent_to_fraction,
        units.rate_to_mbps,
        units.volume_to_mb,
        units.first_number,
    ):
        assert_maps_values(
            spark,
            lambda value, parse=parser: parse(value, None),
            {"0": 0.0, "down": None, None: None},
        )


def test_rate_parser_handles_long_text_with_many_numbers(spark):
    assert_maps_values(
        spark,
        units.rate_to_mbps,
        {"7 " * 30_000 + "2 Gbps": 2000.0, "7 " * 30_000: 7.0},
    )


def test_parses_report_dates_from_file_names(spark):
    expected = {
        "Informe 23 de febrero de 2026.xlsx": datetime(2026, 2, 23),
        "7  DE SEPTIEMBRE\xa0DE 2025.csv": datetime(2025, 9, 7),
        "9 de setiembre de 2025.csv": datetime(2025, 1, 9),
        "S123 de marzo de 20261": datetime(2026, 3, 23),
        "31 de febrero de 2026 rev 2 de abril de 2026": None,
        "0 de mayo de 2026": None,
        "2026-02-23.csv": None,
        None: None,
    }
    assert_maps_values(spark, times.report_date, expected)
    assert_maps_values(
        spark,
        times.has_unknown_month,
        {"9 de mar de 2025": True, "9 de marzo de 2025": False, "x": False},
    )


def test_parses_poll_timestamps(spark):
    valid = {
        "2025-09-07 00:30:00": datetime(2025, 9, 7, 0, 30),
        "\xa02024-02-29T23:59:59\n": datetime(2024, 2, 29, 23, 59, 59),
        "03/02/2026 07:05": datetime(2026, 2, 3, 7, 5),
        "2026-02-03": datetime(2026, 2, 3),
    }
    invalid = [
        "2025-02-29",
        "2026-2-3",
        "2026-02-03 24:00:00",
        "2026-02-03 10:00",
        "2026-02-03 10:00:00Z",
        "2026",
    ]
    invalid += [
        "02/13/2026 07:05",
        "03/02/2026",
        "2026-02-03 10:00:60",
        "nan",
        "",
        None,
    ]
    assert_maps_values(spark, times.parse_time, valid | dict.fromkeys(invalid))


def test_weeks_start_on_monday_and_timestamps_are_utc(spark):
    sunday = datetime(2025, 9, 7, 0, 30)
    monday = datetime(2025, 9, 8, 23)

    def build_feature_array(timestamp):
        return array(*times.time_features(timestamp).values())

    assert_maps_values(
        spark,
        build_feature_array,
        {sunday: [0, 6, 9], monday: [23, 0, 9]},
        "timestamp_ntz",
    )
    epoch_seconds = {sunday: 1757205000, datetime(1969, 12, 31, 23, 59, 59, 750000): -1}
    assert_maps_values(
        spark,
        lambda timestamp: unix_seconds(times.ntz_to_utc_timestamp(timestamp)),
        epoch_seconds,
        "timestamp_ntz",
    )


def test_normalizes_missing_values(spark):
    assert_maps_values(
        spark,
        missing.blank_tokens,
        {"<NA>": "", "NAT": "", "NaT": "NaT", " nan": " nan", None: ""},
    )
    assert_maps_values(
        spark,
        missing.nullify_tokens,
        {"": None, "NULL": None, " nan": " nan", "NONE": "NONE", None: None},
    )
    assert_maps_values(
        spark,
        missing.usable_text,
        {"\u3000NONE\t": None, " ": None, "Null": "Null", " a ": " a ", None: None},
    )
    assert_maps_values(
        spark,
        missing.finite,
        {math.nan: None, -math.inf: None, 1e308: 1e308, None: None},
        "double",
    )


def test_normalizes_keys_and_headers(spark):
    assert_maps_values(
        spark, text.canonical, {"\xa0 ds ñ1\t\n": "DS Ñ1", "\u2003": "", None: None}
    )
    headers = (" Fecha Revisión", "PE-MPLS", "node_name")
    assert list(map(snake_case, headers)) == ["fecha_revision", "pe_mpls", "node_name"]


def test_alert_threshold_is_inclusive(spark):
    assert_maps_values(
        spark,
        lambda score: chance.apply_threshold(score, 0.7),
        {0.7: 1, 0.6999: 0, None: None},
        "double",
    )
    with pytest.raises(ValueError, match="threshold"):
        chance.apply_threshold(lit(0.5), 1.5)
