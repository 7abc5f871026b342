"""Generate synthetic fleet data with frequent ties, nulls, whitespace padding and boundary values.

The data is skewed: one machine has about a third of the readings. All malformed text is synthetic.
"""

import math
from datetime import datetime, timedelta
from random import Random

from tests.support import make_daily_readings, add_row_numbers

_AS_OF = datetime(2025, 2, 20)
_TICK = timedelta(microseconds=1)
_WINDOW_EDGES = [_AS_OF - timedelta(days) for days in (0, 10, 30, 365, 366)]
_SKEWED_SERIAL = "BSY00001"
_SERIALS = [
    *(f"MCH0{number}{number}{number}{number}" for number in range(8)),
    *(
        "MCH00001",
        "mch01111",
        "MCH0222",
        "MCH0333😀",
        "MCH0333￥",
        "ÄÖÜ12345",
        "äöü12345",
    ),
    *(
        "UNKNOWN",
        "",
        "LOS12345",
        ".X",
        "/X",
        "00X",
        "n" * 62,
        "n" * 63,
        "n" * 64,
        "n" * 65,
        None,
    ),
]
_PADDING = [
    "{} ",
    " {}",
    "\t{}\r\n",
    "{}\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}{}",
    "{}      ",
]
_SOURCES = ["Bd"] * 8 + ["So", "Ci", "Pm", "W", "W ", "w", "R", "", None]
_EDGE_CASE_METERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    0.5,
    1.0,
    -40.0,
    200_000.0,
    200_000.25,
]
_EDGE_CASE_TIMES = [
    *(edge + _TICK * offset for edge in _WINDOW_EDGES for offset in (-1, 0, 1)),
    # DST transitions in the test time zone: one nonexistent and one ambiguous local time.
    *(datetime(2024, 3, 31, 2, 30), datetime(2024, 10, 27, 2, 30)),
    *(datetime(2025, 1, 1), datetime(2025, 1, 20), datetime(1969, 12, 31, 23), None),
]
_METER_TEXTS = [
    *(
        None,
        "",
        "  ",
        " 12.345 ",
        "+7.",
        ".005",
        "-.5",
        ".",
        "1e3",
        "1e999",
        "349d",
        "1,5",
        "１２０",
    ),
    *(
        "NaN",
        "-Infinity",
        "inf",
        "12\n",
        "1.2.3",
        "0x10",
        "9" * 16,
        "1" + "0" * 16,
        "0" * 30 + "5",
    ),
]
_TIME_TEXTS = [
    *(None, "", "2024-02-29", "2023-02-29", "0000-01-01", "0001-01-01"),
    *("9999-12-31 23:59:59.999999", "\t2024-05-05\N{NO-BREAK SPACE}"),
    *(
        "2024-03-31T02:30:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T10:00:00Z",
    ),
    *("2024-01", "2024-1-5", "2024-01-01 10:00", "2024-01-01 10:00:00.1234567"),
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _FleetGenerator(seed)
    stuck_meter_rows = make_daily_readings(
        "FRZ00001", [100.0, 110.0, 110.0, 110.0, 170.0, 170.0, 900.0]
    )
    return {
        "meter_readings": add_row_numbers(
            generator.with_repeats(generator.reading, 1500) + stuck_meter_rows
        ),
        "text_readings": add_row_numbers(
            generator.with_repeats(generator.text_line, 200), "line_no"
        ),
        "maintenance_log": add_row_numbers(
            generator.with_repeats(generator.workshop_entry, 250), "row_seq"
        ),
        "inspections": add_row_numbers(
            generator.with_repeats(generator.inspection, 250), "row_seq"
        ),
        "oil_samples": generator.with_whole_copies(
            generator.with_repeats(generator.oil_sample, 300)
        ),
        "telematics_daily": generator.with_whole_copies(
            generator.with_repeats(generator.device_report, 900)
        ),
    }


class _FleetGenerator(Random):
    def sometimes(self, default, alternatives, probability=0.12):
        return self.choice(alternatives) if self.random() < probability else default

    def padded(self, text):
        return text if text is None else self.sometimes("{}", _PADDING).format(text)

    def observation(self):
        serial = self.sometimes(self.choice(_SERIALS[:8]), _SERIALS, 0.3)
        serial = self.sometimes(serial, [_SKEWED_SERIAL], 0.35)
        hour = self.randrange(0, 450 * 24, self.choice([6, 24]))
        timestamp = datetime(2023, 12, 1) + timedelta(
            hours=hour, milliseconds=self.sometimes(0, [500])
        )
        usage_pattern = _SERIALS.index(serial) % 4 if serial != _SKEWED_SERIAL else 4
        meter = [
            5000 + hour * 0.25,
            900.0 + hour // 1000,
            9000 + hour * 0.5 if hour < 6000 else hour - 5999.0,
            100.0 + hour,
            20_000 + hour * 0.375 if hour < 9000 else 50.0 + max(hour - 9900, 0),
        ][usage_pattern]
        meter = self.sometimes(
            meter, [meter * 10, meter - 30, meter + 24, meter + 2**-24], 0.08
        )
        return (
            serial,
            self.sometimes(timestamp, _EDGE_CASE_TIMES),
            self.sometimes(meter, _EDGE_CASE_METERS),
        )

    def reading(self):
        serial, timestamp, meter = self.observation()
        alt_id = self.sometimes(
            f"0{serial or ''}", [None, "", serial, "0MCH05555"], 0.02
        )
        return {
            "asset_id": self.padded(serial),
            "alt_id": self.padded(alt_id),
            "read_ts": timestamp,
            "meter": meter,
            "unit": self.sometimes("H", ["H ", None]),
            "source_code": self.choice(_SOURCES),
            "loaded_at": (timestamp or _AS_OF)
            + timedelta(hours=self.choice([-6, 0, 6, 24, 240, 246, 2400])),
        }

    def text_line(self):
        row = self.reading()
        return row | {
            "read_text": self.sometimes(str(row["read_ts"]), _TIME_TEXTS, 0.4),
            "meter_text": self.sometimes(str(row["meter"]), _METER_TEXTS, 0.6),
        }

    def workshop_entry(self):
        serial, timestamp, meter = self.observation()
        return {
            "eqmfcd": self.sometimes("AA", ["AA ", "aa", "ZZ", None]),
            "eqmfsn": self.padded(self.sometimes(f"0{serial}", _SERIALS)),
            "usgda8": timestamp,
            "cursmu": meter,
            "ltdsmu": self.sometimes(500.0, [1.0, None, math.nan]),
            "usgcde": self.sometimes("H", ["H ", " H", "h", "M", None]),
            "insccd": self.choice(["", "  ", "W", "W ", "R", "D", "V ", "\t", None]),
        }

    def oil_sample(self):
        serial, timestamp, meter = self.observation()
        return {
            "serialnumber": self.padded(serial),
            "dbsserialnumber": self.sometimes(f"0{serial}", [None, ""]),
            "sampleddate": timestamp,
            "meterreading": self.sometimes(f"{meter or 0:.1f}", _METER_TEXTS, 0.4),
            "sample_meter_units": self.sometimes("H", ["H ", "K", None]),
            "testlist": self.sometimes("ENG1", ["ENG", " ENG", "HYD", None]),
            "description": self.sometimes(
                "ENGINE", ["ENGINE REAR", "REAR  ", "REAR\n", "", None]
            ),
        }

    def inspection(self):
        serial, timestamp, meter = self.observation()
        return {
            "serialnumber": self.padded(serial),
            "manufacturer": self.sometimes(
                "CATERPILLAR", ["CATERPILLAR ", "OTHER", None]
            ),
            "dateopened": timestamp,
            "smu": meter,
            "smutype": self.sometimes("Hours", ["Hours ", "hours", "Miles", None]),
        }

    def device_report(self):
        serial, timestamp, meter = self.observation()
        return {
            "serial_number": self.padded(serial),
            "make": self.sometimes("CAT", ["CAT ", "Cat", "ALL", "", None], 0.5),
            "smu_reported_time": timestamp,
            "smu_value": meter,
            "smu_unit": self.sometimes("Hours", ["Hours ", "Km", None]),
        }

    def with_repeats(self, make_row, count):
        """Generate shuffled rows with added duplicates, either exact or with one column changed."""
        rows = [make_row() for _ in range(count)]
        for row in self.sample(rows, count // 5):
            column, value = self.choice(list(make_row().items()))
            rows.append(self.choice([row, row | {column: value}]))
        self.shuffle(rows)
        return rows

    def with_whole_copies(self, rows):
        rows = add_row_numbers(rows, "row_seq")
        return rows + self.sample(rows, len(rows) // 10)
