"""Small synthetic test feeds with a high rate of edge cases.

Low-cardinality values produce frequent ties, duplicates and nulls. One hot key holds a third of the
rows, batch numbers have gaps and do not start at 0, and adjacent IDs need more than 53 bits of
precision to be distinguished.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

LARGE_INT = 2**62
DELIVERIES = (1, 2, 5, 6, 9, 15, 20)
AMOUNTS = (
    None,
    0.0,
    -7.5,
    0.1,
    0.2,
    250.0,
    499.7,
    500.0,
    1500.0,
    2000.01,
    4999.99,
    31.07,
    80.0,
)
REGIONS = (
    None,
    "",
    "APAC",
    "APAC",
    "APAC",
    "apac",
    " EMEA",
    "EMEA",
    "AMER",
    "LATAM",
    "ＡＰＡＣ",
    "𝒜",
)
STATUSES = (None, "CANCELLED", "completed", *["COMPLETED"] * 9)
NAMES = (None, "Ann", "Ann", "Ann", "ann", "￮", "😀", 'say "hi"\n')
CITIES = (None, "Oslo", "Oslo", "Oslo ", "Rée", "Rée")
INVALID_COUNTS = (None, "", "n/a", "-4", "1.5", "12\n", "١٢", "1" * 16)
COUNTS = (*INVALID_COUNTS, "0", "3", "5000", *["100", "130"] * 9)

# Intentionally malformed records.
INVALID_JSON_OBJECTS = (
    None,
    "",
    "  ",
    "null",
    "[]",
    "7",
    '"text"',
    '[{"order_id":1}]',
    "{} {}",
    "{}x",
    "{",
)

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
REAL = pa.float64()
TIME = pa.timestamp("us")
RULE_COUNTS_TYPE = pa.list_(
    pa.struct([("name", TEXT), ("passed", LONG), ("failed", LONG)])
)


def write(output_dir, rows, seed=0):
    """Write each feed to Parquet with about ``rows`` rows and return the output directory."""
    for name, table in EdgeCaseFeeds(rows, seed).tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseFeeds:
    def __init__(self, rows, seed):
        self.rows = rows
        self.random = random.Random(seed)

    def tables(self):
        one_of = self.one_of
        key_gen = self.key
        amount_gen = self.amount
        batch_num_spec = (INT, one_of(*DELIVERIES))
        weekly_time_gen = self.times(
            datetime(2024, 3, 10, 2, 30), timedelta(days=7), 22
        )
        sent_time_gen = self.times(
            datetime(2024, 8, 1, 12), timedelta(hours=12), 12, timedelta(days=4)
        )
        payment_time_gen = self.times(
            datetime(2024, 11, 3, 1, 57),
            timedelta(seconds=7.5),
            30,
            timedelta(seconds=40),
        )
        write_time_gen = self.times(datetime(2024, 8, 22), timedelta(days=1), 6)
        return {
            "order_feed": self.table(
                order_id=(LONG, self.below(self.rows // 2)),
                order_time=(TIME, self.or_null(weekly_time_gen)),
                customer_id=(LONG, self.or_null(key_gen)),
                amount=(REAL, amount_gen),
                region=(TEXT, one_of(*REGIONS)),
                status=(TEXT, one_of(*STATUSES)),
                batch_num=batch_num_spec,
            ),
            "order_landing": self.landed(self.order_line),
            "cdc_events": self.table(
                customer_id=(LONG, key_gen),
                name=(TEXT, one_of(*NAMES)),
                city=(TEXT, one_of(*CITIES)),
                operation=(
                    TEXT,
                    one_of(None, "delete", "DELETE", "DELETE", "INSERT", "UPDATE"),
                ),
                sequence_num=(LONG, one_of(*range(-3, 40), LARGE_INT, LARGE_INT + 1)),
                event_time=(TIME, self.or_null(weekly_time_gen)),
                batch_num=batch_num_spec,
            ),
            "cdc_landing": self.landed(self.change_line),
            "spend_events": self.table(
                event_id=(LONG, self.below(self.rows // 2)),
                user_id=(LONG, one_of(None, 9, 9, 10, LARGE_INT)),
                amount=(REAL, amount_gen),
                event_time=(TIME, self.or_null(payment_time_gen)),
                arrived_at=(TIME, payment_time_gen),
                batch_num=(INT, self.rising_delivery),
            ),
            "keyed_updates": self.table(
                id=(LONG, key_gen),
                value=(LONG, one_of(None, 1, 2, -LARGE_INT)),
                sent_at=(TIME, sent_time_gen),
                batch_num=(INT, self.rising_delivery),
            ),
            "keyed_target": self.table(
                repeats=False,
                id=(LONG, lambda i: 7 + 2 * i),
                value=(LONG, one_of(None, 1, 2)),
                ingested_at=(TIME, weekly_time_gen),
                updated_at=(TIME, write_time_gen),
            ),
            "sales_raw": self.table(
                sale_id=(LONG, lambda i: LARGE_INT + i),
                customer_id=(LONG, self.or_null(key_gen)),
                product_id=(
                    LONG,
                    self.or_null(one_of(*range(LARGE_INT + 1, LARGE_INT + 200, 2))),
                ),
                region=(TEXT, one_of(*REGIONS)),
                amount=(REAL, amount_gen),
                sale_date=(TIME, self.or_null(weekly_time_gen)),
                batch_num=batch_num_spec,
            ),
            "commit_log": self.table(
                repeats=False,
                table_id=(LONG, one_of(1, 1, 1, 2, 3, LARGE_INT)),
                version=(LONG, lambda i: i),
                committed_at=(TIME, weekly_time_gen),
                operation=(
                    TEXT,
                    one_of("WRITE", "write", "MERGE", "STREAMING UPDATE", "DELETE"),
                ),
                operation_metrics=(pa.map_(TEXT, TEXT), self.or_null(self.metrics)),
                user_name=(TEXT, one_of(*NAMES)),
            ),
            "data_files": self.table(
                repeats=False,
                file_id=(LONG, lambda i: i),
                table_id=(LONG, one_of(1, 1, 1, 2, 4, LARGE_INT)),
                file_path=(TEXT, lambda i: f"part-{i}"),
                partition_dir=(TEXT, one_of(*[None] * 20, "", *"abcdefghijklmn")),
                size_bytes=(
                    LONG,
                    one_of(0, 1, 10**5, 10**7, 2**26 - 1, 2**26, 2**27 - 1, 2**27),
                ),
                num_rows=(LONG, one_of(None, 10)),
                written_at=(TIME, write_time_gen),
                added_version=(LONG, self.or_null(lambda i: i)),
                removed_version=(
                    LONG,
                    lambda i: self.random.choice((None, None, i - 1, i + 9)),
                ),
                removed_at=(TIME, self.or_null(write_time_gen)),
                min_region=(TEXT, one_of(*REGIONS)),
                max_region=(TEXT, one_of(*REGIONS)),
                min_customer_id=(LONG, self.or_null(key_gen)),
                max_customer_id=(LONG, self.or_null(key_gen)),
            ),
            "run_events": self.table(
                event_id=(LONG, lambda i: i),
                run_id=(LONG, self.below(3)),
                table_id=(LONG, self.or_null(lambda i: i % 24)),
                logged_at=(TIME, weekly_time_gen),
                event_type=(
                    TEXT,
                    one_of("flow_progress", "flow_progress", "flow_definition", "x"),
                ),
                status=(TEXT, one_of(None, "RUNNING", "FAILED")),
                input_table_id=(
                    LONG,
                    self.or_null(lambda i: (i - self.random.randrange(3)) % 24),
                ),
                rows_written=(LONG, one_of(None, 0, 5)),
                bytes_written=(LONG, one_of(None, 70)),
                expectations=(RULE_COUNTS_TYPE, self.or_null(self.rule_counts)),
                message=(TEXT, one_of(None, "stopped")),
            ),
        }

    def table(self, repeats=True, **column_specs):
        """Build a table from (type, generator) pairs. Generators map a row index to a value."""
        indices = range(self.rows)
        arrays = {
            name: pa.array(map(value_gen, indices), dtype)
            for name, (dtype, value_gen) in column_specs.items()
        }
        return pa.table(arrays).take(
            pa.array([*indices, *(indices[::9] if repeats else ())], INT)
        )

    def landed(self, record_gen):
        def generate_line(row_index):
            text = json.dumps(record_gen(row_index), ensure_ascii=row_index % 2 == 0)
            malformed = (
                self.random.choice(INVALID_JSON_OBJECTS),
                text[: self.random.randrange(len(text))],
            )
            return self.random.choice((*malformed, f" \t{text}\r ", *[text] * 9))

        return self.table(
            repeats=False,
            line_id=(LONG, lambda i: i),
            file_name=(TEXT, self.one_of("a.json", "b.json")),
            batch_num=(INT, self.rising_delivery),
            raw_line=(TEXT, generate_line),
        )

    def order_line(self, row_index):
        allow_invalid_id = row_index > 0.6 * self.rows
        order_times = (
            "2024-03-10T02:30:00.250",
            "2024-02-30T00:00:00.000",
            "2024-03-01 08:15:00",
            5,
        )
        order = self.some_of(
            order_time=order_times,
            customer_id=(7, 7, 8, LARGE_INT + 1, 2**63, "7", 7.0, None),
            amount=(*AMOUNTS, 75, 1e22, "12.5", True),
            region=(*REGIONS, 3),
            status=STATUSES,
            Amount=(1,),
            shipping=({"order_id": 1, "status": "COMPLETED"}, [1], False),
        )
        return {
            **order,
            "order_id": (
                self.random.choice((row_index, "1", None))
                if allow_invalid_id
                else row_index
            ),
        }

    def change_line(self, row_index):
        return self.some_of(
            customer_id=(*[self.key(row_index)] * 12, "7", 7.5, None),
            name=(*NAMES, 1),
            city=(*CITIES, ["Oslo"]),
            op=("i", "i", "u", "u", "u", "d", "d", "D", None),
            ts_ms=(
                *range(-2, 30),
                253402300799999,
                253402300800000,
                -LARGE_INT,
                "soon",
            ),
            origin=({"op": "d"},),
        )

    def metrics(self, _):
        metric_names = (
            "numOutputRows",
            "numAddedFiles",
            "numRemovedFiles",
            "numDeletedRows",
        )
        return list(self.some_of(**dict.fromkeys(metric_names, COUNTS)).items())

    def rule_counts(self, _):
        entries = [
            self.some_of(name=("a", "A", None), passed=(0, 9), failed=(0, 2))
            for _ in "123"
        ]
        return self.random.sample([None, *entries], self.random.randrange(4))

    def some_of(self, **choices):
        sampled_fields = [name for name in choices if self.random.random() < 0.93]
        return {name: self.random.choice(choices[name]) for name in sampled_fields}

    def key(self, _):
        other_keys = (*range(8, 60), 42, 42, 42, -1, LARGE_INT, LARGE_INT + 1)
        return 7 if self.random.random() < 1 / 3 else self.random.choice(other_keys)

    def amount(self, row_index):
        return float("nan") if row_index % 97 == 50 else self.random.choice(AMOUNTS)

    def rising_delivery(self, row_index):
        return DELIVERIES[row_index * len(DELIVERIES) // self.rows]

    def times(self, start, step, num_steps, offset_per_batch=timedelta(0)):
        def generate_timestamp(row_index):
            offset = offset_per_batch * DELIVERIES.index(
                self.rising_delivery(row_index)
            )
            return start + step * self.random.randrange(num_steps) + offset

        return generate_timestamp

    def one_of(self, *values):
        return lambda _: self.random.choice(values)

    def below(self, upper_bound):
        return lambda _: self.random.randrange(max(upper_bound, 1))

    def or_null(self, value_gen):
        return lambda i: None if self.random.random() < 0.1 else value_gen(i)
