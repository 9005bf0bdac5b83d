"""Generators for small edge-case test tables. All names, identity numbers and malformed lines are synthetic."""

import csv
import datetime
import io
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.tables import COLUMNS, DOUBLES, HEADERS, INTEGERS

HEADER = ";".join(HEADERS)
FIRST_DAY = datetime.datetime(2024, 3, 10)

_SALE_FIELDS = [
    (
        name,
        (
            pa.int64()
            if name in INTEGERS
            else pa.float64() if name in DOUBLES else pa.string()
        ),
    )
    for name in COLUMNS
]
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    "ventas": pa.schema([("row_no", pa.int64()), *_SALE_FIELDS]),
    "ventas_feed": pa.schema(
        [("message_id", pa.int64()), ("received_at", _TIMESTAMP_TYPE), *_SALE_FIELDS]
    ),
    "ventas_csv": pa.schema(
        [("file_id", pa.int64()), ("line_no", pa.int64()), ("line_text", pa.string())]
    ),
    "reportes_csv": pa.schema(
        [
            ("file_id", pa.int64()),
            ("local_id", pa.int64()),
            ("report_day", pa.date32()),
            ("received_at", _TIMESTAMP_TYPE),
            ("file_bytes", pa.binary()),
        ]
    ),
}

EDGE_CASE_VALUES = {
    "fecha": [
        *(
            None,
            "",
            "sin fecha",
            "2024-02-30 10:00:00",
            "2024-04-01 24:00:00",
            "2024-04-01",
            "2024-04-01T10:00:00.5Z",
        ),
        *(
            "2024-04-01T10:00:00+25:00",
            " 2024-04-01 10:00:00",
            "2024-04-01 10:00:00\n",
            "0000-01-01 00:00:00",
        ),
        *(
            "2024-04-07T02:59:59Z",
            "2024-04-07T03:00:00Z",
            "2024-04-01T01:30:00+05:30",
            "2024-06-03 09:00:00",
        ),
    ],
    "canal": [None, "", " ", "\u00a0pos\t", "Web\u2003", "télé", "o'clock"],
    "sku": [None, "", "1", "01"],
    "producto": [None, "", 'Jarabe "forte"; 10 ml', 'x";' * 4000],
    "unidades": [None, 0, -2],
    "porcentaje_descuento": [
        None,
        None,
        None,
        None,
        math.nan,
        math.inf,
        -0.1,
        1.25,
        -0.0,
    ],
    "monto_aplicado": [None, 0.0, -500.0, math.nan, math.inf, 0.25, 900_000.0],
    "boleta": [None, 2**62, 2**62 + 1],
    "local_id": [None, None, -1, 501, 502, 502, 503, 503, 503, 504, 504, 504, 504],
    "codigo_cliente": [None, None, "", "c1 ", "C1"],
    "fecha_nacimiento": [
        None,
        "",
        "27/11/1968",
        "1990-02-30",
        "1990-2-3",
        "0000-00-00",
        "1850-01-01",
        "2030-01-01",
        "1500-03-01",
    ],
    "genero": [None, 0],
}


def make_sale(**overrides) -> dict:
    """Return a default sale record with the given column overrides."""
    defaults = (
        "2024-04-01 10:00:00",
        "POS",
        "0001",
        "Jarabe",
        1,
        0.1,
        1000.0,
        1,
        1,
        "c1",
        "1-9",
        "Ana",
        "Ñúñez",
        "1980-05-05",
        1,
    )
    return dict(zip(COLUMNS, defaults)) | overrides


def random_sale(rng: random.Random, first_day: int = 0, days: int = 60) -> dict:
    """Generate a random sale, skewed so that one store, customer and amount each appear in about a third of rows."""

    def choose_skewed(hot_value, other_value):
        return hot_value if rng.random() < 1 / 3 else other_value

    day = rng.choice(
        [day for day in range(first_day, first_day + days) if day % 20 not in (11, 12)]
    )
    sold_at = FIRST_DAY + datetime.timedelta(day, rng.randrange(86_400))
    customer = choose_skewed(0, rng.randrange(150))
    store = choose_skewed(9100, rng.randrange(1, 14) ** 2)
    return make_sale(
        fecha=rng.choice(
            [
                f"{sold_at:%Y-%m-%dT%H:%M:%S}-04:00",
                f"{sold_at:%Y-%m-%dT%H:%M:%S}Z",
                str(sold_at),
            ]
        ),
        canal=rng.choice(["APP", "WEB", " web ", "CCT"]) if store == 9100 else "POS",
        sku=f"{int(rng.paretovariate(0.8)) % 25:04d}",
        unidades=1 if store == 4 else rng.choice([1, 1, 1, 2, 3]),
        porcentaje_descuento=round(rng.gauss(0.4, 0.1), 2),
        monto_aplicado=(
            990.0
            if store == 9
            else choose_skewed(4990.0, float(round(rng.lognormvariate(8.5, 0.8), -1)))
        ),
        boleta=rng.randrange(10**6),
        local_id=store,
        codigo_cliente=f"c{customer}",
        fecha_nacimiento=str(
            datetime.date(1935, 1, 1) + datetime.timedelta(customer * 167)
        ),
        genero=1 + customer % 2,
    )


def _generate_dirty_sales(rng: random.Random, count: int, **period) -> list[dict]:
    sales = [random_sale(rng, **period) for _ in range(count)]
    sales += [
        random_sale(rng, **period) | {name: value}
        for name, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    base_sale = random_sale(rng, **period)
    near_duplicate_overrides = [
        {"nombres": None, "apellidos": "Paz"},
        {"nombres": "Paz", "apellidos": None},
        {"nombres": "Paz", "apellidos": ""},
        {"nombres": "P", "apellidos": "az"},
        {"porcentaje_descuento": None},
        {"porcentaje_descuento": math.nan},
        {"porcentaje_descuento": 0.0},
        {"porcentaje_descuento": -0.0},
        {"canal": base_sale["canal"].lower()},
        {"fecha": "2024-04-20 12:00:00", "fecha_nacimiento": "2024-04-25"},
        {"fecha": None, "codigo_cliente": "never dated"},
    ]
    sales += [base_sale | overrides for overrides in near_duplicate_overrides] + [
        dict.fromkeys(COLUMNS)
    ] * 2
    sales += rng.sample(sales, 30) + [sales[0]] * (count // 2)
    rng.shuffle(sales)
    return sales


def line_of(row: dict, columns=COLUMNS, quoting=csv.QUOTE_MINIMAL) -> str:
    """Serialize a sale as a semicolon-delimited CSV line."""
    buffer = io.StringIO()
    fields = [
        (
            None
            if isinstance(value := row.get(name), float) and not math.isfinite(value)
            else value
        )
        for name in columns
    ]
    csv.writer(buffer, delimiter=";", quoting=quoting, lineterminator="").writerow(
        fields
    )
    return (
        buffer.getvalue()
        .replace("\n", " ")
        .encode("latin-1", "replace")
        .decode("latin-1")
    )


def _file_lines(
    rng: random.Random, sales: list[dict], header_variant: int
) -> list[str]:
    columns, names = list(COLUMNS), list(HEADERS)
    if header_variant == 1:
        columns, names = columns[::-1], [
            f" {name}\t" for name in [*names[:-1], "GÉNERO"][::-1]
        ]
    elif header_variant == 2:
        del columns[5], names[5]
    elif header_variant == 3:
        columns, names = [*columns, "sku", "sku", "sku"], [
            f'"{name}"' for name in [*names, "CAJA", "UNIDADES", "CAJA"]
        ]
    header = ";".join(names)
    valid_line = line_of(make_sale(), columns)
    malformed = [
        *(
            "",
            " ",
            header,
            valid_line + ";",
            valid_line + ";x;y",
            valid_line.rsplit(";", 3)[0],
            line_of(make_sale(canal=None), columns, csv.QUOTE_ALL),
        ),
        *(
            line_of(make_sale(unidades=text), columns)
            for text in ("dos", "1.5", "9" * 20)
        ),
        *(
            line_of(make_sale(monto_aplicado=text), columns)
            for text in ("0,25", "12f", "1.2.3")
        ),
    ]
    body = [line_of(row, columns) for row in sales] + rng.sample(
        malformed, min(len(sales) // 3, len(malformed))
    )
    rng.shuffle(body)
    return [header, *body]


def timestamp_at_day(day: float) -> datetime.datetime:
    """Return the UTC timestamp ``day`` days after ``FIRST_DAY``."""
    return (FIRST_DAY + datetime.timedelta(day)).replace(tzinfo=datetime.UTC)


def make_upload(
    file_id: int, content: str, store: int = 1, day: int = 0, received: float = 1
) -> dict:
    """Return a ``reportes_csv`` record for a file uploaded by a store."""
    metadata = {
        "file_id": file_id,
        "local_id": store,
        "report_day": timestamp_at_day(day).date(),
    }
    return metadata | {
        "received_at": timestamp_at_day(received),
        "file_bytes": content.encode("latin-1"),
    }


def write_table(
    data_dir: Path, table: str, rows: list[dict], part: str = "part-0"
) -> None:
    """Write ``rows`` to a table as a Parquet part file, renamed atomically so streams never read a partial file."""
    temp_path = data_dir / f"{table}.parquet" / f".{part}"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), temp_path)
    temp_path.rename(temp_path.with_name(f"{part}.parquet"))


def write_sales(data_dir: Path, sales: list[dict]) -> str:
    """Write ``sales`` to the history table with large, non-consecutive row numbers and return the data directory."""
    write_table(
        data_dir,
        "ventas",
        [{"row_no": 2**60 + 3 * i, **row} for i, row in enumerate(sales)],
    )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all four tables and return the data directory."""
    rng = random.Random(7)
    history = _generate_dirty_sales(rng, 900)

    overlap = [
        row
        for row in history
        if (row["fecha"] or "") >= "2024-04-30" and rng.random() < 0.95
    ]
    feed_sales = (
        _generate_dirty_sales(rng, 200, first_day=58, days=20)
        + overlap
        + [make_sale(canal="TEL", local_id=777, fecha="2024-05-20 10:00:00")]
    )
    messages = [
        {"message_id": i, "received_at": timestamp_at_day(rng.uniform(55, 80)), **row}
        for i, row in enumerate(feed_sales)
    ]
    write_table(data_dir, "ventas_feed", messages + messages[:10])

    export_sales = _generate_dirty_sales(rng, 500)
    export_files = [
        _file_lines(rng, export_sales[variant::4], variant) for variant in range(4)
    ] + [[HEADER]]
    lines = [
        {
            "file_id": 50 - 7 * file_index,
            "line_no": file_index + 2 * i,
            "line_text": text,
        }
        for file_index, texts in enumerate(export_files)
        for i, text in enumerate(texts)
    ]
    write_table(data_dir, "ventas_csv", rng.sample(lines, len(lines)))

    uploads = []
    for file_id, size in enumerate([0, 1, 2, 3, 4, 5, 6, 11, 12, 40, 400] * 3):
        sales = [random_sale(rng) for _ in range(size)]
        newline = rng.choice(["\n", "\r\n"])
        content = newline.join(
            _file_lines(rng, sales + sales[:1], file_id % 4)
        ) + newline * (file_id % 2)
        uploads.append(
            make_upload(
                file_id,
                content,
                rng.randrange(4),
                rng.randrange(4),
                rng.randrange(4, 9),
            )
        )
    uploads += [
        make_upload(100, "", received=9),
        make_upload(101, "", store=8),
        make_upload(102, "\n" + line_of(make_sale()), store=9),
    ]
    write_table(data_dir, "reportes_csv", uploads)
    return write_sales(data_dir, history)


def write_export_files(output_dir: Path, lines: list[dict]) -> str:
    """Write export lines to Latin-1 CSV files, some with LF and some with CRLF endings, and return the directory."""
    output_dir.mkdir()
    for file_id in {line["file_id"] for line in lines}:
        sorted_lines = sorted(
            (line["line_no"], line["line_text"])
            for line in lines
            if line["file_id"] == file_id
        )
        content = ["\n", "\r\n"][file_id % 2].join(text for _, text in sorted_lines)
        (output_dir / f"export-{file_id:04d}.csv").write_bytes(
            content.encode("latin-1")
        )
    return str(output_dir)
