"""Row-by-row reference implementation that parses, cleans, prepares and models the tables in a data folder."""

import csv
import datetime
import math
import re
from collections import Counter
from functools import cached_property
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.brute_force import formulas

HEADERS = (
    "FECHA;CANAL;SKU;PRODUCTO;UNIDADES;PORCENTAJE DESCUENTO;MONTO APLICADO;BOLETA;LOCAL;"
    "CODIGO CLIENTE;RUN CLIENTE;NOMBRES;APELLIDOS;FECHA NACIMIENTO;GENERO"
).split(";")
COLUMNS = [
    {"LOCAL": "local_id"}.get(header, header.lower().replace(" ", "_"))
    for header in HEADERS
]
INTEGERS = ["unidades", "boleta", "local_id", "genero"]
DOUBLES = ["porcentaje_descuento", "monto_aplicado"]
MEASURES = [
    "monto_aplicado",
    "unidades",
    "porcentaje_descuento",
    "monto_por_unidad",
    "edad",
    "frecuencia_compra",
]
SANTIAGO = ZoneInfo("America/Santiago")


def finite(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def identity(row):
    return tuple(finite(row[name]) for name in COLUMNS)


def is_valid(row):
    return (row["unidades"] or 0) > 0 and (finite(row["monto_aplicado"]) or 0) > 0


def _parse_iso(text, pattern, target_type):
    try:
        return (
            target_type.fromisoformat(text)
            if re.fullmatch(pattern, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def cleaned_row(row):
    sold_at = _parse_iso(
        row["fecha"],
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)?",
        datetime.datetime,
    )
    if sold_at and sold_at.tzinfo:
        sold_at = sold_at.astimezone(SANTIAGO).replace(tzinfo=None)
    birth_date = _parse_iso(row["fecha_nacimiento"], r"\d{4}-\d\d-\d\d", datetime.date)
    age = (
        round((sold_at.date() - birth_date).days / 365.25, 1)
        if sold_at and birth_date
        else math.nan
    )
    return {
        **row,
        **dict(zip(COLUMNS, identity(row))),
        "identity": identity(row),
        "fecha": sold_at,
        "sale_day": sold_at and sold_at.date(),
        "canal": row["canal"] and row["canal"].strip().upper(),
        "fecha_nacimiento": birth_date,
        "edad": age if 0 <= age <= 120 else None,
    }


def clean(rows, order_col):
    """Deduplicate and clean the valid sales, keeping the first occurrence by ``order_col``."""
    first_by_key = {}
    for row in sorted(filter(is_valid, rows), key=lambda row: row[order_col]):
        first_by_key.setdefault(identity(row), row)
    df = pd.DataFrame(map(cleaned_row, first_by_key.values()), dtype=object)
    if df.empty:
        df = pd.DataFrame(columns=[*COLUMNS, order_col, "identity", "sale_day", "edad"])
    return df.astype(dict.fromkeys([*DOUBLES, "unidades", "edad"], float))


def parse_csv_line(line):
    return next(csv.reader([line], delimiter=";"))


def parse_file(numbered_lines):
    """Parse one file's (line number, text) pairs and return the parsed rows and the rejected records."""
    (_, header), *body = numbered_lines
    names = [
        name.strip().replace("GÉNERO", "GENERO") for name in parse_csv_line(header)
    ]
    rows, rejections = [], []
    for line_no, line in filter(lambda numbered_line: numbered_line[1], body):
        fields = parse_csv_line(line)
        padded = fields + [""] * len(names)
        row = {
            column: padded[names.index(name)] or None if name in names else None
            for column, name in zip(COLUMNS, HEADERS)
        }
        reason = "too_many_fields" if len(fields) > len(names) else None
        try:
            row |= {
                name: int(np.int64(int(row[name]))) for name in INTEGERS if row[name]
            }
            row |= {name: float(row[name]) for name in DOUBLES if row[name]}
        except (ValueError, OverflowError):
            reason = reason or "bad_number"
        if reason:
            rejections.append(
                {
                    "line_no": line_no,
                    "reason": reason,
                    "n_fields": len(fields),
                    "header_fields": len(names),
                    "line_text": line,
                }
            )
        else:
            rows.append({**row, "line_no": line_no})
    return rows, rejections


class Model:
    """Linear regression of the sale amount, fitted on an explicit design matrix."""

    def __init__(self, prepared, discount_fill, train_mask=slice(None)):
        self.fills = {
            "porcentaje_descuento": discount_fill,
            "edad": prepared.edad.median(),
        }
        store_counts = Counter(prepared.local_id.dropna())
        self.top_stores = sorted(
            store_counts, key=lambda store: (-store_counts[store], store)
        )[:10]
        self.indicators = [
            name
            for level in self.levels(prepared)
            for name in sorted(set(level) - {None})[1:]
        ]
        self.candidates = [*self.fills, *self.indicators]

        all_features = self.features(prepared)
        self.dropped = {}
        non_constant_cols = list(all_features.columns[all_features.nunique() > 1])
        abs_corr = np.abs(
            np.atleast_2d(
                np.corrcoef(all_features[non_constant_cols].to_numpy(float).T)
            )
        )
        for i, feature in enumerate(non_constant_cols):
            for earlier_feature, r in zip(non_constant_cols, abs_corr[i, :i]):
                if (
                    r >= 0.999
                    and earlier_feature not in self.dropped
                    and feature not in self.dropped
                ):
                    self.dropped[feature] = (earlier_feature, r)
        self.kept = [name for name in self.candidates if name not in self.dropped]

        self.design = self.design_of(prepared[train_mask])
        self.y = prepared[train_mask].monto_aplicado.to_numpy()
        self.n, self.k = self.design.shape
        self.coefficients, self.residuals = formulas.least_squares(self.design, self.y)
        self.fitted, self.rss = self.y - self.residuals, self.residuals @ self.residuals
        self.std_residuals = (
            self.residuals - self.residuals.mean()
        ) / self.residuals.std(ddof=1)

    def levels(self, sales):
        channels = [
            None if channel is None else f"CANAL_{channel}" for channel in sales.canal
        ]
        stores = [
            f"LOCAL_{store if store in self.top_stores else 'OTRO'}"
            for store in sales.local_id
        ]
        return np.array(channels, dtype=object), np.array(stores, dtype=object)

    def features(self, sales):
        channels, stores = self.levels(sales)
        one_hot = {
            name: ((channels == name) | (stores == name)) * 1.0
            for name in self.indicators
        }
        return pd.DataFrame(dict(sales[list(self.fills)].fillna(self.fills)) | one_hot)

    def design_of(self, sales):
        return np.column_stack([np.ones(len(sales)), self.features(sales)[self.kept]])

    def predict(self, sales):
        return self.design_of(sales) @ self.coefficients


class Tables:
    """Lazily computed reference tables used to derive the expected results."""

    def __init__(self, folder, raw=None):
        self.folder = str(folder)
        self.raw = self.rows("ventas") if raw is None else raw

    def rows(self, table):
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    @cached_property
    def valid(self):
        return pd.DataFrame(filter(is_valid, self.raw), dtype=object).astype(
            {"monto_aplicado": float, "unidades": float}
        )

    @cached_property
    def cleaned(self):
        return clean(self.raw, "row_no")

    @cached_property
    def feed(self):
        return clean(self.rows("ventas_feed"), "message_id")

    @cached_property
    def discount_fill(self):
        return self.cleaned.porcentaje_descuento.median()

    @cached_property
    def prepared(self):
        sales = self.cleaned.dropna(subset="fecha_nacimiento").reset_index(drop=True)
        sales["porcentaje_descuento"] = sales.porcentaje_descuento.fillna(
            self.discount_fill
        )
        sales["monto_por_unidad"] = sales.monto_aplicado / sales.unidades
        sale_counts = Counter(sales.dropna(subset="fecha").codigo_cliente)
        sales["frecuencia_compra"] = [
            math.nan if code is None else sale_counts[code]
            for code in sales.codigo_cliente
        ]
        flags = [
            formulas.is_out_of_bounds(sales[name], *formulas.fences(sales[name])[2:])
            for name in DOUBLES
        ]
        sales["es_outlier"] = flags[0] | flags[1]
        for name in MEASURES:
            imputed = sales[name].fillna(sales[name].median())
            sales[f"{name}_norm"] = (
                0.0
                if imputed.nunique() == 1
                else (imputed - imputed.mean()) / imputed.std(ddof=0)
            )
        return sales

    @cached_property
    def model(self):
        return Model(self.prepared, self.discount_fill)

    @cached_property
    def exports(self):
        """The parsed rows and rejected records from all export files, in file order."""
        rows, rejections = [], []
        for file_id, lines in pd.DataFrame(self.rows("ventas_csv")).groupby("file_id"):
            for output, parsed in zip(
                (rows, rejections),
                parse_file(sorted(zip(lines.line_no, lines.line_text))),
            ):
                output += [{"file_id": file_id, **row} for row in parsed]
        return rows, rejections

    @cached_property
    def uploads(self):
        """All uploads, oldest first, each with ``header``, parsed ``rows``, cleaned ``sales`` and ``rejections``."""
        uploads = sorted(
            self.rows("reportes_csv"),
            key=lambda upload: (upload["received_at"], upload["file_id"]),
        )
        for upload in uploads:
            lines = re.split("\r?\n", upload["file_bytes"].decode("latin-1"))
            rows, upload["rejections"] = parse_file(list(enumerate(lines, 1)))
            upload |= {
                "header": lines[0],
                "rows": rows,
                "sales": clean(rows, "line_no"),
            }
        return uploads

    @cached_property
    def store_days(self):
        """Non-empty uploads grouped by (store, report day), with the latest upload last."""
        uploads_by_store_day = {}
        for upload in self.uploads:
            if upload["file_bytes"]:
                uploads_by_store_day.setdefault(
                    (upload["local_id"], upload["report_day"]), []
                ).append(upload)
        return uploads_by_store_day
