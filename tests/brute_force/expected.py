"""Expected rows for each query, computed from :class:`Tables` by a function with the same name as the query.

Columns that depend on random sampling are omitted; their tests specify the tolerance.
"""

import datetime
import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, product

import numpy as np
import pandas as pd

from tests.brute_force import formulas, series
from tests.brute_force.formulas import (
    correlation_p,
    is_constant,
    pearson,
    rejects,
    spearman,
    non_null_values,
)
from tests.brute_force.tables import (
    COLUMNS,
    DOUBLES,
    HEADERS,
    INTEGERS,
    MEASURES,
    SANTIAGO,
    Tables,
    clean,
    cleaned_row,
    parse_csv_line,
    finite,
    identity,
    is_valid,
)


def _rows(frame, columns=None):
    return frame[columns or frame.columns].to_dict("records")


def _row(names, *values):
    return dict(zip(names.split(), values, strict=True))


def _amounts(sales):
    return sales.monto_aplicado.to_numpy()


def _dimension_groups(sales, *dimensions):
    for dimension in dimensions:
        for value, group in sales.groupby(dimension):
            yield {"dimension": dimension, "group_value": str(value)}, group


def load_sales_csv(tables):
    return [
        {name: row[name] for name in ["file_id", *COLUMNS]}
        for row in tables.exports[0]
        if is_valid(row)
    ]


def csv_rejected_lines(tables):
    return tables.exports[1]


def load_summary(tables):
    n_read = len(tables.exports[0])
    valid_rows = load_sales_csv(tables)
    counts = (
        len(tables.exports[1]),
        n_read,
        len(valid_rows),
        100 * (n_read - len(valid_rows)) / n_read,
        len(valid_rows) - len(set(map(identity, valid_rows))),
    )
    levels = (
        sorted({row[name] for row in valid_rows} - {None})
        for name in ("canal", "local_id")
    )
    return [
        _row(
            "rejected_lines rows_read rows_valid pct_discarded duplicate_rows channels stores",
            *counts,
            *levels,
        )
    ]


def csv_header_audit(tables):
    for upload in tables.uploads:
        names = [
            name.strip().replace("GÉNERO", "GENERO")
            for name in parse_csv_line(upload["header"])
        ]
        missing = [name for name in HEADERS if name not in names]
        yield _row(
            "file_id local_id is_empty n_columns missing_columns unexpected_columns is_complete",
            *(
                upload["file_id"],
                upload["local_id"],
                not upload["file_bytes"],
                len(names),
            ),
            *(missing, [name for name in names if name not in HEADERS], not missing),
        )


def store_files_upsert(tables):
    for (store, day), (*_, latest_upload) in tables.store_days.items():
        for sale in _rows(latest_upload["sales"], COLUMNS):
            yield {
                "report_store": store,
                "report_day": day,
                "file_id": latest_upload["file_id"],
                **sale,
            }


def stream_store_files(tables):
    for store_day, uploads in tables.store_days.items():
        sales = uploads[-1]["sales"]
        rejections = uploads[-1]["rejections"]
        yield _row(
            "local_id report_day n_uploads file_id n_rows total_amount rejected_lines",
            *(
                *store_day,
                len(uploads),
                uploads[-1]["file_id"],
                len(sales),
                _amounts(sales).sum(),
                len(rejections),
            ),
        )


def _combine_history_and_new_sales(tables):
    existing_keys = set(tables.cleaned.identity)
    new_sales = tables.feed[[key not in existing_keys for key in tables.feed.identity]]
    return pd.concat([tables.cleaned.assign(new=False), new_sales.assign(new=True)])


def sales_history_merge(tables):
    for day, sales in _combine_history_and_new_sales(tables).groupby(
        "sale_day", dropna=False
    ):
        yield _row(
            "sale_day history_rows inserted_rows total_amount",
            day,
            sum(~sales.new),
            sum(sales.new),
            _amounts(sales).sum(),
        )


def rows_by_source(tables):
    """Return the parseable rows of each source as ``(source_id, row)`` pairs, sorted by source id."""
    latest_uploads = sorted(
        (uploads[-1] for uploads in tables.store_days.values()),
        key=lambda upload: upload["file_id"],
    )
    source_rows = {
        "ventas": [(row["row_no"], row) for row in tables.raw],
        "ventas_csv": [(row["file_id"], row) for row in tables.exports[0]],
        "reportes_csv": [
            (upload["file_id"], row)
            for upload in latest_uploads
            for row in upload["rows"]
        ],
        "ventas_feed": [(row["message_id"], row) for row in tables.rows("ventas_feed")],
    }
    return {
        source: sorted(rows, key=lambda pair: pair[0])
        for source, rows in source_rows.items()
    }


def consolidate_sales(tables):
    first_by_key = {}
    for source, rows in rows_by_source(tables).items():
        for source_id, row in rows:
            if is_valid(row):
                first_by_key.setdefault(
                    identity(row), (source, source_id, cleaned_row(row))
                )
    for row_no, (source, source_id, sale) in enumerate(first_by_key.values(), 1):
        yield _row("row_no source_table source_id", row_no, source, source_id) | {
            name: sale[name] for name in COLUMNS
        }


def analysis_run_log(tables):
    (parsed_rows, rejected_lines), valid_rows = tables.exports, load_sales_csv(tables)
    loaded = Tables(
        tables.folder,
        [{**row, "row_no": row_no} for row_no, row in enumerate(valid_rows)],
    )
    counts = {
        ("load", "rejected_lines"): len(rejected_lines),
        ("load", "rows_read"): len(parsed_rows),
        ("load", "rows_valid"): len(valid_rows),
        ("load", "invalid_rows"): len(parsed_rows) - len(valid_rows),
        ("preprocess", "duplicate_rows"): len(valid_rows) - len(loaded.cleaned),
        ("preprocess", "invalid_rows"): 0,
        (
            "preprocess",
            "discounts_filled",
        ): loaded.cleaned.porcentaje_descuento.isna().sum(),
        ("preprocess", "no_birth_date"): loaded.cleaned.fecha_nacimiento.isna().sum(),
        ("preprocess", "kept_rows"): len(loaded.prepared),
        ("hypotheses", "stores_excluded"): _h4(loaded.prepared)["stores_excluded"],
        ("model", "features_dropped"): len(loaded.model.dropped),
        ("series", "days_filled"): series.fill_daily_gaps(
            loaded.prepared
        ).is_filled.sum(),
    }
    return [_row("stage item n", *key, n) for key, n in counts.items()]


def daily_totals_reconcile(tables):
    totals = [
        {
            key: _row(
                "n_rows total_units total_amount",
                len(s),
                s.unidades.sum(),
                _amounts(s).sum(),
            )
            for key, s in groups
        }
        for groups in (
            sales.groupby(["local_id", "sale_day"])
            for sales in (tables.cleaned, tables.feed)
        )
    ]
    days = [[day for _, day in source_totals] for source_totals in totals]
    overlap_start = max(map(min, days))
    overlap_end = min(map(max, days))
    for key, field in product(
        {*totals[0], *totals[1]}, ["n_rows", "total_units", "total_amount"]
    ):
        history, feed = (
            source_totals.get(key, {}).get(field) for source_totals in totals
        )
        diff_type = (
            "only_feed"
            if history is None
            else "only_history" if feed is None else "changed"
        )
        if overlap_start <= key[1] <= overlap_end and (
            diff_type != "changed" or abs(history - feed) > 0.005
        ):
            yield _row(
                "local_id sale_day field_name history_value feed_value difference",
                *key,
                field,
                history,
                feed,
                diff_type,
            )


def clean_sales(tables):
    return _rows(tables.cleaned, ["row_no", *COLUMNS])


def preprocess_sales(tables):
    return _rows(
        tables.prepared,
        [
            "row_no",
            *COLUMNS,
            *MEASURES[3:],
            "es_outlier",
            *(f"{name}_norm" for name in MEASURES),
        ],
    )


def _group_duplicate_sales(tables):
    rows_by_key = defaultdict(list)
    for row in sorted(tables.raw, key=lambda row: row["row_no"]):
        rows_by_key[identity(row)].append(row)
    return rows_by_key.values()


def duplicate_sales(tables):
    for first, *duplicates in _group_duplicate_sales(tables):
        if duplicates:
            sale_fields = {
                name: finite(first[name])
                for name in ("boleta", "local_id", "sku", "monto_aplicado")
            }
            yield _row(
                "first_row_no last_row_no extra_copies",
                first["row_no"],
                duplicates[-1]["row_no"],
                len(duplicates),
            ) | sale_fields


def cleaning_funnel(tables):
    names = "rows_read duplicate_rows invalid_rows no_birth_date kept_rows"
    names += " discounts_filled undated_rows implausible_ages"
    counts_by_store = defaultdict(lambda: np.zeros(8, int))
    for first, *duplicates in _group_duplicate_sales(tables):
        sale, valid = cleaned_row(first), is_valid(first)
        is_retained, has_date = (
            valid and sale["fecha_nacimiento"] is not None,
            sale["fecha"] is not None,
        )
        quality_flags = (
            sale["porcentaje_descuento"] is None,
            not has_date,
            has_date and sale["edad"] is None,
        )
        counts_by_store[sale["local_id"]] += [
            1 + len(duplicates),
            len(duplicates),
            not valid,
            valid and not is_retained,
            is_retained,
            *(is_retained and flag for flag in quality_flags),
        ]
    return [
        {"local_id": store, **_row(names, *counts)}
        for store, counts in counts_by_store.items()
    ]


def column_profile(tables):
    for name in COLUMNS:
        values = [row[name] for row in tables.raw if finite(row[name]) is not None]
        min_max = (
            (min(values), max(values))
            if values and name in INTEGERS + DOUBLES
            else (None, None)
        )
        counts = (
            len(tables.raw),
            len(tables.raw) - len(values),
            len(set(values)),
            len(set(values)) == 1,
        )
        yield _row(
            "column_name n_rows n_null n_distinct is_constant minimum maximum",
            name,
            *counts,
            *min_max,
        )


def missingness_tests(tables):
    filled = tables.cleaned.fillna({"porcentaje_descuento": tables.discount_fill})
    for column, treatment, count in (
        ("porcentaje_descuento", "fill_median", 2),
        ("fecha_nacimiento", "drop_rows", 3),
    ):
        missing, present = (
            filled[tables.cleaned[column].isna()],
            filled[tables.cleaned[column].notna()],
        )
        tests = {
            name: formulas.mann_whitney(
                non_null_values(missing[name]), non_null_values(present[name]), True
            )
            for name in MEASURES[:count]
        }
        for measure, (u, _, p) in tests.items():
            result = (
                u,
                p,
                rejects(p),
                not any(rejects(test[2]) for test in tests.values()),
            )
            yield _row(
                "missing_column measure n_missing n_present u p_value differs is_mcar treatment",
                *(column, measure, len(missing), len(present)),
                *(result if min(len(missing), len(present)) >= 5 else [None] * 4),
                treatment,
            )


def outlier_limits(tables):
    sales = tables.prepared
    names = "measure q1 q3 lower_limit upper_limit n_outliers pct_outliers"
    for measure in DOUBLES:
        limits = formulas.fences(sales[measure])
        is_outlier = formulas.is_out_of_bounds(sales[measure], *limits[2:])
        yield _row(names, measure, *limits, is_outlier.sum(), 100 * is_outlier.mean())
    yield _row(
        names,
        "any_column",
        *[None] * 4,
        sales.es_outlier.sum(),
        100 * sales.es_outlier.mean(),
    )


def scaler_parameters(tables):
    for measure, column in tables.prepared[MEASURES].items():
        filled = column.fillna(column.median())
        scale = 1.0 if filled.nunique() == 1 else filled.std(ddof=0)
        yield _row(
            "measure n_filled fill_median mean scale",
            measure,
            column.isna().sum(),
            column.median(),
            filled.mean(),
            scale,
        )


def customer_profiles(tables):
    for customer, sales in tables.prepared.groupby("codigo_cliente"):
        timestamps = list(sales.fecha.dropna())
        yield _row(
            "codigo_cliente n_rows frecuencia_compra mean_discount total_amount first_sale last_sale",
            *(
                customer,
                len(sales),
                len(timestamps),
                sales.porcentaje_descuento.mean(),
                _amounts(sales).sum(),
            ),
            *(min(timestamps, default=None), max(timestamps, default=None)),
        )


def sku_price_outliers(tables):
    for sku, sales in tables.valid.groupby("sku"):
        prices = sales.monto_aplicado / sales.unidades
        limits = formulas.fences(prices)[2:]
        for row_no, price in zip(sales.row_no, prices):
            if formulas.is_out_of_bounds(price, *limits):
                side = "low" if price < limits[0] else "high"
                yield _row(
                    "row_no sku monto_por_unidad lower_limit upper_limit side",
                    row_no,
                    sku,
                    price,
                    *limits,
                    side,
                )


def describe_measures(tables):
    return [
        {"measure": name, **formulas.describe(non_null_values(tables.prepared[name]))}
        for name in MEASURES
    ]


def describe_amount_by_group(tables):
    groups = _dimension_groups(
        tables.prepared, "canal", "local_id", "genero", "sale_day"
    )
    return [key | formulas.describe(_amounts(sales)) for key, sales in groups]


def level_frequencies(tables):
    for dimension in ("canal", "local_id", "genero", "sku"):
        counts = Counter(tables.prepared[dimension].dropna())
        for rank, level in enumerate(
            sorted(counts, key=lambda level: (-counts[level], level)), 1
        ):
            stats = (counts[level], counts[level] / counts.total(), rank)
            yield _row(
                "dimension group_value n_rows share frequency_rank",
                dimension,
                str(level),
                *stats,
            )


def channel_store_crosstab(tables):
    sales = tables.prepared.dropna(subset=["canal", "local_id"])
    cells = Counter(zip(sales.canal, sales.local_id))
    channels = Counter(sales.canal)
    stores = Counter(sales.local_id)
    for cell in product(channels, stores):
        expected = channels[cell[0]] * stores[cell[1]] / len(sales)
        yield _row(
            "canal local_id observed expected contribution",
            *cell,
            cells[cell],
            expected,
            (cells[cell] - expected) ** 2 / expected,
        )


def amount_average_ranks(tables):
    sales = tables.valid[["row_no", "local_id", "monto_aplicado"]]
    amounts = sales.monto_aplicado
    store_ranks = sales.groupby("local_id").monto_aplicado.rank()
    return _rows(
        sales.assign(
            average_rank=amounts.rank(),
            tie_size=amounts.map(amounts.value_counts()),
            store_rank=store_ranks,
        )
    )


def _histogram(x, bins):
    edges = (
        np.linspace(x.min(), x.max(), bins + 1)
        if not is_constant(x)
        else [x[0] - 0.5, x[0] + 0.5]
    )
    counts = Counter(formulas.bin_numbers(x, bins))
    return [
        _row("bin_no bin_low bin_high n_rows", i, edges[i], edges[i + 1], counts[i])
        for i in range(len(edges) - 1)
    ]


def measure_histograms(tables):
    for measure in MEASURES:
        if len(x := non_null_values(tables.prepared[measure])):
            q1, q3 = np.quantile(x, [0.25, 0.75])
            freedman_diaconis_bins = (
                np.ptp(x) * len(x) ** (1 / 3) / (2 * (q3 - q1)) if q3 > q1 else 0
            )
            for row in _histogram(
                x,
                min(
                    10_000,
                    math.ceil(max(math.log2(len(x)) + 1, freedman_diaconis_bins)),
                ),
            ):
                yield {
                    "measure": measure,
                    **row,
                    "mean": x.mean(),
                    "median": np.median(x),
                }


def measure_densities(tables):
    for measure in MEASURES:
        if not is_constant(x := non_null_values(tables.prepared[measure])):
            bandwidth = x.std(ddof=1) * len(x) ** -0.2
            for point_no, grid_x in enumerate(np.linspace(x.min(), x.max(), 200)):
                density = (
                    np.exp(-(((grid_x - x) / bandwidth) ** 2) / 2).mean()
                    / bandwidth
                    / math.sqrt(2 * math.pi)
                )
                yield _row(
                    "measure point_no x bandwidth density",
                    measure,
                    point_no,
                    grid_x,
                    bandwidth,
                    density,
                )


def amount_box_statistics(tables):
    age_groups = [
        None if math.isnan(age) else "Senior" if age >= 60 else "Joven"
        for age in tables.prepared.edad
    ]
    for key, sales in _dimension_groups(
        tables.prepared.assign(age_group=age_groups), "canal", "local_id", "age_group"
    ):
        q1, q3, *limits = formulas.fences(x := _amounts(sales))
        inliers = x[~formulas.is_out_of_bounds(x, *limits)]
        stats = (
            len(x),
            min([*inliers, q1]),
            q1,
            np.median(x),
            q3,
            max([*inliers, q3]),
            len(x) - len(inliers),
        )
        yield key | _row("n whisker_low q1 median q3 whisker_high n_hidden", *stats)


def normality_tests(tables):
    return [
        {"measure": name, **formulas.normality(non_null_values(tables.prepared[name]))}
        for name in MEASURES
    ]


def normality_by_store(tables):
    for (store, sales), name in product(
        tables.prepared.groupby("local_id"), [*DOUBLES, "edad"]
    ):
        yield {
            "local_id": store,
            "measure": name,
            **formulas.normality(non_null_values(sales[name])),
        }


def pearson_matrix(tables):
    sales = tables.prepared.dropna(subset=MEASURES)
    for a, b in combinations(MEASURES, 2):
        p = correlation_p(r := pearson(sales[a], sales[b]), len(sales))
        yield _row(
            "measure_a measure_b n r p_value significant",
            a,
            b,
            len(sales),
            r,
            p,
            rejects(p),
        )


def correlation_matrix(tables):
    sales = tables.prepared.dropna(subset=MEASURES)
    normal_measures = {
        row["measure"] for row in normality_tests(tables) if row["is_normal"]
    }
    for a, b in product(MEASURES, MEASURES):
        method = pearson if {a, b} <= normal_measures else spearman
        p = correlation_p(r := method(sales[a], sales[b]), len(sales))
        cell = (
            method.__name__.title(),
            r,
            p,
            None if r is None else f"{r:.2f}" + "*" * bool(rejects(p)),
        )
        yield _row(
            "measure_a measure_b n method r p_value label",
            a,
            b,
            len(sales),
            *(("-", 1, 0, "1.00") if a == b else cell),
        )


def correlations_by_store(tables):
    for (store, sales), (a, b) in product(
        tables.prepared.dropna(subset=MEASURES).groupby("local_id"),
        combinations(MEASURES, 2),
    ):
        rho = spearman(sales[a], sales[b])
        stats = (
            len(sales),
            pearson(sales[a], sales[b]),
            rho,
            correlation_p(rho, len(sales)),
        )
        yield _row(
            "local_id measure_a measure_b n pearson_r spearman_rho spearman_p",
            store,
            a,
            b,
            *stats,
        )


def approx_rank_correlations(tables):
    sales = tables.prepared.dropna(subset=MEASURES)
    return [
        _row(
            "measure_a measure_b n rho", a, b, len(sales), spearman(sales[a], sales[b])
        )
        for a, b in combinations(MEASURES, 2)
    ]


def channel_store_independence(tables):
    cells = pd.DataFrame(channel_store_crosstab(tables))
    n = cells.observed.sum()
    channels = cells.canal.nunique()
    stores = cells.local_id.nunique()
    dof = (channels - 1) * (stores - 1)
    chi2 = (
        ((cells.observed - cells.expected).abs() - 0.5 * (dof == 1)).clip(0) ** 2
        / cells.expected
    ).sum()
    p, v = (
        (
            formulas.chi_squared_tail(chi2, dof),
            math.sqrt(chi2 / n / (min(channels, stores) - 1)),
        )
        if dof
        else (1, None)
    )
    return [
        _row(
            "n n_channels n_stores dof chi2 p_value cramers_v rejects",
            n,
            channels,
            stores,
            dof,
            chi2,
            p,
            v,
            rejects(p),
        )
    ]


def channel_amount_tests(tables):
    groups = [
        _amounts(sales)
        for _, sales in tables.prepared.groupby("canal")
        if len(sales) > 1
    ]
    stats = (
        sum(map(len, groups)),
        len(groups),
        *formulas.anova(groups),
        *formulas.kruskal_wallis(groups),
    )
    return [
        _row(
            "n n_groups f_statistic anova_p h_statistic kruskal_p rejects",
            *stats,
            rejects(stats[-1]),
        )
    ]


def _u_test(size_columns, a, b, two_sided=False):
    u, effect, p = formulas.mann_whitney(_amounts(a), _amounts(b), two_sided)
    return _row(
        f"{size_columns} u effect p_value rejects",
        len(a),
        len(b),
        u,
        effect,
        p,
        rejects(p),
    )


def _h1(sales, allow_fallback=True):
    channels = sorted(set(sales.canal.dropna()))
    a, b = (
        channels[:2]
        if allow_fallback and not {"APP", "WEB"} <= set(channels)
        else ("APP", "WEB")
    )
    return {"channel_a": a, "channel_b": b} | _u_test(
        "n_a n_b", sales[sales.canal == a], sales[sales.canal == b]
    )


def _h2(sales):
    x = sales.porcentaje_descuento.to_numpy()
    y = sales.unidades.to_numpy()
    stats = [None] * 6
    if is_constant(y):
        stats = [0, y[0], 0, 1, 0, None]
    elif (r := pearson(x, y)) is not None:
        stats = [
            *np.polyfit(x, y, 1),
            r * r,
            correlation_p(r, len(x)),
            spearman(x, y),
            correlation_p(spearman(x, y), len(x)),
        ]
    return _row(
        "n constant_units slope intercept r2 p_value rho rho_p rejects",
        len(x),
        is_constant(y),
        *stats,
        rejects(stats[3]),
    )


def _h3(sales):
    return _u_test("n_senior n_young", sales[sales.edad >= 60], sales[sales.edad < 60])


def _h4(sales):
    groups = [
        _amounts(store_sales)
        for _, store_sales in sales.groupby("local_id")
        if len(store_sales) >= 5
    ]
    h, p = formulas.kruskal_wallis(groups)
    counts = (
        sum(map(len, groups)),
        len(groups),
        sales.local_id.nunique() - len(groups),
    )
    return _row(
        "n stores_compared stores_excluded h_statistic p_value rejects",
        *counts,
        h,
        p,
        rejects(p),
    )


def _h5(sales, recompute_frequency=False):
    customers = sales.groupby("codigo_cliente")
    frequency = (
        customers.fecha.count()
        if recompute_frequency
        else customers.frecuencia_compra.first()
    )
    p = correlation_p(
        rho := spearman(frequency, customers.porcentaje_descuento.mean().round(9)),
        len(frequency),
    )
    return _row("n_customers rho p_value rejects", len(frequency), rho, p, rejects(p))


def _summarize_hypothesis_tests(sales, monthly=False):
    h1, h2, h3, h4, h5 = tests = (
        _h1(sales, not monthly),
        _h2(sales),
        _h3(sales),
        _h4(sales),
        _h5(sales, monthly),
    )
    summaries = [
        (h1["n_a"] + h1["n_b"], h1["u"], h1["effect"]),
        (h2["n"], h2["slope"], h2["r2"]),
        (h3["n_senior"] + h3["n_young"], h3["u"], h3["effect"]),
        (
            h4["n"],
            h4["h_statistic"],
            h4["h_statistic"] and h4["h_statistic"] / (h4["n"] - 1),
        ),
        (h5["n_customers"], h5["rho"], h5["rho"]),
    ]
    return [
        _row(
            "hypothesis n statistic effect p_value rejects",
            f"h{i}",
            *summary,
            test["p_value"],
            test["rejects"],
        )
        for i, (test, summary) in enumerate(zip(tests, summaries), 1)
    ]


def app_vs_web_amount(tables):
    return [_h1(tables.prepared)]


def discount_units_effect(tables):
    return [_h2(tables.prepared)]


def discount_units_line(tables):
    fit = _h2(tables.prepared)
    discounts = tables.prepared.porcentaje_descuento
    for point_no, x in enumerate(np.linspace(discounts.min(), discounts.max(), 100)):
        yield _row(
            "point_no porcentaje_descuento fitted_units",
            point_no,
            x,
            fit["intercept"] + fit["slope"] * x,
        )


def senior_amount_test(tables):
    return [_h3(tables.prepared)]


def store_amount_test(tables):
    return [_h4(tables.prepared)]


def frequency_discount_test(tables):
    return [_h5(tables.prepared)]


def hypothesis_suite(tables):
    return _summarize_hypothesis_tests(tables.prepared)


def hypotheses_by_month(tables):
    dated_sales = tables.prepared.dropna(subset="fecha")
    months = dated_sales.groupby(
        dated_sales.sale_day.map(lambda day: day.replace(day=1))
    )
    return [
        {"sale_month": month, **row}
        for month, sales in months
        for row in _summarize_hypothesis_tests(sales, monthly=True)
    ]


def hypotheses_without_outliers(tables):
    for row, baseline in zip(
        _summarize_hypothesis_tests(tables.prepared[~tables.prepared.es_outlier]),
        _summarize_hypothesis_tests(tables.prepared),
    ):
        yield row | {
            "effect_all": baseline["effect"],
            "verdict_changed": row["rejects"] != baseline["rejects"],
        }


def sku_discount_effects(tables):
    return [
        {"sku": sku, **_h2(sales)}
        for sku, sales in tables.cleaned.dropna(subset="porcentaje_descuento").groupby(
            "sku"
        )
    ]


def store_vs_rest_tests(tables):
    eligible = (
        tables.prepared[["local_id", "monto_aplicado"]]
        .groupby("local_id")
        .filter(lambda sales: len(sales) >= 5)
    )
    for store, sales in eligible.groupby("local_id"):
        if len(sales) < len(eligible):
            yield {"local_id": store} | _u_test(
                "n_store n_rest", sales, eligible[eligible.local_id != store], True
            )


def model_features(tables):
    model, sales = tables.model, tables.prepared
    channel, store = (
        [name if name in model.indicators else None for name in level]
        for level in model.levels(sales)
    )
    numeric_df = sales[["row_no", "monto_aplicado", *model.fills]].fillna(model.fills)
    return _rows(numeric_df.assign(channel_feature=channel, store_feature=store))


def collinear_features(tables):
    for i, name in enumerate(tables.model.candidates, 1):
        collinearity = tables.model.dropped.get(name, (None, None))
        yield _row(
            "feature_no feature kept correlated_with abs_r",
            i,
            name,
            name in tables.model.kept,
            *collinearity,
        )


def model_coefficients(tables):
    m = tables.model
    std_errors = np.linalg.norm(np.linalg.pinv(m.design), axis=1) * math.sqrt(
        m.rss / (m.n - m.k)
    )
    for term, coef, std_error in zip(["const", *m.kept], m.coefficients, std_errors):
        p = formulas.f_tail((coef / std_error) ** 2, 1, m.n - m.k)
        yield _row(
            "term coefficient std_error t_value p_value",
            term,
            coef,
            std_error,
            coef / std_error,
            p,
        )


def model_fit_quality(tables):
    m = tables.model
    r2 = formulas.r_squared(m.design, m.y)
    log_lik = -m.n / 2 * (math.log(2 * math.pi) + math.log(m.rss / m.n) + 1)
    yield _row(
        "n k rss r2 adj_r2 aic bic rmse mae",
        *(m.n, m.k, m.rss, r2, 1 - (1 - r2) * (m.n - 1) / (m.n - m.k)),
        *(
            2 * m.k - 2 * log_lik,
            m.k * math.log(m.n) - 2 * log_lik,
            math.sqrt(m.rss / m.n),
            np.abs(m.residuals).mean(),
        ),
    )


def model_residuals(tables):
    m = tables.model
    sales = tables.prepared[["row_no", "monto_aplicado"]]
    return _rows(
        sales.assign(
            fitted=m.fitted, residual=m.residuals, std_residual=m.std_residuals
        )
    )


def breusch_pagan_test(tables):
    m = tables.model
    r2 = formulas.r_squared(m.design, m.residuals**2)
    dof = m.k - 1
    f = r2 / dof / (1 - r2) * (m.n - m.k)
    p = formulas.chi_squared_tail(m.n * r2, dof)
    yield _row(
        "n dof lm p_value f_statistic f_p_value homoscedastic",
        m.n,
        dof,
        m.n * r2,
        p,
        f,
        formulas.f_tail(f, dof, m.n - m.k),
        p > 0.05,
    )


def ramsey_reset_test(tables):
    m = tables.model
    rss_extended = np.sum(
        formulas.least_squares(np.column_stack([m.design, m.fitted**2]), m.y)[1] ** 2
    )
    p = formulas.f_tail(
        f := (m.rss - rss_extended) / rss_extended * (m.n - m.k - 1), 1, m.n - m.k - 1
    )
    yield _row(
        "n k rss rss_extended f_statistic p_value is_linear",
        m.n,
        m.k,
        m.rss,
        rss_extended,
        f,
        p,
        p > 0.05,
    )


def residual_normality(tables):
    w, p = formulas.shapiro_wilk(tables.model.residuals)
    yield _row("n statistic p_value is_normal", tables.model.n, w, p, p > 0.05)


def feature_vif(tables):
    design = tables.model.design
    vifs = {
        name: 1 / (1 - formulas.r_squared(np.delete(design, i, axis=1), design[:, i]))
        for i, name in enumerate(tables.model.kept, 1)
    }
    for rank, name in enumerate(
        sorted(vifs, key=lambda name: -round(vifs[name], 6)), 1
    ):
        rating = (
            "problematic"
            if vifs[name] > 10
            else "moderate" if vifs[name] > 5 else "acceptable"
        )
        yield _row("feature vif rating vif_rank", name, vifs[name], rating, rank)


def residual_histogram(tables):
    return _histogram(tables.model.std_residuals, 50)


def residual_qq_points(tables):
    sorted_residuals = np.sort(tables.model.std_residuals)
    n = tables.model.n
    for point_no in range(min(1000, n)):
        rank = 1 + point_no * (n - 1) // (min(1000, n) - 1)
        quantiles = (
            formulas.NORMAL.inv_cdf(rank / (n + 1)),
            sorted_residuals[rank - 1],
        )
        yield _row(
            "point_no residual_rank normal_quantile sample_quantile",
            point_no,
            rank,
            *quantiles,
        )


def residual_scatter_grids(tables):
    m = tables.model
    for chart, x, y in (
        ("residual_vs_fitted", m.fitted, m.residuals),
        ("fitted_vs_actual", m.y, m.fitted),
    ):
        for (i, j), count in Counter(
            zip(formulas.bin_numbers(x, 50), formulas.bin_numbers(y, 50))
        ).items():
            lower_edges = (x.min() + i * np.ptp(x) / 50, y.min() + j * np.ptp(y) / 50)
            yield _row(
                "chart x_bin y_bin x_low y_low n_rows", chart, i, j, *lower_edges, count
            )


def store_regressions(tables):
    for store, sales in tables.prepared.fillna(
        {"edad": tables.prepared.edad.median()}
    ).groupby("local_id"):
        stats = [None] * 5
        r = pearson(sales.porcentaje_descuento, sales.edad)
        y = _amounts(sales)
        if len(sales) >= 5 and r is not None and abs(r) < 0.999:
            design = np.column_stack(
                [np.ones(len(y)), sales.porcentaje_descuento, sales.edad]
            )
            coefficients, residuals = formulas.least_squares(design, y)
            stats = [
                *coefficients,
                None if is_constant(y) else formulas.r_squared(design, y),
                np.mean(residuals**2) ** 0.5,
            ]
        yield _row(
            "local_id n intercept discount_coefficient age_coefficient r2 rmse",
            store,
            len(sales),
            *stats,
        )


def _scored_feed(tables):
    predicted = tables.model.predict(tables.feed)
    return tables.feed.assign(
        predicted=predicted, residual=tables.feed.monto_aplicado - predicted
    )


def score_new_sales(tables):
    return _rows(
        _scored_feed(tables), ["message_id", "monto_aplicado", "predicted", "residual"]
    )


def _iter_daily_series(sales, key, long_only=False):
    for value, group in sales.dropna(subset="fecha").groupby(key):
        days = series.fill_daily_gaps(group)
        if series.is_long_enough(days) or not long_only:
            yield {key: value}, days, days.amount.to_numpy()


def daily_sales_filled(tables):
    return _rows(series.fill_daily_gaps(tables.prepared))


def daily_stl_components(tables):
    days = series.fill_daily_gaps(tables.prepared)
    components = zip(days.sale_day, days.amount, *series.stl(days.amount.to_numpy()))
    return [_row("sale_day amount trend seasonal residual", *day) for day in components]


def daily_autocorrelation(tables):
    x = series.fill_daily_gaps(tables.prepared).amount.to_numpy()
    acf = series.autocorrelations(x)
    for lag, value in enumerate(acf):
        pacf = series.partial_autocorrelation(acf, lag) if lag else 1.0
        yield _row(
            "lag_days acf pacf significant",
            lag,
            value,
            pacf,
            abs(pacf) > 1.959964 / math.sqrt(len(x)),
        )


def daily_series_analysis(tables):
    return [series.summary(series.fill_daily_gaps(tables.prepared))]


def all_series_analysis(tables):
    groups = _dimension_groups(
        tables.cleaned.dropna(subset="fecha"), "canal", "local_id", "sku"
    )
    return [
        key | series.summary(series.fill_daily_gaps(sales)) for key, sales in groups
    ]


def store_daily_filled(tables):
    return [
        key | row
        for key, days, _ in _iter_daily_series(tables.cleaned, "local_id")
        for row in _rows(days.drop(columns="n_rows"))
    ]


def store_adf_tests(tables):
    for key, _, x in _iter_daily_series(tables.cleaned, "local_id", long_only=True):
        yield key | _row(
            "n_days used_lag statistic p_value stationary",
            len(x),
            *series.dickey_fuller(x),
        )


def store_kpss_tests(tables):
    for key, _, x in _iter_daily_series(tables.cleaned, "local_id", long_only=True):
        yield key | _row(
            "n_days bandwidth statistic p_value stationary", len(x), *series.kpss(x)
        )


def store_stl_components(tables):
    for key, days, x in _iter_daily_series(tables.cleaned, "local_id", long_only=True):
        yield from (
            key | _row("sale_day amount trend seasonal residual", *day)
            for day in zip(days.sale_day, x, *series.stl(x))
        )


def store_autocorrelation(tables):
    for key, _, x in _iter_daily_series(tables.cleaned, "local_id"):
        yield from (
            key | _row("lag_days acf", *lag_acf)
            for lag_acf in enumerate(series.autocorrelations(x))
        )


def store_partial_autocorrelation(tables):
    for key, _, x in _iter_daily_series(tables.cleaned, "local_id"):
        acf = series.autocorrelations(x)
        for lag in range(1, len(acf)):
            pacf = series.partial_autocorrelation(acf, lag)
            yield key | _row(
                "lag_days pacf significant",
                lag,
                pacf,
                abs(pacf or 0) > 1.959964 / math.sqrt(len(x)),
            )


def sku_series_gaps(tables):
    for key, days, x in _iter_daily_series(tables.cleaned, "sku"):
        runs = groupby(zip(days.is_filled, days.sale_day), key=lambda day: day[0])
        longest_gap = max(
            ([day for _, day in run] for is_filled, run in runs if is_filled),
            key=len,
            default=[],
        )
        yield key | _row(
            "first_day last_day n_days n_filled longest_gap longest_gap_start daily_mean",
            *(days.sale_day.min(), days.sale_day.max(), len(x), days.is_filled.sum()),
            *(len(longest_gap), min(longest_gap, default=None), x.mean()),
        )


def sku_seasonal_strength(tables):
    return [
        key | {"n_days": len(x)} | series.stl_strengths(x)
        for key, _, x in _iter_daily_series(tables.cleaned, "sku", long_only=True)
    ]


def sku_acf_peaks(tables):
    return [
        key | {"n_days": len(x)} | series.acf_peaks(x)
        for key, _, x in _iter_daily_series(tables.cleaned, "sku")
    ]


def _amount_statistics(sales):
    x = _amounts(sales)
    pairs = sales.dropna(subset="porcentaje_descuento")
    rho = (
        spearman(pairs.monto_aplicado, pairs.porcentaje_descuento)
        if len(pairs) > 3
        else 0.0
    )
    rank_stats = _row("p5 p95 rho", *np.quantile(x, [0.05, 0.95]), rho)
    return (
        _row("n mean median", len(x), x.mean(), np.median(x))
        | formulas.population_shape(x)
        | rank_stats
    )


def _amount_report(sales):
    if sales.empty:
        return _row(
            "n mean median std_pop skewness kurtosis p5 p95 rho shapiro_p",
            0,
            *[None] * 9,
        )
    p = formulas.shapiro_wilk(_amounts(sales))[1]
    return _amount_statistics(sales) | {"shapiro_p": 1.0 if p is None else p}


def store_statistics(tables):
    return [
        {"local_id": store, **_amount_statistics(sales)}
        for store, sales in tables.prepared.groupby("local_id")
    ]


def store_file_reports(tables):
    for upload in tables.uploads:
        metadata = {
            name: upload[name] for name in ("file_id", "local_id", "report_day")
        }
        yield metadata | {"rejected_lines": len(upload["rejections"])} | _amount_report(
            upload["sales"]
        )


def split_into_slices(tables):
    return [
        tables.prepared.iloc[indices]
        for indices in np.array_split(np.arange(len(tables.prepared)), 32)
    ]


def slice_reports(tables):
    for slice_no, sales in enumerate(split_into_slices(tables)):
        row_bounds = (min(sales.row_no, default=None), max(sales.row_no, default=None))
        yield _row(
            "slice_no first_row_no last_row_no", slice_no, *row_bounds
        ) | _amount_report(sales)


def store_report_text(tables):
    def fmt(value, decimals):
        return (
            "N/D"
            if math.isnan(value)
            else f"{value:,.{decimals}f}".translate(str.maketrans(",.", ".,"))
        )

    p_values = {row["local_id"]: row["p_value"] for row in store_vs_rest_tests(tables)}
    for store, sales in tables.prepared.groupby("local_id"):
        p = p_values.get(store)
        outlier_pct = round(Fraction(100 * int(sales.es_outlier.sum()), len(sales)), 1)
        yield _row(
            "local_id rows_text median_text std_text outliers_text p_text verdict_text",
            *(
                store,
                fmt(len(sales), 0),
                fmt(sales.monto_aplicado.median(), 2),
                fmt(sales.monto_aplicado.std(), 2),
            ),
            fmt(float(outlier_pct), 1) + "%",
            (
                "N/D"
                if p is None
                else "<0,001" if p < 0.001 else str(round(p, 4)).replace(".", ",")
            ),
            "N/D" if p is None else "Sí" if rejects(p) else "No",
        )


def stream_store_daily_totals(tables):
    sales = clean(tables.rows("ventas_feed"), "received_at").dropna(subset="fecha")
    delays = [
        arrival.astimezone(SANTIAGO).date() - day
        for arrival, day in zip(sales.received_at, sales.sale_day)
    ]
    for key, day in sales.assign(
        late=[delay > datetime.timedelta(1) for delay in delays]
    ).groupby(["local_id", "sale_day"]):
        totals = (
            total
            for group in (day[~day.late], day[day.late])
            for total in (len(group), _amounts(group).sum())
        )
        yield _row(
            "local_id sale_day n_rows total_amount late_rows late_amount", *key, *totals
        )


def stream_channel_series(tables):
    return [
        key | row
        for key, days, _ in _iter_daily_series(tables.feed, "canal")
        for row in _rows(days.drop(columns="n_rows"))
    ]


def stream_store_moments(tables):
    for store, sales in tables.feed.groupby("local_id"):
        x = _amounts(sales)
        yield _row(
            "local_id n mean", store, len(x), x.mean()
        ) | formulas.population_shape(x) | _row("minimum maximum", x.min(), x.max())


def stream_customer_frequency(tables):
    customers = _combine_history_and_new_sales(tables).groupby(
        "codigo_cliente", as_index=False
    )
    return _rows(
        customers.agg(
            frecuencia_compra=("fecha", "count"),
            new_rows=("new", "sum"),
            mean_discount=("porcentaje_descuento", "mean"),
        )
    )


def stream_outlier_alerts(tables):
    for measure in DOUBLES:
        lower, upper = formulas.fences(tables.prepared[measure])[2:]
        for sale in _rows(
            tables.feed[formulas.is_out_of_bounds(tables.feed[measure], lower, upper)]
        ):
            violation = ("low", lower) if sale[measure] < lower else ("high", upper)
            sale_fields = {
                name: sale[name] for name in ("fecha", "local_id", "boleta", "sku")
            }
            yield sale_fields | _row(
                "measure observed side crossed_limit",
                measure,
                sale[measure],
                *violation,
            )


def stream_model_errors(tables):
    for day, errors in _scored_feed(tables).groupby("sale_day").residual:
        yield _row(
            "sale_day n mean_residual mae rmse",
            day,
            len(errors),
            errors.mean(),
            errors.abs().mean(),
            (errors**2).mean() ** 0.5,
        )


def explore_sales(tables):
    pairs = [
        {"measure": f"{row['measure_a']}|{row['measure_b']}", "r": row["r"]}
        for row in correlation_matrix(tables)
        if MEASURES.index(row["measure_a"]) < MEASURES.index(row["measure_b"])
    ]
    for analysis, subject, rows, metrics in (
        (
            "describe",
            None,
            describe_measures(tables),
            "n mean median std skewness kurtosis",
        ),
        ("normality", None, normality_tests(tables), "statistic"),
        ("correlation", None, pairs, "r"),
        (
            "independence",
            "canal|local_id",
            channel_store_independence(tables),
            "chi2 cramers_v p_value",
        ),
        (
            "channel_amount",
            "canal",
            channel_amount_tests(tables),
            "f_statistic anova_p h_statistic kruskal_p",
        ),
    ):
        for row, metric in product(rows, metrics.split()):
            yield _row(
                "analysis subject metric metric_value",
                analysis,
                subject or row["measure"],
                metric,
                row[metric],
            )


def full_analysis_run(tables):
    loaded = Tables(
        tables.folder,
        [{"row_no": i, **row} for i, row in enumerate(load_sales_csv(tables))],
    )
    sales, n = loaded.prepared, len(loaded.prepared)
    amount_stats = {
        "amount_mean": _amounts(sales).mean(),
        "amount_median": np.median(_amounts(sales)),
    }
    eda_stats = (
        amount_stats
        | channel_store_independence(loaded)[0]
        | channel_amount_tests(loaded)[0]
    )
    for section, stats, metrics in (
        ("load", load_summary(tables)[0], "rows_read rows_valid duplicate_rows"),
        (
            "preprocess",
            {"n_rows": n, "n_outliers": sales.es_outlier.sum()},
            "n_rows n_outliers",
        ),
        (
            "explore",
            eda_stats,
            "amount_mean amount_median chi2 f_statistic h_statistic",
        ),
        (
            "hypotheses",
            {
                row["hypothesis"]: row["statistic"]
                for row in _summarize_hypothesis_tests(sales)
            },
            "h1 h2 h3 h4 h5",
        ),
        (
            "model",
            {"n_train": 7 * n // 10, "n_test": n - 7 * n // 10},
            "n_train n_test",
        ),
        (
            "series",
            daily_series_analysis(loaded)[0],
            "n_days daily_mean acf_lag7 seasonal_strength",
        ),
        ("slices", {"n_rows": n}, "n_rows"),
    ):
        yield from (
            _row("section metric metric_value", section, metric, stats[metric])
            for metric in metrics.split()
        )
