"""Printable HTML invoices, rendered with string functions on the executors."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    dayofmonth,
    floor,
    format_string,
    greatest,
    lit,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero, total
from meterlake.functions.tariff import PERIODS
from meterlake.functions.text import format_fixed_point, escape_html, non_empty
from meterlake.operators.sizing import spread_for_expansion
from meterlake.plans.billing import invoices
from meterlake.plans.billing.deltas import KWH_COLUMNS, METER_MONTH_KEY
from meterlake.session import checkpoint_reliably
from meterlake.tables import FEES

INVOICES_PER_FILE = 200

# One colour per tariff period, from the colour-blind-safe Okabe-Ito palette.
PERIOD_COLOURS = dict(
    zip(PERIODS, ("#CC79A7", "#E69F00", "#009E73", "#D55E00", "#56B4E9", "#0072B2"))
)

_STYLE = (
    "body{font:13px system-ui,sans-serif;color:#1b1b1b;background:#fff;max-width:700px;margin:auto}"
    "article+article{break-before:page}"
    "table{width:100%;border-spacing:0;font-variant-numeric:tabular-nums}"
    "td,th{padding:2px 8px;text-align:end;border-bottom:1px solid #ddd}"
    "tr>:first-child{text-align:start}"
    "svg{break-inside:avoid}svg text{font-size:11px;fill:#555}svg line{stroke:#ddd}"
    "svg rect{stroke:#fff}"
) + "".join(f".{period}{{fill:{colour}}}" for period, colour in PERIOD_COLOURS.items())

# Chart dimensions, in pixels.
_WIDTH, _HEIGHT = 700, 210
_LEFT, _TOP, _BASELINE = 70, 40, 190
_DAY_WIDTH, _BAR_WIDTH = 20, 14


def _render_element(tag: str, *content: Column | str) -> Column:
    """Wrap columns and literal text in an HTML element."""
    return concat(*map(lit, (f"<{tag}>", *content, f"</{tag}>")))


def _row(*cells: Column | str) -> Column:
    return _render_element("tr", *(_render_element("td", cell) for cell in cells))


def _render_table(title: str, headings: Sequence[str], *rows: Column) -> Column:
    header = "".join(f"<th>{heading}</th>" for heading in headings)
    return concat(
        _render_element("h2", title),
        _render_element("table", f"<tr>{header}</tr>", *rows),
    )


def _render_array(array_column: str, render_item: Callable[[Column], Column]) -> Column:
    return array_join(transform(array_column, render_item), "")


def _text(name: str) -> Column:
    """HTML-escape user-entered text and replace control characters to keep it on one line."""
    sanitized = regexp_replace(escape_html(non_empty(name)), r"\p{Cntrl}", " ")
    return coalesce(sanitized, lit("-"))


def _format_number(value: Column | str, scale: int) -> Column:
    return coalesce(format_fixed_point(value, scale), lit("-"))


def _render_daily_chart() -> Column:
    """Render daily energy as SVG bars stacked by tariff period, scaled to the month's peak day."""
    pixels_per_kwh = coalesce_zero(
        try_divide(lit(float(_BASELINE - _TOP)), "highest_day_kwh")
    )

    def render_bar(day: Column) -> Column:
        day_of_month = dayofmonth(day["local_date"])
        x = _LEFT + (day_of_month - 1) * _DAY_WIDTH
        segments, top = [], lit(float(_BASELINE))
        for period, name in KWH_COLUMNS.items():
            height = day[name] * pixels_per_kwh
            top = top - height
            segment_template = (
                f"<rect class='{period}' x='%d' y='%.1f' width='{_BAR_WIDTH}' height='%.1f'>"
                f"<title>{period}: %s kWh</title></rect>"
            )
            segment = format_string(
                segment_template, x, top, height, format_fixed_point(day[name], 3)
            )
            segments.append(when(day[name] > 0, segment))
        tick_template = (
            f"<text x='%d' y='{_BASELINE + 14}' text-anchor='middle'>%d</text>"
        )
        return concat_ws(
            "",
            *segments,
            format_string(tick_template, x + _BAR_WIDTH // 2, day_of_month),
        )

    legend = "".join(
        f"<rect class='{period}' x='{_LEFT + 50 * index}' y='6' width='12' height='12'/>"
        f"<text x='{_LEFT + 50 * index + 16}' y='16'>{period}</text>"
        for index, period in enumerate(PERIODS)
    )
    axis = "".join(
        f"<line x1='{_LEFT - 4}' x2='{_WIDTH}' y1='{y}' y2='{y}'/>"
        f"<text x='{_LEFT - 8}' y='{y + 4}' text-anchor='end'>{label}</text>"
        for y, label in ((_TOP, "%s"), (_BASELINE, "0"))
    )
    svg_template = (
        f"<svg role='img' viewBox='0 0 {_WIDTH} {_HEIGHT}'>{legend}{axis}%s</svg>"
    )
    return format_string(
        svg_template,
        format_fixed_point("highest_day_kwh", 2),
        _render_array("days", render_bar),
    )


def _render_invoice_article() -> Column:
    def render_period_row(line: Column) -> Column:
        scales = {"energy_kwh": 3, "max_power_kw": 3, "price": 6, "cost": 2}
        return _row(
            line["tariff_period"],
            *(_format_number(line[name], scale) for name, scale in scales.items()),
        )

    def render_day_row(day: Column) -> Column:
        cells = (
            _format_number(day[name], 3)
            for name in [*KWH_COLUMNS.values(), "total_kwh"]
        )
        return _row(day["local_date"].cast("string"), *cells)

    month = substring(col("billing_month").cast("string"), 1, 7)
    return _render_element(
        "article",
        _render_element("h1", _text("invoice_label"), ": invoice for ", month),
        _render_element(
            "p",
            "Owner: ",
            _text("owner_name"),
            "<br/>Parking slot: ",
            _text("parking_slot"),
        ),
        _render_element(
            "p", "Serial: ", _text("serial"), f"<br/>Days and hours: {clock.LOCAL_ZONE}"
        ),
        _render_table(
            "Charges",
            ["Item", "EUR"],
            _row("Energy", _format_number("energy_cost", 2)),
            _row("Capacity", _format_number("capacity_fee", 2)),
            _row("Administration", _format_number("admin_fee", 2)),
            _row(
                "<strong>Amount due</strong>",
                _render_element("strong", _format_number("invoice_total", 2)),
            ),
        ),
        _render_table(
            "Counter",
            ["Figure", "kWh"],
            _row(
                "Last counter before the month", _format_number("previous_end_kwh", 2)
            ),
            _row("Opening counter", _format_number("baseline_kwh", 2)),
            _row("Closing counter", _format_number("end_kwh", 2)),
            _row("Energy from opening to closing", _format_number("span_kwh", 3)),
            _row("Energy billed", _format_number("periods_kwh", 3)),
        ),
        _render_table(
            "Tariff periods",
            ["Period", "kWh", "Highest kW", "EUR per kWh", "EUR"],
            _render_array("lines", render_period_row),
        ),
        _render_element("h2", "kWh per day"),
        _render_daily_chart(),
        _render_table(
            "kWh per day and period",
            ["Day", *PERIODS, "All"],
            _render_array("days", render_day_row),
        ),
    )


def _page(title: Column, body: Column | str) -> Column:
    style = _render_element("style", _STYLE)
    head = _render_element(
        "head", "<meta charset='utf-8'>", _render_element("title", title), style
    )
    return concat(
        lit("<!DOCTYPE html>"),
        _render_element("html", head, _render_element("body", body)),
    )


def render_invoices(
    readings: DataFrame,
    meters: DataFrame,
    pricing: DataFrame,
    month: date | None = None,
) -> DataFrame:
    """Render each invoice as an HTML ``article``, with its print order position in ``list_no``."""
    max_daily_kwh = greatest(array_max("days.total_kwh"), lit(0)).cast("double")
    invoice_details = (
        invoices.build_detailed_invoices(readings, meters, pricing, month)
        .withColumns(
            {"energy_cost": invoices.energy_cost(), "highest_day_kwh": max_daily_kwh}
        )
        .withColumn("invoice_total", total(["energy_cost", *FEES]))
        .join(
            invoices.assign_print_order(meters).drop("slot_code", "owner_name"),
            "meter_id",
        )
    )
    return spread_for_expansion(invoice_details).select(
        *METER_MONTH_KEY,
        "list_no",
        "invoice_label",
        "invoice_total",
        _render_invoice_article().alias("article"),
    )


def print_invoices(
    readings: DataFrame,
    meters: DataFrame,
    pricing: DataFrame,
    folder: str,
    month: date | None = None,
) -> DataFrame:
    """Write HTML invoice files to a new directory and return each invoice as a standalone page.

    Output is partitioned by month. Within a partition, file name order follows slot order.
    """
    rendered = checkpoint_reliably(render_invoices(readings, meters, pricing, month))

    file_no = floor((col("list_no") - 1) / INVOICES_PER_FILE).alias("file_no")
    articles = sort_array(collect_list(struct("list_no", "article")))["article"]
    files = (
        rendered.groupBy("billing_month", file_no)
        .agg(_page(lit("Invoices"), array_join(articles, "")).alias("html"))
        .orderBy("billing_month", "file_no")
        .drop("file_no")
    )
    # Only the CSV writer supports a custom file extension. Pages contain no tabs, newlines or
    # double quotes, so they are written without quoting or escaping.
    writer = files.write.options(sep="\t", extension="htm", maxRecordsPerFile=1)
    writer.partitionBy("billing_month").csv(str(folder))

    return rendered.select(
        "meter_id",
        *clock.year_and_month(),
        "list_no",
        "invoice_label",
        "invoice_total",
        _page(_text("invoice_label"), col("article")).alias("html"),
    )
