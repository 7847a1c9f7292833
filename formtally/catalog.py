"""Metric catalogs: which form field (or fields) each reported metric sums.

A catalog is data, not code: every metric is ``SUM(form.fieldN)`` over the rows
of one form, grouped per company and period date (quarterly forms) or per
company and calendar year (annual form).  A metric listing two fields is the sum
of the two null-safe sums, so it is never NULL.

Two catalogs exist and both are shipped unchanged, because reports built on
each of them are in use:

* catalog A (31 metrics) feeds the dense and sparse reports;
* catalog B (33 metrics) feeds the keyed report.

Six metrics are defined differently in the two catalogs and two exist only in B.
"""

from __future__ import annotations

from dataclasses import dataclass

FORMS = ("RA", "OZ", "RCP")
"""Form codes in report order."""

FORM_TABLE = {"RA": "form_ra", "OZ": "form_oz", "RCP": "form_rcp"}
"""Source table of each form."""

FORM_RANK = {"RA": 1, "OZ": 2, "RCP": 3}
"""Precedence of forms when a report must pick the first row of a company."""

ANNUAL_FORMS = frozenset({"RCP"})
"""Forms filed once a year: summed per calendar year and labelled Q4."""

FORM_FIELDS = {
    "RA": (2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 18, 19, 20, 21, 22, 23, 24, 25, 34, 161, 162, 341),
    "OZ": (7, 13),
    "RCP": (1, 2, 7, 8, 9, 10, 131),
}
"""Numbered fields each form table carries (column ``fieldN``)."""


@dataclass(frozen=True)
class Metric:
    """One reported metric: the sum of one or more fields of one form."""

    name: str
    form: str
    fields: tuple[int, ...]

    @property
    def field_text(self) -> str:
        """The summed field numbers as text, e.g. ``13`` or ``162+161``."""
        return "+".join(str(f) for f in self.fields)


@dataclass(frozen=True)
class Catalog:
    """An ordered list of metrics; the order is the report order."""

    name: str
    metrics: tuple[Metric, ...]

    def for_form(self, form: str) -> tuple[Metric, ...]:
        return tuple(m for m in self.metrics if m.form == form)

    def names(self, form: str | None = None) -> list[str]:
        return [m.name for m in self.metrics if form is None or m.form == form]

    def only(self, names: tuple[str, ...]) -> Catalog:
        """The catalog cut down to the metrics in ``names``."""
        return Catalog(self.name, tuple(m for m in self.metrics if m.name in names))

    def position(self, name: str) -> int:
        return 1 + [m.name for m in self.metrics].index(name)


def _build(name: str, spec: dict[str, list[tuple[str, int | tuple[int, ...]]]]) -> Catalog:
    metrics = []
    for form, entries in spec.items():
        for metric, fields in entries:
            fields = fields if isinstance(fields, tuple) else (fields,)
            metrics.append(Metric(metric, form, fields))
    return Catalog(name, tuple(metrics))


# Catalog A: metric name and the summed field number, per form, in report order.
CATALOG_A = _build("A", {
    "RA": [
        ("Accepted_Claims", 14),
        ("Achieved_Reliability_Metrics", 11),
        ("Claims_count", 13),
        ("Construction_Defects_Total", 18),
        ("Contract_Quality_Failure_Tracker", 9),
        ("Deviation_Approvals_Count", 9),
        ("Factory_Defects_Total", 19),
        ("Factory_PKI_Defect_Total", 20),
        ("False_Defects_Total", 341),
        ("First_Pass_Accepted_Count", 7),
        ("Manufactured_Items_Total", 8),
        ("Mean_Time_To_Restoration", 34),
        ("Other_Defect_Total", 24),
        ("Presented_Product_Count", 6),
        ("Suspension_Tracker", 10),
        ("Target_Reliability_Metrics", 12),
        ("Track_Defects", 5),
        ("track_Factory_Defects", 161),
        ("track_Usage_Defects", 162),
        ("Unknown_Defects_Total", 23),
        ("Usage_Defects_Total", 22),
        ("Usage_PKI_Defect_Total", 21),
        ("Warranty_Product", 2),
    ],
    "OZ": [
        ("Cost_Calculator", 13),
        ("Post_Sale_Repair_Costs", 7),
    ],
    "RCP": [
        ("Contracts_Realize", 10),
        ("Cost_Product", 2),
        ("Fake_Product_Incidents_Counter", 131),
        ("One_Time_Restored_Count", 8),
        ("Product_Defect_Fatality_Monitor", 1),
        ("Products_Requiring_Restoration", 7),
    ],
})

# Catalog B: metric name and the summed field number(s), per form, in report order.
# Track_Defects adds the null-safe sums of fields 162 and 161.
CATALOG_B = _build("B", {
    "RA": [
        ("Claims_count", 13),
        ("Cost_Product", 3),
        ("Incoming_SON_Tracker", 25),
        ("Suspension_Tracker", 10),
        ("track_Usage_Defects", 162),
        ("track_Factory_Defects", 161),
        ("Track_Defects", (162, 161)),
        ("Post_Sale_Repair_Costs", 4),
        ("Accepted_Claims", 14),
        ("Construction_Defects_Total", 18),
        ("Factory_Defects_Total", 19),
        ("Usage_Defects_Total", 22),
        ("Factory_PKI_Defect_Total", 20),
        ("Usage_PKI_Defect_Total", 21),
        ("Unknown_Defects_Total", 23),
        ("False_Defects_Total", 341),
        ("Other_Defect_Total", 24),
        ("Deviation_From_CD_TD_Total", 9),
        ("Warranty_Product", 2),
        ("Presented_Product_Count", 6),
        ("First_Pass_Accepted_Count", 7),
        ("Manufactured_Items_Total", 8),
        ("Deviation_Approvals_Count", 9),
        ("Target_Reliability_Metrics", 12),
        ("Achieved_Reliability_Metrics", 11),
        ("Mean_Time_To_Restoration", 34),
    ],
    "OZ": [
        ("Cost_Calculator", 13),
    ],
    "RCP": [
        ("Product_Defect_Fatality_Monitor", 1),
        ("Contract_Quality_Failure_Tracker", 9),
        ("Fake_Product_Incidents_Counter", 131),
        ("Products_Requiring_Restoration", 8),
        ("One_Time_Restored_Count", 9),
        ("Contracts_Realize", 10),
    ],
})

CATALOGS = {"A": CATALOG_A, "B": CATALOG_B}

DIFFERING_METRICS = (
    "Contract_Quality_Failure_Tracker",
    "Track_Defects",
    "Post_Sale_Repair_Costs",
    "Cost_Product",
    "One_Time_Restored_Count",
    "Products_Requiring_Restoration",
)
"""The metrics both catalogs define, but from different fields."""

REPORT_HEADER = {
    "ref": "ОрганизацияСсылка",
    "name": "ОрганизацияНазвание",
    "inn": "ОрганизацияИНН",
    "year": "Год",
    "label": "Период",
    "metric": "Показатель",
    "value": "Значение",
}
"""CSV header of every report, in column order: internal name to printed name."""

REPORT_COLUMNS = tuple(REPORT_HEADER)
