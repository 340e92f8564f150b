"""Small input tables in which most rows are edge cases.

All data is synthetic, including the deliberately malformed JSON, CSV and XML. Values are sampled
from short lists with a fixed seed to produce key collisions and ties.
"""

import json
import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

from rivalgauge.periods import add_months
from tests.support import at

COMPANIES = [
    "Ozzilume",
    "Ozzilume",
    "ozzilume",
    "Arc ",
    " Arc",
    "Zed",
    "Éa",
    "ｚ",
    "😀",
    "",
    None,
]
COUNTRIES = ["Avrenia", "Dor'Maleth", "Dor'Maleth", "avrenia", "", None]
TYPES = ["Meta", "Meta", "OTA", "OTA", "Retail", "Hotel", "meta", "OTA ", None]
DOMAINS = ["a.example", "a.example", "b.example", "B.example", "c.example", "", None]
SERVICE_DOMAINS = [
    *filter(None, DOMAINS),
    "",
    *(f"d{index}.example" for index in range(30)),
]
PROJECTS = ["market_share", "key_brands", "ecommerce", "odd]one", ""]
KEYS = ["sales", "sales_rank", "Sales", "visits", ""]
FILES = ["a.twb", "b.twb", ""]
NOTES = [
    None,
    "",
    " x ",
    "NA",
    "null",
    'a "b", c\\',
    "one\ntwo",
    "cr\r\nlf",
    "#",
    "月报 📉",
]

MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    '"{}"',
    "<html>",
    "{",
    "{} {}",
    "{}]}",
    "{'a': 1}",
]
WRONG_SCHEMA_BODIES = [
    '{"visits": {}, "data": {}}',
    '{"visits": [1], "data": [[]]}',
    '{"visits": [{"date": "2025-07-01", "visits": "9"}], "data": [{"dedup_data": 9}]}',
    '{"visits": [null], "data": [null]}',
    '{"visits": null, "data": null}',
    '{"error": "busy"}',
    '{"visits": [{"date": "x"}], "data": [{}], "data": [], "visits": [{"date": "2025-8-1"}]}',
]
WRONG_SCHEMA_COPIES = [
    "{}",
    '{"p": {}}',
    '{"p": null}',
    '{"p": []}',
    '{"p": "{}"}',
    '{"p": {"k": null}}',
    '{"p": {"k": {"caption": 7}}}',
    '{"p": {"k": {"object_id": ["x"]}}}',
    '{"p": {"k": {"caption": "old"}, "k": {"caption": 7, "caption": "\\u00e9\\n", "other": [1]}}}',
    '{"p": {"gone": {"twb_file": false}}, "p": {"k": {}}}',
]


def tables(seed=7):
    """Generate all input tables as lists of rows keyed by table name."""
    rng = random.Random(seed)
    return {
        "app_downloads": _with_duplicates(
            rng, [_random_download(rng) for _ in range(2500)]
        ),
        "app_ratings": _with_duplicates(
            rng, [_random_snapshot(rng) for _ in range(900)]
        ),
        "traffic_data": _with_duplicates(
            rng, [_random_traffic(rng) for _ in range(2500)]
        ),
        "company_domains": _with_duplicates(rng, _random_company_domains(rng)),
        "api_responses": _with_duplicates(
            rng, [_random_response(rng, index) for index in range(420)]
        ),
        "export_manifest": MANIFEST,
        "date_rules": DATE_RULES,
        "csv_files": [_random_csv_file(rng, index) for index in range(90)]
        + [INVALID_DATES_FILE],
        "workbooks": [_random_workbook(rng, index) for index in range(150)],
        "template_catalog": _catalog(
            rng, "202509", lambda: [rng.choice([*FILES, None])]
        ),
        "current_catalog": _catalog(rng, "202510", lambda: ["csv", None]),
        "catalog_files": [_random_catalog_copy(rng, index) for index in range(160)],
    }


def entry(name, pattern, query=None, template=None):
    """Build a manifest entry."""
    return {
        "name": name,
        "query": query,
        "template": template,
        "filename_pattern": pattern,
    }


MANIFEST = [
    (
        "market_share",
        "Shares",
        [
            entry("Sales", "yyyymm_sales", "SELECT * FROM app_downloads"),
            entry("Ranks", "yyyymm_sales_rank", "SELECT country FROM app_downloads;"),
            entry("Gone", "yyyymm_visits", "SELECT * FROM no_such_table"),
        ],
    ),
    (
        "key_brands",
        None,
        [
            entry("Stars", "yyyymm_sales", template="app_ratings.sql"),
            entry(None, "yyyymm_visits", "", "web_traffic.sql"),
            entry(None, "", None, "unknown.sql"),
            entry(
                "None",
                "_summary_mm_yyyy",
                "SELECT * FROM traffic_data WHERE visits > 1e9",
            ),
        ],
    ),
    ("ecommerce", "Shops", None),
]

INVALID_DATES_FILE = (
    90,
    0,
    "market_share",
    "undated.csv",
    "when\nsoon\n2025-01-31\n2025-02-30\n",
)

DATE_RULES = [
    ("day", "market_share", "sales"),
    ("day", "market_share", "sales"),
    ("day", "market_share", "ale"),
    ("day", "key_brands", "s.les"),
    ("when", "market_share", ""),
    ("blank", "key_brands", "sales"),
    ("Day", "key_brands", "visits"),
    ("month", "key_brands", "visits"),
]


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_month(rng):
    return add_months(date(2025, 10, 1), -rng.randrange(rng.choice([5, 16, 40, 80])))


def _random_download(rng):
    month = f"{_random_month(rng):%Y-%m}"
    raw_month = rng.choice(
        [month] * 12 + [f"{month}-31", f"{month}x", "2025-13", "2025-1", "", None]
    )
    company = rng.choice(COMPANIES + [f"Rival {index}" for index in range(12)])
    downloads = rng.choice([None, 0, 0, 1, 1, 1, 5, 29, 171, -1, -5])
    return (
        rng.choice(COUNTRIES),
        company,
        rng.choice(TYPES),
        raw_month,
        downloads,
        rng.choice(NOTES),
    )


def _random_snapshot(rng):
    day = add_months(date(2025, 10, 1), -rng.choice([0, 1, 1, 2, 5, 25])).replace(
        day=rng.choice([1, 15])
    )
    suffixes = [f"{day:%Y%m%d}"] * 5 + [
        "20250901",
        "20250901_v2",
        "20240301_fix",
        "_old",
        "3",
        "",
    ]
    listing = [
        rng.choice([*values * 3, None])
        for values in (["s", "s0"], ["07", "7"], ["NA", ""])
    ]
    star_counts = [rng.choice([*range(3)] * 6 + [None, -1]) for _ in range(5)]
    brand = rng.choice(["Ozzilume", "Ozzilume", "Zed", "Arc ", "", None])
    return (
        rng.choice([day] * 12 + [None]),
        *listing,
        brand,
        *star_counts,
        rng.choice(suffixes),
    )


def _random_traffic(rng):
    month = _random_month(rng)
    return (
        rng.choice([month] * 8 + [month.replace(day=2), month.replace(day=28), None]),
        rng.choice(TYPES),
        rng.choice(COMPANIES),
        rng.choice(DOMAINS),
        rng.choice(COUNTRIES),
        rng.choice([None, 0, 0, 10, 10, 10, 30, 31, 500, -10]),
        rng.choice([None, math.nan, math.inf, -math.inf, 0.0, 0.25, 1e-7]),
        rng.choice([None, Decimal("0.10"), Decimal("9999.99")]),
        rng.choice([None, 1]),
        rng.choice([None, True, False]),
        rng.choice(
            [None, at(1439.99999), datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)]
        ),
        rng.choice(NOTES),
    )


def _random_company_domains(rng):
    names = [name for name in COMPANIES if name is not None] + [
        f"Rival {n}" for n in range(12)
    ]
    domain_lists = [
        rng.choices([*SERVICE_DOMAINS, None], k=rng.randrange(5)) for _ in names
    ]
    return [*zip(names, domain_lists), ("Zed", DOMAINS), ("Unlisted", None)]


def _random_response(rng, response_id):
    endpoint = rng.choice(["visits", "audience"] * 8 + ["Visits"])

    def make_entry():
        valid_dates = [
            "2025-07-01",
            "2025-7-1",
            "2025-08-01",
            "2025-08-15",
            "2025-09-01",
            "2024-2-29",
        ]
        invalid_dates = [
            None,
            "",
            "2025-02-29",
            "2025-07",
            "2025-07-01 ",
            "2025-07-01\n",
            "20250701",
        ]
        value = rng.choice([None, 0, 0, 1.5, 2, 7.99, -2.5])
        dedup_data = rng.choice(
            [{"total_deduplicated_audience": value}] * 6 + [{}, None]
        )
        fields = (
            {"visits": value, "dedup_data": dedup_data} if rng.random() < 0.9 else {}
        )
        return {"date": rng.choice(valid_dates * 20 + invalid_dates), **fields}

    entries = [make_entry() for _ in range(rng.randrange(6))]
    body = json.dumps({"data" if endpoint == "audience" else "visits": entries})
    if rng.random() < 0.25:
        body = rng.choice(MALFORMED_JSON + WRONG_SCHEMA_BODIES)
    months = rng.choice([("2025-07", "2025-09")] * 4 + [("2025-06", "2025-09")])
    minutes = rng.choice(
        [0, 0, 9.5, 10, 10.0000001, 19.5, 59.99, 60, -2880, -2880.01, -50000]
    )
    status = rng.choice([200] * 6 + [None, 399, 400, 429])
    return (
        response_id,
        rng.choice(SERVICE_DOMAINS),
        endpoint,
        *months,
        at(minutes),
        status,
        body,
    )


_CSV_VALUES = {
    "day": ["2025-01-31", "2024-02-29 23:59:59", "2025-02", "20250301", ""],
    "Day": ["20250301", "20250302"],
    "when": ["2025-01-31"] * 9
    + ["2025-02-30", " 2025-01-01", "2025-1-1", "2025-01-01 24:00:00"],
    "count": ["1", "007", "-3", "+4", "9223372036854775807", '"5"', ""],
    "huge": ["1", "9223372036854775808"],
    "a.b `c`": ["1", "2.5", ".5", "1e3", "inf", "-inf", "nan", ""],
    "flag": ["true", "FALSE", "True", '""'],
    " text ": ["NA", "nan", " 1", '"a,""b""\r\nc"', 'a"b', '"a"b', "#\\", "😀"],
    "blank": [""],
    "": ["x"],
}


def _random_csv_file(rng, file_id):
    file_names = [
        "202510_sales.csv",
        "202509_sales.csv",
        "202513_visits.csv",
        "../sales[1].csv",
    ]
    file_name = rng.choice(file_names * 3 + [".csv", "202511.CSV", "000000_x.txt"])
    header = rng.choices(list(_CSV_VALUES), k=rng.randint(1, 5))
    lines = [",".join(header)]
    for _ in range(rng.randrange(5)):
        fields = [rng.choice(_CSV_VALUES[column]) for column in header] + ["surplus"]
        lines.append(",".join(fields[: rng.choice([len(header)] * 4 + [0, 1, 9])]))
    newline = rng.choice(["\n", "\r\n"])
    content = rng.choice(["", "", newline]) + newline.join(lines)
    content += rng.choice(
        ["", newline, newline * 2] * 5 + [f'{newline}"never, closed{newline}']
    )
    return (
        file_id,
        rng.randrange(5),
        rng.choice(PROJECTS[:2] * 4 + PROJECTS),
        file_name,
        (content if rng.random() < 0.93 else ""),
    )


def _random_identifiers(rng, month_prefix, key):
    caption = f"{month_prefix}_{key}"
    caption_variants = [f"{caption}.csv", f"{caption} 01", f"202508_{key}", key, None]
    return (
        rng.choice([caption] * 5 + caption_variants),
        rng.choice(
            [f"federated.{month_prefix}{key}"] * 4 + ["federated.shared", "", None]
        ),
        rng.choice([f"textscan.{month_prefix}"] * 4 + ["aa", "a", "", None]),
        rng.choice([f"[{caption}.csv_AB]"] * 4 + ["", None]),
    )


def _catalog(rng, month_prefix, make_extra_fields):
    return [
        (
            workspace_id,
            project,
            key,
            *_random_identifiers(rng, month_prefix, key),
            *make_extra_fields(),
        )
        for workspace_id in rng.sample(range(6), 5)
        for project in rng.sample(PROJECTS, 4)
        for key in rng.sample(KEYS, rng.choice([1, 4, 5, 5]))
    ] + [
        (
            9,
            "market_share",
            "sales",
            *_random_identifiers(rng, month_prefix, "sales"),
            *make_extra_fields(),
        )
    ]


def _random_catalog_copy(rng, file_id):
    def make_dataset(key):
        identifier_rng = random.Random(rng.choice([1, 1, 1, file_id]))
        identifiers = _random_identifiers(
            identifier_rng, identifier_rng.choice(["202509", "202510"]), key
        )
        field_names = (
            "caption",
            "federated_name",
            "textscan_name",
            "object_id",
            "twb_file",
        )
        fields = zip(field_names, (*identifiers, rng.choice(FILES)))
        return {
            name: value
            for name, value in fields
            if value is not None or rng.random() < 0.5
        }

    catalog = {
        project: {
            key: make_dataset(key) for key in rng.sample(KEYS, rng.choice([0, 4, 5]))
        }
        for project in rng.sample(PROJECTS, 4)
    }
    body = json.dumps(catalog, indent=rng.choice([None, 1]))
    if rng.random() < 0.5:
        body = rng.choice(MALFORMED_JSON + WRONG_SCHEMA_COPIES)
    return file_id, rng.randrange(10), at(rng.randrange(6)), body


def _render_element(rng, tag, attributes, *children):
    sampled_attrs = {
        name: value for name, value in attributes.items() if rng.random() < 0.94
    }
    attrs_xml = "".join(
        f" {name}{rng.choice(['=', ' = '])}{quoteattr(sampled_attrs[name])}"
        for name in sampled_attrs
    )
    inner_xml = rng.choice(["", "\n é ", f"<!-- <{tag}/> -->"]).join(children)
    return (
        f"<{tag}{attrs_xml}/>"
        if not inner_xml and rng.random() < 0.7
        else (f"<{tag}{attrs_xml} >{inner_xml}</{tag} >")
    )


def _random_list(rng, factory, max_size):
    return [factory() for _ in range(rng.randint(0, max_size))]


def _random_datasource(rng, nested=True):
    def make_caption():
        month_prefix = rng.choice(["202509"] * 3 + ["202510"])
        return _random_identifiers(rng, month_prefix, rng.choice(KEYS))[0] or ""

    def make_connection():
        name = rng.choice(["textscan.202509", "textscan.b&c", "excel.1", "aaa"])
        return _render_element(
            rng, "named-connection", {"caption": make_caption(), "name": name}
        )

    def make_metadata_record():
        parent = rng.choice(
            [f"[{make_caption()}.csv]", make_caption(), "sales", ".csv"]
        )
        parent_name = _render_element(rng, "parent-name", {}, parent)
        text = escape(rng.choice([f"{parent[:-1]}_AB]", " <1> ", ""]))
        object_id = _render_element(rng, "object-id", {}, text)
        [duplicate] = rng.choices([parent_name, object_id])
        return _render_element(
            rng, "metadata-record", {}, duplicate, object_id, parent_name
        )

    children = (
        _random_list(rng, make_connection, 2)
        + _random_list(rng, make_metadata_record, 3)
        if nested
        else []
    )
    nested_sources = [_random_datasource(rng)] if nested and rng.random() < 0.15 else []
    name = _random_identifiers(rng, "202509", rng.choice(KEYS))[1] or ""
    body = (
        [_render_element(rng, "connection", {}, *nested_sources, *children)]
        if children
        else []
    )
    return _render_element(
        rng, "datasource", {"caption": make_caption(), "name": name}, *body
    )


def _random_filter(rng):
    def make_member():
        levels = ["[none:month:nk]"] * 3 + ["<'\"\t:month:&>", "[:Month:]", "[brand]"]
        attributes = {
            "function": rng.choice(["member"] * 6 + ["level-members"]),
            "level": rng.choice(levels),
            "member": rng.choice(
                ['"2025-01"', '"2025-09"', "#2025-01-01#", "#", "", "a/>b"]
            ),
        }
        return _render_element(
            rng, "groupfilter", attributes, rng.choice([""] * 5 + ["<note>x</note>"])
        )

    def make_union():
        return _render_element(
            rng,
            "groupfilter",
            {"function": "union"},
            *_random_list(rng, make_member, 6),
        )

    factories = [make_member, make_union, lambda: "<preset/>"]
    children = [rng.choice(factories)() for _ in range(rng.randrange(4))]
    filter_class = rng.choice(["categorical"] * 5 + ["range"])
    return _render_element(rng, "filter", {"class": filter_class}, *children)


def _random_style_rule(rng):
    def make_encoding():
        attributes = {
            "title": " major-origin='x' />",
            "attr": "space",
            "type": "space",
            "scope": rng.choice(["cols"] * 5 + ["rows"]),
            "major-units": rng.choice(["months"] * 5 + ["Months"]),
            rng.choice(["major-origin"] * 4 + ["x-major-origin"]): rng.choice(
                ["#2023-09-01 00:00:00#", "#2023-08-01 00:00:00#", ""]
            ),
        }
        return _render_element(rng, "encoding", attributes)

    element = rng.choice(["axis"] * 5 + ["cell"])
    return _render_element(
        rng, "style-rule", {"element": element}, *_random_list(rng, make_encoding, 2)
    )


def _random_workbook(rng, doc_id):
    def make_sheet(tag):
        sources = _random_list(rng, lambda: _random_datasource(rng, nested=False), 3)
        view = _render_element(
            rng,
            "view",
            {},
            *sources,
            *_random_list(rng, lambda: _random_filter(rng), 3),
        )
        style = _render_element(
            rng, "style", {}, *_random_list(rng, lambda: _random_style_rule(rng), 3)
        )
        name = rng.choice(["R&D", "Öl", "b", "A|B", ""])
        return _render_element(
            rng, tag, {"name": name}, _render_element(rng, "table", {}, view, style)
        )

    xml = rng.choice(
        ["", "<?xml version='1.0' encoding='utf-8' ?>\n"]
    ) + _render_element(
        rng,
        "workbook",
        {},
        _render_element(
            rng,
            "datasources",
            {},
            *_random_list(rng, lambda: _random_datasource(rng), 4),
        ),
        _render_element(
            rng,
            "worksheets",
            {},
            *_random_list(rng, lambda: make_sheet("worksheet"), 3),
        ),
        _render_element(
            rng, "dashboards", {}, make_sheet("dashboard"), "<![CDATA[<filter/>]]>"
        ),
    )
    xml = rng.choice(
        [xml] * 30 + [None, "", xml[:-9], xml + "<x/>", xml.replace("é", "&nope;")]
    )
    label = _random_label(rng)
    previous_id = max(doc_id - 1, 0)
    parent_id = rng.choice(
        [None, 999, doc_id, previous_id, previous_id, rng.randrange(150)]
    )
    workspace_id = rng.choice([0, 1, 2, 3, 4, 5, 7])
    return (
        doc_id,
        workspace_id,
        label,
        rng.choice(FILES),
        at(doc_id % 3),
        parent_id,
        xml,
    )


def _random_label(rng):
    tags = [f"[{name}] " for name in PROJECTS[:2] * 5 + PROJECTS] + [
        "[ecommerce]",
        "[",
        "",
    ]
    titles = [
        "Market Share of BRANDS",
        "eCommerce brands",
        "\t Market share",
        "E-commerce]",
    ]
    months = ["2025-08"] * 8 + [
        "2025-09",
        "2024-12",
        "2024-25, 2025-08",
        "12025-081",
        "",
    ]
    return f"{rng.choice(tags)}{rng.choice(titles)}, {rng.choice(months)}"
