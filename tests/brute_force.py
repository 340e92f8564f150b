"""Pure Python reference implementations for testing the Spark jobs that SQL cannot express."""

import csv
import io
import math
import re
from collections import defaultdict
from datetime import datetime
from xml.etree import ElementTree

IDENTIFIERS = ("caption", "federated_name", "textscan_name", "object_id")
PROJECTS = ("market_share", "key_brands", "ecommerce")
RECENT_MONTHS = ["2025-07", "2025-08", "2025-09"]
ORIGIN = "#2023-09-01 00:00:00#"


def key_of(entry):
    return entry["workspace_id"], entry["project"], entry["dataset_key"]


def parse_csv_records(content):
    return [record for record in csv.reader(io.StringIO(content, newline="")) if record]


def as_date(text):
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m", "%Y%m%d"):
        try:
            timestamp = datetime.strptime(text, date_format)
        except ValueError:
            continue
        if timestamp.strftime(date_format) == text:
            return timestamp.date()
    return None


def datasets(files):
    """Map each `(project, dataset name)` to its columns, as equal-length lists of str or None."""
    columns_by_dataset = defaultdict(dict)
    for file in files:
        if file["file_name"].endswith(".csv") and (
            records := parse_csv_records(file["content"])
        ):
            header, *data = records
            columns = columns_by_dataset[file["project"], file["file_name"][:-4]]
            row_count = max(map(len, columns.values()), default=0)
            for name in header:
                columns.setdefault(name, [None] * row_count)
            for record in data:
                for name, values in columns.items():
                    index = header.index(name) if name in header else len(record)
                    values.append(
                        record[index] or None if index < len(record) else None
                    )
    return columns_by_dataset


def has_date_rule(rules, project, dataset, column):
    return any(
        (rule["project"], rule["column_name"]) == (project, column)
        and rule["pattern"] in dataset
        for rule in rules
    )


def infer_and_cast_column(values, parse_dates):
    """Return a column's inferred type and its values cast to that type."""

    def parse_bigint(text):
        is_bigint = re.fullmatch(r"[+-]?\d+", text) and -(2**63) <= int(text) < 2**63
        return int(text) if is_bigint else None

    def parse_double(text):
        is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
        return float(text) if is_number or text in ("inf", "-inf", "nan") else None

    def parse_boolean(text):
        return {"true": True, "false": False}.get(text.lower())

    parsers = (
        {"bigint": parse_bigint, "double": parse_double, "boolean": parse_boolean}
        if any(values)
        else {}
    )
    for dtype, parser in (({"date": as_date} if parse_dates else {}) | parsers).items():
        cast_values = [value and parser(value) for value in values]
        if cast_values.count(None) == values.count(None):
            return dtype, [
                None if dtype == "double" and v and math.isnan(v) else v
                for v in cast_values
            ]
    return "string", values


def parse(xml):
    try:
        return ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return None


def parsed(workbooks):
    """Return `(workbook, root element)` for each well-formed workbook."""
    return [
        (workbook, root)
        for workbook in workbooks
        if (root := parse(workbook["xml"])) is not None
    ]


def shred_workbook(root):
    rows = []

    def visit(element, parent, source_pos):
        get_attr = element.get
        find_text = element.findtext
        row = {
            "datasource": ("source", get_attr("name"), get_attr("caption")),
            "named-connection": ("connection", get_attr("name"), get_attr("caption")),
            "metadata-record": (
                "record",
                find_text("parent-name"),
                find_text("object-id"),
            ),
        }.get(element.tag)
        if element.tag == "groupfilter" and get_attr("function") == "member":
            row = "member", get_attr("level"), get_attr("member")
        in_axis_rule = parent.tag == "style-rule" and parent.get("element") == "axis"
        if element.tag == "encoding" and in_axis_rule:
            row = "axis", get_attr("major-units"), get_attr("major-origin")
        if row:
            rows.append(
                (len(rows) + 1, row[0], source_pos, row[1] or None, row[2] or None)
            )
        child_source_pos = len(rows) if element.tag == "datasource" else source_pos
        for child in element:
            visit(child, element, child_source_pos)

    visit(root, root, None)
    return rows


def resolve_sources(root):
    """Yield `(source_no, caption, federated_name, textscan_name, object_id)` per captioned source."""

    def find_text_connections(element):
        return [
            c
            for c in element.iter("named-connection")
            if "textscan" in c.get("name", "")
        ]

    for source_no, source in enumerate(root.iter("datasource"), 1):
        if not (caption := source.get("caption")):
            continue
        caption_matches = [
            c for c in find_text_connections(root) if c.get("caption") == caption
        ]
        connection_names = [
            c.get("name") for c in find_text_connections(source) + caption_matches
        ]
        target_name = caption.replace(".csv", "")
        candidates = []
        for index, record in enumerate(root.iter("metadata-record")):
            parent = record.findtext("parent-name")
            object_id = record.findtext("object-id")
            if parent and object_id:
                parent = parent.replace(".csv", "")
                if parent in target_name or target_name in parent:
                    is_partial_match = re.sub(r"[\[\]]", "", parent) != target_name
                    candidates.append(
                        (
                            is_partial_match,
                            record not in source.iter(),
                            index,
                            object_id,
                        )
                    )
        best_object_id = min(candidates, default=[""])[-1]
        yield source_no, caption, source.get("name", ""), (connection_names + [""])[
            0
        ], best_object_id


def expected_sources(workbooks, manifest):
    """Yield `(workbook, project, dataset_key, resolved source)` for the manifest's datasets."""
    keys_by_project = {
        row["folder"]: {
            entry["filename_pattern"].replace("yyyymm_", "")
            for entry in row["queries"] or []
            if entry["filename_pattern"]
        }
        for row in manifest
    }
    for workbook, root in parsed(workbooks):
        project = re.match(r"\[([^\]]+)\]", workbook["label"])
        month = re.search(r"(\d{4})-(\d\d)", workbook["label"])
        if project and month and "01" <= month[2] <= "12":
            month_prefix = (
                f"{int(month[1]) + int(month[2]) // 12}{int(month[2]) % 12 + 1:02}"
            )
            for source in resolve_sources(root):
                for key in keys_by_project.get(project[1], ()):
                    if source[1] in (
                        f"{month_prefix}_{key}",
                        f"{month_prefix}_{key}.csv",
                    ):
                        yield workbook, project[1], key, source


def refresh_template(workbooks, manifest, template):
    existing = {key_of(entry): entry for entry in template}
    merged = {key: entry | {"action": "kept"} for key, entry in existing.items()}
    matches = sorted(
        expected_sources(workbooks, manifest),
        key=lambda match: (
            match[3][1][:6],
            match[0]["saved_at"],
            match[0]["doc_id"],
            match[3][0],
        ),
    )
    for workbook, project, dataset_key, (_, *identifiers) in matches:
        key, new_month = (workbook["workspace_id"], project, dataset_key), identifiers[
            0
        ][:6]
        old_entry = existing.get(key, {})
        old_month = "".join(re.findall(r"^(\d{6})_", old_entry.get("caption") or ""))
        if new_month > old_month or (
            new_month == old_month and not old_entry["object_id"]
        ):
            columns = (
                "workspace_id",
                "project",
                "dataset_key",
                *IDENTIFIERS,
                "twb_file",
                "action",
            )
            action = "replaced" if old_entry else "inserted"
            merged[key] = dict(
                zip(columns, (*key, *identifiers, workbook["file_name"], action))
            )
    return list(merged.values())


def matches_catalog_entry(workbook, entry):
    return (
        workbook["workspace_id"] == entry["workspace_id"]
        and workbook["file_name"] == entry["twb_file"]
        and workbook["label"].startswith(f"[{entry['project']}]")
    )


def get_replacement_rules(workbook, template, current):
    """Return `(dataset key, old, new)` for each applicable rule. `current` is keyed by dataset."""
    return [
        (key_of(old), old[field], new[field])
        for old in template
        if matches_catalog_entry(workbook, old) and (new := current.get(key_of(old)))
        for field in IDENTIFIERS
        if old[field] and new[field] not in (None, old[field])
    ]


def repointed(workbook, template, current):
    """Apply the replacement rules and return the pair count, replacement count and updated XML."""
    pairs = {rule[1:] for rule in get_replacement_rules(workbook, template, current)}
    xml, replacement_count = workbook["xml"], 0
    for old, new in (
        sorted(pairs, key=lambda pair: (-len(pair[0]), pair)) if xml else ()
    ):
        xml, replacement_count = xml.replace(old, new), replacement_count + xml.count(
            old
        )
    return len(pairs), replacement_count, xml


def roll_filters(root):
    """Roll month filters forward in place and return their members, keyed by filter number."""
    members_by_filter = {}
    for filter_no, element in enumerate(
        root.findall("worksheets/worksheet/table/view/filter"), 1
    ):
        first_group = element.find("groupfilter")
        parent = (
            first_group
            if first_group is not None and first_group.get("function") == "union"
            else element
        )
        members = parent.findall("groupfilter[@function='member']")
        month_members = [
            member for member in members if ":month:" in member.get("level", "")
        ]
        if element.get("class") != "categorical" or not month_members:
            continue
        sample_value = month_members[0].get("member", "")
        for month in RECENT_MONTHS[-len(month_members) :]:
            text = (
                f"#{month}-01#"
                if sample_value[:1] == sample_value[-1:] == "#"
                else f'"{month}"'
            )
            attributes = {
                "function": "member",
                "level": month_members[0].get("level"),
                "member": text,
            }
            ElementTree.SubElement(parent, "groupfilter", attributes)
        for member in month_members:
            parent.text = (parent.text or "") + (member.tail or "")
            parent.remove(member)
        members = parent.findall("groupfilter[@function='member']")
        members_by_filter[filter_no] = [
            (member.get("level"), member.get("member")) for member in members
        ]
    return members_by_filter


def roll_axes(root):
    """Roll month axes in place and return `(rule_no, is_month_axis, old, new, changed)` rows."""
    rows = []
    for rule_no, rule in enumerate(
        root.findall("worksheets/worksheet/table/style/style-rule"), 1
    ):
        if (encoding := rule.find("encoding")) is not None:
            attr_values = [
                encoding.get(name) for name in ("attr", "type", "major-units", "scope")
            ]
            is_month_axis = [rule.get("element"), *attr_values] == [
                "axis",
                "space",
                "space",
                "months",
                "cols",
            ]
            old_origin = encoding.get("major-origin")
            if is_month_axis:
                encoding.set("major-origin", ORIGIN)
            new_origin = encoding.get("major-origin")
            rows.append(
                (
                    rule_no,
                    is_month_axis,
                    old_origin,
                    new_origin,
                    old_origin != new_origin,
                )
            )
    return rows


def get_project_to_roll(workbook):
    return next(
        (name for name in PROJECTS if workbook["label"].startswith(f"[{name}] ")), None
    )


def canonicalize_element(element):
    """Reduce an element tree to its tags, attributes and text so comparisons ignore formatting."""
    text = "".join(
        part or "" for part in [element.text, *(child.tail for child in element)]
    )
    return (
        element.tag,
        element.attrib,
        sorted(text.split()),
        [canonicalize_element(c) for c in element],
    )


def assert_rolled(original_xml, rolled_xml, axis_updated, filters_updated):
    """Check the rolled XML and update counts against the original; return the expected status."""
    root = parse(original_xml)
    expected_counts = (0, 0)
    if root is not None:
        expected_counts = sum(row[-1] for row in roll_axes(root)), len(
            roll_filters(root)
        )
    assert (axis_updated, filters_updated) == expected_counts
    if not any(expected_counts):
        assert rolled_xml == original_xml
        return "malformed" if root is None else "unchanged"
    assert canonicalize_element(parse(rolled_xml)) == canonicalize_element(root)
    return "updated"
